"""The text pipeline over small tables."""

from __future__ import annotations

import os

import corpus_pipeline
from reelstar.llm import byte_bpe, curriculum


def rewritten(spark, docs, path):
    docs.write.parquet(path)
    return spark.read.parquet(path)


def test_stages_hand_on_documents(spark, data_dir, scratch):
    docs = spark.read.parquet(str(data_dir / "odd" / "documents.parquet"))
    before = docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, str(data_dir / "odd"))
        assert docs.columns == corpus_pipeline.COLUMNS, name
        docs = rewritten(spark, docs, f"{scratch}/{i}")
    assert 0 < docs.count() < 2 * before
    tokens = corpus_pipeline.encode_tokens(spark, docs, "")
    assert tokens.count() == docs.count()


def test_an_empty_table_stays_empty(spark, scratch):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], columns).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_tokens_come_in_training_order(spark, scratch):
    """Over several files, whose rows were sorted before they were written."""
    rows = [(i, f"text {i}", "en", "web", 7, i * 37 % 500, [i * 37 % 500 / 500]) for i in range(500)]
    mixed = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, draw long, positions array<double>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = rewritten(spark, curriculum.in_order(mixed).select(corpus_pipeline.COLUMNS), f"{scratch}/mix")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(docs.inputFiles()) > 1
    tokens = rewritten(spark, corpus_pipeline.encode_tokens(spark, docs, ""), f"{scratch}/tokens")
    found = tokens.orderBy("position").collect()
    assert [r["doc_id"] * 37 % 500 for r in found] == list(range(500))
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert all(bytes(r["decoded"]).decode() == f"text {r['doc_id']}" for r in byte_bpe.decode(tokens, ranks).collect())
    # The files that are written lie in this order too.
    by_place = tokens.orderBy("_metadata.file_name", "_metadata.row_index").collect()
    assert by_place == found
