"""From raw documents to token ids: the text pipeline in five stages.

Every stage takes the documents that the one before it kept, and writes its own
as Parquet before the next one reads them, so a lost executor or a failed stage
never costs more than that stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm import byte_bpe, curriculum, language, near_duplicates, queries, secrets
from reelstar.llm.text import count_words
from reelstar.session import scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the identified language; documents without any letter,
    which are in no language, go."""
    model = language.train(docs)
    # The operator gives up the text it reads, so it reads a copy.
    named = language.identify(docs.select(*COLUMNS, F.col("text").alias("body")), model, "body")
    return named.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, repeated rows included."""
    # Ids may be missing or repeated; a checksum of id and text tells rows apart.
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    first = near_duplicates.find_classes(rows, "row").where("row = class_id").select("row").distinct()
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts; all documents stay."""
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col("found")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents by their source's weight, in training order. Documents
    are taken whole: one that the mix takes to less than half is left out."""
    sized = docs.select(*COLUMNS, count_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("draw"))
    mixed = curriculum.mix_sources(sized, queries.source_schedules)
    copies = F.round(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    whole = mixed.withColumn("positions", F.slice("positions", F.lit(1), copies))
    return curriculum.in_order(whole.select(*COLUMNS, "draw", "positions")).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in the vocabulary that TOKENIZER_DIR holds.

    ``docs`` is read from files, whose rows lie in training order. A row's
    place in them becomes its ``position``, and the result is sorted by it.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("int")
    file = F.coalesce(file, F.lit(0))  # a single file may have any name
    placed = docs.select("doc_id", "lang", "source", "text", file.alias("file"), F.col("_metadata.row_index").alias("row"))
    files = 1 + (placed.agg(F.max("file")).first()[0] or 0)
    # A file's rows stay together and files keep their order, so no range has to be
    # found by encoding everything twice. Ids below 65,536 take two bytes on the way.
    half = F.lit(2**15)
    encoded = byte_bpe.encode(placed, ranks).withColumn("ids", F.transform("ids", lambda i: (i - half).cast("short")))
    ordered = encoded.repartitionById(files, F.col("file")).sortWithinPartitions("row")
    position = F.shiftleft(F.col("file").cast("long"), 40) + F.col("row")
    ids = F.transform("ids", lambda i: i.cast("int") + half)
    return ordered.select("doc_id", position.alias("position"), "lang", "source", ids.alias("ids"))


STAGES = [
    ("language identification", name_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_by_source),
    ("tokenisation", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the token ids of the mix, in training order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = scratch_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
