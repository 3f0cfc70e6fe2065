"""The operators of this subpackage applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm import (
    byte_bpe, cross_entropy, curriculum, language, near_duplicates, packing, quality, secrets, shards, url_rules, vector_search, whitening,
)
from reelstar.llm.text import count_words
from reelstar.llm.vectors import fixed_point


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest of those found by shape, and all spans."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    ratios = secrets.train(secrets.labelled_strings(documents))
    found = secrets.find_secrets(documents, ratios).select("doc_id", "found")
    base = F.filter("found", lambda s: s["kind_no"] < len(secrets.SHAPES))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind_no"] == secrets.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.SHAPES),
        F.sha2(secrets.describe(base), 256).alias("base_sha256"),
        secrets.describe(F.col("found")).alias("spans"),
        count(secrets.RANDOM).alias("n_random"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document. One third of the documents, by a
    checksum of their id, is held out from learning to measure accuracy."""
    documents = _read(spark, folder, "documents")
    third = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3))
    model = language.train(documents.where(third != 1).select("text", "lang"))
    named = documents.select("doc_id", "text", F.coalesce(third == 1, F.lit(False)).alias("held_out"))
    return language.identify(named, model).select("doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return near_duplicates.find_classes(_read(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Every document as token ids and back: counts and digests of both.

    ``ranks_path`` defaults to the 50k byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    ranks = byte_bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(_read(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, against what is usual for its language and source."""
    documents = _read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    judged = quality.judge_documents(documents)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_on"
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes; equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, folder, "documents").select(
        F.sha2(text, 256).alias("group"), "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shards.shard_rows(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


#: Site rules of the crawl: which parts of which domains to take or leave.
SITE_RULES = [
    url_rules.Rule("allow", "org/"),
    url_rules.Rule("block", "example.org/es/"),
    url_rules.Rule("block", "example.org/en/1"),
    url_rules.Rule("allow", "com/fr/"),
    url_rules.Rule("block", "com/de/"),
]
#: Hosts and paths that hold junk on any site: names that start or end with a
#: telling word, and folders named by one.
JUNK_RULES = [
    url_rules.Rule("block", pattern)
    for words, patterns in (
        ("ads adserver adult-x casino porn spam xxx", ("{}-*", "{}.*")),
        ("bets casino pills porn xxx", ("*-{}.*",)),
        ("bets casino pills porn xxx", ("*/{}/", "*/*/{}/")),
    )
    for word in words.split()
    for pattern in (p.format(word) for p in patterns)
]


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the site rules on every page's URL. One that no site rule fits
    is blocked if it looks like junk, and allowed otherwise."""
    judged = url_rules.judge_urls(_read(spark, folder, "pages").select("page_id", "url"), SITE_RULES, general=JUNK_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_schedules(sources: list) -> list[curriculum.Schedule]:
    """Weights 5, 2 and 1 in turn. Heavy sources fade during training, light
    ones grow, and the middle ones stay."""
    turns = [curriculum.Schedule(7.5, 2.5), curriculum.Schedule(2, 2), curriculum.Schedule(0.5, 1.5)]
    return [turns[i % 3] for i in range(len(sources))]


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, and when."""
    documents = _read(spark, folder, "documents").select(
        "doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("draw")
    )
    mixed = curriculum.mix_sources(documents, source_schedules)
    ordered = mixed.withColumn("position", F.get("positions", 0)).orderBy(F.asc_nulls_last("position"), "draw")
    return ordered.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return vector_search.nearest(_read(spark, folder, "embeddings"), lambda id: id % 20 == 0)


def score_language_models(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like those labelled good, against the whole corpus."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    good = _read(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id")
    return cross_entropy.score_corpus(documents, good)


def pack_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where every document's token ids go in training sequences of 1024.

    ``vocabulary_path`` defaults to the 50k byte-level vocabulary in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    pieces = packing.cut_documents(_read(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    # The ids stay behind: only their places are asked for here.
    return packing.pack(pieces.drop("ids")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def whiten_embeddings(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """Every embedding's place along the leading components of all, in units of their deviation."""
    vectors = _read(spark, folder, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    fitted = whitening.fit(vectors, "x")
    if fitted is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    number = lambda value: F.nanvl(F.lit(float(value)), F.lit(None).cast("double"))
    shares = F.array(*(number(share) for share in fitted.explained()[:components]))
    return (
        whitening.transform(vectors, fitted, "x", components)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
            F.get(shares, "place").alias("explained"), number(fitted.identity_error(components)).alias("identity_error"),
        )
    )
