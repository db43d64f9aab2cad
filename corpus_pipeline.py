"""Prepare a corpus for training: filter, deduplicate, redact, mix and tokenize.

``run`` applies the stages to the table ``documents`` of a folder. Each stage takes
(spark, docs, source_dir) and works on all rows that the stage before it kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import jobs, mixing, pieces, ranking, secret_scan, simhash
from starloom.operators.keys import assign_keys
from starloom.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out the documents that the quality model rejects."""
    labels = jobs.read(spark, source_dir, "labels", "doc_id", "quality")
    model = ranking.train(docs, labels, "doc_id", "text", "quality")
    return docs.where(ranking.score("text", model, jobs.ACCEPTED) >= jobs.ACCEPTED)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest id.

    Ids may be missing or repeated, so the rows are told apart by numbers of their own,
    which follow the ids, null last.
    """
    rows = assign_keys(docs, [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")], "_row")
    found = simhash.near_duplicates(rows, "_row", "text", words=4, distance=4)
    return rows.join(found.where("_row = component_id").select("_row"), "_row", "left_semi").drop("_row")


def remove_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    model = secret_scan.train(secret_scan.example_findings(spark))
    return secret_scan.redact(docs, "doc_id", "text", model).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draw the sources to their target weights; a document may come twice.

    A document travels as one column, so that no column of it meets those of the mix.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("document"), "doc_id", F.xxhash64("text").alias("digest"), "source", mixing.word_count("text").alias("words")
    )
    mixed = mixing.mix(rows, ["doc_id", "digest"], "source", "words")
    return mixing.draw_shards(mixed, ["doc_id", "digest"]).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    return docs.select("doc_id", "source", pieces.encode("text", jobs.model_file("piece_bpe_32k.model")).alias("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("secret scans", remove_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes a table that the next one reads."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
