"""The operations of this package applied to the tables of a folder.

Each job takes (spark, source_dir) and returns one DataFrame over the whole tables
``documents``, ``labels`` or ``embeddings`` below it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import balltree, centroids, context_trees, fillmiddle, lsh, mixing, pieces, ranking, secret_scan, sharding, simhash, tokenfiles, toxicity
from starloom.llm.nearest import usable
from starloom.session import scratch_dir
from starloom.sources.extracts import extract_path

SHARDS = 40
END_OF_TEXT = 2
ACCEPTED = 0.3


def read(spark: SparkSession, source_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(extract_path(source_dir, table)).select(*columns)


def model_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    model = model_file("piece_bpe_32k.model")
    ids = read(spark, source_dir, "documents", "doc_id", "text").select("doc_id", pieces.encode("text", model).alias("ids"))
    both = ids.select("doc_id", "ids", pieces.decode("ids", model).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, source_dir, "documents", "doc_id", "text")
    labels = read(spark, source_dir, "labels", "doc_id", "quality").where(~held_out)
    model = ranking.train(docs, labels, "doc_id", "text", "quality")
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), ranking.score("text", model, ACCEPTED).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def highest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding."""
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = read(spark, source_dir, "embeddings", "vec_id", "embedding").where(usable(F.col("embedding")))
    return balltree.top_k(vectors.select(F.col("vec_id").alias("id"), whole.alias("v")), F.col("id") % 20 == 0, k=20)


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each document is toxic, and that it is of either kind of toxic text.

    The labels only say whether a document is toxic; the kinds are learned.
    """
    docs = read(spark, source_dir, "documents", "doc_id", "text")
    labels = read(spark, source_dir, "labels", "doc_id", "toxic").where("toxic is not null")
    model = toxicity.train(docs, labels, "doc_id", "text", ["toxic"], kinds=True)
    scored = docs.select("doc_id", toxicity.chances("text", model).alias("chance"))
    return scored.select("doc_id", F.col("chance.toxic").alias("score"), (F.col("chance.toxic") >= 0.5).cast("int").alias("predicted"), "chance.kind_1", "chance.kind_2")


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """About the ten nearest embeddings of every hundredth embedding."""
    vector = F.col("embedding")
    vectors = read(spark, source_dir, "embeddings", "vec_id", "embedding").where(usable(vector) & F.exists(vector, lambda x: x != 0))
    return lsh.neighbours(vectors.select(F.col("vec_id").alias("id"), vector.alias("v")), F.col("id") % 100 == 0, k=10)


def scan_for_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every credential in the documents, with its place and the chance that it is one."""
    model = secret_scan.train(secret_scan.example_findings(spark))
    found = secret_scan.find_secrets(read(spark, source_dir, "documents", "doc_id", "text"), "doc_id", "text", model)
    return found.withColumnRenamed("key", "doc_id")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard, slot in the shard and next shard of every document, by its id."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    held = sharding.winner("doc_id", [1.0] * SHARDS)
    rows = read(spark, source_dir, "documents", "doc_id", "text").select(
        "doc_id", size.cast("bigint").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), held.alias("held")
    )
    sharded = rows.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        F.col("held.shard").alias("shard"),
        sharding.grown("doc_id", F.col("held"), SHARDS).alias("grown_shard"),
    )
    slots = sharding.number_slots(sharded, "shard", ["doc_id", "text_crc32"])
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read(spark, source_dir, "documents", "doc_id", "text"), "doc_id", "text", words=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = read(spark, source_dir, "documents", "doc_id", "text", "source").select("doc_id", "source", F.xxhash64("text").alias("digest"), mixing.word_count("text").alias("size"))
    mixed = mixing.mix(docs, ["doc_id", "digest"], "source", "size", weights=(3, 1, 2), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def write_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenize every document into flat binary files and list what they hold."""
    folder = scratch_dir(spark, "tokens")
    tokenizer = model_file("word_bpe_49k.json").decode()
    tokenfiles.write_token_files(read(spark, source_dir, "documents", "doc_id", "text"), "doc_id", "text", tokenizer, END_OF_TEXT, folder)
    return tokenfiles.read_token_files(spark, folder).withColumnRenamed("key", "doc_id")


def rearrange_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document cut in three and rearranged to fill in the middle, as digests.

    A tenth of the texts stays plain; of the others a fifth has the suffix first. What is
    drawn for a document depends on its id alone.
    """
    docs = read(spark, source_dir, "documents", "doc_id", "text")
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    one, two, plain, swapped = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4))
    made = docs.select("doc_id", fillmiddle.rearrange("text", (one, two), plain % 100 >= 90, swapped % 100 < 20).alias("made"))
    return made.select(
        "doc_id",
        "made.n",
        "made.form",
        "made.prefix_chars",
        "made.middle_chars",
        F.sha2("made.output", 256).alias("output_sha256"),
        F.sha2(fillmiddle.restore(F.col("made.output"), F.col("made.form")), 256).alias("restored_sha256"),
    )


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    trees = context_trees.train(read(spark, source_dir, "documents", "doc_id", "text", "lang").where(~held_out), "text", "lang")
    docs = read(spark, source_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", held_out.alias("held_out"), context_trees.identify("text", trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def cluster_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every embedding with 64 finite components, from ten rounds and 8 centroids."""
    vectors = read(spark, source_dir, "embeddings", "vec_id", "embedding").where(usable(F.col("embedding")) & (F.size("embedding") == 64))
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    start = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    found = centroids.cluster(vectors.select(F.col("vec_id").alias("id"), whole.alias("v")), start, k=8, rounds=10)

    def of_cluster(values: list, kind: str) -> Column:
        return F.array(*[F.lit(value) for value in values]).cast(f"array<{kind}>")[F.col("cluster")]

    return found.rows.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        of_cluster(found.inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("bigint").alias("inertia"),
        of_cluster([hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in found.centroids], "string").alias("centroid_sha256"),
    )
