"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import language, mixing, near_copies, nearest, packing, passages, personal_data, phrases, quality, shards, toxicity
from tiffin.llm.labels import bucket


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels to learn from: those of three in four documents."""
    return _table(spark, folder, "labels").where(bucket(F.col("doc_id"), 4) != 2)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. One in four documents is held out: its
    label is never learned from."""
    scored = toxicity.score_toxicity(_table(spark, folder, "documents").select("doc_id", "text"), toxicity_labels(spark, folder))
    return scored.select(
        "doc_id",
        (bucket(F.col("doc_id"), 4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document. One in four documents is held out: its
    label is never learned from."""
    labels = _table(spark, folder, "labels").where(bucket(F.col("doc_id"), 4) != 2)
    scored = quality.score_quality(_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select(
        "doc_id", (bucket(F.col("doc_id"), 4) == 2).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.7).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document. One in five documents is held
    out: neither its text nor its language is learned from."""
    docs = _table(spark, folder, "documents")
    held_out = bucket(F.col("doc_id"), 5) == 0
    scored = language.identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in ten consecutive words of a
    benchmark item, and the items they come from."""
    found = phrases.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 or more words that an
    earlier document has: word counts and the digest of what is left."""
    left = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word sequences agree to nine
    tenths, directly or through others."""
    return near_copies.near_copies(_table(spark, folder, "documents"), size=3, similarity="0.9")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for one vector in
    twenty, searched among all."""
    return nearest.top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5,
    2 and 1 in turn."""
    return mixing.mix(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 16 with nearly equal bytes, and its slot
    there. Adding a shard moves documents between all shards."""
    placed = shards.shard(_table(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind pass their
    check, a digest of those, and all spans as text."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    sure = F.filter("spans", lambda s: s["passes"])
    kinds = F.transform(sure, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", *counts, F.sha2(written(sure), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces of at most 2048 tokens and their places in
    training sequences of that length."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))
