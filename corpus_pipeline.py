"""From raw documents to training shards, in stages.

Each stage takes the documents that the stage before kept, as a table with the
columns of ``documents``, and the folder of the other tables. :func:`run`
writes every stage's result to the shared checkpoint folder and reads it back,
so a lost executor never reaches behind the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.bitmaps import picked
from tiffin.llm.mixing import mix
from tiffin.llm.near_copies import near_copies
from tiffin.llm.phrases import contamination
from tiffin.llm.queries import toxicity_labels
from tiffin.llm.shards import with_shard
from tiffin.llm.store import stored
from tiffin.llm.toxicity import score_toxicity

TOXIC = 0.3


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs``, whatever its columns, as ``row`` with a ``row_key`` that
    no two rows share, ids or not. It is stored, since numbers given again could differ."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*docs.columns).alias("row")), compression="zstd")


def _by_key(keyed: DataFrame, *columns: str) -> DataFrame:
    """The texts and further ``columns`` of ``keyed``, with their keys as ids."""
    return keyed.select(F.col("row_key").alias("doc_id"), *(F.col("row")[c].alias(c) for c in ("text", *columns)))


def _rows(keyed: DataFrame, taken: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose ``row_key`` is in ``taken``, once for each
    ``copy``, with the columns of ``docs`` again. Texts are not shuffled."""
    rows = picked(keyed, F.col("row_key"), taken.select(F.col("row_key").alias("number"), "copy"))
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below ``TOXIC``."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(*others, F.lit(0).alias("_")).alias("others"))
    scored = score_toxicity(packed, toxicity_labels(spark, folder)).where(F.col("toxicity") < TOXIC)
    return scored.select(*(c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once.

    One without an id is kept only if no other of its group has one. Documents
    without words are copies of nothing but repeated rows of their own.
    """
    keyed = _keyed(docs)
    groups = near_copies(_by_key(keyed), size=5, similarity="0.8").select(F.col("doc_id").alias("row_key"), "component_id", "n_shingles")
    # Only keys are compared and grouped.
    rows = keyed.select("row_key", F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text")).join(groups, "row_key")
    blank = F.col("n_shingles") == 0
    group = [F.when(~blank, F.col("component_id")), F.when(blank, F.col("doc_id")), F.when(blank, F.col("text"))]
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = rows.groupBy(*(g.alias(f"group_{k}") for k, g in enumerate(group))).agg(F.min_by("row_key", order).alias("row_key"))
    return _rows(keyed, kept.select("row_key", F.lit(1).alias("copy")), docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten consecutive words with the benchmark. Those
    without words stay."""
    keyed = _keyed(docs)
    found = contamination(_by_key(keyed), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _rows(keyed, found.where("n_hit = 0").select(F.col("doc_id").alias("row_key"), F.lit(1).alias("copy")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it. Null is a source like
    any other; documents without words are not taken."""
    keyed = _keyed(docs)
    mixed = mix(_by_key(keyed, "source")).where("copies > 0")
    return _rows(keyed, mixed.select(F.col("doc_id").alias("row_key"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy")), docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the ``shard`` of 16 that each goes to."""
    return with_shard(docs, 16)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_leaked),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), compression="zstd")
    return docs
