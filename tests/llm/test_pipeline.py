"""Pipeline stages on small tables with odd rows."""

import collections
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tiffin.llm import bitmaps

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, row string, copies int"


def text(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(i), "en", f"src{i % 3}", 1, f"own {i}", "x", 9) for i in range(40)]
    rows += [(50, text(1), None, None, None, "copy of 1", None, None), rows[2], rows[2]]
    rows += [(None, text(3), "en", "src0", 1, "copy of 3", "x", 9), (None, text(60), "en", "src0", 1, "no id", "x", 9)]
    rows += [(60, None, "en", "src1", 1, "null", "x", 9), (61, "", "en", "src1", 1, "empty", "x", 9), (61, "", "en", "src1", 1, "empty", "x", 9), (62, " ", "en", "src1", 1, "blank", "x", 9)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return sf001


def test_one_copy_stays(spark, docs, tables):
    kept = corpus_pipeline.keep_one_copy(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted(r.row_key for r in kept.collect()) == sorted([f"own {i}" for i in range(40)] + ["no id", "null", "empty", "blank"])


def test_texts_are_not_shuffled_to_find_copies(spark, docs, tables):
    plan = corpus_pipeline.keep_one_copy(spark, docs, tables)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_one_copy, corpus_pipeline.drop_leaked, corpus_pipeline.mix_sources])
def test_texts_stay_where_they_are_when_keys_are_many(spark, docs, tables, stage):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "hashpartitioning" not in stage(spark, docs, tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_clean_documents_pass(spark, docs, tables):
    leak = spark.read.parquet(f"{tables}/benchmark.parquet").selectExpr("max_by(text, length(text)) as text").first().text
    leaked = spark.createDataFrame([(None, f"see {leak}", "en", "src1", 1, "leak", "x", 9)], SCHEMA)
    kept = corpus_pipeline.drop_leaked(spark, docs.union(leaked), tables)
    assert kept.columns == docs.columns
    assert sorted(r.row_key for r in kept.collect()) == sorted(r.row_key for r in docs.collect())


def test_each_row_is_taken_for_itself(spark, tables):
    rows = [(None, text(i), "en", f"src{i % 2}", 1, f"own {i}", "x", 9) for i in range(60)]
    taken = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), tables).collect()
    words = [sum(60 for r in taken if r.source == s) for s in ("src0", "src1")]
    assert abs(words[0] - 3600 * 5 / 7) <= 60 and abs(words[1] - 3600 * 2 / 7) <= 60


def test_rows_are_picked_as_often_as_wanted(spark):
    rows = spark.range(0, 200_000, 1, 5).withColumn("row_key", F.monotonically_increasing_id())
    wanted = {0: 1, 7: 2, 8: 1, 32767: 1, 32768: 3, 32769: 1, 199_999: 2}
    keys = rows.where(F.col("id").isin(*wanted)).collect()
    copies = [(r.row_key, c) for r in keys for c in range(wanted[r.id])]
    found = bitmaps.picked(rows, F.col("row_key"), spark.createDataFrame(copies, "number long, copy int"))
    assert found.columns == rows.columns and collections.Counter(r.id for r in found.collect()) == wanted


def test_empty_table(spark, docs, tables):
    empty = docs.where("false")
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, empty, tables).collect() == [], name


def test_all_stages(spark, tables):
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == [*spark.read.parquet(f"{tables}/documents.parquet").columns, "shard"]
    assert {r.shard for r in result.select("shard").distinct().collect()} <= set(range(16)) and result.count() > 0
