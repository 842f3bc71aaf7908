"""Session settings for running the jobs at scale.

Two kinds: settings the jobs' results depend on (they are Spark's defaults,
pinned so that a changed default cannot change a result), and settings that
size the work for a large cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Results depend on these.
SEMANTIC_SETTINGS = {
    # Integer overflow in a quantity total fails the job instead of wrapping.
    "spark.sql.ansi.enabled": "true",
    # A wrongly typed JSON field nulls that field alone, not the whole record.
    "spark.sql.json.enablePartialResults": "true",
}

# Scale: adaptive execution re-plans shuffles from their real sizes, splits
# skewed partitions and merges small ones; large scan splits keep task
# counts sane; RocksDB keeps streaming state off the JVM heap.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def shuffle_partitions(total_cores: int) -> int:
    """Initial shuffle partitions: a few per core; adaptive execution merges
    the small ones once it sees the real sizes."""
    return max(200, 3 * total_cores)


def configure(builder: SparkSession.Builder, total_cores: int | None = None) -> SparkSession.Builder:
    """Apply the semantic and scale settings to a session builder."""
    for key, value in {**SEMANTIC_SETTINGS, **SCALE_SETTINGS}.items():
        builder = builder.config(key, value)
    if total_cores:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions(total_cores)))
    return builder
