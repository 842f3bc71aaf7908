"""A file-backed stand-in for the order topic, and streams over tables.

A folder of Parquet files with the topic record envelope behaves like the
topic for Structured Streaming: the file source picks up each new file
once, and its checkpoint records which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiffin.operators.encode import as_topic_records
from tiffin.schemas import RAW_SCHEMA


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any storage that Spark reads, is a single file."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return storage.exists(target) and storage.getFileStatus(target).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The source streams folders and globs. A single file is given as a glob
    that matches only that file (its last character as a one-letter class),
    which needs a path free of glob characters.
    """
    if _is_file(spark, path):
        if any(c in path for c in "*?[]{}\\"):
            raise ValueError(f"stream a folder instead of a file whose path has glob characters: {path}")
        return f"{path[:-1]}[{path[-1]}]"
    return path


BATCH_BYTES = 1 << 40
"""Bytes of new files that one micro-batch reads, about; a backlog takes several."""


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of Parquet files at ``path`` (a folder, a file or a glob) not yet
    read by this stream, including a table written by a file sink, which is
    read through the sink's commit log. Each micro-batch takes at most
    ``max_files_per_trigger`` files or, by default, about ``BATCH_BYTES``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(stream_path(spark, path))


def read_record_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Topic records from Parquet files at ``path``, as a stream."""
    return read_parquet_stream(spark, path, RAW_SCHEMA, max_files_per_trigger)


def append_records(records: DataFrame, path: str) -> None:
    """Publish topic records to a file-backed topic (one new set of files)."""
    records.write.mode("append").parquet(path)


class FileTopic:
    """A file-backed topic: each publish appends keyless records with the
    raw table's envelope under ``path``."""

    def __init__(self, path: str, topic: str = "restaurant-sales"):
        self.path = path
        self.topic = topic

    def publish(self, messages: DataFrame) -> None:
        append_records(as_topic_records(messages, self.topic), self.path)
