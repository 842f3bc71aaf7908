"""Intermediate tables in the folder that every executor reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.sources.tables import new_run_dir


def stored(df: DataFrame, compression: str = "snappy", **options: str | int) -> DataFrame:
    """``df`` written once as Parquet under the session's shared checkpoint
    folder and read back.

    Later steps read the files, so neither a second use nor a lost executor
    computes ``df`` again. The files stay until the folder is emptied. For whole
    texts, ``zstd`` takes a third less room than the default. Further ``options`` go to the writer.
    """
    path = new_run_dir(df.sparkSession, "corpus")
    df.write.options(**options).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
