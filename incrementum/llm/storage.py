"""Intermediate tables in the session's shared folder, so that no later step depends on an executor's disk."""

from __future__ import annotations

from pyspark.sql import DataFrame

from incrementum.session import scratch_path, shuffles_removed


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared work folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
