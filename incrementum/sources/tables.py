"""Scanning the input tables against their declared schemas."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from incrementum.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared column types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or stored with another type.

    Timestamps stored with or without a zone both read as instants in UTC.
    Extra stored columns are allowed; the scan prunes them.
    """
    have = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{name}: column {f.name} is missing")
        got = have[f.name]
        ok = got == f.dataType or (
            isinstance(f.dataType, T.TimestampType) and isinstance(got, T.TimestampNTZType)
        )
        if not ok:
            raise SchemaMismatch(f"{name}: column {f.name} is {got.simpleString()}, expected {f.dataType.simpleString()}")


def read_source(spark: SparkSession, root: str, name: str, checked: bool = False) -> DataFrame:
    """Scan one input table with its declared schema.

    The scan is lazy; filters and column selections applied later are pushed
    into the Parquet reader. With `checked=True` the stored footer schema is
    compared with the declaration first.
    """
    path = table_path(root, name)
    declared = TABLES[name]
    if checked:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored modelling table (psm_dataset) from Parquet."""
    return spark.read.parquet(path)


# Versioned result tables --------------------------------------------------------
# A result is replaced by writing a new version beside the old ones; readers take
# the newest complete version. Nothing is deleted, so a reader that started on
# the previous version finishes on it, and a failed write leaves the current
# version in place.


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete versions (those with a _SUCCESS marker) of a table folder, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def replace_table(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> str:
    """Store `df` as the new current version of table `name` under `root`; returns its path.

    Versions are named by UTC write time (microseconds) plus a random suffix,
    so they sort in write order and two writers never share a folder.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root.rstrip('/')}/{name}/version={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest complete version of table `name` under `root`."""
    table_dir = f"{root.rstrip('/')}/{name}"
    versions = _versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    return spark.read.parquet(f"{table_dir}/{versions[-1]}")
