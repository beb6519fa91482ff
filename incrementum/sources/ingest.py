"""Batch loads of raw event files into clean tables partitioned by event date.

Each load checks the stored schema against the declaration, sends rows that
lack an id or an event time to a quarantine table, keeps each id once and
writes the result partitioned by the UTC date of the event. A load replaces the
table and its quarantine `<table>_rejected` under the target folder: it writes
new versions that become current when they are complete, so a rerun neither
appends nor deletes earlier output.

The write is planned with one shuffle: rows are range-partitioned on
(event_date, id), which both clusters the copies of an id for de-duplication
and gives each task a contiguous slice of one or two days, so the number and
size of output files stay balanced even on burst days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incrementum.functions import utc_date
from incrementum.sources.tables import read_source, replace_table


def split_rejected(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every required column present, the other rows)."""
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)


def dedupe_by_date(df: DataFrame, id_col: str, ts_col: str) -> DataFrame:
    """Add event_date and keep one row per id, clustered for a date-partitioned write."""
    cols = [c for c in df.columns if c != id_col]
    dated = df.withColumn("event_date", utc_date(ts_col))
    ranged = dated.repartitionByRange("event_date", id_col)
    # The range partitioning already clusters (event_date, id), so this
    # aggregate adds no exchange of its own.
    once = ranged.groupBy("event_date", id_col).agg(*[F.any_value(c).alias(c) for c in cols])
    return once.select(*df.columns, "event_date")


def ingest_events(
    spark: SparkSession,
    root: str,
    table: str,
    id_col: str,
    ts_col: str,
    required: Sequence[str],
    target_root: str,
) -> DataFrame:
    """Load one event table: check schema, quarantine, de-duplicate, replace by event date, read back."""
    raw = read_source(spark, root, table, checked=True)
    good, bad = split_rejected(raw, required)
    replace_table(bad, target_root, f"{table}_rejected")
    clean = dedupe_by_date(good, id_col, ts_col)
    path = replace_table(clean, target_root, table, ["event_date"])
    return spark.read.schema(clean.schema).parquet(path).select(*good.columns, "event_date")


def ingest_impressions(spark: SparkSession, root: str, target_root: str) -> DataFrame:
    return ingest_events(spark, root, "impressions", "impression_id", "impression_ts", ["impression_id", "impression_ts"], target_root)


def ingest_conversions(spark: SparkSession, root: str, target_root: str) -> DataFrame:
    required = ["conversion_id", "user_id", "conversion_ts"]
    return ingest_events(spark, root, "conversions", "conversion_id", "conversion_ts", required, target_root)


def ingest_site_sessions(spark: SparkSession, root: str, target_root: str) -> DataFrame:
    return ingest_events(spark, root, "site_sessions", "session_id", "session_ts", ["session_id", "session_ts"], target_root)


# Reference SQL -----------------------------------------------------------------
# Plain SQL over tables named like the inputs; the tests run it on DuckDB and
# compare rows with the loads above.

INGEST_IMPRESSIONS_SQL = """SELECT DISTINCT impression_id, user_id, channel, audience_type, creative, country,
       impression_ts, received_ts, spend_eur, CAST(timezone('UTC', impression_ts) AS DATE) AS event_date
FROM impressions WHERE impression_id IS NOT NULL AND impression_ts IS NOT NULL"""

INGEST_CONVERSIONS_SQL = """SELECT DISTINCT conversion_id, user_id, conversion_ts, received_ts, revenue_eur, is_first_purchase,
       CAST(timezone('UTC', conversion_ts) AS DATE) AS event_date
FROM conversions WHERE conversion_id IS NOT NULL AND user_id IS NOT NULL AND conversion_ts IS NOT NULL"""

INGEST_SITE_SESSIONS_SQL = """SELECT DISTINCT session_id, user_id, session_ts, device_type, landing_url,
       CAST(timezone('UTC', session_ts) AS DATE) AS event_date
FROM site_sessions WHERE session_id IS NOT NULL AND session_ts IS NOT NULL"""
