"""Cleaned event logs: window filter, column pruning and de-duplication.

Repeated deliveries and postbacks are exact copies that share an id, so each
log is de-duplicated on its id. That shuffle is keyed on a near-unique id and
therefore spreads evenly, even when one user holds a large share of the rows;
later aggregations by user then run with map-side partial aggregation, which
collapses a heavy user's rows before they cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, Study
from incrementum.functions import in_window


def window_impressions(
    impressions: DataFrame,
    study: Study = DEFAULT,
    columns: Sequence[str] = ("user_id", "channel", "audience_type", "country", "impression_ts", "spend_eur"),
    require_user: bool = False,
) -> DataFrame:
    """In-window impressions, one row per impression_id, with only `columns`.

    The window predicate and the column list reach the Parquet scan.
    """
    cols = ["impression_id", *[c for c in columns if c != "impression_id"]]
    df = impressions.where(in_window("impression_ts", study.window_start, study.window_end))
    if require_user:
        df = df.where(F.col("user_id").isNotNull())
    return df.select(*cols).dropDuplicates(["impression_id"])


def window_conversions(
    conversions: DataFrame,
    study: Study = DEFAULT,
    columns: Sequence[str] = ("user_id", "conversion_ts", "revenue_eur"),
    require_user: bool = True,
) -> DataFrame:
    """In-window conversions, one row per conversion_id, with only `columns`."""
    cols = ["conversion_id", *[c for c in columns if c != "conversion_id"]]
    df = conversions.where(in_window("conversion_ts", study.window_start, study.window_end))
    if require_user:
        df = df.where(F.col("user_id").isNotNull())
    return df.select(*cols).dropDuplicates(["conversion_id"])


def all_conversions(
    conversions: DataFrame, start: datetime, end: datetime, columns: Sequence[str] = ("user_id", "conversion_ts", "revenue_eur")
) -> DataFrame:
    """Conversions with a user between two inclusive instants, which may reach beyond the window, once per id."""
    cols = ["conversion_id", *[c for c in columns if c != "conversion_id"]]
    return conversions.where(F.col("user_id").isNotNull() & in_window("conversion_ts", start, end)).select(*cols).dropDuplicates(["conversion_id"])


def converters(conversions: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Distinct users with at least one in-window conversion, as (user_id, converted=1)."""
    return (
        conversions.where(in_window("conversion_ts", study.window_start, study.window_end))
        .where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("converted", F.lit(1))
    )
