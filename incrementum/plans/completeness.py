"""How complete a month's logs are on each day after the month has ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incrementum.functions import exact_amount, month_start, ratio

DAY_US = 86_400_000_000


def _arrivals(log: DataFrame, source: str, id_col: str, ts_col: str, value_col: str) -> DataFrame:
    """Events and value of one log by month and the first day after month end by which they had arrived.

    Copies of an event are equal in all four columns, so they are dropped by hashing.
    """
    events = log.select(id_col, ts_col, "received_ts", value_col).distinct()
    month = month_start(ts_col)
    month_end = F.unix_date(F.add_months(month, 1)).cast("long") * F.lit(DAY_US)
    day = F.greatest(F.lit(0), F.floor((F.unix_micros("received_ts") - month_end) / F.lit(DAY_US)).cast("int") + 1)
    return events.groupBy(F.lit(source).alias("source"), month.alias("month"), day.alias("day")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum(exact_amount(value_col)), F.lit(0)).cast("decimal(38,18)").alias("value")
    )


def reporting_completeness(impressions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Share of each month's impressions and conversions, and of their value, that had arrived by each day after its end.

    Day 0 is the end of the month and always listed, later days only when more events had arrived than the day before.
    Missing amounts count as 0; a share of a zero total is NULL. The windows run over one row per month and day.
    """
    arrived = _arrivals(impressions, "impressions", "impression_id", "impression_ts", "spend_eur").unionByName(
        _arrivals(conversions, "conversions", "conversion_id", "conversion_ts", "revenue_eur")
    )
    nothing = F.struct(F.lit(0).alias("day"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(38,18)").alias("value"))
    listed = arrived.select("source", "month", F.explode(F.array(F.struct("day", "n", "value"), nothing)).alias("_a")).select("source", "month", "_a.*")
    by_day = listed.groupBy("source", "month", "day").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    whole = Window.partitionBy("source", "month")
    so_far = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_day.select(
        "source",
        "month",
        F.col("day").alias("day_after_month_end"),
        F.sum("n").over(so_far).alias("events"),
        F.sum("value").over(so_far).cast("double").alias("value_eur"),
        ratio(F.sum("n").over(so_far), F.sum("n").over(whole)).alias("events_share"),
        ratio(F.sum("value").over(so_far), F.sum("value").over(whole)).alias("value_share"),
    )


# Reference SQL -----------------------------------------------------------------
# Plain SQL over tables named like the inputs; the tests run it on DuckDB and
# compare rows with the job above.

REPORTING_COMPLETENESS_SQL = """WITH events AS (
    SELECT 'impressions' AS source, timezone('UTC', impression_ts) AS ts, timezone('UTC', received_ts) AS received, spend_eur AS value
    FROM (SELECT DISTINCT impression_id, impression_ts, received_ts, spend_eur FROM impressions)
    UNION ALL
    SELECT 'conversions', timezone('UTC', conversion_ts), timezone('UTC', received_ts), revenue_eur
    FROM (SELECT DISTINCT conversion_id, conversion_ts, received_ts, revenue_eur FROM conversions)
), late AS (
    SELECT source, CAST(date_trunc('month', ts) AS DATE) AS month, COALESCE(value, 0) AS value,
           received - (date_trunc('month', ts) + INTERVAL 1 MONTH) AS delay
    FROM events
), days AS (SELECT source, month, UNNEST(range(0, 400)) AS day FROM (SELECT DISTINCT source, month FROM late)
), by_day AS (
    SELECT d.source, d.month, d.day, COUNT(*) FILTER (WHERE l.delay < to_days(CAST(d.day AS INTEGER))) AS events,
           COALESCE(SUM(l.value) FILTER (WHERE l.delay < to_days(CAST(d.day AS INTEGER))), 0) AS value_eur,
           COUNT(*) AS n, SUM(l.value) AS total
    FROM days d JOIN late l USING (source, month) GROUP BY 1, 2, 3
)
SELECT source, month, CAST(day AS INTEGER) AS day_after_month_end, events, value_eur, events / n AS events_share,
       CASE WHEN total <> 0 THEN value_eur / total END AS value_share
FROM by_day
QUALIFY day = 0 OR events > LAG(events) OVER (PARTITION BY source, month ORDER BY day)"""
