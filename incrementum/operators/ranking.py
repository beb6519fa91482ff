"""Per-group rank cut-offs that do not sort a whole group in one task.

`row_number()` over a user window sends all of a user's rows to one task,
which breaks down when one user holds a large share of the log. To find the
rows ranked above k within each group, rows are counted per (group, time
bucket) - an aggregation with map-side combine - and cumulative bucket counts
locate the single bucket where rank k falls. Rows before it are within the
cut-off and rows after it beyond; only that one bucket's rows are ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incrementum.operators.joins import bounded_broadcast, join_small


def flag_beyond_rank(
    df: DataFrame,
    groups: Sequence[str],
    ts: str,
    tiebreak: str,
    k: int,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Add `beyond_rank`: true for rows ranked after the k-th of their group.

    Rows are ordered by (`ts`, `tiebreak`) ascending within each group.
    """
    g = list(groups)
    width = bucket_seconds * 1_000_000
    rows = df.withColumn("_b", F.floor(F.unix_micros(ts) / F.lit(width)).cast("long"))
    counts = rows.groupBy(*g, "_b").agg(F.count("*").alias("_c"))
    totals = counts.groupBy(*g).agg(F.sum("_c").alias("_n")).where(F.col("_n") > k)
    running = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Only groups with more than k rows can have rows beyond the cut-off.
    located = (
        counts.join(totals.select(*g), g, "left_semi")
        .withColumn("_cum", F.sum("_c").over(running))
        .where((F.col("_cum") >= k) & (F.col("_cum") - F.col("_c") < k))
        .select(*g, F.col("_b").alias("_cut_b"), (F.lit(k) - (F.col("_cum") - F.col("_c"))).alias("_left"))
    )
    flagged = join_small(rows, located, g, "left")
    in_cut = flagged.where(F.col("_b") == F.col("_cut_b"))
    rest = flagged.where(F.col("_cut_b").isNull() | (F.col("_b") != F.col("_cut_b")))
    ranked = in_cut.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*g).orderBy(F.col(ts), F.col(tiebreak)))
    ).withColumn("beyond_rank", F.col("_rn") > F.col("_left"))
    rest = rest.withColumn("beyond_rank", F.coalesce(F.col("_b") > F.col("_cut_b"), F.lit(False)))
    cols = [*df.columns, "beyond_rank"]
    return ranked.select(*cols).unionByName(rest.select(*cols))


def with_position(df: DataFrame, order: Sequence[Column], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add `position`, each row's place from 0 in the order of the whole table.

    The rows are sorted over all tasks. Each task numbers its own, and a table with one row per task tells how many come
    before them. `store` keeps the sorted rows, so that both steps see the same numbers.
    """
    placed = store(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())).withColumn("_task", F.shiftright("_id", 33))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("_task").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    tasks = tasks.select("_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(bounded_broadcast(tasks), "_task").withColumn("position", F.col("_id") + F.col("_shift")).drop("_id", "_task", "_shift")
