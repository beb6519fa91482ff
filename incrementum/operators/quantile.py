"""Exact order statistics per group without collecting a group in one place.

An exact median normally needs every value of a group in one buffer or one
sorted partition; with a market that holds a third of all rows that is one
oversized task. Here values are first counted per coarse bucket (a small
table), cumulative counts locate the bucket holding the wanted rank, and only
the rows of that one bucket are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, groups: Sequence[str], value: str, bucket_width: int) -> DataFrame:
    """The lower middle value of a non-NULL integer column per group.

    For n values the result is the ceil(n / 2)-th smallest. `bucket_width` is
    in the column's units; pick it so a bucket holds few rows. Returns one row
    per group: the group columns and `median`.
    """
    g = list(groups)
    vals = df.where(F.col(value).isNotNull()).select(*g, F.col(value).alias("_v"))
    vals = vals.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)).cast("long"))
    counts = vals.groupBy(*g, "_b").agg(F.count("*").alias("_c"))
    by_bucket = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*g)
    located = (
        counts.withColumn("_cum", F.sum("_c").over(by_bucket))
        .withColumn("_n", F.sum("_c").over(whole))
        .withColumn("_k", F.floor((F.col("_n") + F.lit(1)) / F.lit(2)).cast("long"))
        .where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
        .select(*g, "_b", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r"))
    )
    in_bucket = vals.join(located, [*g, "_b"], "inner")
    ranked = in_bucket.withColumn("_rn", F.row_number().over(Window.partitionBy(*g).orderBy("_v")))
    return ranked.where(F.col("_rn") == F.col("_r")).select(*g, F.col("_v").alias("median"))
