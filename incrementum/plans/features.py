"""Design matrices for the propensity models.

Category levels are numbered in a table that rows are joined to, and never come to the driver, so a column may have any
number of levels. The model reads them as sparse vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incrementum.config import SEGMENT
from incrementum.operators.joins import join_small
from incrementum.plans.cohorts import PSM_DATASET_CTE
from incrementum.plans.matching import materialize

KEY = ["user_id", *SEGMENT]
NUMERIC = ("n_prior_purchases", "n_organic_sessions_30d", "days_since_last_visit")
ONE_HOT = ("age_group", "device_type", "loyalty_tier", "category_affinity", "country")
ORDINAL = ("country", "age_group", "device_type", "loyalty_tier", "category_affinity")


def _filled(column: str, fill: str | None) -> Column:
    return F.col(column) if fill is None else F.coalesce(F.col(column), F.lit(fill))


def level_codes(df: DataFrame, columns: Sequence[str], fill: str | None = None) -> DataFrame:
    """Every distinct value (column, level, code), numbered from 0 per column in ascending code-point order.

    NULL has no level unless `fill` stands for it. The levels are sorted over all tasks; each task numbers its own and
    starts where the tasks before it end.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _filled(c, fill).alias("level")) for c in columns]))
    levels = df.select(values.alias("_v")).select("_v.*").where(F.col("level").isNotNull()).distinct()
    levels = materialize(levels.orderBy("column", "level").withColumn("_id", F.monotonically_increasing_id()))
    levels = levels.withColumn("_task", F.shiftright("_id", 33))
    earlier = Window.partitionBy("column").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = levels.groupBy("column", "_task").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    tasks = tasks.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return join_small(levels, tasks, ["column", "_task"]).select("column", "level", (F.col("_start") + F.col("_id") - F.col("_first")).alias("code"))


def with_codes(df: DataFrame, levels: DataFrame, columns: Sequence[str], fill: str | None = None) -> DataFrame:
    """Add `<column>_enc`, the code of each column's value in `levels`; NULL where it has none."""
    for c in columns:
        codes = levels.where(F.col("column") == c).select(F.col("level").alias("_level"), F.col("code").cast("int").alias(f"{c}_enc"))
        df = join_small(df, codes, _filled(c, fill) == F.col("_level"), "left").drop("_level")
    return df


def plain_columns() -> list[Column]:
    """The three counts with NULL as 0 and the email flag as 1/0 (NULL as 0)."""
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in NUMERIC]
    return [*counts, F.coalesce(F.col("email_subscriber").cast("int"), F.lit(0)).cast("double").alias("email_subscriber")]


def one_hot_features(psm: DataFrame) -> DataFrame:
    """The design matrix in long form: one row per modelling row and feature.

    The plain columns, and for each categorical one dummy per level except the first; a NULL category is 0 in all its
    dummies.
    """
    names = [*NUMERIC, "email_subscriber"]
    values = psm.select(*KEY, F.array(*plain_columns()).alias("_v")).select(*KEY, F.posexplode("_v").alias("_i", "value"))
    plain = values.select(*KEY, F.element_at(F.array(*map(F.lit, names)), F.col("_i") + 1).alias("feature"), "value")
    dummies = level_codes(psm, ONE_HOT).where("code > 0").select("column", "level")
    own = psm.select(*KEY, F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("own")) for c in ONE_HOT])).alias("_v"))
    marked = join_small(own.select(*KEY, "_v.*"), dummies, ["column"])
    same = F.when(F.col("own") == F.col("level"), 1.0).otherwise(0.0)
    return plain.unionByName(marked.select(*KEY, F.concat_ws("_", "column", "level").alias("feature"), same.alias("value")))


def standardise_features(long: DataFrame) -> DataFrame:
    """(value - mean) / population SD per feature over all rows; value - mean when the SD is 0.

    Moments are one aggregate per feature (a row per feature), joined back by
    feature name.
    """
    moments = long.groupBy("feature").agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd"))
    j = join_small(long, moments, ["feature"])
    scaled = F.when(F.col("_sd") == 0, F.col("value") - F.col("_mean")).otherwise((F.col("value") - F.col("_mean")) / F.col("_sd"))
    return j.select(*KEY, "feature", scaled.alias("value"))


def one_hot_design(psm: DataFrame) -> tuple[DataFrame, int]:
    """The one-hot design matrix as sparse vectors `_x`, each feature divided by its population SD, and their length.

    Means are not subtracted, which would fill the vectors: they only move the model's unpenalised intercept.
    """
    levels = level_codes(psm, ONE_HOT)
    sizes = {r["column"]: r["count"] for r in levels.groupBy("column").count().collect()}
    used = [c for c in ONE_HOT if sizes.get(c, 0) > 1]
    # The encoder leaves out the highest index, which therefore stands for the first level and for NULL.
    index = [F.coalesce(sizes[c] - 1 - F.col(f"{c}_enc"), F.lit(sizes[c] - 1)).cast("double").alias(f"_i_{c}") for c in used]
    table = with_codes(psm, levels, used).select(*KEY, "treatment", *plain_columns(), *index)
    dummies = [f"_d_{c}" for c in used]
    if used:
        table = OneHotEncoder(inputCols=[f"_i_{c}" for c in used], outputCols=dummies).fit(table).transform(table)
    table = VectorAssembler(inputCols=[*NUMERIC, "email_subscriber", *dummies], outputCol="_raw_x").transform(table)
    table = materialize(table.select(*KEY, "treatment", "_raw_x"))
    moments = table.select(Summarizer.metrics("std", "count").summary(F.col("_raw_x")).alias("m")).first()["m"]
    sd = moments["std"].toArray() * np.sqrt(1 - 1 / max(moments["count"], 1))
    scale = ElementwiseProduct(scalingVec=Vectors.dense(1 / np.where(sd > 0, sd, 1)), inputCol="_raw_x", outputCol="_x")
    return scale.transform(table).drop("_raw_x"), len(sd)


def ordinal_features(psm: DataFrame) -> DataFrame:
    """0-based codes of five categoricals among their distinct values (NULL as 'unknown'), as the demo model uses them."""
    return with_codes(psm, level_codes(psm, ORDINAL, "unknown"), ORDINAL, "unknown").select(*KEY, *[f"{c}_enc" for c in ORDINAL])


# Reference SQL -----------------------------------------------------------------
# Plain SQL over tables named like the inputs, default parameters; the tests
# run it on DuckDB and compare rows with the jobs above.

ORDINAL_FEATURES_SQL = f"""WITH {PSM_DATASET_CTE.strip()}
SELECT p.user_id, p.channel, p.audience_type, p.country,
       CAST((SELECT COUNT(DISTINCT COALESCE(q.country, 'unknown')) FROM psm q WHERE COALESCE(q.country, 'unknown') < COALESCE(p.country, 'unknown')) AS INTEGER) AS country_enc,
       CAST((SELECT COUNT(DISTINCT COALESCE(q.age_group, 'unknown')) FROM psm q WHERE COALESCE(q.age_group, 'unknown') < COALESCE(p.age_group, 'unknown')) AS INTEGER) AS age_group_enc,
       CAST((SELECT COUNT(DISTINCT COALESCE(q.device_type, 'unknown')) FROM psm q WHERE COALESCE(q.device_type, 'unknown') < COALESCE(p.device_type, 'unknown')) AS INTEGER) AS device_type_enc,
       CAST((SELECT COUNT(DISTINCT COALESCE(q.loyalty_tier, 'unknown')) FROM psm q WHERE COALESCE(q.loyalty_tier, 'unknown') < COALESCE(p.loyalty_tier, 'unknown')) AS INTEGER) AS loyalty_tier_enc,
       CAST((SELECT COUNT(DISTINCT COALESCE(q.category_affinity, 'unknown')) FROM psm q WHERE COALESCE(q.category_affinity, 'unknown') < COALESCE(p.category_affinity, 'unknown')) AS INTEGER) AS category_affinity_enc
FROM psm p"""
