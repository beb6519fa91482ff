"""Diagnostics of the matched sample: covariate balance and common support."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, SEGMENT, Study
from incrementum.functions import ratio

log = logging.getLogger("incrementum")
SEG = list(SEGMENT)

BALANCE_FEATURES = ("n_prior_purchases", "n_organic_sessions_30d", "days_since_last_visit", "email_subscriber")


def _long(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """(treatment, feature, value) with booleans as 1/0 and NULLs kept (skipped by the aggregates)."""
    cols = [F.col(f).cast("int").cast("double").alias(f) if f == "email_subscriber" else F.col(f).cast("double").alias(f) for f in features]
    wide = rows.select(*[c for c in rows.columns if c in ("stage", "treatment")], *cols)
    ids = [c for c in ("stage", "treatment") if c in wide.columns]
    return wide.unpivot(ids, list(features), "feature", "value")


def _smd_columns(group: Sequence[str]) -> list:
    return [
        F.avg(F.when(F.col("treatment") == 1, F.col("value"))).alias("mean_treated"),
        F.avg(F.when(F.col("treatment") == 0, F.col("value"))).alias("mean_control"),
        F.var_samp(F.when(F.col("treatment") == 1, F.col("value"))).alias("_var_t"),
        F.var_samp(F.when(F.col("treatment") == 0, F.col("value"))).alias("_var_c"),
        F.count(F.when(F.col("treatment") == 1, F.col("value"))).alias("_n_t"),
        F.count(F.when(F.col("treatment") == 0, F.col("value"))).alias("_n_c"),
    ]


def _smd_value() -> F.Column:
    den = F.sqrt((F.col("_var_t") + F.col("_var_c")) / F.lit(2.0))
    defined = (F.col("_n_t") >= 2) & (F.col("_n_c") >= 2)
    return F.when(defined, F.when(den == 0, F.lit(0.0)).otherwise((F.col("mean_treated") - F.col("mean_control")) / den))


def smd(psm: DataFrame, features: Sequence[str] = BALANCE_FEATURES) -> DataFrame:
    """Standardised mean difference of each feature, treated against control, with sample variances.

    0.0 when the pooled variance is 0; NULL when an arm has fewer than two
    non-NULL values. NULLs are skipped.
    """
    g = _long(psm, features).groupBy("feature").agg(*_smd_columns(["feature"]))
    return g.select("feature", "mean_treated", "mean_control", _smd_value().alias("smd"))


def matched_rows(psm: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both sides of each pair as modelling rows: the treated row by user and segment, the control row by user.

    A control matched in several segments appears once per pair.
    """
    t = psm.where(F.col("treatment") == 1)
    c = psm.where(F.col("treatment") == 0).drop(*SEG).withColumnRenamed("user_id", "control_user_id")
    t_side = pairs.select(F.col("treated_user_id").alias("user_id"), *SEG).join(t, ["user_id", *SEG], "inner")
    c_side = pairs.select("control_user_id").join(c, "control_user_id", "inner")
    cols = ["treatment", *BALANCE_FEATURES]
    return t_side.select(*cols).unionByName(c_side.select(*cols))


def balance_report(psm: DataFrame, pairs: DataFrame, study: Study = DEFAULT, features: Sequence[str] = BALANCE_FEATURES) -> DataFrame:
    """SMD before and after matching per feature, passing when |SMD after| < the limit.

    Both stages are computed in one aggregation over a stage-labelled union.
    """
    before = psm.select("treatment", *features).withColumn("stage", F.lit("before"))
    after = matched_rows(psm, pairs).select("treatment", *features).withColumn("stage", F.lit("after"))
    g = _long(before.unionByName(after), features).groupBy("stage", "feature").agg(*_smd_columns(["stage", "feature"]))
    per = g.select("stage", "feature", _smd_value().alias("smd"))
    wide = per.groupBy("feature").agg(
        F.max(F.when(F.col("stage") == "before", F.col("smd"))).alias("smd_before"),
        F.max(F.when(F.col("stage") == "after", F.col("smd"))).alias("smd_after"),
    )
    return wide.withColumn(
        "balance_achieved", F.coalesce(F.abs(F.col("smd_after")) < F.lit(study.balance_limit), F.lit(False))
    )


def warn_on_imbalance(report: DataFrame) -> list[str]:
    """Log a warning for every feature that failed balance; returns their names.

    The report has one row per feature, so collecting it is bounded.
    """
    failed = [r["feature"] for r in report.where(~F.col("balance_achieved")).select("feature").collect()]
    for f in failed:
        log.warning("covariate %s is not balanced after matching (|SMD| >= limit or undefined)", f)
    return failed


def score_histogram(psm: DataFrame, pairs: DataFrame, score: F.Column, bins: int = 40) -> DataFrame:
    """Common-support table: score density per arm before and after matching.

    Each of the four series has `bins` equal-width bins from its own minimum to
    its maximum (widened by 0.5 each way when they are equal), closed on the
    left and the last also on the right, as NumPy draws them. Empty bins are
    included; density = n / (series count * bin width).
    """
    before = psm.select(F.lit("before").alias("stage"), F.col("treatment").cast("int").alias("treatment"), score.alias("v"))
    after = pairs.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("treatment"), F.col("treated_ps").alias("v")),
                F.struct(F.lit(0).alias("treatment"), F.col("control_ps").alias("v")),
            )
        ).alias("s")
    ).select(F.lit("after").alias("stage"), "s.treatment", "s.v")
    values = before.unionByName(after).where(F.col("v").isNotNull())
    stats = values.groupBy("stage", "treatment").agg(F.min("v").alias("_min"), F.max("v").alias("_max"), F.count("*").alias("_n"))
    same = F.col("_min") == F.col("_max")
    stats = stats.select(
        "stage",
        "treatment",
        "_n",
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    # At most four rows (two stages x two arms) by construction.
    stats = F.broadcast(stats)

    def edge(k: F.Column) -> F.Column:
        """The k-th bin edge, lo + k * step, with the last edge exactly the maximum."""
        return F.when(k == F.lit(bins), F.col("_hi")).otherwise(F.col("_lo") + k.cast("double") * F.col("_step"))

    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("_lo")) / F.col("_step")).cast("int") + 1, F.lit(1)), F.lit(bins))
    binned = values.join(stats, ["stage", "treatment"], "inner").withColumn("_g", guess)
    # Correct the arithmetic guess against the exact edges.
    fixed = (
        F.when((F.col("_g") > 1) & (F.col("v") < edge(F.col("_g") - 1)), F.col("_g") - 1)
        .when((F.col("_g") < bins) & (F.col("v") >= edge(F.col("_g"))), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = binned.withColumn("bin", fixed).groupBy("stage", "treatment", "bin").agg(F.count("*").alias("n"))
    grid = stats.select("stage", "treatment", "_n", "_lo", "_hi", "_step", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, ["stage", "treatment", "bin"], "left")
    lo = edge(F.col("bin") - 1)
    hi = edge(F.col("bin"))
    return full.select(
        "stage",
        F.col("treatment").cast("int"),
        F.col("bin").cast("int"),
        lo.alias("bin_lo"),
        hi.alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        ratio(F.coalesce(F.col("n"), F.lit(0)), F.col("_n") * (hi - lo)).alias("density"),
    )
