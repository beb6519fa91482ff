"""Lift and cost from matched pairs.

Every figure here is an aggregate over the pair table (one row per matched
treated row, with both outcomes), optionally joined back to exposure totals.
The pair table is small next to the event logs - at most one row per treated
user and segment - and every join below is keyed on user and segment.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, SEGMENT, Study
from incrementum.functions import erfc, frequency_band, ratio, round_half_even, round_half_up

SEG = list(SEGMENT)


def _rates(df: DataFrame, pairs_name: str = "matched_pairs") -> list:
    return [
        F.count("*").alias(pairs_name),
        F.avg("treated_converted").cast("double").alias("treated_cvr"),
        F.avg("control_converted").cast("double").alias("control_cvr"),
        F.avg("incremental").cast("double").alias("incremental_cvr"),
    ]


def lift_significance(mp: DataFrame) -> DataFrame:
    """Pooled two-sided two-proportion z-test of treated against control conversions per segment.

    The pairing is ignored, as in the usual two-sample test. When the pooled
    rate is 0 or 1 the test is undefined: z and p are NULL and the flag false.
    """
    g = mp.groupBy(*SEG).agg(
        F.count("*").alias("n"),
        F.sum("treated_converted").cast("double").alias("x_t"),
        F.sum("control_converted").cast("double").alias("x_c"),
    )
    p = (F.col("x_t") + F.col("x_c")) / (F.lit(2.0) * F.col("n"))
    defined = (p > 0) & (p < 1)
    z = F.when(defined, ((F.col("x_t") - F.col("x_c")) / F.col("n")) / F.sqrt(F.lit(2.0) * p * (F.lit(1.0) - p) / F.col("n")))
    out = g.withColumn("z", z).withColumn("p_value", erfc(F.abs(F.col("z")) / F.lit(math.sqrt(2.0))))
    return out.select(
        *SEG,
        F.col("n").cast("long"),
        "z",
        "p_value",
        F.coalesce(F.col("p_value") < F.lit(0.05), F.lit(False)).alias("significant_at_05"),
    )


def segment_lift(mp: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Matched CVRs, incremental CVR, lift rate and significance per segment.

    Rates are rounded to 4 decimals and the lift rate (incremental over
    treated CVR, from unrounded means) to 3, halves to even. The lift rate is
    the share of treated conversions that are incremental, not uplift over
    control; it is NULL when the treated CVR is 0.
    """
    g = mp.groupBy(*SEG).agg(*_rates(mp))
    sig = lift_significance(mp).select(*SEG, F.col("p_value").alias("_p"))
    joined = g.join(sig, SEG, "inner")
    return joined.select(
        *SEG,
        F.col("matched_pairs").cast("long"),
        round_half_even("treated_cvr", 4).alias("treated_cvr"),
        round_half_even("control_cvr", 4).alias("control_cvr"),
        round_half_even("incremental_cvr", 4).alias("incremental_cvr"),
        round_half_even(ratio("incremental_cvr", "treated_cvr"), 3).alias("lift_rate"),
        round_half_even("_p", 4).alias("p_value"),
        F.coalesce(F.col("_p") < F.lit(study.alpha), F.lit(False)).alias("significant_at_05"),
    )


def incremental_cpa(mp: DataFrame, treated: DataFrame, full_key: bool = False) -> DataFrame:
    """Incremental CPA per segment from the spend of matched treated users.

    By default pairs join exposure on user, channel and audience only, as the
    warehouse query did: a user reached in two countries with the same
    channel and audience multiplies the pair. `full_key=True` joins on the
    whole segment, so every pair takes exactly its own row. Rates are rounded
    after computing, halves away from zero; the CPA uses unrounded values and
    is negative when lift is.
    """
    keys = ["user_id", *SEG] if full_key else ["user_id", "channel", "audience_type"]
    spend = treated.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "total_spend_eur")
    cond = [F.col("treated_user_id") == F.col("_t_user_id")] + [F.col(k) == F.col(f"_t_{k}") for k in keys[1:]]
    joined = mp.join(spend, cond, "left")
    g = joined.groupBy(*SEG).agg(*_rates(joined), F.sum("total_spend_eur").alias("_spend"))
    inc_conv = F.col("incremental_cvr") * F.col("matched_pairs")
    return g.select(
        *SEG,
        F.col("matched_pairs").cast("long"),
        round_half_up("treated_cvr", 4).alias("treated_cvr"),
        round_half_up("control_cvr", 4).alias("control_cvr"),
        round_half_up("incremental_cvr", 4).alias("incremental_cvr"),
        round_half_up(ratio("incremental_cvr", "treated_cvr"), 3).alias("lift_rate"),
        round_half_up("_spend", 0).alias("spend_eur"),
        round_half_up(inc_conv, 0).alias("est_incremental_conversions"),
        ratio("_spend", inc_conv).alias("incremental_cpa"),
    )


def incremental_cpa_extrapolated(mp: DataFrame, psm: DataFrame) -> DataFrame:
    """Incremental CPA scaled to all treated rows of a segment, matched or not."""
    t = psm.where(F.col("treatment") == 1).groupBy(*SEG).agg(
        F.count("*").alias("n_treated"), F.sum("total_spend_eur").alias("spend_eur")
    )
    g = mp.groupBy(*SEG).agg(F.count("*").alias("matched_pairs"), F.avg("incremental").cast("double").alias("incremental_cvr"))
    j = g.join(t, SEG, "inner")
    est = F.col("incremental_cvr") * F.col("n_treated")
    return j.select(
        *SEG,
        F.col("n_treated").cast("long"),
        F.col("matched_pairs").cast("long"),
        "incremental_cvr",
        "spend_eur",
        est.alias("est_incremental_conversions"),
        ratio("spend_eur", est).alias("incremental_cpa"),
    )


def portfolio_comparison(any_touch: DataFrame, mp: DataFrame, treated: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Two rows: platform-reported totals and matched incremental totals, with CPA and ROAS.

    The incremental row joins pairs to exposure on user alone, so a user's
    pair repeats once per segment the user was reached in; revenue is
    incremental conversions times the average order value.
    """
    reported = any_touch.select(
        F.lit("Reported").alias("measurement_type"),
        F.col("total_spend").cast("double").alias("total_spend"),
        F.col("reported_conversions").cast("double").alias("conversions"),
        F.col("reported_revenue").cast("double").alias("revenue"),
    )
    spend = treated.select(F.col("user_id").alias("_t_user_id"), "total_spend_eur")
    joined = mp.join(spend, F.col("treated_user_id") == F.col("_t_user_id"), "left")
    incremental = joined.agg(
        F.sum("total_spend_eur").alias("total_spend"), F.sum("incremental").cast("double").alias("conversions")
    ).select(
        F.lit("Incremental").alias("measurement_type"),
        "total_spend",
        "conversions",
        (F.col("conversions") * F.lit(study.aov)).alias("revenue"),
    )
    both = reported.unionByName(incremental)
    return both.select(
        "measurement_type",
        "total_spend",
        "conversions",
        "revenue",
        ratio("total_spend", "conversions").alias("cpa"),
        ratio("revenue", "total_spend").alias("roas"),
    )


def _lift_columns() -> list:
    return [ratio("incremental_cvr", "treated_cvr").alias("lift_rate")]


def frequency_lift(mp: DataFrame, treated: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Unrounded lift by the treated user's frequency band.

    Pairs join exposure on user alone, so a pair repeats once per segment of
    its treated user, each time with that segment's impression count.
    """
    t = treated.select(F.col("user_id").alias("_t_user_id"), "total_impressions")
    j = mp.join(t, F.col("treated_user_id") == F.col("_t_user_id"), "inner").withColumn(
        "freq_band", frequency_band("total_impressions", study.band_edges)
    )
    g = j.groupBy("freq_band").agg(*_rates(j, "pairs"))
    return g.select("freq_band", F.col("pairs").cast("long"), "treated_cvr", "control_cvr", "incremental_cvr", *_lift_columns())


def lift_matrix(seg_lift: DataFrame) -> DataFrame:
    """Audience by country lift: the plain mean over channels of the rounded segment lift, NULLs skipped."""
    return seg_lift.groupBy("audience_type", "country").agg(F.avg("lift_rate").alias("lift_rate"))


def segment_spend(psm: DataFrame) -> DataFrame:
    """Spend of all treated rows per segment, matched or not."""
    return psm.where(F.col("treatment") == 1).groupBy(*SEG).agg(F.sum("total_spend_eur").alias("total_spend_eur"))


def cpa_comparison(seg_lift: DataFrame, seg_spend: DataFrame) -> DataFrame:
    """Reported against incremental CPA per segment, from rounded rates and all treated spend."""
    j = seg_lift.join(seg_spend, SEG, "inner")
    inc = F.col("incremental_cvr") * F.col("matched_pairs")
    rep = F.col("treated_cvr") * F.col("matched_pairs")
    return j.select(
        *SEG,
        "matched_pairs",
        "treated_cvr",
        "incremental_cvr",
        "lift_rate",
        "total_spend_eur",
        inc.alias("incremental_conversions"),
        rep.alias("reported_conversions"),
        ratio("total_spend_eur", inc).alias("incremental_cpa"),
        ratio("total_spend_eur", rep).alias("reported_cpa"),
        F.concat(F.col("channel"), F.lit(" · "), F.regexp_replace("audience_type", "_", " ")).alias("segment_label"),
    )


def pairs_with_spend(mp: DataFrame, treated: DataFrame) -> DataFrame:
    """Each pair with total_spend_eur and total_impressions of its own exposure row (full key)."""
    t = treated.select(
        F.col("user_id").alias("treated_user_id"), *SEG, "total_spend_eur", "total_impressions"
    )
    return mp.join(t, ["treated_user_id", *SEG], "left")


def channel_incremental_cpa(mp: DataFrame, treated: DataFrame) -> DataFrame:
    """Incremental and reported CPA by channel from matched pairs; nothing rounded."""
    j = pairs_with_spend(mp, treated)
    g = j.groupBy("channel").agg(
        F.count("*").alias("matched_pairs"),
        F.sum("total_spend_eur").alias("spend_eur"),
        F.sum("incremental").cast("long").alias("incremental_conversions"),
        F.sum("treated_converted").cast("long").alias("treated_conversions"),
    )
    return g.select(
        "channel",
        F.col("matched_pairs").cast("long"),
        "spend_eur",
        "incremental_conversions",
        ratio("spend_eur", "incremental_conversions").alias("incremental_cpa"),
        "treated_conversions",
        ratio("spend_eur", "treated_conversions").alias("reported_cpa"),
    )


def audience_lift(mp: DataFrame) -> DataFrame:
    """Lift by audience with pairs pooled over channels and countries; nothing rounded."""
    g = mp.groupBy("audience_type").agg(*_rates(mp))
    return g.select(
        "audience_type", F.col("matched_pairs").cast("long"), "treated_cvr", "control_cvr", "incremental_cvr", *_lift_columns()
    )
