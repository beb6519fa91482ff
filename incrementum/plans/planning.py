"""Planning views built on matched lift: audience ranking, attribution gap, frequency curve, creative lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, SEGMENT, Study
from incrementum.functions import frequency_band, is_retargeting, ratio
from incrementum.plans.events import window_impressions
from incrementum.plans.lift import pairs_with_spend

SEG = list(SEGMENT)


def audience_ranking(cpa_cmp: DataFrame) -> DataFrame:
    """Rank channel-audiences by reported and by incremental CPA and mark each to scale or cut.

    Audiences whose lift is not positive rank after all others on incremental
    CPA. An audience is scaled when its lift is positive and its incremental
    CPA is at most the portfolio's. The rank windows run over the per-audience
    table, one row per channel and audience.
    """
    g = cpa_cmp.groupBy("channel", "audience_type").agg(
        F.sum("total_spend_eur").alias("spend"),
        F.sum("reported_conversions").alias("_rep"),
        F.sum("incremental_conversions").alias("_inc"),
    )
    g = g.select(
        "channel",
        "audience_type",
        "spend",
        ratio("spend", "_rep").alias("reported_cpa"),
        ratio("spend", "_inc").alias("incremental_cpa"),
        ratio("_inc", "_rep").alias("lift"),
        "_inc",
    )
    everything = Window.partitionBy()
    portfolio = ratio(F.sum("spend").over(everything), F.sum("_inc").over(everything))
    bad = F.when(F.col("lift") > 0, 0).otherwise(1)
    rep_rank = F.rank().over(Window.orderBy(F.col("reported_cpa").asc_nulls_last()))
    inc_rank = F.rank().over(Window.orderBy(bad, F.col("incremental_cpa").asc_nulls_last()))
    out = g.withColumn("_portfolio", portfolio).withColumn("reported_rank", rep_rank.cast("int")).withColumn(
        "incremental_rank", inc_rank.cast("int")
    )
    scale = (F.col("lift") > 0) & (F.col("incremental_cpa") <= F.col("_portfolio"))
    return out.select(
        "channel",
        "audience_type",
        "spend",
        "reported_cpa",
        "incremental_cpa",
        "lift",
        "reported_rank",
        "incremental_rank",
        (F.col("reported_rank") - F.col("incremental_rank")).cast("int").alias("rank_change"),
        F.when(F.coalesce(scale, F.lit(False)), "Scale").otherwise("Cut").alias("decision"),
    )


def attribution_gap(portfolio: DataFrame) -> DataFrame:
    """How many reported conversions the ads did not cause: count, share and CPA gap."""
    one = portfolio.agg(
        F.max(F.when(F.col("measurement_type") == "Reported", F.col("conversions"))).alias("reported_conversions"),
        F.max(F.when(F.col("measurement_type") == "Incremental", F.col("conversions"))).alias("incremental_conversions"),
        F.max(F.when(F.col("measurement_type") == "Reported", F.col("cpa"))).alias("_rep_cpa"),
        F.max(F.when(F.col("measurement_type") == "Incremental", F.col("cpa"))).alias("_inc_cpa"),
    )
    non_inc = F.col("reported_conversions") - F.col("incremental_conversions")
    return one.select(
        "reported_conversions",
        "incremental_conversions",
        non_inc.alias("non_incremental_conversions"),
        ratio(non_inc, "reported_conversions").alias("non_incremental_share"),
        (F.col("_inc_cpa") - F.col("_rep_cpa")).alias("cpa_gap"),
    )


def frequency_curve(mp: DataFrame, treated: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Incremental CVR by frequency band relative to the lowest band, with the peak, for all and for retargeting.

    Each pair takes the impression count of its own exposure row. The
    per-scope windows run over the aggregated table (scopes x bands).
    """
    j = pairs_with_spend(mp, treated).withColumn("freq_band", frequency_band("total_impressions", study.band_edges))
    scopes = F.explode(
        F.when(is_retargeting("audience_type"), F.array(F.lit("all"), F.lit("retargeting"))).otherwise(F.array(F.lit("all")))
    )
    g = j.select(scopes.alias("scope"), "freq_band", "incremental").groupBy("scope", "freq_band").agg(
        F.count("*").alias("pairs"), F.avg("incremental").cast("double").alias("incremental_cvr")
    )
    w = Window.partitionBy("scope")
    base = F.first("incremental_cvr").over(w.orderBy("freq_band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return g.select(
        "scope",
        "freq_band",
        F.col("pairs").cast("long"),
        "incremental_cvr",
        (ratio("incremental_cvr", base) - F.lit(1.0)).alias("change_vs_baseline"),
        (F.col("incremental_cvr") == F.max("incremental_cvr").over(w)).alias("is_peak"),
    )


def dominant_creative(impressions: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Per (user, segment): the creative with most in-window impressions (ties to the smallest name) and its type.

    Two aggregations with map-side combining; no per-user window.
    """
    imp = window_impressions(impressions, study, columns=("user_id", *SEG, "creative"), require_user=True)
    per = imp.groupBy("user_id", *SEG, "creative").agg(F.count("*").alias("n"))
    best = per.groupBy("user_id", *SEG).agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("creative"))).alias("_b"))
    creative = F.col("_b.creative")
    return best.select(
        "user_id",
        *SEG,
        creative.alias("creative"),
        F.substring_index(creative, "_", 1).alias("creative_type"),
    )


def lift_by_dimension(mp: DataFrame, treated: DataFrame, attributes: DataFrame, dimension: str, reference: str) -> DataFrame:
    """Lift and incremental CPA by any attribute of the treated exposure row, with the gap to a reference level.

    `attributes` has user_id, the segment columns and `dimension`; pairs take
    it and their spend from their own exposure row. Nothing is rounded.
    """
    attr = attributes.select(F.col("user_id").alias("treated_user_id"), *SEG, dimension)
    j = pairs_with_spend(mp, treated).join(attr, ["treated_user_id", *SEG], "left")
    g = j.groupBy(dimension).agg(
        F.count("*").alias("matched_pairs"),
        F.avg("treated_converted").cast("double").alias("treated_cvr"),
        F.avg("control_converted").cast("double").alias("control_cvr"),
        F.avg("incremental").cast("double").alias("incremental_cvr"),
        F.sum("total_spend_eur").alias("spend_eur"),
    )
    g = g.withColumn("lift_rate", ratio("incremental_cvr", "treated_cvr"))
    # One row per level, so the reference lookup window is small.
    ref = F.max(F.when(F.col(dimension) == F.lit(reference), F.col("lift_rate"))).over(Window.partitionBy())
    return g.select(
        dimension,
        F.col("matched_pairs").cast("long"),
        "treated_cvr",
        "control_cvr",
        "incremental_cvr",
        "lift_rate",
        "spend_eur",
        ratio("spend_eur", F.col("incremental_cvr") * F.col("matched_pairs")).alias("incremental_cpa"),
        ((F.col("lift_rate") - ref) * F.lit(100.0)).alias("lift_gap_pp"),
    )


def monthly_scorecard(reported: DataFrame, measured: DataFrame) -> DataFrame:
    """Platform-reported performance beside each month's measured effect, per segment and month.

    `measured` holds the extrapolated incremental CPA of every month with that month as its window; a segment without
    pairs in a month has none. `cpa_gap` is what a conversion that the ads caused costs beyond the reported CPA.
    """
    effect = measured.select(*SEG, "month", "matched_pairs", "est_incremental_conversions", "incremental_cpa")
    return reported.join(effect, [*SEG, "month"], "left").select(
        *SEG, "month", "total_spend_eur", "attributed_conversions", "reported_cpa",
        "matched_pairs", "est_incremental_conversions", "incremental_cpa",
        (F.col("incremental_cpa") - F.col("reported_cpa")).alias("cpa_gap"),
    )
