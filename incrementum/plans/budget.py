"""Budget scenarios: project incremental conversions and CPA under planned audience budgets.

Inputs are two small tables - one row per segment with its lift and spend,
and the plans - so the scenario x segment grid is bounded by the number of
plans times the number of segments. The response model is the one the study
uses: incremental conversions scale with spend, capped at `scale_cap` times
the current level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, SEGMENT, Study
from incrementum.functions import is_retargeting, ratio
from incrementum.operators.joins import bounded_broadcast

SEG = list(SEGMENT)


def load_budget_plans(plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable plans, rejected rows).

    A plan row is usable when new_spend_eur is present and not negative. Of
    repeated (scenario, audience) rows the latest created_ts wins, taken with
    an aggregate so a heavily repeated pair is combined map-side.
    """
    ok = F.col("new_spend_eur").isNotNull() & (F.col("new_spend_eur") >= 0)
    good = plans.where(ok)
    bad = plans.where(~F.coalesce(ok, F.lit(False)))
    latest = good.groupBy("scenario_id", "audience_type").agg(
        F.max(F.struct("created_ts", "new_spend_eur")).alias("_l")
    )
    return (
        latest.select("scenario_id", "audience_type", F.col("_l.new_spend_eur").alias("new_spend_eur"), F.col("_l.created_ts").alias("created_ts")),
        bad,
    )


def segment_table(seg_lift: DataFrame, seg_spend: DataFrame) -> DataFrame:
    """One row per segment with both lift and spend: current spend and current incremental conversions."""
    j = seg_lift.join(seg_spend, SEG, "inner")
    return j.select(
        *SEG,
        F.col("total_spend_eur").alias("current_spend"),
        (F.col("incremental_cvr") * F.col("matched_pairs")).alias("current_inc_conv"),
    )


def _respond(df: DataFrame, study: Study) -> DataFrame:
    """Apply the response model to rows with current_spend, optimised_spend and current_inc_conv."""
    cur = F.col("current_spend")
    scale = F.when(cur.isNull() | (cur <= 0), F.lit(1.0)).otherwise(F.try_divide(F.col("optimised_spend"), cur))
    opt_conv = F.col("current_inc_conv") * F.least(scale, F.lit(study.scale_cap))
    # least() skips NULLs, so keep a NULL scale NULL.
    opt_conv = F.when(scale.isNotNull(), opt_conv)
    out = df.withColumn("optimised_inc_conv", opt_conv)
    return out.select(
        "scenario_id",
        *SEG,
        F.col("current_spend").cast("double"),
        F.col("optimised_spend").cast("double"),
        F.col("current_inc_conv").cast("double"),
        F.col("optimised_inc_conv").cast("double"),
        ratio("current_spend", "current_inc_conv").alias("current_inc_cpa"),
        F.when(F.col("optimised_inc_conv") > 0, ratio("optimised_spend", "optimised_inc_conv")).alias("optimised_inc_cpa"),
    )


def _scenario_grid(segments: DataFrame, plans: DataFrame) -> DataFrame:
    """Every segment once per scenario, for any number of scenarios.

    The segments, one row per channel, audience and market, are gathered into one list that each scenario unfolds.
    """
    whole = segments.agg(F.collect_list(F.struct(*segments.columns)).alias("_segments")).withColumn("_all", F.lit(True))
    scenarios = plans.select("scenario_id").distinct().withColumn("_all", F.lit(True))
    return scenarios.join(bounded_broadcast(whole), "_all").select("scenario_id", F.inline("_segments"))


def project_budget(
    seg_lift: DataFrame,
    seg_spend: DataFrame,
    plans: DataFrame,
    study: Study = DEFAULT,
    allocation: str = "whole",
) -> DataFrame:
    """Incremental conversions and CPA per scenario and segment under the planned audience budgets.

    `allocation="whole"` gives every segment of a planned audience the
    audience's whole planned budget, as the study's simulation did (spend is
    then not conserved). `allocation="pro_rata"` splits the audience budget
    over its segments by current spend (equally when that is all 0), so the
    plan total is kept. Unplanned audiences keep their current spend.
    """
    segments = segment_table(seg_lift, seg_spend)
    grid = _scenario_grid(segments, plans)
    planned = grid.join(plans.select("scenario_id", "audience_type", "new_spend_eur"), ["scenario_id", "audience_type"], "left")
    if allocation == "whole":
        opt = F.coalesce(F.col("new_spend_eur"), F.col("current_spend"))
    elif allocation == "pro_rata":
        # Windows over the bounded grid: one partition per scenario and audience.
        aud = Window.partitionBy("scenario_id", "audience_type")
        cur0 = F.coalesce(F.col("current_spend"), F.lit(0.0))
        total = F.sum(cur0).over(aud)
        share = F.when(total > 0, cur0 / total).otherwise(F.lit(1.0) / F.count("*").over(aud))
        opt = F.when(F.col("new_spend_eur").isNotNull(), F.col("new_spend_eur") * share).otherwise(F.col("current_spend"))
    else:
        raise ValueError(f"unknown allocation {allocation}")
    return _respond(planned.withColumn("optimised_spend", opt), study)


def budget_summary(projection: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Portfolio totals per scenario: conversions now and under the plan, uplift, CPAs, revenue uplift."""
    g = projection.groupBy("scenario_id").agg(
        F.sum("current_spend").alias("total_budget"),
        F.sum("optimised_spend").alias("optimised_budget"),
        F.sum("current_inc_conv").alias("current_incremental_conv"),
        F.sum("optimised_inc_conv").alias("optimised_incremental_conv"),
    )
    return g.select(
        "scenario_id",
        "total_budget",
        "optimised_budget",
        "current_incremental_conv",
        "optimised_incremental_conv",
        ((ratio("optimised_incremental_conv", "current_incremental_conv") - F.lit(1.0)) * F.lit(100.0)).alias("conv_uplift_pct"),
        ratio("total_budget", "current_incremental_conv").alias("current_portfolio_inc_cpa"),
        ratio("optimised_budget", "optimised_incremental_conv").alias("optimised_portfolio_inc_cpa"),
        ((F.col("optimised_incremental_conv") - F.col("current_incremental_conv")) * F.lit(study.aov)).alias(
            "incremental_revenue_uplift"
        ),
    )


def conversion_bridge(projection: DataFrame) -> DataFrame:
    """Waterfall per scenario: current, loss, gain, each with the running total."""
    change = F.col("optimised_inc_conv") - F.col("current_inc_conv")
    g = projection.groupBy("scenario_id").agg(
        F.coalesce(F.sum("current_inc_conv"), F.lit(0.0)).alias("_start"),
        F.coalesce(F.sum(F.when(change < 0, change)), F.lit(0.0)).alias("_loss"),
        F.coalesce(F.sum(F.when(change > 0, change)), F.lit(0.0)).alias("_gain"),
    )
    steps = F.explode(
        F.array(
            F.struct(F.lit(1).alias("step_no"), F.lit("current").alias("step"), F.col("_start").alias("delta"), F.col("_start").alias("running_total")),
            F.struct(F.lit(2).alias("step_no"), F.lit("loss").alias("step"), F.col("_loss").alias("delta"), (F.col("_start") + F.col("_loss")).alias("running_total")),
            F.struct(
                F.lit(3).alias("step_no"),
                F.lit("gain").alias("step"),
                F.col("_gain").alias("delta"),
                (F.col("_start") + F.col("_loss") + F.col("_gain")).alias("running_total"),
            ),
        )
    )
    return g.select("scenario_id", steps.alias("s")).select("scenario_id", "s.step_no", "s.step", "s.delta", "s.running_total")


def budget_shift(seg_lift: DataFrame, seg_spend: DataFrame, study: Study = DEFAULT, amount: float | None = None, share: float = 0.2) -> DataFrame:
    """Move spend from retargeting to prospecting, pro rata to current spend, keeping the total flat.

    The amount defaults to `share` of all retargeting spend and never exceeds
    it; nothing moves when no prospecting segment has spend. Windows run over the per-segment table, which holds one row per segment.
    """
    segments = segment_table(seg_lift, seg_spend).withColumn("_rt", is_retargeting("audience_type"))
    cur0 = F.coalesce(F.col("current_spend"), F.lit(0.0))
    everything = Window.partitionBy()
    rt_total = F.sum(F.when(F.col("_rt"), cur0).otherwise(0.0)).over(everything)
    pr_total = F.sum(F.when(~F.col("_rt"), cur0).otherwise(0.0)).over(everything)
    amt = rt_total * F.lit(share) if amount is None else F.least(F.lit(float(amount)), rt_total)
    amt = F.when(pr_total > 0, amt).otherwise(0.0)
    delta = F.when(F.col("_rt"), -amt * F.try_divide(cur0, rt_total)).otherwise(amt * F.try_divide(cur0, pr_total))
    shifted = segments.withColumn("optimised_spend", F.col("current_spend") + F.coalesce(delta, F.lit(0.0))).withColumn(
        "scenario_id", F.lit("shift")
    )
    return _respond(shifted, study)


def optimal_budget_split(seg_lift: DataFrame, seg_spend: DataFrame, study: Study = DEFAULT, shift: float = 0.4) -> DataFrame:
    """The split of today's spend over segments that yields the most incremental conversions.

    Each segment may lose or gain up to the share `shift` of its spend, within which its conversions are taken to
    follow its spend in proportion; the total stays the same. So every segment first gives up its share, and the pool
    goes to those with the most conversions per euro until each is full, ties in segment order. Segments without
    positive spend keep what they have. The windows run over one row per segment.
    """
    if not 0 <= shift <= 1:
        raise ValueError("a segment can shift between 0 and all of its spend")
    segments = segment_table(seg_lift, seg_spend)
    takes_part = F.coalesce(F.col("current_spend") > 0, F.lit(False))
    room = F.when(takes_part, F.col("current_spend") * F.lit(shift)).otherwise(0.0)
    ranked = Window.partitionBy().orderBy(F.desc_nulls_last("_yield"), *SEG)
    filled = F.coalesce(F.sum(2 * F.col("_room")).over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    split = (
        segments.withColumn("_room", room)
        .withColumn("_yield", F.when(takes_part, ratio("current_inc_conv", "current_spend")))
        .withColumn("_left", F.sum("_room").over(Window.partitionBy()) - filled)
        .withColumn("_taken", F.greatest(F.lit(0.0), F.least(F.col("_left"), 2 * F.col("_room"))))
        .withColumn("optimised_spend", F.when(takes_part, F.col("current_spend") + (F.col("_taken") - F.col("_room"))).otherwise(F.col("current_spend")))
    )
    return _respond(split.withColumn("scenario_id", F.lit("optimal")), study.with_(scale_cap=1 + shift)).drop("scenario_id")


# Reference SQL -----------------------------------------------------------------
# Plain SQL over tables named like the inputs; the tests run it on DuckDB and
# compare rows with the jobs above.

LOAD_BUDGET_PLANS_SQL = """SELECT scenario_id, audience_type, new_spend_eur, created_ts FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY scenario_id, audience_type
                                 ORDER BY created_ts DESC, new_spend_eur DESC) AS rn
    FROM budget_plans WHERE new_spend_eur IS NOT NULL AND new_spend_eur >= 0
) WHERE rn = 1"""
