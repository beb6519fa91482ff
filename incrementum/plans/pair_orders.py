"""What matched pairs bought from the treated user's first impression on.

Both users of a pair are watched over the same time, so the difference between their orders is what the ads added:
as revenue and new customers per segment, or day by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, SEGMENT, Study
from incrementum.functions import exact_amount, is_retargeting, ratio
from incrementum.plans.events import window_conversions

SEG = list(SEGMENT)
DAY_US = 86_400_000_000


def watched_pairs(pairs: DataFrame, treated: DataFrame) -> DataFrame:
    """Each pair with the first impression and the spend of the treated user in the pair's own segment."""
    exposure = treated.select(F.col("user_id").alias("treated_user_id"), *SEG, F.col("first_impression_ts").alias("start_ts"), "total_spend_eur")
    return pairs.select("treated_user_id", "control_user_id", *SEG).join(exposure, ["treated_user_id", *SEG])


def _orders_since_start(watched: DataFrame, conversions: DataFrame, study: Study) -> DataFrame:
    """Orders of either user from the pair's start to the window's end, once per pair; `is_treated` tells whose they are."""
    users = F.explode(
        F.array(
            F.struct(F.col("treated_user_id").alias("user_id"), F.lit(True).alias("is_treated")),
            F.struct(F.col("control_user_id").alias("user_id"), F.lit(False).alias("is_treated")),
        )
    )
    sides = watched.select(*SEG, "start_ts", users.alias("_u")).select(*SEG, "start_ts", "_u.*")
    orders = window_conversions(conversions, study, ("user_id", "conversion_ts", "revenue_eur", "is_first_purchase"))
    return sides.join(orders, "user_id").where("conversion_ts >= start_ts")


def _gap(column: str) -> Column:
    """Sum over the treated users minus the sum over their controls."""
    return F.coalesce(F.sum(F.when(F.col("is_treated"), F.col(column)).otherwise(-F.col(column))), F.lit(0))


def incremental_revenue(pairs: DataFrame, treated: DataFrame, conversions: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Orders, revenue and new customers that the ads added per segment, with ROAS and cost per new customer.

    Missing amounts count as 0, and so does a missing first-purchase flag. Ratios with a zero divisor are NULL; a
    segment whose controls bought more has negative results.
    """
    watched = watched_pairs(pairs, treated)
    per_user = _orders_since_start(watched, conversions, study).groupBy(*SEG, "user_id", "is_treated").agg(
        F.count("*").alias("_orders"),
        F.coalesce(F.sum(exact_amount("revenue_eur")), F.lit(0)).alias("_revenue"),
        F.max(F.coalesce("is_first_purchase", F.lit(False)).cast("long")).alias("_new"),
    )
    gained = per_user.groupBy(*SEG).agg(_gap("_orders").alias("_orders"), _gap("_revenue").alias("_revenue"), _gap("_new").alias("_new"))
    cost = watched.groupBy(*SEG).agg(
        F.count("*").alias("matched_pairs"), F.coalesce(F.sum(exact_amount("total_spend_eur")), F.lit(0)).cast("double").alias("spend_eur")
    )
    return cost.join(gained, SEG, "left").select(
        *SEG,
        "matched_pairs",
        "spend_eur",
        F.coalesce("_orders", F.lit(0)).cast("long").alias("incremental_orders"),
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("incremental_revenue_eur"),
        ratio(F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)), "spend_eur").alias("incremental_roas"),
        F.coalesce("_new", F.lit(0)).cast("long").alias("incremental_new_customers"),
        ratio("spend_eur", "_new").alias("cost_per_new_customer"),
    )


def effect_by_day(pairs: DataFrame, treated: DataFrame, conversions: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Orders that the ads added per pair on each day after first exposure, and in total up to that day.

    Days are 24 hours from the pair's start, and a pair counts only on days that end within the window. Audiences are
    taken together as retargeting or prospecting. A cumulative effect that falls again shows purchases that the ads only
    brought forward.
    """
    tactic = F.when(is_retargeting("audience_type"), "retargeting").otherwise("prospecting").alias("tactic")
    watched = watched_pairs(pairs, treated)
    start = F.unix_micros("start_ts")
    whole_days = F.floor((F.unix_micros(F.lit(study.window_end)) - start) / F.lit(DAY_US)).cast("int")
    # At most one row per tactic and length of observation is repeated for its days.
    lengths = watched.groupBy(tactic, whole_days.alias("_days")).agg(F.count("*").alias("_n")).where("_days > 0")
    observed = lengths.select("tactic", "_n", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)).alias("day"))
    observed = observed.groupBy("tactic", "day").agg(F.sum("_n").alias("pairs"))
    orders = _orders_since_start(watched, conversions, study).select(
        tactic, F.floor((F.unix_micros("conversion_ts") - start) / F.lit(DAY_US)).cast("int").alias("day"), whole_days.alias("_days"), "is_treated"
    )
    bought = orders.where("day < _days").groupBy("tactic", "day").agg(
        F.count_if("is_treated").alias("_treated"), F.count_if(~F.col("is_treated")).alias("_control")
    )
    daily = observed.join(bought, ["tactic", "day"], "left").select(
        "tactic",
        "day",
        "pairs",
        F.coalesce("_treated", F.lit(0)).alias("treated_orders"),
        F.coalesce("_control", F.lit(0)).alias("control_orders"),
    )
    daily = daily.withColumn("daily_effect", ratio(F.col("treated_orders") - F.col("control_orders"), "pairs"))
    so_far = Window.partitionBy("tactic").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_effect", F.sum("daily_effect").over(so_far))
