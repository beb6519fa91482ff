"""Outcomes and covariates measured around each row's own anchor instead of over the whole window.

A treated row's anchor is its first impression in the window; a control's is the usual first impression in its market.
What happened before the anchor can't be an effect of the ads, and what happened after it can't explain who was reached.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, SEGMENT, Study
from incrementum.functions import ratio
from incrementum.operators.interval_join import day_bucket
from incrementum.operators.joins import join_on_key
from incrementum.operators.quantile import lower_median
from incrementum.plans.lift import lift_significance

SEG = list(SEGMENT)
PSM_KEY = ["user_id", *SEG]
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def anchors(psm: DataFrame, treated: DataFrame) -> DataFrame:
    """Key, arm and anchor_ts of every modelling row.

    A control takes the lower median first impression of the treated rows of its CRM country, or NULL without any.
    """
    first = treated.select(*PSM_KEY, F.col("first_impression_ts").alias("anchor_ts"))
    reached = join_on_key(psm.where(F.col("treatment") == 1), first, PSM_KEY, "inner")
    micros = reached.select("country", F.unix_micros("anchor_ts").alias("anchor_us"))
    medians = lower_median(micros, ["country"], "anchor_us", HOUR_US).select("country", F.timestamp_micros("median").alias("anchor_ts"))
    others = psm.where(F.col("treatment") == 0).join(medians, "country", "left")
    return reached.select(*PSM_KEY, "treatment", "anchor_ts").unionByName(others.select(*PSM_KEY, "treatment", "anchor_ts"))


def purchases_around(rows: DataFrame, conversions: DataFrame, study: Study = DEFAULT, days: int = 7) -> DataFrame:
    """Flag the rows of `anchors` whose user bought after the anchor and before it.

    `converted_window` is 1 with a purchase in [anchor, anchor + days], `converted_before` with one in
    [anchor - days, anchor). Anchors lie in the analysis window, so only purchases at most `days` outside it are read.
    """
    reach = timedelta(days=days)
    near = conversions.where(
        F.col("user_id").isNotNull() & F.col("conversion_ts").between(F.lit(study.window_start - reach), F.lit(study.window_end + reach))
    )
    bought = near.select("user_id", "conversion_ts").distinct().withColumn("_day", day_bucket("conversion_ts"))
    span = F.make_dt_interval(F.lit(days))
    # Anchors are repeated for each day in reach, so a heavy user's purchases are spread over its days.
    asked = rows.where(F.col("anchor_ts").isNotNull()).withColumn(
        "_day", F.explode(F.sequence(day_bucket(F.col("anchor_ts") - span), day_bucket(F.col("anchor_ts") + span)))
    )
    after = (F.col("conversion_ts") >= F.col("anchor_ts")) & (F.col("conversion_ts") <= F.col("anchor_ts") + span)
    before = (F.col("conversion_ts") < F.col("anchor_ts")) & (F.col("conversion_ts") >= F.col("anchor_ts") - span)
    hits = bought.join(asked, ["user_id", "_day"]).groupBy(*PSM_KEY, "treatment").agg(
        F.max(after.cast("int")).alias("_after"), F.max(before.cast("int")).alias("_before")
    )
    flagged = join_on_key(rows, hits, [*PSM_KEY, "treatment"], "left")
    return flagged.select(
        *PSM_KEY,
        "treatment",
        "anchor_ts",
        F.coalesce("_after", F.lit(0)).alias("converted_window"),
        F.coalesce("_before", F.lit(0)).alias("converted_before"),
    )


def post_exposure_lift(pairs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Lift per segment on purchases after the anchor, with the same difference before it as a placebo test.

    `pairs` are matched pairs and `outcomes` comes from `purchases_around`. Nothing could have caused a difference
    before the first impression, so a placebo gap that is not near 0 tells that the pairs differ in more than the ads.
    """
    flags = ["converted_window", "converted_before"]
    treated = outcomes.where(F.col("treatment") == 1).select(
        F.col("user_id").alias("treated_user_id"), *SEG, *[F.col(f).alias(f"_t_{f}") for f in flags]
    )
    control = outcomes.where(F.col("treatment") == 0).select(F.col("user_id").alias("control_user_id"), *[F.col(f).alias(f"_c_{f}") for f in flags])
    both = pairs.select("treated_user_id", "control_user_id", *SEG).join(treated, ["treated_user_id", *SEG]).join(control, "control_user_id")

    def tested(flag: str, p_value: str) -> DataFrame:
        named = both.select(*SEG, F.col(f"_t_{flag}").alias("treated_converted"), F.col(f"_c_{flag}").alias("control_converted"))
        return lift_significance(named).select(*SEG, F.col("p_value").alias(p_value))

    rates = both.groupBy(*SEG).agg(
        F.count("*").alias("matched_pairs"),
        F.avg("_t_converted_window").alias("treated_cvr"),
        F.avg("_c_converted_window").alias("control_cvr"),
        (F.avg("_t_converted_before") - F.avg("_c_converted_before")).alias("placebo_cvr_gap"),
    )
    gap = F.col("treated_cvr") - F.col("control_cvr")
    joined = rates.join(tested("converted_window", "p_value"), SEG).join(tested("converted_before", "placebo_p_value"), SEG)
    return joined.select(
        *SEG, "matched_pairs", "treated_cvr", "control_cvr", gap.alias("incremental_cvr"), ratio(gap, "treated_cvr").alias("lift_rate"),
        "p_value", "placebo_cvr_gap", "placebo_p_value",
    )


def is_paid_visit(url: str | Column) -> Column:
    """True when the landing page's query has the parameter utm_medium with the value `paid`, as stored."""
    return F.coalesce((F.col(url) if isinstance(url, str) else url).rlike(r"^[^?#]*\?([^#]*&)?utm_medium=paid([&#]|\z)"), F.lit(False))


def pre_exposure_covariates(
    rows: DataFrame, conversions: DataFrame, site_sessions: DataFrame, user_features: DataFrame, organic_days: int = 30
) -> DataFrame:
    """Behaviour of every row of `anchors` as the logs showed it just before its anchor.

    `n_organic_sessions_30d` counts unpaid visits in the `organic_days` before the anchor, `days_since_last_visit` the
    whole days since the latest visit of any kind (NULL without one), and `n_purchases_before` all earlier purchases.
    `crm_after_anchor` tells that the CRM row was updated after the anchor, so its columns may reflect the ads. All four
    are NULL without an anchor. A user's rows share few anchors, and each log is reduced to one row per user, anchor
    and task before it crosses the network again.
    """
    asked = rows.where(F.col("anchor_ts").isNotNull()).select("user_id", "anchor_ts").distinct()
    latest = asked.agg(F.max("anchor_ts")).first()[0]
    visits = site_sessions.where(F.col("user_id").isNotNull() & (F.col("session_ts") < F.lit(latest))).select(
        "user_id", "session_ts", (~is_paid_visit("landing_url")).alias("_organic")
    )
    recent = F.col("session_ts") >= F.col("anchor_ts") - F.make_dt_interval(F.lit(organic_days))
    visited = visits.join(asked, "user_id").where("session_ts < anchor_ts").groupBy("user_id", "anchor_ts").agg(
        F.count_if(F.col("_organic") & recent).alias("_organic"), F.max("session_ts").alias("_latest")
    )
    orders = conversions.where(F.col("user_id").isNotNull() & (F.col("conversion_ts") < F.lit(latest)))
    orders = orders.select("user_id", "conversion_id", "conversion_ts").distinct()
    bought = orders.join(asked, "user_id").where("conversion_ts < anchor_ts").groupBy("user_id", "anchor_ts").agg(F.count("*").alias("_bought"))
    crm = user_features.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("updated_ts").alias("_updated"))
    joined = rows.join(visited, ["user_id", "anchor_ts"], "left").join(bought, ["user_id", "anchor_ts"], "left").join(crm, "user_id", "left")
    known = F.col("anchor_ts").isNotNull()
    return joined.select(
        *PSM_KEY,
        "treatment",
        "anchor_ts",
        F.when(known, F.coalesce("_organic", F.lit(0))).cast("long").alias("n_organic_sessions_30d"),
        F.expr(f"(unix_micros(anchor_ts) - unix_micros(_latest)) DIV {DAY_US}").alias("days_since_last_visit"),
        F.when(known, F.coalesce("_bought", F.lit(0))).cast("long").alias("n_purchases_before"),
        (F.col("_updated") > F.col("anchor_ts")).alias("crm_after_anchor"),
    )
