"""Holdout validation: a repeatable holdout of one market checks the matched estimate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, Study
from incrementum.functions import md5_unsigned_prefix, ratio, utc_date
from incrementum.plans.events import converters


def holdout_assignment(user_features: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Hold out a repeatable share of one market's users for a quarter.

    h = the first 8 hex digits of MD5(user_id + '|' + quarter) as an unsigned
    integer; a user is held out when h mod 10000 < share * 10000. The same
    quarter always draws the same users; another quarter draws anew.
    """
    users = user_features.where(F.col("country") == F.lit(study.holdout_country)).where(F.col("user_id").isNotNull())
    h = md5_unsigned_prefix(F.concat(F.col("user_id").cast("string"), F.lit("|"), F.lit(study.holdout_quarter)))
    return users.select("user_id", (F.pmod(h, F.lit(10000)) < F.lit(study.holdout_share * 10000)).alias("is_holdout")).distinct()


def holdout_validation(
    assignment: DataFrame, treated: DataFrame, conversions: DataFrame, mp: DataFrame, study: Study = DEFAULT
) -> DataFrame:
    """Compare the holdout lift with the matched-pairs lift in the holdout market.

    The gap in conversion rate between assigned and held-out users is divided
    by the exposed share of assigned users, so both estimates describe exposed
    users, and then by the exposed users' conversion rate to give a lift rate
    comparable with the matched one. Retraining is due when they differ by
    more than the drift limit in points.
    """
    exposed = treated.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_exposed", F.lit(1))
    users = assignment.join(converters(conversions, study), "user_id", "left").join(exposed, "user_id", "left")
    conv = F.coalesce(F.col("converted"), F.lit(0))
    exp = F.coalesce(F.col("_exposed"), F.lit(0))
    a = users.agg(
        ratio(F.sum(F.when(F.col("is_holdout"), conv)), F.count_if(F.col("is_holdout"))).alias("cvr_holdout"),
        ratio(F.sum(F.when(~F.col("is_holdout"), conv)), F.count_if(~F.col("is_holdout"))).alias("cvr_assigned"),
        ratio(F.sum(F.when(~F.col("is_holdout"), exp)), F.count_if(~F.col("is_holdout"))).alias("exposed_share"),
        ratio(F.sum(F.when(~F.col("is_holdout") & (exp == 1), conv)), F.sum(F.when(~F.col("is_holdout"), exp))).alias("cvr_exposed"),
    ).withColumn("country", F.lit(study.holdout_country))
    holdout_lift = ratio(ratio(F.col("cvr_assigned") - F.col("cvr_holdout"), "exposed_share"), "cvr_exposed")
    psm = (
        mp.where(F.col("country") == F.lit(study.holdout_country))
        .agg(ratio(F.avg("incremental"), F.avg("treated_converted")).alias("psm_lift"))
        .withColumn("country", F.lit(study.holdout_country))
    )
    j = a.select("country", holdout_lift.alias("holdout_lift")).join(psm, "country", "inner")
    gap = (F.col("holdout_lift") - F.col("psm_lift")) * F.lit(100.0)
    return j.select(
        "country",
        "holdout_lift",
        "psm_lift",
        gap.alias("gap_pp"),
        F.coalesce(F.abs(gap) > F.lit(study.drift_limit_pp), F.lit(False)).alias("retrain"),
    )


def quarter_of(ts: str) -> Column:
    """The UTC calendar quarter of an instant, such as 2025Q2."""
    day = utc_date(ts)
    return F.concat(F.year(day).cast("string"), F.lit("Q"), F.quarter(day).cast("string"))


def holdout_history(
    holdout_users: DataFrame,
    past_exposures: DataFrame,
    past_pairs: DataFrame,
    purchases: DataFrame,
    current: DataFrame,
    study: Study = DEFAULT,
) -> DataFrame:
    """Holdout against matched lift for every earlier quarter and market with a holdout, and the current one.

    `purchases` has the user_id and conversion_ts of all orders; `current` is `holdout_validation`'s row. The lifts are
    defined as there, over the users and pairs stored at the time. A growing gap between the two tells that the matched
    estimate drifts; `gap_change_pp` is its change since the market's previous holdout.
    """
    key = ["quarter", "country"]
    bought = purchases.where("user_id IS NOT NULL AND conversion_ts IS NOT NULL").select("user_id", quarter_of("conversion_ts").alias("quarter")).distinct()
    bought = bought.withColumn("_bought", F.lit(1))
    exposed = past_exposures.select("user_id", "quarter").distinct().withColumn("_exposed", F.lit(1))
    users = holdout_users.where(F.col("is_holdout").isNotNull() & (F.col("quarter") < F.lit(study.holdout_quarter)))
    users = users.select("user_id", *key, "is_holdout").distinct().join(bought, ["user_id", "quarter"], "left").join(exposed, ["user_id", "quarter"], "left")
    buys, seen, held = F.coalesce("_bought", F.lit(0)), F.col("_exposed").isNotNull(), F.col("is_holdout")
    rates = users.groupBy(*key).agg(
        F.avg(F.when(held, buys)).alias("_holdout"),
        F.avg(F.when(~held, buys)).alias("_assigned"),
        F.avg(F.when(~held, seen.cast("int"))).alias("_share"),
        F.avg(F.when(~held & seen, buys)).alias("_exposed"),
    )
    sides = past_pairs.select(*key, F.explode(F.array(
        F.struct(F.col("treated_user_id").alias("user_id"), F.lit(1).alias("side")), F.struct(F.col("control_user_id").alias("user_id"), F.lit(-1).alias("side"))
    )).alias("_s")).select(*key, "_s.*")
    matched = sides.join(bought, ["user_id", "quarter"]).groupBy(*key).agg(
        ratio(F.sum("side"), F.count_if(F.col("side") == 1)).alias("psm_lift")
    )
    lifts = rates.select(*key, ratio(ratio(F.col("_assigned") - F.col("_holdout"), "_share"), "_exposed").alias("holdout_lift")).join(matched, key, "left")
    rows = lifts.select(*key, "holdout_lift", "psm_lift").unionByName(
        current.select(F.lit(study.holdout_quarter).alias("quarter"), "country", "holdout_lift", "psm_lift")
    )
    gap = (F.col("holdout_lift") - F.col("psm_lift")) * F.lit(100.0)
    earlier = F.lag("gap_pp").over(Window.partitionBy("country").orderBy("quarter"))
    return rows.withColumn("gap_pp", gap).select(
        *key, "holdout_lift", "psm_lift", "gap_pp",
        F.coalesce(F.abs("gap_pp") > F.lit(study.drift_limit_pp), F.lit(False)).alias("retrain"),
        (F.col("gap_pp") - earlier).alias("gap_change_pp"),
    )


# Reference SQL -----------------------------------------------------------------
# Plain SQL over tables named like the inputs, default parameters; the tests
# run it on DuckDB and compare rows with the jobs above.

HOLDOUT_ASSIGNMENT_SQL = """SELECT DISTINCT user_id,
       CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR) || '|2025Q3'), 1, 8)) AS UBIGINT) % 10000 < 1000 AS is_holdout
FROM user_features WHERE country = 'FR' AND user_id IS NOT NULL"""
