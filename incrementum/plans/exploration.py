"""Exploration before any causal adjustment: who the ads reach and how CVR moves with frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, SEGMENT, Study
from incrementum.functions import frequency_band, in_window, is_retargeting, month_start, ratio
from incrementum.operators.ranking import flag_beyond_rank
from incrementum.plans.cohorts import WINDOW_PREDICATE, PSM_DATASET_CTE, TREATED_USERS_CTE, treated_users
from incrementum.plans.events import converters, window_impressions

SEG = list(SEGMENT)


def intent_profile(impressions: DataFrame, user_features: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """CRM profile of exposed users per audience and channel.

    Users missing from CRM count in the share denominators but not in the
    means. High loyalty means a tier exactly in `study.high_loyalty`.
    """
    reached = (
        impressions.where(in_window("impression_ts", study.window_start, study.window_end))
        .where(F.col("user_id").isNotNull())
        .select("user_id", "audience_type", "channel")
        .distinct()
    )
    crm = user_features.where(F.col("user_id").isNotNull()).select(
        "user_id", "n_prior_purchases", "n_organic_sessions_30d", "days_since_last_visit", "email_subscriber", "loyalty_tier"
    )
    joined = reached.join(crm, "user_id", "left")
    return joined.groupBy("audience_type", "channel").agg(
        F.countDistinct("user_id").alias("user_count"),
        F.avg("n_prior_purchases").alias("avg_prior_purchases"),
        F.avg("n_organic_sessions_30d").alias("avg_organic_sessions"),
        F.avg("days_since_last_visit").alias("avg_days_since_visit"),
        ratio(F.count_if(F.coalesce(F.col("email_subscriber"), F.lit(False))), F.count("*")).alias("pct_email_subscribers"),
        ratio(
            F.count_if(F.coalesce(F.col("loyalty_tier").isin(*study.high_loyalty), F.lit(False))), F.count("*")
        ).alias("pct_high_loyalty"),
    )


def selection_bias(psm: DataFrame) -> DataFrame:
    """Prior intent beside observed CVR for the treated rows, per audience."""
    return (
        psm.where(F.col("treatment") == 1)
        .groupBy("audience_type")
        .agg(
            F.avg("n_prior_purchases").alias("avg_prior_purchases"),
            F.avg("n_organic_sessions_30d").alias("avg_organic_sessions"),
            F.avg("converted").cast("double").alias("reported_cvr"),
        )
    )


def user_frequency(impressions: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Impressions and spend per user and segment over the window, with the frequency band."""
    return treated_users(impressions, study).select(
        "user_id",
        *SEG,
        F.col("total_impressions").alias("impression_count"),
        F.col("total_spend_eur").alias("user_spend_eur"),
        frequency_band("total_impressions", study.band_edges).alias("freq_band"),
    )


def frequency_response(impressions: DataFrame, conversions: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Observed CVR by frequency band, audience and channel.

    `users` counts distinct users but `converters` counts user-segment rows,
    so a user in two countries counts twice and CVR may exceed 1.
    """
    freq = user_frequency(impressions, study).join(converters(conversions, study), "user_id", "left")
    return freq.groupBy("freq_band", "audience_type", "channel").agg(
        F.countDistinct("user_id").alias("users"),
        F.count_if(F.col("converted") == 1).alias("converters"),
        F.sum("user_spend_eur").alias("total_spend_eur"),
    ).select(
        "freq_band",
        "audience_type",
        "channel",
        "users",
        "converters",
        ratio("converters", "users").alias("cvr"),
        "total_spend_eur",
    )


def market_spend_mix(impressions: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Share of each country's spend going to retargeting and to prospecting.

    The share divides by the country total over the aggregated rows (two per
    country), so the window is small.
    """
    imp = window_impressions(impressions, study, columns=("audience_type", "country", "spend_eur"))
    by_tactic = (
        imp.withColumn("tactic", F.when(is_retargeting("audience_type"), "retargeting").otherwise("prospecting"))
        .groupBy("country", "tactic")
        .agg(F.sum("spend_eur").alias("spend_eur"))
    )
    country = Window.partitionBy("country")
    return by_tactic.withColumn("spend_share", ratio("spend_eur", F.sum("spend_eur").over(country)))


def frequency_cap_waste(impressions: DataFrame, study: Study = DEFAULT, cap: int | None = None) -> DataFrame:
    """Retargeting impressions and spend beyond each user's cap in a UTC calendar month.

    Impressions are numbered per user and month across all retargeting
    segments by (impression_ts, impression_id); those past the cap are excess.
    The numbering never sorts a whole user-month in one task (see
    `flag_beyond_rank`), so a heavy user does not create one oversized task.
    """
    k = study.frequency_cap if cap is None else cap
    imp = window_impressions(impressions.where(is_retargeting("audience_type")), study, require_user=True)
    imp = imp.withColumn("month", month_start("impression_ts"))
    flagged = flag_beyond_rank(imp, ["user_id", "month"], "impression_ts", "impression_id", k)
    return (
        flagged.where("beyond_rank")
        .groupBy(*SEG, "month")
        .agg(
            F.countDistinct("user_id").alias("users_over_cap"),
            F.count("*").alias("excess_impressions"),
            F.sum("spend_eur").alias("recoverable_spend_eur"),
        )
    )


# Reference SQL -----------------------------------------------------------------
# Plain SQL over tables named like the inputs, default parameters; the tests
# run it on DuckDB and compare rows with the jobs above.

FREQ_BAND_CASE = """CASE WHEN {c} BETWEEN 1 AND 2 THEN '01-02' WHEN {c} BETWEEN 3 AND 5 THEN '03-05'
     WHEN {c} BETWEEN 6 AND 9 THEN '06-09' WHEN {c} BETWEEN 10 AND 14 THEN '10-14'
     WHEN {c} BETWEEN 15 AND 20 THEN '15-20' ELSE '21+' END"""

INTENT_PROFILE_SQL = f"""WITH reached AS (
    SELECT DISTINCT user_id, audience_type, channel FROM impressions
    WHERE impression_ts {WINDOW_PREDICATE} AND user_id IS NOT NULL
)
SELECT r.audience_type, r.channel, COUNT(DISTINCT r.user_id) AS user_count,
       AVG(f.n_prior_purchases) AS avg_prior_purchases,
       AVG(f.n_organic_sessions_30d) AS avg_organic_sessions,
       AVG(f.days_since_last_visit) AS avg_days_since_visit,
       COUNT(*) FILTER (WHERE f.email_subscriber) / COUNT(*) AS pct_email_subscribers,
       COUNT(*) FILTER (WHERE f.loyalty_tier IN ('gold', 'platinum')) / COUNT(*) AS pct_high_loyalty
FROM reached r LEFT JOIN user_features f ON f.user_id = r.user_id
GROUP BY 1, 2"""

SELECTION_BIAS_SQL = f"""WITH {PSM_DATASET_CTE.strip()}
SELECT audience_type, AVG(n_prior_purchases) AS avg_prior_purchases,
       AVG(n_organic_sessions_30d) AS avg_organic_sessions, AVG(converted) AS reported_cvr
FROM psm WHERE treatment = 1 GROUP BY 1"""

USER_FREQUENCY_SQL = f"""WITH {TREATED_USERS_CTE.strip()}
SELECT user_id, channel, audience_type, country, total_impressions AS impression_count,
       total_spend_eur AS user_spend_eur, {FREQ_BAND_CASE.format(c="total_impressions")} AS freq_band
FROM treated"""

FREQUENCY_RESPONSE_SQL = f"""WITH {TREATED_USERS_CTE.strip()}, converters AS (
    SELECT DISTINCT user_id FROM conversions WHERE conversion_ts {WINDOW_PREDICATE} AND user_id IS NOT NULL
), freq AS (
    SELECT t.*, {FREQ_BAND_CASE.format(c="t.total_impressions")} AS freq_band, c.user_id IS NOT NULL AS converted
    FROM treated t LEFT JOIN converters c ON c.user_id = t.user_id
)
SELECT freq_band, audience_type, channel, COUNT(DISTINCT user_id) AS users,
       COUNT(*) FILTER (WHERE converted) AS converters,
       COUNT(*) FILTER (WHERE converted) / COUNT(DISTINCT user_id) AS cvr,
       SUM(total_spend_eur) AS total_spend_eur
FROM freq GROUP BY 1, 2, 3"""

MARKET_SPEND_MIX_SQL = f"""WITH imp AS (
    SELECT DISTINCT * FROM impressions WHERE impression_ts {WINDOW_PREDICATE}
), by_tactic AS (
    SELECT country, CASE WHEN audience_type LIKE '%retargeting%' THEN 'retargeting' ELSE 'prospecting' END AS tactic,
           SUM(spend_eur) AS spend_eur
    FROM imp GROUP BY 1, 2
)
SELECT country, tactic, spend_eur, spend_eur / NULLIF(SUM(spend_eur) OVER (PARTITION BY country), 0) AS spend_share
FROM by_tactic"""

FREQUENCY_CAP_WASTE_SQL = f"""WITH imp AS (
    SELECT DISTINCT * FROM impressions
    WHERE impression_ts {WINDOW_PREDICATE} AND user_id IS NOT NULL AND audience_type LIKE '%retargeting%'
), numbered AS (
    SELECT *, CAST(date_trunc('month', timezone('UTC', impression_ts)) AS DATE) AS month,
           ROW_NUMBER() OVER (PARTITION BY user_id, date_trunc('month', timezone('UTC', impression_ts))
                              ORDER BY impression_ts, impression_id) AS rn
    FROM imp
)
SELECT channel, audience_type, country, month, COUNT(DISTINCT user_id) AS users_over_cap,
       COUNT(*) AS excess_impressions, SUM(spend_eur) AS recoverable_spend_eur
FROM numbered WHERE rn > 9 GROUP BY 1, 2, 3, 4"""
