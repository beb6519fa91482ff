"""Exposed and control cohorts and the modelling table (psm_dataset).

Treated rows are users with an in-window impression, one row per segment they
were reached in. Controls are in-window site visitors with a CRM row and no
in-window impression. Both arms carry the CRM covariates and the outcome.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, SEGMENT, Study
from incrementum.functions import in_window, ratio
from incrementum.plans.events import converters, window_impressions
from incrementum.sources.schemas import COVARIATES
from incrementum.sources.tables import replace_table

log = logging.getLogger("incrementum")
SEG = list(SEGMENT)
PSM_KEY = ["user_id", *SEG]


def treated_users(impressions: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """One row per user and segment reached in the window.

    First and last exposure, distinct impressions and spend (NULL when every
    spend is NULL). Users without an id are not counted.
    """
    imp = window_impressions(impressions, study, require_user=True)
    return imp.groupBy("user_id", *SEG).agg(
        F.min("impression_ts").alias("first_impression_ts"),
        F.max("impression_ts").alias("last_impression_ts"),
        F.count("impression_id").alias("total_impressions"),
        F.sum("spend_eur").alias("total_spend_eur"),
    )


def exposed_user_ids(impressions: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Distinct users with any in-window impression (copies need no removal here)."""
    return (
        impressions.where(in_window("impression_ts", study.window_start, study.window_end))
        .where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def control_pool(
    impressions: DataFrame,
    site_sessions: DataFrame,
    user_features: DataFrame,
    study: Study = DEFAULT,
    treated: DataFrame | None = None,
) -> DataFrame:
    """Unexposed in-window site visitors that have a CRM row; country comes from CRM.

    Both sides are reduced to distinct user ids before the anti join, so a heavy
    user is one row on each side. When the exposure table is already stored,
    its user ids stand in for a second scan of the impressions.
    """
    visitors = (
        site_sessions.where(in_window("session_ts", study.window_start, study.window_end))
        .where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )
    exposed = treated.select("user_id").distinct() if treated is not None else exposed_user_ids(impressions, study)
    unexposed = visitors.join(exposed, "user_id", "left_anti")
    crm = user_features.where(F.col("user_id").isNotNull()).select("user_id", "country")
    return unexposed.join(crm, "user_id", "inner").select("user_id", "country")


def psm_dataset(
    impressions: DataFrame,
    conversions: DataFrame,
    site_sessions: DataFrame,
    user_features: DataFrame,
    study: Study = DEFAULT,
    treated: DataFrame | None = None,
    controls: DataFrame | None = None,
) -> DataFrame:
    """The modelling table: both arms with covariates and the in-window outcome.

    Treated rows keep the impression's country and their delivery totals;
    controls get NULL channel and audience, the CRM country and zero delivery.
    Users without a CRM row are absent. `converted` is 1 when the user has any
    in-window conversion, before or after exposure; it is flagged once after the
    two arms are stacked.
    """
    treated = treated if treated is not None else treated_users(impressions, study)
    if controls is None:
        controls = control_pool(impressions, site_sessions, user_features, study, treated)
    crm = user_features.where(F.col("user_id").isNotNull()).select("user_id", *COVARIATES)
    t_rows = treated.join(crm, "user_id", "inner").select(
        "user_id",
        *SEG,
        F.lit(1).alias("treatment"),
        F.col("total_impressions").cast("long"),
        F.col("total_spend_eur").cast("double"),
        *COVARIATES,
    )
    c_rows = controls.join(crm, "user_id", "inner").select(
        "user_id",
        F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("string").alias("audience_type"),
        "country",
        F.lit(0).alias("treatment"),
        F.lit(0).cast("long").alias("total_impressions"),
        F.lit(0.0).alias("total_spend_eur"),
        *COVARIATES,
    )
    stacked = t_rows.unionByName(c_rows)
    flagged = stacked.join(converters(conversions, study), "user_id", "left")
    return flagged.select(
        *[c for c in stacked.columns],
        F.coalesce(F.col("converted"), F.lit(0)).cast("int").alias("converted"),
    )


def cohort_summary(psm: DataFrame) -> DataFrame:
    """Size, covariate means and outcome rate per arm, with each arm's share of rows.

    The share is taken over the two aggregated rows, so its window is tiny.
    """
    agg = psm.groupBy("treatment").agg(
        F.count("*").alias("n_users"),
        F.avg("n_prior_purchases").alias("avg_prior_purchases"),
        F.avg("n_organic_sessions_30d").alias("avg_organic_sessions"),
        F.avg("days_since_last_visit").alias("avg_days_since_visit"),
        ratio(F.count_if(F.col("email_subscriber")), F.count("*")).alias("pct_email_sub"),
        F.avg("converted").alias("baseline_cvr"),
    )
    both = Window.partitionBy()
    return agg.withColumn("arm_share", ratio("n_users", F.sum("n_users").over(both))).select(
        F.col("treatment").cast("int"),
        F.col("n_users").cast("long"),
        "avg_prior_purchases",
        "avg_organic_sessions",
        "avg_days_since_visit",
        "pct_email_sub",
        F.col("baseline_cvr").cast("double"),
        "arm_share",
    )


def build_modelling_table(
    spark: SparkSession,
    impressions: DataFrame,
    conversions: DataFrame,
    site_sessions: DataFrame,
    user_features: DataFrame,
    out_root: str,
    study: Study = DEFAULT,
) -> DataFrame:
    """Store treated_users, control_pool and psm_dataset as new current versions under `out_root`.

    Each table replaces its previous version the way a create-or-replace
    would, but as a new version folder beside the old ones (see
    `replace_table`), so no earlier output is deleted and a failed run leaves
    the previous tables current. Each table is written once and read back, so
    later steps start from stored rows rather than recomputing the joins. Logs
    the cohort summary as a check and returns the stored psm_dataset.
    """

    def stored(df: DataFrame, name: str) -> DataFrame:
        # Read back with the written schema, so an empty table reads as empty.
        return spark.read.schema(df.schema).parquet(replace_table(df, out_root, name))

    treated = stored(treated_users(impressions, study), "treated_users")
    controls = stored(control_pool(impressions, site_sessions, user_features, study, treated), "control_pool")
    psm = stored(psm_dataset(impressions, conversions, site_sessions, user_features, study, treated, controls), "psm_dataset")
    for row in cohort_summary(psm).orderBy("treatment").collect():
        log.info("cohort check: %s", row.asDict())
    return psm


# Reference SQL -----------------------------------------------------------------
# Plain SQL over tables named like the inputs, default window; the tests run it
# on DuckDB and compare rows with the jobs above.

WINDOW_PREDICATE = "BETWEEN TIMESTAMPTZ '2025-07-01 00:00:00+00' AND TIMESTAMPTZ '2025-09-30 00:00:00+00'"

TREATED_USERS_CTE = f"""
imp AS (
    SELECT DISTINCT * FROM impressions
    WHERE impression_ts {WINDOW_PREDICATE} AND user_id IS NOT NULL
), treated AS (
    SELECT user_id, channel, audience_type, country,
           MIN(impression_ts) AS first_impression_ts,
           MAX(impression_ts) AS last_impression_ts,
           COUNT(DISTINCT impression_id) AS total_impressions,
           SUM(spend_eur) AS total_spend_eur
    FROM imp GROUP BY 1, 2, 3, 4
)"""

CONTROL_POOL_CTE = f"""
pool AS (
    SELECT DISTINCT s.user_id, f.country
    FROM site_sessions s JOIN user_features f ON f.user_id = s.user_id
    WHERE s.session_ts {WINDOW_PREDICATE}
      AND s.user_id NOT IN (
          SELECT user_id FROM impressions WHERE impression_ts {WINDOW_PREDICATE} AND user_id IS NOT NULL)
)"""

PSM_DATASET_CTE = f"""{TREATED_USERS_CTE}, {CONTROL_POOL_CTE.strip()},
converters AS (
    SELECT DISTINCT user_id FROM conversions
    WHERE conversion_ts {WINDOW_PREDICATE} AND user_id IS NOT NULL
), arms AS (
    SELECT t.user_id, t.channel, t.audience_type, t.country, CAST(1 AS INTEGER) AS treatment,
           CAST(t.total_impressions AS BIGINT) AS total_impressions, t.total_spend_eur,
           f.age_group, f.device_type, f.email_subscriber, f.n_prior_purchases, f.n_organic_sessions_30d,
           f.days_since_last_visit, f.loyalty_tier, f.category_affinity
    FROM treated t JOIN user_features f ON f.user_id = t.user_id
    UNION ALL
    SELECT p.user_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), p.country, CAST(0 AS INTEGER),
           CAST(0 AS BIGINT), CAST(0.0 AS DOUBLE),
           f.age_group, f.device_type, f.email_subscriber, f.n_prior_purchases, f.n_organic_sessions_30d,
           f.days_since_last_visit, f.loyalty_tier, f.category_affinity
    FROM pool p JOIN user_features f ON f.user_id = p.user_id
), psm AS (
    SELECT a.*, CAST(CASE WHEN c.user_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS converted
    FROM arms a LEFT JOIN converters c ON c.user_id = a.user_id
)"""

TREATED_USERS_SQL = f"WITH {TREATED_USERS_CTE.strip()}\nSELECT * FROM treated"

CONTROL_POOL_SQL = f"WITH {CONTROL_POOL_CTE.strip()}\nSELECT * FROM pool"

BUILD_MODELLING_TABLE_SQL = f"WITH {PSM_DATASET_CTE.strip()}\nSELECT * FROM psm"

COHORT_SUMMARY_SQL = f"""WITH {PSM_DATASET_CTE.strip()}, summary AS (
    SELECT treatment, COUNT(*) AS n_users,
           AVG(n_prior_purchases) AS avg_prior_purchases,
           AVG(n_organic_sessions_30d) AS avg_organic_sessions,
           AVG(days_since_last_visit) AS avg_days_since_visit,
           COUNT(*) FILTER (WHERE email_subscriber) / COUNT(*) AS pct_email_sub,
           AVG(converted) AS baseline_cvr
    FROM psm GROUP BY 1
)
SELECT *, n_users / SUM(n_users) OVER () AS arm_share FROM summary"""

POST_EXPOSURE_OUTCOME_SQL = f"""WITH {PSM_DATASET_CTE.strip()}, t_rows AS (
    SELECT p.user_id, p.channel, p.audience_type, p.country, p.treatment, t.first_impression_ts AS anchor_ts
    FROM psm p JOIN treated t
      ON t.user_id = p.user_id AND t.channel = p.channel AND t.audience_type = p.audience_type
     AND t.country IS NOT DISTINCT FROM p.country
    WHERE p.treatment = 1
), medians AS (
    SELECT country, quantile_disc(anchor_ts, 0.5) AS anchor_ts FROM t_rows GROUP BY 1
), c_rows AS (
    SELECT p.user_id, p.channel, p.audience_type, p.country, p.treatment, m.anchor_ts
    FROM psm p LEFT JOIN medians m ON m.country = p.country
    WHERE p.treatment = 0
), all_rows AS (SELECT * FROM t_rows UNION ALL SELECT * FROM c_rows),
conv AS (SELECT DISTINCT conversion_id, user_id, conversion_ts FROM conversions WHERE user_id IS NOT NULL)
SELECT r.user_id, r.channel, r.audience_type, r.country, r.treatment, r.anchor_ts,
       CAST(CASE WHEN EXISTS (
           SELECT 1 FROM conv c WHERE c.user_id = r.user_id
              AND c.conversion_ts BETWEEN r.anchor_ts AND r.anchor_ts + INTERVAL 7 DAY) THEN 1 ELSE 0 END AS INTEGER)
           AS converted_window
FROM all_rows r"""
