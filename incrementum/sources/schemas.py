"""Declared schemas of the input tables.

Inputs are read against these types rather than inferred, so a file whose
columns drift fails loudly at the scan instead of producing wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

IMPRESSIONS = T.StructType(
    [
        T.StructField("impression_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("audience_type", T.StringType()),
        T.StructField("creative", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("impression_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("spend_eur", T.DoubleType()),
    ]
)

CONVERSIONS = T.StructType(
    [
        T.StructField("conversion_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("conversion_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("revenue_eur", T.DoubleType()),
        T.StructField("is_first_purchase", T.BooleanType()),
    ]
)

SITE_SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_ts", T.TimestampType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("landing_url", T.StringType()),
    ]
)

USER_FEATURES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("email_subscriber", T.BooleanType()),
        T.StructField("n_prior_purchases", T.LongType()),
        T.StructField("n_organic_sessions_30d", T.LongType()),
        T.StructField("days_since_last_visit", T.LongType()),
        T.StructField("loyalty_tier", T.StringType()),
        T.StructField("category_affinity", T.StringType()),
        T.StructField("updated_ts", T.TimestampType()),
    ]
)

BUDGET_PLANS = T.StructType(
    [
        T.StructField("scenario_id", T.StringType()),
        T.StructField("audience_type", T.StringType()),
        T.StructField("new_spend_eur", T.DoubleType()),
        T.StructField("created_ts", T.TimestampType()),
    ]
)

HOLDOUT_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("is_holdout", T.BooleanType()),
    ]
)

PAST_EXPOSURES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("audience_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("first_impression_ts", T.TimestampType()),
        T.StructField("total_impressions", T.LongType()),
    ]
)

PAST_PAIRS = T.StructType(
    [
        T.StructField("treated_user_id", T.LongType()),
        T.StructField("control_user_id", T.LongType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("audience_type", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

PAST_CONVERSIONS = T.StructType(
    [
        T.StructField("conversion_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("conversion_ts", T.TimestampType()),
        T.StructField("revenue_eur", T.DoubleType()),
    ]
)

TABLES = {
    "impressions": IMPRESSIONS,
    "conversions": CONVERSIONS,
    "site_sessions": SITE_SESSIONS,
    "user_features": USER_FEATURES,
    "budget_plans": BUDGET_PLANS,
    "holdout_users": HOLDOUT_USERS,
    "past_exposures": PAST_EXPOSURES,
    "past_pairs": PAST_PAIRS,
    "past_conversions": PAST_CONVERSIONS,
}

COVARIATES = (
    "age_group",
    "device_type",
    "email_subscriber",
    "n_prior_purchases",
    "n_organic_sessions_30d",
    "days_since_last_visit",
    "loyalty_tier",
    "category_affinity",
)

PSM_DATASET = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("audience_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("treatment", T.IntegerType()),
        T.StructField("total_impressions", T.LongType()),
        T.StructField("total_spend_eur", T.DoubleType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("email_subscriber", T.BooleanType()),
        T.StructField("n_prior_purchases", T.LongType()),
        T.StructField("n_organic_sessions_30d", T.LongType()),
        T.StructField("days_since_last_visit", T.LongType()),
        T.StructField("loyalty_tier", T.StringType()),
        T.StructField("category_affinity", T.StringType()),
        T.StructField("converted", T.IntegerType()),
    ]
)

# The user-level CSV layout: sixteen columns in this order.
USER_CSV = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("treatment", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("audience_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("email_subscriber", T.IntegerType()),
        T.StructField("n_prior_purchases", T.LongType()),
        T.StructField("n_organic_sessions_30d", T.LongType()),
        T.StructField("days_since_last_visit", T.LongType()),
        T.StructField("loyalty_tier", T.StringType()),
        T.StructField("category_affinity", T.StringType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("spend_eur", T.DoubleType()),
        T.StructField("converted", T.IntegerType()),
    ]
)
