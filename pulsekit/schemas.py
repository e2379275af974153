"""Declared schemas and the fixed vocabularies of the product-analytics tables.

Every job reads its input with these schemas instead of inferring them, so a
changed upstream type fails loudly at the scan rather than deep in a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

APP_USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("ab_group", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("age_group", T.StringType()),
    ]
)

APP_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("product_type", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "app_users": APP_USERS_SCHEMA,
    "app_events": APP_EVENTS_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
}

# Experiment arms, in report order.
CONTROL = "control"
TEST = "test"
ARMS = (CONTROL, TEST)

# Funnel stages: (event name, count column in the funnel report).
FUNNEL_STAGES = (
    ("visit", "visited"),
    ("signup", "signed_up"),
    ("onboarding_complete", "onboarded"),
    ("add_payment_method", "added_payment"),
    ("purchase", "buyers"),
)

# The three stages that get a rate, as (count column, rate column).
FUNNEL_RATES = (
    ("onboarded", "onboarding_rate"),
    ("added_payment", "payment_method_rate"),
    ("buyers", "purchase_conversion"),
)

# Event names that count as a user being active in a week.
ACTIVE_EVENTS = ("app_open", "purchase")

# Documented labels of each categorical column.
CHANNELS = ("organic", "paid_search", "social_ads", "referral", "email")
PLATFORMS = ("web", "ios", "android")
EVENT_NAMES = (
    "visit",
    "signup",
    "onboarding_complete",
    "add_payment_method",
    "purchase",
    "app_open",
    "screen_view",
    "push_open",
    "error",
    "logout",
)
PRODUCT_TYPES = ("basic", "plus", "premium")

# Retention weeks are clamped to 0..MAX_RETENTION_WEEK; the last means "this week or later".
MAX_RETENTION_WEEK = 5
# Lifetime-value curves run to week 12 after signup.
MAX_REVENUE_WEEK = 12

# The study period: signups run from January to March, facts to the end of May.
STUDY_START = "2026-01-01"
STUDY_END = "2026-05-31"
