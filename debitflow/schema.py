"""Declared table schemas, vocabularies and business thresholds, in one place."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, TS, DT, B = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                         T.TimestampType(), T.DateType(), T.BooleanType())


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw payments file: payment_date arrives as text and is typed by cleaning.
RAW_PAYMENTS = _struct(
    ("payment_id", S), ("merchant_id", S), ("customer_id", S), ("payment_amount", D),
    ("currency", S), ("payment_date", S), ("payment_day_of_month", I), ("day_of_week", S),
    ("mandate_age_days", I), ("previous_failure_count", I), ("bank_country", S),
    ("bank_type", S), ("estimated_balance_band", S), ("days_since_last_success", I),
    ("payment_type", S), ("payment_status", S),
)

PAYMENT_COLUMNS = [f.name for f in RAW_PAYMENTS.fields]

SCHEDULED_PAYMENTS = _struct(
    ("payment_id", S), ("merchant_id", S), ("customer_id", S), ("payment_amount", D),
    ("currency", S), ("payment_date", DT), ("mandate_age_days", I),
    ("previous_failure_count", I), ("bank_country", S), ("bank_type", S),
    ("estimated_balance_band", S), ("days_since_last_success", I), ("payment_type", S),
    ("source", S), ("submitted_at", TS),
)

SCORED_UPLOADS = _struct(
    ("payment_id", S), ("model_version", S), ("payment_amount", D), ("risk_probability", D),
    ("risk_score", D), ("payment_date", DT), ("previous_failure_count", I), ("scored_at", TS),
)

ACTION_EVENTS = _struct(
    ("event_id", S), ("action_id", S), ("prediction_id", S), ("payment_id", S), ("ts", TS),
    ("event_type", S), ("actor", S), ("role", S), ("decision", S), ("reason", S),
    ("idempotency_key", S), ("trace_id", S), ("received_at", TS),
)

TRACE_SPANS = _struct(
    ("span_id", S), ("trace_id", S), ("span_name", S), ("status", S), ("latency_ms", D),
    ("metadata_json", S), ("created_at", TS),
)

ROLE_GRANTS = _struct(("role", S), ("operation", S))

TABLE_SCHEMAS = {
    "payments": RAW_PAYMENTS,
    "scheduled_payments": SCHEDULED_PAYMENTS,
    "scored_uploads": SCORED_UPLOADS,
    "action_events": ACTION_EVENTS,
    "trace_spans": TRACE_SPANS,
    "role_grants": ROLE_GRANTS,
}

# Outcome values kept by cleaning.
PAYMENT_STATUSES = ("success", "failed")

# Weekday names in calendar order, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# One-hot vocabulary of the model's categorical attributes, in model column order.
ONE_HOT_VOCABULARY = (
    ("currency", ("GBP", "EUR", "USD")),
    ("day_of_week", WEEKDAYS),
    ("bank_country", ("GB", "FR", "DE", "IE", "AU", "US")),
    ("bank_type", ("high_street", "challenger", "credit_union")),
    ("estimated_balance_band", ("low", "medium", "high")),
    ("payment_type", ("recurring", "one_off")),
    ("mandate_age_band", ("new", "young", "mature", "established")),
)

ONE_HOT_COLUMNS = [f"{attr}_{value}" for attr, values in ONE_HOT_VOCABULARY for value in values]

# Numeric model features, in model column order.
NUMERIC_FEATURES = [
    "payment_amount", "log_payment_amount", "payment_day_of_month", "mandate_age_days",
    "previous_failure_count", "days_since_last_success", "rolling_failure_rate", "is_monday",
    "amount_zscore", "days_since_failure", "merchant_failure_rate",
    "customer_lifetime_payments", "customer_lifetime_value", "is_new_mandate",
    "has_multiple_previous_failures", "is_low_balance",
]

MODEL_FEATURES = NUMERIC_FEATURES + ONE_HOT_COLUMNS

# Decision threshold: probability at or above which a payment needs approval.
DECISION_THRESHOLD = 0.30

# Recovery assumptions used by the executive figures and revenue-at-risk.
RECOVERY_RATE = 0.62
RECOVERY_MULTIPLIER = 3.0

# Label used on predictions from the transparent rule scorer.
RULE_MODEL_VERSION = "rule-baseline-v1"

# Operations plan tool catalog, in plan order.
PLAN_TOOLS = ("score_payment", "create_retry_recommendation", "request_human_approval",
              "execute_retry")
