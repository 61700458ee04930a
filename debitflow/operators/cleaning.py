"""Typing, cleaning and completion of the raw input tables.

Cleaning rules for payments:
  * ``payment_date`` is a DATE only when it is ISO ``yyyy-MM-dd`` text of a
    real day, otherwise null (never an error);
  * rows with null date, amount or status are dropped, amount must be > 0;
  * status is lower-cased then trimmed and must be ``success`` or ``failed``;
  * the other text columns are trimmed, case kept, null stays null;
  * re-sent rows (same ``payment_id``, identical content) are kept once.

The de-duplication is an aggregate keyed by ``payment_id``: map-side partial
aggregation collapses copies before the shuffle, so a payment re-sent many
times does not become a hot partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitflow.functions.columns import (day_name, parse_iso_date, year_month)
from debitflow.operators.ordering import with_global_position
from debitflow.schema import PAYMENT_COLUMNS, PAYMENT_STATUSES

TRIMMED_TEXT = ("merchant_id", "customer_id", "currency", "day_of_week", "bank_country",
                "bank_type", "estimated_balance_band", "payment_type")

# Defaults that complete an uploaded upcoming payment before dashboard scoring.
UPLOAD_DEFAULTS = {
    "payment_amount": 100.0, "mandate_age_days": 90, "previous_failure_count": 0,
    "days_since_last_success": 30, "currency": "GBP", "bank_country": "GB",
    "bank_type": "high_street", "estimated_balance_band": "medium",
    "payment_type": "recurring",
}

# Defaults of the approval workflow for optional fields of a valid submission.
WORKFLOW_DEFAULTS = {
    "merchant_id": "M001", "customer_id": "C0001", "currency": "GBP",
    "mandate_age_days": 90, "previous_failure_count": 0, "bank_country": "GB",
    "bank_type": "high_street", "estimated_balance_band": "medium",
    "days_since_last_success": 30, "payment_type": "recurring",
}

SCHEDULED_FEATURE_COLUMNS = [
    "payment_id", "submitted_at", "merchant_id", "customer_id", "payment_amount", "currency",
    "payment_date", "payment_day_of_month", "day_of_week", "mandate_age_days",
    "previous_failure_count", "bank_country", "bank_type", "estimated_balance_band",
    "days_since_last_success", "payment_type",
]


def normalised_status(c="payment_status"):
    return F.trim(F.lower(F.col(c)))


def clean_payments(raw: DataFrame) -> DataFrame:
    """Cleaned payments: one row per payment_id, 16 typed columns."""
    typed = raw.select(
        F.col("payment_id"),
        *[F.trim(F.col(c)).alias(c) if c in TRIMMED_TEXT else
          (parse_iso_date("payment_date").alias(c) if c == "payment_date" else
           normalised_status().alias(c) if c == "payment_status" else F.col(c))
          for c in PAYMENT_COLUMNS[1:]],
    )
    kept = typed.where(
        F.col("payment_date").isNotNull()
        & F.col("payment_amount").isNotNull() & (F.col("payment_amount") > 0)
        & F.col("payment_status").isin(*PAYMENT_STATUSES))
    return kept.dropDuplicates(["payment_id"])


def coerce_payments(raw: DataFrame) -> DataFrame:
    """Every raw row with its date typed (invalid text to null) and a validity flag."""
    d = parse_iso_date("payment_date")
    return raw.select("payment_id", "payment_amount", d.alias("payment_date"),
                      d.isNotNull().alias("date_is_valid"), "payment_status")


def stage_payments(raw: DataFrame) -> DataFrame:
    """Staging view: typed amount and date plus ``is_failed`` on the exact raw status."""
    return raw.select(
        "payment_id", "merchant_id", "customer_id",
        F.col("payment_amount").cast("double").alias("payment_amount"),
        parse_iso_date("payment_date").alias("payment_date"),
        "payment_status",
        F.when(F.col("payment_status") == "failed", 1).otherwise(0).alias("is_failed"),
    )


def lenient_payments(raw: DataFrame) -> DataFrame:
    """Dashboard load that keeps every row: default amount 0 and status 'success'."""
    status = F.lower(F.coalesce(F.col("payment_status"), F.lit("success")))
    amount = F.coalesce(F.col("payment_amount"), F.lit(0.0))
    d = parse_iso_date("payment_date")
    failed = F.when(status == "failed", 1).otherwise(0)
    return raw.select(
        "payment_id", d.alias("payment_date"), amount.alias("payment_amount"),
        status.alias("payment_status"), failed.alias("is_failed"),
        F.when(status == "success", 1).otherwise(0).alias("is_success"),
        F.when(status == "failed", amount).otherwise(F.lit(0.0)).alias("failed_amount"),
        year_month(d).alias("year_month"),
    )


def status_counts(raw: DataFrame) -> DataFrame:
    """Rows per raw status value (spelling variants kept apart) and its normal form."""
    return (raw.groupBy(F.col("payment_status").alias("status"))
            .agg(F.count(F.lit(1)).alias("payment_count"))
            .select("status", normalised_status("status").alias("normalised"), "payment_count"))


def distinct_submissions(scheduled: DataFrame) -> DataFrame:
    """Upcoming payment submissions with exact copies collapsed."""
    return scheduled.dropDuplicates()


def quarantine_rules() -> list:
    """Input rules of an upcoming payment, in the order they are reported."""
    return [
        ("missing_payment_id", F.col("payment_id").isNull()),
        ("missing_payment_date", F.col("payment_date").isNull()),
        ("missing_amount", F.col("payment_amount").isNull()),
        ("non_positive_amount", F.col("payment_amount") <= 0),
        ("negative_mandate_age", F.col("mandate_age_days") < 0),
        ("negative_failure_count", F.col("previous_failure_count") < 0),
        ("negative_days_since_success", F.col("days_since_last_success") < 0),
    ]


def quarantine_reason():
    """First broken input rule of a submission, null when valid."""
    expr = None
    for reason, cond in quarantine_rules():
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def with_quarantine_reason(submissions: DataFrame) -> DataFrame:
    return submissions.withColumn("reason", quarantine_reason())


def quarantine_report(submissions: DataFrame) -> DataFrame:
    """Distinct submissions with their first failing rule (null = valid)."""
    return with_quarantine_reason(submissions).select(
        "payment_id", "submitted_at", "payment_amount", "reason")


def valid_submissions(submissions: DataFrame) -> DataFrame:
    """Valid submissions with the workflow defaults filled in.

    ``submission`` tells them apart by what was submitted, so also two that
    differ only by a missing field and its default.
    """
    valid = with_quarantine_reason(submissions).where(F.col("reason").isNull()).drop("reason")
    return valid.select(*[
        F.coalesce(F.col(c), F.lit(WORKFLOW_DEFAULTS[c])).alias(c) if c in WORKFLOW_DEFAULTS
        else F.col(c) for c in valid.columns],
        F.sha2(F.to_json(F.struct(*sorted(valid.columns))), 256).alias("submission"))


def _numbered(submissions: DataFrame) -> DataFrame:
    """``submissions`` with ids by arrival for those that have none."""
    first = ["submitted_at", "merchant_id", "customer_id", "payment_amount"]
    order = [F.col(c).asc_nulls_last() for c in (*first, *[c for c in submissions.columns if c not in ("payment_id", *first)])]
    numbered = with_global_position(submissions.where(F.col("payment_id").isNull()), order, "__n").withColumn(
        "payment_id", F.format_string("UPCOMING-%05d", F.col("__n"))).drop("__n")
    return submissions.where(F.col("payment_id").isNotNull()).unionByName(numbered)


def fill_upload_defaults(submissions: DataFrame,
                         run_date: _dt.date = _dt.date(2026, 1, 1), number: bool = True) -> DataFrame:
    """Complete upcoming payments so every row can be scored.

    Rows without ``payment_id`` are numbered ``UPCOMING-00001``.. by arrival
    (submitted_at, merchant, customer, amount) with a distributed global
    position, then defaults, clipping and day fields are applied.  They stay
    without an id when ``number`` is false.
    """
    ids = _numbered(submissions) if number else submissions
    d = F.coalesce(F.col("payment_date"), F.lit(run_date))
    out = ids.select(
        "payment_id", "submitted_at", "merchant_id", "customer_id",
        F.coalesce("payment_amount", F.lit(UPLOAD_DEFAULTS["payment_amount"])).alias("payment_amount"),
        F.coalesce("currency", F.lit(UPLOAD_DEFAULTS["currency"])).alias("currency"),
        d.alias("payment_date"),
        F.least(F.dayofmonth(d), F.lit(28)).alias("payment_day_of_month"),
        day_name(d).alias("day_of_week"),
        *[F.greatest(F.coalesce(c, F.lit(UPLOAD_DEFAULTS[c])), F.lit(0)).alias(c)
          for c in ("mandate_age_days", "previous_failure_count")],
        *[F.coalesce(c, F.lit(UPLOAD_DEFAULTS[c])).alias(c)
          for c in ("bank_country", "bank_type", "estimated_balance_band")],
        F.greatest(F.coalesce("days_since_last_success",
                              F.lit(UPLOAD_DEFAULTS["days_since_last_success"])),
                   F.lit(0)).alias("days_since_last_success"),
        F.coalesce("payment_type", F.lit(UPLOAD_DEFAULTS["payment_type"])).alias("payment_type"),
    )
    return out.select(*SCHEDULED_FEATURE_COLUMNS)


def normalise_scored_uploads(scored: DataFrame,
                             run_date: _dt.date = _dt.date(2026, 1, 5)) -> DataFrame:
    """Scored uploads with both probability and 0-100 score and a date on every row."""
    p, s = F.col("risk_probability"), F.col("risk_score")
    return (scored.dropDuplicates(["payment_id", "model_version"])
            .select("payment_id", "model_version", "payment_amount",
                    F.coalesce(p, s / F.lit(100.0)).alias("risk_probability"),
                    F.coalesce(s, p * F.lit(100.0)).alias("risk_score"),
                    F.coalesce(F.col("payment_date"), F.lit(run_date)).alias("payment_date"),
                    "previous_failure_count", "scored_at"))
