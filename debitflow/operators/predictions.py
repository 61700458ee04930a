"""Prediction records of the approval workflow and their side tables.

From the rule-scored predictions: the stored prediction record (with the
input payload and the recommended action), the pending approval action of
every prediction that needs approval (with its retry recommendation and the
idempotency key ``prediction:<id>``), and one ``prediction.created`` audit
event per prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitflow.operators import retry as R
from debitflow.operators import scoring as S

PAYLOAD_FIELDS = ["payment_id", "merchant_id", "customer_id", "payment_amount", "currency",
                  "payment_date", "mandate_age_days", "previous_failure_count", "bank_country",
                  "bank_type", "estimated_balance_band", "days_since_last_success", "payment_type"]


def prediction_records(predicted: DataFrame) -> DataFrame:
    return predicted.select(
        *S.PREDICTION_COLUMNS, "prediction_id",
        F.struct(*PAYLOAD_FIELDS).alias("input_payload"),
        S.action_sentence(S.action_rule(None)).alias("recommended_action"))


def pending_actions(predicted: DataFrame) -> DataFrame:
    return (R.workflow_retry(predicted.where(F.col("needs_approval")),
                             keep=("prediction_id", "payment_id", "submitted_at"))
            .select(F.sha2(F.concat(F.lit("action:"), F.col("prediction_id")), 256).substr(1, 32)
                    .alias("action_id"), "prediction_id", "payment_id", "submitted_at",
                    F.lit("pending").alias("status"),
                    F.concat(F.lit("prediction:"), F.col("prediction_id")).alias("idempotency_key"),
                    F.struct("recommended_retry_date", "expected_success_probability",
                             "expected_recovery_amount").alias("recommendation")))


def prediction_audit(predicted: DataFrame) -> DataFrame:
    return predicted.select(
        F.concat(F.lit("audit:"), F.col("prediction_id")).alias("audit_id"),
        F.lit("prediction.created").alias("event_type"), F.lit("prediction").alias("entity_type"),
        F.col("prediction_id").alias("entity_id"),
        F.create_map(F.lit("payment_id"), F.col("payment_id"),
                     F.lit("prediction_version"), F.col("prediction_version"),
                     F.lit("threshold"), F.col("threshold").cast("string"),
                     F.lit("risk_probability"), F.col("risk_probability").cast("string"))
        .alias("details"),
        F.col("submitted_at").alias("created_at"))


def payload_round_trip(records: DataFrame) -> DataFrame:
    """Payload serialised to JSON text as stored, parsed back, and compared with the original."""
    js = F.to_json("input_payload")
    schema = records.schema["input_payload"].dataType.simpleString()
    back = F.from_json(js, schema)
    return records.select("payment_id", "submitted_at", js.alias("payload_json"),
                          F.coalesce(back == F.col("input_payload"), F.lit(False)).alias("round_trip_ok"))
