"""Risk scoring of payments: the transparent rule, the dashboard heuristic,
labels, recommendations and explanations.

All scores are column expressions evaluated where the rows are; the only
lookup is the per-merchant history failure rate, an aggregate whose join
strategy (broadcast or shuffle) AQE picks from its measured size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debitflow.functions.columns import clip, flag, round_half_up, weekday_index
from debitflow.schema import DECISION_THRESHOLD, RULE_MODEL_VERSION
from debitflow.session import cut_lineage


# ---------------------------------------------------------------- rule score

def rule_probability(monday: Column) -> Column:
    """Transparent failure probability of a valid submission, rounded to 4 dp."""
    risk = (F.lit(0.08)
            + F.lit(0.06) * F.least(F.col("previous_failure_count"), F.lit(5))
            + F.lit(0.10) * flag(F.col("estimated_balance_band") == "low")
            + F.lit(0.07) * flag(F.col("mandate_age_days") < 30)
            + F.lit(0.04) * flag(monday)
            + F.lit(0.02) * flag(F.col("payment_amount") > 500)
            + F.lit(0.03) * flag(F.col("days_since_last_success") > 60))
    return F.round(clip(risk, 0.02, 0.92), 4)


def api_risk_level(p: Column) -> Column:
    return (F.when(p >= 0.70, "critical").when(p >= 0.50, "high")
            .when(p >= DECISION_THRESHOLD, "medium").otherwise("low"))


def predictions(valid: DataFrame, version: str = RULE_MODEL_VERSION) -> DataFrame:
    """One prediction per valid submission with its rule score and approval need.

    ``prediction_id`` is derived from all submitted fields, so a rerun produces the
    same ids and submissions that differ in any field get different ones.
    """
    p = rule_probability(weekday_index("payment_date") == 0)
    scored = valid.withColumn("risk_probability", p)
    return scored.select(
        *[c for c in scored.columns if c != "submission"],
        F.col("submission").substr(1, 32).alias("prediction_id"),
        api_risk_level(F.col("risk_probability")).alias("risk_level"),
        F.lit(DECISION_THRESHOLD).alias("threshold"),
        (F.col("risk_probability") >= DECISION_THRESHOLD).alias("needs_approval"),
        F.lit(version).alias("prediction_version"),
    )


PREDICTION_COLUMNS = ["payment_id", "submitted_at", "risk_probability", "risk_level", "threshold",
                      "needs_approval", "prediction_version"]


# ---------------------------------------------------------------- dashboard heuristic

def merchant_totals(history: DataFrame) -> DataFrame:
    """Failed and all payments of each merchant; those without a merchant share the row of null."""
    return history.groupBy("merchant_id").agg(
        F.count(F.when(F.col("payment_status") == "failed", 1)).alias("failed"), F.count("*").alias("all"))


def merchant_rates(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-merchant failure share, and the overall share as a one-row table."""
    per_merchant = totals.where("merchant_id is not null").select(
        "merchant_id", (F.col("failed") / F.col("all")).alias("__merchant_rate"))
    overall = totals.agg((F.sum("failed") / F.sum("all")).alias("__overall_rate"))
    return per_merchant, overall


def heuristic_scores(filled: DataFrame, history: DataFrame | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Baseline probability: rule terms plus 0.45 x the merchant's history failure share.

    The shares come from stored ``totals`` (see ``merchant_totals``), or from ``history``.
    """
    per_merchant, overall = merchant_rates(cut_lineage(merchant_totals(history)) if totals is None else totals)
    j = (filled.join(per_merchant, "merchant_id", "left")
         .crossJoin(F.broadcast(overall)))
    rate = F.coalesce(F.col("__merchant_rate"), F.col("__overall_rate"))
    risk = (F.lit(0.08)
            + F.lit(0.06) * F.least(F.greatest(F.col("previous_failure_count"), F.lit(0)), F.lit(5))
            + F.lit(0.10) * flag(F.col("estimated_balance_band") == "low")
            + F.lit(0.07) * flag(F.col("mandate_age_days") < 30)
            + F.lit(0.04) * flag(F.col("day_of_week") == "Monday")
            + F.lit(0.45) * rate
            + F.lit(0.02) * flag(F.col("payment_amount") > 500))
    return j.select(*filled.columns, rate.alias("merchant_rate"),
                    clip(risk, 0.02, 0.92).alias("risk_probability")).drop("__merchant_rate")


def calibrated_scores(filled: DataFrame, history: DataFrame) -> DataFrame:
    """Heuristic scores rescaled so that their mean meets the failure rate of the history."""
    scored = cut_lineage(heuristic_scores(filled, history).select("payment_id", "submitted_at", "risk_probability"))
    base = history.agg(F.avg(flag(F.col("payment_status") == "failed")).alias("base_rate"))
    mean = scored.agg(F.avg("risk_probability").alias("__mean"))
    return scored.crossJoin(F.broadcast(base.crossJoin(mean))).select(
        *scored.columns, "base_rate",
        clip(F.col("risk_probability") * F.col("base_rate") / F.col("__mean"), *CALIBRATED_RANGE).alias("calibrated_probability"))


#: Calibrated probabilities stay within these bounds.
CALIBRATED_RANGE = (0.015, 0.70)
HEURISTIC_NAME = "baseline risk scorer"


def dashboard_level(score: Column) -> Column:
    return (F.when(score >= 70, "CRITICAL").when(score >= 50, "HIGH")
            .when(score >= 30, "MEDIUM").otherwise("LOW"))


def risk_columns() -> list[Column]:
    """0-100 score, level, expected failure and revenue at risk that follow from ``risk_probability``."""
    p = F.col("risk_probability")
    score, yes = round_half_up(p * 100.0, 1), p >= DECISION_THRESHOLD
    return [score.alias("risk_score"), dashboard_level(score).alias("risk_level"),
            F.when(yes, "Yes").otherwise("No").alias("expected_to_fail"),
            F.when(yes, F.round("payment_amount", 2)).otherwise(F.lit(0.0)).alias("potential_revenue_at_risk")]


def dashboard_scores(filled: DataFrame, history: DataFrame) -> DataFrame:
    """Scored upcoming payments with 0-100 score, level and revenue at risk."""
    return heuristic_scores(filled, history).select(
        *filled.columns, "risk_probability", *risk_columns(),
        F.col("merchant_rate").alias("merchant_failure_rate"),
        F.lit(0.0).alias("amount_zscore"),
        F.lit(HEURISTIC_NAME).alias("model_source"),
    )


DASHBOARD_COLUMNS = ["payment_id", "submitted_at", "payment_amount", "payment_date",
                     "risk_probability", "risk_score", "risk_level", "expected_to_fail",
                     "potential_revenue_at_risk", "merchant_failure_rate", "model_source"]


# ---------------------------------------------------------------- labels and actions

def model_risk_label(p: Column) -> Column:
    return (F.when(p >= 0.65, "Critical risk").when(p >= 0.45, "High risk")
            .when(p >= 0.20, "Medium risk").when(p.isNotNull(), "Low risk"))


# Recommended action per rule, in rule order.
ACTION_SENTENCES = (
    ("multiple_failures", "Pause automatic retries and contact the customer to agree a payment plan."),
    ("low_balance", "Send a pre-collection reminder before the payment date."),
    ("new_mandate", "Verify the mandate details before collecting."),
    ("monday", "Move the retry to Tuesday or Wednesday."),
    ("inactive", "Re-engage the customer before collecting."),
    ("normal", "Proceed with normal collection and monitor."),
)


def action_rule(monday: Column | None = None) -> Column:
    """First matching recommendation rule; null inputs never match."""
    rules = [
        ("multiple_failures", F.col("previous_failure_count") > 2),
        ("low_balance", F.col("estimated_balance_band") == "low"),
        ("new_mandate", F.col("mandate_age_days") < 30),
    ]
    if monday is not None:
        rules.append(("monday", monday))
    rules.append(("inactive", F.col("days_since_last_success") > 60))
    expr = None
    for name, cond in rules:
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("normal")


def action_sentence(rule: Column) -> Column:
    expr = None
    for name, text in ACTION_SENTENCES:
        expr = F.when(rule == name, text) if expr is None else expr.when(rule == name, text)
    return expr


def recommended_actions(payments: DataFrame) -> DataFrame:
    rule = action_rule(F.col("day_of_week") == "Monday")
    return payments.select("payment_id", rule.alias("action_rule"),
                           action_sentence(rule).alias("recommended_action"))


def action_tier(score: Column) -> Column:
    return (F.when(score >= 70, "prioritise_outreach").when(score >= 50, "proactive_reminder")
            .when(score >= 30, "watchlist").otherwise("proceed_normally"))


def reason_codes(keep: int = 3) -> Column:
    """Up to ``keep`` plain-language reasons of a scored payment, in fixed priority order."""
    pfc, age = F.col("previous_failure_count"), F.col("mandate_age_days")
    z = F.abs(F.col("amount_zscore"))
    candidates = F.array(
        F.when(pfc >= 3, "repeated_failures").when(pfc > 0, "some_failures").otherwise("clean_history"),
        F.when(age < 30, "new_mandate").when(age < 90, "young_mandate").otherwise("established_mandate"),
        F.when(F.col("estimated_balance_band") == "low", "low_balance")
        .when(z <= 1, "normal_amount").otherwise("unusual_amount"),
        F.when(F.col("day_of_week") == "Monday", "monday_collection"),
        F.when(F.col("merchant_failure_rate") >= 0.18, "merchant_risk"),
    )
    return F.slice(F.filter(candidates, lambda x: x.isNotNull()), 1, keep)


def failure_reasons(scored: DataFrame, keep: int = 3) -> DataFrame:
    """A row for each reason of each payment."""
    return scored.select("payment_id", "submitted_at", F.posexplode(reason_codes(keep)).alias("pos", "reason")).select(
        "payment_id", "submitted_at", (F.col("pos") + 1).cast("int").alias("position"), "reason")


DRIVERS = ("previous failures", "low balance", "new mandate", "Monday", "merchant risk",
           "amount pattern")


def contributions(scored: DataFrame) -> DataFrame:
    """Six signed driver contributions per payment, the strongest marked (ties to the earlier)."""
    vals = [
        F.col("previous_failure_count").cast("double") * 6.0,
        F.when(F.col("estimated_balance_band") == "low", 10.0).otherwise(-2.0),
        F.when(F.col("mandate_age_days") < 30, 7.0).otherwise(-3.0),
        F.when(F.col("day_of_week") == "Monday", 4.0).otherwise(-1.0),
        F.col("merchant_failure_rate") * 45.0,
        F.least(F.abs(F.col("amount_zscore")) * 2.0, F.lit(8.0)),
    ]
    top_abs = F.greatest(*[F.abs(v) for v in vals])
    top = None
    for name, v in zip(DRIVERS, vals):
        top = F.when(F.abs(v) == top_abs, name) if top is None else top.when(F.abs(v) == top_abs, name)
    arr = F.array(*[F.struct(F.lit(n).alias("driver"), v.alias("contribution"))
                    for n, v in zip(DRIVERS, vals)])
    out = scored.select("payment_id", "submitted_at", top.alias("__top"), F.explode(arr).alias("d"))
    return out.select("payment_id", "submitted_at", "d.driver", "d.contribution",
                      F.coalesce(F.col("d.driver") == F.col("__top"), F.lit(False)).alias("is_top"))


def prediction_summary(scored: DataFrame) -> DataFrame:
    hc = F.col("risk_level").isin("HIGH", "CRITICAL")
    return scored.agg(
        F.count(F.lit(1)).alias("scored_count"),
        F.count(F.when(hc, 1)).alias("high_critical_count"),
        F.coalesce(F.sum(F.when(hc, F.col("payment_amount"))), F.lit(0.0)).alias("high_critical_value"),
        F.count(F.when(F.col("risk_probability") >= DECISION_THRESHOLD, 1)).alias("expected_to_fail_count"))


def review_queue(scored: DataFrame, capacity: int = 50) -> DataFrame:
    """Top ``capacity`` payments by risk-weighted value, with the totals they cover."""
    pv = (F.col("risk_probability") * F.col("payment_amount")).alias("priority_value")
    order = [F.col("priority_value").desc(), F.col("payment_id").asc(), F.col("submitted_at").asc()]
    head = (scored.select("payment_id", "submitted_at", "payment_amount", "risk_probability", pv)
            .orderBy(*order).limit(capacity))
    # At most ``capacity`` rows remain: whole-table windows are bounded here.
    whole = Window.partitionBy()
    return head.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "payment_id", "submitted_at",
        "priority_value", F.sum("payment_amount").over(whole).alias("value_reviewed"),
        F.sum("risk_probability").over(whole).alias("expected_failures_covered"))


def upcoming_sample(payments: DataFrame, n: int = 250,
                    anchor: _dt.date = _dt.date(2026, 1, 1)) -> DataFrame:
    """Demonstration upcoming set: the riskiest historical payments re-dated over two weeks."""
    failed_amount = F.when(F.col("payment_status") == "failed", F.col("payment_amount")).otherwise(0.0)
    order = [F.col("previous_failure_count").desc_nulls_last(), F.col("__fa").desc(),
             F.col("payment_amount").desc(), F.col("payment_id").asc()]
    head = payments.withColumn("__fa", failed_amount).orderBy(*order).limit(n)
    i = F.row_number().over(Window.orderBy(*order)) - 1
    numbered = head.withColumn("__i", i)
    return numbered.select(
        F.format_string("SAMPLE-UPCOMING-%05d", F.col("__i") + 1).alias("payment_id"),
        F.col("payment_id").alias("source_payment_id"),
        F.date_add(F.lit(anchor), (F.col("__i") % 14 + 1).cast("int")).alias("payment_date"),
        "previous_failure_count", "payment_amount",
        F.lit("success").alias("payment_status"))


def review_capacity(scored: DataFrame, capacity: int = 50) -> DataFrame:
    """Totals covered by a review queue of ``capacity`` payments: value, expected failures, size."""
    q = review_queue(scored, capacity)
    return q.agg(F.count(F.lit(1)).alias("reviewed"),
                 F.coalesce(F.first("value_reviewed"), F.lit(0.0)).alias("value_reviewed"),
                 F.coalesce(F.first("expected_failures_covered"), F.lit(0.0)).alias("expected_failures_covered"))
