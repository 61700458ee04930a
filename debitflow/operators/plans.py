"""Operations plans per prediction, their validation, and the governance controls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitflow.operators import scoring as S
from debitflow.schema import DECISION_THRESHOLD, PLAN_TOOLS

STEP_TYPE = "array<struct<tool:string,requires_approval:boolean>>"


def _step(tool: str, approval: bool):
    return F.struct(F.lit(tool).alias("tool"), F.lit(approval).alias("requires_approval"))


def operations_plans(predicted: DataFrame) -> DataFrame:
    """Deterministic plan: score, and for risky payments recommend, approve, execute."""
    risky = F.col("risk_probability") >= DECISION_THRESHOLD
    steps = F.when(risky, F.array(_step("score_payment", False),
                                  _step("create_retry_recommendation", False),
                                  _step("request_human_approval", True),
                                  _step("execute_retry", True))
                   ).otherwise(F.array(_step("score_payment", False)))
    rule = S.action_rule(None)
    summary = F.concat(F.col("payment_id"), F.lit(" is "), F.col("risk_level"), F.lit(" risk at "),
                       F.format_string("%.1f%%", F.col("risk_probability") * 100.0), F.lit(". "),
                       S.action_sentence(rule))
    return predicted.select("payment_id", "submitted_at", steps.alias("steps"),
                            F.size(steps).alias("step_count"), summary.alias("summary"),
                            F.lit("deterministic_fallback").alias("source"))


def plan_violations(plans: DataFrame) -> DataFrame:
    """One row per (plan, violation) for plans that break the tool or approval rules."""
    tools = F.transform("steps", lambda s: s["tool"])
    first_exec = F.array_position(tools, "execute_retry")
    first_appr = F.array_position(tools, "request_human_approval")
    catalog = F.array(*[F.lit(t) for t in PLAN_TOOLS])
    checks = F.array(
        F.when(F.coalesce(F.size("steps"), F.lit(0)) <= 0, "empty_plan"),
        F.when(F.exists(tools, lambda t: ~F.array_contains(catalog, F.coalesce(t, F.lit("")))), "unknown_tool"),
        F.when((first_exec > 0) & ((first_appr == 0) | (first_appr > first_exec)), "execute_before_approval"),
        F.when((first_exec > 0) & ~F.coalesce(F.element_at("steps", first_exec.cast("int"))["requires_approval"],
                                             F.lit(False)), "execute_not_flagged"),
    )
    return plans.select("payment_id", "submitted_at",
                        F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("violation"))


def prediction_view(state: DataFrame, predicted: DataFrame) -> DataFrame:
    """Each action with the latest valid prediction of its payment."""
    latest = predicted.groupBy("payment_id").agg(
        F.max_by(F.struct("submitted_at", "risk_probability", "risk_level"),
                 F.col("submitted_at")).alias("__p"))
    return (state.join(latest, "payment_id", "left")
            .select("action_id", "payment_id", "status", "reviewer_decision",
                    F.col("__p.submitted_at").alias("submitted_at"),
                    F.col("__p.risk_probability").alias("risk_probability"),
                    F.col("__p.risk_level").alias("risk_level")))


def shadow_agreement(state: DataFrame, predicted: DataFrame) -> DataFrame:
    """How often reviewers decide as the scoring rule would, for each risk level.

    The rule recommends a retry from the decision threshold on.  Actions without
    a decision, or whose payment has no valid submission, are left out.
    """
    latest = predicted.groupBy("payment_id").agg(
        F.max(F.struct("submitted_at", "risk_probability", "risk_level")).alias("__p"))
    approved = F.col("reviewer_decision") == "approved"
    agreed = approved == (F.col("__p.risk_probability") >= DECISION_THRESHOLD)
    return state.where(F.col("reviewer_decision").isNotNull()).join(latest, "payment_id").groupBy(
        F.col("__p.risk_level").alias("risk_level")).agg(
        F.count(F.lit(1)).alias("decided"), F.count(F.when(approved, 1)).alias("approved"),
        F.count(F.when(~approved, 1)).alias("rejected"), F.count(F.when(agreed, 1)).alias("agreed"),
        (F.count(F.when(agreed, 1)) / F.count(F.lit(1))).alias("agreement_rate"))


CONTROLS = ("high_risk_routes_to_approval", "low_risk_does_not_create_action", "rbac_enforced",
            "approval_gate_enforced", "execution_is_idempotent", "audit_and_trace_complete",
            "agent_plan_is_approval_safe")


def governance_controls(predicted: DataFrame, violations: DataFrame, audit: DataFrame, grants: DataFrame,
                        spans: DataFrame) -> DataFrame:
    """Seven control checks, each a count of offending items; passed when zero.

    The checks rest on the records themselves: ``audit`` has the accepted events
    (``ledger.classify``) with their role and trace, and roles are held against
    ``grants`` again.
    """
    p = F.col("risk_probability")
    c1 = predicted.agg(F.count(F.when((p >= DECISION_THRESHOLD) & ~F.col("needs_approval"), 1)).alias("v"))
    c2 = predicted.agg(F.count(F.when((p < DECISION_THRESHOLD) & F.col("needs_approval"), 1)).alias("v"))
    allowed = grants.select("role", F.col("operation").alias("event_type")).distinct()
    c3 = audit.join(F.broadcast(allowed), ["role", "event_type"], "left_anti").agg(F.count(F.lit(1)).alias("v"))
    place, executed = F.struct("ts", "event_id"), F.col("audit_type") == "retry.executed"
    first = audit.where(executed).groupBy("action_id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    decided = audit.where(F.col("audit_type") == "retry.reviewed").join(first, "action_id").where(
        place < F.col("first")).groupBy("action_id").agg(F.max_by("decision", place).alias("decision"))
    c4 = first.join(decided, "action_id", "left").agg(
        F.count(F.when(F.coalesce("decision", F.lit("")) != "approved", 1)).alias("v"))
    c5 = first.agg(F.count(F.when(F.col("n") > 1, 1)).alias("v"))
    traced = spans.select("trace_id").distinct()
    c6 = audit.join(traced, "trace_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    c7 = violations.select("payment_id", "submitted_at").distinct().agg(F.count(F.lit(1)).alias("v"))
    parts = [c.select(F.lit(name).alias("control"), F.col("v").cast("long").alias("violations"))
             for name, c in zip(CONTROLS, (c1, c2, c3, c4, c5, c6, c7))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("passed", F.col("violations") == 0)
