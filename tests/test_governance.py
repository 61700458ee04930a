"""Plans, their checks and the governance controls on records that break the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from debitflow import catalog as K
from debitflow.operators import ledger as G
from debitflow.operators import metrics as M
from debitflow.operators import plans as PL

T0 = dt.datetime(2026, 1, 1)


def test_plans_follow_the_risk(spark, small_dir):
    scored = {(r.payment_id, r.submitted_at): r for r in K.rule_scores(spark, small_dir).collect()}
    plans = K.operations_plans(spark, small_dir).collect()
    assert len(plans) == len(scored) and K.plan_violations(spark, small_dir).count() == 0
    for plan in plans:
        own = scored[plan.payment_id, plan.submitted_at]
        steps = [("score_payment", False)]
        if own.risk_probability >= 0.3:
            steps += [("create_retry_recommendation", False), ("request_human_approval", True), ("execute_retry", True)]
        assert [tuple(s) for s in plan.steps] == steps and plan.step_count == len(steps)
        assert plan.summary.startswith(f"{plan.payment_id} is {own.risk_level} risk at {own.risk_probability * 100:.1f}%. ")


def test_broken_plans_are_found(spark):
    # Made-up plans.
    approve, run = ("request_human_approval", True), ("execute_retry", True)
    plans = {"fine": [approve, run], "empty": [], "none": None, "late": [run, approve], "alone": [("execute_retry", False)],
             "odd": [("delete_all", False), (None, False)]}
    frame = spark.createDataFrame([(name, T0, steps) for name, steps in plans.items()],
                                  f"payment_id string, submitted_at timestamp, steps {PL.STEP_TYPE}")
    assert {(r.payment_id, r.violation) for r in PL.plan_violations(frame).collect()} == {
        ("empty", "empty_plan"), ("none", "empty_plan"), ("late", "execute_before_approval"),
        ("alone", "execute_before_approval"), ("alone", "execute_not_flagged"), ("odd", "unknown_tool")}


def test_each_control_finds_its_violation(spark):
    # Made-up records; every control has one or two offending items.
    predicted = spark.createDataFrame([(0.3, False), (0.9, True), (0.1, True), (0.2, True), (0.1, False)],
                                      "risk_probability double, needs_approval boolean")
    violations = spark.createDataFrame([("p", T0, "a"), ("p", T0, "b")], "payment_id string, submitted_at timestamp, violation string")
    grants = spark.createDataFrame([("reviewer", "decide"), ("operator", "execute")], "role string, operation string")

    def entry(action, minute, kind, role, decision=None, trace="t"):
        return (f"{action}{minute}", action, T0 + dt.timedelta(minutes=minute), {"d": "decide", "e": "execute"}[kind], role,
                decision, trace, {"d": "retry.reviewed", "e": "retry.executed"}[kind])

    audit = spark.createDataFrame([
        entry("fine", 1, "d", "reviewer", "rejected"), entry("fine", 2, "d", "reviewer", "approved"), entry("fine", 3, "e", "operator"),
        entry("role", 1, "d", "viewer", "approved"), entry("role", 2, "e", "operator", trace="lost"),
        entry("gate", 1, "d", "reviewer", "approved"), entry("gate", 2, "d", "reviewer", "rejected"), entry("gate", 3, "e", "operator"),
        entry("late", 1, "e", "operator"), entry("late", 2, "d", "reviewer", "approved"), entry("late", 3, "e", "operator")],
        "event_id string, action_id string, ts timestamp, event_type string, role string, decision string, trace_id string, audit_type string")
    spans = spark.createDataFrame([("t",)], "trace_id string")
    got = {r.control: (r.violations, r.passed) for r in PL.governance_controls(predicted, violations, audit, grants, spans).collect()}
    assert got == dict(zip(PL.CONTROLS, [(n, False) for n in (1, 2, 1, 2, 1, 1, 1)], strict=True))
    none = [x.limit(0) for x in (predicted, violations, audit)]
    assert all(r.passed for r in PL.governance_controls(*none, grants, spans).collect())


def test_latest_prediction_and_audit_lists(spark, small_dir):
    state, predicted = K.action_state(spark, small_dir).cache(), K.rule_scores(spark, small_dir)
    latest = {}
    for r in sorted(predicted.collect(), key=lambda r: r.submitted_at):
        latest[r.payment_id] = (r.submitted_at, r.risk_probability, r.risk_level)
    view = K.prediction_view(spark, small_dir).collect()
    assert len(view) == state.count() > 0
    assert all(tuple(r)[4:] == latest.get(r.payment_id, (None,) * 3) for r in view)
    audit = sorted(K.audit_trail(spark, small_dir).collect(), key=lambda r: (r.created_at, r.event_id), reverse=True)
    recent = sorted(K.recent_audit(spark, small_dir).collect())
    assert [(r["rank"], r.event_id) for r in recent] == [(i + 1, r.event_id) for i, r in enumerate(audit[:200])]


@pytest.mark.parametrize("text,ok", [
    ('{"action_id": "a"}', True), (' {"action_id": "a", "x": {"y": [1, null]}}\n', True), ("{}", True), ('{"action_id": "a"} }', False),
    ('{"action_id": "a"} {"action_id": "b"}', False), ('{"action_id": "a"}, {"action_id": "b"}', False),
    ('{"action_id": "a"}, "y": {}', False), ('{"action_id": "a"}], [{}', False), ('{"action_id": "a"}}, {"x": {}', False),
    ('{"action_id": "a"', False), ('["a"]', False), ('"a"', False), ("{'action_id': 'a'}", False), ("", False), (None, False)])
def test_span_metadata_is_one_whole_object(spark, text, ok):
    # Made-up metadata, much of it broken on purpose.
    span = spark.createDataFrame([("s", "t", text)], "span_id string, trace_id string, metadata_json string")
    row = G.span_metadata(span).head()
    assert (row.parse_ok, row.action_id) == (ok, "a" if ok and "action_id" in text else None)


def test_business_figures_by_hand(spark):
    metrics = spark.createDataFrame([("m", 6, 2, 4, 8, 0.75, 0.6)],
                                    "model_version string, tp long, fp long, fn long, tn long, precision double, recall double")
    impact = M.financial_impact(metrics)
    # 1,700 cases of 150 each; 1,020 are caught among 1,360 flagged, and 340 false alarms cost 3 each.
    assert tuple(impact.head()) == pytest.approx((1700, 255_000, 1020, 153_000, 1360, 340, 1020, 151_980))
    roi = {r.months: r for r in M.roi(impact).collect()}
    assert sorted(roi) == [3, 6, 12] and tuple(roi[6])[1:] == pytest.approx((911_880, 210_000, 701_880, 100 * 701_880 / 210_000))
    report = {r.label: tuple(r)[1:] for r in M.class_report(metrics).collect()}
    f0, f1 = 2 * 8 / (12 + 10), 2 * 6 / (8 + 10)
    assert report["0"] == pytest.approx((8 / 12, 0.8, f0, 10)) and report["1"] == pytest.approx((0.75, 0.6, f1, 10))
    for mean in ("macro avg", "weighted avg"):  # both classes have ten payments
        assert report[mean] == pytest.approx(((8 / 12 + 0.75) / 2, 0.7, (f0 + f1) / 2, 20))
    assert report["accuracy"] == (None, None, pytest.approx(0.7), 20)


def test_long_metrics_repeat_the_wide_ones(spark, small_dir):
    wide = {r.model_version: r.asDict() for r in K.model_comparison(spark, small_dir).collect()}
    long = K.metrics_long(spark, small_dir).collect()
    assert len(long) == 6 * len(wide) and all(r.value == pytest.approx(wide[r.model_version][r.metric]) for r in long)
    assert K.metrics_long(spark, small_dir).where(F.col("metric") == "n").count() == len(wide)


def test_evidence_of_executed_retries(spark, small_dir):
    state = {r.action_id: r for r in K.action_state(spark, small_dir).collect() if r.status == "executed"}
    events = {r.event_id: r for r in spark.read.parquet(f"{small_dir}/action_events.parquet").collect()}
    spans = {r.span_id: r for r in spark.read.parquet(f"{small_dir}/trace_spans.parquet").collect()}.values()
    audit = [r for r in K.audit_trail(spark, small_dir).collect() if r.action_id in state]
    got = K.retry_evidence(spark, small_dir).collect()
    assert {r.action_id for r in got} == set(state) and len(got) == len(state) > 0
    for r in got:
        own = [a for a in audit if a.action_id == r.action_id]
        by = next(a.actor for a in own if a.audit_type == "retry.executed")
        traces = {events[a.event_id].trace_id for a in own}
        lost = sum(events[a.event_id].trace_id not in {s.trace_id for s in spans} for a in own)
        errors = sum(s.trace_id in traces and s.status == "error" for s in spans)
        assert tuple(r)[4:] == (by, state[r.action_id].executed_at, r.reviewer in (r.requested_by, by), len(own), lost, errors)
