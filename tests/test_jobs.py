"""Storing jobs: reruns, partition reloads, pruning, exports, upserts and model fallback."""

import datetime as dt
import os

import pytest

from debitflow import catalog as K
from debitflow.plans import jobs as J
from debitflow.schema import ACTION_EVENTS, SCHEDULED_PAYMENTS
from debitflow.sources import sinks
from debitflow.sources.tables import MissingColumnsError


def test_clean_load_rerun_gives_same_table(spark, data_dir, tmp_path):
    out = str(tmp_path)
    first = sorted(tuple(r) for r in J.clean_load(spark, data_dir, out).collect())
    second = sorted(tuple(r) for r in J.clean_load(spark, data_dir, out).collect())
    assert first == second
    raw_ids = {r.payment_id for r in spark.read.parquet(os.path.join(data_dir, "payments.parquet"))
               .select("payment_id").collect()}
    assert {r[0] for r in first} <= raw_ids
    assert len({r[0] for r in first}) == len(first)


def test_missing_columns_fail_with_sorted_list(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.createDataFrame([("p1", 1.0)], "payment_id string, payment_amount double").write.parquet(
        os.path.join(src, "payments.parquet"))
    with pytest.raises(MissingColumnsError) as err:
        J.clean_load(spark, src, str(tmp_path / "out"))
    assert err.value.missing == sorted(err.value.missing)
    assert "payment_status" in err.value.missing and "payment_id" not in err.value.missing


def test_dated_landing_reloads_only_given_days(spark, data_dir, tmp_path):
    out = str(tmp_path)
    full = {r.dt: (r.payments, r.failed) for r in J.dated_landing(spark, data_dir, out).collect()}
    assert sum(v[0] for v in full.values()) == K.cleaned_payments(spark, data_dir).count()
    day = sorted(full)[3]
    again = {r.dt: (r.payments, r.failed) for r in J.dated_landing(spark, data_dir, out, days=[day]).collect()}
    assert again == full
    one = J.read_landed_day(spark, out, day)
    assert one.count() == full[day][0]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_export_writes_four_csv_folders_and_fails_without_input(spark, data_dir, tmp_path):
    out = str(tmp_path)
    counts = {r.analysis_name: r.row_count for r in J.analyses_export(spark, data_dir, out).collect()}
    assert counts["monthly_success_rates"] == K.monthly_success_rates(spark, data_dir).count()
    for name in counts:
        path = sinks.latest_snapshot(spark, os.path.join(out, "exports", name))
        header = spark.read.text(path).first()[0]
        assert header.split(",")[0] in ("year_month", "merchant_id", "customer_id", "bank_country")
    with pytest.raises(FileNotFoundError):
        J.analyses_export(spark, str(tmp_path / "nothing"), str(tmp_path / "o2"))
    assert not os.path.exists(str(tmp_path / "o2"))


def test_submissions_are_stored_apart(spark, data_dir, tmp_path):
    out = str(tmp_path)
    both = J.split_submissions(spark, data_dir, out)
    valid, broken = (sinks.read_latest(spark, os.path.join(out, n)) for n in ("submissions_valid", "submissions_quarantined"))
    assert valid.where("reason is not null or payment_amount <= 0").count() == 0
    assert broken.where("reason is null").count() == 0 and broken.count() > 0
    assert valid.count() + broken.count() == both.count() == K.submissions(spark, data_dir).count()


def test_control_report_scores_passed_controls(spark, tmp_path):
    out = str(tmp_path)
    controls = [("a", 0, True), ("b", 2, False), ("c", 0, True)]
    stored = J.control_report(spark, spark.createDataFrame(controls, "control string, violations long, passed boolean"), out)
    assert sorted(tuple(r) for r in stored.collect()) == controls
    assert tuple(sinks.read_latest(spark, os.path.join(out, "governance_score")).first()) == (2, 3, 66.7)


def test_ledger_fold_converges_on_rerun(spark, data_dir, tmp_path):
    out = str(tmp_path)
    first = sorted(tuple(r) for r in J.ledger_fold(spark, data_dir, out).collect())
    second = sorted(tuple(r) for r in J.ledger_fold(spark, data_dir, out).collect())
    assert first == second
    audit = sinks.read_latest(spark, os.path.join(out, "audit_events"))
    assert audit.count() == audit.select("event_id").distinct().count()
    assert audit.count() == K.audit_trail(spark, data_dir).count()


def test_late_events_and_submissions_correct_stored_actions(spark, tmp_path):
    # Made-up events: a late request takes the key of a1, whose execution then never happened.
    t0 = dt.datetime(2026, 1, 1)

    def event(name, action, minute, kind, role, decision=None, reason=None, key="shared-key"):
        at = t0 + dt.timedelta(minutes=minute)
        return (name, action, "p", f"UP-{action}", at, kind, "user", role, decision, reason, key, "t", at)

    def submission(action, due, minute, amount=5.0):
        return (f"UP-{action}", "M1", "C1", amount, "GBP", due, 1, 0, "GB", "x", "low", 1, "recurring", "api",
                t0 + dt.timedelta(minutes=minute))

    def fold(events, submissions):
        source = str(tmp_path / f"source{len(events)}-{len(submissions)}")
        for name, rows, schema in (
                ("action_events", events, ACTION_EVENTS), ("scheduled_payments", submissions, SCHEDULED_PAYMENTS),
                ("role_grants", [("reviewer", "decide"), ("operator", "request"), ("operator", "execute")],
                 "role string, operation string")):
            spark.createDataFrame(rows, schema).write.parquet(os.path.join(source, f"{name}.parquet"))
        state = {r.action_id: r.action_outcome for r in J.ledger_fold(spark, source, str(tmp_path / "out")).collect()}
        audit = sinks.read_latest(spark, str(tmp_path / "out" / "audit_events"))
        return state, {(r.event_id, r.action_outcome) for r in audit.collect()}

    def run(action, key):
        return [event(f"{action}-1", action, 10, "request", "operator", key=key),
                event(f"{action}-2", action, 20, "decide", "reviewer", "approved", "fine by me"),
                event(f"{action}-3", action, 30, "execute", "operator", key=key)]

    other, subs = run("a9", "other-key"), [submission("a1", dt.date(2026, 1, 8), 1), submission("a9", dt.date(2026, 1, 1), 1)]
    state, audit = fold(run("a1", "shared-key") + other, subs)  # Thursday + 2 is a Saturday, moved to Tuesday
    assert state == {"a1": "retry_scheduled:2026-01-13", "a9": "retry_scheduled:2026-01-06"}
    assert len(audit) == 6 and ("a1-3", state["a1"]) in audit and ("a1-2", None) in audit
    late = [event("a2-1", "a2", 5, "request", "operator")]
    state, audit = fold(run("a1", "shared-key") + late, [*subs, submission("a9", dt.date(2026, 1, 4), 9),
                                                         submission("a9", dt.date(2026, 1, 20), 99, amount=-1.0)])
    assert state == {"a2": None, "a9": "retry_scheduled:2026-01-06"}
    assert audit == {("a2-1", None), ("a9-1", None), ("a9-2", None), ("a9-3", "retry_scheduled:2026-01-06")}
    state, audit = fold(late, [submission("a9", dt.date(2026, 1, 5), 9)])
    assert state["a9"] == "retry_scheduled:2026-01-07" and ("a9-3", state["a9"]) in audit


def test_catalog_names_point_to_the_newest_version(spark, data_dir, tmp_path):
    spark.conf.set("spark.debitflow.output.dir", str(tmp_path))
    try:
        for _ in range(2):
            stored = K.payments_clean_load(spark, data_dir)
            exported = {r.analysis_name: r.row_count for r in K.sql_analyses_export(spark, data_dir).collect()}
        assert spark.table("debitflow.payments_clean").count() == stored.count()
        for name, n in exported.items():
            assert spark.table(f"debitflow.exports_{name}").count() == n
        first = spark.range(3)
        sinks.write_snapshot(first, str(tmp_path / "tables" / "payments_clean"))
        assert spark.table("debitflow.payments_clean").columns == ["id"]
    finally:
        spark.conf.unset("spark.debitflow.output.dir")


def test_reloaded_day_without_payments_becomes_empty(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "payments.parquet"))
    days = {r.dt: r.payments for r in J.dated_landing(spark, small_dir, str(tmp_path / "out")).collect()}
    gone, other = sorted(days)[2:4]
    source = str(tmp_path / "source")
    raw.where(~raw.payment_date.isin(str(gone), str(other))).write.parquet(os.path.join(source, "payments.parquet"))
    again = {r.dt: r.payments for r in J.dated_landing(spark, source, str(tmp_path / "out"), days=[gone]).collect()}
    assert again == {d: n for d, n in days.items() if d != gone}
    again = {r.dt: r.payments for r in J.dated_landing(spark, source, str(tmp_path / "out")).collect()}
    assert again == {d: n for d, n in days.items() if d not in (gone, other)}


def test_batch_scoring_falls_back_without_model(spark, small_dir, tmp_path):
    scored = J.batch_scoring(spark, small_dir, str(tmp_path))
    rows = scored.collect()
    assert len(rows) == K.cleaned_payments(spark, small_dir).count()
    assert all(0 <= r.failure_probability <= 1 and r.high_risk == (r.failure_probability >= 0.30) for r in rows)


def test_predict_and_audit_stores_actions_for_risky_predictions(spark, data_dir, tmp_path):
    out = str(tmp_path)
    preds = J.predict_and_audit(spark, data_dir, out)
    risky = preds.where("needs_approval").count()
    actions = sinks.read_latest(spark, os.path.join(out, "pending_actions"))
    assert actions.count() == risky
    assert actions.where("idempotency_key NOT LIKE 'prediction:%'").count() == 0
    audit = sinks.read_latest(spark, os.path.join(out, "prediction_audit"))
    assert audit.count() == preds.count()
    quarantine = sinks.read_latest(spark, os.path.join(out, "quarantine"))
    assert quarantine.count() + preds.count() == K.submissions(spark, data_dir).count()


def test_landed_day_is_in_one_file(spark, small_dir, tmp_path):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # several tasks, as for a large table
    try:
        J.dated_landing(spark, small_dir, str(tmp_path / "out"))
    finally:
        spark.conf.unset(coalesce)
    days = list((tmp_path / "out" / "payments_by_day").glob("dt=*"))
    assert len(days) > 100 and all(len(list(day.glob("*.parquet"))) == 1 for day in days)
