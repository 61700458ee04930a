"""Stream jobs on small hand-built inputs: late rows, restarts, sessions, de-duplication."""

import datetime as dt
import os

from pyspark.sql import functions as F

from debitflow import catalog as K
from debitflow.schema import ACTION_EVENTS, RAW_PAYMENTS, SCHEDULED_PAYMENTS
from debitflow.streaming import jobs as SJ

T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def _payment(pid, day, status, amount=10.0):
    return (pid, "M1", "C1", amount, "GBP", day, 1, "Monday", 10, 0, "GB", "high_street", "low", 5,
            "recurring", status)


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_daily_rate_counts_late_rows_and_resumes(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark, landing, [_payment("a", "2026-01-02", "failed"), _payment("b", "2026-01-03", "success")],
          RAW_PAYMENTS)
    first = {r.window_start: r for r in SJ.daily_failure_rate(spark, landing, out).collect()}
    assert len(first) == 2
    # A later file: an older day (late), a re-sent copy, and an invalid date.
    _land(spark, landing, [_payment("c", "2026-01-02", "success"), _payment("a", "2026-01-02", "failed"),
                           _payment("d", "2026-02-30", "failed")], RAW_PAYMENTS)
    second = {r.window_start: r for r in SJ.daily_failure_rate(spark, landing, out).collect()}
    day = second[dt.datetime(2026, 1, 2)]
    assert (day.payments, day.failed, day.failure_rate) == (2, 1, 0.5)
    assert len(second) == 2


def test_sliding_windows_cover_seven_days(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark, landing, [_payment("a", "2026-01-10", "failed")], RAW_PAYMENTS)
    rows = SJ.sliding_failure_rate(spark, landing, out).collect()
    starts = sorted(r.window_start for r in rows)
    assert starts == [dt.datetime(2026, 1, 4) + dt.timedelta(days=i) for i in range(7)]
    assert all(r.window_end - r.window_start == dt.timedelta(days=7) for r in rows)


def _event(eid, actor, minutes, action="x", received=None):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (eid, action, "p", "UP-1", ts, "request", actor, "operator", None, None, "key-00000001", "tr",
            received or ts)


def test_sessions_split_at_thirty_minutes(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    # Gaps of 29 and exactly 30 minutes: the second gap starts a new session.
    _land(spark, landing, [_event("e1", "u", 0, "a1"), _event("e2", "u", 29, "a2"), _event("e3", "u", 59, "a2")],
          ACTION_EVENTS)
    got = sorted((r.session_start, r.session_end, r.events, r.actions)
                 for r in SJ.actor_sessions(spark, landing, out).collect())
    assert got == [(T0, T0 + dt.timedelta(minutes=59), 2, 2),
                   (T0 + dt.timedelta(minutes=59), T0 + dt.timedelta(minutes=89), 1, 1)]


def test_event_dedupe_keeps_first_delivery_across_files(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark, landing, [_event("e1", "u", 0), _event("e2", "u", 5)], ACTION_EVENTS)
    SJ.event_dedupe(spark, landing, out)
    # Re-delivered copy much later in file order, plus a new event.
    _land(spark, landing, [_event("e1", "u", 0), _event("e3", "u", 300)], ACTION_EVENTS)
    ids = sorted(r.event_id for r in SJ.event_dedupe(spark, landing, out).collect())
    assert ids == ["e1", "e2", "e3"]


def test_ledger_stream_late_request_moves_key_and_matches_batch(spark, tmp_path):
    from debitflow.operators import ledger as G
    grants = spark.createDataFrame([("operator", "request"), ("reviewer", "decide"), ("operator", "execute")],
                                   "role string, operation string")

    def ev(eid, action, minutes, typ, role, decision=None, reason=None, key=None, received=0):
        ts = T0 + dt.timedelta(minutes=minutes)
        return (eid, action, "p-" + action, "UP-" + action, ts, typ, "user", role, decision, reason, key, "tr",
                T0 + dt.timedelta(minutes=received))
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    first = [ev("e1", "a1", 10, "request", "operator", key="shared-key-1", received=10),
             ev("e2", "a1", 20, "decide", "reviewer", "approved", "looks fine", received=20),
             ev("e3", "a1", 30, "execute", "operator", key="shared-key-1", received=30)]
    _land(spark, landing, first, ACTION_EVENTS)
    got = {r.action_id: r for r in SJ.action_ledger(spark, landing, grants, out).collect()}
    assert got["a1"].status == "executed"
    # Arrives later but happened earlier: a2 asked for the same key first, so a1 is never created.
    late = [ev("e4", "a2", 5, "request", "operator", key="shared-key-1", received=40),
            ev("e5", "a3", 50, "request", "operator", key="other-key-3", received=50)]
    _land(spark, landing, late, ACTION_EVENTS)
    got = {r.action_id: r for r in SJ.action_ledger(spark, landing, grants, out).collect()}
    batch = {r.action_id: r for r in G.action_state(G.classify(
        spark.createDataFrame(first + late, ACTION_EVENTS), grants)).collect()}
    assert set(got) == set(batch) == {"a2", "a3"}
    assert all(tuple(got[a]) == tuple(batch[a]) for a in got)


def test_merchant_scores_use_the_rates_stored_at_the_time(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")

    def upcoming(name, merchant, amount=10.0):
        return (name, merchant, "C1", amount, "GBP", dt.date(2026, 1, 6), 100, 0, "GB", "x", "high", 1, "recurring", "api", T0)

    def rates(*failed):
        SJ.store_merchant_rates(spark.createDataFrame([("M1", "failed" if f else "success") for f in failed],
                                                      "merchant_id string, payment_status string"), out)

    def scored():
        return sorted(((r.payment_id, r.merchant_rate) for r in SJ.merchant_scoring(spark, landing, out).collect()), key=str)

    _land(spark, landing, [upcoming("a", "M1"), upcoming("a", "M1"), upcoming("a", "M1", 20.0), upcoming(None, "M9")],
          SCHEDULED_PAYMENTS)
    rates(True, False)
    first = [("a", 0.5), ("a", 0.5), (None, 0.5)]
    assert scored() == sorted(first, key=str) == scored()
    rates(True, True)
    _land(spark, landing, [upcoming("a", "M1"), upcoming("b", "M1")], SCHEDULED_PAYMENTS)
    assert scored() == sorted([*first, ("b", 1.0)], key=str)


def test_merchant_scores_equal_those_of_the_batch_job(spark, small_dir, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    table = spark.read.parquet(os.path.join(small_dir, "scheduled_payments.parquet"))
    for part in table.randomSplit([1.0, 1.0, 1.0], 7):
        part.coalesce(1).write.mode("append").parquet(landing)
    SJ.store_merchant_rates(K.cleaned_payments(spark, small_dir), out)
    streamed = SJ.merchant_scoring(spark, landing, out)
    batch = K.heuristic_scores(spark, small_dir)
    named = batch.withColumn("payment_id", F.expr("if(payment_id like 'UPCOMING-%', null, payment_id)"))
    assert streamed.count() == batch.count() and streamed.exceptAll(named).count() == 0
