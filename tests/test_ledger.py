"""Ledger fold in Spark against a sequential brute-force fold, plus hand-made edge cases."""

import datetime as dt
import os

import pandas as pd
import pytest

from debitflow import catalog as K
from debitflow.operators import ledger as G
from debitflow.operators import ledger_sql as LQ
from debitflow.sources import tables as T
from tests.compare import assert_same, duck
from tests.ledger_reference import fold


def _naive(ts):
    if ts is None or pd.isna(ts):
        return None
    ts = pd.Timestamp(ts)
    return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).to_pydatetime()


def _check(spark, events_df, grants_df):
    events = events_df.toPandas()
    grants = grants_df.toPandas()
    actions, audit, rejected = fold(events, grants)
    cls = G.classify(events_df, grants_df).cache()
    state = {r.action_id: r.asDict() for r in G.action_state(cls).collect()}
    assert set(state) == set(actions)
    for aid, exp in actions.items():
        got = state[aid]
        for k, v in exp.items():
            v = _naive(v) if k.endswith("_at") else v
            assert got[k] == v, (aid, k, got[k], v)
    got_audit = sorted((r.event_id, r.audit_type) for r in G.audit_trail(cls).collect())
    assert got_audit == sorted(audit)
    got_rej = sorted((r.event_id, r.reason) for r in G.rejected_transitions(cls).collect())
    assert got_rej == sorted(rejected)
    cls.unpersist()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_matches_sequential_fold(spark, dataset):
    source = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    _check(spark, T.read_action_events(spark, source), T.read_role_grants(spark, source))


GRANTS = [("operator", "request"), ("admin", "request"), ("reviewer", "decide"), ("admin", "decide"),
          ("operator", "execute"), ("admin", "execute")]


def test_key_contention_and_state_rules(spark):
    from debitflow.schema import ACTION_EVENTS
    t0 = dt.datetime(2026, 1, 1, 9, 0, 0)
    rows = [
        # a1 takes key K1; a2 asks for K1 later (refused) and then creates itself with K2.
        ("a1", 0, "request", "operator", None, None, "key-000001"),
        ("a2", 1, "request", "operator", None, None, "key-000001"),
        ("a2", 2, "request", "operator", None, None, "key-000002"),
        # a3 asks for K2 after a2 holds it: refused.
        ("a3", 3, "request", "admin", None, None, "key-000002"),
        # decide before creation of a4, then create, approve, reject, approve, execute wrong key, execute.
        ("a4", 4, "decide", "reviewer", "approved", "looks fine", None),
        ("a4", 5, "request", "operator", None, None, "key-000004"),
        ("a4", 6, "execute", "operator", None, None, "key-000004"),
        ("a4", 7, "decide", "reviewer", "approved", "ok to go", None),
        ("a4", 8, "decide", "admin", "rejected", "changed mind", None),
        ("a4", 9, "decide", "viewer", "approved", "not allowed", None),
        ("a4", 10, "decide", "reviewer", "Approved", "bad case", None),
        ("a4", 11, "decide", "reviewer", "approved", "ok", None),
        ("a4", 12, "decide", "reviewer", "approved", "final ok", None),
        ("a4", 13, "execute", "operator", None, None, "key-wrong-1"),
        ("a4", 14, "execute", "operator", None, None, "key-000004"),
        ("a4", 15, "execute", "operator", None, None, "key-wrong-2"),
        ("a4", 16, "decide", "reviewer", "rejected", "too late", None),
        ("a4", 17, "execute", "operator", None, None, "short"),
    ]
    full = [(f"e{i:02d}", a, "pr", "UP-" + a, t0 + dt.timedelta(minutes=m), typ, "user-" + role, role, dec,
             reason, key, "tr", t0 + dt.timedelta(minutes=m))
            for i, (a, m, typ, role, dec, reason, key) in enumerate(rows)]
    ev = spark.createDataFrame(full, ACTION_EVENTS)
    grants = spark.createDataFrame(GRANTS, "role string, operation string")
    _check(spark, ev, grants)
    cls = G.classify(ev, grants)
    st = {r.action_id: r for r in G.action_state(cls).collect()}
    assert st["a2"].idempotency_key == "key-000002" and "a3" not in st
    assert st["a4"].status == "executed" and st["a4"].reviewer_decision == "approved"
    rej = {r.event_id: r.reason for r in G.rejected_transitions(cls).collect()}
    assert rej["e01"] == "duplicate_key" and rej["e03"] == "duplicate_key"
    assert rej["e04"] == "unknown_action" and rej["e06"] == "not_approved"
    assert rej["e09"] == "forbidden_role" and rej["e10"] == "invalid_fields"
    assert rej["e13"] == "key_mismatch" and rej["e16"] == "executed_locked"
    assert rej["e17"] == "invalid_fields" and "e15" not in rej

SQL_CASES = [
    (K.rbac_violations, LQ.RBAC_VIOLATIONS),
    (K.decision_event_problems, LQ.DECISION_PROBLEMS),
    (K.idempotent_requests, LQ.IDEMPOTENT_REQUESTS),
    (K.request_traces, LQ.TRACES),
    (K.span_metadata, LQ.SPAN_METADATA),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_ledger_sql(spark, query, sql, dataset):
    source = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_same(query(spark, source), duck(source), sql)


def test_idempotency_owner_equals_creator(spark, data_dir):
    owners = {r.idempotency_key: r.owner_action_id for r in K.idempotent_requests(spark, data_dir).collect()}
    for r in K.action_state(spark, data_dir).collect():
        assert owners[r.idempotency_key] == r.action_id


def test_kpis_and_recent_lists_by_hand(spark, data_dir):
    state = [r.asDict() for r in K.action_state(spark, data_dir).collect()]
    k = K.governance_kpis(spark, data_dir).first()
    by = {s: sum(1 for r in state if r["status"] == s) for s in ("pending", "approved", "rejected", "executed")}
    assert (k.actions, k.pending, k.approved, k.rejected, k.executed) == (
        len(state), by["pending"], by["approved"], by["rejected"], by["executed"])
    decided = sum(1 for r in state if r["reviewer_decision"] is not None)
    assert k.approval_rate == pytest.approx((by["approved"] + by["executed"]) / decided)
    hours = [(r["reviewed_at"] - r["created_at"]).total_seconds() / 3600 for r in state if r["reviewed_at"]]
    assert k.avg_decision_hours == pytest.approx(sum(hours) / len(hours))
    recent = K.recent_actions(spark, data_dir).collect()
    expected = sorted(state, key=lambda r: (r["created_at"], r["action_id"]), reverse=True)[:100]
    assert [r.action_id for r in recent] == [r["action_id"] for r in expected]
    assert [r.rank for r in recent] == list(range(1, len(expected) + 1))
