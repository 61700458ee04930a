"""History features: Spark's day-decomposed plan against plain per-key windows."""

import datetime as dt
import os
import re

import pytest

from debitflow import catalog as K
from debitflow.operators import features_sql as Q
from debitflow.operators import history as H
from tests.compare import assert_same, duck

CASES = [
    (K.rolling_failure_rate, Q.ROLLING_FAILURE_RATE),
    (K.customer_lifetime_value, Q.CUSTOMER_LTV),
    (K.amount_zscore, Q.AMOUNT_ZSCORE),
    (K.days_since_failure, Q.DAYS_SINCE_FAILURE),
    (K.merchant_failure_rate, Q.MERCHANT_FAILURE_RATE),
    (K.business_features, Q.BUSINESS_FEATURES),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_plain_windows(spark, query, sql, dataset):
    source = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_same(query(spark, source), duck(source), sql, rel=1e-9)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_split_histories_match_plain_windows(spark, query, sql, dataset, monkeypatch):
    monkeypatch.setattr(H, "KEY_ROWS", 8)  # keys with more rows are cut by day
    source = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_same(query(spark, source), duck(source), sql, rel=1e-9)


def test_upcoming_payments_see_split_and_whole_histories_alike(spark, data_dir, monkeypatch):
    p = K.cleaned_payments(spark, data_dir)
    tagged = H.tag_rows(p.select("payment_id", "customer_id", "merchant_id", "payment_date", "payment_amount")
                        .where("payment_id like '%7'"))
    whole = sorted(map(tuple, H.probe_features(p, tagged).collect()))
    monkeypatch.setattr(H, "KEY_ROWS", 8)
    assert whole and sorted(map(tuple, H.probe_features(p, tagged).collect())) == whole


def test_ordinary_histories_need_no_running_table(spark, monkeypatch):
    """Payments of customers with few rows are dealt out once, not again as totals of each day."""
    rows = [(f"P{i:04}", "M1", f"C{i % 40}", 10.0, dt.date(2026, 1, 1) + dt.timedelta(i // 40), "success")
            for i in range(2000)]
    p = spark.createDataFrame(rows, "payment_id string, merchant_id string, customer_id string, "
                              "payment_amount double, payment_date date, payment_status string")

    def dealt_out():
        got = H.customer_history(p)
        got.collect()
        plan, total = [got._jdf.queryExecution().executedPlan()], 0
        while plan:
            node = plan.pop()
            name = node.getClass().getSimpleName()
            if name == "AdaptiveSparkPlanExec":
                plan.append(node.executedPlan())
            elif name.endswith("QueryStageExec"):
                plan.append(node.plan())
            else:
                if name == "ShuffleExchangeExec":
                    total += node.metrics().apply("shuffleRecordsWritten").value()
                plan += [node.children().apply(i) for i in range(node.children().size())]
        return total

    whole = dealt_out()
    monkeypatch.setattr(H, "KEY_ROWS", 8)
    assert 2000 <= whole < 2500 < dealt_out()


def _controlled(spark, with_future: bool):
    rows = [
        ("P001", 100.0, dt.date(2026, 1, 1), "success"),
        ("P002", 120.0, dt.date(2026, 1, 10), "failed"),
        ("P003", 140.0, dt.date(2026, 1, 20), "success"),
    ]
    if with_future:
        rows.append(("P004", 10000.0, dt.date(2026, 12, 31), "failed"))
    return spark.createDataFrame(
        [(i, "M001", "C0001", a, d, s) for i, a, d, s in rows],
        "payment_id string, merchant_id string, customer_id string, payment_amount double, "
        "payment_date date, payment_status string")


@pytest.mark.parametrize("with_future", [False, True])
def test_controlled_table(spark, with_future):
    p = _controlled(spark, with_future)
    got = {r.payment_id: r for r in H.customer_history(p, window=2).collect()}
    merch = {r.payment_id: r for r in H.merchant_history(p).collect()}
    assert [got[i].rolling_failure_rate for i in ("P001", "P002", "P003")] == [0, 0, 0.5]
    assert [merch[i].merchant_failure_rate for i in ("P001", "P002", "P003")] == [0, 0, 0.5]
    assert [got[i].customer_lifetime_payments for i in ("P001", "P002", "P003")] == [0, 1, 2]
    assert [got[i].customer_lifetime_value for i in ("P001", "P002", "P003")] == [0, 100, 220]
    assert [got[i].amount_zscore for i in ("P001", "P002", "P003")] == [0, 0, 3.0]
    assert [got[i].days_since_failure for i in ("P001", "P002", "P003")] == [999, 999, 10]


def test_same_day_rows_and_null_customer(spark):
    # Several payments on one day, a null customer group, and a failure earlier the same day.
    rows = [("A1", "C1", 10.0, dt.date(2026, 1, 1), "failed"),
            ("A2", "C1", 20.0, dt.date(2026, 1, 1), "success"),
            ("A3", "C1", 30.0, dt.date(2026, 1, 1), "failed"),
            ("A4", "C1", 40.0, dt.date(2026, 1, 2), "success"),
            ("B1", None, 5.0, dt.date(2026, 1, 1), "failed"),
            ("B2", None, 7.0, dt.date(2026, 1, 3), "success")]
    p = spark.createDataFrame([(i, "M1", c, a, d, s) for i, c, a, d, s in rows],
                              "payment_id string, merchant_id string, customer_id string, "
                              "payment_amount double, payment_date date, payment_status string")
    got = {r.payment_id: r for r in H.customer_history(p).collect()}
    assert got["A2"].days_since_failure == 0 and got["A3"].days_since_failure == 0
    assert got["A4"].days_since_failure == 1 and got["A4"].rolling_failure_rate == pytest.approx(2 / 3)
    assert got["B2"].customer_lifetime_payments == 1 and got["B2"].days_since_failure == 2
    assert got["A1"].customer_lifetime_payments == 0 and got["A4"].customer_lifetime_value == 60.0


def test_features_do_not_look_ahead_on_real_rows(spark, data_dir):
    from pyspark.sql import functions as F
    p = K.cleaned_payments(spark, data_dir).cache()
    cut = p.agg(F.percentile_approx("payment_date", 0.5)).head()[0]
    full = {r.payment_id: tuple(r) for r in H.customer_history(p).collect()}
    early = {r.payment_id: tuple(r) for r in H.customer_history(p.where(F.col("payment_date") <= cut)).collect()}
    assert early and all(full[k] == v for k, v in early.items())
    mfull = {r.payment_id: tuple(r) for r in H.merchant_history(p).collect()}
    mearly = {r.payment_id: tuple(r) for r in H.merchant_history(p.where(F.col("payment_date") <= cut)).collect()}
    assert all(mfull[k] == v for k, v in mearly.items())
    p.unpersist()
