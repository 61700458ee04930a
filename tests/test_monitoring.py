"""Drift, monitoring and review budgets: against reference SQL, by hand, and their laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from debitflow import catalog as K
from debitflow.operators import monitoring as MO
from debitflow.operators import monitoring_sql as Q
from debitflow.operators import plans as PL
from debitflow.operators import scoring as S
from tests.compare import assert_same, duck

CASES = [(K.feature_drift, Q.FEATURE_DRIFT), (K.champion_challenger, Q.CHAMPION_CHALLENGER),
         (K.merchant_failure_alerts, Q.FAILURE_ALERTS), (K.model_monitoring, Q.MODEL_MONITORING), (K.merchant_performance, Q.MERCHANT_PERFORMANCE)]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, dataset):
    source = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_same(query(spark, source), duck(source), sql)


def drift(spark, old, new):
    rows = [(*values, part) for part, values_of in (("train", old), ("test", new)) for values in values_of]
    frame = spark.createDataFrame(rows, "payment_amount double, currency string, split string")
    others = [c for c in (*MO.NUMBERS, *MO.WORDS) if c not in frame.columns]
    frame = frame.select("*", *[F.lit(None).cast("int" if c in MO.NUMBERS else "string").alias(c) for c in others])
    return {r.attribute: tuple(r)[1:] for r in MO.feature_drift(frame).collect()}


def test_drift_by_hand(spark):
    old = [(1.0, "GBP"), (2.0, "GBP"), (3.0, "EUR"), (None, "gbp")]
    new = [(3.0, "GBP"), (4.0, None)]
    got, swapped = drift(spark, old, new), drift(spark, new, old)
    assert len(got) == 12
    assert got["payment_amount"] == (0.25, 0, pytest.approx(2 / 3)) and got["currency"] == (0, 0.5, 0.5)
    assert got["bank_type"] == (1, 1, None)
    assert {a: v[2] for a, v in swapped.items()} == {a: v[2] for a, v in got.items()}
    assert drift(spark, old, old)["payment_amount"][2] == drift(spark, old, old)["currency"][2] == 0


def scored(spark, rows):
    """Made-up scored payments: version, id, p, failed, amount, date, previous failures."""
    return spark.createDataFrame(
        [(v, i, p, y, a, None, d, a, n, None, None) for v, i, p, y, a, d, n in rows],
        "model_version string, payment_id string, p double, y int, amount double, mandate_age_days int, payment_date date, "
        "payment_amount double, previous_failure_count int, estimated_balance_band string, days_since_last_success int")


def test_review_budget_by_hand(spark):
    jan, feb = dt.date(2025, 1, 7), dt.date(2025, 2, 4)
    rows = [("m", "a", 0.9, 1, 100.0, jan, 0), ("m", "b", 0.1, 1, 100.0, jan, 5), ("m", "c", 0.1, 0, 90.0, jan, 0),
            ("m", "d", 0.5, 0, 10.0, feb, 0), ("m", "e", 0.5, 1, 10.0, feb, 0), ("n", "a", 0.2, 0, 1.0, jan, 0)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in MO.champion_challenger(scored(spark, rows), reviews=1).collect()}
    assert got[("m", "model")] == (2, 1, 100.0, pytest.approx(1 / 3))
    assert got[("m", "rule")] == (2, 1, 100.0, pytest.approx(1 / 3))
    assert got[("n", "model")] == got[("n", "rule")] == (1, 0, 0.0, None)
    both = {tuple(r)[:2]: tuple(r)[2:] for r in MO.champion_challenger(scored(spark, rows), reviews=3).collect()}
    assert both[("m", "model")] == both[("m", "rule")] == (5, 3, 210.0, 1)


def test_monitoring_by_hand(spark):
    jan, feb = dt.date(2025, 1, 7), dt.date(2025, 2, 4)
    rows = [("m", "a", 0.2, 0, 1.0, jan, 0), ("m", "b", 0.4, 0, 1.0, jan, 0), ("m", "c", 0.4, 1, 1.0, feb, 0),
            ("m", "d", 0.9, 0, 1.0, feb, 0), ("m", "e", 0.3, 1, 1.0, feb, 0)]
    first, second = sorted(MO.model_monitoring(scored(spark, rows), reviews=2).collect())
    assert tuple(first) == ("m", "2025-01", 2, 0, pytest.approx(0.3), pytest.approx(0.3), None, None, 0)
    assert (second.recall_at_capacity, second.score_shift) == (0.5, 0.5)
    assert second.average_precision == pytest.approx(0.5 * 1 / 2 + 0.5 * 2 / 3)


def test_calibrated_scores_meet_the_base_rate(spark, data_dir):
    got = K.calibrated_scores(spark, data_dir).collect()
    assert len(got) == K.submissions(spark, data_dir).count()
    base, mean = got[0].base_rate, sum(r.risk_probability for r in got) / len(got)
    low, high = S.CALIBRATED_RANGE
    for r in got:
        assert r.calibrated_probability == pytest.approx(min(max(r.risk_probability * base / mean, low), high))
    assert base == pytest.approx(K.executive_kpis(spark, data_dir).selectExpr("1 - success_rate_pct / 100").head()[0], abs=1e-4)


def test_shadow_agreement_by_hand(spark):
    t = dt.datetime(2026, 1, 1)
    state = spark.createDataFrame([("p1", "approved"), ("p1", "rejected"), ("p2", "rejected"), ("p3", "approved"), ("p2", None)],
                                  "payment_id string, reviewer_decision string")
    predicted = spark.createDataFrame(
        [("p1", t, 0.1, "low"), ("p1", t, 0.3, "medium"), ("p2", t, 0.8, "critical"), ("p2", t.replace(hour=1), 0.2, "low")],
        "payment_id string, submitted_at timestamp, risk_probability double, risk_level string")
    assert sorted(map(tuple, PL.shadow_agreement(state, predicted).collect())) == [
        ("low", 1, 0, 1, 1, 1.0), ("medium", 2, 1, 1, 1, 0.5)]
