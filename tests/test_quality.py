"""Data tests, splits, feature statistics and monitoring estimates."""

import math
import os

import pytest

from debitflow import catalog as K
from debitflow.operators import analytics_sql as AQ
from debitflow.operators import quality_sql as Q
from debitflow.schema import MODEL_FEATURES, NUMERIC_FEATURES
from tests.compare import assert_same, duck

CASES = [
    (K.data_tests, Q.DATA_TESTS),
    (K.out_of_time_split, Q.OUT_OF_TIME_SPLIT),
    (K.class_weight, Q.CLASS_WEIGHT),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, dataset):
    source = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_same(query(spark, source), duck(source), sql)


def test_stratified_split_sizes_and_determinism(spark, data_dir):
    a = {r.payment_id: (r.is_failed, r.split) for r in K.stratified_split(spark, data_dir).collect()}
    b = {r.payment_id: r.split for r in K.stratified_split(spark, data_dir).collect()}
    assert all(a[k][1] == b[k] for k in a)
    n = len(a)
    for label in (0, 1):
        m = sum(1 for v in a.values() if v[0] == label)
        t = sum(1 for v in a.values() if v[0] == label and v[1] == "test")
        assert abs(t - round(0.2 * m)) <= 1
    assert abs(sum(1 for v in a.values() if v[1] == "test") - math.ceil(0.2 * n)) <= 1


def test_feature_quality_and_correlations(spark, data_dir):
    matrix = K.feature_matrix(spark, data_dir).toPandas()
    fq = {r.feature: r for r in K.feature_quality(spark, data_dir).collect()}
    assert set(fq) == set(NUMERIC_FEATURES)
    for f in NUMERIC_FEATURES:
        assert fq[f].missing_values == int(matrix[f].isna().sum())
        assert fq[f].unique_values == matrix[f].nunique()
    corr = {(r.feature_a, r.feature_b): r.correlation for r in K.feature_correlations(spark, data_dir).collect()}
    assert len(corr) == 17 * 17
    expected = matrix[NUMERIC_FEATURES + ["is_failed"]].astype(float).corr()
    for (a, b), v in corr.items():
        e = expected.loc[a, b]
        assert (v is None and math.isnan(e)) or v == pytest.approx(e, rel=1e-6, abs=1e-9)
        assert corr[(b, a)] == v
    drops = {r.feature: r for r in K.correlated_feature_drops(spark, data_dir).collect()}
    full = matrix[MODEL_FEATURES].astype(float).corr().abs()
    for j, f in enumerate(MODEL_FEATURES):
        prev = [full.iloc[i, j] for i in range(j) if not math.isnan(full.iloc[i, j])]
        mx = max(prev) if prev else None
        got = drops[f].max_abs_corr_earlier
        assert (got is None and mx is None) or got == pytest.approx(mx, rel=1e-6, abs=1e-9)
        assert drops[f].dropped == (mx is not None and mx > 0.92)


def test_monitoring_estimates_within_bounds(spark, data_dir):
    con = duck(data_dir)
    exact = {r[0]: r for r in con.execute(AQ.with_cleaned(
        "SELECT strftime(payment_date, '%Y-%m'), count(DISTINCT customer_id), count(DISTINCT merchant_id), count(*) "
        "FROM p GROUP BY 1")).fetchall()}
    for r in K.monthly_distinct_counts(spark, data_dir).collect():
        _, c, m, n = exact[r.year_month]
        assert r.payments == n
        for est, true in ((r.customers, c), (r.merchants, m)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)
    amounts = {}
    for country, amount in con.execute(AQ.with_cleaned("SELECT bank_country, payment_amount FROM p")).fetchall():
        amounts.setdefault(country, []).append(amount)
    for r in K.amount_quantiles(spark, data_dir).collect():
        vals = sorted(amounts[r.bank_country])
        assert r.n == len(vals)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95), (0.99, r.p99)):
            assert got in vals
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(x - target) for x in ranks) <= max(1, 0.01 * len(vals))
