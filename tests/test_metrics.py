"""Evaluation metrics against reference SQL, plus hand-computed small cases."""

import os

import pytest

from debitflow import catalog as K
from debitflow.operators import metrics as M
from debitflow.operators import metrics_sql as Q
from tests.compare import assert_same, duck

CASES = [
    (K.roc_auc, Q.ROC_AUC),
    (K.average_precision, Q.AVERAGE_PRECISION),
    (K.threshold_metrics, Q.THRESHOLD_METRICS),
    (K.roc_curve, Q.ROC_CURVE),
    (K.pr_curve, Q.PR_CURVE),
    (K.confusion_matrix, Q.CONFUSION),
    (K.revenue_at_risk, Q.REVENUE_AT_RISK),
    (K.model_comparison, Q.MODEL_COMPARISON),
    (K.score_deciles, Q.SCORE_DECILES),
    (K.metrics_by_segment, Q.BY_SEGMENT),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, dataset):
    source = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_same(query(spark, source), duck(source), sql)


def _rows(spark, pairs):
    return spark.createDataFrame([("m", f"id{i}", y, p, 10.0) for i, (y, p) in enumerate(pairs)],
                                 "model_version string, payment_id string, y int, p double, amount double")


def test_auc_and_ap_by_hand(spark):
    # Scores with a tie between a positive and a negative.
    rows = _rows(spark, [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.1)])
    auc = M.roc_auc(rows).first()
    # Pairs (pos, neg): (0.9,0.8)=1, (0.9,0.1)=1, (0.8,0.8)=0.5, (0.8,0.1)=1 -> 3.5/4.
    assert auc.roc_auc == pytest.approx(0.875)
    ap = M.average_precision(rows).first().average_precision
    # Step sum: at 0.9 recall .5 precision 1; at 0.8 recall 1 precision 2/3.
    assert ap == pytest.approx(0.5 * 1 + 0.5 * (2 / 3))


def test_prefix_sums_cross_many_buckets(spark):
    from pyspark.sql import functions as F
    from debitflow.operators.ordering import prefix_sums
    df = spark.range(0, 5000).select(F.lit("g").alias("g"), F.col("id").cast("double").alias("k"),
                                     (F.col("id") % 3).alias("v"))
    out = {r.k: r.cum_v for r in prefix_sums(df, ["g"], "k", ["v"], buckets=16).collect()}
    running = 0
    for i in range(5000):
        running += i % 3
        assert out[float(i)] == running
