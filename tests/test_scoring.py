"""Upcoming-payment completion, scores and retry plans against reference SQL."""

import os

import pytest

from debitflow import catalog as K
from debitflow.operators import scoring_sql as Q
from tests.compare import assert_same, duck

CASES = [
    (K.filled_submissions, Q.FILL_DEFAULTS),
    (K.quarantine_report, Q.QUARANTINE),
    (K.rule_scores, Q.RULE_SCORES),
    (K.prediction_records, Q.PREDICTION_RECORDS),
    (K.workflow_retries, Q.WORKFLOW_RETRIES),
    (K.heuristic_scores, Q.HEURISTIC_SCORES),
    (K.dashboard_scoring, Q.DASHBOARD_SCORING),
    (K.dashboard_actions, Q.DASHBOARD_ACTIONS),
    (K.prediction_summary, Q.PREDICTION_SUMMARY),
    (K.review_queue, Q.REVIEW_QUEUE),
    (K.dashboard_retry_schedule, Q.RETRY_SCHEDULE),
    (K.retry_summary, Q.RETRY_SUMMARY),
    (K.retry_calendar, Q.RETRY_CALENDAR),
    (K.normalised_scored_uploads, Q.SCORED_NORMALISED),
    (K.risk_labels, Q.RISK_LABELS),
    (K.batch_retry_plan, Q.BATCH_RETRY_PLAN),
    (K.recommended_action_rules, Q.RECOMMENDED_ACTIONS_RULES),
    (K.upcoming_sample, Q.UPCOMING_SAMPLE),
    (K.history_for_upcoming, Q.HISTORY_FOR_UPCOMING),
    (K.failure_reasons, Q.FAILURE_REASONS),
    (K.risk_contributions, Q.CONTRIBUTIONS),
    (K.review_capacity, Q.REVIEW_CAPACITY),
]


def test_upcoming_matrix_aligns_model_columns_and_history(spark, data_dir):
    from debitflow.schema import MODEL_FEATURES
    m = K.upcoming_feature_matrix(spark, data_dir)
    assert m.columns == ["payment_id", "submitted_at", *MODEL_FEATURES]
    hist = {(r.payment_id, r.submitted_at): r for r in K.history_for_upcoming(spark, data_dir).collect()}
    rows = m.collect()
    assert len(rows) == len(hist)
    for r in rows:
        h = hist[(r.payment_id, r.submitted_at)]
        assert r.rolling_failure_rate == h.rolling_failure_rate
        assert r.customer_lifetime_value == h.customer_lifetime_value
        assert r.days_since_failure == float(h.days_since_failure)


def test_prediction_side_tables(spark, data_dir):
    records = K.prediction_store_records(spark, data_dir)
    n = records.count()
    assert K.prediction_audit_events(spark, data_dir).count() == n
    assert K.pending_approval_actions(spark, data_dir).count() == records.where("needs_approval").count()
    assert K.payload_round_trip(spark, data_dir).where("NOT round_trip_ok").count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, dataset):
    source = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_same(query(spark, source), duck(source), sql)
