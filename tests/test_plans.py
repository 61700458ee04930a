"""Physical-plan checks: pruning and pushdown reach the scan, no Python in the hot path."""

import pytest

from debitflow import catalog as K


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    plan = _plan(K.monthly_success_rates(spark, data_dir))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "payment_amount" in schema and "merchant_id" not in schema and "bank_type" not in schema
    assert "PushedFilters: [IsNotNull(payment_amount), GreaterThan(payment_amount,0.0)]" in plan


@pytest.mark.parametrize("query", [
    K.monthly_success_rates, K.bank_country_analysis, K.high_risk_customers, K.feature_matrix,
    K.dashboard_scoring, K.history_for_upcoming, K.action_state, K.roc_auc, K.score_deciles,
    K.batch_retry_plan, K.out_of_time_split, K.late_events,
])
def test_no_python_evaluation(spark, data_dir, query):
    plan = _plan(query(spark, data_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_history_windows_are_split_by_day(spark, data_dir):
    plan = _plan(K.feature_matrix(spark, data_dir))
    # Windows over rows are partitioned by (key, day); only per-day tables use key-only windows.
    assert "hashpartitioning(k#" in plan
    for line in plan.split("\n"):
        if "Window [" in line and "collect_list(f" in line:
            assert "d#" in line.split("windowspecdefinition(")[1]
