"""Payment analyses checked against their reference SQL on two data sets.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.01`` is clean-ish.
"""

import os

import pytest

from debitflow import catalog as K
from debitflow.operators import analytics_sql as Q
from tests.compare import assert_same, duck

CASES = [
    (K.monthly_success_rates, Q.MONTHLY_SUCCESS),
    (K.monthly_success_rates_filled, Q.MONTHLY_SUCCESS_FILLED),
    (K.last_twelve_months, Q.LAST_TWELVE_MONTHS),
    (K.daily_success_rates, Q.DAILY_SUCCESS),
    (K.merchant_cohort_analysis, Q.MERCHANT_COHORT),
    (K.merchant_cohort_dashboard, Q.MERCHANT_COHORT_DASHBOARD),
    (K.worst_cohorts, Q.WORST_COHORTS),
    (K.merchant_failure_risk, Q.MERCHANT_FAILURE_RISK),
    (K.balance_failure_analysis, Q.BALANCE_FAILURE),
    (K.high_risk_customers, Q.HIGH_RISK_CUSTOMERS),
    (K.high_risk_customers_ln, Q.HIGH_RISK_CUSTOMERS_LN),
    (K.customer_risk_distribution, Q.RISK_DISTRIBUTION),
    (K.top_risk_customers, Q.TOP_CUSTOMERS),
    (K.bank_country_analysis, Q.BANK_COUNTRY),
    (K.bank_country_dashboard, Q.BANK_COUNTRY_DASHBOARD),
    (K.merchant_summary, Q.MERCHANT_SUMMARY),
    (K.merchant_outliers, Q.MERCHANT_OUTLIERS),
    (K.top_merchants_by_rate, Q.TOP_MERCHANTS_RATE),
    (K.top_merchants_by_volume, Q.TOP_MERCHANTS_VOLUME),
    (K.risky_merchant_pivot, Q.RISKY_MERCHANT_PIVOT),
    (K.mandate_age_impact, Q.MANDATE_AGE_IMPACT),
    (K.band_failure_rate, Q.BAND_FAILURE_RATE),
    (K.dow_week_heatmap, Q.DOW_WEEK_HEATMAP),
    (K.day_of_month_success, Q.DAY_OF_MONTH_SUCCESS),
    (K.worst_collection_days, Q.WORST_DAYS),
    (K.country_type_cube, Q.COUNTRY_TYPE_CUBE),
    (K.country_summary, Q.COUNTRY_SUMMARY),
    (K.country_failures, Q.COUNTRY_FAILURES),
    (K.top_merchant_risk, Q.TOP_MERCHANT_RISK),
    (K.executive_kpis, Q.EXECUTIVE_KPIS),
    (K.new_mandate_multiplier, Q.NEW_MANDATE_MULTIPLIER),
    (K.failure_signal_bands, Q.SIGNAL_BANDS),
    (K.payment_status_counts, Q.STATUS_COUNTS),
    (K.payments_coerced, Q.COERCED),
    (K.payments_staged, Q.STAGED),
    (K.payments_lenient, Q.LENIENT),
    (K.merchant_mart, Q.MERCHANT_MART),
    (K.cleaned_payments, Q.CLEANED_PAYMENTS_TABLE),
    (K.outcome_flags, Q.OUTCOME_FLAGS),
    (K.country_type_summary, Q.COUNTRY_TYPE_SUMMARY),
    (K.analysis_row_counts, Q.ANALYSIS_ROW_COUNTS),
    (K.raw_payments, "SELECT * FROM payments"),
    (K.payments_csv_round_trip, "SELECT * FROM payments"),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, dataset):
    source = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_same(query(spark, source), duck(source), sql)
