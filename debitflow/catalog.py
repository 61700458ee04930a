"""Named queries: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the input tables (``payments.parquet``,
``scheduled_payments.parquet``, ...).  Each function reads what it needs,
runs the operators and returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.operators import analytics as A
from debitflow.operators import cleaning as C
from debitflow.operators import features as FE
from debitflow.operators import history as H
from debitflow.operators import ledger as G
from debitflow.operators import metrics as M
from debitflow.operators import modeling as MD
from debitflow.operators import monitoring as MO
from debitflow.operators import plans as PL
from debitflow.operators import predictions as P
from debitflow.operators import quality as QA
from debitflow.operators import splits as SP
from debitflow.operators import retry as R
from debitflow.operators import scoring as S
from debitflow.operators import snapshot as SN
from debitflow.plans import history as JH
from debitflow.plans import jobs as J
from debitflow.schema import RAW_PAYMENTS
from debitflow.session import cut_lineage, output_root, run_folder
from debitflow.sources import sinks
from debitflow.sources import tables as T


def cleaned_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned payments, one row per payment_id."""
    return C.clean_payments(T.read_payments(spark, source_dir))


def stored_cleaned_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned payments written once to the checkpoint folder, for plans that read them twice.

    History features and scores use the rows in several branches (rows and
    per-day totals, per-merchant and overall rates); reading a stored copy
    avoids cleaning and de-duplicating the raw file once per branch.
    """
    return cut_lineage(cleaned_payments(spark, source_dir))


def stored_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The columns of cleaned payments that history features need, written once."""
    return cut_lineage(cleaned_payments(spark, source_dir).select(*SN.HISTORY_COLUMNS))


# ------------------------------------------------------------ cleaning views

def payments_coerced(spark, source_dir):
    """Every raw payment row with its date typed (invalid text gives null) and a validity flag."""
    return C.coerce_payments(T.read_payments(spark, source_dir))


def payments_staged(spark, source_dir):
    """Staging layer: all raw rows with typed amount and date and is_failed on the exact raw status."""
    return C.stage_payments(T.read_payments(spark, source_dir))


def payments_lenient(spark, source_dir):
    """Dashboard load keeping every row: amount 0 and status 'success' when missing, outcome flags and month."""
    return C.lenient_payments(T.read_payments(spark, source_dir))


def payment_status_counts(spark, source_dir):
    """Rows per raw status value as stored, with its normalised form."""
    return C.status_counts(T.read_payments(spark, source_dir))


# ------------------------------------------------------------ analyses

def monthly_success_rates(spark, source_dir):
    """Per month: volume, outcomes, success rate in percent and change against the previous month (null first)."""
    return A.monthly_success(cleaned_payments(spark, source_dir))


def monthly_success_rates_filled(spark, source_dir):
    """The monthly table with the first month's change shown as 0."""
    return A.monthly_success(cleaned_payments(spark, source_dir), first_change=0.0)


def last_twelve_months(spark, source_dir):
    """The twelve most recent months of the dashboard monthly table."""
    return A.last_months(monthly_success_rates_filled(spark, source_dir), 12)


def daily_success_rates(spark, source_dir):
    """Outcome counts and rates per payment date, currency and payment type."""
    return A.daily_success(cleaned_payments(spark, source_dir))


def merchant_cohort_analysis(spark, source_dir):
    """Success rate per merchant and mandate-age band (null and negative ages in the open band)."""
    return A.merchant_cohorts(cleaned_payments(spark, source_dir))


def merchant_cohort_dashboard(spark, source_dir):
    """Dashboard cohort table: its own band labels, no band for null or negative ages."""
    return A.merchant_cohorts(cleaned_payments(spark, source_dir), dashboard=True)


def merchant_failure_risk(spark, source_dir):
    """The 25 riskiest merchants with at least 100 payments, with balance and amount profile."""
    return A.merchant_failure_risk(cleaned_payments(spark, source_dir))


def balance_failure_analysis(spark, source_dir):
    """Failure rate and mean amount by balance band and previous-failure count."""
    return A.balance_failure(cleaned_payments(spark, source_dir))


def high_risk_customers(spark, source_dir):
    """Customers with three or more payments: failure rate x log10(failures + 1) and a risk category."""
    return A.high_risk_customers(cleaned_payments(spark, source_dir))


def high_risk_customers_ln(spark, source_dir):
    """Dashboard customer risk with the natural logarithm and right-closed category bins."""
    return A.high_risk_customers_ln(cleaned_payments(spark, source_dir))


def bank_country_analysis(spark, source_dir):
    """Per bank country and type: volume, success rate, mean amount and the weekday with most failures."""
    return A.bank_country_analysis(cleaned_payments(spark, source_dir))


def bank_country_dashboard(spark, source_dir):
    """Dashboard bank table: unrounded mean amount, alphabetical tie-break, null segments left out."""
    return A.bank_country_analysis(cleaned_payments(spark, source_dir), dashboard=True)


def merchant_summary(spark, source_dir):
    """Per merchant: counts, failure and success rates and mean amount."""
    return A.merchant_summary(cleaned_payments(spark, source_dir))


def merchant_performance(spark, source_dir):
    """Volume, failures, amounts and low balances of each merchant over cleaned payments."""
    return A.merchant_performance(cleaned_payments(spark, source_dir))


def merchant_outliers(spark, source_dir):
    """Merchants whose failure rate and volume both reach the 85th percentile of merchants."""
    # The merchant table feeds the rows and both thresholds: store it once (one row per merchant).
    return A.merchant_outliers(cut_lineage(merchant_summary(spark, source_dir)))


def risky_merchant_pivot(spark, source_dir):
    """Cohort success rates, one column per band, for the 15 merchants with the highest mean cohort failure."""
    return A.risky_merchant_pivot(merchant_cohort_analysis(spark, source_dir))


def mandate_age_impact(spark, source_dir):
    """Failure and success rate by eight mandate-age bins up to five years."""
    return A.mandate_age_impact(cleaned_payments(spark, source_dir))


def dow_week_heatmap(spark, source_dir):
    """Success rate grid: weekdays Monday..Sunday as rows, weeks 1..4 of the month as columns."""
    return A.dow_week_heatmap(cleaned_payments(spark, source_dir))


def day_of_month_success(spark, source_dir):
    """Success rate and volume per collection day of the month."""
    return A.day_of_month_success(cleaned_payments(spark, source_dir))


def worst_collection_days(spark, source_dir):
    """Failures per day of month with the five worst days labelled."""
    return A.worst_days(cleaned_payments(spark, source_dir))


def customer_risk_distribution(spark, source_dir):
    """Customers per risk category, all four categories shown."""
    return A.risk_distribution(high_risk_customers(spark, source_dir))


def country_type_cube(spark, source_dir):
    """Volume, success rate and mean amount for every country/type level with subtotals."""
    return A.country_type_cube(cleaned_payments(spark, source_dir))


def country_summary(spark, source_dir):
    """Volume, success rate and mean amount per bank country."""
    return A.country_summary(cleaned_payments(spark, source_dir))


def country_failures(spark, source_dir):
    """Count and value of failed payments per bank country."""
    return A.country_failures(cleaned_payments(spark, source_dir))


def top_merchant_risk(spark, source_dir):
    """Five merchants ranked by failure rate times the log of failed value."""
    return A.top_merchant_risk(cleaned_payments(spark, source_dir))


def top_merchants_by_rate(spark, source_dir):
    """Ten merchants with the highest failure rate."""
    return A.top_merchants_by_rate(merchant_summary(spark, source_dir))


def top_merchants_by_volume(spark, source_dir):
    """Ten merchants with the most payments."""
    return A.top_merchants_by_volume(merchant_summary(spark, source_dir))


def top_risk_customers(spark, source_dir):
    """The twenty highest-risk customers, rate and amount formatted for a report."""
    return A.top_customers(high_risk_customers(spark, source_dir))


def worst_cohorts(spark, source_dir):
    """The thirty merchant cohorts with the lowest success rate."""
    return A.worst_cohorts(merchant_cohort_dashboard(spark, source_dir))


def executive_kpis(spark, source_dir):
    """Headline figures: volume, success rate, failed value, recovered value and recovery exposure."""
    return A.executive_kpis(cleaned_payments(spark, source_dir))


def new_mandate_multiplier(spark, source_dir):
    """How many times more often mandates younger than 30 days fail than those of a year or more."""
    return A.new_mandate_multiplier(cleaned_payments(spark, source_dir))


def band_failure_rate(spark, source_dir):
    """Failure rate in percent per model mandate-age band."""
    return A.band_failure_rate(cleaned_payments(spark, source_dir))


def merchant_mart(spark, source_dir):
    """Merchant performance mart over staging rows (every raw row counts)."""
    return A.merchant_mart(T.read_payments(spark, source_dir))


def failure_signal_bands(spark, source_dir):
    """Checks that repeat failers fail more often and that the overall failure rate is in band."""
    return A.signal_bands(cleaned_payments(spark, source_dir))


# ------------------------------------------------------------ features

def _customer_history(spark, source_dir):
    """Customer history features of the cleaned payments."""
    return H.customer_history(stored_cleaned_payments(spark, source_dir), keep=("customer_id",))


def rolling_failure_rate(spark, source_dir):
    """Share of failures among each customer's previous five payments."""
    return _customer_history(spark, source_dir).select("payment_id", "customer_id", "rolling_failure_rate")


def customer_lifetime_value(spark, source_dir):
    """Number and value of each customer's earlier payments."""
    return _customer_history(spark, source_dir).select(
        "payment_id", "customer_id", "customer_lifetime_payments", "customer_lifetime_value")


def amount_zscore(spark, source_dir):
    """How unusual each amount is against the customer's earlier amounts."""
    return _customer_history(spark, source_dir).select("payment_id", "customer_id", "amount_zscore")


def days_since_failure(spark, source_dir):
    """Days since the customer's latest earlier failure (999 when none)."""
    return _customer_history(spark, source_dir).select("payment_id", "customer_id", "days_since_failure")


def merchant_failure_rate(spark, source_dir):
    """Merchant failure rate over earlier payments and the volume-weighted merchant score."""
    return H.merchant_history(stored_cleaned_payments(spark, source_dir), keep=("merchant_id",)).select(
        "payment_id", "merchant_id", "merchant_failure_rate", "merchant_risk_score")


def business_features(spark, source_dir):
    """Business flags, mandate band and calendar fields per payment."""
    return FE.business_features(cleaned_payments(spark, source_dir))


def one_hot_features(spark, source_dir):
    """Indicator columns of the seven categorical attributes over the fixed vocabulary."""
    return FE.one_hot(cleaned_payments(spark, source_dir))


def feature_matrix(spark, source_dir):
    """The model feature matrix: sixteen numeric features, 28 indicators and the target."""
    return FE.feature_matrix(stored_cleaned_payments(spark, source_dir))


# ------------------------------------------------------------ upcoming payments

def submissions(spark, source_dir):
    """Distinct upcoming payment submissions."""
    return C.distinct_submissions(T.read_scheduled(spark, source_dir))


def quarantine_report(spark, source_dir):
    """Distinct upcoming submissions with the first input rule they break (null when valid)."""
    return C.quarantine_report(submissions(spark, source_dir))


def filled_submissions(spark, source_dir):
    """Upcoming submissions completed with defaults, clipping, generated ids and day fields."""
    return C.fill_upload_defaults(submissions(spark, source_dir))


def normalised_scored_uploads(spark, source_dir):
    """Scored uploads with both probability and 0-100 score and a date on every row."""
    return C.normalise_scored_uploads(T.read_scored_uploads(spark, source_dir)).select(
        "payment_id", "model_version", "payment_amount", "risk_probability", "risk_score",
        "payment_date")


def rule_predictions(spark, source_dir):
    """Rule-scored predictions of valid submissions (all prediction fields)."""
    return S.predictions(C.valid_submissions(submissions(spark, source_dir)))


def rule_scores(spark, source_dir):
    """Transparent rule probability and level of each valid submission."""
    return rule_predictions(spark, source_dir).select(
        "payment_id", "submitted_at", "risk_probability", "risk_level")


def prediction_records(spark, source_dir):
    """Prediction of each valid submission: score, level, threshold, approval need, version."""
    return rule_predictions(spark, source_dir).select(*S.PREDICTION_COLUMNS)


def heuristic_scores(spark, source_dir):
    """Baseline dashboard probability blending rule terms with the merchant's history failure share."""
    return S.heuristic_scores(filled_submissions(spark, source_dir),
                              cleaned_payments(spark, source_dir)).select(
        "payment_id", "submitted_at", "merchant_rate", "risk_probability")


def calibrated_scores(spark, source_dir):
    """Heuristic scores of upcoming payments rescaled to the failure rate of payment history."""
    return S.calibrated_scores(filled_submissions(spark, source_dir), stored_history(spark, source_dir))


def dashboard_scored(spark, source_dir):
    """Dashboard-scored upcoming payments with all input fields kept."""
    return S.dashboard_scores(filled_submissions(spark, source_dir), cleaned_payments(spark, source_dir))


def dashboard_scoring(spark, source_dir):
    """Scored upcoming payments: probability, 0-100 score, level, expected failure and revenue at risk."""
    return dashboard_scored(spark, source_dir).select(*S.DASHBOARD_COLUMNS)


def history_for_upcoming(spark, source_dir):
    """History features of upcoming payments placed after their customer's and merchant's history."""
    return SN.upcoming_history(stored_history(spark, source_dir), filled_submissions(spark, source_dir))


def merchant_cash_forecast(spark, source_dir):
    """Store and return the cash that each merchant can expect per week, retries included."""
    valid = C.with_quarantine_reason(submissions(spark, source_dir)).where("reason is null").drop("reason")
    scored = S.dashboard_scores(C.fill_upload_defaults(valid, number=False), cleaned_payments(spark, source_dir))
    newest = F.struct("submitted_at", "payment_amount", "payment_date", "merchant_id", "risk_probability", "risk_score")
    latest = scored.groupBy("payment_id").agg(F.max(newest).alias("latest")).select("payment_id", "latest.*")
    return J.store(R.cash_forecast(latest), _out(spark), "merchant_cash_forecast")


def risk_labels(spark, source_dir):
    """Business risk label of every externally scored payment."""
    su = C.normalise_scored_uploads(T.read_scored_uploads(spark, source_dir))
    return su.select("payment_id", "model_version", "risk_probability",
                     S.model_risk_label(su["risk_probability"]).alias("risk_label"))


def recommended_actions(spark, source_dir):
    """First matching collection-action rule and its instruction per payment."""
    return S.recommended_actions(cleaned_payments(spark, source_dir))


def dashboard_actions(spark, source_dir):
    """Operational action tier of each scored upcoming payment."""
    d = dashboard_scored(spark, source_dir)
    return d.select("payment_id", "submitted_at", "risk_score",
                    S.action_tier(d["risk_score"]).alias("action_tier"))


def failure_reasons(spark, source_dir):
    """Up to three plain-language failure reasons per scored upcoming payment."""
    return S.failure_reasons(dashboard_scored(spark, source_dir))


def risk_contributions(spark, source_dir):
    """Six signed driver contributions per scored upcoming payment, strongest marked."""
    return S.contributions(dashboard_scored(spark, source_dir))


def prediction_summary(spark, source_dir):
    """How many scored upcoming payments are high or critical, their value, and expected failures."""
    return S.prediction_summary(dashboard_scored(spark, source_dir))


def review_queue(spark, source_dir):
    """The day's manual-review queue by risk-weighted value, with the totals it covers."""
    return S.review_queue(dashboard_scored(spark, source_dir))


def upcoming_sample(spark, source_dir):
    """Demonstration upcoming set from the riskiest historical payments, re-dated over two weeks."""
    return S.upcoming_sample(cleaned_payments(spark, source_dir))


# ------------------------------------------------------------ retries

def batch_retry_plan(spark, source_dir):
    """Dated, prioritised retries for externally scored payments at or above the threshold."""
    return R.batch_retry_plan(T.read_scored_uploads(spark, source_dir))


def workflow_retries(spark, source_dir):
    """Retry recommendation of each prediction that needs approval."""
    return R.workflow_retry(rule_predictions(spark, source_dir))


def dashboard_retry_schedule(spark, source_dir):
    """Mid-week retries for upcoming payments at medium risk or above, ranked by value at risk."""
    return R.dashboard_retry_schedule(J.scored_upcoming(spark, source_dir, _out(spark)))


def retry_calendar(spark, source_dir):
    """Monday-first grid of the first retry month with retries and value per day."""
    return R.retry_calendar(dashboard_retry_schedule(spark, source_dir))


def retry_summary(spark, source_dir):
    """Totals of the dashboard retry schedule."""
    return R.retry_summary(dashboard_retry_schedule(spark, source_dir))


def recommended_action_rules(spark, source_dir):
    """The matching recommendation rule per payment."""
    return recommended_actions(spark, source_dir).select("payment_id", "action_rule")


# ------------------------------------------------------------ action ledger

def _ledger(spark, source_dir):
    """Classified ledger events, stored once: state, audit and controls read them in several branches."""
    return cut_lineage(G.classify(T.read_action_events(spark, source_dir), T.read_role_grants(spark, source_dir)))


def action_state(spark, source_dir):
    """Current state of every created retry action."""
    return G.action_state(_ledger(spark, source_dir))


def audit_trail(spark, source_dir):
    """One audit entry per accepted state change of a retry action."""
    return G.audit_trail(_ledger(spark, source_dir))


def rejected_transitions(spark, source_dir):
    """Every refused ledger event with the reason it was refused."""
    return G.rejected_transitions(_ledger(spark, source_dir))


def rbac_violations(spark, source_dir):
    """Ledger events attempted by a role without the grant for that operation."""
    return G.rbac_violations(T.read_action_events(spark, source_dir), T.read_role_grants(spark, source_dir))


def decision_event_problems(spark, source_dir):
    """Ledger events breaking the decision, reason-length or key-length rules."""
    return G.decision_problems(T.read_action_events(spark, source_dir))


def idempotent_requests(spark, source_dir):
    """Per idempotency key: owning action, first request time, requests and competing actions."""
    return G.idempotent_requests(T.read_action_events(spark, source_dir),
                                 T.read_role_grants(spark, source_dir))


def governance_kpis(spark, source_dir):
    """Actions by status, approval and execution rates and mean reviewer decision time."""
    return G.governance_kpis(action_state(spark, source_dir))


def recent_actions(spark, source_dir):
    """The hundred most recently created actions."""
    return G.recent_actions(action_state(spark, source_dir))


def recent_audit(spark, source_dir):
    """The two hundred most recent audit entries."""
    return G.recent_audit(audit_trail(spark, source_dir))


def request_traces(spark, source_dir):
    """Per trace: spans in order, error status and latency statistics."""
    return G.traces(T.read_trace_spans(spark, source_dir))


def span_metadata(spark, source_dir):
    """Typed fields of each span's JSON metadata and whether it parses as an object."""
    return G.span_metadata(T.read_trace_spans(spark, source_dir))



def operations_plans(spark, source_dir):
    """Deterministic operations plan per prediction, with approval steps for risky payments."""
    return PL.operations_plans(rule_predictions(spark, source_dir))


def plan_violations(spark, source_dir):
    """Plans using unknown tools or executing without a prior flagged approval step."""
    return PL.plan_violations(operations_plans(spark, source_dir))


def prediction_view(spark, source_dir):
    """Each action with the latest valid prediction of its payment."""
    return PL.prediction_view(action_state(spark, source_dir), rule_predictions(spark, source_dir))


def shadow_agreement(spark, source_dir):
    """How often reviewers' decisions agree with the scoring rule, per risk level."""
    return PL.shadow_agreement(action_state(spark, source_dir), rule_predictions(spark, source_dir))


def retry_evidence(spark, source_dir):
    """Who requested, approved and executed every executed retry, and whether its traces exist."""
    return G.retry_evidence(_ledger(spark, source_dir), T.read_trace_spans(spark, source_dir))


def governance_controls(spark, source_dir):
    """The seven governance controls with violation counts and pass/fail."""
    predicted = cut_lineage(rule_predictions(spark, source_dir))
    audit = _ledger(spark, source_dir).where(F.col("audit_type").isNotNull())
    return PL.governance_controls(predicted, PL.plan_violations(PL.operations_plans(predicted)), audit,
                                  T.read_role_grants(spark, source_dir), T.read_trace_spans(spark, source_dir))


# ------------------------------------------------------------ model evaluation

def evaluation_rows(spark, source_dir, version=M.DEFAULT_VERSION):
    """Scored rows joined to their payments, stored once: the curve metrics read them in several branches."""
    scored = C.normalise_scored_uploads(T.read_scored_uploads(spark, source_dir))
    return cut_lineage(M.evaluation_rows(scored, cleaned_payments(spark, source_dir), version))


def roc_auc(spark, source_dir):
    """ROC-AUC of one model version's failure probabilities against actual outcomes."""
    return M.of_version(M.roc_auc(evaluation_rows(spark, source_dir)), M.DEFAULT_VERSION,
                        {"positives": 0, "negatives": 0})


def average_precision(spark, source_dir):
    """Step-sum average precision of one model version."""
    return M.of_version(M.average_precision(evaluation_rows(spark, source_dir)), M.DEFAULT_VERSION, {})


def threshold_metrics(spark, source_dir):
    """Confusion counts, precision, recall, F1 and accuracy at the decision threshold."""
    return M.of_version(M.threshold_metrics(evaluation_rows(spark, source_dir)), M.DEFAULT_VERSION,
                        M.NO_OUTCOMES | {"threshold": M.DECISION_THRESHOLD})


def confusion_matrix(spark, source_dir):
    """Two-by-two confusion matrix at the threshold, every cell present."""
    return M.confusion(evaluation_rows(spark, source_dir))


def classification_report(spark, source_dir):
    """Per-class precision, recall, F1 and support with macro/weighted averages and accuracy."""
    return M.class_report(threshold_metrics(spark, source_dir))


def roc_curve(spark, source_dir):
    """False and true positive rates at every distinct score, from the origin."""
    return M.roc_curve(evaluation_rows(spark, source_dir))


def pr_curve(spark, source_dir):
    """Precision and recall at every distinct score."""
    return M.pr_curve(evaluation_rows(spark, source_dir))


def revenue_at_risk(spark, source_dir):
    """Failed value caught per thousand predictions, times the recovery multiplier."""
    return M.of_version(M.revenue_at_risk(evaluation_rows(spark, source_dir)), M.DEFAULT_VERSION,
                        {"n": 0, "caught_value": 0.0, "revenue_at_risk_per_1000": 0.0})


def financial_impact(spark, source_dir):
    """Monthly benefit scenario from the model's recall and precision."""
    return M.financial_impact(threshold_metrics(spark, source_dir))


def roi_projection(spark, source_dir):
    """Return on investment over 3, 6 and 12 months."""
    return M.roi(financial_impact(spark, source_dir))


def model_comparison(spark, source_dir):
    """All scored model versions on the same six quality metrics."""
    return M.model_comparison(evaluation_rows(spark, source_dir, None))


def metrics_by_segment(spark, source_dir):
    """Model quality per bank country, amount band and mandate band."""
    return M.by_segment(evaluation_rows(spark, source_dir))


def score_deciles(spark, source_dir):
    """Ten equal-count score bands with failure rate and cumulative recall."""
    return M.score_deciles(evaluation_rows(spark, source_dir))



def scored_payments(spark, source_dir):
    """Scored payments of every model version with their payment's attributes, stored once."""
    return cut_lineage(MO.scored_payments(C.normalise_scored_uploads(T.read_scored_uploads(spark, source_dir)),
                                          cleaned_payments(spark, source_dir)))


def champion_challenger(spark, source_dir):
    """What every model and the scoring rule catch with the same reviews a month."""
    return MO.champion_challenger(scored_payments(spark, source_dir))


def model_monitoring(spark, source_dir):
    """Store and return calibration, ranking quality and score shift of every model and month."""
    return J.store(MO.model_monitoring(scored_payments(spark, source_dir)), _out(spark), "model_monitoring")


def merchant_failure_alerts(spark, source_dir):
    """Months in which merchants fail far more often than before."""
    return MO.failure_alerts(cleaned_payments(spark, source_dir))


def feature_drift(spark, source_dir):
    """How far payment attributes moved between the training period and the latest payments."""
    payments = stored_cleaned_payments(spark, source_dir)
    return MO.feature_drift(SP.out_of_time_split(payments, keep=(*MO.NUMBERS, *MO.WORDS)))


# ------------------------------------------------------------ data quality and statistics

def data_tests(spark, source_dir):
    """Declared data tests on staged payments and the merchant mart with failing counts."""
    return QA.data_tests(T.read_payments(spark, source_dir))


def feature_quality(spark, source_dir):
    """Missing and distinct values per numeric model feature."""
    return QA.feature_quality(feature_matrix(spark, source_dir))


def feature_correlations(spark, source_dir):
    """Pearson correlation of every pair of numeric features and the target."""
    return QA.correlation_matrix(feature_matrix(spark, source_dir))


def correlated_feature_drops(spark, source_dir):
    """Features dropped for nearly duplicating an earlier feature."""
    return QA.drop_correlated(feature_matrix(spark, source_dir))


def monthly_distinct_counts(spark, source_dir):
    """Approximate distinct customers and merchants per month."""
    return A.monthly_distinct_counts(cleaned_payments(spark, source_dir))


def amount_quantiles(spark, source_dir):
    """Approximate amount quartiles and tail percentiles per bank country."""
    return A.amount_quantiles(cleaned_payments(spark, source_dir))


# ------------------------------------------------------------ splits

def out_of_time_split(spark, source_dir):
    """Chronological train/test split: the latest fifth of payments is the test part."""
    return SP.out_of_time_split(stored_cleaned_payments(spark, source_dir))


def stratified_split(spark, source_dir):
    """Seeded random split keeping the failure rate equal in both parts."""
    return SP.stratified_split(cleaned_payments(spark, source_dir))


def class_weight(spark, source_dir):
    """Negatives per positive in the training part."""
    p = stored_cleaned_payments(spark, source_dir)
    train = SP.out_of_time_split(p, keep=("payment_status",)).where(F.col("split") == "train")
    return SP.class_weight(train.select(FE.is_failed().alias("is_failed")))



# ------------------------------------------------------------ storing jobs
# These write their tables under the session's output root and return what they stored.

def _out(spark):
    """Folder for tables written by the storing queries."""
    return os.path.join(output_root(spark), "tables")


def payments_clean_load(spark, source_dir):
    """Validate and clean the raw payments file, store the cleaned table, return it."""
    return J.clean_load(spark, source_dir, _out(spark))


def payments_dated_landing(spark, source_dir):
    """Land cleaned payments under day partitions and return the per-day counts."""
    return J.dated_landing(spark, source_dir, _out(spark))


def latest_landed_day(spark, source_dir):
    """Land payments by day and read the most recent day alone."""
    return J.land_and_read_latest_day(spark, source_dir, _out(spark))


def sql_analyses_export(spark, source_dir):
    """Export the four default analyses as CSV folders and return their row counts."""
    return J.analyses_export(spark, source_dir, _out(spark))


def merchant_mart_build(spark, source_dir):
    """Build staging view, merchant mart and its data tests; store and return the mart."""
    return J.mart_build(spark, source_dir, _out(spark))


def submissions_split(spark, source_dir):
    """Store valid and quarantined submissions apart and return both with the first broken rule."""
    return J.split_submissions(spark, source_dir, _out(spark))


def governance_control_report(spark, source_dir):
    """Evaluate the seven governance controls and store them with their pass count and score."""
    return J.control_report(spark, governance_controls(spark, source_dir), _out(spark))


def predict_and_audit(spark, source_dir):
    """Quarantine invalid submissions; store predictions, pending actions and audit events."""
    return J.predict_and_audit(spark, source_dir, _out(spark))


def action_ledger_fold(spark, source_dir):
    """Upsert folded action state, append new audit entries, store refusals."""
    return J.ledger_fold(spark, source_dir, _out(spark)).select(*G.STATE_COLUMNS)


def action_outcomes(spark, source_dir):
    """Fold the ledger, store actions and audit entries with their outcomes, and return the executed ones."""
    return J.ledger_fold(spark, source_dir, _out(spark)).where("status = 'executed'").select(
        "action_id", "payment_id", "executed_at", "recommended_retry_date", "action_outcome")


def retry_plan_job(spark, source_dir):
    """Plan batch retries for scored payments and store the schedule."""
    return J.retry_plan(spark, source_dir, _out(spark))


def dashboard_scoring_job(spark, source_dir):
    """Score upcoming payments with the heuristic and store the scored table."""
    return J.dashboard_scoring(spark, source_dir, _out(spark))


def failure_model_training(spark, source_dir):
    """Train the boosted-tree failure model with an out-of-time holdout and store it."""
    return J.model_training(spark, source_dir, _out(spark))


def failure_model_batch_scoring(spark, source_dir):
    """Score payments with the stored model (heuristic when none) and store the scores."""
    return J.batch_scoring(spark, source_dir, _out(spark))


def history_snapshot_build(spark, source_dir):
    """One row of payment history per customer and merchant: store it, or add the payments it lacks."""
    return SN.report(JH.follow_source(spark, source_dir, _out(spark)))


# ------------------------------------------------------------ models

def _training_frame(spark, source_dir):
    """Feature matrix with label and out-of-time split."""
    p = stored_cleaned_payments(spark, source_dir)
    return MD.training_frame(FE.feature_matrix(p), SP.out_of_time_split(p))


def _holdout_report(spark, source_dir, name):
    """Holdout metrics of one candidate model, fitted afresh."""
    frame = _training_frame(spark, source_dir).cache()
    report = cut_lineage(MD.fit_and_evaluate(frame, *MD.candidates()[name], name)[1])
    frame.unpersist()
    return report


def logistic_regression_model(spark, source_dir):
    """Standardised, class-balanced logistic regression and its holdout metrics."""
    return _holdout_report(spark, source_dir, "logistic_regression")


def random_forest_model(spark, source_dir):
    """Class-balanced random forest and its holdout metrics."""
    return _holdout_report(spark, source_dir, "random_forest")


def failure_model_comparison(spark, source_dir):
    """Fit the three candidate models, compare them on one holdout, and store the table."""
    frame = _training_frame(spark, source_dir).cache()
    report = J.store(MD.compare_models(frame), _out(spark), "model_comparison")
    frame.unpersist()
    return report


def failure_model_backtest(spark, source_dir):
    """Test the boosted-tree model on four successive periods, and store the report."""
    p = stored_cleaned_payments(spark, source_dir)
    frame = FE.feature_matrix(p).join(SP.time_order(p), "payment_id").withColumn("label", F.col("is_failed").cast("double")).cache()
    report = J.store(MD.backtest(frame), _out(spark), "model_backtest")
    frame.unpersist()
    return report


def stored_model(spark, source_dir):
    """The stored boosted-tree model of these payments, which is trained first if there is none."""
    payments = stored_cleaned_payments(spark, source_dir)
    if J.latest_model(spark, payments, _out(spark)) is None:
        J.model_training(spark, source_dir, _out(spark))
    return J.latest_model(spark, payments, _out(spark))


def feature_importance(spark, source_dir):
    """Importances of the boosted-tree model of these payments."""
    return MD.feature_importances(stored_model(spark, source_dir))


def dashboard_model_scoring(spark, source_dir):
    """Upcoming payments scored by the boosted-tree model of these payments, with reasons and retries stored."""
    stored_model(spark, source_dir)
    return J.model_scoring(spark, source_dir, _out(spark))


def hyperparameter_search(spark, source_dir):
    """Randomized boosted-tree search scored by cross-validated average precision."""
    frame = _training_frame(spark, source_dir).cache()
    report = MD.hyperparameter_search(frame)
    frame.unpersist()
    return report



def late_events(spark, source_dir):
    """Ledger events arriving behind the one-hour lateness allowance of the event stream."""
    return G.late_events(T.read_action_events(spark, source_dir))



# ------------------------------------------------------------ sources and views

def raw_payments(spark, source_dir):
    """The raw payments file read with its declared schema."""
    return T.read_payments(spark, source_dir)


def payments_csv_round_trip(spark, source_dir):
    """Raw payments written as CSV with a header and read back with the declared schema."""
    # Spaces are data here (raw status and codes carry them), so the writer must keep them;
    # nulls get the \\N marker so that they stay apart from empty text.
    opts = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "nullValue": "\\N"}
    path = sinks.write_snapshot(T.read_payments(spark, source_dir),
                                os.path.join(run_folder(spark, "payments-csv"), "payments"), fmt="csv", **opts)
    return spark.read.schema(RAW_PAYMENTS).options(**opts).csv(path)


def analysis_row_counts(spark, source_dir):
    """Row counts of the four default analyses."""
    p = cleaned_payments(spark, source_dir)
    return A.analysis_row_counts({
        "monthly_success_rates": A.monthly_success(p),
        "merchant_cohort_analysis": A.merchant_cohorts(p),
        "high_risk_customers": A.high_risk_customers(p),
        "bank_country_analysis": A.bank_country_analysis(p),
    })


def outcome_flags(spark, source_dir):
    """Success and failure indicators, failed amount and month per payment."""
    return A.outcome_flags(cleaned_payments(spark, source_dir))


def country_type_summary(spark, source_dir):
    """Volume, success rate and mean amount per bank country and type."""
    return A.country_type_summary(cleaned_payments(spark, source_dir))


def mandate_bands(spark, source_dir):
    """The model's mandate-age band per payment."""
    return business_features(spark, source_dir).select("payment_id", "mandate_age_band")


def business_flags(spark, source_dir):
    """The four business flags used as model features."""
    return business_features(spark, source_dir).select(
        "payment_id", "is_monday", "is_new_mandate", "has_multiple_previous_failures", "is_low_balance")


def upcoming_feature_matrix(spark, source_dir):
    """Model inputs for upcoming payments aligned to the trained feature columns."""
    return FE.upcoming_feature_matrix(stored_history(spark, source_dir),
                                      filled_submissions(spark, source_dir))


def upcoming_model_scores(spark, source_dir):
    """Upcoming payments scored by the stored model (matched by payment_id), else by the heuristic."""
    model = J.latest_model(spark, cleaned_payments(spark, source_dir), _out(spark))
    if model is None:
        h = heuristic_scores(spark, source_dir)
        return h.select("payment_id", "submitted_at", F.col("risk_probability").alias("failure_probability"),
                        F.lit(S.HEURISTIC_NAME).alias("model_source"))
    matrix = upcoming_feature_matrix(spark, source_dir)
    scored = model.transform(matrix).select(
        "payment_id", "submitted_at", vector_to_array("probability")[1].alias("failure_probability"),
        F.lit(MD.GBT_NAME).alias("model_source"))
    return scored


# ------------------------------------------------------------ prediction side tables

def prediction_store_records(spark, source_dir):
    """Stored prediction records with payload, prediction id and recommended action."""
    return P.prediction_records(rule_predictions(spark, source_dir))


def pending_approval_actions(spark, source_dir):
    """Pending approval actions for predictions that need approval."""
    return P.pending_actions(rule_predictions(spark, source_dir))


def prediction_audit_events(spark, source_dir):
    """One prediction.created audit event per prediction."""
    return P.prediction_audit(rule_predictions(spark, source_dir))


def payload_round_trip(spark, source_dir):
    """Prediction payloads as JSON text and whether they parse back unchanged."""
    return P.payload_round_trip(prediction_store_records(spark, source_dir))


def review_capacity(spark, source_dir):
    """Value and expected failures covered by the day's review capacity."""
    return S.review_capacity(dashboard_scored(spark, source_dir))


def metrics_long(spark, source_dir):
    """Model comparison metrics as (model_version, metric, value) rows."""
    return M.metrics_long(model_comparison(spark, source_dir))
