"""Jobs that store tables.

Each job takes the input folder and an output folder, writes its tables and
returns a DataFrame over what it stored (so the returned rows are what a
reader of the tables sees).
"""

from __future__ import annotations

import datetime as _dt
import json
import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.operators import analytics as A
from debitflow.operators import cleaning as C
from debitflow.operators import features as FE
from debitflow.operators import ledger as G
from debitflow.operators import modeling as MD
from debitflow.operators import predictions as P
from debitflow.operators import quality as QA
from debitflow.operators import retry as R
from debitflow.operators import scoring as S
from debitflow.operators import splits as SP
from debitflow.schema import DECISION_THRESHOLD, MODEL_FEATURES, PAYMENT_COLUMNS, SCHEDULED_PAYMENTS
from debitflow.session import cut_lineage
from debitflow.sources import sinks
from debitflow.sources import tables as T


def clean_load(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Validate and clean the raw payments file and store the cleaned table."""
    raw = T.read_payments(spark, source_dir)
    table = os.path.join(output_dir, "payments_clean")
    sinks.write_snapshot(C.clean_payments(raw).select(*PAYMENT_COLUMNS), table)
    return sinks.read_latest(spark, table)


def dated_landing(spark: SparkSession, source_dir: str, output_dir: str,
                  days: list[_dt.date] | None = None) -> DataFrame:
    """Land cleaned payments under day partitions; reload only ``days`` when given.

    A reloaded day that no longer has payments becomes empty.
    """
    cleaned = C.clean_payments(T.read_payments(spark, source_dir))
    if days is not None:
        cleaned = cleaned.where(F.col("payment_date").isin(*days))
    # Each day in few tasks: otherwise every task writes a file of its own for every day.
    cleaned = cut_lineage(cleaned.withColumn("dt", F.col("payment_date")).hint("rebalance", "dt"))
    table = os.path.join(output_dir, "payments_by_day")
    reloaded = sinks.partition_values(spark, table, "dt")
    if days is not None:
        reloaded &= {str(d) for d in days}
    present = {str(r.dt) for r in cleaned.select("dt").distinct().collect()}  # bounded by the calendar
    sinks.write_day_partitions(cleaned, table)
    sinks.empty_partitions(cleaned, table, "dt", sorted(reloaded - present))
    landed = spark.read.parquet(table)
    return (landed.groupBy(F.col("dt").cast("date").alias("dt"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count(F.when(F.col("payment_status") == "failed", 1)).alias("failed")))


def read_landed_day(spark: SparkSession, output_dir: str, day: _dt.date) -> DataFrame:
    """Rows of one landed day; the partition filter prunes every other day folder."""
    return spark.read.parquet(os.path.join(output_dir, "payments_by_day")).where(F.col("dt") == F.lit(day))


def land_and_read_latest_day(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Land every cleaned payment by day, then read back the most recent day alone.

    The day list comes from the per-day counts of the landing; the read of
    that day touches only its partition folder.
    """
    days = dated_landing(spark, source_dir, output_dir)
    latest = days.agg(F.max("dt")).head()[0]
    return read_landed_day(spark, output_dir, latest).drop("dt")


DEFAULT_ANALYSES = ("monthly_success_rates", "merchant_cohort_analysis", "high_risk_customers",
                    "bank_country_analysis")


def analyses_export(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Run the four default analyses and export each as a CSV folder with a header."""
    if not sinks.exists(spark, T.table_path(source_dir, "payments")):
        raise FileNotFoundError(f"payments table not found under {source_dir}")
    p = C.clean_payments(T.read_payments(spark, source_dir)).cache()
    results = {
        "monthly_success_rates": A.monthly_success(p),
        "merchant_cohort_analysis": A.merchant_cohorts(p),
        "high_risk_customers": A.high_risk_customers(p),
        "bank_country_analysis": A.bank_country_analysis(p),
    }
    counts = []
    for name in DEFAULT_ANALYSES:
        path = sinks.write_snapshot(results[name], os.path.join(output_dir, "exports", name), fmt="csv", header="true")
        counts.append((name, spark.read.option("header", "true").csv(path).count()))
    p.unpersist()
    return spark.createDataFrame(counts, "analysis_name string, row_count bigint")


def mart_build(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Staging view, merchant mart and its data tests; stores the mart and the test report."""
    raw = T.read_payments(spark, source_dir)
    C.stage_payments(raw).createOrReplaceTempView("stg_payments")
    mart = A.merchant_mart(raw)
    sinks.write_snapshot(QA.data_tests(raw), os.path.join(output_dir, "mart_data_tests"))
    table = os.path.join(output_dir, "mart_merchant_payment_performance")
    sinks.write_snapshot(mart, table)
    return sinks.read_latest(spark, table)


def _model_dir(payments: DataFrame, output_dir: str) -> str:
    """Folder for models of exactly these payments, whatever their order."""
    n, content = payments.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*sorted(payments.columns)))).head()
    return os.path.join(output_dir, "models", "failure_model", f"data-{n}-{(content or 0) % 2 ** 64:016x}")


def model_training(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Train the boosted-tree failure model with an out-of-time holdout and store it."""
    p = cut_lineage(C.clean_payments(T.read_payments(spark, source_dir)))
    frame = MD.training_frame(FE.feature_matrix(p), SP.out_of_time_split(p)).cache()
    model = MD.gbt_pipeline().fit(MD.with_scale_pos_weight(frame.where(F.col("split") == "train")))
    _save_model(spark, model, _model_dir(p, output_dir))
    report = MD.training_report(frame, model)
    path = sinks.write_snapshot(report, os.path.join(output_dir, "model_metrics"))
    sinks.write_snapshot(MD.feature_importances(model), os.path.join(output_dir, "model_importances"))
    frame.unpersist()
    return spark.read.parquet(path)


def _save_model(spark: SparkSession, model, model_root: str) -> str:
    path = os.path.join(model_root, sinks.new_version())
    model.save(os.path.join(path, "pipeline"))
    meta = json.dumps({"features": MODEL_FEATURES, "threshold": DECISION_THRESHOLD})
    spark.createDataFrame([(meta,)], "metadata string").coalesce(1).write.json(os.path.join(path, "metadata"))
    # A completion marker: readers only load versions whose marker exists.
    spark.createDataFrame([(1,)], "x int").coalesce(1).write.parquet(path, mode="append")
    return path


def latest_model(spark: SparkSession, payments: DataFrame, output_dir: str) -> PipelineModel | None:
    """The newest stored model that was trained on these cleaned payments; None without one."""
    path = sinks.latest_snapshot(spark, _model_dir(payments, output_dir))
    return PipelineModel.load(os.path.join(path, "pipeline")) if path else None


def batch_scoring(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Score cleaned payments with the stored model (heuristic when none) and store the scores."""
    p = cut_lineage(C.clean_payments(T.read_payments(spark, source_dir)))
    model = latest_model(spark, p, output_dir)
    if model is not None:
        probs = MD.failure_probability(model, FE.feature_matrix(p))
    else:
        filled = p.select("payment_id", "merchant_id", "previous_failure_count", "estimated_balance_band",
                          "mandate_age_days", "day_of_week", "payment_amount")
        probs = S.heuristic_scores(filled, p).select(
            "payment_id", F.col("risk_probability").alias("failure_probability"))
    scored = probs.select("payment_id", "failure_probability",
                          (F.col("failure_probability") >= DECISION_THRESHOLD).alias("high_risk"))
    return spark.read.parquet(sinks.write_snapshot(scored, os.path.join(output_dir, "payment_scores")))


def model_scoring(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Score upcoming payments with the stored model and their payment history; store what follows.

    Stores the scored payments, their retry schedule and their driver
    contributions.  Without a model of these payments, the dashboard heuristic
    scores them instead, and ``model_source`` says so.
    """
    p = cut_lineage(C.clean_payments(T.read_payments(spark, source_dir)))
    filled = cut_lineage(C.fill_upload_defaults(C.distinct_submissions(T.read_scheduled(spark, source_dir))))
    model = latest_model(spark, p, output_dir)
    if model is None:
        scored = S.dashboard_scores(filled, p).withColumn("days_since_failure", F.lit(None).cast("int"))
    else:
        matrix = FE.upcoming_feature_matrix(p, filled, keep=tuple(filled.columns))
        scored = model.transform(matrix).select(
            "own.*", vector_to_array("probability")[1].alias("risk_probability"), "merchant_failure_rate",
            "amount_zscore", F.col("days_since_failure").cast("int").alias("days_since_failure"),
            F.lit(MD.GBT_NAME).alias("model_source")).select("*", *S.risk_columns())
    scored = spark.read.parquet(sinks.write_snapshot(
        scored.withColumn("reasons", S.reason_codes()), os.path.join(output_dir, "model_scored_upcoming")))
    sinks.write_snapshot(R.dashboard_retry_schedule(scored), os.path.join(output_dir, "model_retry_schedule"))
    sinks.write_snapshot(S.contributions(scored), os.path.join(output_dir, "model_contributions"))
    return scored.select(*S.DASHBOARD_COLUMNS[:-1], "amount_zscore", "days_since_failure", "reasons", "model_source")


def split_submissions(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Store valid and quarantined submissions apart; returns both with the first broken rule (null: valid)."""
    checked = C.with_quarantine_reason(C.distinct_submissions(T.read_scheduled(spark, source_dir)))
    valid = sinks.write_snapshot(checked.where("reason is null"), os.path.join(output_dir, "submissions_valid"))
    broken = sinks.write_snapshot(checked.where("reason is not null"),
                                  os.path.join(output_dir, "submissions_quarantined"))
    return spark.read.parquet(valid).unionByName(spark.read.parquet(broken)).select(
        "payment_id", "submitted_at", "payment_amount", "reason")


def store(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the newest version of a table and read it back."""
    return df.sparkSession.read.parquet(sinks.write_snapshot(df, os.path.join(output_dir, name)))


def control_report(spark: SparkSession, controls: DataFrame, output_dir: str) -> DataFrame:
    """Store the governance controls, and how many passed with the score in percent; returns the controls."""
    stored = spark.read.parquet(sinks.write_snapshot(controls, os.path.join(output_dir, "governance_controls")))
    passed = F.count(F.when(F.col("passed"), 1))
    sinks.write_snapshot(
        stored.agg(passed.alias("passed"), F.count("*").alias("controls"),
                   F.round(100.0 * passed / F.count("*"), 1).alias("score_percent")),
        os.path.join(output_dir, "governance_score"))
    return stored


def predict_and_audit(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Quarantine invalid submissions; store predictions, pending actions and audit events."""
    subs = C.distinct_submissions(T.read_scheduled(spark, source_dir))
    checked = C.with_quarantine_reason(subs).cache()
    sinks.write_snapshot(checked.where(F.col("reason").isNotNull()), os.path.join(output_dir, "quarantine"))
    preds = S.predictions(C.valid_submissions(checked.drop("reason"))).cache()
    table = os.path.join(output_dir, "predictions")
    sinks.write_snapshot(P.prediction_records(preds), table)
    sinks.write_snapshot(P.pending_actions(preds), os.path.join(output_dir, "pending_actions"))
    sinks.write_snapshot(P.prediction_audit(preds), os.path.join(output_dir, "prediction_audit"))
    checked.unpersist()
    preds.unpersist()
    return sinks.read_latest(spark, table).select(*S.PREDICTION_COLUMNS)


def ledger_fold(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Bring the stored actions and their audit entries up to date; store refusals.

    What this log says about an action replaces what is stored of it, as a late
    event can undo an entry or a whole action.  Outcomes of executed actions
    follow the latest submissions, also for actions of earlier logs.  A source
    without upcoming payments has none.
    """
    classified = cut_lineage(G.classify(T.read_action_events(spark, source_dir), T.read_role_grants(spark, source_dir)))
    told = classified.select("action_id").distinct()

    def merged(fresh: DataFrame, table: str) -> DataFrame:
        stored = sinks.read_latest(spark, os.path.join(output_dir, table))
        return fresh if stored is None else fresh.unionByName(
            stored.join(told, "action_id", "left_anti").select(fresh.columns))

    known = sinks.exists(spark, T.table_path(source_dir, "scheduled_payments"))
    submissions = T.read_scheduled(spark, source_dir) if known else spark.createDataFrame([], SCHEDULED_PAYMENTS)
    state = G.with_outcomes(merged(G.action_state(classified), "actions"), submissions)
    state = spark.read.parquet(sinks.write_snapshot(state, os.path.join(output_dir, "actions")))
    audit = G.audit_with_outcomes(merged(G.audit_trail(classified), "audit_events"), state)
    sinks.write_snapshot(audit, os.path.join(output_dir, "audit_events"))
    sinks.write_snapshot(G.rejected_transitions(classified), os.path.join(output_dir, "rejected_transitions"))
    return state


def retry_plan(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Plan batch retries for externally scored payments and store the schedule."""
    plan = R.batch_retry_plan(T.read_scored_uploads(spark, source_dir))
    table = os.path.join(output_dir, "retry_schedule")
    sinks.write_snapshot(plan, table)
    return sinks.read_latest(spark, table)


def scored_upcoming(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Score upcoming payments with the baseline heuristic and store them with all their fields."""
    filled = C.fill_upload_defaults(C.distinct_submissions(T.read_scheduled(spark, source_dir)))
    scored = S.dashboard_scores(filled, C.clean_payments(T.read_payments(spark, source_dir)))
    return store(scored, output_dir, "scored_upcoming")


def dashboard_scoring(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Store the scored upcoming payments, and the retry schedule and calendar that follow from them."""
    scored = scored_upcoming(spark, source_dir, output_dir)
    schedule = store(R.dashboard_retry_schedule(scored), output_dir, "upcoming_retry_schedule")
    store(R.retry_calendar(schedule), output_dir, "upcoming_retry_calendar")
    return scored.select(*S.DASHBOARD_COLUMNS)
