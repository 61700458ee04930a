"""Late, repeated and missing input: results a plain comparison on ordinary tables does not reach."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from debitflow import catalog
from debitflow.operators import ledger, metrics, scoring
from debitflow.operators.cleaning import distinct_submissions, valid_submissions, with_quarantine_reason
from debitflow.plans import jobs
from debitflow.sources import sinks, tables
from debitflow.streaming import jobs as streams


def _rows(df):
    return {tuple(r) for r in df.select(*ledger.STATE_COLUMNS).collect()}


def _state(spark, small_dir):
    return _rows(ledger.action_state(ledger.classify(tables.read_action_events(spark, small_dir),
                                                     tables.read_role_grants(spark, small_dir))))


def test_late_requests_undo_stored_actions(spark, small_dir, tmp_path):
    events = tables.read_action_events(spark, small_dir)
    some = tmp_path / "some"
    late = (F.col("event_type") == "request") & (F.crc32(F.encode("event_id", "utf-8")) % 2 == 0)
    events.where(~late).write.parquet(f"{some}/action_events.parquet")
    tables.read_role_grants(spark, small_dir).write.parquet(f"{some}/role_grants.parquet")
    jobs.ledger_fold(spark, str(some), f"{tmp_path}/out")
    assert _rows(jobs.ledger_fold(spark, small_dir, f"{tmp_path}/out")) == _state(spark, small_dir)


def test_stream_recovers_state_after_log_write(spark, small_dir, tmp_path):
    events = tables.read_action_events(spark, small_dir)
    events.coalesce(1).write.parquet(f"{tmp_path}/landing")
    # A crash after the log was written and before the state was.
    sinks.append(events.dropDuplicates(["event_id"]), f"{tmp_path}/out/ledger_event_log")
    state = streams.action_ledger(spark, f"{tmp_path}/landing", tables.read_role_grants(spark, small_dir), f"{tmp_path}/out")
    assert _rows(state) == _state(spark, small_dir)


def test_stream_keeps_old_events_that_land_last(spark, small_dir, tmp_path):
    events = tables.read_action_events(spark, small_dir).dropDuplicates(["event_id"])
    ordered = events.orderBy(F.desc("received_at")).limit(2).unionByName(events.orderBy("received_at").limit(1))
    for row in ordered.collect():
        spark.createDataFrame([row], events.schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    assert streams.event_dedupe(spark, f"{tmp_path}/landing", f"{tmp_path}/out").count() == 3


def test_prediction_ids_tell_submissions_apart(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    checked = with_quarantine_reason(distinct_submissions(tables.read_scheduled(spark, source)))
    raw = checked.where("reason is null").drop("reason")
    twins = raw.unionByName(raw.withColumn("currency", F.lit(None).cast("string"))).unionByName(
        raw.withColumn("currency", F.lit("GBP"))).distinct()
    ids = scoring.predictions(valid_submissions(twins)).select("prediction_id")
    assert ids.count() > 2 * raw.count()
    assert ids.distinct().count() == ids.count()


def test_metrics_of_a_version_without_rows(spark, small_dir, monkeypatch):
    rows = metrics.evaluation_rows(tables.read_scored_uploads(spark, small_dir),
                                   catalog.cleaned_payments(spark, small_dir), "no such version")
    monkeypatch.setattr(catalog, "evaluation_rows", lambda *a: rows)
    version = metrics.DEFAULT_VERSION
    assert [tuple(r) for r in catalog.roc_auc(spark, small_dir).collect()] == [(version, 0, 0, None)]
    assert [tuple(r) for r in catalog.average_precision(spark, small_dir).collect()] == [(version, None)]
    assert [tuple(r)[2:] for r in catalog.threshold_metrics(spark, small_dir).collect()] == [(0,) * 8]
    assert [tuple(r)[1:] for r in catalog.revenue_at_risk(spark, small_dir).collect()] == [(0, 0.0, 0.0)]
    assert [tuple(r) for r in catalog.roc_curve(spark, small_dir).collect()] == [(None, None, None)]
    assert catalog.classification_report(spark, small_dir).count() == 5


def test_span_metadata_takes_whole_json_objects_only(spark):
    texts = ['{"action_id": "a"}', "{'action_id': 'a'}", '{"action_id": "a"} x', '{"action_id": ', None]
    spans = spark.createDataFrame([(str(i), "t", "s", "success", 1.0, t) for i, t in enumerate(texts)],
                                  "span_id string, trace_id string, span_name string, status string, latency_ms double, "
                                  "metadata_json string").withColumn("created_at", F.lit("2024-01-01").cast("timestamp"))
    assert {r.span_id for r in ledger.span_metadata(spans).where("parse_ok").collect()} == {"0"}
