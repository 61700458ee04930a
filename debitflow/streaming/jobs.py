"""Structured Streaming versions of the payment and ledger jobs.

Every job reads a landing folder as a file stream, keeps its progress and
state in a checkpoint folder under its output folder, and runs until the
available input is processed (``availableNow``), so calling it again after a
stop resumes where it left off.  Sinks are either the exactly-once Parquet
file sink (append results) or ``foreachBatch`` writers that store a complete
snapshot per micro-batch (readers take the newest finished one).

Lateness: daily and sliding failure rates and sessions keep every event
(complete output mode; the state holds one row per day, window or session);
de-duplication of re-delivered events and submissions uses a watermark on
the arrival time, because copies repeat the original arrival time and
originals arrive in order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.functions.columns import parse_iso_date, utc_midnight
from debitflow.operators import cleaning as C
from debitflow.operators import ledger as G
from debitflow.operators import scoring as S
from debitflow.schema import ACTION_EVENTS, PAYMENT_STATUSES, RAW_PAYMENTS, SCHEDULED_PAYMENTS
from debitflow.session import cut_lineage
from debitflow.sources import sinks


#: Most input that a batch reads; smaller files arrive together in one.
BATCH_BYTES = 16 << 30


def _stream(spark: SparkSession, input_dir: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(input_dir)


def _checkpoint(output_dir: str, name: str) -> str:
    return os.path.join(output_dir, "_checkpoints", name)


def _run(writer, output_dir: str, name: str) -> None:
    q = (writer.option("checkpointLocation", _checkpoint(output_dir, name))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _snapshot_writer(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_snapshot(batch, table_dir)
    return write


def cleaned_payment_stream(raw: DataFrame) -> DataFrame:
    """Streaming cleaning: the batch rules, then de-duplication by payment_id."""
    typed = raw.select(
        "payment_id", "payment_amount", parse_iso_date("payment_date").alias("payment_date"),
        C.normalised_status().alias("payment_status"))
    kept = typed.where(F.col("payment_date").isNotNull() & (F.col("payment_amount") > 0)
                       & F.col("payment_status").isin(*PAYMENT_STATUSES))
    return kept.dropDuplicates(["payment_id"])


def _window_rates(spark: SparkSession, input_dir: str, output_dir: str, name: str,
                  length: str, slide: str | None) -> DataFrame:
    p = cleaned_payment_stream(_stream(spark, input_dir, RAW_PAYMENTS))
    t = utc_midnight("payment_date").alias("event_time")
    w = F.window(t, length, slide) if slide else F.window(t, length)
    agg = p.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(F.col("payment_status") == "failed", 1)).alias("failed"))
    table = os.path.join(output_dir, name)
    _run(agg.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table)), output_dir, name)
    out = sinks.read_latest(spark, table)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "payments", "failed", (F.col("failed") / F.col("payments")).alias("failure_rate"))


def daily_failure_rate(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Tumbling one-day windows of payments and failure rate; late rows still count."""
    return _window_rates(spark, input_dir, output_dir, "daily_failure_rate", "1 day", None)


def sliding_failure_rate(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Seven-day windows starting every day; each payment counts in seven windows."""
    return _window_rates(spark, input_dir, output_dir, "sliding_failure_rate", "7 days", "1 day")


def actor_sessions(spark: SparkSession, input_dir: str, output_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per actor, sessions closed after ``gap_minutes`` without an event.

    Spark joins two events into one session when the gap is at most the
    session gap; a gap of exactly ``gap_minutes`` must start a new session,
    so the window gap is one microsecond shorter and the reported end adds
    it back (end = last event + gap).
    """
    ev = _stream(spark, input_dir, ACTION_EVENTS).dropDuplicates(["event_id"])
    gap = f"{gap_minutes - 1} minutes 59 seconds 999 milliseconds 999 microseconds"
    agg = ev.groupBy("actor", F.session_window("ts", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("events"), F.collect_set("action_id").alias("__actions"))
    table = os.path.join(output_dir, "actor_sessions")
    _run(agg.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table)),
         output_dir, "actor_sessions")
    out = sinks.read_latest(spark, table)
    return out.select("actor", F.col("s.start").alias("session_start"),
                      (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
                      "events", F.size("__actions").cast("long").alias("actions"))


def event_dedupe(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """First delivery of every ledger event, exactly once in the Parquet sink.

    No watermark: files may land in any order, and an old event is still new.
    """
    ev = (_stream(spark, input_dir, ACTION_EVENTS).dropDuplicates(["event_id"])
          .select("event_id", "action_id", "event_type", "ts", "received_at"))
    table = os.path.join(output_dir, "events_deduplicated")
    _run(ev.writeStream.outputMode("append").format("parquet").option("path", table),
         output_dir, "events_deduplicated")
    return spark.read.schema(ev.schema).parquet(table)


def prediction_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Score arriving submissions; predictions and quarantine each land exactly once."""
    subs = _stream(spark, input_dir, SCHEDULED_PAYMENTS).dropDuplicates()
    checked = C.with_quarantine_reason(subs)
    preds = S.predictions(C.valid_submissions(checked.where(F.col("reason").isNull()).drop("reason")))
    pred_dir = os.path.join(output_dir, "stream_predictions")
    _run(preds.select(*S.PREDICTION_COLUMNS, "prediction_id").writeStream.outputMode("append")
         .format("parquet").option("path", pred_dir), output_dir, "stream_predictions")
    quarantine_dir = os.path.join(output_dir, "stream_quarantine")
    _run(checked.where(F.col("reason").isNotNull()).writeStream.outputMode("append")
         .format("parquet").option("path", quarantine_dir), output_dir, "stream_quarantine")
    return spark.read.parquet(pred_dir).select(*S.PREDICTION_COLUMNS)


def store_merchant_rates(payments: DataFrame, output_dir: str) -> None:
    """Store the failures of every merchant in cleaned ``payments``; running streams use them from their next batch on."""
    sinks.write_snapshot(S.merchant_totals(payments), os.path.join(output_dir, "merchant_totals"))


def merchant_scoring(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Score arriving upcoming payments with the merchants' stored failure rates, each row once.

    Every batch joins the rates that are stored when it runs, and has a folder of
    its own in the result table.  If a batch runs again after a stop, it keeps the
    scores that it had finished, and otherwise writes the folder anew.
    """
    table = os.path.join(output_dir, "merchant_scores")

    def score(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(table, f"batch={batch_id}")
        if sinks.exists(spark, os.path.join(folder, "_SUCCESS")):
            return
        totals = sinks.read_latest(spark, os.path.join(output_dir, "merchant_totals"))
        if totals is None:
            raise FileNotFoundError(f"no merchant rates are stored under {output_dir}")
        S.heuristic_scores(C.fill_upload_defaults(batch, number=False), totals=totals).select(
            "payment_id", "submitted_at", "merchant_rate", "risk_probability").write.mode("overwrite").parquet(folder)

    distinct = _stream(spark, input_dir, SCHEDULED_PAYMENTS).dropDuplicates()
    _run(distinct.writeStream.foreachBatch(score), output_dir, "merchant_scores")
    return spark.read.parquet(table).drop("batch")


STATE_BUCKETS = 64


def _bucket(col: str = "action_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(STATE_BUCKETS)).cast("int")


def key_component(requests: DataFrame, touched: DataFrame) -> DataFrame:
    """Actions linked to ``touched`` through shared idempotency keys (closure over requests).

    Only actions connected through keys can change each other's creation, so
    re-folding this set is exact.  Each expansion round is two joins; the
    loop stops when a round adds no action.
    """
    comp = cut_lineage(touched.select("action_id").distinct())
    size = comp.count()
    while True:
        keys = requests.join(comp, "action_id", "left_semi").select("idempotency_key").distinct()
        grown = cut_lineage(requests.join(keys, "idempotency_key", "left_semi").select("action_id")
                            .unionByName(comp).distinct())
        grown_size = grown.count()
        if grown_size == size:
            return grown
        comp, size = grown, grown_size


def action_ledger(spark: SparkSession, input_dir: str, grants: DataFrame, output_dir: str) -> DataFrame:
    """Fold arriving ledger events into action state, surviving restarts.

    Each micro-batch appends its not-yet-seen events (by event_id) to the
    event log; the actions the batch touches, widened to every action that
    shares an idempotency key with them, are re-folded from the log with the
    batch rules (so late events land in their (ts, event_id) place), and only
    the state and audit buckets holding those actions are rewritten.  A replayed batch finds its events in
    the log already but folds their actions again, as the state may be older
    than the log after a crash.
    """
    log_dir = os.path.join(output_dir, "ledger_event_log")
    state_dir = os.path.join(output_dir, "ledger_state")
    audit_dir = os.path.join(output_dir, "ledger_audit")

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch.select(*ACTION_EVENTS.fieldNames()))
        if batch.isEmpty():
            return
        new = batch.dropDuplicates(["event_id"])
        if sinks.exists(spark, log_dir):
            new = new.join(spark.read.schema(ACTION_EVENTS).parquet(log_dir).select("event_id"),
                           "event_id", "left_anti")
        sinks.append(cut_lineage(new.select(*ACTION_EVENTS.fieldNames())), log_dir)
        log = spark.read.schema(ACTION_EVENTS).parquet(log_dir)
        requests = log.where(F.col("event_type") == "request").select("action_id", "idempotency_key")
        comp = key_component(requests, batch)
        events = log.join(comp, "action_id", "left_semi")
        classified = cut_lineage(G.classify(events, grants))
        # Every re-folded action gets a row; one that is (no longer) created is kept as a
        # tombstone, so each rewritten bucket is non-empty and stale rows are replaced.
        fresh = (comp.join(G.action_state(classified), "action_id", "left")
                 .withColumn("created", F.col("status").isNotNull())
                 .withColumn("bucket", _bucket()))
        buckets = comp.select(_bucket().alias("bucket")).distinct()
        if sinks.exists(spark, state_dir):
            old = (spark.read.parquet(state_dir).join(F.broadcast(buckets), "bucket", "left_semi")
                   .join(comp, "action_id", "left_anti"))
            merged = cut_lineage(old.unionByName(fresh))
        else:
            merged = fresh
        # Rewrite exactly the buckets that hold re-folded actions.
        sinks.write_day_partitions(merged.select(*G.STATE_COLUMNS, "created", "bucket"), state_dir, "bucket")
        # A late event can undo entries, so those of re-folded actions are replaced as well.
        audit = G.audit_trail(classified).withColumn("bucket", _bucket())
        if sinks.exists(spark, audit_dir):
            audit = audit.unionByName(spark.read.parquet(audit_dir).join(F.broadcast(buckets), "bucket", "left_semi")
                                      .join(comp, "action_id", "left_anti"))
        audit = cut_lineage(audit)
        held = {str(r.bucket) for r in audit.select("bucket").distinct().collect()}
        sinks.write_day_partitions(audit, audit_dir, "bucket")
        sinks.empty_partitions(audit, audit_dir, "bucket", sorted({str(r.bucket) for r in buckets.collect()} - held))

    _run(_stream(spark, input_dir, ACTION_EVENTS).writeStream.foreachBatch(fold), output_dir, "ledger")
    return spark.read.parquet(state_dir).where(F.col("created")).select(*G.STATE_COLUMNS)
