"""Governed retry-action ledger: request, decide and execute events folded into state.

Rules, applied to events in (ts, event_id) order:
  * an event counts only when the role holds the grant for its operation and
    its fields are valid (decision approved/rejected with a 3..500 character
    reason; an 8..160 character idempotency key on requests and executes);
  * the first accepted request of an action creates it with that key, unless
    the key is already held by an action created earlier; later requests of a
    created action change nothing;
  * decides after creation set the status (last decision wins) until the
    action is executed; an execute succeeds once, when the status is approved
    and the key matches; executed is final and later executes are no-ops.

Creation is a greedy matching of actions to keys in event order.  It is
computed exactly in rounds: a request that is the earliest remaining one of
both its action and its key is certainly the creating request; those actions
and keys are removed and the rest repeats.  Each round is two aggregates and
two anti-joins; the loop ends when no request remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debitflow.functions.columns import skip_to_tuesday
from debitflow.operators.cleaning import quarantine_reason
from debitflow.operators.ordering import last_before
from debitflow.session import cut_lineage

REQUEST, DECIDE, EXECUTE = "request", "decide", "execute"


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (re-deliveries repeat the whole row)."""
    return events.dropDuplicates(["event_id"])


def with_checks(events: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``allowed`` (role holds the grant) and ``valid`` (fields within the rules).

    The grant table is a fixed, tiny permission list, so it is broadcast.
    """
    g = grants.select("role", F.col("operation").alias("event_type"), F.lit(True).alias("__g")).distinct()
    e = events.join(F.broadcast(g), ["role", "event_type"], "left")
    key_len = F.length("idempotency_key")
    reason_len = F.length("reason")
    valid = (F.when(F.col("event_type") == DECIDE,
                    F.col("decision").isin("approved", "rejected")
                    & reason_len.between(3, 500))
             .when(F.col("event_type").isin(REQUEST, EXECUTE), key_len.between(8, 160))
             .otherwise(F.lit(False)))
    return e.select(*events.columns, F.coalesce(F.col("__g"), F.lit(False)).alias("allowed"),
                    F.coalesce(valid, F.lit(False)).alias("valid"))


def _pos(ts: str = "ts", eid: str = "event_id") -> Column:
    return F.struct(F.col(ts).alias("ts"), F.col(eid).alias("event_id"))


def creations(checked: DataFrame) -> DataFrame:
    """The creating request of every created action: action_id, key, created_at, creator."""
    edges = (checked.where((F.col("event_type") == REQUEST) & F.col("allowed") & F.col("valid"))
             .select("action_id", "idempotency_key", "event_id", "ts", "actor",
                     _pos().alias("pos")))
    parts = []
    remaining = edges
    while True:
        by_action = remaining.groupBy("action_id").agg(F.min("pos").alias("__amin"))
        by_key = remaining.groupBy("idempotency_key").agg(F.min("pos").alias("__kmin"))
        winners = cut_lineage(
            remaining.join(by_action, "action_id").join(by_key, "idempotency_key")
            .where((F.col("pos") == F.col("__amin")) & (F.col("pos") == F.col("__kmin")))
            .select(edges.columns))
        if winners.isEmpty():
            break
        parts.append(winners)
        remaining = cut_lineage(
            remaining.join(winners.select("action_id"), "action_id", "left_anti")
            .join(winners.select("idempotency_key"), "idempotency_key", "left_anti"))
        if remaining.isEmpty():
            break
    created = edges.limit(0)
    for part in parts:
        created = created.unionByName(part)
    return created.select("action_id", F.col("idempotency_key").alias("action_key"),
                          F.col("ts").alias("created_at"), F.col("event_id").alias("created_event"),
                          F.col("actor").alias("requested_by"), F.col("pos").alias("created_pos"))


def classify(events: DataFrame, grants: DataFrame) -> DataFrame:
    """Every distinct event with its outcome: audit type when accepted, reason when refused."""
    checked = with_checks(distinct_events(events), grants)
    created = creations(checked)
    e = checked.join(created, "action_id", "left").withColumn("pos", _pos())
    after = F.col("created_pos").isNotNull() & (F.col("pos") > F.col("created_pos"))
    counts = F.col("allowed") & F.col("valid") & after
    e = e.withColumn("__after", after)
    e = last_before(e, ["action_id"], "ts", "event_id",
                    F.when(counts & (F.col("event_type") == DECIDE), F.col("decision")), "status_before")
    exec_ok = (counts & (F.col("event_type") == EXECUTE)
               & (F.col("status_before") == "approved")
               & (F.col("idempotency_key") == F.col("action_key")))
    executed = (e.where(exec_ok).groupBy("action_id").agg(F.min("pos").alias("executed_pos")))
    e = e.join(executed, "action_id", "left")
    t = F.col("event_type")
    post_exec = F.col("executed_pos").isNotNull() & (F.col("pos") > F.col("executed_pos"))
    reason = (F.when(~F.col("allowed"), "forbidden_role")
              .when(~F.col("valid"), "invalid_fields")
              .when((t == REQUEST) & (F.col("event_id") == F.col("created_event")), None)
              .when((t == REQUEST) & F.col("__after"), None)
              .when(t == REQUEST, "duplicate_key")
              .when(~F.col("__after"), "unknown_action")
              .when((t == DECIDE) & post_exec, "executed_locked")
              .when(t == DECIDE, None)
              .when(post_exec | (F.col("pos") == F.col("executed_pos")), None)
              .when(F.coalesce(F.col("status_before"), F.lit("pending")) != "approved", "not_approved")
              .otherwise("key_mismatch"))
    audit = (F.when(F.col("allowed") & F.col("valid") & (t == REQUEST)
                    & (F.col("event_id") == F.col("created_event")), "retry.requested")
             .when(F.col("allowed") & F.col("valid") & (t == DECIDE) & F.col("__after") & ~post_exec,
                   "retry.reviewed")
             .when((t == EXECUTE) & (F.col("pos") == F.col("executed_pos")), "retry.executed"))
    return e.select("*", reason.alias("refusal"), audit.alias("audit_type"))


STATE_COLUMNS = ["action_id", "payment_id", "status", "idempotency_key", "requested_by",
                 "created_at", "reviewer", "reviewer_decision", "review_reason", "reviewed_at",
                 "executed_at"]


def action_state(classified: DataFrame) -> DataFrame:
    """One row per created action with its current status and review/execution fields."""
    per_action = classified.groupBy("action_id").agg(
        F.first("action_key", ignorenulls=True).alias("idempotency_key"),
        F.first("requested_by", ignorenulls=True).alias("requested_by"),
        F.min(F.when(F.col("audit_type") == "retry.requested", F.col("ts"))).alias("created_at"),
        F.max_by(F.when(F.col("audit_type") == "retry.requested", F.col("payment_id")),
                 F.when(F.col("audit_type") == "retry.requested", F.col("pos"))).alias("payment_id"),
        F.max_by(F.struct("actor", "decision", "reason", "ts"),
                 F.when(F.col("audit_type") == "retry.reviewed", F.col("pos"))).alias("rev"),
        F.min(F.when(F.col("audit_type") == "retry.executed", F.col("ts"))).alias("executed_at"),
    ).where(F.col("created_at").isNotNull())
    status = (F.when(F.col("executed_at").isNotNull(), "executed")
              .when(F.col("rev.decision").isNotNull(), F.col("rev.decision"))
              .otherwise("pending"))
    return per_action.select(
        "action_id", "payment_id", status.alias("status"), "idempotency_key", "requested_by",
        "created_at", F.col("rev.actor").alias("reviewer"),
        F.col("rev.decision").alias("reviewer_decision"), F.col("rev.reason").alias("review_reason"),
        F.col("rev.ts").alias("reviewed_at"), "executed_at")


def with_outcomes(state: DataFrame, submissions: DataFrame) -> DataFrame:
    """``state`` with the date of every executed action's retry, and the outcome text that names it.

    The retry follows two days after the due date of the payment's latest valid
    submission, never on a Saturday, Sunday or Monday.  Both are null for other
    actions, and for payments without a valid submission.
    """
    due = submissions.where(quarantine_reason().isNull()).groupBy("payment_id").agg(
        F.max(F.struct("submitted_at", "payment_date")).alias("__latest"))
    retry = F.when(F.col("status") == "executed", skip_to_tuesday(F.date_add("__latest.payment_date", 2)))
    return state.join(due, "payment_id", "left").select(
        *state.columns, retry.alias("recommended_retry_date"),
        F.concat(F.lit("retry_scheduled:"), F.date_format(retry, "yyyy-MM-dd")).alias("action_outcome"))


def audit_with_outcomes(audit: DataFrame, state: DataFrame) -> DataFrame:
    """``audit`` with the outcome of each execution, from a ``state`` that has outcomes."""
    outcomes = state.where(F.col("action_outcome").isNotNull()).select(
        "action_id", F.lit("retry.executed").alias("audit_type"), "action_outcome")
    return audit.join(outcomes, ["action_id", "audit_type"], "left").select(*audit.columns, "action_outcome")


AUDIT_COLUMNS = ["event_id", "action_id", "actor", "audit_type", "decision", "created_at"]


def audit_trail(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("audit_type").isNotNull()).select(
        "event_id", "action_id", "actor", "audit_type",
        F.when(F.col("audit_type") == "retry.reviewed", F.col("decision")).alias("decision"),
        F.col("ts").alias("created_at"))


def retry_evidence(classified: DataFrame, spans: DataFrame) -> DataFrame:
    """Who requested, approved and executed every executed retry, and whether its traces exist.

    ``error_spans`` counts each failed span once for an action, even if several
    of its audit entries share the trace.
    """
    entries = classified.where(F.col("audit_type").isNotNull()).select("action_id", "trace_id", "actor", "audit_type")
    traces_ = distinct_spans(spans).groupBy("trace_id").agg(F.count(F.when(F.col("status") == "error", 1)).alias("errors"))
    per_trace = entries.groupBy("action_id", "trace_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("audit_type") == "retry.executed", F.col("actor"))).alias("executed_by"))
    per_action = per_trace.join(traces_, "trace_id", "left").groupBy("action_id").agg(
        F.max("executed_by").alias("executed_by"), F.sum("n").alias("audit_entries"),
        F.coalesce(F.sum(F.when(F.col("errors").isNull(), F.col("n"))), F.lit(0)).alias("untraced_entries"),
        F.coalesce(F.sum("errors"), F.lit(0)).alias("error_spans"))
    own = (F.col("reviewer") == F.col("requested_by")) | (F.col("reviewer") == F.col("executed_by"))
    return action_state(classified).where("status = 'executed'").join(per_action, "action_id").select(
        "action_id", "payment_id", "requested_by", "reviewer", "executed_by", "executed_at",
        own.alias("self_approved"), "audit_entries", "untraced_entries", "error_spans")


def rejected_transitions(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("refusal").isNotNull()).select(
        "event_id", "action_id", "event_type", "ts", F.col("refusal").alias("reason"))


def rbac_violations(events: DataFrame, grants: DataFrame) -> DataFrame:
    checked = with_checks(distinct_events(events), grants)
    return checked.where(~F.col("allowed")).select(
        "event_id", "action_id", "actor", "role", F.col("event_type").alias("operation"), "ts")


def decision_problems(events: DataFrame) -> DataFrame:
    """Field-rule failures of ledger events, one row per failed check."""
    e = distinct_events(events)
    t = F.col("event_type")
    checks = F.array(
        F.when((t == DECIDE) & ~F.coalesce(F.col("decision").isin("approved", "rejected"), F.lit(False)),
               "bad_decision"),
        F.when((t == DECIDE) & ~F.coalesce(F.length("reason").between(3, 500), F.lit(False)),
               "bad_reason"),
        F.when(t.isin(REQUEST, EXECUTE)
               & ~F.coalesce(F.length("idempotency_key").between(8, 160), F.lit(False)), "bad_key"))
    return (e.select("event_id", "action_id", "event_type",
                     F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("problem")))


def idempotent_requests(events: DataFrame, grants: DataFrame) -> DataFrame:
    """Per idempotency key: the owning action, first request time, requests and competitors."""
    checked = with_checks(distinct_events(events), grants)
    req = checked.where((F.col("event_type") == REQUEST) & F.col("allowed") & F.col("valid"))
    return (req.groupBy("idempotency_key").agg(
        F.min_by("action_id", _pos()).alias("owner_action_id"),
        F.min("ts").alias("first_requested_at"),
        F.count(F.lit(1)).alias("request_count"),
        F.count_distinct("action_id").alias("__actions"))
        .select("idempotency_key", "owner_action_id", "first_requested_at", "request_count",
                (F.col("__actions") - 1).alias("competing_actions")))


def governance_kpis(state: DataFrame) -> DataFrame:
    st = F.col("status")
    hours = (F.unix_micros("reviewed_at") - F.unix_micros("created_at")) / F.lit(3.6e9)
    g = state.agg(
        F.count(F.lit(1)).alias("actions"),
        F.count(F.when(st == "pending", 1)).alias("pending"),
        F.count(F.when(st == "approved", 1)).alias("approved"),
        F.count(F.when(st == "rejected", 1)).alias("rejected"),
        F.count(F.when(st == "executed", 1)).alias("executed"),
        F.count(F.col("reviewer_decision")).alias("__decided"),
        F.avg(F.when(F.col("reviewed_at").isNotNull(), hours)).alias("avg_decision_hours"))
    ae = F.col("approved") + F.col("executed")
    return g.select("actions", "pending", "approved", "rejected", "executed",
                    (ae / F.nullif(F.col("__decided"), F.lit(0))).alias("approval_rate"),
                    (F.col("executed") / F.nullif(ae, F.lit(0))).alias("execution_rate"),
                    "avg_decision_hours")


def recent(df: DataFrame, order: list, top: int, columns: list[str]) -> DataFrame:
    head = df.orderBy(*order).limit(top)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def recent_actions(state: DataFrame, top: int = 100) -> DataFrame:
    return recent(state, [F.col("created_at").desc(), F.col("action_id").desc()], top,
                  ["action_id", "payment_id", "status", "created_at"])


def recent_audit(audit: DataFrame, top: int = 200) -> DataFrame:
    return recent(audit, [F.col("created_at").desc(), F.col("event_id").desc()], top,
                  ["event_id", "action_id", "actor", "audit_type", "created_at"])


# ---------------------------------------------------------------- traces

def distinct_spans(spans: DataFrame) -> DataFrame:
    return spans.dropDuplicates(["span_id"])


def traces(spans: DataFrame) -> DataFrame:
    """Per trace: span names in (created_at, span_id) order, errors and latency statistics."""
    s = distinct_spans(spans)
    g = s.groupBy("trace_id").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "span_id", "span_name"))).alias("__s"),
        F.count(F.lit(1)).alias("span_count"),
        F.count(F.when(F.col("status") == "error", 1)).alias("error_count"),
        F.sum("latency_ms").alias("total_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"))
    return g.select("trace_id", F.transform("__s", lambda x: x["span_name"]).alias("span_names"),
                    "span_count", "error_count",
                    F.when(F.col("error_count") > 0, "error").otherwise("success").alias("status"),
                    "total_latency_ms", "max_latency_ms", "started_at", "ended_at")


def span_metadata(spans: DataFrame) -> DataFrame:
    """Typed fields of each span's JSON metadata; ``parse_ok`` only for complete objects."""
    s = distinct_spans(spans)
    # Parsers stop after the first complete value.  Only a single value stands both as the one
    # element of an array and as the one member of an object; key extraction wants an object.
    whole = [F.try_parse_json(F.concat(F.lit(start), F.col("metadata_json"), F.lit(end))).isNotNull()
             for start, end in (("[", "]"), ('{"x":', "}"))]
    ok = F.json_object_keys("metadata_json").isNotNull() & whole[0] & whole[1]

    def field(name):
        return F.when(ok, F.get_json_object("metadata_json", f"$.{name}"))
    return s.select("span_id", "trace_id", F.coalesce(ok, F.lit(False)).alias("parse_ok"),
                    field("action_id").alias("action_id"), field("payment_id").alias("payment_id"),
                    field("path").alias("path"))


def late_events(events: DataFrame, allowance_seconds: int = 3600) -> DataFrame:
    """Events arriving behind the stream's watermark (greatest earlier ts minus the allowance).

    Arrival order is (received_at, event_id); the running maximum of ts over
    earlier arrivals uses the bucketed prefix maximum, so no task holds the
    whole event log.
    """
    from debitflow.operators.ordering import prefix_max
    e = distinct_events(events).select("event_id", "action_id", "ts", "received_at")
    run = prefix_max(e, "received_at", "event_id", "ts", "__prev_max")
    wm = F.col("__prev_max") - F.expr(f"INTERVAL {int(allowance_seconds)} SECONDS")
    out = run.withColumn("watermark_at_arrival", wm)
    return out.where(F.col("ts") < F.col("watermark_at_arrival")).select(
        "event_id", "action_id", "ts", "received_at", "watermark_at_arrival",
        (F.unix_seconds("watermark_at_arrival") - F.unix_seconds("ts")).cast("long").alias("lateness_seconds"))
