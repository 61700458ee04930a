"""Reference SQL (DuckDB) for the ledger checks that are plain relational queries."""

EVENTS = "ev AS (SELECT DISTINCT * FROM action_events)"
GRANTS = "gr AS (SELECT DISTINCT role, operation FROM role_grants)"

RBAC_VIOLATIONS = "WITH " + EVENTS + ", " + GRANTS + """
SELECT e.event_id, e.action_id, e.actor, e.role, e.event_type AS operation, e.ts
FROM ev e LEFT JOIN gr g ON g.role = e.role AND g.operation = e.event_type
WHERE g.role IS NULL"""

DECISION_PROBLEMS = "WITH " + EVENTS + """
SELECT event_id, action_id, event_type, 'bad_decision' AS problem FROM ev
WHERE event_type = 'decide' AND coalesce(decision IN ('approved', 'rejected'), false) = false
UNION ALL
SELECT event_id, action_id, event_type, 'bad_reason' FROM ev
WHERE event_type = 'decide' AND coalesce(length(reason) BETWEEN 3 AND 500, false) = false
UNION ALL
SELECT event_id, action_id, event_type, 'bad_key' FROM ev
WHERE event_type IN ('request', 'execute') AND coalesce(length(idempotency_key) BETWEEN 8 AND 160, false) = false"""

IDEMPOTENT_REQUESTS = "WITH " + EVENTS + ", " + GRANTS + """, r AS (
  SELECT e.* FROM ev e JOIN gr g ON g.role = e.role AND g.operation = 'request'
  WHERE e.event_type = 'request' AND length(e.idempotency_key) BETWEEN 8 AND 160
)
SELECT idempotency_key, arg_min(action_id, (ts, event_id)) AS owner_action_id, min(ts) AS first_requested_at,
       count(*) AS request_count, count(DISTINCT action_id) - 1 AS competing_actions
FROM r GROUP BY 1"""

TRACES = """WITH s AS (SELECT DISTINCT * FROM trace_spans)
SELECT trace_id, list(span_name ORDER BY created_at, span_id) AS span_names, count(*) AS span_count,
       count(*) FILTER (WHERE status = 'error') AS error_count,
       CASE WHEN count(*) FILTER (WHERE status = 'error') > 0 THEN 'error' ELSE 'success' END AS status,
       sum(latency_ms) AS total_latency_ms, max(latency_ms) AS max_latency_ms,
       min(created_at) AS started_at, max(created_at) AS ended_at
FROM s GROUP BY 1"""

SPAN_METADATA = """WITH s AS (SELECT DISTINCT * FROM trace_spans),
j AS (
  SELECT span_id, trace_id,
         CASE WHEN coalesce(json_valid(metadata_json), false) THEN json_type(metadata_json) = 'OBJECT'
              ELSE false END AS parse_ok,
         metadata_json
  FROM s
)
SELECT span_id, trace_id, parse_ok,
       CASE WHEN parse_ok THEN json_extract_string(metadata_json, '$.action_id') END AS action_id,
       CASE WHEN parse_ok THEN json_extract_string(metadata_json, '$.payment_id') END AS payment_id,
       CASE WHEN parse_ok THEN json_extract_string(metadata_json, '$.path') END AS path
FROM j"""
