"""Reference SQL (DuckDB) for the final results of the stream jobs."""

from debitflow.operators.analytics_sql import with_cleaned

DAILY_FAILURE_RATE = with_cleaned("""
SELECT CAST(payment_date AS TIMESTAMP) AS window_start, CAST(payment_date AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
       count(*) AS payments, count(*) FILTER (WHERE payment_status = 'failed') AS failed,
       CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*) AS failure_rate
FROM p GROUP BY payment_date""")

SLIDING_FAILURE_RATE = with_cleaned(""", w AS (
  SELECT CAST(payment_date AS TIMESTAMP) - to_days(CAST(k AS INTEGER)) AS window_start, payment_status
  FROM p, range(0, 7) t(k)
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, count(*) AS payments,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed,
       CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*) AS failure_rate
FROM w GROUP BY window_start""")

ACTOR_SESSIONS = """WITH e AS (SELECT DISTINCT * FROM action_events),
g AS (
  SELECT actor, ts, action_id,
         CASE WHEN lag(ts) OVER (PARTITION BY actor ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY actor ORDER BY ts) >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM e
), s AS (SELECT *, sum(brk) OVER (PARTITION BY actor ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT actor, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS events,
       count(DISTINCT action_id) AS actions
FROM s GROUP BY actor, sid"""

EVENT_DEDUPE = """SELECT DISTINCT event_id, action_id, event_type, ts, received_at FROM action_events"""

LATE_EVENTS = """WITH e AS (SELECT DISTINCT event_id, action_id, ts, received_at FROM action_events),
w AS (
  SELECT *, max(ts) OVER (ORDER BY received_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 HOUR AS watermark_at_arrival
  FROM e
)
SELECT event_id, action_id, ts, received_at, watermark_at_arrival,
       CAST(epoch(watermark_at_arrival) - epoch(ts) AS BIGINT) AS lateness_seconds
FROM w WHERE ts < watermark_at_arrival"""
