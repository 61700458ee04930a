"""Reference SQL (DuckDB) for drift, monitoring and review-budget reports."""

from debitflow.operators.analytics_sql import with_cleaned
from debitflow.operators.metrics_sql import EVAL_ALL
from debitflow.operators.quality_sql import SPLIT

NUMBERS = ("payment_amount", "payment_day_of_month", "mandate_age_days", "previous_failure_count",
           "days_since_last_success")
WORDS = ("currency", "day_of_week", "bank_country", "bank_type", "estimated_balance_band", "payment_type",
         "payment_status")


def _drift(column: str) -> str:
    if column in NUMBERS:
        drift = f"""(SELECT max(abs(a - b)) FROM (
    SELECT (SELECT avg(CASE WHEN {column} <= x THEN 1.0 ELSE 0 END) FROM sp WHERE split = 'train' AND {column} IS NOT NULL) AS a,
           (SELECT avg(CASE WHEN {column} <= x THEN 1.0 ELSE 0 END) FROM sp WHERE split = 'test' AND {column} IS NOT NULL) AS b
    FROM (SELECT DISTINCT {column} AS x FROM sp WHERE {column} IS NOT NULL)))"""
    else:
        drift = f"""(SELECT sum(abs(a - b)) / 2 FROM (
    SELECT count(*) FILTER (WHERE split = 'train') / (SELECT count({column}) FROM sp WHERE split = 'train') AS a,
           count(*) FILTER (WHERE split = 'test') / (SELECT count({column}) FROM sp WHERE split = 'test') AS b
    FROM sp WHERE {column} IS NOT NULL GROUP BY {column}))"""
    return f"""SELECT '{column}' AS attribute,
  avg(CASE WHEN {column} IS NULL THEN 1.0 ELSE 0 END) FILTER (WHERE split = 'train') AS missing_baseline,
  avg(CASE WHEN {column} IS NULL THEN 1.0 ELSE 0 END) FILTER (WHERE split = 'test') AS missing_recent,
  {drift} AS drift
FROM sp"""


FEATURE_DRIFT = with_cleaned(SPLIT + ", sp AS (SELECT p.*, s.split FROM p JOIN s USING (payment_id))\n"
                             + "\nUNION ALL ".join(_drift(c) for c in (*NUMBERS, *WORDS)))

_MONTHLY = EVAL_ALL + """, e AS (
  SELECT ev.*, strftime(p.payment_date, '%Y-%m') AS month,
         round(least(greatest(0.08 + 0.06 * least(coalesce(p.previous_failure_count, 0), 5)
           + CASE WHEN p.estimated_balance_band = 'low' THEN 0.10 ELSE 0 END
           + CASE WHEN p.mandate_age_days < 30 THEN 0.07 ELSE 0 END
           + CASE WHEN isodow(p.payment_date) = 1 THEN 0.04 ELSE 0 END
           + CASE WHEN p.payment_amount > 500 THEN 0.02 ELSE 0 END
           + CASE WHEN p.days_since_last_success > 60 THEN 0.03 ELSE 0 END, 0.02), 0.92)::DOUBLE, 4) AS rule_p
  FROM ev JOIN p USING (payment_id)
)"""

CHAMPION_CHALLENGER = _MONTHLY + """, b AS (
  SELECT *, 'model' AS scorer, p AS sp FROM e UNION ALL SELECT *, 'rule', rule_p FROM e
), r AS (
  SELECT *, row_number() OVER (PARTITION BY model_version, scorer, month ORDER BY sp * amount DESC, payment_id) AS place FROM b
)
SELECT model_version, scorer, count(*) FILTER (WHERE place <= 50) AS reviewed,
       count(*) FILTER (WHERE place <= 50 AND y = 1) AS failures_caught,
       coalesce(sum(amount) FILTER (WHERE place <= 50 AND y = 1), 0.0) AS value_caught,
       count(*) FILTER (WHERE place <= 50 AND y = 1) / nullif(sum(y), 0) AS failure_share_caught
FROM r GROUP BY 1, 2"""

MODEL_MONITORING = _MONTHLY + """, st AS (
  SELECT model_version, month, p, sum(y) AS pos, count(*) AS n FROM e GROUP BY 1, 2, 3
), sc AS (
  SELECT *, sum(pos) OVER w AS tp, sum(n) OVER w AS above, sum(pos) OVER (PARTITION BY model_version, month) AS all_pos
  FROM st WINDOW w AS (PARTITION BY model_version, month ORDER BY p DESC)
), ap AS (
  SELECT model_version, month, sum(pos / nullif(all_pos, 0) * tp / above) AS average_precision FROM sc GROUP BY 1, 2
), top AS (
  SELECT *, row_number() OVER (PARTITION BY model_version, month ORDER BY p DESC, payment_id) AS place FROM e
), f AS (SELECT model_version, min(month) AS first FROM e GROUP BY 1
), shift AS (
  SELECT model_version, month, max(abs(own - base)) AS score_shift FROM (
    SELECT m.model_version, m.month, x.p,
           (SELECT avg(CASE WHEN e.p <= x.p THEN 1.0 ELSE 0 END) FROM e WHERE e.model_version = m.model_version AND e.month = m.month) AS own,
           (SELECT avg(CASE WHEN e.p <= x.p THEN 1.0 ELSE 0 END) FROM e WHERE e.model_version = m.model_version AND e.month = f.first) AS base
    FROM (SELECT DISTINCT model_version, month FROM e) m JOIN f USING (model_version)
    JOIN (SELECT DISTINCT model_version, p FROM e) x USING (model_version)) GROUP BY 1, 2
)
SELECT model_version, month, count(*) AS n, avg(y) AS failure_rate, avg(p) AS mean_probability,
       avg(p) - avg(y) AS calibration_gap, any_value(average_precision) AS average_precision,
       sum(y) FILTER (WHERE place <= 50) / nullif(sum(y), 0) AS recall_at_capacity, any_value(score_shift) AS score_shift
FROM top JOIN ap USING (model_version, month) JOIN shift USING (model_version, month) GROUP BY 1, 2"""

FAILURE_ALERTS = with_cleaned(""", m AS (
  SELECT merchant_id, strftime(payment_date, '%Y-%m') AS month, count(*) AS payments,
         count(*) FILTER (WHERE payment_status = 'failed') AS failed
  FROM p WHERE merchant_id IS NOT NULL GROUP BY 1, 2
), e AS (
  SELECT a.merchant_id, a.month, any_value(a.payments) AS payments, any_value(a.failed) AS failed,
         sum(b.failed) / sum(b.payments) AS expected_rate
  FROM m a LEFT JOIN m b ON a.merchant_id = b.merchant_id AND b.month < a.month GROUP BY 1, 2
), z AS (
  SELECT *, CASE WHEN expected_rate > 0 AND expected_rate < 1 THEN round((failed - payments * expected_rate)
              / sqrt(payments * expected_rate * (1 - expected_rate)), 6) END AS z_score FROM e
)
SELECT *, coalesce(z_score >= 3, false) AS alert FROM z""")

MERCHANT_PERFORMANCE = with_cleaned("""
SELECT merchant_id, count(*) AS total_payments, count(*) FILTER (WHERE payment_status = 'failed') AS failed_payments,
       avg(payment_amount) AS avg_payment_amount, avg(previous_failure_count) AS avg_previous_failures,
       avg(CASE WHEN estimated_balance_band = 'low' THEN 1.0 ELSE 0 END) AS low_balance_share,
       avg(CASE WHEN payment_status = 'failed' THEN 1.0 ELSE 0 END) AS failure_rate
FROM p WHERE merchant_id IS NOT NULL GROUP BY 1""")
