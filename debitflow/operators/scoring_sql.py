"""Reference SQL (DuckDB) for upcoming-payment completion, scoring and retries."""

from debitflow.operators.analytics_sql import CLEANED_PAYMENTS

SUBMISSIONS = "s AS (SELECT DISTINCT * FROM scheduled_payments)"

FILLED_CTE = SUBMISSIONS + """,
num AS (
  SELECT *, row_number() OVER (ORDER BY submitted_at, merchant_id NULLS LAST, customer_id NULLS LAST,
      payment_amount NULLS LAST, currency NULLS LAST, payment_date NULLS LAST, mandate_age_days NULLS LAST,
      previous_failure_count NULLS LAST, bank_country NULLS LAST, bank_type NULLS LAST,
      estimated_balance_band NULLS LAST, days_since_last_success NULLS LAST, payment_type NULLS LAST,
      source NULLS LAST) AS n
  FROM s WHERE payment_id IS NULL
), ids AS (
  SELECT * EXCLUDE (n) REPLACE (printf('UPCOMING-%05d', n) AS payment_id) FROM num
  UNION ALL SELECT * FROM s WHERE payment_id IS NOT NULL
), filled AS (
  SELECT payment_id, submitted_at, merchant_id, customer_id,
         coalesce(payment_amount, 100.0) AS payment_amount, coalesce(currency, 'GBP') AS currency,
         coalesce(payment_date, DATE '2026-01-01') AS payment_date,
         CAST(least(day(coalesce(payment_date, DATE '2026-01-01')), 28) AS INTEGER) AS payment_day_of_month,
         dayname(coalesce(payment_date, DATE '2026-01-01')) AS day_of_week,
         CAST(greatest(coalesce(mandate_age_days, 90), 0) AS INTEGER) AS mandate_age_days,
         CAST(greatest(coalesce(previous_failure_count, 0), 0) AS INTEGER) AS previous_failure_count,
         coalesce(bank_country, 'GB') AS bank_country, coalesce(bank_type, 'high_street') AS bank_type,
         coalesce(estimated_balance_band, 'medium') AS estimated_balance_band,
         CAST(greatest(coalesce(days_since_last_success, 30), 0) AS INTEGER) AS days_since_last_success,
         coalesce(payment_type, 'recurring') AS payment_type
  FROM ids
)"""

FILL_DEFAULTS = "WITH " + FILLED_CTE + "\nSELECT * FROM filled"

REASON = """CASE WHEN payment_id IS NULL THEN 'missing_payment_id'
  WHEN payment_date IS NULL THEN 'missing_payment_date'
  WHEN payment_amount IS NULL THEN 'missing_amount'
  WHEN payment_amount <= 0 THEN 'non_positive_amount'
  WHEN mandate_age_days < 0 THEN 'negative_mandate_age'
  WHEN previous_failure_count < 0 THEN 'negative_failure_count'
  WHEN days_since_last_success < 0 THEN 'negative_days_since_success' END"""

QUARANTINE = "WITH " + SUBMISSIONS + """
SELECT payment_id, submitted_at, payment_amount, """ + REASON + """ AS reason FROM s"""

PREDICTIONS_CTE = SUBMISSIONS + """,
v AS (
  SELECT payment_id, submitted_at, payment_amount, payment_date,
         coalesce(mandate_age_days, 90) AS mandate_age_days,
         coalesce(previous_failure_count, 0) AS previous_failure_count,
         coalesce(estimated_balance_band, 'medium') AS estimated_balance_band,
         coalesce(days_since_last_success, 30) AS days_since_last_success
  FROM s WHERE (""" + REASON + """) IS NULL
), pr AS (
  SELECT *, round(least(greatest(0.08 + 0.06 * least(previous_failure_count, 5)
        + CASE WHEN estimated_balance_band = 'low' THEN 0.10 ELSE 0 END
        + CASE WHEN mandate_age_days < 30 THEN 0.07 ELSE 0 END
        + CASE WHEN isodow(payment_date) = 1 THEN 0.04 ELSE 0 END
        + CASE WHEN payment_amount > 500 THEN 0.02 ELSE 0 END
        + CASE WHEN days_since_last_success > 60 THEN 0.03 ELSE 0 END, 0.02), 0.92)::DOUBLE, 4) AS risk_probability
  FROM v
), pl AS (
  SELECT *, CASE WHEN risk_probability >= 0.70 THEN 'critical' WHEN risk_probability >= 0.50 THEN 'high'
                 WHEN risk_probability >= 0.30 THEN 'medium' ELSE 'low' END AS risk_level
  FROM pr
)"""

RULE_SCORES = "WITH " + PREDICTIONS_CTE + """
SELECT payment_id, submitted_at, risk_probability, risk_level FROM pl"""

PREDICTION_RECORDS = "WITH " + PREDICTIONS_CTE + """
SELECT payment_id, submitted_at, risk_probability, risk_level, 0.3 AS threshold,
       risk_probability >= 0.3 AS needs_approval, 'rule-baseline-v1' AS prediction_version FROM pl"""

WORKFLOW_RETRIES = "WITH " + PREDICTIONS_CTE + """, r AS (
  SELECT payment_id, submitted_at, payment_amount, CAST(payment_date + INTERVAL 2 DAY AS DATE) AS d2,
         round(least(greatest(0.96 - 0.55 * risk_probability, 0.35), 0.92), 4) AS sp
  FROM pl WHERE risk_probability >= 0.30
)
SELECT payment_id, submitted_at,
       CAST(CASE isodow(d2) WHEN 6 THEN d2 + INTERVAL 3 DAY WHEN 7 THEN d2 + INTERVAL 2 DAY
            WHEN 1 THEN d2 + INTERVAL 1 DAY ELSE d2 END AS DATE) AS recommended_retry_date,
       sp AS expected_success_probability, round(payment_amount * sp, 2) AS expected_recovery_amount
FROM r"""

HEURISTIC_CTE = CLEANED_PAYMENTS + ", " + FILLED_CTE + """,
mr AS (SELECT merchant_id, avg(CASE WHEN payment_status = 'failed' THEN 1.0 ELSE 0.0 END) AS rate
       FROM p WHERE merchant_id IS NOT NULL GROUP BY 1),
ov AS (SELECT avg(CASE WHEN payment_status = 'failed' THEN 1.0 ELSE 0.0 END) AS rate FROM p),
h AS (
  SELECT f.*, coalesce(mr.rate, ov.rate) AS merchant_rate,
         least(greatest(0.08 + 0.06 * least(greatest(f.previous_failure_count, 0), 5)
           + CASE WHEN f.estimated_balance_band = 'low' THEN 0.10 ELSE 0 END
           + CASE WHEN f.mandate_age_days < 30 THEN 0.07 ELSE 0 END
           + CASE WHEN f.day_of_week = 'Monday' THEN 0.04 ELSE 0 END
           + 0.45 * coalesce(mr.rate, ov.rate)
           + CASE WHEN f.payment_amount > 500 THEN 0.02 ELSE 0 END, 0.02), 0.92) AS risk_probability
  FROM filled f LEFT JOIN mr ON f.merchant_id = mr.merchant_id CROSS JOIN ov
), ds AS (
  SELECT *, CAST(round(CAST(risk_probability * 100 AS DECIMAL(38,9)), 1) AS DOUBLE) AS risk_score,
         CASE WHEN round(CAST(risk_probability * 100 AS DECIMAL(38,9)), 1) >= 70 THEN 'CRITICAL'
              WHEN round(CAST(risk_probability * 100 AS DECIMAL(38,9)), 1) >= 50 THEN 'HIGH'
              WHEN round(CAST(risk_probability * 100 AS DECIMAL(38,9)), 1) >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
         CASE WHEN risk_probability >= 0.30 THEN 'Yes' ELSE 'No' END AS expected_to_fail
  FROM h
)"""

HEURISTIC_SCORES = "WITH " + HEURISTIC_CTE + """
SELECT payment_id, submitted_at, merchant_rate, risk_probability FROM h"""

DASHBOARD_SCORING = "WITH " + HEURISTIC_CTE + """
SELECT payment_id, submitted_at, payment_amount, payment_date, risk_probability, risk_score, risk_level,
       expected_to_fail, CASE WHEN expected_to_fail = 'Yes' THEN round(payment_amount, 2) ELSE 0.0 END
         AS potential_revenue_at_risk,
       merchant_rate AS merchant_failure_rate, 'baseline risk scorer' AS model_source
FROM ds"""

DASHBOARD_ACTIONS = "WITH " + HEURISTIC_CTE + """
SELECT payment_id, submitted_at, risk_score,
       CASE WHEN risk_score >= 70 THEN 'prioritise_outreach' WHEN risk_score >= 50 THEN 'proactive_reminder'
            WHEN risk_score >= 30 THEN 'watchlist' ELSE 'proceed_normally' END AS action_tier
FROM ds"""

PREDICTION_SUMMARY = "WITH " + HEURISTIC_CTE + """
SELECT count(*) AS scored_count, count(*) FILTER (WHERE risk_level IN ('HIGH', 'CRITICAL')) AS high_critical_count,
       coalesce(sum(payment_amount) FILTER (WHERE risk_level IN ('HIGH', 'CRITICAL')), 0.0) AS high_critical_value,
       count(*) FILTER (WHERE risk_probability >= 0.30) AS expected_to_fail_count
FROM ds"""

REVIEW_QUEUE = "WITH " + HEURISTIC_CTE + """, q AS (
  SELECT payment_id, submitted_at, payment_amount, risk_probability,
         risk_probability * payment_amount AS priority_value
  FROM ds ORDER BY priority_value DESC, payment_id, submitted_at LIMIT 50
)
SELECT CAST(row_number() OVER (ORDER BY priority_value DESC, payment_id, submitted_at) AS INTEGER) AS rank,
       payment_id, submitted_at, priority_value, sum(payment_amount) OVER () AS value_reviewed,
       sum(risk_probability) OVER () AS expected_failures_covered
FROM q"""

SCHEDULE_CTE = HEURISTIC_CTE + """, sc AS (
  SELECT payment_id, submitted_at, payment_amount, CAST(payment_date + INTERVAL 2 DAY AS DATE) AS d2,
         least(greatest(0.96 - 0.55 * risk_probability, 0.35), 0.92) AS expected_success_probability,
         payment_amount * risk_probability AS priority_score
  FROM ds WHERE risk_score >= 30
), sched AS (
  SELECT payment_id, submitted_at, payment_amount,
         CAST(CASE isodow(d2) WHEN 5 THEN d2 + INTERVAL 4 DAY WHEN 6 THEN d2 + INTERVAL 3 DAY
              WHEN 7 THEN d2 + INTERVAL 2 DAY WHEN 1 THEN d2 + INTERVAL 1 DAY ELSE d2 END AS DATE)
           AS recommended_retry_date,
         expected_success_probability, priority_score,
         CAST(row_number() OVER (ORDER BY priority_score DESC, payment_id, submitted_at) AS INTEGER) AS priority_rank,
         round(payment_amount * expected_success_probability, 2) AS expected_recovery_amount
  FROM sc
)"""

RETRY_SCHEDULE = "WITH " + SCHEDULE_CTE + """
SELECT payment_id, submitted_at, payment_amount, recommended_retry_date,
       dayname(recommended_retry_date) AS retry_day_of_week, expected_success_probability, priority_score,
       priority_rank, expected_recovery_amount
FROM sched"""

RETRY_SUMMARY = "WITH " + SCHEDULE_CTE + """
SELECT coalesce(sum(expected_recovery_amount), 0.0) AS total_expected_recovery,
       coalesce(sum(payment_amount), 0.0) AS at_risk_value, count(*) AS retry_items
FROM sched"""

RETRY_CALENDAR = "WITH " + SCHEDULE_CTE + """, f AS (
  SELECT min(recommended_retry_date) AS first FROM sched HAVING min(recommended_retry_date) IS NOT NULL
), g AS (
  SELECT CAST(unnest(generate_series(
            CAST(date_trunc('month', first) AS DATE) - CAST(isodow(date_trunc('month', first)) - 1 AS INTEGER),
            CAST(last_day(first) + CAST((7 - isodow(last_day(first))) AS INTEGER) AS DATE),
            INTERVAL 1 DAY)) AS DATE) AS day,
         CAST(date_trunc('month', first) AS DATE) AS ms
  FROM f
), dly AS (SELECT recommended_retry_date AS day, count(*) AS n, sum(payment_amount) AS amt FROM sched GROUP BY 1)
SELECT g.day, CAST(date_trunc('month', g.day) AS DATE) = g.ms AS in_month,
       coalesce(dly.n, 0) AS payments, coalesce(dly.amt, 0.0) AS amount
FROM g LEFT JOIN dly ON g.day = dly.day"""

SCORED_NORMALISED_CTE = """su AS (
  SELECT DISTINCT payment_id, model_version, payment_amount,
         coalesce(risk_probability, risk_score / 100) AS risk_probability,
         coalesce(risk_score, risk_probability * 100) AS risk_score,
         coalesce(payment_date, DATE '2026-01-05') AS payment_date, previous_failure_count
  FROM scored_uploads
)"""

SCORED_NORMALISED = "WITH " + SCORED_NORMALISED_CTE + """
SELECT payment_id, model_version, payment_amount, risk_probability, risk_score, payment_date FROM su"""

RISK_LABELS = "WITH " + SCORED_NORMALISED_CTE + """
SELECT payment_id, model_version, risk_probability,
       CASE WHEN risk_probability >= 0.65 THEN 'Critical risk' WHEN risk_probability >= 0.45 THEN 'High risk'
            WHEN risk_probability >= 0.20 THEN 'Medium risk' WHEN risk_probability IS NOT NULL THEN 'Low risk' END
         AS risk_label
FROM su"""

BATCH_RETRY_PLAN = """WITH b AS (
  SELECT DISTINCT payment_id, payment_amount,
         least(greatest(coalesce(risk_probability, risk_score / 100,
              CASE WHEN coalesce(previous_failure_count, 0) / 5.0 >= 0.45 THEN 0.65 ELSE 0.30 END), 0.0), 1.0) AS p
  FROM scored_uploads WHERE model_version = 'gbt-2025.11' AND payment_amount IS NOT NULL
), k AS (
  SELECT *, row_number() OVER (ORDER BY payment_id) - 1 AS i FROM b WHERE p >= 0.30
), d AS (
  SELECT *, CAST(DATE '2026-01-05' + CAST(1 + i % 5 AS INTEGER) AS DATE) AS d1 FROM k
), r AS (
  SELECT *, CAST(CASE isodow(d1) WHEN 6 THEN d1 + 3 WHEN 7 THEN d1 + 2 WHEN 1 THEN d1 + 1 ELSE d1 END AS DATE) AS rd,
         least(greatest(1 - p, 0.05), 0.95) AS sp
  FROM d
)
SELECT payment_id, payment_amount, rd AS recommended_retry_date, dayname(rd) AS recommended_retry_day_of_week,
       sp AS expected_success_probability,
       CAST(row_number() OVER (ORDER BY payment_amount * p DESC, payment_id) AS INTEGER) AS priority_rank,
       payment_amount * sp AS expected_recovery_amount
FROM r"""

RECOMMENDED_ACTIONS_RULES = "WITH " + CLEANED_PAYMENTS + """
SELECT payment_id,
       CASE WHEN previous_failure_count > 2 THEN 'multiple_failures'
            WHEN estimated_balance_band = 'low' THEN 'low_balance'
            WHEN mandate_age_days < 30 THEN 'new_mandate'
            WHEN day_of_week = 'Monday' THEN 'monday'
            WHEN days_since_last_success > 60 THEN 'inactive' ELSE 'normal' END AS action_rule
FROM p"""

UPCOMING_SAMPLE = "WITH " + CLEANED_PAYMENTS + """, h AS (
  SELECT *, row_number() OVER (ORDER BY previous_failure_count DESC NULLS LAST,
            CASE WHEN payment_status = 'failed' THEN payment_amount ELSE 0 END DESC,
            payment_amount DESC, payment_id) - 1 AS i
  FROM p
)
SELECT printf('SAMPLE-UPCOMING-%05d', i + 1) AS payment_id, payment_id AS source_payment_id,
       CAST(DATE '2026-01-01' + CAST(i % 14 + 1 AS INTEGER) AS DATE) AS payment_date,
       previous_failure_count, payment_amount, 'success' AS payment_status
FROM h WHERE i < 250"""

HISTORY_FOR_UPCOMING = "WITH " + CLEANED_PAYMENTS + ", " + FILLED_CTE + """,
fr AS (SELECT *, row_number() OVER () AS rid FROM filled),
hc AS (
  SELECT f.rid, f.payment_id, f.submitted_at, f.payment_amount AS amt, f.payment_date AS pd,
         h.payment_date AS hd, h.payment_id AS hid, h.payment_amount AS ha,
         CASE WHEN h.payment_status = 'failed' THEN 1 ELSE 0 END AS hf,
         row_number() OVER (PARTITION BY f.rid ORDER BY h.payment_date DESC, h.payment_id DESC) AS back
  FROM fr f JOIN p h ON h.customer_id = f.customer_id
   AND (h.payment_date < f.payment_date OR (h.payment_date = f.payment_date AND h.payment_id < f.payment_id))
), cagg AS (
  SELECT rid, any_value(amt) AS amt, any_value(pd) AS pd, count(*) AS n,
         sum(CAST(round(ha * 100) AS HUGEINT)) AS s,
         sum(CAST(round(ha * 100) AS HUGEINT) * CAST(round(ha * 100) AS HUGEINT)) AS q,
         avg(hf) FILTER (WHERE back <= 5) AS roll, max(hd) FILTER (WHERE hf = 1) AS lastfail
  FROM hc GROUP BY 1
), hm AS (
  SELECT f.rid, count(h.payment_id) AS n,
         count(h.payment_id) FILTER (WHERE h.payment_status = 'failed') AS nf
  FROM fr f LEFT JOIN p h ON h.merchant_id = f.merchant_id
   AND (h.payment_date < f.payment_date OR (h.payment_date = f.payment_date AND h.payment_id < f.payment_id))
  GROUP BY 1
)
SELECT f.payment_id, f.submitted_at, coalesce(c.roll, 0.0) AS rolling_failure_rate,
       CASE WHEN hm.n > 0 THEN CAST(hm.nf AS DOUBLE) / hm.n ELSE 0.0 END AS merchant_failure_rate,
       coalesce(c.n, 0) AS customer_lifetime_payments, coalesce(CAST(c.s AS DOUBLE) / 100, 0.0) AS customer_lifetime_value,
       CASE WHEN c.n >= 2 AND c.n * c.q - c.s * c.s > 0
            THEN CAST(c.n * CAST(round(f.payment_amount * 100) AS HUGEINT) - c.s AS DOUBLE)
                 / sqrt(CAST(c.n * c.q - c.s * c.s AS DOUBLE)) ELSE 0.0 END AS amount_zscore,
       CAST(coalesce(date_diff('day', c.lastfail, f.payment_date), 999) AS INTEGER) AS days_since_failure
FROM fr f LEFT JOIN cagg c ON c.rid = f.rid LEFT JOIN hm ON hm.rid = f.rid"""

FAILURE_REASONS = "WITH " + HEURISTIC_CTE + """, c AS (
  SELECT payment_id, submitted_at, list_filter([
      CASE WHEN previous_failure_count >= 3 THEN 'repeated_failures' WHEN previous_failure_count > 0
           THEN 'some_failures' ELSE 'clean_history' END,
      CASE WHEN mandate_age_days < 30 THEN 'new_mandate' WHEN mandate_age_days < 90 THEN 'young_mandate'
           ELSE 'established_mandate' END,
      CASE WHEN estimated_balance_band = 'low' THEN 'low_balance' ELSE 'normal_amount' END,
      CASE WHEN day_of_week = 'Monday' THEN 'monday_collection' END,
      CASE WHEN merchant_rate >= 0.18 THEN 'merchant_risk' END], lambda x: x IS NOT NULL)[1:3] AS reasons
  FROM ds
)
SELECT payment_id, submitted_at, CAST(generate_subscripts(reasons, 1) AS INTEGER) AS position,
       unnest(reasons) AS reason
FROM c"""

CONTRIBUTIONS = "WITH " + HEURISTIC_CTE + """, v AS (
  SELECT payment_id, submitted_at, row_number() OVER () AS rid,
         [{'driver': 'previous failures', 'contribution': CAST(previous_failure_count AS DOUBLE) * 6.0},
          {'driver': 'low balance', 'contribution': CASE WHEN estimated_balance_band = 'low' THEN 10.0 ELSE -2.0 END},
          {'driver': 'new mandate', 'contribution': CASE WHEN mandate_age_days < 30 THEN 7.0 ELSE -3.0 END},
          {'driver': 'Monday', 'contribution': CASE WHEN day_of_week = 'Monday' THEN 4.0 ELSE -1.0 END},
          {'driver': 'merchant risk', 'contribution': merchant_rate * 45.0},
          {'driver': 'amount pattern', 'contribution': 0.0}] AS d
  FROM ds
), u AS (
  SELECT payment_id, submitted_at, rid, unnest(d) AS x, generate_subscripts(d, 1) AS i FROM v
), r AS (
  SELECT payment_id, submitted_at, x.driver AS driver, x.contribution AS contribution,
         row_number() OVER (PARTITION BY rid ORDER BY abs(x.contribution) DESC, i) AS rk
  FROM u
)
SELECT payment_id, submitted_at, driver, contribution, rk = 1 AS is_top FROM r"""

REVIEW_CAPACITY = "WITH " + HEURISTIC_CTE + """, q AS (
  SELECT payment_amount, risk_probability FROM ds
  ORDER BY risk_probability * payment_amount DESC, payment_id, submitted_at LIMIT 50
)
SELECT count(*) AS reviewed, coalesce(sum(payment_amount), 0.0) AS value_reviewed,
       coalesce(sum(risk_probability), 0.0) AS expected_failures_covered FROM q"""
