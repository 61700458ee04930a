"""Reference SQL (DuckDB) for the history features: plain per-key windows.

These state the features as ordinary window functions over the whole
history of a key; the Spark operators compute the same values with a
day-decomposed plan that tolerates very frequent keys.
"""

from debitflow.operators.analytics_sql import with_cleaned

_ORDER = "ORDER BY payment_date, payment_id ROWS BETWEEN {lo} PRECEDING AND 1 PRECEDING"
_CUST = "OVER (PARTITION BY customer_id " + _ORDER + ")"
_MERCH = "OVER (PARTITION BY merchant_id " + _ORDER + ")"

ROLLING_FAILURE_RATE = with_cleaned("""
SELECT payment_id, customer_id,
       coalesce(avg(CASE WHEN payment_status = 'failed' THEN 1.0 ELSE 0.0 END) """
                                    + _CUST.format(lo=5) + """, 0.0) AS rolling_failure_rate
FROM p""")

CUSTOMER_LTV = with_cleaned("""
SELECT payment_id, customer_id,
       count(*) """ + _CUST.format(lo="UNBOUNDED") + """ AS customer_lifetime_payments,
       CAST(coalesce(sum(CAST(payment_amount AS DECIMAL(18,2))) """ + _CUST.format(lo="UNBOUNDED")
                                    + """, 0) AS DOUBLE) AS customer_lifetime_value
FROM p""")

AMOUNT_ZSCORE = with_cleaned(""", c AS (
  SELECT payment_id, customer_id, CAST(round(payment_amount * 100) AS HUGEINT) AS cents,
         count(*) """ + _CUST.format(lo="UNBOUNDED") + """ AS n,
         sum(CAST(round(payment_amount * 100) AS HUGEINT)) """ + _CUST.format(lo="UNBOUNDED") + """ AS s,
         sum(CAST(round(payment_amount * 100) AS HUGEINT) * CAST(round(payment_amount * 100) AS HUGEINT)) """
                                    + _CUST.format(lo="UNBOUNDED") + """ AS q
  FROM p
)
SELECT payment_id, customer_id,
       CASE WHEN n >= 2 AND n * q - s * s > 0
            THEN CAST(n * cents - s AS DOUBLE) / sqrt(CAST(n * q - s * s AS DOUBLE)) ELSE 0.0 END AS amount_zscore
FROM c""")

DAYS_SINCE_FAILURE = with_cleaned("""
SELECT payment_id, customer_id,
       CAST(coalesce(date_diff('day', max(CASE WHEN payment_status = 'failed' THEN payment_date END) """
                                    + _CUST.format(lo="UNBOUNDED") + """, payment_date), 999) AS INTEGER)
         AS days_since_failure
FROM p""")

MERCHANT_FAILURE_RATE = with_cleaned(""", m AS (
  SELECT payment_id, merchant_id, count(*) """ + _MERCH.format(lo="UNBOUNDED") + """ AS n,
         count(*) FILTER (WHERE payment_status = 'failed') """ + _MERCH.format(lo="UNBOUNDED") + """ AS nf
  FROM p
)
SELECT payment_id, merchant_id,
       CASE WHEN n > 0 THEN CAST(nf AS DOUBLE) / n ELSE 0.0 END AS merchant_failure_rate,
       CASE WHEN n > 0 THEN CAST(nf AS DOUBLE) / n ELSE 0.0 END * ln(n + 2) AS merchant_risk_score
FROM m""")

BUSINESS_FEATURES = with_cleaned("""
SELECT payment_id, CASE WHEN payment_status = 'failed' THEN 1 ELSE 0 END AS is_failed,
       ln(1 + greatest(payment_amount, 0)) AS log_payment_amount,
       CASE WHEN day_of_week = 'Monday' THEN 1 ELSE 0 END AS is_monday,
       CASE WHEN mandate_age_days < 30 THEN 1 ELSE 0 END AS is_new_mandate,
       CASE WHEN previous_failure_count > 2 THEN 1 ELSE 0 END AS has_multiple_previous_failures,
       CASE WHEN estimated_balance_band = 'low' THEN 1 ELSE 0 END AS is_low_balance,
       CASE WHEN payment_amount > 500 THEN 1 ELSE 0 END AS is_high_amount,
       CASE WHEN days_since_last_success > 60 THEN 1 ELSE 0 END AS is_inactive_customer,
       CASE WHEN mandate_age_days BETWEEN 0 AND 30 THEN 'new' WHEN mandate_age_days BETWEEN 31 AND 90 THEN 'young'
            WHEN mandate_age_days BETWEEN 91 AND 365 THEN 'mature' WHEN mandate_age_days > 365 THEN 'established'
       END AS mandate_age_band,
       CAST(month(payment_date) AS INTEGER) AS payment_month, CAST(quarter(payment_date) AS INTEGER) AS payment_quarter
FROM p""")
