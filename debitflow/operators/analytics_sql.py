"""Reference SQL (DuckDB dialect) stating what the analyses return.

Each constant computes one analysis over the raw tables registered as views
under their own names; tests run it in DuckDB and compare with the Spark
operator.  ``CLEANED_PAYMENTS`` is the shared cleaning step written as a CTE.
"""

CLEANED_PAYMENTS = r"""
cleaned AS (
  SELECT DISTINCT payment_id, trim(merchant_id) AS merchant_id, trim(customer_id) AS customer_id,
         payment_amount, trim(currency) AS currency,
         CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END AS payment_date,
         payment_day_of_month, trim(day_of_week) AS day_of_week, mandate_age_days,
         previous_failure_count, trim(bank_country) AS bank_country, trim(bank_type) AS bank_type,
         trim(estimated_balance_band) AS estimated_balance_band, days_since_last_success,
         trim(payment_type) AS payment_type, trim(lower(payment_status)) AS payment_status
  FROM payments
  WHERE payment_amount > 0 AND payment_status IS NOT NULL
), p AS (
  SELECT * FROM cleaned
  WHERE payment_date IS NOT NULL AND payment_status IN ('success', 'failed')
)"""


def with_cleaned(body: str) -> str:
    return "WITH " + CLEANED_PAYMENTS + "\n" + body


CLEANED_PAYMENTS_TABLE = with_cleaned("SELECT * FROM p")

MONTHLY = """, m AS (
  SELECT strftime(payment_date, '%Y-%m') AS year_month, count(*) AS total_payments,
         count(*) FILTER (WHERE payment_status = 'success') AS successful_payments,
         count(*) FILTER (WHERE payment_status = 'failed') AS failed_payments
  FROM p GROUP BY 1
), r AS (
  SELECT *, round(CAST(successful_payments AS DOUBLE) * 100 / total_payments, 2) AS success_rate_pct FROM m
)
"""

MONTHLY_SUCCESS = with_cleaned(MONTHLY + """
SELECT year_month, total_payments, successful_payments, failed_payments, success_rate_pct,
       round(success_rate_pct - lag(success_rate_pct) OVER (ORDER BY year_month), 2) AS vs_previous_month_change
FROM r""")

MONTHLY_SUCCESS_FILLED = with_cleaned(MONTHLY + """
SELECT year_month, total_payments, successful_payments, failed_payments, success_rate_pct,
       coalesce(round(success_rate_pct - lag(success_rate_pct) OVER (ORDER BY year_month), 2), 0.0)
         AS vs_previous_month_change
FROM r""")

LAST_TWELVE_MONTHS = with_cleaned(MONTHLY + """, f AS (
SELECT year_month, total_payments, successful_payments, failed_payments, success_rate_pct,
       coalesce(round(success_rate_pct - lag(success_rate_pct) OVER (ORDER BY year_month), 2), 0.0)
         AS vs_previous_month_change
FROM r)
SELECT * FROM f ORDER BY year_month DESC LIMIT 12""")

DAILY_SUCCESS = with_cleaned("""
SELECT payment_date, currency, payment_type, count(*) AS total_payments,
       count(*) FILTER (WHERE payment_status = 'success') AS successful_payments,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed_payments,
       round(CAST(count(*) FILTER (WHERE payment_status = 'success') AS DOUBLE) / count(*), 4) AS success_rate,
       round(CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*), 4) AS failure_rate
FROM p GROUP BY 1, 2, 3""")

COHORT = """, c AS (
  SELECT merchant_id,
         CASE WHEN mandate_age_days BETWEEN 0 AND 30 THEN '0-30 days'
              WHEN mandate_age_days BETWEEN 31 AND 90 THEN '31-90 days'
              WHEN mandate_age_days BETWEEN 91 AND 365 THEN '91-365 days'
              ELSE '365+ days' END AS mandate_age_band,
         count(*) AS payment_count,
         round(CAST(count(*) FILTER (WHERE payment_status = 'success') AS DOUBLE) * 100 / count(*), 2) AS success_rate
  FROM p GROUP BY 1, 2
)
"""

MERCHANT_COHORT = with_cleaned(COHORT + "SELECT * FROM c")

COHORT_DASHBOARD = """, cd AS (
  SELECT merchant_id,
         CASE WHEN mandate_age_days BETWEEN 0 AND 30 THEN '0-30 days'
              WHEN mandate_age_days BETWEEN 31 AND 90 THEN '31-90'
              WHEN mandate_age_days BETWEEN 91 AND 365 THEN '91-365'
              WHEN mandate_age_days > 365 THEN '365+' END AS mandate_age_band,
         count(*) AS payment_count,
         round(CAST(count(*) FILTER (WHERE payment_status = 'success') AS DOUBLE) * 100 / count(*), 2) AS success_rate
  FROM p GROUP BY 1, 2
)
"""

MERCHANT_COHORT_DASHBOARD = with_cleaned(COHORT_DASHBOARD + "SELECT * FROM cd")

WORST_COHORTS = with_cleaned(COHORT_DASHBOARD + """
SELECT CAST(row_number() OVER (ORDER BY success_rate, payment_count DESC, merchant_id NULLS LAST,
                                mandate_age_band NULLS LAST) AS INTEGER) AS rank,
       merchant_id, mandate_age_band, payment_count, success_rate
FROM cd ORDER BY rank LIMIT 30""")

MERCHANT_FAILURE_RISK = with_cleaned(""", g AS (
  SELECT merchant_id, count(*) AS total_payments,
         count(*) FILTER (WHERE payment_status = 'failed') AS failed_payments,
         round(CAST(CAST(sum(CAST(payment_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS DECIMAL(38,8)), 2) AS avg_payment_amount,
         round(avg(previous_failure_count), 2) AS avg_previous_failure_count,
         round(CAST(count(*) FILTER (WHERE estimated_balance_band = 'low') AS DOUBLE) / count(*), 4) AS low_balance_share,
         round(CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*), 4) AS failure_rate
  FROM p GROUP BY 1 HAVING count(*) >= 100
)
SELECT CAST(row_number() OVER (ORDER BY failure_rate DESC, total_payments DESC, merchant_id NULLS LAST) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT 25""")

BALANCE_FAILURE = with_cleaned("""
SELECT estimated_balance_band, previous_failure_count,
       CAST(CASE estimated_balance_band WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 ELSE 4 END AS INTEGER) AS band_order,
       count(*) AS total_payments, round(CAST(CAST(sum(CAST(payment_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS DECIMAL(38,8)), 2) AS avg_payment_amount,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed_payments,
       round(CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*), 4) AS failure_rate
FROM p GROUP BY 1, 2""")

CUSTOMERS = """, hc AS (
  SELECT customer_id, count(*) AS total_payments,
         count(*) FILTER (WHERE payment_status = 'failed') AS failure_count,
         round(CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*), 4) AS failure_rate,
         round(coalesce(sum(payment_amount) FILTER (WHERE payment_status = 'failed'), 0), 2) AS total_amount_failed,
         round(CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*)
               * log10(count(*) FILTER (WHERE payment_status = 'failed') + 1), 4) AS risk_score
  FROM p GROUP BY 1 HAVING count(*) >= 3
), hcc AS (
  SELECT *, CASE WHEN risk_score >= 0.35 THEN 'CRITICAL' WHEN risk_score >= 0.20 THEN 'HIGH'
                 WHEN risk_score >= 0.08 THEN 'MEDIUM' ELSE 'LOW' END AS risk_category FROM hc
)
"""

HIGH_RISK_CUSTOMERS = with_cleaned(CUSTOMERS + "SELECT * FROM hcc")

HIGH_RISK_CUSTOMERS_LN = with_cleaned(""", g AS (
  SELECT customer_id, count(*) AS total_payments,
         count(*) FILTER (WHERE payment_status = 'failed') AS failure_count,
         coalesce(sum(payment_amount) FILTER (WHERE payment_status = 'failed'), 0) AS total_amount_failed,
         CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*) AS failure_rate
  FROM p GROUP BY 1 HAVING count(*) >= 3
), s AS (SELECT *, failure_rate * ln(1 + failure_count) AS risk_score FROM g)
SELECT *, CASE WHEN risk_score <= 0.10 THEN 'LOW' WHEN risk_score <= 0.25 THEN 'MEDIUM'
               WHEN risk_score <= 0.50 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_category
FROM s""")

RISK_DISTRIBUTION = with_cleaned(CUSTOMERS + """, spine AS (
  SELECT * FROM (VALUES ('LOW', 1), ('MEDIUM', 2), ('HIGH', 3), ('CRITICAL', 4)) t(risk_category, category_order)
)
SELECT s.risk_category, CAST(s.category_order AS INTEGER) AS category_order,
       CAST(count(h.risk_category) AS BIGINT) AS customer_count
FROM spine s LEFT JOIN hcc h ON h.risk_category = s.risk_category
GROUP BY 1, 2""")

TOP_CUSTOMERS = with_cleaned(CUSTOMERS + """
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, failure_count DESC, total_amount_failed DESC,
                                customer_id NULLS LAST) AS INTEGER) AS rank,
       customer_id, total_payments, failure_count,
       printf('%.2f%%', round(failure_rate * 100, 2)) AS failure_rate_text,
       '£' || format('{:,.2f}', total_amount_failed) AS amount_failed_text,
       risk_score, risk_category
FROM hcc ORDER BY rank LIMIT 20""")

DAY_ORDER = """CASE day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3
  WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 ELSE 8 END"""

BANK_COUNTRY = with_cleaned(""", seg AS (
  SELECT bank_country, bank_type, count(*) AS total_payments,
         round(CAST(count(*) FILTER (WHERE payment_status = 'success') AS DOUBLE) * 100 / count(*), 2) AS success_rate,
         round(CAST(CAST(sum(CAST(payment_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS DECIMAL(38,8)), 2) AS avg_payment_amount
  FROM p GROUP BY 1, 2
), fd AS (
  SELECT bank_country, bank_type, day_of_week, count(*) AS n,
         row_number() OVER (PARTITION BY bank_country, bank_type ORDER BY count(*) DESC, """ + DAY_ORDER + """, day_of_week) AS rk
  FROM p WHERE payment_status = 'failed' AND day_of_week IS NOT NULL GROUP BY 1, 2, 3
)
SELECT s.*, coalesce(f.day_of_week, 'No failures') AS most_common_failure_day
FROM seg s LEFT JOIN fd f ON f.rk = 1 AND s.bank_country IS NOT DISTINCT FROM f.bank_country
  AND s.bank_type IS NOT DISTINCT FROM f.bank_type""")

BANK_COUNTRY_DASHBOARD = with_cleaned(""", q AS (
  SELECT * FROM p WHERE bank_country IS NOT NULL AND bank_type IS NOT NULL
), seg AS (
  SELECT bank_country, bank_type, count(*) AS total_payments,
         round(CAST(count(*) FILTER (WHERE payment_status = 'success') AS DOUBLE) * 100 / count(*), 2) AS success_rate,
         avg(payment_amount) AS avg_payment_amount
  FROM q GROUP BY 1, 2
), fd AS (
  SELECT bank_country, bank_type, day_of_week,
         row_number() OVER (PARTITION BY bank_country, bank_type ORDER BY count(*) DESC, day_of_week) AS rk
  FROM q WHERE payment_status = 'failed' AND day_of_week IS NOT NULL GROUP BY 1, 2, 3
)
SELECT s.*, coalesce(f.day_of_week, 'No failures') AS most_common_failure_day
FROM seg s LEFT JOIN fd f ON f.rk = 1 AND s.bank_country = f.bank_country AND s.bank_type = f.bank_type""")

MERCHANT_SUMMARY_CTE = """, ms AS (
  SELECT merchant_id, count(*) AS payment_count,
         count(*) FILTER (WHERE payment_status = 'failed') AS failed_payments,
         count(*) FILTER (WHERE payment_status = 'success') AS successful_payments,
         avg(payment_amount) AS avg_payment_amount,
         CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*) AS failure_rate,
         CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*) * 100 AS failure_rate_pct,
         100 - CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*) * 100 AS success_rate_pct
  FROM p WHERE merchant_id IS NOT NULL GROUP BY 1
)
"""

MERCHANT_SUMMARY = with_cleaned(MERCHANT_SUMMARY_CTE + "SELECT * FROM ms")

MERCHANT_OUTLIERS = with_cleaned(MERCHANT_SUMMARY_CTE + """, th AS (
  SELECT quantile_cont(failure_rate_pct, 0.85) AS failure_threshold,
         quantile_cont(CAST(payment_count AS DOUBLE), 0.85) AS volume_threshold FROM ms
)
SELECT merchant_id, failure_rate_pct, payment_count, failure_threshold, volume_threshold,
       CASE WHEN failure_rate_pct >= failure_threshold AND payment_count >= volume_threshold
            THEN 'High volume + high failure' ELSE 'Normal range' END AS outlier_flag
FROM ms, th""")

TOP_MERCHANTS_RATE = with_cleaned(MERCHANT_SUMMARY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY failure_rate_pct DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, payment_count, failure_rate_pct FROM ms ORDER BY rank LIMIT 10""")

TOP_MERCHANTS_VOLUME = with_cleaned(MERCHANT_SUMMARY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY payment_count DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, payment_count, failure_rate_pct FROM ms ORDER BY rank LIMIT 10""")

RISKY_MERCHANT_PIVOT = with_cleaned(COHORT + """
SELECT merchant_id, avg(100 - success_rate) AS avg_failure_rate, CAST(sum(payment_count) AS BIGINT) AS total_payments,
       max(success_rate) FILTER (WHERE mandate_age_band = '0-30 days') AS success_0_30,
       max(success_rate) FILTER (WHERE mandate_age_band = '31-90 days') AS success_31_90,
       max(success_rate) FILTER (WHERE mandate_age_band = '91-365 days') AS success_91_365,
       max(success_rate) FILTER (WHERE mandate_age_band = '365+ days') AS success_365_plus
FROM c GROUP BY merchant_id
ORDER BY avg_failure_rate DESC, total_payments DESC, merchant_id NULLS LAST LIMIT 15""")

MANDATE_AGE_IMPACT = with_cleaned(""", b AS (
  SELECT *, CASE WHEN mandate_age_days BETWEEN 0 AND 30 THEN '0-30'
    WHEN mandate_age_days > 30 AND mandate_age_days <= 90 THEN '31-90'
    WHEN mandate_age_days > 90 AND mandate_age_days <= 180 THEN '91-180'
    WHEN mandate_age_days > 180 AND mandate_age_days <= 365 THEN '181-365'
    WHEN mandate_age_days > 365 AND mandate_age_days <= 730 THEN '366-730'
    WHEN mandate_age_days > 730 AND mandate_age_days <= 1095 THEN '731-1095'
    WHEN mandate_age_days > 1095 AND mandate_age_days <= 1460 THEN '1096-1460'
    WHEN mandate_age_days > 1460 AND mandate_age_days <= 1825 THEN '1461-1825' END AS mandate_age_bin
  FROM p
)
SELECT mandate_age_bin, count(*) AS payment_count,
       avg(CASE WHEN payment_status = 'failed' THEN 100.0 ELSE 0.0 END) AS failure_rate_pct,
       avg(CASE WHEN payment_status = 'success' THEN 100.0 ELSE 0.0 END) AS success_rate_pct
FROM b WHERE mandate_age_bin IS NOT NULL GROUP BY 1""")

BAND_FAILURE_RATE = with_cleaned(""", b AS (
  SELECT *, CASE WHEN mandate_age_days BETWEEN 0 AND 30 THEN 'new'
    WHEN mandate_age_days BETWEEN 31 AND 90 THEN 'young'
    WHEN mandate_age_days BETWEEN 91 AND 365 THEN 'mature'
    WHEN mandate_age_days > 365 THEN 'established' END AS mandate_age_band FROM p
)
SELECT mandate_age_band, count(*) AS payment_count,
       avg(CASE WHEN payment_status = 'failed' THEN 100.0 ELSE 0.0 END) AS failure_rate_pct
FROM b WHERE mandate_age_band IS NOT NULL GROUP BY 1""")

DOW_WEEK_HEATMAP = with_cleaned(""", q AS (
  SELECT day_of_week, CAST(floor((payment_day_of_month - 1) / 7) + 1 AS INTEGER) AS wk,
         CASE WHEN payment_status = 'success' THEN 100.0 ELSE 0.0 END AS ok
  FROM p WHERE payment_day_of_month IS NOT NULL
    AND day_of_week IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
), spine AS (
  SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4),
                        ('Friday', 5), ('Saturday', 6), ('Sunday', 7)) t(day_of_week, day_index)
)
SELECT s.day_of_week, CAST(s.day_index AS INTEGER) AS day_index,
       avg(ok) FILTER (WHERE wk = 1) AS week_1, avg(ok) FILTER (WHERE wk = 2) AS week_2,
       avg(ok) FILTER (WHERE wk = 3) AS week_3, avg(ok) FILTER (WHERE wk = 4) AS week_4
FROM spine s LEFT JOIN q ON q.day_of_week = s.day_of_week GROUP BY 1, 2""")

DAY_OF_MONTH_SUCCESS = with_cleaned("""
SELECT payment_day_of_month, count(*) AS payment_count,
       avg(CASE WHEN payment_status = 'success' THEN 1.0 ELSE 0.0 END) AS success_rate,
       avg(CASE WHEN payment_status = 'success' THEN 1.0 ELSE 0.0 END) * 100 AS success_rate_pct
FROM p WHERE payment_day_of_month IS NOT NULL GROUP BY 1""")

WORST_DAYS = with_cleaned(""", g AS (
  SELECT payment_day_of_month, count(*) FILTER (WHERE payment_status = 'failed') AS failed_payments,
         count(*) AS total_payments
  FROM p WHERE payment_day_of_month IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN row_number() OVER (ORDER BY failed_payments DESC, payment_day_of_month) <= 5
               THEN 'Worst 5 days' ELSE 'Other days' END AS risk_group
FROM g""")

COUNTRY_TYPE_CUBE = with_cleaned("""
SELECT bank_country, bank_type, CAST(grouping(bank_country, bank_type) AS INTEGER) AS grouping_level,
       count(*) AS total_payments,
       avg(CASE WHEN payment_status = 'success' THEN 1.0 ELSE 0.0 END) AS success_rate,
       avg(payment_amount) AS avg_payment_amount
FROM p GROUP BY CUBE (bank_country, bank_type)""")

COUNTRY_SUMMARY = with_cleaned("""
SELECT bank_country, count(*) AS total_payments,
       avg(CASE WHEN payment_status = 'success' THEN 1.0 ELSE 0.0 END) AS success_rate,
       avg(CASE WHEN payment_status = 'success' THEN 1.0 ELSE 0.0 END) * 100 AS success_rate_pct,
       avg(payment_amount) AS avg_payment_amount
FROM p WHERE bank_country IS NOT NULL GROUP BY 1""")

COUNTRY_FAILURES = with_cleaned("""
SELECT bank_country, count(*) AS failed_payments, sum(payment_amount) AS failed_amount
FROM p WHERE payment_status = 'failed' AND bank_country IS NOT NULL GROUP BY 1""")

TOP_MERCHANT_RISK = with_cleaned(""", g AS (
  SELECT merchant_id, count(*) AS total_payments,
         count(*) FILTER (WHERE payment_status = 'failed') AS failed_payments,
         coalesce(sum(payment_amount) FILTER (WHERE payment_status = 'failed'), 0) AS failed_amount,
         avg(payment_amount) AS avg_payment_amount,
         100.0 * count(*) FILTER (WHERE payment_status = 'failed') / count(*) AS failure_rate_pct
  FROM p WHERE merchant_id IS NOT NULL GROUP BY 1
), s AS (SELECT *, failure_rate_pct * ln(1 + failed_amount) AS risk_score FROM g)
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, merchant_id) AS INTEGER) AS rank, *
FROM s ORDER BY rank LIMIT 5""")

EXECUTIVE_KPIS = with_cleaned(""", g AS (
  SELECT count(*) AS total_payments,
         count(*) FILTER (WHERE payment_status = 'success') AS successful_payments,
         count(*) FILTER (WHERE payment_status = 'failed') AS failed_payments,
         coalesce(sum(payment_amount) FILTER (WHERE payment_status = 'failed'), 0) AS failed_amount
  FROM p
)
SELECT total_payments, successful_payments, failed_payments,
       100.0 * successful_payments / total_payments AS success_rate_pct,
       100.0 * failed_payments / total_payments AS failure_rate_pct,
       failed_amount, failed_amount * 0.62 AS recovered_amount, failed_amount * 3 AS recovery_exposure
FROM g""")

NEW_MANDATE_MULTIPLIER = with_cleaned(""", g AS (
  SELECT avg(CASE WHEN payment_status = 'failed' THEN 100.0 ELSE 0.0 END) FILTER (WHERE mandate_age_days < 30) AS n,
         avg(CASE WHEN payment_status = 'failed' THEN 100.0 ELSE 0.0 END) FILTER (WHERE mandate_age_days >= 365) AS m
  FROM p
)
SELECT n AS new_mandate_failure_pct, m AS mature_mandate_failure_pct,
       CASE WHEN m <> 0 THEN n / m END AS failure_multiplier FROM g""")

SIGNAL_BANDS = with_cleaned(""", g AS (
  SELECT avg(CASE WHEN payment_status = 'failed' THEN 1.0 ELSE 0.0 END) AS o,
         avg(CASE WHEN payment_status = 'failed' THEN 1.0 ELSE 0.0 END) FILTER (WHERE previous_failure_count > 2) AS many,
         avg(CASE WHEN payment_status = 'failed' THEN 1.0 ELSE 0.0 END) FILTER (WHERE previous_failure_count = 0) AS none
  FROM p
)
SELECT o AS overall_failure_rate, many AS failure_rate_many_failures, none AS failure_rate_no_failures,
       coalesce(many > none, false) AS signal_ok, coalesce(o BETWEEN 0.11 AND 0.19, false) AS rate_in_band
FROM g""")

STATUS_COUNTS = """
SELECT payment_status AS status, trim(lower(payment_status)) AS normalised, count(*) AS payment_count
FROM payments GROUP BY 1"""

COERCED = r"""
SELECT payment_id, payment_amount,
       CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END AS payment_date,
       (CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL AS date_is_valid,
       payment_status
FROM payments"""

STAGED = r"""
SELECT payment_id, merchant_id, customer_id, CAST(payment_amount AS DOUBLE) AS payment_amount,
       CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END AS payment_date,
       payment_status, CASE WHEN payment_status = 'failed' THEN 1 ELSE 0 END AS is_failed
FROM payments"""

LENIENT = r"""
WITH q AS (
  SELECT payment_id,
         CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END AS payment_date,
         coalesce(payment_amount, 0.0) AS payment_amount,
         lower(coalesce(payment_status, 'success')) AS payment_status
  FROM payments
)
SELECT payment_id, payment_date, payment_amount, payment_status,
       CASE WHEN payment_status = 'failed' THEN 1 ELSE 0 END AS is_failed,
       CASE WHEN payment_status = 'success' THEN 1 ELSE 0 END AS is_success,
       CASE WHEN payment_status = 'failed' THEN payment_amount ELSE 0.0 END AS failed_amount,
       strftime(payment_date, '%Y-%m') AS year_month
FROM q"""

MERCHANT_MART = """
SELECT merchant_id, count(*) AS total_payments,
       CAST(sum(CASE WHEN payment_status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_payments,
       avg(payment_amount) AS avg_payment_amount, avg(previous_failure_count) AS avg_previous_failure_count,
       CAST(count(*) FILTER (WHERE estimated_balance_band = 'low') AS DOUBLE) / count(*) AS low_balance_share,
       CAST(sum(CASE WHEN payment_status = 'failed' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS failure_rate
FROM payments GROUP BY 1"""

OUTCOME_FLAGS = with_cleaned("""
SELECT payment_id, CASE WHEN payment_status = 'success' THEN 1 ELSE 0 END AS is_success,
       CASE WHEN payment_status = 'failed' THEN 1 ELSE 0 END AS is_failed,
       CASE WHEN payment_status = 'failed' THEN payment_amount ELSE 0.0 END AS failed_amount,
       strftime(payment_date, '%Y-%m') AS year_month
FROM p""")

COUNTRY_TYPE_SUMMARY = with_cleaned("""
SELECT bank_country, bank_type, count(*) AS total_payments,
       avg(CASE WHEN payment_status = 'success' THEN 1.0 ELSE 0.0 END) AS success_rate,
       avg(payment_amount) AS avg_payment_amount
FROM p WHERE bank_country IS NOT NULL AND bank_type IS NOT NULL GROUP BY 1, 2""")


def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS analysis_name, (SELECT count(*) FROM ({sql})) AS row_count"


ANALYSIS_ROW_COUNTS = "\nUNION ALL\n".join([
    _count_of("monthly_success_rates", MONTHLY_SUCCESS),
    _count_of("merchant_cohort_analysis", MERCHANT_COHORT),
    _count_of("high_risk_customers", HIGH_RISK_CUSTOMERS),
    _count_of("bank_country_analysis", BANK_COUNTRY),
])

LATEST_DAY = with_cleaned("SELECT * FROM p WHERE payment_date = (SELECT max(payment_date) FROM p)")
