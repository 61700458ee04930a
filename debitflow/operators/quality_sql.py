"""Reference SQL (DuckDB) for data tests and the chronological split."""

from debitflow.operators.analytics_sql import with_cleaned

DATA_TESTS = """WITH t AS (
  SELECT 'payment_id_unique' AS test_name,
         (SELECT count(*) FROM (SELECT payment_id FROM payments WHERE payment_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failing_count
  UNION ALL SELECT 'payment_id_not_null', count(*) FILTER (WHERE payment_id IS NULL) FROM payments
  UNION ALL SELECT 'payment_status_accepted',
         count(*) FILTER (WHERE payment_status IS NOT NULL AND payment_status NOT IN ('success', 'failed')) FROM payments
  UNION ALL SELECT 'mart_merchant_id_not_null', CASE WHEN count(*) FILTER (WHERE merchant_id IS NULL) > 0 THEN 1 ELSE 0 END
  FROM payments
)
SELECT test_name, CAST(failing_count AS BIGINT) AS failing_count, failing_count = 0 AS passed FROM t"""

SPLIT = """, o AS (
  SELECT payment_id, payment_date, payment_status,
         row_number() OVER (ORDER BY payment_date, customer_id NULLS LAST, payment_id) AS r, count(*) OVER () AS n
  FROM p
), k AS (
  SELECT *, greatest(1, least(n - 1, CAST(floor(n * 0.8) AS BIGINT))) AS k FROM o
), s AS (
  SELECT *, CASE WHEN r <= k THEN 'train' ELSE 'test' END AS split,
         (SELECT min(payment_date) FROM k k2 WHERE k2.r = k2.k + 1) AS cutoff_date
  FROM k
)"""

OUT_OF_TIME_SPLIT = with_cleaned(SPLIT + "\nSELECT payment_id, split, cutoff_date FROM s")

CLASS_WEIGHT = with_cleaned(SPLIT + """
SELECT count(*) FILTER (WHERE payment_status <> 'failed') AS negatives,
       count(*) FILTER (WHERE payment_status = 'failed') AS positives,
       CAST(count(*) FILTER (WHERE payment_status <> 'failed') AS DOUBLE)
         / greatest(count(*) FILTER (WHERE payment_status = 'failed'), 1) AS scale_pos_weight
FROM s WHERE split = 'train'""")
