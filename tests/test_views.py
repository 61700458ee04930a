"""SQL over the registered views gives the same result as the DataFrame analyses."""

from debitflow import catalog as K
from debitflow.sources import views as V

MONTHLY = """
SELECT date_format(payment_date, 'yyyy-MM') AS year_month, count(*) AS total_payments,
       count_if(payment_status = 'success') AS successful_payments,
       count_if(payment_status = 'failed') AS failed_payments
FROM payments_clean GROUP BY 1
"""


def test_sql_file_over_views(spark, data_dir, tmp_path):
    path = tmp_path / "monthly.sql"
    path.write_text(MONTHLY)
    got = sorted(tuple(r) for r in V.run_sql_file(spark, data_dir, str(path)).collect())
    want = sorted(tuple(r)[:4] for r in K.monthly_success_rates(spark, data_dir).collect())
    assert got == want
    names = set(V.register_views(spark, data_dir))
    assert {"payments", "scheduled_payments", "action_events", "payments_clean", "stg_payments"} <= names
