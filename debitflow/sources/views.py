"""Register the collection tables as Spark SQL views and run SQL files against them.

Views: the six raw tables under their own names, plus ``payments_clean``
(cleaned, one row per payment) and ``stg_payments`` (staging layer).  SQL is
run by ``spark.sql`` in Spark's dialect, so Catalyst plans it like any
DataFrame query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debitflow.operators import cleaning as C
from debitflow.schema import TABLE_SCHEMAS
from debitflow.sources import sinks
from debitflow.sources import tables as T


def register_views(spark: SparkSession, source_dir: str) -> list[str]:
    """Create or replace the temp views; returns their names."""
    names = []
    for name in TABLE_SCHEMAS:
        if sinks.exists(spark, T.table_path(source_dir, name)):
            T.read_table(spark, source_dir, name).createOrReplaceTempView(name)
            names.append(name)
    raw = T.read_payments(spark, source_dir)
    C.clean_payments(raw).createOrReplaceTempView("payments_clean")
    C.stage_payments(raw).createOrReplaceTempView("stg_payments")
    return names + ["payments_clean", "stg_payments"]


def run_sql(spark: SparkSession, source_dir: str, sql_text: str) -> DataFrame:
    """Run one SQL statement over the registered views."""
    register_views(spark, source_dir)
    return spark.sql(sql_text)


def run_sql_file(spark: SparkSession, source_dir: str, path: str) -> DataFrame:
    """Run the SQL statement stored in ``path`` over the registered views."""
    with open(path, encoding="utf-8") as handle:
        return run_sql(spark, source_dir, handle.read())
