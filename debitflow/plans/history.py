"""The stored history of customers and merchants, and its updates.

Each update writes the ids of the payments that it adds, by month, and then a
new version of the summary table with the same name.  Ids of a version that
never finished do not count, so a failed update can simply run again.  An
update reads the ids of its own payments' months only.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.operators import cleaning as C
from debitflow.operators import snapshot as SN
from debitflow.session import cut_lineage
from debitflow.sources import sinks
from debitflow.sources import tables as T

IDS = "payment_id string, content long, month string"


def _ids(payments: DataFrame) -> DataFrame:
    """Id, content hash and month of every payment."""
    return payments.select("payment_id", F.xxhash64(*SN.HISTORY_COLUMNS).alias("content"),
                           F.date_format("payment_date", "yyyy-MM").alias("month"))


def _counted(spark: SparkSession, folder: str) -> DataFrame | None:
    """Ids of the payments that the newest summary holds; None when there is none."""
    done = sinks.versions(spark, os.path.join(folder, "summary"))
    paths = [os.path.join(folder, "ids", v) for v in done if v.endswith(done[-1].split("-")[-1])]
    return spark.read.schema(IDS).option("basePath", os.path.join(folder, "ids")).parquet(*paths) if paths else None


def read_summary(spark: SparkSession, folder: str) -> DataFrame | None:
    return sinks.read_latest(spark, os.path.join(folder, "summary"))


def add_payments(spark: SparkSession, payments: DataFrame, folder: str, anew: bool = False) -> DataFrame:
    """Bring the stored summary up to date with cleaned ``payments`` and return it.

    Payments may be late, and those that it holds already do not count again.
    Without a stored summary, or when ``anew`` is set, it starts from these payments.
    """
    stored, counted = (None, None) if anew else (read_summary(spark, folder), _counted(spark, folder))
    payments = payments.select(*SN.HISTORY_COLUMNS).dropDuplicates(["payment_id"])
    line = uuid.uuid4().hex[:8]
    if counted is not None:
        line = sinks.latest_snapshot(spark, os.path.join(folder, "summary")).split("-")[-1]
        payments = cut_lineage(payments)
        months = [r.month for r in _ids(payments).select("month").distinct().collect()]  # bounded by the calendar
        payments = payments.join(counted.where(F.col("month").isin(months)), "payment_id", "left_anti")
    payments = cut_lineage(payments)
    if stored is not None and payments.isEmpty():
        return stored
    version, summary = sinks.new_version(line), SN.summarise(payments)
    _ids(payments).repartition("month").write.partitionBy("month").parquet(os.path.join(folder, "ids", version))
    sinks.write_snapshot(summary if stored is None else SN.merge(stored, summary),
                         os.path.join(folder, "summary"), version=version)
    return read_summary(spark, folder)


def follow_source(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """The summary of all payments in ``source_dir``, from what is stored of them and the rest.

    Every source has its own stored summary.  If payments that it holds are no
    longer in the source, or have changed, it is built anew.
    """
    folder = os.path.join(output_dir, "payment_history", hashlib.sha256(source_dir.encode()).hexdigest()[:16])
    payments = cut_lineage(C.clean_payments(T.read_payments(spark, source_dir)).select(*SN.HISTORY_COLUMNS))
    counted = _counted(spark, folder)
    gone = counted is not None and not counted.join(_ids(payments), ["payment_id", "content"], "left_anti").isEmpty()
    return add_payments(spark, payments, folder, anew=gone)
