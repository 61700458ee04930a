"""Schema-tolerant reading of uploaded files.

Uploads of upcoming payments or of externally scored payments may lack
columns.  Absent columns are added as typed nulls so the completion rules
(defaults, probability/score completion) apply unchanged; an absent
``payment_id`` column is numbered ``UPCOMING-00001``.. and an absent
``customer_id`` column ``NEW-C0001``.. in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.operators.ordering import with_global_position
from debitflow.schema import SCHEDULED_PAYMENTS, SCORED_UPLOADS


def _add_absent(df: DataFrame, schema: T.StructType, skip: tuple[str, ...] = ()) -> DataFrame:
    present = set(df.columns)
    out = df
    for field in schema.fields:
        if field.name in present:
            # Bad text becomes null instead of failing the upload.
            out = out.withColumn(field.name, F.col(field.name).try_cast(field.dataType))
        elif field.name not in skip:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    return out


def complete_scheduled_upload(upload: DataFrame) -> DataFrame:
    """Upcoming-payment upload with every declared column; absent ids are generated."""
    missing_ids = [c for c in ("payment_id", "customer_id") if c not in upload.columns]
    out = _add_absent(upload, SCHEDULED_PAYMENTS, skip=tuple(missing_ids))
    if missing_ids:
        order_col = "submitted_at" if "submitted_at" in upload.columns else None
        tagged = out.withColumn("__arrival", F.monotonically_increasing_id())
        order = ([F.col(order_col).asc_nulls_last()] if order_col else []) + [F.col("__arrival").asc()]
        out = with_global_position(tagged, order, "__n").drop("__arrival")
        if "payment_id" in missing_ids:
            out = out.withColumn("payment_id", F.format_string("UPCOMING-%05d", F.col("__n")))
        if "customer_id" in missing_ids:
            out = out.withColumn("customer_id", F.format_string("NEW-C%04d", F.col("__n")))
        out = out.drop("__n")
    return out.select(*SCHEDULED_PAYMENTS.fieldNames())


def complete_scored_upload(upload: DataFrame) -> DataFrame:
    """Scored-payment upload with every declared column (absent ones as nulls)."""
    return _add_absent(upload, SCORED_UPLOADS).select(*SCORED_UPLOADS.fieldNames())


def read_upload(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read an uploaded file as text columns with a header (types come from completion)."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)
