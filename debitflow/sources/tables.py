"""Read the collection tables with their declared schemas.

Each table is one Parquet dataset ``<source_dir>/<name>.parquet``.  Reading with
an explicit schema avoids inference jobs and keeps types stable; the required
column check only reads the Parquet footers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from debitflow.schema import TABLE_SCHEMAS


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; lists them sorted."""

    def __init__(self, table: str, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__(f"Missing required columns in {table}: {self.missing}")


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def validate_columns(columns: list[str], required: list[str], table: str) -> None:
    """Fail with the sorted list of required columns absent from ``columns``."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnsError(table, missing)


def read_table(spark: SparkSession, source_dir: str, name: str,
               validate: bool = True) -> DataFrame:
    """Read one table with its declared schema, after checking its columns exist."""
    schema = TABLE_SCHEMAS[name]
    path = table_path(source_dir, name)
    if validate:
        found = spark.read.parquet(path).columns
        validate_columns(found, schema.fieldNames(), name)
    return spark.read.schema(schema).parquet(path)


def read_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "payments")


def read_scheduled(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "scheduled_payments")


def read_scored_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "scored_uploads")


def read_action_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "action_events")


def read_trace_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "trace_spans")


def read_role_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "role_grants")
