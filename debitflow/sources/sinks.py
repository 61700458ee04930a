"""Table sinks.

Snapshot tables: every run writes a new version folder ``v=<stamp>`` under
the table folder and readers take the newest one, so a rerun replaces what
readers see without deleting files of earlier runs and a failed run never
leaves a half-written current version.  Tables under the session's output root
also have a name in the catalog, ``debitflow.<table>``, which always points to
their newest version: that is how to read them from SQL or other jobs.  Append tables only add files.  Day
partitioned tables use Spark's dynamic partition overwrite so that only the
days being reloaded are replaced.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from debitflow.session import output_root

VERSION_PREFIX = "v="
DATABASE = "debitflow"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the finished versions, oldest first."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    done = []
    for n in names:
        if n.startswith(VERSION_PREFIX) and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, n, "_SUCCESS"))):
            done.append(n)
    return sorted(done)


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    done = versions(spark, table_dir)
    return os.path.join(table_dir, done[-1]) if done else None


def new_version(line: str | None = None) -> str:
    """Name of a version that follows all earlier ones; ``line`` marks versions that build on each other."""
    return f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{line or uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table_dir: str, fmt: str = "parquet", version: str | None = None, **options) -> str:
    """Write ``df`` as a new version of the table and return its folder."""
    path = os.path.join(table_dir, version or new_version())
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    root = os.path.join(output_root(df.sparkSession), "tables", "")
    if table_dir.startswith(root):
        name_table(df, table_dir[len(root):].replace("/", "_").replace("-", "_"), path, fmt, options)
    return path


def name_table(df: DataFrame, name: str, path: str, fmt: str, options: dict) -> None:
    """Point ``debitflow.<name>`` to the files in ``path``, which hold rows like those of ``df``."""
    spark, name = df.sparkSession, f"{DATABASE}.{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    if spark.catalog.tableExists(name):
        if spark.table(name).schema.simpleString() == df.schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    spark.catalog.createTable(name, path, fmt, df.schema, **options)


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None,
                **options) -> DataFrame | None:
    path = latest_snapshot(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def append(df: DataFrame, table_dir: str) -> None:
    df.write.mode("append").parquet(table_dir)


def write_day_partitions(df: DataFrame, table_dir: str, day_col: str = "dt") -> None:
    """Write rows under ``day_col=<value>`` folders, replacing only the values present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(table_dir))


def empty_partitions(df: DataFrame, table_dir: str, day_col: str, values: list[str]) -> None:
    """Replace the partitions of these values by ones without rows."""
    for value in values:
        df.drop(day_col).limit(0).coalesce(1).write.mode("overwrite").parquet(os.path.join(table_dir, f"{day_col}={value}"))


def partition_values(spark: SparkSession, table_dir: str, day_col: str) -> set[str]:
    """Values of ``day_col`` that have a partition."""
    fs, p = _fs(spark, table_dir)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return {n.split("=", 1)[1] for n in names if n.startswith(f"{day_col}=")}
