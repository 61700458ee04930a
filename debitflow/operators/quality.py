"""Data tests and feature statistics.

Feature statistics are single aggregates over the feature matrix; distinct
counts unpivot the features into (feature, value) rows and aggregate twice,
so each feature's distinct values are counted in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitflow.schema import MODEL_FEATURES, NUMERIC_FEATURES


def data_tests(raw: DataFrame) -> DataFrame:
    """Declared tests on staged payments and the merchant mart, with failing counts."""
    dup_ids = (raw.where(F.col("payment_id").isNotNull()).groupBy("payment_id").count()
               .agg(F.count(F.when(F.col("count") > 1, 1)).alias("v")))
    totals = raw.agg(
        F.count(F.when(F.col("payment_id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(F.col("payment_status").isNotNull()
                       & ~F.col("payment_status").isin("success", "failed"), 1)).alias("bad_status"),
        F.max(F.when(F.col("merchant_id").isNull(), 1).otherwise(0)).alias("null_merchant"))
    row = dup_ids.crossJoin(totals)
    def test(name, value):
        return F.struct(F.lit(name).alias("test_name"), value.cast("long").alias("failing_count"))
    tests = F.array(
        test("payment_id_unique", F.col("v")),
        test("payment_id_not_null", F.col("null_ids")),
        test("payment_status_accepted", F.col("bad_status")),
        test("mart_merchant_id_not_null", F.coalesce(F.col("null_merchant"), F.lit(0))))
    return (row.select(F.explode(tests).alias("t"))
            .select(F.col("t.test_name").alias("test_name"), F.col("t.failing_count").alias("failing_count"))
            .withColumn("passed", F.col("failing_count") == 0))


def feature_quality(matrix: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Missing and distinct values per feature (long form, one row per feature)."""
    long = matrix.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("x")).select("x.feature", "x.value")
    per_value = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("feature").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("missing_values"),
        F.count("value").alias("unique_values"))


def pearson_matrix(matrix: DataFrame, variables: list[str]) -> list[list[float | None]]:
    """Pearson correlation matrix of ``variables`` over all rows.

    Spark ML aggregates the covariance in one distributed pass (a tree
    aggregate of dense outer products); only the d x d result, bounded by the
    number of features, reaches the driver.  Undefined entries (a constant
    variable) become None.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    vec = VectorAssembler(inputCols=variables, outputCol="__v", handleInvalid="keep").transform(
        matrix.select(*[F.col(v).cast("double").alias(v) for v in variables]))
    m = Correlation.corr(vec, "__v", "pearson").head()[0].toArray()
    return [[None if math.isnan(x) else float(x) for x in row] for row in m]


def correlations(matrix: DataFrame, variables: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, long form."""
    m = pearson_matrix(matrix, variables)
    rows = [(a, b, m[i][j]) for i, a in enumerate(variables) for j, b in enumerate(variables)]
    return matrix.sparkSession.createDataFrame(
        rows, "feature_a string, feature_b string, correlation double")


def correlation_matrix(matrix: DataFrame) -> DataFrame:
    return correlations(matrix, NUMERIC_FEATURES + ["is_failed"])


def drop_correlated(matrix: DataFrame, features: list[str] = MODEL_FEATURES,
                    limit: float = 0.92) -> DataFrame:
    """Drop a feature when |r| with any earlier feature exceeds ``limit`` (null never counts)."""
    m = pearson_matrix(matrix, features)
    rows = []
    for j, f in enumerate(features):
        earlier = [abs(m[i][j]) for i in range(j) if m[i][j] is not None]
        mx = max(earlier) if earlier else None
        rows.append((f, j + 1, mx, mx is not None and mx > limit))
    return matrix.sparkSession.createDataFrame(
        rows, "feature string, position int, max_abs_corr_earlier double, dropped boolean")
