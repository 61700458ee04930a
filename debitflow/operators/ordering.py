"""Global positions over a total order without funnelling rows into one task.

A ``row_number()`` window with no partition moves every row to a single task.
Here rows are range-partitioned on the order keys, sorted inside each
partition, tagged with ``monotonically_increasing_id`` (partition id in the
high bits, in-partition index in the low bits) and checkpointed, so the tags
are fixed (range bounds come from sampling and could differ between two
evaluations).  The small table of per-partition counts is turned into
offsets that are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order``.

    ``order`` is a list of sort expressions over columns of ``df`` (for example
    ``F.col("p").desc()``) that must form a total order, so positions are
    deterministic.  The per-partition count table has one row per range
    partition, so broadcasting it is bounded by the partition count.
    """
    from debitflow.session import cut_lineage
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism,
                          int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tagged = cut_lineage(df.repartitionByRange(n, *order)
                         .sortWithinPartitions(*order)
                         .withColumn("__mid", F.monotonically_increasing_id())
                         .withColumn("__pid", F.shiftright(F.col("__mid"), _LOW_BITS)))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))
        .alias("__off"))
    low = F.col("__mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.coalesce(F.col("__off"), F.lit(0)) + low + F.lit(1)).cast("long"))
            .drop("__mid", "__pid", "__off"))


def last_before(df: DataFrame, part: list[str], ts_col: str, id_col: str, value: Column,
                name: str) -> DataFrame:
    """Add ``name`` = last non-null ``value`` strictly before each row in (ts, id) order.

    Computed per partition key without one task per key: a within-hour window
    over (key, hour), a running window over the per-hour table of each key, and
    an equi-join of the two (hours are bounded by the calendar for any key).
    """
    bucket = F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(3600))
    tagged = df.withColumn("__b", bucket).withColumn("__v", value)
    w_in = (Window.partitionBy(*part, "__b").orderBy(ts_col, id_col)
            .rowsBetween(Window.unboundedPreceding, -1))
    tagged = tagged.withColumn("__in", F.last("__v", ignorenulls=True).over(w_in))
    days = tagged.groupBy(*part, "__b").agg(
        F.max_by("__v", F.when(F.col("__v").isNotNull(), F.struct(ts_col, id_col))).alias("__dv"))
    w_days = Window.partitionBy(*part).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*part, "__b", F.last("__dv", ignorenulls=True).over(w_days).alias("__prev"))
    return (tagged.join(days, [*part, "__b"])
            .withColumn(name, F.coalesce(F.col("__in"), F.col("__prev")))
            .drop("__b", "__v", "__in", "__prev"))


def bucketize(df: DataFrame, key: Column, buckets: int) -> DataFrame:
    """Add ``__bucket``: the key's range among ``buckets`` balanced ranges (monotone in the key).

    Cut points are approximate quantiles of the key, collected once (at most
    ``buckets`` values); rows are placed by binary search (Spark ML
    ``Bucketizer``).  Equal keys always share a bucket.
    """
    from pyspark.ml.feature import Bucketizer
    keyed = df.withColumn("__kd", key)
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = keyed.agg(F.percentile_approx("__kd", fractions, 10 * buckets)).head()[0] or []
    inner = sorted({float(c) for c in cuts if c is not None})
    splits = [float("-inf")] + inner + [float("inf")]
    if len(splits) < 3:
        return keyed.withColumn("__bucket", F.lit(0)).drop("__kd")
    out = Bucketizer(splits=splits, inputCol="__kd", outputCol="__bf", handleInvalid="keep").transform(keyed)
    return out.withColumn("__bucket", F.col("__bf").cast("int")).drop("__kd", "__bf")


def default_buckets(df: DataFrame) -> int:
    """Key ranges for prefix computations: four per core or shuffle partition, at least 256."""
    session = df.sparkSession
    return max(256, 4 * session.sparkContext.defaultParallelism,
               4 * int(session.conf.get("spark.sql.shuffle.partitions")))


def prefix_sums(df: DataFrame, group: list[str], key: str, values: list[str],
                buckets: int | None = None, inclusive: bool = True) -> DataFrame:
    """Running sums of ``values`` per ``group`` in ascending ``key`` order (keys distinct per group).

    Rows are cut into balanced key ranges using approximate quantiles (they only
    choose the cut points; every sum stays exact).  Each range is one window
    partition, so no task holds a whole group; the per-range totals (at most
    ``buckets`` per group) give the offsets.  Adds ``cum_<v>`` for each value,
    including the row itself when ``inclusive``.
    """
    buckets = buckets or default_buckets(df)
    with_b = bucketize(df, F.col(key).cast("double"), buckets)
    frame = (Window.partitionBy(*group, "__bucket").orderBy(key)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = with_b.select("*", *[F.coalesce(F.sum(v).over(frame), F.lit(0)).alias(f"__l_{v}")
                                 for v in values])
    totals = with_b.groupBy(*group, "__bucket").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    before = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "__bucket",
                            *[F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0)).alias(f"__o_{v}")
                              for v in values])
    out = local.join(offsets, [*group, "__bucket"])
    return out.select(*df.columns, *[(F.col(f"__l_{v}") + F.col(f"__o_{v}")).alias(f"cum_{v}")
                                     for v in values])


def prefix_max(df: DataFrame, ts_col: str, id_col: str, value: str, name: str,
               buckets: int | None = None) -> DataFrame:
    """Add ``name`` = max of ``value`` over rows strictly before each row in (ts, id) order.

    Balanced ranges of ``ts_col`` (approximate quantiles only pick the cut
    points) each form one window partition; the maxima of earlier ranges are
    combined through a running window over the small range table.
    """
    buckets = buckets or default_buckets(df)
    b = bucketize(df, F.unix_micros(F.col(ts_col)).cast("double"), buckets)
    frame = Window.partitionBy("__bucket").orderBy(ts_col, id_col).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("__local", F.max(value).over(frame))
    totals = b.groupBy("__bucket").agg(F.max(value).alias("__bmax"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bucket", F.max("__bmax").over(before).alias("__off"))
    return (local.join(F.broadcast(offsets), "__bucket")
            .withColumn(name, F.greatest(F.col("__local"), F.col("__off")))
            .drop("__bucket", "__local", "__off"))
