"""Leakage-safe history features over cleaned payments.

Every feature of a payment looks only at earlier payments of the same
customer (or merchant) in (payment_date, payment_id) order, never at itself
or later rows.

Scale design.  A plain ``Window.partitionBy(customer)`` would put a very
frequent customer (or a merchant holding a tenth of all payments) into one
task.  So only keys of up to ``KEY_ROWS`` rows are ordered whole.  The history
of each other key is split into three parts:

1. a within-slot window partitioned by (key, payment_date, id prefix),
   ordered by payment_id, giving what the earlier rows of the same slot
   contribute (the id prefix orders like the id, so slots of a day are in
   order and a key that is hot within one day is still spread out);
2. a per-slot table (one row per key, day and prefix, so bounded by the
   calendar for any key) with a running window over the slots of the key,
   giving what all earlier slots contribute;
3. an equi-join of the rows with their slot's running totals.

Sums are additive, so the two parts combine exactly; the five-row rolling
rate carries the last five outcomes of each day as a small array.  Amount
statistics use whole cents (exact integers), so results do not depend on
summation order.

The same machinery scores upcoming payments ("probes") against the history:
probes take part in the ordering but contribute nothing (weight 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debitflow.functions.columns import cents

# A trimmed identifier never starts with a space, so this key stands for the
# null customer/merchant group without colliding with a real value.
NULL_KEY = " "

ROLLING_WINDOW = 5
NO_FAILURE_DAYS = 999
# Characters of the payment id that split a key's day into ordered slots.
SPLIT_CHARS = 1
# Rows of a key that one window may order whole.
KEY_ROWS = 500_000


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def _sum_ints(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0), lambda acc, x: acc + x)


def history_state(rows: DataFrame, window: int = ROLLING_WINDOW, probes: bool = False,
                  recent: bool = True, split_chars: int = SPLIT_CHARS, slim: DataFrame | None = None) -> DataFrame:
    """History aggregates before each row.

    ``rows`` has columns k (key, never null), d (date), id, w (1 history,
    0 probe), f (failed 0/1) and c (amount in cents).  Adds, over the history
    rows of the same key strictly before each row in (d, id) order:
      prior_n, prior_f, prior_c, prior_cc (sum of squared cents, decimal),
      last_fail_date and, when ``recent``, the array of the last ``window``
      outcomes (oldest first).  ``probes`` says whether rows with w = 0 occur.
    ``slim`` may hold the same rows as they were before other columns were
    derived for them: the totals per slot then do not repeat that work.  It
    cannot serve ``recent``.

    The unit of the running tables is a "slot": a day and the first
    ``split_chars`` characters of the id.  Ids order rows inside a day and a
    prefix of an id orders the same way, so a key that is hot within one day
    is still spread over many slots.  A key of up to ``KEY_ROWS`` rows is a
    single slot without a day, which needs no running table.
    """
    # One row: large keys are few, at most one for every KEY_ROWS rows.
    busy = ((rows if slim is None else slim).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > KEY_ROWS).agg(F.collect_list("k").alias("__busy")))

    def in_slots(table: DataFrame) -> DataFrame:
        large = F.array_contains("__busy", F.col("k"))
        return (table.crossJoin(F.broadcast(busy))
                .withColumn("__day", F.when(large, F.col("d")))
                .withColumn("__slot", F.when(large, F.substring("id", 1, split_chars))).drop("__busy"))

    slot, split = ["k", "__day", "__slot"], F.col("__day").isNotNull()
    rows = in_slots(rows)
    w_day = Window.partitionBy(*slot).orderBy("d", "id", "w")
    empty = F.array().cast("array<int>")
    days_h = None
    if recent:
        hist = rows.where(F.col("w") == 1) if probes else rows
        tails = hist.select("*", F.collect_list("f").over(
            w_day.rowsBetween(-(window - 1), 0)).alias("tail_after"))
        if probes:
            # Probe-only days must not break the "last history days" frame: tails of
            # history days are computed on their own table and joined to the day table.
            rows = rows.join(tails.select("k", "d", "id", "w", "tail_after"), ["k", "d", "id", "w"], "left")
            days_h = tails.where(split).groupBy(*slot).agg(F.max_by("tail_after", "id").alias("tail_day"))
            days_h = days_h.select(*slot, _last_n(F.flatten(F.collect_list("tail_day").over(
                Window.partitionBy("k").orderBy("__day", "__slot").rowsBetween(-window, 0))), window)
                .alias("tail_through"))
        else:
            rows = tails

    cc = F.col("c").cast("decimal(38,0)") * F.col("c").cast("decimal(38,0)")
    w_before = w_day.rowsBetween(Window.unboundedPreceding, -1)
    wt = F.col("w")
    extra = [F.last("tail_after", ignorenulls=True).over(w_before).alias("day_tail")] if recent else []
    within = rows.select(
        "*",
        F.coalesce(F.sum(wt).over(w_before), F.lit(0)).cast("long").alias("day_n"),
        F.coalesce(F.sum(wt * F.col("f")).over(w_before), F.lit(0)).cast("long").alias("day_f"),
        F.coalesce(F.sum(wt * F.col("c")).over(w_before), F.lit(0)).cast("long").alias("day_c"),
        F.coalesce(F.sum(F.when(wt == 1, cc)).over(w_before),
                   F.lit(0).cast("decimal(38,0)")).alias("day_cc"),
        F.max(F.when((wt == 1) & (F.col("f") == 1), F.col("d"))).over(w_before).alias("day_last_fail"),
        *extra,
    )

    day_aggs = [F.sum(wt).cast("long").alias("n"), F.sum(wt * F.col("f")).cast("long").alias("nf"),
                F.sum(wt * F.col("c")).cast("long").alias("sc"),
                F.coalesce(F.sum(F.when(wt == 1, cc)), F.lit(0).cast("decimal(38,0)")).alias("scc")]
    if recent and not probes:
        day_aggs.append(F.max_by("tail_after", "id").alias("tail_day"))
    summed = within if slim is None else in_slots(slim)
    days = summed.where(split).groupBy(*slot).agg(*day_aggs)
    by_day = Window.partitionBy("k").orderBy("__day", "__slot")
    if recent and not probes:
        # Every day here has history rows, so the last ``window`` days hold the last outcomes.
        days = days.withColumn("tail_through", _last_n(F.flatten(F.collect_list("tail_day").over(
            by_day.rowsBetween(-window, 0))), window))
    elif days_h is not None:
        days = days.join(days_h, slot, "left")
    prev = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *slot,
        F.coalesce(F.sum("n").over(prev), F.lit(0)).cast("long").alias("cum_n"),
        F.coalesce(F.sum("nf").over(prev), F.lit(0)).cast("long").alias("cum_f"),
        F.coalesce(F.sum("sc").over(prev), F.lit(0)).cast("long").alias("cum_c"),
        F.coalesce(F.sum("scc").over(prev), F.lit(0).cast("decimal(38,0)")).alias("cum_cc"),
        F.last(F.when(F.col("nf") > 0, F.col("__day")), ignorenulls=True).over(prev).alias("cum_last_fail"),
        *([F.last("tail_through", ignorenulls=True).over(prev).alias("cum_tail")] if recent else []),
    )

    out = within.join(days, slot, "left").fillna(0, ["cum_n", "cum_f", "cum_c"])
    cols = [c for c in rows.columns if c not in ("tail_after", "__day", "__slot")]
    extra_out = []
    if recent:
        extra_out = [_last_n(F.concat(F.coalesce("cum_tail", empty), F.coalesce("day_tail", empty)),
                             window).alias("recent")]
    return out.select(
        *cols,
        (F.col("cum_n") + F.col("day_n")).alias("prior_n"),
        (F.col("cum_f") + F.col("day_f")).alias("prior_f"),
        (F.col("cum_c") + F.col("day_c")).alias("prior_c"),
        (F.coalesce("cum_cc", F.lit(0).cast("decimal(38,0)")) + F.col("day_cc")).alias("prior_cc"),
        F.coalesce("day_last_fail", "cum_last_fail").alias("last_fail_date"),
        *extra_out,
    )


def rolling_rate(recent: Column) -> Column:
    n = F.size(recent)
    return F.when(n > 0, _sum_ints(recent) / n.cast("double")).otherwise(F.lit(0.0))


def zscore(c: Column, n: Column, s: Column, ss: Column) -> Column:
    """(c - mean) / population std of the earlier cents; 0 when n < 2 or std is 0.

    With n, S = sum and Q = sum of squares: z = (n*c - S) / sqrt(n*Q - S^2),
    evaluated in exact decimals up to the square root.
    """
    nd, sd = n.cast("decimal(38,0)"), s.cast("decimal(38,0)")
    radicand = nd * ss - sd * sd
    num = (nd * c.cast("decimal(38,0)") - sd).cast("double")
    return (F.when((n >= 2) & (radicand > 0), num / F.sqrt(radicand.cast("double")))
            .otherwise(F.lit(0.0)))


def days_since(d: Column, last_fail: Column) -> Column:
    return (F.when(last_fail.isNull(), F.lit(NO_FAILURE_DAYS))
            .otherwise(F.greatest(F.datediff(d, last_fail), F.lit(0))))


def _key(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(NULL_KEY))


def _rows(payments: DataFrame, key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return payments.select(
        _key(key).alias("k"), F.col("payment_date").alias("d"), F.col("payment_id").alias("id"),
        F.lit(1).alias("w"),
        F.when(F.col("payment_status") == "failed", 1).otherwise(0).alias("f"),
        cents("payment_amount").alias("c"), *keep)


def customer_history(payments: DataFrame, window: int = ROLLING_WINDOW,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Per payment: rolling failure rate, lifetime count/value, amount z-score, days since failure.

    Columns named in ``keep`` are carried through unchanged.
    """
    st = history_state(_rows(payments, "customer_id", keep), window)
    return st.select(
        F.col("id").alias("payment_id"), *keep,
        rolling_rate(F.col("recent")).alias("rolling_failure_rate"),
        F.col("prior_n").alias("customer_lifetime_payments"),
        (F.col("prior_c") / F.lit(100.0)).alias("customer_lifetime_value"),
        zscore(F.col("c"), F.col("prior_n"), F.col("prior_c"), F.col("prior_cc")).alias("amount_zscore"),
        days_since(F.col("d"), F.col("last_fail_date")).alias("days_since_failure"),
    )


def merchant_history(payments: DataFrame, keep: tuple[str, ...] = (), source: DataFrame | None = None) -> DataFrame:
    """Per payment: merchant failure rate over earlier payments and the volume-weighted score.

    Columns named in ``keep`` are carried through unchanged.  ``source`` is the
    table that ``payments`` was derived from row by row, if there is one.
    """
    slim = None if source is None else _rows(source, "merchant_id")
    st = history_state(_rows(payments, "merchant_id", keep), recent=False, slim=slim)
    rate = F.when(F.col("prior_n") > 0, F.col("prior_f") / F.col("prior_n")).otherwise(F.lit(0.0))
    return st.select(
        F.col("id").alias("payment_id"), *keep,
        rate.alias("merchant_failure_rate"),
        (rate * F.log(F.col("prior_n") + F.lit(2.0))).alias("merchant_risk_score"),
        F.col("prior_n").alias("merchant_prior_count"),
    )


def tag_rows(df: DataFrame) -> DataFrame:
    """Add ``__probe``, a row identity (submissions may repeat a key with other content)."""
    return df.withColumn("__probe", F.sha2(F.to_json(F.struct(*df.columns)), 256))


def probe_features(history: DataFrame, tagged: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """History features per probe tag (one row per distinct upcoming row).

    ``tagged`` has payment_id, customer_id, merchant_id, payment_date,
    payment_amount and ``__probe``.  A probe sees history payments of the same
    customer (merchant) ordered before it by (payment_date, payment_id) and
    never other probes; a null customer or merchant matches no history.
    """
    def probe_rows(key):
        # A null key on a probe matches nothing: give it a key no history row can have.
        k = F.coalesce(F.col(key), F.concat(F.lit(NULL_KEY), F.lit(NULL_KEY)))
        return tagged.select(k.alias("k"), F.col("payment_date").alias("d"),
                             F.col("payment_id").alias("id"), F.lit(0).alias("w"),
                             F.lit(0).alias("f"), cents("payment_amount").alias("c"),
                             F.col("__probe")).dropDuplicates(["__probe"])

    def hist_rows(key):
        # Only keys that occur among the probes matter: other history never reaches the passes.
        wanted = tagged.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct()
        return (_rows(history, key).join(wanted, "k", "left_semi")
                .withColumn("__probe", F.lit(None).cast("string")))

    cust = history_state(hist_rows("customer_id").unionByName(probe_rows("customer_id")), window,
                         probes=True)
    cust = cust.where(F.col("w") == 0).select(
        "__probe",
        rolling_rate(F.col("recent")).alias("rolling_failure_rate"),
        F.col("prior_n").alias("customer_lifetime_payments"),
        (F.col("prior_c") / F.lit(100.0)).alias("customer_lifetime_value"),
        zscore(F.col("c"), F.col("prior_n"), F.col("prior_c"), F.col("prior_cc")).alias("amount_zscore"),
        days_since(F.col("d"), F.col("last_fail_date")).alias("days_since_failure"))
    merch = history_state(hist_rows("merchant_id").unionByName(probe_rows("merchant_id")),
                          probes=True, recent=False)
    merch = merch.where(F.col("w") == 0).select(
        "__probe",
        F.when(F.col("prior_n") > 0, F.col("prior_f") / F.col("prior_n"))
        .otherwise(F.lit(0.0)).alias("merchant_failure_rate"))
    return cust.join(merch, "__probe")


PROBE_FEATURES = ["rolling_failure_rate", "merchant_failure_rate", "customer_lifetime_payments",
                  "customer_lifetime_value", "amount_zscore", "days_since_failure"]
