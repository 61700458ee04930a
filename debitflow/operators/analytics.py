"""Success and failure analyses over cleaned payments.

All analyses are grouped aggregates: Spark computes partial aggregates per
input partition (map-side combine) and shuffles only one row per group and
partition, so a merchant or customer holding a large share of rows does not
create a hot reducer.  Ranking and windows run only on the aggregated output,
whose size is bounded by months, merchants, customers or calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debitflow.functions.columns import (
    cents,
    mandate_age_bin, mandate_band_dashboard, mandate_band_model, mandate_band_report,
    money_mean_rounded, money_sum, ratio_rounded, safe_div, weekday_order, year_month)
from debitflow.operators.ordering import prefix_sums
from debitflow.schema import RECOVERY_MULTIPLIER, RECOVERY_RATE, WEEKDAYS

def _failed():
    return F.col("payment_status") == "failed"


def _success():
    return F.col("payment_status") == "success"


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def _outcome_counts():
    return [F.count(F.lit(1)).alias("total_payments"),
            _count_if(_success()).alias("successful_payments"),
            _count_if(_failed()).alias("failed_payments")]


# ---------------------------------------------------------------- monthly

def monthly_success(payments: DataFrame, first_change: float | None = None) -> DataFrame:
    """Per month: volume, outcomes, success rate and change against the previous month.

    ``first_change`` is what the earliest month shows as change (null in the
    report, 0.0 on the dashboard).
    """
    months = (payments.groupBy(year_month("payment_date").alias("year_month"))
              .agg(*_outcome_counts())
              .withColumn("success_rate_pct",
                          ratio_rounded(F.col("successful_payments"), F.col("total_payments"), 2, 100)))
    # One row per calendar month: the un-partitioned window is bounded by the calendar.
    prev = F.lag("success_rate_pct").over(Window.orderBy("year_month"))
    change = F.round(F.col("success_rate_pct") - prev, 2)
    if first_change is not None:
        change = F.coalesce(change, F.lit(float(first_change)))
    return months.select("year_month", "total_payments", "successful_payments",
                         "failed_payments", "success_rate_pct",
                         change.alias("vs_previous_month_change"))


def last_months(monthly: DataFrame, months: int = 12) -> DataFrame:
    """The ``months`` most recent rows of a monthly table."""
    return monthly.orderBy(F.col("year_month").desc()).limit(months)


def daily_success(payments: DataFrame) -> DataFrame:
    """Outcome rates per payment date, currency and payment type."""
    g = payments.groupBy("payment_date", "currency", "payment_type").agg(*_outcome_counts())
    return g.select("payment_date", "currency", "payment_type", "total_payments",
                    "successful_payments", "failed_payments",
                    ratio_rounded(F.col("successful_payments"), F.col("total_payments"), 4).alias("success_rate"),
                    ratio_rounded(F.col("failed_payments"), F.col("total_payments"), 4).alias("failure_rate"))


# ---------------------------------------------------------------- merchants

def merchant_cohorts(payments: DataFrame, dashboard: bool = False) -> DataFrame:
    """Success rate per merchant and mandate-age band."""
    band = mandate_band_dashboard("mandate_age_days") if dashboard else mandate_band_report("mandate_age_days")
    g = (payments.groupBy("merchant_id", band.alias("mandate_age_band"))
         .agg(F.count(F.lit(1)).alias("payment_count"), _count_if(_success()).alias("__s")))
    return g.select("merchant_id", "mandate_age_band", "payment_count",
                    ratio_rounded(F.col("__s"), F.col("payment_count"), 2, 100).alias("success_rate"))


def merchant_failure_risk(payments: DataFrame, min_payments: int = 100, top: int = 25) -> DataFrame:
    """Riskiest merchants with at least ``min_payments`` rows, ranked."""
    g = (payments.groupBy("merchant_id")
         .agg(F.count(F.lit(1)).alias("total_payments"),
              _count_if(_failed()).alias("failed_payments"),
              money_mean_rounded("payment_amount").alias("avg_payment_amount"),
              F.avg("previous_failure_count").alias("__pfc"),
              _count_if(F.col("estimated_balance_band") == "low").alias("__low"))
         .where(F.col("total_payments") >= min_payments))
    g = g.select("merchant_id", "total_payments", "failed_payments",
                 "avg_payment_amount",
                 F.round("__pfc", 2).alias("avg_previous_failure_count"),
                 ratio_rounded(F.col("__low"), F.col("total_payments"), 4).alias("low_balance_share"),
                 ratio_rounded(F.col("failed_payments"), F.col("total_payments"), 4).alias("failure_rate"))
    ranked = g.orderBy(F.col("failure_rate").desc(), F.col("total_payments").desc(),
                       F.col("merchant_id").asc_nulls_last()).limit(top)
    w = Window.orderBy(F.col("failure_rate").desc(), F.col("total_payments").desc(),
                       F.col("merchant_id").asc_nulls_last())
    return ranked.select(F.row_number().over(w).alias("rank"), *g.columns)


def merchant_summary(payments: DataFrame) -> DataFrame:
    """Per-merchant counts, rates and average amount (null merchant left out)."""
    g = (payments.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
         .agg(F.count(F.lit(1)).alias("payment_count"),
              _count_if(_failed()).alias("failed_payments"),
              _count_if(_success()).alias("successful_payments"),
              F.avg("payment_amount").alias("avg_payment_amount")))
    rate = F.col("failed_payments") / F.col("payment_count")
    return g.select("merchant_id", "payment_count", "failed_payments", "successful_payments",
                    "avg_payment_amount", rate.alias("failure_rate"),
                    (rate * 100.0).alias("failure_rate_pct"),
                    (F.lit(100.0) - rate * 100.0).alias("success_rate_pct"))


def exact_quantile(df: DataFrame, column: str, quantile: float, name: str) -> DataFrame:
    """One-row table: the exact quantile of ``column`` with linear interpolation.

    The value at 0-based position h = q (m - 1) interpolates the order
    statistics floor(h) and ceil(h).  Each is the smallest distinct value whose
    running count (a bucketed prefix sum over the distinct values) passes the
    position, so no single task gathers every value.
    """
    vals = df.select(F.col(column).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    counts = vals.groupBy("__v").agg(F.count(F.lit(1)).alias("n"))
    cum = prefix_sums(counts, [], "__v", ["n"])
    m = counts.agg(F.sum("n").alias("__m"))
    h = F.lit(quantile) * (F.col("__m") - 1)
    j = cum.crossJoin(F.broadcast(m))
    return j.agg(
        F.min(F.when(F.col("cum_n") >= F.floor(h) + 1, F.col("__v"))).alias("__lo"),
        F.min(F.when(F.col("cum_n") >= F.ceil(h) + 1, F.col("__v"))).alias("__hi"),
        F.first(h).alias("__h")).select(
        (F.col("__lo") + (F.col("__h") - F.floor("__h")) * (F.col("__hi") - F.col("__lo"))).alias(name))


def merchant_performance(p: DataFrame) -> DataFrame:
    """Volume, failures, amounts, earlier failures and low balances of each merchant, unrounded."""
    failed, low = F.col("payment_status") == "failed", F.col("estimated_balance_band") == "low"
    return p.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("total_payments"), F.count(F.when(failed, 1)).alias("failed_payments"),
        (money_sum("payment_amount") / F.count(F.lit(1))).alias("avg_payment_amount"),
        F.avg("previous_failure_count").alias("avg_previous_failures"),
        (F.count(F.when(low, 1)) / F.count(F.lit(1))).alias("low_balance_share"),
        (F.count(F.when(failed, 1)) / F.count(F.lit(1))).alias("failure_rate"))


def merchant_outliers(summary: DataFrame, quantile: float = 0.85) -> DataFrame:
    """Flag merchants at or above the exact percentile of both failure rate and volume.

    The thresholds are exact order statistics over the merchant table (one
    row per merchant) joined back as one-row broadcasts.
    """
    th = (exact_quantile(summary, "failure_rate_pct", quantile, "failure_threshold")
          .crossJoin(exact_quantile(summary, "payment_count", quantile, "volume_threshold")))
    j = summary.crossJoin(F.broadcast(th))
    flag = F.when((F.col("failure_rate_pct") >= F.col("failure_threshold"))
                  & (F.col("payment_count") >= F.col("volume_threshold")),
                  "High volume + high failure").otherwise("Normal range")
    return j.select("merchant_id", "failure_rate_pct", "payment_count", "failure_threshold",
                    "volume_threshold", flag.alias("outlier_flag"))


def risky_merchant_pivot(cohorts: DataFrame, top: int = 15) -> DataFrame:
    """Cohort success rates of the merchants with the highest mean cohort failure rate."""
    def band(label):
        return F.max(F.when(F.col("mandate_age_band") == label, F.col("success_rate")))
    g = cohorts.groupBy("merchant_id").agg(
        F.avg(F.lit(100.0) - F.col("success_rate")).alias("avg_failure_rate"),
        F.sum("payment_count").alias("total_payments"),
        band("0-30 days").alias("success_0_30"), band("31-90 days").alias("success_31_90"),
        band("91-365 days").alias("success_91_365"), band("365+ days").alias("success_365_plus"))
    return g.orderBy(F.col("avg_failure_rate").desc(), F.col("total_payments").desc(),
                     F.col("merchant_id").asc_nulls_last()).limit(top)


def merchant_mart(raw: DataFrame) -> DataFrame:
    """Merchant performance mart over staging rows: every raw row counts, copies included."""
    g = (raw.groupBy("merchant_id")
         .agg(F.count(F.lit(1)).alias("total_payments"),
              F.sum(F.when(F.col("payment_status") == "failed", 1).otherwise(0)).cast("long").alias("failed_payments"),
              F.avg("payment_amount").alias("avg_payment_amount"),
              F.avg("previous_failure_count").alias("avg_previous_failure_count"),
              _count_if(F.col("estimated_balance_band") == "low").alias("__low")))
    return g.select("merchant_id", "total_payments", "failed_payments", "avg_payment_amount",
                    "avg_previous_failure_count",
                    (F.col("__low") / F.col("total_payments")).alias("low_balance_share"),
                    (F.col("failed_payments") / F.col("total_payments")).alias("failure_rate"))


def top_merchant_risk(payments: DataFrame, top: int = 5) -> DataFrame:
    """Merchants ranked by failure rate times the log of failed value."""
    g = (payments.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
         .agg(F.count(F.lit(1)).alias("total_payments"),
              _count_if(_failed()).alias("failed_payments"),
              F.coalesce(money_sum(F.when(_failed(), F.col("payment_amount"))), F.lit(0.0)).alias("failed_amount"),
              F.avg("payment_amount").alias("avg_payment_amount")))
    pct = F.lit(100.0) * F.col("failed_payments") / F.col("total_payments")
    g = g.select("merchant_id", "total_payments", "failed_payments", "failed_amount",
                 "avg_payment_amount", pct.alias("failure_rate_pct"),
                 (pct * F.log1p("failed_amount")).alias("risk_score"))
    return _ranked(g, [F.col("risk_score").desc(), F.col("merchant_id").asc()], top)


def _ranked(df: DataFrame, order: list, top: int) -> DataFrame:
    """First ``top`` rows under ``order`` with rank 1..top (top-k, then a window on k rows)."""
    head = df.orderBy(*order).limit(top)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def top_merchants_by_rate(summary: DataFrame, top: int = 10) -> DataFrame:
    r = _ranked(summary, [F.col("failure_rate_pct").desc(), F.col("merchant_id").asc()], top)
    return r.select("rank", "merchant_id", "payment_count", "failure_rate_pct")


def top_merchants_by_volume(summary: DataFrame, top: int = 10) -> DataFrame:
    r = _ranked(summary, [F.col("payment_count").desc(), F.col("merchant_id").asc()], top)
    return r.select("rank", "merchant_id", "payment_count", "failure_rate_pct")


def worst_cohorts(cohorts_dashboard: DataFrame, top: int = 30) -> DataFrame:
    order = [F.col("success_rate").asc(), F.col("payment_count").desc(),
             F.col("merchant_id").asc_nulls_last(), F.col("mandate_age_band").asc_nulls_last()]
    return _ranked(cohorts_dashboard, order, top).select(
        "rank", "merchant_id", "mandate_age_band", "payment_count", "success_rate")


# ---------------------------------------------------------------- customers

CUSTOMER_CATEGORY_ORDER = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def high_risk_customers(payments: DataFrame, min_payments: int = 3) -> DataFrame:
    """Customer risk = failure rate x log10(failures + 1), category on the rounded score."""
    g = (payments.groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("total_payments"),
              _count_if(_failed()).alias("failure_count"),
              F.coalesce(money_sum(F.when(_failed(), F.col("payment_amount"))), F.lit(0.0)).alias("__failed_amt"))
         .where(F.col("total_payments") >= min_payments))
    exact = F.col("failure_count") / F.col("total_payments")
    score = F.round(exact * F.log10(F.col("failure_count") + F.lit(1.0)), 4)
    g = g.select("customer_id", "total_payments", "failure_count",
                 ratio_rounded(F.col("failure_count"), F.col("total_payments"), 4).alias("failure_rate"),
                 F.round("__failed_amt", 2).alias("total_amount_failed"),
                 score.alias("risk_score"))
    cat = (F.when(F.col("risk_score") >= 0.35, "CRITICAL").when(F.col("risk_score") >= 0.20, "HIGH")
           .when(F.col("risk_score") >= 0.08, "MEDIUM").otherwise("LOW"))
    return g.withColumn("risk_category", cat)


def high_risk_customers_ln(payments: DataFrame, min_payments: int = 3) -> DataFrame:
    """Dashboard customer risk: natural log and right-closed category bins, unrounded."""
    g = (payments.groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("total_payments"),
              _count_if(_failed()).alias("failure_count"),
              F.coalesce(money_sum(F.when(_failed(), F.col("payment_amount"))), F.lit(0.0)).alias("total_amount_failed"))
         .where(F.col("total_payments") >= min_payments))
    rate = F.col("failure_count") / F.col("total_payments")
    g = g.select("customer_id", "total_payments", "failure_count", "total_amount_failed",
                 rate.alias("failure_rate"))
    g = g.withColumn("risk_score", F.col("failure_rate") * F.log1p(F.col("failure_count").cast("double")))
    cat = (F.when(F.col("risk_score") <= 0.10, "LOW").when(F.col("risk_score") <= 0.25, "MEDIUM")
           .when(F.col("risk_score") <= 0.50, "HIGH").otherwise("CRITICAL"))
    return g.withColumn("risk_category", cat)


def risk_distribution(customers: DataFrame) -> DataFrame:
    """Customers per risk category; all four categories present, zero-filled."""
    spark = customers.sparkSession
    spine = spark.createDataFrame([(c, i) for i, c in enumerate(CUSTOMER_CATEGORY_ORDER, start=1)],
                                  "risk_category string, category_order int")
    counts = customers.groupBy("risk_category").agg(F.count(F.lit(1)).alias("customer_count"))
    return (spine.join(F.broadcast(counts), "risk_category", "left")
            .select("risk_category", "category_order",
                    F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count")))


def top_customers(customers: DataFrame, top: int = 20) -> DataFrame:
    """Highest-risk customers formatted for an operations report."""
    order = [F.col("risk_score").desc(), F.col("failure_count").desc(),
             F.col("total_amount_failed").desc(), F.col("customer_id").asc_nulls_last()]
    r = _ranked(customers, order, top)
    return r.select(
        "rank", "customer_id", "total_payments", "failure_count",
        F.format_string("%.2f%%", F.round(F.col("failure_rate") * 100.0, 2)).alias("failure_rate_text"),
        F.concat(F.lit("£"), F.format_number("total_amount_failed", 2)).alias("amount_failed_text"),
        "risk_score", "risk_category")


# ---------------------------------------------------------------- segments

def balance_failure(payments: DataFrame) -> DataFrame:
    """Failure rate and amount by balance band and previous-failure count."""
    g = (payments.groupBy("estimated_balance_band", "previous_failure_count")
         .agg(F.count(F.lit(1)).alias("total_payments"),
              money_mean_rounded("payment_amount").alias("avg_payment_amount"),
              _count_if(_failed()).alias("failed_payments")))
    order = (F.when(F.col("estimated_balance_band") == "low", 1)
             .when(F.col("estimated_balance_band") == "medium", 2)
             .when(F.col("estimated_balance_band") == "high", 3).otherwise(4))
    return g.select("estimated_balance_band", "previous_failure_count", order.alias("band_order"),
                    "total_payments", "avg_payment_amount", "failed_payments",
                    ratio_rounded(F.col("failed_payments"), F.col("total_payments"), 4).alias("failure_rate"))


def bank_country_analysis(payments: DataFrame, dashboard: bool = False) -> DataFrame:
    """Per bank country and type: volume, success rate, amount and worst failure weekday.

    One aggregate per (country, type, weekday) followed by one per
    (country, type); the worst day is a ``min_by`` over the weekday rows, so
    no join back is needed.  Report: ties to the earlier weekday, amount
    rounded, null segments kept.  Dashboard: ties to the alphabetically first
    day, amount unrounded, null segments left out.
    """
    src = payments
    if dashboard:
        src = src.where(F.col("bank_country").isNotNull() & F.col("bank_type").isNotNull())
    per_day = (src.groupBy("bank_country", "bank_type", "day_of_week")
               .agg(F.count(F.lit(1)).alias("n"), _count_if(_success()).alias("s"),
                    F.sum(cents("payment_amount")).alias("amt"),
                    _count_if(_failed()).alias("f")))
    if dashboard:
        tie = F.struct(-F.col("f"), F.col("day_of_week"))
    else:
        tie = F.struct(-F.col("f"), F.coalesce(weekday_order("day_of_week"), F.lit(8)), F.col("day_of_week"))
    has_fail = (F.col("f") > 0) & F.col("day_of_week").isNotNull()
    g = per_day.groupBy("bank_country", "bank_type").agg(
        F.sum("n").alias("total_payments"), F.sum("s").alias("__s"), F.sum("amt").alias("__amt"),
        F.min_by(F.when(has_fail, F.col("day_of_week")), F.when(has_fail, tie)).alias("__day"))
    avg_amount = F.col("__amt") / (F.col("total_payments") * F.lit(100.0))
    return g.select("bank_country", "bank_type", "total_payments",
                    ratio_rounded(F.col("__s"), F.col("total_payments"), 2, 100).alias("success_rate"),
                    (avg_amount if dashboard else F.round(avg_amount, 2)).alias("avg_payment_amount"),
                    F.coalesce("__day", F.lit("No failures")).alias("most_common_failure_day"))


def country_type_cube(payments: DataFrame) -> DataFrame:
    """Volume, success rate and amount for every (country, type) level with subtotals."""
    return (payments.cube("bank_country", "bank_type")
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.count(F.lit(1)).alias("total_payments"),
                 F.avg(F.when(_success(), 1.0).otherwise(0.0)).alias("success_rate"),
                 F.avg("payment_amount").alias("avg_payment_amount"))
            .select("bank_country", "bank_type", "grouping_level", "total_payments",
                    "success_rate", "avg_payment_amount"))


def country_summary(payments: DataFrame) -> DataFrame:
    g = (payments.where(F.col("bank_country").isNotNull()).groupBy("bank_country")
         .agg(F.count(F.lit(1)).alias("total_payments"),
              F.avg(F.when(_success(), 1.0).otherwise(0.0)).alias("success_rate"),
              F.avg("payment_amount").alias("avg_payment_amount")))
    return g.select("bank_country", "total_payments", "success_rate",
                    (F.col("success_rate") * 100.0).alias("success_rate_pct"), "avg_payment_amount")


def country_failures(payments: DataFrame) -> DataFrame:
    return (payments.where(_failed() & F.col("bank_country").isNotNull())
            .groupBy("bank_country")
            .agg(F.count(F.lit(1)).alias("failed_payments"),
                 money_sum("payment_amount").alias("failed_amount")))


# ---------------------------------------------------------------- calendar

def dow_week_heatmap(payments: DataFrame) -> DataFrame:
    """Weekday x week-of-month grid of success rate, seven rows Monday..Sunday."""
    spark = payments.sparkSession
    week = F.floor((F.col("payment_day_of_month") - 1) / 7) + 1
    src = payments.where(F.col("payment_day_of_month").isNotNull()
                         & F.col("day_of_week").isin(*WEEKDAYS))
    ok = F.when(_success(), 100.0).otherwise(0.0)
    g = src.groupBy("day_of_week").agg(
        *[F.avg(F.when(week == k, ok)).alias(f"week_{k}") for k in range(1, 5)])
    spine = spark.createDataFrame([(d, i) for i, d in enumerate(WEEKDAYS, start=1)],
                                  "day_of_week string, day_index int")
    return (spine.join(F.broadcast(g), "day_of_week", "left")
            .select("day_of_week", "day_index", "week_1", "week_2", "week_3", "week_4"))


def day_of_month_success(payments: DataFrame) -> DataFrame:
    g = (payments.where(F.col("payment_day_of_month").isNotNull())
         .groupBy("payment_day_of_month")
         .agg(F.count(F.lit(1)).alias("payment_count"),
              F.avg(F.when(_success(), 1.0).otherwise(0.0)).alias("success_rate")))
    return g.select("payment_day_of_month", "payment_count", "success_rate",
                    (F.col("success_rate") * 100.0).alias("success_rate_pct"))


def worst_days(payments: DataFrame, top: int = 5) -> DataFrame:
    """Failures per day of month; the ``top`` days with most failures are labelled."""
    g = (payments.where(F.col("payment_day_of_month").isNotNull())
         .groupBy("payment_day_of_month")
         .agg(_count_if(_failed()).alias("failed_payments"),
              F.count(F.lit(1)).alias("total_payments")))
    # At most 31 rows: the window over the whole day table is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("failed_payments").desc(),
                                              F.col("payment_day_of_month").asc()))
    return g.select("payment_day_of_month", "failed_payments", "total_payments",
                    F.when(rank <= top, "Worst 5 days" if top == 5 else f"Worst {top} days")
                    .otherwise("Other days").alias("risk_group"))


# ---------------------------------------------------------------- mandate age

def mandate_age_impact(payments: DataFrame) -> DataFrame:
    b = mandate_age_bin("mandate_age_days")
    g = (payments.where(b.isNotNull()).groupBy(b.alias("mandate_age_bin"))
         .agg(F.count(F.lit(1)).alias("payment_count"),
              F.avg(F.when(_failed(), 100.0).otherwise(0.0)).alias("failure_rate_pct"),
              F.avg(F.when(_success(), 100.0).otherwise(0.0)).alias("success_rate_pct")))
    return g


def band_failure_rate(payments: DataFrame) -> DataFrame:
    b = mandate_band_model("mandate_age_days")
    return (payments.where(b.isNotNull()).groupBy(b.alias("mandate_age_band"))
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.avg(F.when(_failed(), 100.0).otherwise(0.0)).alias("failure_rate_pct")))


def new_mandate_multiplier(payments: DataFrame) -> DataFrame:
    age = F.col("mandate_age_days")
    fail = F.when(_failed(), 100.0).otherwise(0.0)
    g = payments.agg(F.avg(F.when(age < 30, fail)).alias("new_mandate_failure_pct"),
                     F.avg(F.when(age >= 365, fail)).alias("mature_mandate_failure_pct"))
    return g.select("new_mandate_failure_pct", "mature_mandate_failure_pct",
                    safe_div(F.col("new_mandate_failure_pct"),
                             F.col("mature_mandate_failure_pct")).alias("failure_multiplier"))


# ---------------------------------------------------------------- headline

def executive_kpis(payments: DataFrame) -> DataFrame:
    g = payments.agg(*_outcome_counts(),
                     F.coalesce(money_sum(F.when(_failed(), F.col("payment_amount"))), F.lit(0.0)).alias("failed_amount"))
    total = F.col("total_payments")
    return g.select(
        "total_payments", "successful_payments", "failed_payments",
        safe_div(F.col("successful_payments") * 100.0, total).alias("success_rate_pct"),
        safe_div(F.col("failed_payments") * 100.0, total).alias("failure_rate_pct"),
        "failed_amount",
        (F.col("failed_amount") * RECOVERY_RATE).alias("recovered_amount"),
        (F.col("failed_amount") * RECOVERY_MULTIPLIER).alias("recovery_exposure"))


def signal_bands(payments: DataFrame, low: float = 0.11, high: float = 0.19) -> DataFrame:
    """Failure signal check: repeat failers fail more, overall rate within the band."""
    fail = F.when(_failed(), 1.0).otherwise(0.0)
    pfc = F.col("previous_failure_count")
    g = payments.agg(F.avg(fail).alias("overall_failure_rate"),
                     F.avg(F.when(pfc > 2, fail)).alias("failure_rate_many_failures"),
                     F.avg(F.when(pfc == 0, fail)).alias("failure_rate_no_failures"))
    return g.select(
        "overall_failure_rate", "failure_rate_many_failures", "failure_rate_no_failures",
        F.coalesce(F.col("failure_rate_many_failures") > F.col("failure_rate_no_failures"),
                   F.lit(False)).alias("signal_ok"),
        F.coalesce(F.col("overall_failure_rate").between(low, high), F.lit(False)).alias("rate_in_band"))


# ---------------------------------------------------------------- monitoring

def monthly_distinct_counts(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and merchants per month (HyperLogLog++)."""
    return (payments.groupBy(year_month("payment_date").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers"),
                 F.approx_count_distinct("merchant_id", rsd).alias("merchants")))


def amount_quantiles(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate amount quantiles per bank country (values taken from the data)."""
    qs = [0.25, 0.5, 0.75, 0.95, 0.99]
    g = payments.groupBy("bank_country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("payment_amount", qs, accuracy).alias("__q"))
    return g.select("bank_country", "n", *[F.col("__q")[i].alias(name) for i, name in
                                           enumerate(["p25", "p50", "p75", "p95", "p99"])])


def outcome_flags(payments: DataFrame) -> DataFrame:
    """Per payment: success and failure indicators, failed amount and month."""
    return payments.select(
        "payment_id", F.when(_success(), 1).otherwise(0).alias("is_success"),
        F.when(_failed(), 1).otherwise(0).alias("is_failed"),
        F.when(_failed(), F.col("payment_amount")).otherwise(F.lit(0.0)).alias("failed_amount"),
        year_month("payment_date").alias("year_month"))


def country_type_summary(payments: DataFrame) -> DataFrame:
    """Volume, success rate and average amount per bank country and type (null segments left out)."""
    return (payments.where(F.col("bank_country").isNotNull() & F.col("bank_type").isNotNull())
            .groupBy("bank_country", "bank_type")
            .agg(F.count(F.lit(1)).alias("total_payments"),
                 F.avg(F.when(_success(), 1.0).otherwise(0.0)).alias("success_rate"),
                 F.avg("payment_amount").alias("avg_payment_amount")))


def analysis_row_counts(results: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named analysis, one row per analysis."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("analysis_name"), "row_count")
             for name, df in results.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
