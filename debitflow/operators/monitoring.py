"""Watching data and models over time: drift, calibration, and what a fixed review budget finds.

Distances between two distributions come from running sums over distinct
values, cut into ranges of values, so that no task holds an attribute, a month
or a model.  Top rows of a group are picked with a row-number limit, which
Spark applies in every task before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debitflow.functions.columns import money_sum, year_month
from debitflow.operators import metrics as M
from debitflow.operators.cleaning import WORKFLOW_DEFAULTS
from debitflow.operators.ordering import prefix_sums
from debitflow.operators.scoring import rule_probability
from debitflow.session import cut_lineage

NUMBERS = ("payment_amount", "payment_day_of_month", "mandate_age_days", "previous_failure_count",
           "days_since_last_success")
WORDS = ("currency", "day_of_week", "bank_country", "bank_type", "estimated_balance_band", "payment_type",
         "payment_status")
#: Payments that reviewers can look at in a month.
REVIEWS = 50


def _share(part: Column | str, whole: str) -> Column:
    """``part`` / ``whole``, null where ``whole`` is 0."""
    return (F.col(part) if isinstance(part, str) else part) / F.nullif(F.col(whole), F.lit(0))


def greatest_gap(counts: DataFrame, group: list[str], key: str, name: str) -> DataFrame:
    """Greatest difference between the shares of ``a`` and of ``b`` up to any ``key``, for each group.

    ``counts`` has one row per group and key with the counts ``a`` and ``b``.
    The gap is null where either has none.
    """
    totals = counts.groupBy(*group).agg(F.sum("a").alias("n_a"), F.sum("b").alias("n_b"))
    gap = F.abs(_share("cum_a", "n_a") - _share("cum_b", "n_b"))
    return prefix_sums(counts, group, key, ["a", "b"]).join(totals, group).groupBy(*group).agg(F.max(gap).alias(name))


def feature_drift(payments: DataFrame) -> DataFrame:
    """How far each attribute moved between the payments of the ``split`` parts train and test.

    Numbers: the greatest gap between both parts' cumulative shares.  Words:
    half the sum of all differences between their shares.
    """
    attributes = [F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("number"),
                           F.lit(None).cast("string").alias("word")) for c in NUMBERS]
    attributes += [F.struct(F.lit(c).alias("attribute"), F.lit(None).cast("double").alias("number"),
                            F.col(c).alias("word")) for c in WORDS]
    counts = cut_lineage(payments.select("split", F.explode(F.array(*attributes)).alias("v"))
                         .groupBy("v.attribute", "v.number", "v.word").agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("a"), F.count(F.when(F.col("split") == "test", 1)).alias("b")))
    known = F.col("number").isNotNull() | F.col("word").isNotNull()
    parts = counts.groupBy("attribute").agg(
        *[F.sum(x).alias(f"all_{x}") for x in ("a", "b")],
        *[F.coalesce(F.sum(F.when(known, F.col(x))), F.lit(0)).alias(f"n_{x}") for x in ("a", "b")])
    numbers = greatest_gap(counts.where("number is not null"), ["attribute"], "number", "drift")
    words = counts.where("word is not null").join(parts, "attribute").groupBy("attribute").agg(
        (F.sum(F.abs(_share("a", "n_a") - _share("b", "n_b"))) / 2).alias("drift"))
    spine = payments.sparkSession.createDataFrame([(c,) for c in (*NUMBERS, *WORDS)], "attribute string")
    return spine.join(parts, "attribute", "left").join(numbers.unionByName(words), "attribute", "left").select(
        "attribute", (1 - _share("n_a", "all_a")).alias("missing_baseline"),
        (1 - _share("n_b", "all_b")).alias("missing_recent"), "drift")


def failure_alerts(payments: DataFrame, least: float = 3.0) -> DataFrame:
    """Months in which a merchant's payments fail far more often than in its earlier months.

    ``z_score`` is how many standard deviations the failures lie above what the
    merchant's earlier share would give.
    """
    months = payments.where(F.col("merchant_id").isNotNull()).groupBy(
        "merchant_id", year_month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.count(F.when(F.col("payment_status") == "failed", 1)).alias("failed"))
    # One row per merchant and month: the window of a merchant is bounded by the calendar.
    before = Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rated = months.withColumn("expected_rate", F.sum("failed").over(before) / F.sum("payments").over(before))
    expected = F.col("payments") * F.col("expected_rate")
    spread = F.sqrt(expected * (1 - F.col("expected_rate")))
    z = F.when(spread > 0, F.round((F.col("failed") - expected) / F.nullif(spread, F.lit(0.0)), 6))
    return rated.withColumn("z_score", z).withColumn("alert", F.coalesce(F.col("z_score") >= least, F.lit(False)))


def _first(group: list[str], order: list[Column], most: int) -> Column:
    return F.row_number().over(Window.partitionBy(*group).orderBy(*order)) <= most


def scored_payments(scored: DataFrame, payments: DataFrame) -> DataFrame:
    """Scored payments of every model version with what the scoring rule reads of them."""
    return M.evaluation_rows(scored, payments, None, keep=(
        "payment_date", "payment_amount", "previous_failure_count", "estimated_balance_band", "days_since_last_success"))


def champion_challenger(rows: DataFrame, reviews: int = REVIEWS) -> DataFrame:
    """Failures that each model and the scoring rule catch with ``reviews`` reviews a month.

    ``rows`` are ``scored_payments``.  Each scorer reviews the payments of the
    greatest expected loss.
    """
    filled = rows.select(*[F.coalesce(c, F.lit(WORKFLOW_DEFAULTS[c])).alias(c) if c in WORKFLOW_DEFAULTS else F.col(c)
                           for c in rows.columns])
    both = filled.select("model_version", "payment_id", "y", "amount", year_month("payment_date").alias("month"),
                         F.explode(F.array(*[F.struct(F.lit(name).alias("scorer"), p.alias("p")) for name, p in (
                             ("model", F.col("p")), ("rule", rule_probability(F.weekday("payment_date") == 0)))])).alias("s"))
    order = [(F.col("s.p") * F.col("amount")).desc(), F.col("payment_id").asc()]
    reviewed = both.select("*", "s.scorer", _first(["model_version", "month", "s.scorer"], order, reviews).alias("seen"))
    failed = F.col("y") == 1
    caught = reviewed.where("seen").groupBy("model_version", "scorer").agg(
        F.count(F.lit(1)).alias("reviewed"), F.count(F.when(failed, 1)).alias("failures_caught"),
        F.coalesce(money_sum(F.when(failed, F.col("amount"))), F.lit(0.0)).alias("value_caught"))
    failures = rows.groupBy("model_version").agg(F.count(F.when(failed, 1)).alias("failures"))
    return caught.join(failures, "model_version").select(
        *caught.columns, _share("failures_caught", "failures").alias("failure_share_caught"))


def model_monitoring(rows: DataFrame, reviews: int = REVIEWS) -> DataFrame:
    """Calibration, ranking quality and score shift of every model version in every month.

    ``rows`` are ``scored_payments``, stored, as several figures read them.  The
    shift compares a month's scores with those of the version's first month.
    """
    key = ["model_version", "month"]
    rows = rows.withColumn("month", year_month("payment_date"))
    order = [F.col("p").desc(), F.col("payment_id").asc()]
    found = rows.select(*key, "y", _first(key, order, reviews).alias("seen")).where("seen").groupBy(*key).agg(
        F.sum("y").alias("found"))
    months = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("failures"),
                                    F.avg("p").alias("mean_probability"))
    scores = cut_lineage(rows.groupBy(*key, "p").agg(F.count(F.lit(1)).alias("n")))
    firsts = scores.groupBy("model_version").agg(F.min("month").alias("first"))
    first = scores.join(firsts, "model_version").where(F.col("month") == F.col("first")).select("model_version", "p", "n")
    # The first month's distinct scores stand beside every month's own.
    others = months.select(*key).join(first, "model_version").select(*key, "p", F.lit(0).alias("a"), F.col("n").alias("b"))
    pairs = cut_lineage(scores.select(*key, "p", F.col("n").alias("a"), F.lit(0).alias("b")).unionByName(others)
                        .groupBy(*key, "p").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    precision = M.average_precision(rows.select(F.struct(*key).alias("model_version"), "y", "p")).select(
        "model_version.*", "average_precision")
    return (months.join(found, key).join(precision, key).join(greatest_gap(pairs, key, "p", "score_shift"), key).select(
        *key, "n", (F.col("failures") / F.col("n")).alias("failure_rate"), "mean_probability",
        (F.col("mean_probability") - F.col("failures") / F.col("n")).alias("calibration_gap"), "average_precision",
        _share("found", "failures").alias("recall_at_capacity"), "score_shift"))
