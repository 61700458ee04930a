"""Model evaluation as aggregates over (model_version, y, p, amount) rows.

Curve metrics (ROC, PR, average precision, ROC-AUC) work on one row per
distinct score: counts of failed and successful payments at that score, and
cumulative counts from the highest score down computed with a bucketed
prefix sum, so no single task orders all scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debitflow.functions.columns import div_or_zero, mandate_band_model, safe_div
from debitflow.operators.ordering import prefix_sums, with_global_position
from debitflow.schema import DECISION_THRESHOLD, RECOVERY_MULTIPLIER

DEFAULT_VERSION = "gbt-2025.11"


def evaluation_rows(scored: DataFrame, payments: DataFrame,
                    version: str | None = DEFAULT_VERSION, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scored rows of one version (or all when None) joined to their cleaned payment, with its columns ``keep``."""
    s = scored if version is None else scored.where(F.col("model_version") == version)
    s = s.where(F.col("risk_probability").isNotNull()).select("payment_id", "model_version",
                                                               F.col("risk_probability").alias("p"))
    pay = payments.select("payment_id", F.when(F.col("payment_status") == "failed", 1).otherwise(0).alias("y"),
                          F.col("payment_amount").alias("amount"), "bank_country", "mandate_age_days", *keep)
    return s.join(pay, "payment_id")


def score_table(rows: DataFrame) -> DataFrame:
    """Per version and distinct score (descending): pos, neg and cumulative tp, fp at p >= score."""
    per = rows.groupBy("model_version", "p").agg(
        F.sum("y").cast("long").alias("pos"), F.sum(1 - F.col("y")).cast("long").alias("neg"))
    per = per.withColumn("__key", -F.col("p"))
    cum = prefix_sums(per, ["model_version"], "__key", ["pos", "neg"])
    totals = per.groupBy("model_version").agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return (cum.join(totals, "model_version")
            .select("model_version", "p", "pos", "neg", F.col("cum_pos").alias("tp"),
                    F.col("cum_neg").alias("fp"), "n_pos", "n_neg"))


def of_version(metrics: DataFrame, version: str, empty: dict) -> DataFrame:
    """The one row of ``version``; ``empty`` fills it when the version has no scored payment."""
    wanted = metrics.sparkSession.range(1).select(F.lit(version).alias("model_version"))
    row = wanted.join(metrics, "model_version", "left")
    return row.fillna(empty) if empty else row


def roc_auc(rows: DataFrame) -> DataFrame:
    """P, N and the probability that a failed payment outranks a successful one (ties half)."""
    t = score_table(rows)
    # Negatives strictly below a score = N - fp (fp counts negatives at or above it).
    g = t.groupBy("model_version").agg(
        F.first("n_pos").alias("positives"), F.first("n_neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("n_neg") - F.col("fp") + 0.5 * F.col("neg"))).alias("__u"))
    return g.select("model_version", "positives", "negatives",
                    (F.col("__u") / F.nullif(F.col("positives") * F.col("negatives"), F.lit(0)))
                    .alias("roc_auc"))


def average_precision(rows: DataFrame) -> DataFrame:
    t = score_table(rows)
    g = t.groupBy("model_version").agg(
        F.first("n_pos").alias("__npos"),
        F.sum(F.col("pos") / F.nullif(F.col("n_pos"), F.lit(0)) * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("__ap"))
    return g.select("model_version", F.when(F.col("__npos") > 0, F.col("__ap")).alias("average_precision"))


def roc_curve(rows: DataFrame) -> DataFrame:
    t = score_table(rows)
    pts = t.select(F.col("p").alias("threshold"), safe_div(F.col("fp"), F.col("n_neg")).alias("fpr"),
                   safe_div(F.col("tp"), F.col("n_pos")).alias("tpr"))
    totals = t.agg(F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"))
    origin = totals.select(
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("n_neg") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("n_pos") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(pts)


def pr_curve(rows: DataFrame) -> DataFrame:
    t = score_table(rows)
    return t.select(F.col("p").alias("threshold"),
                    (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                    safe_div(F.col("tp"), F.col("n_pos")).alias("recall"))


def threshold_metrics(rows: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    pred = F.col("p") >= threshold
    y = F.col("y") == 1
    g = rows.groupBy("model_version").agg(
        F.count(F.when(y & pred, 1)).alias("tp"), F.count(F.when(~y & pred, 1)).alias("fp"),
        F.count(F.when(y & ~pred, 1)).alias("fn"), F.count(F.when(~y & ~pred, 1)).alias("tn"))
    precision = div_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = div_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))
    g = g.select("model_version", F.lit(float(threshold)).alias("threshold"), "tp", "fp", "fn", "tn",
                 precision.alias("precision"), recall.alias("recall"))
    return g.select("*", div_or_zero(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")).alias("f1"),
                    div_or_zero(F.col("tp") + F.col("tn"),
                                F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("accuracy"))


def confusion(rows: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    spark = rows.sparkSession
    spine = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "actual int, predicted int")
    counts = rows.groupBy(F.col("y").cast("int").alias("actual"),
                          F.when(F.col("p") >= threshold, 1).otherwise(0).alias("predicted")).count()
    return (spine.join(F.broadcast(counts), ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


NO_OUTCOMES = dict.fromkeys(("tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy"), 0)


def class_report(metrics: DataFrame) -> DataFrame:
    """Per-class rows from the row of ``threshold_metrics``."""
    m = metrics
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    p1, r1 = div_or_zero(F.col("tp"), F.col("tp") + F.col("fp")), div_or_zero(F.col("tp"), s1)
    p0, r0 = div_or_zero(F.col("tn"), F.col("tn") + F.col("fn")), div_or_zero(F.col("tn"), s0)
    f1 = div_or_zero(2 * p1 * r1, p1 + r1)
    f0 = div_or_zero(2 * p0 * r0, p0 + r0)
    acc = div_or_zero(F.col("tp") + F.col("tn"), n)

    def row(label, p, r, f, support):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))
    rows_ = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", div_or_zero(p0 * s0 + p1 * s1, n), div_or_zero(r0 * s0 + r1 * s1, n),
            div_or_zero(f0 * s0 + f1 * s1, n), n),
        row("accuracy", F.lit(None), F.lit(None), acc, n))
    return m.select(F.explode(rows_).alias("r")).select("r.*")


def revenue_at_risk(rows: DataFrame, threshold: float = DECISION_THRESHOLD,
                    multiplier: float = RECOVERY_MULTIPLIER) -> DataFrame:
    caught = F.sum(F.when((F.col("y") == 1) & (F.col("p") >= threshold), F.col("amount")))
    g = rows.groupBy("model_version").agg(F.count(F.lit(1)).alias("n"),
                                          F.coalesce(caught, F.lit(0.0)).alias("caught_value"))
    return g.select("model_version", "n", "caught_value",
                    F.coalesce(F.col("caught_value") * multiplier / F.nullif(F.col("n"), F.lit(0)) * 1000.0,
                               F.lit(0.0)).alias("revenue_at_risk_per_1000"))


# Scenario assumptions of the monthly benefit estimate.
SCENARIO = {"transactions": 1_000_000.0, "value": 150.0, "loss_rate": 0.0017, "fp_cost": 3.0}
# Cost assumptions of the return-on-investment projection.
ONE_TIME_COST = 120_000.0
MONTHLY_COST = 15_000.0


def financial_impact(metrics: DataFrame) -> DataFrame:
    cases = SCENARIO["transactions"] * SCENARIO["loss_rate"]
    tp = F.lit(cases) * F.col("recall")
    prec = F.nullif(F.col("precision"), F.lit(0.0))
    pp = tp / prec
    fp = pp - tp
    return metrics.select(
        F.lit(cases).alias("high_risk_cases"), F.lit(cases * SCENARIO["value"]).alias("gross_exposure"),
        tp.alias("true_positives"), (tp * SCENARIO["value"]).alias("revenue_protected"),
        pp.alias("predicted_positives"), fp.alias("false_positives"),
        (fp * SCENARIO["fp_cost"]).alias("false_positive_cost"),
        (tp * SCENARIO["value"] - fp * SCENARIO["fp_cost"]).alias("net_monthly_benefit"))


def roi(impact: DataFrame, months: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    m = impact.select("net_monthly_benefit",
                      F.explode(F.array(*[F.lit(x) for x in months])).alias("months"))
    gross = F.col("net_monthly_benefit") * F.col("months")
    cost = F.lit(ONE_TIME_COST) + F.lit(MONTHLY_COST) * F.col("months")
    return m.select(F.col("months").cast("int").alias("months"), gross.alias("gross_benefit"),
                    cost.cast("double").alias("total_cost"), (gross - cost).alias("net_value"),
                    (F.lit(100.0) * (gross - cost) / cost).alias("roi_pct"))


def model_comparison(rows: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    auc = roc_auc(rows).select("model_version", "roc_auc")
    ap = average_precision(rows)
    tm = threshold_metrics(rows, threshold)
    return (tm.join(auc, "model_version").join(ap, "model_version")
            .select("model_version", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
                    "roc_auc", "average_precision", "precision", "recall", "f1"))


def _amount_band():
    a = F.col("amount")
    return (F.when(a < 50, "<50").when(a < 200, "50-200").when(a < 500, "200-500").otherwise(">500"))


def by_segment(rows: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    seg = rows.select("y", "p", F.explode(F.array(
        F.struct(F.lit("bank_country").alias("t"), F.col("bank_country").alias("v")),
        F.struct(F.lit("amount_band").alias("t"), _amount_band().alias("v")),
        F.struct(F.lit("mandate_band").alias("t"), mandate_band_model("mandate_age_days").alias("v")),
    )).alias("s"))
    pred = F.col("p") >= threshold
    y = F.col("y") == 1
    g = seg.groupBy(F.col("s.t").alias("segment_type"), F.col("s.v").alias("segment_value")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").cast("long").alias("positives"),
        F.avg("p").alias("mean_probability"),
        F.count(F.when(y & pred, 1)).alias("__tp"), F.count(F.when(pred, 1)).alias("__pp"))
    return g.select("segment_type", "segment_value", "n", "positives",
                    (F.col("positives") / F.col("n")).alias("failure_rate"), "mean_probability",
                    div_or_zero(F.col("__tp"), F.col("__pp")).alias("precision"),
                    div_or_zero(F.col("__tp"), F.col("positives")).alias("recall"))


def score_deciles(rows: DataFrame) -> DataFrame:
    """Ten equal-count bands by score (ties by payment_id) with failure rate and cumulative recall."""
    ranked = with_global_position(rows.select("payment_id", "y", "p"),
                                  [F.col("p").desc(), F.col("payment_id").asc()], "r")
    n = rows.agg(F.count(F.lit(1)).alias("__n"), F.sum("y").alias("__npos"))
    d = ranked.crossJoin(F.broadcast(n)).withColumn("decile", F.ceil(10 * F.col("r") / F.col("__n")).cast("int"))
    g = d.groupBy("decile").agg(F.count(F.lit(1)).alias("n"), F.min("p").alias("min_probability"),
                                F.max("p").alias("max_probability"),
                                F.sum("y").cast("long").alias("positives"), F.first("__npos").alias("__npos"))
    # At most ten rows: the running window over deciles is bounded.
    cum = F.sum("positives").over(Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0))
    return g.select("decile", "n", "min_probability", "max_probability", "positives",
                    (F.col("positives") / F.col("n")).alias("failure_rate"),
                    (cum / F.nullif(F.col("__npos"), F.lit(0))).alias("cumulative_recall"))


def metrics_long(comparison: DataFrame) -> DataFrame:
    """Model comparison as (model_version, metric, value) rows for reporting."""
    return comparison.select("model_version", F.col("n").cast("double").alias("n"), "roc_auc",
                             "average_precision", "precision", "recall", "f1").unpivot(
        "model_version", ["n", "roc_auc", "average_precision", "precision", "recall", "f1"], "metric", "value")
