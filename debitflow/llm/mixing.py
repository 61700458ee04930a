"""Mix sources to target weights by entropy balancing.

Each document gets a rate, the number of times it enters the mix.  Of all
rates that meet a source's token target and stay below the cap, those closest
to one in relative entropy are exp(tilt * size), cut at the cap.  The tilts
solve a convex dual, here by Newton steps over counts of documents per source
and size.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debitflow.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 12
#: Offsets tried at once, and how often the range between two of them is tried again.
TRIES = 24
ZOOMS = 4
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``totals`` (key, source, source_size) with a token target per source.

    Sources in code-point order, null last, take the weights in turn.  They
    share ``TOTAL_SHARE`` of all tokens by weight; no target exceeds
    ``MOST_COPIES`` times its source, and what is over is shared again by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    totals = totals.withColumn("place", F.row_number().over(in_order) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1))
    # Sources fill up in order of the level (target per weight) at which they reach their cap.
    everything = Window.partitionBy()
    filled = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    most = MOST_COPIES * F.col("source_size")
    levels = (totals.withColumn("full_at", most / F.col("weight"))
              .withColumn("left", TOTAL_SHARE * F.sum("source_size").over(everything)
                          - F.coalesce(F.sum(most).over(filled), F.lit(0)))
              .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
              .withColumn("level", F.min(F.when(F.col("left") <= F.col("full_at") * F.col("open"),
                                                F.struct("full_at", "place", (F.col("left") / F.col("open")).alias("at"))))
                          .over(everything).getField("at")))
    return levels.select("key", "source", "source_size", F.least(
        most.cast("double"), F.coalesce("level", F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _rate(size: Column, tilt: Column) -> Column:
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(tilt * size, F.lit(1.0))))


def _tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Columns key and tilt (per mean document size) that meet the targets."""
    state = targets.select("key", "target", F.lit(0.0).alias("tilt"))
    for _ in range(NEWTON_STEPS):
        rate = _rate(F.col("relative"), F.col("tilt"))
        moved = sizes.join(state, "key").groupBy("key", "target", "tilt").agg(
            F.sum(rate * F.col("tokens") * F.col("docs")).alias("taken"),
            F.sum(F.when(rate < MOST_COPIES, rate * F.col("tokens") * F.col("relative") * F.col("docs"))
                  .otherwise(0.0)).alias("slope"))
        step = F.when(F.col("slope") > 0, (F.col("target") - F.col("taken")) / F.col("slope")).otherwise(0.0)
        step = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step))
        state = cut_lineage(moved.select("key", "target", (F.col("tilt") + step).alias("tilt")))
    return state.select("key", F.round("tilt", 9).alias("tilt"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Columns doc_id, size, source_size, target, taken and copies, one row per row of ``docs``.

    size counts the words of a text (0 for null or empty texts), taken is size
    times copies.  A document has a fixed draw from its id and size, so reruns
    agree; one offset per source, found by trying a grid over all documents,
    brings the rounded copies to the target within about a document.  A null
    source is a source of its own.
    """
    source = F.col(source_col).cast("string")
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), source.alias("source"),
        F.when(source.isNull(), "none").otherwise(F.concat(F.lit("="), source)).alias("key"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = cut_lineage(sized.groupBy("key", "source").agg(
        F.sum("size").alias("source_size"), F.avg("size").alias("mean")))
    targets = cut_lineage(source_targets(totals, weights).join(totals.select("key", "mean"), "key"))
    sizes = cut_lineage(sized.where("size > 0").groupBy("key", F.col("size").alias("tokens"))
                        .agg(F.count("*").alias("docs")).join(totals.select("key", "mean"), "key")
                        .withColumn("relative", F.col("tokens") / F.col("mean")).drop("mean"))
    plan = targets.drop("source").join(_tilts(sizes, targets), "key", "left").withColumns({
        "tilt": F.coalesce("tilt", F.lit(0.0)),
        "low": F.lit(-float(MOST_COPIES)), "high": F.lit(float(MOST_COPIES))})

    draw = F.pmod(F.xxhash64("doc_id", "size", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    rate = _rate(F.col("size") / F.col("mean"), F.col("tilt"))

    def copies(offset: Column) -> Column:
        return F.least(F.lit(MOST_COPIES), F.floor(
            F.least(F.lit(float(MOST_COPIES)), F.greatest(F.lit(0.0), rate + offset)) + draw)).cast("int")

    def at(i: int) -> Column:
        return F.col("low") + (F.col("high") - F.col("low")) * (i / TRIES)

    documents = sized.where("size > 0").select("key", "doc_id", "size")
    for _ in range(ZOOMS):
        tried = documents.join(plan, "key").groupBy("key").agg(
            *(F.sum(copies(at(i)) * F.col("size")).alias(f"taken_{i}") for i in range(TRIES + 1)))
        best = F.array_min(F.array(*(
            F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")), F.abs(at(i)), at(i).alias("offset"))
            for i in range(TRIES + 1)))).getField("offset")
        width = (F.col("high") - F.col("low")) / TRIES
        plan = cut_lineage(plan.join(tried, "key", "left").select(
            "key", "source_size", "target", "tilt", "mean", F.coalesce(best, F.lit(0.0)).alias("best"),
            width.alias("width")).withColumns({
                "low": F.col("best") - F.col("width"), "high": F.col("best") + F.col("width")}).drop("width"))
    return (sized.join(plan, "key")
            .withColumn("copies", F.when(F.col("size") > 0, copies(F.col("best"))).otherwise(0))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))
