"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitflow.session import cut_lineage


#: Links per task; every task of a small table would leave files of its own in each shuffle.
TASK_LINKS = 200_000


def tasks_for(n_rows: int) -> int:
    """Number of tasks for rows of a few numbers each."""
    return n_rows // TASK_LINKS + 1


def _contract(links: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Link neighbours of each node to the smallest of them: the larger ones, or the smaller ones and the node."""
    if larger:
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ways = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = ways.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    met = ways.join(least, "a")
    if larger:
        out = met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = met.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return out.where("a != b").coalesce(tasks).distinct().coalesce(tasks)


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable) for every node of ``links``.

    ``links`` has columns a and b.  Rows that link a node to itself or hold a
    null count for nothing; without links the result is empty.  Every pass writes its
    links to the checkpoint folder; paths halve at least every other pass.
    """
    links = cut_lineage(links.select("a", "b").where("a != b"))
    tasks = tasks_for(links.count())
    links = links.coalesce(tasks)
    state = None
    while True:
        links = cut_lineage(_contract(_contract(links, True, tasks), False, tasks))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
