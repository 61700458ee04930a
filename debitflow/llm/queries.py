"""Ready-made queries: each takes ``(spark, source_dir)`` and returns a DataFrame over whole tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.llm import (
    backoff, decontaminate, licenses, manifest, mixing, near_copies, neighbours, pages, passages, repetition, warc, whitening)
from debitflow.session import checkpoint_dir

#: Documents with at least this score count as good.
GOOD = 0.7


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repetition_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition measures and the keep verdict of every document."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return repetition.measure_repetition(docs).select("doc_id", "repetition.*")


def near_copy_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingle-set size and group of near copies of every document."""
    return near_copies.near_copy_groups(table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is a passage of an earlier one, and the digest of what remains."""
    return passages.remove_repeated_passages(table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts every document."""
    return backoff.backoff_scores(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often every document enters a training mix with weighted sources."""
    return mixing.mix_sources(table(spark, source_dir, "documents"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices of every document."""
    return licenses.find_licenses(table(spark, source_dir, "documents"))


def archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to web archives in the shared folder and read all records back."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    return warc.read_archives(warc.write_archives(table(spark, source_dir, "pages"), folder), folder)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_text(table(spark, source_dir, "pages"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merkle proof of every document, checked again after a pretended change to some of them.

    Where 7 divides the CRC-32 of the id, the check pretends that n_chars has
    grown by one; those documents no longer lead to the root.
    """
    def leaf(n_chars):
        return manifest.leaf_digest("doc_id", "source", "lang", n_chars, "text")

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = table(spark, source_dir, "documents").select(
        "doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
        F.when(changed & F.col("n_chars").isNotNull(), leaf(F.col("n_chars") + 1)).alias("changed"))
    proved = manifest.add_proofs(leaves, "lang", "doc_id", "leaf").withColumn(
        "folded", manifest.fold(F.coalesce("changed", "leaf"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda x: F.concat(x["before"], x["after"])), "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding on its leading principal components, each of unit variance."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    rows, found = whitening.whiten(vectors)
    shares = F.array(*[F.lit(float(v / found.total)) for v in found.values]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "i").alias("explained"), F.lit(found.identity_error).alias("identity_error"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document by vote of labelled ones; a quarter of all ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    labels = table(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = neighbours.score_texts(docs, neighbours.fit_voters(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
