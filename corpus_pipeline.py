"""From raw documents to a training mix: filter, deduplicate, decontaminate and weigh.

Each stage takes ``(spark, docs, source_dir)``.  ``run`` stores what a stage
returns as Parquet in the shared checkpoint folder and reads it for the next,
so a lost executor or a restart never repeats earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.llm.decontaminate import without_leaks
from debitflow.llm.mixing import mix_sources
from debitflow.llm.near_copies import keep_one_of_each_group
from debitflow.llm.passages import without_repeated_passages
from debitflow.llm.repetition import keep_good
from debitflow.session import checkpoint_dir


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; n_chars follows the text."""
    return without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def decontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """How often each remaining document enters the mix."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near copies", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark decontamination", decontaminated),
    ("source mix", mixed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir`` and return the mix."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
