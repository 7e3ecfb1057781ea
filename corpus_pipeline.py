"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, data folder) and returns a table; ``run``
writes each result to the shared checkpoint folder and reads it back as the
next stage's documents, so a lost executor never costs more than the stage
at hand.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermostar.llm.line_dedup import drop_repeated_lines
from thermostar.llm.mixing import repeat_documents
from thermostar.llm.packing import pack_documents
from thermostar.llm.quality_rules import keep_good_documents
from thermostar.llm.scratch import stored
from thermostar.llm.simhash import drop_near_duplicates


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the trees learned from the labelled ones."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents without lines that repeat an earlier one, and their new lengths."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs, width=3)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out until the sources have their target shares."""
    return repeat_documents(docs, weights=(5, 2, 1))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("source mixing", mixing),
    ("sequence packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
