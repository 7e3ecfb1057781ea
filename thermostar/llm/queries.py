"""The operators applied to the tables of a data folder."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermostar.llm.collocations import collocations
from thermostar.llm.exact_search import nearest_by_inner_product
from thermostar.llm.licenses import license_notices
from thermostar.llm.line_dedup import drop_repeated_lines
from thermostar.llm.mixing import mix_sources
from thermostar.llm.packing import pack_documents
from thermostar.llm.quality_rules import quality_rules
from thermostar.llm.rule_classifier import classify_quality
from thermostar.llm.sharding import shard_by_bytes
from thermostar.llm.simhash import near_duplicate_groups


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def documents_by_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to keep, with the counts the decision rests on."""
    judged = quality_rules(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "score")


def near_duplicates_by_simhash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, sf_dir, "documents"), width=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix by weights 5, 2, 1 takes of every document."""
    mixed = mix_sources(table(spark, sf_dir, "documents"), weights=(5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"), capacity=1024)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier one, and the numbers of those lines."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, numbers_col="dropped_lines")


def documents_by_quality_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; every fourth label is held out to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = table(spark, sf_dir, "labels").where(~held_out)
    scored = classify_quality(table(spark, sf_dir, "documents"), labels, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_in_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document, for 40 shards of near equal bytes, by source and language."""
    placed = shard_by_bytes(table(spark, sf_dir, "documents"), shards=40, metadata=["source", "lang"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_with_license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named in every document, with where and how completely each notice is quoted."""
    found = license_notices(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.array_distinct("notices.license").alias("licenses"), "notices")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors with the largest inner products for every hundredth vector."""
    found = nearest_by_inner_product(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("neighbour").alias("vec_id"), "score")


def phrases_by_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language."""
    return collocations(table(spark, sf_dir, "documents"), longest=3, least=10, top=2000, share=50)
