"""Clusters of countries with similar seasonal warming.

Each country's profile is its mean temperature change in each of the four
seasons (all years).  A season a country never reports is filled with the
mean of its other seasons, so every country with any season value gets a
complete profile.  Profiles are grouped with Spark ML's distributed
k-means (k-means|| initialisation, fixed seed); countries with no season
value at all are kept with a NULL cluster.
"""
from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermostar import vocab
from thermostar.operators.ids import stored

SEASON_COLUMNS = ["djf_change", "mam_change", "jja_change", "son_change"]


def seasonal_profiles(rows: DataFrame, dim_time_period: DataFrame) -> DataFrame:
    """One row per country: mean change per season quarter and value count."""
    quarters = dim_time_period.where(F.col("period_type") == "season").select("period_code", "quarter")
    countries = rows.where(F.col("area_type") == "country").select("m49_code", "area_name").distinct()
    seasons = rows.where(
        (F.col("area_type") == "country") & (F.col("period_type") == "season")
        & (F.col("metric_name") == vocab.TEMPERATURE_CHANGE) & F.col("value").isNotNull())
    # At most one row per season spelling: a bounded broadcast.
    seasons = seasons.join(F.broadcast(quarters), "period_code", "inner")
    value = F.col("value").cast("double")
    per_country = seasons.groupBy("m49_code").agg(
        *[F.avg(F.when(F.col("quarter") == q + 1, value)).alias(c) for q, c in enumerate(SEASON_COLUMNS)],
        F.avg(value).alias("_overall"),
        F.count(F.lit(1)).alias("n_values"))
    filled = per_country.select(
        "m49_code", *[F.coalesce(F.col(c), F.col("_overall")).alias(c) for c in SEASON_COLUMNS], "n_values")
    return countries.join(filled, "m49_code", "left")


def country_warming_clusters(rows: DataFrame, dim_time_period: DataFrame, k: int = 4, seed: int = 42,
                             max_iter: int = 50) -> DataFrame:
    """Cluster id (0..k-1) of every country's seasonal warming profile."""
    profiles = stored(seasonal_profiles(rows, dim_time_period), "profiles")
    complete = profiles.where(F.col("n_values").isNotNull())
    assembled = VectorAssembler(inputCols=SEASON_COLUMNS, outputCol="_features").transform(complete)
    n_profiles = complete.count()
    if n_profiles == 0:
        return profiles.withColumn("cluster", F.lit(None).cast("int")).select(
            "m49_code", "area_name", "cluster", *SEASON_COLUMNS, "n_values")
    model = KMeans(k=min(k, n_profiles), seed=seed, maxIter=max_iter, featuresCol="_features",
                   predictionCol="cluster").fit(assembled)
    labelled = model.transform(assembled).select("m49_code", F.col("cluster").cast("int"))
    out = profiles.join(labelled, "m49_code", "left")
    return out.select("m49_code", "area_name", "cluster", *SEASON_COLUMNS,
                      F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"))
