"""The three analytic reports and their reading order.

Each report is a filter on the star rows followed by one aggregation.  The
filters on dimension attributes are pushed by the optimizer into the
broadcast dimension side, and the aggregations are planned as a partial
(map-side) aggregate, one shuffle on the group keys and a final aggregate.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermostar import vocab
from thermostar.operators.ids import with_dense_ids

ANNUAL_COLUMNS = ["m49_code", "area_name", "year", "temperature_change", "std_dev"]
SEASONAL_COLUMNS = ["m49_code", "area_name", "area_type", "season", "year", "metric_name", "avg_value",
                    "record_count"]
CONTINENT_COLUMNS = ["continent", "year", "avg_temp_change", "min_temp_change", "max_temp_change",
                     "measurement_count", "temp_variability"]


def annual_by_country(rows: DataFrame) -> DataFrame:
    """Per country and year, the annual temperature change and the source's
    standard deviation side by side.  There is no value filter, so a
    country-year with only other metrics still gives a row of two NULLs."""
    annual = rows.where((F.col("area_type") == "country") & (F.col("period_type") == "annual"))
    metric = F.col("metric_name")
    return annual.groupBy("m49_code", "area_name", "year").agg(
        F.max(F.when(metric == vocab.TEMPERATURE_CHANGE, F.col("value"))).alias("temperature_change"),
        F.max(F.when(metric == vocab.STANDARD_DEVIATION, F.col("value"))).alias("std_dev"),
    ).select(*ANNUAL_COLUMNS)


def seasonal_patterns(rows: DataFrame) -> DataFrame:
    """Average and count of non-null season values per area, season, year
    and metric (all area types).  Seasons come only from season rows."""
    seasons = rows.where((F.col("period_type") == "season") & F.col("value").isNotNull())
    return seasons.groupBy(
        "m49_code", "area_name", "area_type", F.col("period_name").alias("season"), "year", "metric_name",
    ).agg(
        F.avg("value").cast("decimal(14,8)").alias("avg_value"),
        F.count(F.lit(1)).alias("record_count"),
    ).select(*SEASONAL_COLUMNS)


def warming_by_continent(rows: DataFrame) -> DataFrame:
    """Statistics of the continents' own annual temperature change values
    per continent name and year; not a roll-up of countries."""
    cont = rows.where(
        (F.col("area_type") == "continent")
        & (F.col("period_type") == "annual")
        & (F.col("metric_name") == vocab.TEMPERATURE_CHANGE)
        & F.col("value").isNotNull()
    )
    return cont.groupBy(F.col("area_name").alias("continent"), "year").agg(
        F.avg("value").cast("decimal(14,8)").alias("avg_temp_change"),
        F.min("value").alias("min_temp_change"),
        F.max("value").alias("max_temp_change"),
        F.count(F.lit(1)).alias("measurement_count"),
        F.stddev_samp("value").cast("double").alias("temp_variability"),
    ).select(*CONTINENT_COLUMNS)


def ordered_annual_report(annual: DataFrame) -> DataFrame:
    """The annual report with its position in (area_name, year) order.

    Names compare by code point.  Equal (area_name, year) share the smallest
    position of the group.  Positions come from the distributed dense-id
    pass, and ties are resolved with a window per (area_name, year), so no
    step sends the whole report to one task.
    """
    ranked = with_dense_ids(annual, ["area_name", "year", "m49_code"], "_rn")
    tie = Window.partitionBy("area_name", "year")
    return ranked.select(
        F.min("_rn").over(tie).cast("bigint").alias("position"), *ANNUAL_COLUMNS)


def slice_series(rows: DataFrame, area_types=("country",), period_types=("annual",),
                 metric_names=(vocab.TEMPERATURE_CHANGE,), first_year: int = vocab.MIN_YEAR,
                 last_year: int = vocab.MAX_YEAR) -> DataFrame:
    """Star rows of the given area types, period types and metrics within a
    year range, with a non-null value."""
    return rows.where(
        F.col("area_type").isin(list(area_types))
        & F.col("period_type").isin(list(period_types))
        & F.col("metric_name").isin(list(metric_names))
        & F.col("year").between(first_year, last_year)
        & F.col("value").isNotNull()
    ).select("m49_code", "area_name", "year", "value")


def sorted_for_reading(report: DataFrame, name: str) -> DataFrame:
    """Sort a report in its reading order (area or continent name, year,
    then season for the seasonal report) before storing it."""
    orders = {
        "annual_by_country": ["area_name", "year", "m49_code"],
        "seasonal_patterns": ["area_name", "year", "season", "m49_code", "metric_name"],
        "warming_by_continent": ["continent", "year"],
    }
    return report.orderBy(*orders[name])
