"""Distinct areas and periods of a wide file with their labels."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermostar.functions import area_type_of, month_number_of, parent_name_of, period_type_of, quarter_of
from thermostar.operators.star import require_known_periods
from thermostar.operators.reshape import classified_wide


def classify_areas(wide: DataFrame) -> DataFrame:
    """One row per distinct (area_code, m49_code, area) with its area type.

    A null area name fails the query.
    """
    areas = wide.select(F.col("area_code").cast("bigint"), "m49_code", F.col("area").alias("area_name")).distinct()
    return areas.withColumn("area_type", area_type_of("area_name", strict=True))


def area_parents(wide: DataFrame) -> DataFrame:
    """Each distinct area with the name of its parent: 'World' for a
    continent, the vocabulary continent of a subregion's unstripped name,
    NULL for the world and for countries."""
    areas = classify_areas(wide)
    return areas.withColumn("parent_name", parent_name_of("area_name", "area_type"))


def classify_periods(wide: DataFrame) -> DataFrame:
    """One row per distinct (months_code, months) with period type, month
    number and season quarter.  An unknown period name fails the query."""
    periods = wide.select(F.col("months_code").cast("int"), F.col("months").alias("period_name")).distinct()
    require_known_periods(periods.withColumn("period_type", period_type_of("period_name")))
    return (
        periods.withColumn("period_type", period_type_of("period_name", strict=True))
        .withColumn("month_number", month_number_of("period_name").cast("int"))
        .withColumn("quarter", quarter_of("period_name").cast("int"))
    )


def classified(wide: DataFrame) -> DataFrame:
    """Wide identifier rows with their four labels (see ``classified_wide``)."""
    return classified_wide(wide, strict_periods=True)
