"""Data-quality measures of the long rows.

Every long row comes from one wide row and one year column, so counts over
the long rows are computed on the wide rows: a per-row count of matching
cells, summed in one global aggregate.  This reads each cell once and never
materialises the 65-fold expansion.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermostar import vocab
from thermostar.functions import area_type_of, cell_is_missing, cell_value, period_type_of
from thermostar.operators.star import require_known_periods
from thermostar.sources.header import inspect_header


def _is_extreme(value, element) -> "F.Column":
    return (
        (element == F.lit(vocab.TEMPERATURE_CHANGE))
        & value.isNotNull()
        & ((value < F.lit(vocab.MIN_PLAUSIBLE_CHANGE)) | (value > F.lit(vocab.MAX_PLAUSIBLE_CHANGE)))
    )


def _count_cells(columns: list, test) -> "F.Column":
    """Number of the given cells of a row that pass ``test``."""
    cells = F.array(*[F.col(c) for c in columns]).cast("array<string>")
    return F.size(F.filter(cells, test)).cast("bigint")


def extreme_values(long: DataFrame) -> DataFrame:
    """Temperature change values strictly beyond +-20 C; they stay in the data."""
    return long.where(_is_extreme(F.col("value"), F.col("element_name"))).select(
        "m49_code", "area_name", "months_code", "period_name", "year", "value")


def extreme_sample(long: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` extreme values by (year, area_code, m49_code,
    months_code).  The limit is planned as a per-task top-n and one merge."""
    order = ["year", "area_code", "m49_code", "months_code"]
    first = (long.where(_is_extreme(F.col("value"), F.col("element_name")))
             .select(*order, "area_name", "value").orderBy(*order).limit(n))
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "area_name", "year", "value")


def quality_profile(wide: DataFrame) -> DataFrame:
    """Input, missing, bad-year, extreme and retained row counts of the long
    rows (all years), plus the missing percentage.

    Missing values are counted before the year filter, extremes after it;
    only bad years remove rows.
    """
    header = inspect_header(wide)
    all_cols = list(header.year_columns)
    valid = list(header.valid_year_columns())
    n_all, n_bad = len(all_cols), len(header.bad_year_columns())
    element = F.col("element")
    per_row = wide.select(
        _count_cells(all_cols, cell_is_missing).alias("_missing"),
        _count_cells(valid, lambda c: _is_extreme(cell_value(c), element)).alias("_extreme"),
    )
    totals = per_row.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce(F.sum("_extreme"), F.lit(0)).cast("bigint").alias("extreme_values"),
    )
    input_rows = (F.col("_rows") * F.lit(n_all)).cast("bigint")
    bad = (F.col("_rows") * F.lit(n_bad)).cast("bigint")
    return totals.select(
        input_rows.alias("input_rows"),
        "null_values",
        F.when(input_rows > 0, F.lit(100.0) * F.col("null_values") / input_rows).cast("double").alias("null_pct"),
        bad.alias("bad_year_rows"),
        "extreme_values",
        (input_rows - bad).alias("retained_rows"),
    )


def area_type_counts(wide: DataFrame) -> DataFrame:
    """Long rows per area type, all years: wide rows per type times the
    number of year columns.  A null area name fails the query."""
    n = len(inspect_header(wide).year_columns)
    typed = wide.select(area_type_of("area", strict=True).alias("area_type"))
    return typed.groupBy("area_type").agg((F.count(F.lit(1)) * F.lit(n)).cast("bigint").alias("row_count"))


def period_type_counts(wide: DataFrame) -> DataFrame:
    """Long rows per period type, all years.  An unknown period fails."""
    n = len(inspect_header(wide).year_columns)
    typed = wide.select(F.col("months").alias("period_name"), period_type_of("months").alias("period_type"))
    require_known_periods(typed)
    typed = wide.select(period_type_of("months", strict=True).alias("period_type"))
    return typed.groupBy("period_type").agg((F.count(F.lit(1)) * F.lit(n)).cast("bigint").alias("row_count"))
