"""Wide-to-long reshaping.

Classification runs on the wide rows, once per series, and the unpivot then
copies the labels to every year; this evaluates each classifier once instead
of once per year.  Year columns outside the valid range are left out of the
unpivot itself, because a year filter placed above the Expand would not stop
the scan from reading them.  The whole reshape is one narrow stage.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermostar import vocab
from thermostar.functions import (
    area_type_of,
    cell_value,
    month_number_of,
    period_type_of,
    quarter_of,
)
from thermostar.operators.spread import spread_for_expansion
from thermostar.sources.header import WideHeader, inspect_header

ID_TYPES = {
    "area_code": "bigint",
    "m49_code": "string",
    "area": "string",
    "months_code": "int",
    "months": "string",
    "element_code": "bigint",
    "element": "string",
    "unit": "string",
}

UNPIVOT_COLUMNS = [
    "area_code", "m49_code", "area_name", "months_code", "period_name",
    "element_code", "element_name", "unit", "year", "value",
]

LONG_COLUMNS = [
    "area_code", "m49_code", "area_name", "months_code", "period_name",
    "element_code", "element_name", "unit", "value", "year",
    "area_type", "period_type", "month_number", "quarter",
]


def typed_identifiers(wide: DataFrame, more: list | None = None) -> DataFrame:
    """The identifier columns with the types and names of the long rows, and
    the columns of ``more`` as they are."""
    return wide.select(*_typed_ids(), *[F.col(c) for c in more or []])


def labelled(rows: DataFrame, strict_periods: bool = False, strict_areas: bool = False) -> DataFrame:
    """``rows`` with the area type, period type, month number and quarter."""
    return (rows.withColumn("area_type", area_type_of("area_name", strict=strict_areas))
            .withColumn("period_type", period_type_of("period_name", strict=strict_periods))
            .withColumn("month_number", month_number_of("period_name").cast("int"))
            .withColumn("quarter", quarter_of("period_name").cast("int")))


def _typed_ids():
    return [F.col(c).cast(t).alias(vocab.LONG_NAMES.get(c, c)) for c, t in ID_TYPES.items()]


def year_rows(df: DataFrame, ids: list, year_columns: dict) -> DataFrame:
    """``ids`` with a row (year, cell) per given year column; nulls are kept."""
    if not year_columns:
        return df.select(*ids, F.lit(None).cast("int").alias("year"), F.lit(None).cast("string").alias("cell")).where(F.lit(False))
    melted = df.unpivot(ids, list(year_columns), "_ycol", "cell")
    return melted.withColumn("year", F.substring("_ycol", 2, 12).cast("int")).drop("_ycol")


def unpivot_years(wide: DataFrame, header: WideHeader | None = None) -> DataFrame:
    """One row per wide row and year column (all years), before any year
    filter or classification.  Rows with a missing value are kept."""
    header = header or inspect_header(wide)
    typed = spread_for_expansion(typed_identifiers(wide, list(header.year_columns)))
    ids = [vocab.LONG_NAMES.get(c, c) for c in ID_TYPES]
    melted = year_rows(typed, ids, header.year_columns)
    return melted.withColumn("value", cell_value("cell")).select(*UNPIVOT_COLUMNS)


def classified_wide(wide: DataFrame, strict_periods: bool = True, strict_areas: bool = False) -> DataFrame:
    """Wide rows with typed identifiers, long names and the four labels."""
    return labelled(typed_identifiers(wide), strict_periods, strict_areas)


def long_rows(wide: DataFrame, header: WideHeader | None = None, strict_periods: bool = True,
              keep_cell: bool = False, pieces: int = 1) -> DataFrame:
    """The classified long rows for the valid years (1880-2200).

    ``keep_cell`` keeps the raw text of each cell in a column ``cell`` for
    decimal rounding; ``pieces`` is described in ``spread_for_expansion``.
    """
    years = (header or inspect_header(wide)).valid_year_columns()
    rows = labelled(spread_for_expansion(typed_identifiers(wide, list(years)), pieces), strict_periods)
    ids = [vocab.LONG_NAMES.get(c, c) for c in ID_TYPES] + ["area_type", "period_type", "month_number", "quarter"]
    melted = year_rows(rows, ids, years).withColumn("value", cell_value("cell"))
    return melted.select(*LONG_COLUMNS, *(["cell"] if keep_cell else []))


def wide_to_long(wide: DataFrame) -> DataFrame:
    """Classified long rows, one per series and valid year, missing values kept.

    Fails on a bad header at once, and on an unknown period name when the
    rows are computed.
    """
    return long_rows(wide)
