"""Readers for the publisher's CSV layout.

CSV follows the conventions of the usual data-frame readers: doubled quotes
are escapes, short rows are padded with NULLs and missing tokens become NULL
later, when cells are parsed.  Every column is read as text so an M49 code
keeps its leading zeros and apostrophe.
"""
from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermostar.errors import HeaderError, MissingInputError

# Header of the publisher's wide CSV -> column name used by the library.
WIDE_CSV_HEADER = {
    "Area Code": "area_code",
    "Area Code (M49)": "m49_code",
    "Area": "area",
    "Months Code": "months_code",
    "Months": "months",
    "Element Code": "element_code",
    "Element": "element",
    "Unit": "unit",
}

_CODE_TYPES = {"area_code": "bigint", "months_code": "int", "element_code": "bigint"}


def _read(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_wide_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the wide CSV into the library's wide layout.

    Header names are used as written (not trimmed).  Codes are cast to
    integers; names, units and year cells stay text.  ``multiline`` allows
    newlines inside quoted fields but stops Spark from splitting the file.
    """
    raw = _read(spark, path, multiline)
    missing = [h for h in WIDE_CSV_HEADER if h not in raw.columns]
    if missing:
        raise HeaderError("missing identifier columns: " + ", ".join(missing))
    cols = []
    for c in raw.columns:
        name = WIDE_CSV_HEADER.get(c, c)
        col = F.col(f"`{c}`")
        if name in _CODE_TYPES:
            col = col.cast(_CODE_TYPES[name])
        cols.append(col.alias(name))
    return raw.select(*cols)


def read_lookup_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a lookup CSV as text, trimming header names but not values."""
    raw = _read(spark, path, multiline)
    return raw.toDF(*[c.strip() for c in raw.columns])


def extract_csv_sources(spark: SparkSession, main_path: str, area_codes_path: str, element_codes_path: str) -> dict[str, DataFrame]:
    """Read the three CSV inputs; one error names every missing file.

    Quoted fields may hold line breaks, so a file is read by one task; split
    a very large file into several.
    """
    readers = {"main": (read_wide_csv, main_path), "area_codes": (read_lookup_csv, area_codes_path),
               "element_codes": (read_lookup_csv, element_codes_path)}
    frames, missing = {}, []
    for label, (read, path) in readers.items():
        try:
            frames[label] = read(spark, path, multiline=True)
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(f"{label} ({path})")
    if missing:
        raise MissingInputError(missing)
    return frames
