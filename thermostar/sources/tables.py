"""Parquet table readers.

Tables live as ``<dir>/<name>.parquet``.  Reading is lazy; only the schema is
resolved, so a missing input is found without scanning data.
"""
from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermostar.errors import MissingInputError

WIDE = "temperature_wide"
REVISIONS = "temperature_revisions"
AREA_CODES = "area_codes"
ELEMENT_CODES = "element_codes"
NEXT_YEAR = "temperature_next_year"
GROUPS = "area_groups"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; raises MissingInputError when it does not exist."""
    return read_inputs(spark, data_dir, [name])[name]


def read_inputs(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    """Read several tables, raising one error that names every missing one."""
    frames, missing = {}, []
    for name in names:
        try:
            frames[name] = spark.read.parquet(table_path(data_dir, name))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingInputError(missing)
    return frames


def source_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per source with its row count.

    Each count is a global aggregate (partial counts per task, one final
    row), and the small results are combined with unionByName.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("source"), "row_count")
             for label, df in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def extract_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The main wide table and both lookups, keyed 'main', 'area_codes',
    'element_codes'.  The lookups are only counted by the load, never joined."""
    frames = read_inputs(spark, data_dir, [WIDE, AREA_CODES, ELEMENT_CODES])
    return {"main": frames[WIDE], "area_codes": frames[AREA_CODES], "element_codes": frames[ELEMENT_CODES]}
