"""Parallelism before a row-multiplying step.

The unpivot multiplies every wide row by the number of year columns.  A
small wide file is a single input split, so without help the whole
expansion would run in one task.  When the input has fewer partitions than
the cluster has task slots, its rows are spread round-robin first; the
shuffle moves only the compact wide rows.  Large inputs already have many
splits and pass through untouched, unless the expanded rows are to be grouped:
a task holds its groups in memory, so its share of the input is then cut into
``pieces``, and what it holds is bounded however large the input is.
"""
from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_expansion(df: DataFrame, pieces: int = 1) -> DataFrame:
    slots, splits = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    wanted = max(slots, pieces * splits)
    return df.repartition(wanted) if splits < wanted else df
