"""Intermediate tables in the folder that all executors share."""
from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from thermostar.session import ensure_checkpoint_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the re-read of a file, not
    the repetition of the work above, and several readers share one result.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def task_count(df: DataFrame, rows: int, rows_per_task: int) -> int:
    """Number of partitions that keeps tasks near ``rows_per_task`` rows."""
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, -(-rows // rows_per_task))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
