"""Dense ids 1..n in a given order, without a single-partition window.

A global ``row_number()`` would move every row into one task.  Instead the
rows are range-partitioned and sorted on the order columns, each row gets
its position inside its partition, and the partition sizes (one row per
partition, so bounded by the partition count) give each partition's offset.

The ranged rows, with their partition and position, are written once as
Parquet under the session's checkpoint directory and read back.  That cuts
the lineage: the counting pass and the final pass read the same stored
positions, and a task lost on any executor is recomputed from those files,
never from a re-run of the (sampled) range partitioning.  Parquet is
columnar and vectorised, so this is much cheaper than an RDD checkpoint.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import uuid

from thermostar.session import default_partitions, ensure_checkpoint_dir


def with_dense_ids(df: DataFrame, order_cols: list, id_col: str, partitions: int | None = None,
                   id_type: str = "bigint") -> DataFrame:
    """Add ``id_col`` = 1..n following ``order_cols`` (ascending, nulls first).

    The ranged rows are stored (lineage cut), so every later scan and any
    recomputed task reads the stored positions, never a re-run of the source.
    """
    return dense_ranked(df, order_cols, id_col, partitions, id_type)[0]


def dense_ranked(df: DataFrame, order_cols: list, id_col: str, partitions: int | None = None,
                 id_type: str = "bigint", kept: list | None = None) -> tuple[DataFrame, int]:
    """``with_dense_ids`` that also returns the number of rows.

    ``kept`` are the columns to store instead of those of ``df``.  They are
    computed once, after sorting; what ``df`` computes runs twice, because
    range partitioning samples its input first.
    """
    spark = df.sparkSession
    stored_at = f"{ensure_checkpoint_dir(spark).rstrip('/')}/dense-ids-{uuid.uuid4().hex}"
    n = partitions or default_partitions(spark)
    (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .select(*(kept or ["*"]), F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
        .write.parquet(stored_at)
    )
    ranged = spark.read.parquet(stored_at)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")).collect()
    running, offsets = 0, []
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running - row["_first"]))
        running += row["_n"]
    schema = T.StructType([T.StructField("_part", T.IntegerType()), T.StructField("_shift", T.LongType())])
    shifts = spark.createDataFrame(offsets, schema)
    # One row per partition: a proven bound, so broadcasting is safe.
    out = ranged.join(F.broadcast(shifts), "_part", "inner")
    out = out.withColumn(id_col, (F.col("_pos") + F.col("_shift") + 1).cast(id_type))
    return out.drop("_part", "_pos", "_shift"), running


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint directory and read
    it back: a lineage cut that later passes read column by column."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
