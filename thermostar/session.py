"""Session settings the library reads.

The library never invents storage locations on executors' local disks: it
takes paths as arguments, or reads them from the session (the checkpoint
directory and the SQL warehouse directory that a cluster points at shared
storage).
"""
from __future__ import annotations

from pyspark.sql import SparkSession

from thermostar.errors import SharedFolderError


def warehouse_root(spark: SparkSession) -> str:
    """The session's SQL warehouse directory (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint directory, set here only where none is.

    Order: the context's directory, ``spark.checkpoint.dir``, then
    ``<warehouse>/_checkpoints``.  A configured folder is taken to be shared
    by all machines.  The fallback is refused on a cluster if it is a local
    path, since executors could not read each other's files there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = sc.getConf().get("spark.checkpoint.dir", None)
    if not target:
        target = warehouse_root(spark) + "/_checkpoints"
        if not sc.master.startswith("local") and target.startswith(("file:", "/")):
            raise SharedFolderError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
