"""A versioned table store with a commit log.

Plain Parquet has no multi-table transaction, so a load never writes over
live data.  Each run writes every table into a fresh version directory
(``<root>/tables/<namespace>.<table>/v=<version>``) and, only after the last
write succeeded, appends one small file to the commit log
(``<root>/_commits``) listing the location of every table.  The newest
commit defines the warehouse:

* a failed or stopped run leaves no commit, so readers keep seeing the
  previous tables and a rerun starts cleanly, with no manual cleanup;
* no table ever holds rows of two runs;
* a rerun on the same input writes identical rows (all keys and ids are
  deterministic).

A store may also register its tables in the session catalog, as external
Parquet tables in commented namespaces.  Catalog tables are switched one by
one; a reader that needs several tables of the same commit takes them from
``snapshot``.  Only one store should register: a catalog table that lies
outside the store's own folder is never replaced.  Directories of superseded
versions are left in place for readers that still use them; removing them is
an operator's decision.

A table may consist of several parts, written by different versions, so that
rows can be added without rewriting those already stored.
"""
from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermostar.errors import CatalogConflictError

NAMESPACES = {
    "staging": "Raw long temperature rows as loaded, one per series and year",
    "core": "Star schema: area, period and metric dimensions and the temperature fact",
    "analytics": "Report tables recomputed from the star schema on every load",
}

COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_id", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("partitioned", T.BooleanType(), False),
])


def new_version() -> str:
    """A unique, time-ordered version id."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class Written:
    table_name: str      # namespace.table
    path: str
    partitioned: bool


class WarehouseStore:
    """Tables of one warehouse under ``root`` (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str, register: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register

    # -- paths --------------------------------------------------------------
    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def table_dir(self, table_name: str, version: str) -> str:
        return f"{self.root}/tables/{table_name}/v={version}"

    # -- writing ------------------------------------------------------------
    def write(self, version: str, table_name: str, df: DataFrame, partition_by: list | None = None) -> Written:
        """Write one table of a version.  Never replaces existing files."""
        path = self.table_dir(table_name, version)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return Written(table_name, path, bool(partition_by))

    def commit(self, written: list, added: tuple | list = ()) -> str:
        """Publish a set of tables: the new manifest is the previous one with
        the tables of ``written`` replaced and the parts of ``added`` put
        beside those stored.  One appended file, so it appears whole."""
        manifest = self.manifest() | {w.table_name: [w] for w in written}
        for w in added:
            manifest[w.table_name] = [*manifest.get(w.table_name, []), w]
        commit_id = new_version()
        rows = [(commit_id, w.table_name, w.path, w.partitioned) for parts in manifest.values() for w in parts]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commit_log)
        if self.register:
            self.register_catalog(manifest)
        return commit_id

    # -- reading ------------------------------------------------------------
    def manifest(self) -> dict:
        """table_name -> parts of the newest commit (empty before any)."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_log)
        except AnalysisException:
            return {}
        latest = log.agg(F.max("commit_id")).collect()[0][0]
        found: dict = {}
        for r in log.where(F.col("commit_id") == latest).collect():
            found.setdefault(r["table_name"], []).append(Written(r["table_name"], r["path"], r["partitioned"]))
        return found

    def snapshot(self) -> dict:
        """table_name -> DataFrame of every table, all of one commit."""
        return {name: self._read(parts) for name, parts in self.manifest().items()}

    def read(self, table_name: str) -> DataFrame:
        parts = self.manifest().get(table_name)
        if parts is None:
            raise KeyError(f"table {table_name} has never been committed under {self.root}")
        return self._read(parts)

    def _read(self, parts: list) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(w.path) for w in parts])

    # -- catalog ------------------------------------------------------------
    def register_catalog(self, manifest: dict) -> None:
        """Point catalog tables at the committed directories."""
        for ns, comment in NAMESPACES.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} COMMENT '{comment}'")
        for name, parts in manifest.items():
            if self.spark.catalog.tableExists(name):
                self._require_own(name)
                self.spark.sql(f"DROP TABLE {name}")
            first, *more = [(w.path.replace("'", "\\'"), w) for w in parts]
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{first[0]}'")
            if first[1].partitioned:
                self.spark.sql(f"MSCK REPAIR TABLE {name}")
            for path, w in more:
                for (year,) in self.spark.read.parquet(w.path).select("year").distinct().collect():
                    self.spark.sql(f"ALTER TABLE {name} ADD PARTITION (year={int(year)}) LOCATION '{path}/year={int(year)}'")

    def _require_own(self, name: str) -> None:
        """Fail if the catalog table ``name`` is not one that this store has registered."""
        details = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        place = re.sub(r"^file:/+", "/", details.get("Location") or "")
        if details.get("Type") != "EXTERNAL" or not place.startswith(re.sub(r"^file:/+", "/", self.root) + "/tables/"):
            raise CatalogConflictError(f"catalog table {name} belongs to {place or 'another owner'}, not to {self.root}")
