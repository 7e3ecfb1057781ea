"""The revision feed as a stream.

The feed is a landing folder of Parquet files; the file source picks them
up in arrival (modification-time) order.  Three queries run over it:

* **winners** - per micro-batch and series, the newest issued version (max
  over (issued_at, batch_id)).  A maximum of maxima is the maximum, so
  readers combine the batches and the stream holds no state.
* **quarantine** - rejected rows, appended through the file sink, whose
  commit log makes the output exactly-once across restarts.
* **daily** - rows and rejected rows per (UTC arrival day, batch), a
  streaming aggregation in update mode, so the per-day counts grow as the
  stream runs.

A further query, **issue_days**, is described in its own module.

A micro-batch takes as many files as make up ``BATCH_BYTES``.  Results do not
depend on it, and a feed of many small files needs few batches.

Outputs of winners and daily are written by epoch into
``<root>/<name>/epoch=<n>/attempt=<id>`` and never overwritten.  A replayed
epoch after a crash writes the same rows again under a new attempt;
readers take the newest epoch per key, and the winner merge is a max, so a
replay changes nothing.  The streaming checkpoints hold source offsets and
state, so a restarted run resumes where it stopped.
"""
from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from fnmatch import fnmatch
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermostar.operators.revisions import SERIES, feed_header, preference, rejection_reason, utc_day
from thermostar.streaming.issue_days import DayCloser

FEED_GLOB = "temperature_revisions*.parquet"
QUERIES = ("winners", "quarantine", "daily")
BATCH_BYTES = 1 << 30


def feed_files(spark: SparkSession, folder: str) -> dict:
    """path -> (size, time of change) of every feed file in ``folder``; their contents are not read."""
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
              .load(f"{folder.rstrip('/')}/{FEED_GLOB}").select("path", "length", "modificationTime"))
    return {r["path"]: (r["length"], r["modificationTime"]) for r in listed.collect()}


def current_run(spark: SparkSession, folder: str, base: str) -> str:
    """The name of the run under ``base`` that reads the feed files of ``folder``.

    A stream knows a file by its path alone and would never read rows added to
    one it has seen.  So the size and time of every file are recorded, and a
    new run is named as soon as a recorded file has changed or is gone.
    """
    present, known, run = feed_files(spark, folder), {}, None
    log = _read(spark, f"{base}/files")
    if log is not None:
        run = log.agg(F.max("run")).first()[0]
        known = {r["path"]: (r["length"], r["changed"]) for r in log.where(F.col("run") == run).collect()}
    if run is None or any(present.get(path) != state for path, state in known.items()):
        run, known = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", {}
    new = [(run, path, *state) for path, state in present.items() if path not in known]
    if new:
        spark.createDataFrame(new, "run string, path string, length bigint, changed timestamp").coalesce(1).write.mode("append").parquet(f"{base}/files")
    return run


def revision_feed_stream(spark: SparkSession, folder: str, glob: str = FEED_GLOB,
                         batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream of feed rows from the feed files in ``folder``.

    A feed written by Spark is itself a folder of part files under the
    feed's name; the stream then watches that folder.
    """
    files = spark.read.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).parquet(f"{folder.rstrip('/')}/{glob}").inputFiles()
    parents = {f.rsplit("/", 2)[-2] for f in files}
    if parents and all(fnmatch(unquote(p), glob) for p in parents):
        folder, glob = f"{folder.rstrip('/')}/{glob}", "*.parquet"
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", glob)
            .option("maxBytesPerTrigger", batch_bytes).parquet(folder))


class EpochSink:
    """foreachBatch target writing each epoch, or what ``summary`` makes of it,
    to a new attempt folder."""

    def __init__(self, root: str, name: str, summary: Callable[[DataFrame], DataFrame] | None = None):
        self.path, self.summary = f"{root.rstrip('/')}/{name}", summary

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        target = f"{self.path}/epoch={int(epoch_id)}/attempt=a{uuid.uuid4().hex}"
        rows = self.summary(batch) if self.summary else batch
        rows.write.mode("errorifexists").parquet(target)


def _tagged(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reason", rejection_reason(feed, feed_header(feed)))


def winner_updates(feed: DataFrame) -> DataFrame:
    """Per series, the newest accepted version among the rows of ``feed``."""
    accepted = _tagged(feed).where(F.col("reason").isNull())
    return accepted.groupBy(*SERIES).agg(F.max(preference(feed_header(feed))).alias("w"))


def daily_updates(feed: DataFrame) -> DataFrame:
    tagged = _tagged(feed)
    return tagged.groupBy(utc_day("received_at").alias("day"), "batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("reason").isNotNull()).alias("n_rejected"))


def start_revision_streams(spark: SparkSession, folder: str, root: str, checkpoint_root: str,
                           which=QUERIES, available_now: bool = True,
                           processing_time: str = "1 minute") -> list:
    """Start the chosen queries; with ``available_now`` they stop once the
    files present at start are processed."""
    started = []
    for name in which:
        feed = revision_feed_stream(spark, folder)
        if name == "winners":
            writer = feed.writeStream.foreachBatch(EpochSink(root, name, winner_updates))
        elif name == "daily":
            writer = daily_updates(feed).writeStream.outputMode("update").foreachBatch(EpochSink(root, name))
        elif name == "issue_days":
            writer = feed.writeStream.foreachBatch(DayCloser(f"{root.rstrip('/')}/{name}"))
        elif name == "quarantine":
            rejected = _tagged(feed).where(F.col("reason").isNotNull())
            writer = (rejected.writeStream.outputMode("append").format("parquet")
                      .option("path", f"{root.rstrip('/')}/{name}"))
        else:
            raise ValueError(f"unknown revision stream {name}")
        writer = writer.option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        started.append(writer.queryName(f"revision_{name}_{uuid.uuid4().hex[:8]}").start())
    return started


def run_revision_streams(spark: SparkSession, folder: str, root: str, checkpoint_root: str,
                         which=QUERIES) -> None:
    """Process every feed file present now, then return."""
    queries: list[StreamingQuery] = start_revision_streams(spark, folder, root, checkpoint_root, which)
    for q in queries:
        q.awaitTermination()


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stream_winners(spark: SparkSession, root: str, header_columns: list) -> DataFrame | None:
    """Per series winner over every epoch written so far (flattened)."""
    raw = _read(spark, f"{root.rstrip('/')}/winners")
    if raw is None:
        return None
    best = raw.groupBy(*SERIES).agg(F.max("w").alias("w"))
    fields = [f.name for f in raw.schema["w"].dataType.fields if f.name not in ("received_at", "values")]
    return best.select(*SERIES, *[F.col(f"w.{c}").alias(c) for c in fields])


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """Distinct rejected rows with their reason."""
    raw = _read(spark, f"{root.rstrip('/')}/quarantine")
    if raw is None:
        return None
    return raw.distinct().select("batch_id", "received_at", "m49_code", "area", "months_code", "months",
                                 "element_code", "reason")


def stream_daily_counts(spark: SparkSession, root: str) -> DataFrame | None:
    """Final per-day counts: the newest epoch's value of each (day, batch)."""
    raw = _read(spark, f"{root.rstrip('/')}/daily")
    if raw is None:
        return None
    latest = raw.groupBy("day", "batch_id").agg(
        F.max(F.struct("epoch", "n_rows", "n_rejected")).alias("_l"))
    return latest.groupBy("day").agg(
        F.sum("_l.n_rows").cast("bigint").alias("n_rows"),
        F.count("batch_id").cast("bigint").alias("n_batches"),
        F.sum("_l.n_rejected").cast("bigint").alias("n_rejected"))
