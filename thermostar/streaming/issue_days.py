"""Final counts of revision rows per day of issue.

A day of issue closes once the feed has moved on: at the arrival of the first
row issued a number of whole days after it.  Its count is then published once.
Rows of the day that arrive later are kept in a table of their own.

Batches are handled as they come, in order of arrival.  What is remembered
between them is one row per calendar day: the result of a closed day, or the
count so far of an open one.  Each batch writes its tables into a new attempt
folder, ``open`` last; a batch that is repeated after a stop reads the state
before it, so its rows never count twice.
"""
from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermostar.operators.revisions import utc_day

DAYS = "day date, closed_at timestamp, n_rows bigint"
ONE_DAY = dt.timedelta(days=1)


def _complete(spark: SparkSession, root: str, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of one finished attempt per batch, up to the batch ``before``."""
    try:
        marks, rows = (spark.read.parquet(f"{root}/{t}") for t in ("open", table))
    except AnalysisException:
        return None
    chosen = marks.groupBy("epoch").agg(F.max("attempt").alias("attempt"))
    if before is not None:
        chosen = chosen.where(F.col("epoch") < before)
    return rows.join(F.broadcast(chosen), ["epoch", "attempt"], "left_semi")  # a row per batch


def _state(spark: SparkSession, root: str, before: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(published days, open days) after the batches so far.  The open days
    hold one more row, without a day: the time of the latest arrival."""
    closed, waiting = (_complete(spark, root, t, before) for t in ("closed", "open"))
    nothing = spark.createDataFrame([], DAYS)
    if waiting is None:
        return nothing, nothing
    last = waiting.withColumn("_last", F.max("epoch").over(Window.partitionBy()))  # a row per open day and batch
    return (closed.select(*nothing.columns) if closed is not None else nothing), last.where("epoch = _last").select(*nothing.columns)


class DayCloser:
    """foreachBatch target that counts rows per day of issue and closes days
    ``grace`` whole days after their end."""

    def __init__(self, root: str, grace: int = 7):
        self.root, self.grace = root.rstrip("/"), grace

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("day", utc_day("issued_at")).where("day is not null")
        arrivals = {r["day"]: r for r in rows.groupBy("day").agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count(F.lit(1)).alias("n_rows")).collect()}
        if not arrivals:
            return
        published, waiting = ({r["day"]: (r["closed_at"], r["n_rows"]) for r in t.collect()} for t in _state(spark, self.root, epoch_id))
        latest = max([r["last"] for r in arrivals.values()] + ([waiting.pop(None)[0]] if None in waiting else []))
        closing = {d: at for d, (at, _) in [*published.items(), *waiting.items()] if at is not None}
        closing |= self._closed_by(arrivals, max(closing) + ONE_DAY if closing else min(arrivals) - (self.grace + 1) * ONE_DAY)

        # Before the first day on record, the very first arrival had already closed every day.
        start = min(closing, default=None)
        limits = spark.createDataFrame([(d, closing.get(d, closing[start] if start and d < start else None), d in published) for d in arrivals],
                                       "day date, closed_at timestamp, published boolean")
        judged = rows.join(F.broadcast(limits), "day").withColumn("late", F.coalesce(F.col("published") | (F.col("received_at") > F.col("closed_at")), F.lit(False)))
        # The batch is read whole for every pass, so the late rows are counted where they are stored.
        late = self._write(judged.where("late").drop("published", "late"), "late", epoch_id, attempt := f"a{uuid.uuid4().hex}")
        missed = {r["day"]: r["count"] for r in spark.read.parquet(late).groupBy("day").count().collect()}
        on_time = {d: n for d, r in arrivals.items() if (n := r["n_rows"] - missed.get(d, 0))}
        counts = {d: waiting.get(d, (None, 0))[1] + on_time.get(d, 0) for d in {*waiting, *on_time, *closing} - {*published}}
        # Rows that arrive at the closing time itself still count, so a day is published after it.
        final = {d for d in counts if d in closing and closing[d] < latest}
        self._write(spark.createDataFrame([(d, closing[d], counts[d]) for d in final], DAYS).coalesce(1), "closed", epoch_id, attempt)
        still_open = [(d, closing.get(d), n) for d, n in counts.items() if d not in final]
        self._write(spark.createDataFrame([(None, latest, 0), *still_open], DAYS).coalesce(1), "open", epoch_id, attempt)

    def _closed_by(self, arrivals: dict, first: dt.date) -> dict:
        """day -> closing time, for the days from ``first`` on that these arrivals close."""
        wait = (self.grace + 1) * ONE_DAY
        closed, earliest, day = {}, arrivals[max(arrivals)]["first"], max(arrivals) - wait
        while day >= first:
            if day + wait in arrivals:
                earliest = min(earliest, arrivals[day + wait]["first"])
            closed[day] = earliest
            day -= ONE_DAY
        return closed

    def _write(self, rows: DataFrame, table: str, epoch: int, attempt: str) -> str:
        path = f"{self.root}/{table}/epoch={int(epoch)}/attempt={attempt}"
        rows.write.mode("errorifexists").parquet(path)
        return path


def counts_by_issue_day(spark: SparkSession, root: str) -> DataFrame:
    """(day, closed_at, n_rows, n_late) of every day of issue that has rows."""
    closed, waiting = _state(spark, root)
    days = closed.unionByName(waiting.where("day is not null"))
    late = _complete(spark, root, "late")
    if late is None:
        return days.withColumn("n_late", F.lit(0).cast("bigint"))
    missed = late.groupBy("day").agg(F.count(F.lit(1)).alias("n_late"), F.min("closed_at").alias("_closed_at"))
    return (days.join(missed, "day", "full_outer")
            .select("day", F.coalesce("closed_at", "_closed_at").alias("closed_at"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    F.coalesce("n_late", F.lit(0)).alias("n_late")).where("n_rows + n_late > 0"))
