"""The warehouse load as one Spark application.

Order of work:

1. read the inputs (one error names every missing one);
2. build staging, dimensions and fact as DataFrames;
3. run every integrity check and reject the load on any violation -
   before the first write, so a rejected load changes nothing;
4. write staging, dimensions and the fact into a new version of the
   store, then compute the reports from the fact and dimensions read back
   from those files (the lineage of the reports starts at the stored fact);
5. commit: one appended manifest makes all eight tables visible at once.

A stop anywhere before step 5 leaves the previous commit in force, and a
rerun writes a fresh version, so restarting needs no cleanup.
"""
from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermostar.errors import ConflictError, IntegrityError
from thermostar.operators import reports
from thermostar.operators.checks import integrity_report, violations_of
from thermostar.operators.ids import with_dense_ids
from thermostar.operators.star import (
    FACT_COLUMNS,
    Star,
    build_star,
    build_star_from_long,
    extend_dim_area,
    star_rows,
    with_keys,
)
from thermostar.session import warehouse_root
from thermostar.sinks.clustered import clustered_fact
from thermostar.sinks.store import WarehouseStore, Written, new_version
from thermostar.sources.header import inspect_header
from thermostar.sources.tables import extract_sources, source_counts

STAT_LABELS = [
    ("Staging", "staging"),
    ("Areas", "dim_area"),
    ("Time Periods", "dim_time_period"),
    ("Metrics", "dim_metric"),
    ("Facts", "fact"),
]

TABLE_NAMES = {
    "staging": "staging.raw_temperature",
    "dim_area": "core.dim_area",
    "dim_time_period": "core.dim_time_period",
    "dim_metric": "core.dim_metric",
    "fact": "core.fact_temperature",
    "annual_by_country": "analytics.annual_by_country",
    "seasonal_patterns": "analytics.seasonal_patterns",
    "warming_by_continent": "analytics.warming_by_continent",
}
REPORT_BUILDERS = {
    "annual_by_country": reports.annual_by_country,
    "seasonal_patterns": reports.seasonal_patterns,
    "warming_by_continent": reports.warming_by_continent,
}
REPORTS = list(REPORT_BUILDERS)

AfterWrite = Callable[[str], None]


def default_store(spark: SparkSession, name: str = "thermostar") -> WarehouseStore:
    """The store under the session's warehouse directory."""
    return WarehouseStore(spark, f"{warehouse_root(spark)}/{name}")


def table_counts(star: Star) -> DataFrame:
    """Row counts labelled Staging, Areas, Time Periods, Metrics, Facts.

    Every wide row makes one staging row and one fact per valid year, so a
    star built from a wide file is counted on its wide rows.
    """
    frames = {"staging": star.staging, "dim_area": star.dim_area, "dim_time_period": star.dim_time_period,
              "dim_metric": star.dim_metric, "fact": star.fact}
    if star.keyed is None:
        return _labelled_counts(frames)
    years = len(star.header.valid_year_columns())
    return _labelled_counts(frames | {"staging": star.ranked.rows, "fact": star.keyed}, {"staging": years, "fact": years})


def _labelled_counts(frames: dict, rows_each: dict | None = None) -> DataFrame:
    """Counts of ``frames``, times the rows that each of their rows stands for."""
    each = rows_each or {}
    parts = [frames[key].agg((F.count(F.lit(1)) * each.get(key, 1)).alias("row_count"))
             .select(F.lit(label).alias("table_name"), "row_count") for label, key in STAT_LABELS]
    return reduce(DataFrame.unionByName, parts)


def validate(star: Star) -> DataFrame:
    """Run every integrity check; raise IntegrityError on any violation."""
    report = integrity_report(star)
    bad = violations_of(report)
    if bad:
        raise IntegrityError(bad)
    return report


def _notify(after_write: AfterWrite | None, key: str) -> None:
    if after_write is not None:
        after_write(key)


def write_reports(store: WarehouseStore, version: str, fact: DataFrame, dim_area: DataFrame,
                  dim_time_period: DataFrame, dim_metric: DataFrame,
                  after_write: AfterWrite | None = None) -> list:
    """Compute the three reports from a star and write them sorted in
    reading order.

    Every report is grouped by area name and year, among others, and read in
    their order, so one range partitioning serves its grouping and its sort."""
    rows = star_rows(fact, dim_area, dim_time_period, dim_metric).repartitionByRange("area_name", "year")
    built = {key: build(rows) for key, build in REPORT_BUILDERS.items()}
    written = []
    for key in REPORTS:
        written.append(store.write(version, TABLE_NAMES[key], reports.sorted_for_reading(built[key], key)))
        _notify(after_write, key)
    return written


def _fact_by_year(star: Star) -> DataFrame:
    """The fact in its storage layout."""
    return clustered_fact(star.fact, ranged=True) if star.ranged_fact is None else clustered_fact(star.ranged_fact)


def write_star(store: WarehouseStore, version: str, star: Star, after_write: AfterWrite | None = None) -> dict:
    """Write staging, dimensions and the clustered fact of a version."""
    written = {}
    plan = [
        ("staging", star.staging, None),
        ("dim_area", star.dim_area, None),
        ("dim_time_period", star.dim_time_period, None),
        ("dim_metric", star.dim_metric, None),
        ("fact", _fact_by_year(star), ["year"]),
    ]
    for key, df, parts in plan:
        written[key] = store.write(version, TABLE_NAMES[key], df, partition_by=parts)
        _notify(after_write, key)
    return written


def load_star(star: Star, store: WarehouseStore, after_write: AfterWrite | None = None) -> DataFrame:
    """Validate, write and commit one load; returns the five row counts of
    the written tables, read back."""
    spark = star.staging.sparkSession
    validate(star)
    version = new_version()
    written = write_star(store, version, star, after_write)
    back = {k: spark.read.parquet(w.path) for k, w in written.items()}
    report_written = write_reports(store, version, back["fact"], back["dim_area"], back["dim_time_period"],
                                   back["dim_metric"], after_write)
    store.commit(list(written.values()) + report_written)
    return _labelled_counts(back)


def full_load(spark: SparkSession, data_dir: str, store: WarehouseStore | None = None,
              after_write: AfterWrite | None = None) -> DataFrame:
    """Wide file and both lookups to a validated, committed warehouse.

    The lookups must exist and are counted, never joined.
    """
    store = store or default_store(spark)
    sources = extract_sources(spark, data_dir)
    return load_sources(sources, store, after_write)


def load_sources(sources: dict, store: WarehouseStore, after_write: AfterWrite | None = None) -> DataFrame:
    """Load the main table of ``sources``; the lookups beside it are counted."""
    source_counts(sources).collect()
    return load_star(build_star(sources["main"], strict=False), store, after_write)


def load_from_long(long: DataFrame, store: WarehouseStore | None = None,
                   after_write: AfterWrite | None = None) -> DataFrame:
    """Load already reshaped long rows (the output of ``wide_to_long``)."""
    store = store or default_store(long.sparkSession)
    return load_star(build_star_from_long(long), store, after_write)


def refresh_analytics(store: WarehouseStore) -> DataFrame:
    """Recompute the three reports from the committed star and publish them
    together in one commit; returns their row counts, read back."""
    spark = store.spark
    committed = store.snapshot()
    tables = {k: committed[TABLE_NAMES[k]] for k in ["fact", "dim_area", "dim_time_period", "dim_metric"]}
    version = new_version()
    written = write_reports(store, version, tables["fact"], tables["dim_area"], tables["dim_time_period"],
                            tables["dim_metric"])
    store.commit(written)
    parts = [spark.read.parquet(w.path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(key).alias("report"), "row_count") for key, w in zip(REPORTS, written)]
    return reduce(DataFrame.unionByName, parts)


def written_table_counts(store: WarehouseStore) -> DataFrame:
    """(namespace, table_name, row_count) of every committed table, read back."""
    committed, parts = store.snapshot(), []
    for name in TABLE_NAMES.values():
        ns, table = name.split(".", 1)
        parts.append(committed[name].agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(ns).alias("namespace"), F.lit(table).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def write_clustered(star: Star, store: WarehouseStore) -> DataFrame:
    """Store the fact by year and area, and the reports in reading order;
    returns the fact as read back."""
    version = new_version()
    fact = store.write(version, TABLE_NAMES["fact"], _fact_by_year(star), partition_by=["year"])
    back = store.spark.read.parquet(fact.path)
    store.commit([fact, *write_reports(store, version, back, star.dim_area, star.dim_time_period, star.dim_metric)])
    return back


def add_year(wide: DataFrame, store: WarehouseStore) -> DataFrame:
    """Add a wide file of new years to a loaded warehouse; returns the facts added.

    Stored dimension rows keep their keys and stored facts stay as they are:
    the new facts become further parts of the fact and staging tables.  The
    load changes nothing if a series and year is repeated or already stored,
    if a code comes with other attributes than those stored, or for any
    reason that a full load fails.
    """
    header, committed = inspect_header(wide), store.snapshot()
    old = {k: committed[TABLE_NAMES[k]] for k in ("staging", "dim_area", "dim_time_period", "dim_metric", "fact")}
    star = build_star(wide, strict=False, header=header)
    validate(star)
    dim_area = extend_dim_area(old["dim_area"], star.dim_area)
    dim_time_period = extended(old["dim_time_period"], star.dim_time_period, "period_key", "period_code")
    dim_metric = extended(old["dim_metric"], star.dim_metric, "metric_key", "metric_code")
    for new, kept in ((star.dim_area, dim_area), (star.dim_time_period, dim_time_period), (star.dim_metric, dim_metric)):
        described = [c for c in new.columns if not c.endswith("_key")]
        other = new.select(*described).exceptAll(kept.select(*described)).limit(5).collect()
        if other:
            raise ConflictError("codes with other attributes than those loaded: " + "; ".join(map(str, other)))
    keys = ["area_key", "period_key", "metric_key"]
    rows = with_keys(star.staging, dim_area, dim_time_period, dim_metric).select("year", *keys, "value")
    years = list(header.valid_year_columns().values())
    stored_years = old["fact"].where(F.col("year").isin(years))
    again = rows.join(stored_years, ["year", *keys], "left_semi").limit(5).collect()
    if again:
        raise ConflictError("series and years that are already loaded: " + "; ".join(map(str, again)))
    first = {k: old[k].agg(F.max(c)).first()[0] or 0 for k, c in (("fact", "fact_id"), ("staging", "id"))}
    facts = with_dense_ids(rows, ["year", *keys], "fact_id").withColumn("fact_id", F.col("fact_id") + first["fact"])
    staging = star.staging.withColumn("id", F.col("id") + first["staging"])
    version = new_version()
    added = [store.write(version, TABLE_NAMES["staging"], staging),
             store.write(version, TABLE_NAMES["fact"], clustered_fact(facts.select(*FACT_COLUMNS), ranged=True), partition_by=["year"])]
    written = [store.write(version, TABLE_NAMES[k], df) for k, df in
               (("dim_area", dim_area), ("dim_time_period", dim_time_period), ("dim_metric", dim_metric))]
    new_facts = store.spark.read.parquet(added[1].path)
    dims = [store.spark.read.parquet(w.path) for w in written]
    # Reports are grouped by year: only the years of the file are computed, and stored rows of other years stay.
    rows = star_rows(stored_years.unionByName(new_facts), *dims)
    fresh = {k: build(rows) for k, build in REPORT_BUILDERS.items()}
    if stored_years.isEmpty():
        added += [store.write(version, TABLE_NAMES[k], reports.sorted_for_reading(r, k)) for k, r in fresh.items()]
    else:
        others = {k: committed[TABLE_NAMES[k]].where(~F.col("year").isin(years)) for k in fresh}
        written += [store.write(version, TABLE_NAMES[k], reports.sorted_for_reading(others[k].unionByName(r), k)) for k, r in fresh.items()]
    store.commit(written, added)
    return new_facts.select(*FACT_COLUMNS)


def extended(dim: DataFrame, fresh: DataFrame, key: str, code: str) -> DataFrame:
    """``dim`` with the rows of ``fresh`` whose code it lacks, keyed after its largest key."""
    top = dim.agg(F.max(key)).first()[0] or 0
    new = fresh.join(dim.select(code), code, "left_anti")
    # A key's place among the new ones; periods and metrics are few.
    place = F.row_number().over(Window.orderBy(key)) + F.lit(top)
    return dim.unionByName(new.withColumn(key, place.cast("int")).select(*dim.columns))
