"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; the operators
they compose live in ``thermostar.operators``.
"""
from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermostar import vocab
from thermostar.errors import LoadStopped
from thermostar.functions import period_type_of, quarter_of
from thermostar.operators import checks, classify, clusters, groups, patterns, quality, reports, revisions, series, trends
from thermostar.operators.ids import stored
from thermostar.operators.reshape import classified_wide
from thermostar.operators.reshape import unpivot_years as _unpivot_years
from thermostar.operators.reshape import wide_to_long as _wide_to_long
from thermostar.operators.star import (
    Descriptions,
    Star,
    build_dim_area,
    build_dim_metric,
    build_dim_time_period,
    build_star,
    describe_wide,
    extend_dim_area,
    long_star_rows,
    rank_wide,
    require_consistent,
    require_known_periods,
    staging_of,
)
from thermostar.plans import updates
from thermostar.plans import warehouse as plans
from thermostar.session import warehouse_root
from thermostar.sinks.jdbc import export_staging
from thermostar.sinks.store import WarehouseStore, new_version
from thermostar.sources.header import inspect_header
from thermostar.sources.tables import GROUPS, NEXT_YEAR, REVISIONS, WIDE, extract_sources, read_table, source_counts
from thermostar.streaming import revisions as revision_streams
from thermostar.streaming.issue_days import counts_by_issue_day

def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WIDE)


def _star(spark: SparkSession, data_dir: str, strict: bool = True) -> Star:
    return build_star(_wide(spark, data_dir), strict=strict)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star rows for read-only analyses (see ``long_star_rows``)."""
    return long_star_rows(_wide(spark, data_dir))


# --- sources -------------------------------------------------------------

def source_extract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the main file and of both lookups; one error names every
    missing input."""
    return source_counts(extract_sources(spark, data_dir))


# --- reshape and classification ------------------------------------------

def unpivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every year column of the wide file as rows, before any filter."""
    return _unpivot_years(_wide(spark, data_dir))


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified long rows for the valid years, missing values kept."""
    wide = _wide(spark, data_dir)
    require_known_periods(classified_wide(wide, strict_periods=False))
    return _wide_to_long(wide)


def classify_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.classify_areas(_wide(spark, data_dir))


def area_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.area_parents(_wide(spark, data_dir))


def classify_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.classify_periods(_wide(spark, data_dir))


# --- quality ---------------------------------------------------------------

def extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature changes beyond ±20 °C; an unknown period name fails the job."""
    return quality.extreme_values(wide_to_long(spark, data_dir))


def extreme_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five extreme values; an unknown period name fails the job."""
    return quality.extreme_sample(wide_to_long(spark, data_dir))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_profile(_wide(spark, data_dir))


def area_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.area_type_counts(_wide(spark, data_dir))


def period_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.period_type_counts(_wide(spark, data_dir))


# --- star schema -----------------------------------------------------------

def staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long rows conformed to staging: typed columns, 4-decimal values and
    dense ids in (year, area_code, m49_code, months_code, element_code) order.
    They replace the staging table."""
    wide = _wide(spark, data_dir)
    require_known_periods(classified_wide(wide, strict_periods=False))
    return _published(spark, "tables", "staging.raw_temperature", staging_of(rank_wide(wide, inspect_header(wide))))


def _described(spark: SparkSession, data_dir: str) -> Descriptions:
    """The distinct areas, periods and metrics of the wide file, found to be consistent."""
    found = describe_wide(_wide(spark, data_dir))
    require_consistent(found, series=False)
    return found


def dim_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_area(_described(spark, data_dir).areas)


def dim_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_time_period(_described(spark, data_dir).periods)


def dim_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_metric(_described(spark, data_dir).metrics)


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per staging row; they replace the fact table."""
    return _published(spark, "tables", "core.fact_temperature", _star(spark, data_dir).fact)


def star_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).star_rows()


def load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in staging, the three dimensions and the fact of a load."""
    from thermostar.plans.warehouse import table_counts
    return table_counts(_star(spark, data_dir))


# --- reports ---------------------------------------------------------------

def annual_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report, stored as its table and read back."""
    return _published(spark, "tables", "analytics.annual_by_country", reports.annual_by_country(_rows(spark, data_dir)))


def seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report, stored as its table and read back."""
    return _published(spark, "tables", "analytics.seasonal_patterns", reports.seasonal_patterns(_rows(spark, data_dir)))


def warming_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report, stored as its table and read back."""
    return _published(spark, "tables", "analytics.warming_by_continent", reports.warming_by_continent(_rows(spark, data_dir)))


def ordered_annual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ordered_annual_report(reports.annual_by_country(_rows(spark, data_dir)))


def slice_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country annual temperature change values of 1991-2020."""
    return reports.slice_series(_rows(spark, data_dir), ["country"], ["annual"], [vocab.TEMPERATURE_CHANGE],
                                1991, 2020)


# --- integrity checks ------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(_star(spark, data_dir, strict=False))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_domains(_star(spark, data_dir, strict=False))


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_widths(_star(spark, data_dir, strict=False))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(_star(spark, data_dir, strict=False))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_references(_star(spark, data_dir, strict=False))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.integrity_report(_star(spark, data_dir, strict=False))


# --- series analytics ------------------------------------------------------


WORLD_M49 = "'0000001"
CONTINENT_M49 = ["'0000001", "'0000011", "'0000012", "'0000013", "'0000014", "'0000015"]


def area_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The world's annual temperature change series."""
    return series.area_time_series(_rows(spark, data_dir), WORLD_M49, 30, vocab.TEMPERATURE_CHANGE)


def compare_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The world and the five continents, year by year, against the world."""
    return series.compare_areas(_rows(spark, data_dir), CONTINENT_M49)


def continent_world_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.continent_world_gap(_rows(spark, data_dir))


def first_year_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.first_year_above_threshold(_rows(spark, data_dir), 1.5)


def top_warming_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.top_warming_countries(_rows(spark, data_dir), 2015, 2024, 10)


def warming_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.warming_trend_by_country(_rows(spark, data_dir))


def decade_mean_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.decade_mean_by_area(_rows(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.year_over_year_change(_rows(spark, data_dir))


def rolling_ten_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_ten_year_mean(_rows(spark, data_dir))


def seasonal_cycle_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return series.seasonal_cycle_by_country(rows, _season_quarters(_wide(spark, data_dir)), 1991, 2020)


def _season_quarters(wide: DataFrame) -> DataFrame:
    """(period_code, period_type, quarter) of the periods present, read from
    the wide rows; one row per known period name."""
    periods = wide.select(F.col("months_code").cast("int").alias("period_code"), "months").distinct()
    return periods.select("period_code", period_type_of("months").alias("period_type"), quarter_of("months").cast("int").alias("quarter"))


def area_rank_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked within their subregion by mean annual change, per decade."""
    return series.area_rank_by_decade(_rows(spark, data_dir), dim_area(spark, data_dir), read_table(spark, data_dir, GROUPS))


def group_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published annual change of every area group beside the mean of its members."""
    return series.group_reconciliation(_rows(spark, data_dir), read_table(spark, data_dir, GROUPS))


def coverage_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.coverage_by_area(_rows(spark, data_dir))


def approx_median_change_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.approx_median_change_by_year(_rows(spark, data_dir))


def approx_reporting_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.approx_reporting_areas(_rows(spark, data_dir))


def list_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.list_areas(dim_area(spark, data_dir))


def area_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.area_ancestry(dim_area(spark, data_dir))


def warming_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.warming_forecast(_rows(spark, data_dir))


# --- revision feed (batch) ---------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVISIONS)


def revision_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.revision_quarantine(_feed(spark, data_dir))


def revision_latest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.revision_latest_series(_feed(spark, data_dir))


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.late_revisions(_feed(spark, data_dir))


def revision_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.revision_duplicates(_feed(spark, data_dir))


def revision_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.revision_value_changes(_wide(spark, data_dir), _feed(spark, data_dir))


def revised_annual_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country report after all revisions, stored as a table of its own."""
    return _published(spark, "revised", "analytics.annual_by_country_revised",
                      revisions.revised_annual_by_country(_wide(spark, data_dir), _feed(spark, data_dir)))


def value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value each series and year ever had and when it was valid, stored as a table."""
    return _published(spark, "history", "core.value_history", revisions.value_history(_wide(spark, data_dir), _feed(spark, data_dir)))


def revised_report_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 9, 30)) -> DataFrame:
    """The country report as it stood at the end of ``as_of`` (UTC), read from the stored value history."""
    return revisions.revised_report_as_of(_wide(spark, data_dir), _feed(spark, data_dir), value_history(spark, data_dir), as_of)


def revised_warming_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.revised_warming_by_continent(_wide(spark, data_dir), _feed(spark, data_dir))


# --- loads and sinks ---------------------------------------------------------



def _store(spark: SparkSession, label: str) -> WarehouseStore:
    """A store of its own per purpose; only the main warehouse fills the catalog."""
    return WarehouseStore(spark, f"{warehouse_root(spark)}/thermostar/{label}", register=label == "warehouse")


def _published(spark: SparkSession, label: str, table: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` as a committed table and read it back."""
    store = _store(spark, label)
    store.commit([store.write(new_version(), table, rows)])
    return store.read(table)


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide file and lookups to a committed warehouse; the five row counts."""
    return plans.full_load(spark, data_dir, _store(spark, "warehouse"))


def warehouse_load_from_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the long rows of the wide file; the five row counts."""
    long = wide_to_long(spark, data_dir)
    return plans.load_from_long(long, _store(spark, "from_long"))


def analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star, then recompute and publish the three reports."""
    store = _store(spark, "warehouse")
    plans.load_star(_star(spark, data_dir, strict=False), store)
    return plans.refresh_analytics(store)


def stop_after(table_key: str):
    """A write hook that stops a load right after ``table_key`` is written."""
    def hook(key: str) -> None:
        if key == table_key:
            raise LoadStopped(f"load stopped after writing {key}")
    return hook


def warehouse_reload_after_stop(spark: SparkSession, data_dir: str, stop_at: str = "fact") -> DataFrame:
    """Run the full load, stop it right after the fact is written, and run
    it again on the same inputs.  The rerun needs no cleanup and publishes
    exactly the tables of an uninterrupted run."""
    store = _store(spark, f"reload-{new_version()}")
    try:
        plans.full_load(spark, data_dir, store, after_write=stop_after(stop_at))
    except LoadStopped:
        pass
    return plans.full_load(spark, data_dir, store)


def write_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and list every written table with its row count."""
    store = _store(spark, "warehouse")
    plans.load_star(_star(spark, data_dir, strict=False), store)
    return plans.written_table_counts(store)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide file, then add the next year's file to it; the facts added."""
    store = _store(spark, f"incremental-{new_version()}")
    plans.load_star(_star(spark, data_dir, strict=False), store)
    return plans.add_year(read_table(spark, data_dir, NEXT_YEAR), store)


def warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide file, then carry the next year's file and all revisions
    into it; the report rows this touches, per report and year."""
    store = _store(spark, f"update-{new_version()}")
    plans.load_star(_star(spark, data_dir, strict=False), store)
    return updates.update_warehouse(read_table(spark, data_dir, NEXT_YEAR), _feed(spark, data_dir), store)


def write_clustered_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact partitioned by year and sorted by keys, and the sorted
    reports; rows per year as read back."""
    back = plans.write_clustered(_star(spark, data_dir), _store(spark, "clustered"))
    return back.groupBy("year").agg(F.count(F.lit(1)).alias("row_count")).select(F.col("year").cast("int"), "row_count")


def write_jdbc_export(spark: SparkSession, data_dir: str, url: str | None = None,
                      table: str = "STAGING_RAW_TEMPERATURE", batch_size: int = 1000,
                      num_partitions: int = 4) -> DataFrame:
    """Export staging rows to a database table in batches; the table as
    read back.  Without a URL an embedded in-memory Derby database is used,
    which only the local JVM can see."""
    url = url or "jdbc:derby:memory:thermostar;create=true"
    return export_staging(staging_rows(spark, data_dir), url, table, batch_size, num_partitions)


# --- revision feed (stream) ----------------------------------------------------



def apply_revision_stream(spark: SparkSession, data_dir: str, root: str, which=revision_streams.QUERIES) -> None:
    """Run the revision streams over the feed files of ``data_dir`` into
    ``root`` (outputs and checkpoints); resumes where a previous run on the
    same root stopped."""
    revision_streams.run_revision_streams(spark, data_dir, f"{root}/out", f"{root}/checkpoints", which)


def _stream_root(spark: SparkSession, data_dir: str) -> str:
    """The folder of the feed's present run.  A run goes on where the last one
    stopped; if a file already read has changed since, a new run starts."""
    base = f"{warehouse_root(spark)}/thermostar/revision-stream-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    return f"{base}/{revision_streams.current_run(spark, data_dir, base)}"


def revision_stream_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the feed, read as a stream, to the fact of the wide file.

    Publishes the merged fact, the area dimension extended with new areas
    and the quarantine of rejected rows as one commit, and returns the
    merged fact as read back.
    """
    root = root or _stream_root(spark, data_dir)
    apply_revision_stream(spark, data_dir, root)
    wide = _wide(spark, data_dir)
    header = inspect_header(wide)
    winners = revision_streams.stream_winners(spark, f"{root}/out", list(header.year_columns))
    if winners is None:
        merged = revisions.merged_series(wide, _feed(spark, data_dir).limit(0))
    else:
        merged = revisions.merge_with_winners(wide, stored(winners, "winners"))
    fact = revisions.revision_stream_merge(wide, merged=merged)
    dim = extend_dim_area(dim_area(spark, data_dir), revisions.new_areas(merged))
    store = WarehouseStore(spark, f"{root}/tables")
    version = new_version()
    written = [store.write(version, "core.fact_temperature_revised", fact),
               store.write(version, "core.dim_area", dim)]
    quarantine = revision_streams.stream_quarantine(spark, f"{root}/out")
    if quarantine is not None:
        written.append(store.write(version, "staging.revision_quarantine", quarantine))
    store.commit(written)
    return spark.read.parquet(written[0].path)


def revisions_per_day(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Final per-day arrival counts of the feed, as the running stream count
    ends up."""
    root = root or _stream_root(spark, data_dir)
    apply_revision_stream(spark, data_dir, root, which=("daily",))
    out = revision_streams.stream_daily_counts(spark, f"{root}/out")
    if out is None:
        return revisions.revisions_per_day(_feed(spark, data_dir).limit(0))
    return out


def revisions_by_issue_day(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Final count of feed rows per day of issue, and the rows that came too late for it."""
    root = root or _stream_root(spark, data_dir)
    apply_revision_stream(spark, data_dir, root, which=("issue_days",))
    return counts_by_issue_day(spark, f"{root}/out/issue_days")


def group_quantiles_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of monthly changes per area group and decade, answered from stored yearly summaries."""
    summaries = groups.yearly_summaries(_rows(spark, data_dir), read_table(spark, data_dir, GROUPS))
    return groups.quantiles_by_decade(_published(spark, "summaries", "analytics.group_year_summaries", summaries))


def consistent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of all areas for 2025 to 2034 in which every group equals the mean of its members."""
    return groups.consistent_forecast(_rows(spark, data_dir), read_table(spark, data_dir, GROUPS), 2025, 2034)


def warming_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five strongest patterns over the years that countries share; their loadings are stored as a table."""
    found, loadings = patterns.warming_patterns(_rows(spark, data_dir))
    _published(spark, "patterns", "analytics.country_pattern_loadings", loadings)
    return found


def longest_warm_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest unbroken run of months warmer than the reference climate, for every area."""
    return trends.longest_warm_streaks(_rows(spark, data_dir))


def warming_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years in which each country's pace of warming changed, and the trend of every segment."""
    return trends.warming_breaks(_rows(spark, data_dir), shortest=10, penalty=1.5)


def warming_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust trend of every area and period, and whether it is more than chance."""
    return trends.warming_significance(_rows(spark, data_dir), least_values=10, false_discoveries=0.05)


def country_warming_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries grouped by similar seasonal warming profiles (k-means, k=4)."""
    return clusters.country_warming_clusters(_rows(spark, data_dir), _season_quarters(_wide(spark, data_dir)))
