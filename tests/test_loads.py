"""Loads into the versioned store, reruns, stops, rejections and exports."""
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import GOLDEN_ROWS, HEADER, golden_wide, replace_row, write_csv
from thermostar.errors import CatalogConflictError, ConflictError, IntegrityError, LoadStopped, MissingInputError
from thermostar.operators.checks import check_unique
from thermostar.operators.reshape import wide_to_long
from thermostar.operators.star import build_star, build_star_from_long
from thermostar.plans import warehouse as plans
from thermostar.sinks.store import WarehouseStore
from thermostar.sources.csv import extract_csv_sources
from thermostar.sources.tables import extract_sources

TABLES = list(plans.TABLE_NAMES.values())


def _rows(store, name):
    return sorted(tuple(r) for r in store.read(name).collect())


def _load(spark, store, wide, after_write=None):
    return plans.load_star(build_star(wide, strict=False), store, after_write)


def _stop_after(key):
    def hook(written):
        if written == key:
            raise LoadStopped(written)
    return hook


@pytest.mark.parametrize("stop", ["staging", "dim_metric", "fact", "annual_by_country", "warming_by_continent"])
def test_rerun_after_stop_equals_one_run(spark, scratch_dir, stop):
    wide = golden_wide(spark, scratch_dir)
    once = WarehouseStore(spark, os.path.join(scratch_dir, "once"), register=False)
    _load(spark, once, wide).collect()
    stopped = WarehouseStore(spark, os.path.join(scratch_dir, "stopped"), register=False)
    with pytest.raises(LoadStopped):
        _load(spark, stopped, wide, _stop_after(stop))
    assert stopped.manifest() == {}
    counts = {r["table_name"]: r["row_count"] for r in _load(spark, stopped, wide).collect()}
    assert counts == {"Staging": 16, "Areas": 5, "Time Periods": 3, "Metrics": 2, "Facts": 16}
    for name in TABLES:
        assert _rows(stopped, name) == _rows(once, name), name


def test_rejected_load_keeps_previous_tables(spark, scratch_dir):
    store = WarehouseStore(spark, os.path.join(scratch_dir, "store"), register=False)
    _load(spark, store, golden_wide(spark, scratch_dir)).collect()
    before = {name: _rows(store, name) for name in TABLES}
    with pytest.raises(IntegrityError):
        _load(spark, store, golden_wide(spark, scratch_dir, GOLDEN_ROWS + [GOLDEN_ROWS[3]]))
    assert {name: _rows(store, name) for name in TABLES} == before


def test_catalog_tables_and_clustered_fact(spark, scratch_dir):
    store = WarehouseStore(spark, os.path.join(scratch_dir, "catalog"), register=True)
    _load(spark, store, golden_wide(spark, scratch_dir)).collect()
    assert spark.table("core.fact_temperature").count() == 16
    comment = {r["info_name"]: r["info_value"] for r in spark.sql("DESCRIBE DATABASE EXTENDED analytics").collect()}
    assert comment["Comment"]
    fact_dir = store.manifest()["core.fact_temperature"][0].path
    assert sorted(d for d in os.listdir(fact_dir.replace("file:", "")) if d.startswith("year=")) == [
        "year=2000", "year=2001"]
    plan = spark.read.parquet(fact_dir).where(F.col("year") == 2000)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    # Another store neither replaces these tables nor disturbs its own commit.
    other = WarehouseStore(spark, os.path.join(scratch_dir, "other"), register=True)
    with pytest.raises(CatalogConflictError):
        _load(spark, other, golden_wide(spark, scratch_dir, GOLDEN_ROWS[:3]))
    assert spark.table("core.fact_temperature").count() == 16 and set(other.snapshot()) == set(TABLES)
    for name in TABLES:
        spark.sql(f"DROP TABLE {name}")


def _many_years(spark, folder, years=19):
    """A wide file with more years than are shuffled together; the values are made up for the test."""
    columns = [f"Y{2000 + i}" for i in range(years)]
    row = "{},30,Meteorological year,1,Temperature change,°C,{}"
    rows = [row.format(area, ",".join(str(place + i / 100) for i in range(years)))
            for place, area in enumerate(["1,'001,World", "1000,'404,Kenya", "5,'005,Newland"])]
    return golden_wide(spark, folder, rows, HEADER.replace("Y1879,Y2000,Y2001", ",".join(columns)))


def test_fact_is_shuffled_before_values_become_rows(spark, scratch_dir):
    star = build_star(_many_years(spark, scratch_dir))
    assert sorted(map(tuple, star.ranged_fact.collect())) == sorted(map(tuple, star.fact.collect()))
    assert star.ranged_fact.count() == 57 and star.ranged_fact.select("fact_id").distinct().count() == 57
    plan = star.ranged_fact._jdf.queryExecution().executedPlan().toString()
    assert "Generate posexplode" in plan[:plan.index("Exchange rangepartitioning")]
    back = plans.write_clustered(star, WarehouseStore(spark, os.path.join(scratch_dir, "clustered")))
    assert sorted(map(tuple, back.select(*star.fact.columns).collect())) == sorted(map(tuple, star.fact.collect()))


def test_reports_are_shuffled_once(spark, scratch_dir):
    plans_seen = []

    class Watched(WarehouseStore):
        def write(self, version, table_name, df, partition_by=None):
            if table_name.startswith("analytics."):
                plans_seen.append(df._jdf.queryExecution().executedPlan().toString())
            return super().write(version, table_name, df, partition_by)

    _load(spark, Watched(spark, os.path.join(scratch_dir, "store")), golden_wide(spark, scratch_dir))
    assert [(p.count("Exchange rangepartitioning"), p.count("Exchange hashpartitioning")) for p in plans_seen] == [(1, 0)] * 3


def test_load_from_long_matches_full_load(spark, scratch_dir):
    wide = golden_wide(spark, scratch_dir)
    a = WarehouseStore(spark, os.path.join(scratch_dir, "a"), register=False)
    b = WarehouseStore(spark, os.path.join(scratch_dir, "b"), register=False)
    _load(spark, a, wide).collect()
    plans.load_from_long(wide_to_long(wide), b).collect()
    for name in TABLES:
        assert _rows(a, name) == _rows(b, name), name


def test_long_rows_are_ranked_without_their_texts(spark, scratch_dir):
    wide = _many_years(spark, scratch_dir)
    star, long = build_star(wide), build_star_from_long(wide_to_long(wide))
    assert "area_name" not in long.fact._jdf.queryExecution().optimizedPlan().toString()
    for a, b in ((star.staging, long.staging), (star.fact, long.fact)):
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rules = {(r["table_name"], r["rule"]): r["violations"] for r in check_unique(long).collect()}
    assert set(rules.values()) == {0}
    twice = build_star_from_long(wide_to_long(wide).unionByName(wide_to_long(wide).where("year = 2003")))
    rules = {(r["table_name"], r["rule"]): r["violations"] for r in check_unique(twice).collect()}
    assert {rule for rule, n in rules.items() if n} == {("fact", "grain")} and rules["fact", "grain"] == 3


def test_refresh_publishes_reports(spark, scratch_dir):
    store = WarehouseStore(spark, os.path.join(scratch_dir, "refresh"), register=False)
    _load(spark, store, golden_wide(spark, scratch_dir)).collect()
    counts = {r["report"]: r["row_count"] for r in plans.refresh_analytics(store).collect()}
    assert counts == {"annual_by_country": 4, "seasonal_patterns": 1, "warming_by_continent": 1}


def test_missing_inputs_are_named_together(spark, scratch_dir):
    with pytest.raises(MissingInputError) as err:
        extract_sources(spark, scratch_dir)
    assert set(err.value.missing) == {"temperature_wide", "area_codes", "element_codes"}


def test_load_from_csv_files(spark, scratch_dir):
    main = write_csv(scratch_dir, replace_row(7, '1001,\'900,"Test\nland, ""Republic""",30,Meteorological year,1,Temperature change,°C,,,1.1'))
    areas = write_csv(scratch_dir, ["1,'001,World"], "Area Code, M49 Code, Area")
    elements = write_csv(scratch_dir, ["1,Temperature change"], "Element Code,Element")
    store = WarehouseStore(spark, os.path.join(scratch_dir, "csv"))
    counts = plans.load_sources(extract_csv_sources(spark, main, areas, elements), store)
    assert {r["table_name"]: r["row_count"] for r in counts.collect()}["Facts"] == 16
    assert 'Test\nland, "Republic"' in {r["area_name"] for r in store.read("core.dim_area").collect()}
    with pytest.raises(MissingInputError) as problem:
        extract_csv_sources(spark, main, areas + "-1", elements + "-1")
    assert "area_codes" in str(problem.value) and "element_codes" in str(problem.value)


def test_adding_a_year_keeps_what_is_stored(spark, scratch_dir):
    store = WarehouseStore(spark, os.path.join(scratch_dir, "years"))
    _load(spark, store, golden_wide(spark, scratch_dir))
    before = {name: _rows(store, name) for name in TABLES}
    header = HEADER.replace("Y1879,Y2000,Y2001", "Y2002")
    row = "{},30,Meteorological year,1,Temperature change,°C,{}"
    rows = [row.format("1000,'404,Kenya", "1.5"), row.format("5,'005,Newland", "NA"), row.format("1,'001,World", "0.9")]
    added = plans.add_year(golden_wide(spark, scratch_dir, rows, header), store)
    areas = {r["m49_code"]: r["area_key"] for r in store.read("core.dim_area").collect()}
    assert areas["'005"] == 6 and _rows(store, "core.dim_area")[:5] == before["core.dim_area"]
    assert sorted((r["fact_id"], r["area_key"], r["year"], str(r["value"])) for r in added.collect()) == [
        (17, areas["'001"], 2002, "0.9000"), (18, areas["'404"], 2002, "1.5000"), (19, 6, 2002, "None")]
    assert [r for r in _rows(store, "core.fact_temperature") if r[0] <= 16] == before["core.fact_temperature"]
    assert store.read("staging.raw_temperature").count() == 19
    assert {r["year"] for r in store.read("analytics.annual_by_country").collect()} == {2000, 2001, 2002}
    after = {name: _rows(store, name) for name in TABLES}
    renamed = [row.format("1000,'404,Kenya Republic", "1.5")]
    for again, columns in ((rows, header), (renamed, header.replace("Y2002", "Y2003"))):
        with pytest.raises(ConflictError):
            plans.add_year(golden_wide(spark, scratch_dir, again, columns), store)
    assert {name: _rows(store, name) for name in TABLES} == after
