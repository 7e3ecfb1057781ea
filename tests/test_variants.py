"""One change at a time to the golden fixture."""
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import GOLDEN_ROWS, HEADER, golden_wide, replace_row, write_csv
from thermostar import jobs
from thermostar.errors import HeaderError, HierarchyError, UnknownPeriodError
from thermostar.operators import checks, reports
from thermostar.operators.reshape import wide_to_long
from thermostar.operators.star import build_star
from thermostar.sources.csv import read_wide_csv


def test_csv_missing_tokens_quotes_and_codes(spark, scratch_dir):
    rows = replace_row(1, '11,004,"Af""rica",30,Meteorological year,1,Temperature change,°C,,NA,')
    wide = golden_wide(spark, scratch_dir, rows)
    row = wide.where(F.col("area_code") == 11).collect()[0]
    assert row["area"] == 'Af"rica'
    assert row["m49_code"] == "004"
    long = wide_to_long(wide).where(F.col("area_code") == 11).collect()
    assert all(r["value"] is None for r in long)


def test_extra_column_is_ignored(spark, scratch_dir):
    rows = [r + ",note" for r in GOLDEN_ROWS]
    wide = golden_wide(spark, scratch_dir, rows, HEADER + ",Note")
    assert "Note" not in wide_to_long(wide).columns
    assert wide_to_long(wide).count() == 16


@pytest.mark.parametrize("header", [
    HEADER.replace("Y2000", "Y2000F"),
    "Area Code,Area Code (M49),Area,Months Code,Months,Element Code,Element,Unit",
])
def test_bad_year_headers_fail(spark, scratch_dir, header):
    n = header.count(",") + 1
    rows = [",".join(r.split(",")[:n]) if "Testland" not in r else r for r in GOLDEN_ROWS[:3]]
    wide = read_wide_csv(spark, write_csv(scratch_dir, rows, header))
    with pytest.raises(HeaderError):
        wide_to_long(wide)


def test_missing_unit_column_fails(spark, scratch_dir):
    header = HEADER.replace(",Unit", "")
    rows = [r.replace(",°C", "") for r in GOLDEN_ROWS[:3]]
    with pytest.raises(HeaderError):
        read_wide_csv(spark, write_csv(scratch_dir, rows, header))


def test_padded_month_keeps_type_loses_number(spark, scratch_dir):
    rows = replace_row(6, "1000,'404,Kenya,1, January,1,Temperature change,°C,,0.2,20.0001")
    long = wide_to_long(golden_wide(spark, scratch_dir, rows)).where(F.col("months_code") == 1).collect()
    assert {r["period_type"] for r in long} == {"month"}
    assert {r["month_number"] for r in long} == {None}


def test_tab_before_subregion(spark, scratch_dir):
    rows = replace_row(2, "101,'014,\tEastern Africa,30,Meteorological year,1,Temperature change,°C,,0.4,0.6")
    star = build_star(golden_wide(spark, scratch_dir, rows))
    row = star.dim_area.where(F.col("area_code") == 101).collect()[0]
    assert row["area_type"] == "subregion"
    assert row["parent_area_key"] is None


@pytest.mark.parametrize("name", ["European Union", "world"])
def test_unlisted_names_are_countries(spark, scratch_dir, name):
    rows = replace_row(0, f"1,'001,{name},30,Meteorological year,1,Temperature change,°C,0.1,0.7,0.8")
    star = build_star(golden_wide(spark, scratch_dir, rows))
    assert star.dim_area.where(F.col("area_code") == 1).collect()[0]["area_type"] == "country"


def test_empty_area_name_is_counted(spark, scratch_dir):
    rows = replace_row(6, "1000,'405,,1,January,1,Temperature change,°C,,0.2,20.0001")
    star = build_star(golden_wide(spark, scratch_dir, rows), strict=False)
    report = {(r["table_name"], r["rule"]): r["violations"] for r in checks.check_not_null(star).collect()}
    assert report[("staging", "not_null:area_name")] == 2
    assert report[("dim_area", "not_null:area_type")] == 1


def test_without_world_continent_has_no_parent(spark, scratch_dir):
    star = build_star(golden_wide(spark, scratch_dir, GOLDEN_ROWS[1:]))
    assert star.dim_area.where(F.col("area_name") == "Africa").collect()[0]["parent_area_key"] is None


def test_second_world_fails(spark, scratch_dir):
    rows = GOLDEN_ROWS + ["2,'009,World,30,Meteorological year,1,Temperature change,°C,,0.1,0.2"]
    with pytest.raises(HierarchyError):
        build_star(golden_wide(spark, scratch_dir, rows))


def test_ascii_season_fails(spark, scratch_dir):
    rows = replace_row(5, "1000,'404,Kenya,21,Dec-Jan-Feb,1,Temperature change,°C,,-20.5,")
    with pytest.raises(UnknownPeriodError):
        build_star(golden_wide(spark, scratch_dir, rows))


def test_year_bounds(spark, scratch_dir):
    header = HEADER.replace("Y1879,Y2000,Y2001", "Y1880,Y2200,Y2201")
    long = wide_to_long(golden_wide(spark, scratch_dir, header=header))
    assert sorted({r["year"] for r in long.collect()}) == [1880, 2200]


@pytest.mark.parametrize("cell", ["1000000", "Infinity"])
def test_values_that_do_not_fit_are_counted(spark, scratch_dir, cell):
    rows = replace_row(4, f"1000,'404,Kenya,30,Meteorological year,2,Standard Deviation,°C,,{cell},21")
    star = build_star(golden_wide(spark, scratch_dir, rows), strict=False)
    report = {r["rule"]: r["violations"] for r in checks.check_widths(star).collect()}
    assert report["value_precision"] == 1


def test_long_m49_code_is_counted(spark, scratch_dir):
    rows = replace_row(7, "1001,'9000000000,Testland,30,Meteorological year,1,Temperature change,°C,,,1.1")
    star = build_star(golden_wide(spark, scratch_dir, rows), strict=False)
    report = {r["rule"]: r["violations"] for r in checks.check_widths(star).collect()}
    assert report["width:m49_code"] == 2


def test_repeated_row_and_second_name_are_counted(spark, scratch_dir):
    star = build_star(golden_wide(spark, scratch_dir, GOLDEN_ROWS + [GOLDEN_ROWS[3]]), strict=False)
    report = {(r["table_name"], r["rule"]): r["violations"] for r in checks.check_unique(star).collect()}
    assert report[("fact", "grain")] == 2
    assert report[("fact", "fact_id")] == 0
    renamed = GOLDEN_ROWS + ["1000,'404,Kenya Republic,22,Mar–Apr–May,1,Temperature change,°C,,0.1,0.2"]
    star = build_star(golden_wide(spark, scratch_dir, renamed), strict=False)
    report = {(r["table_name"], r["rule"]): r["violations"] for r in checks.check_unique(star).collect()}
    assert report[("dim_area", "m49_code")] == 1


def test_row_order_does_not_change_keys(spark, scratch_dir):
    a = build_star(golden_wide(spark, scratch_dir))
    b = build_star(golden_wide(spark, scratch_dir, list(reversed(GOLDEN_ROWS))))
    assert sorted(map(tuple, a.staging.collect())) == sorted(map(tuple, b.staging.collect()))
    assert sorted(map(tuple, a.fact.collect())) == sorted(map(tuple, b.fact.collect()))
    assert sorted(map(tuple, a.dim_area.collect())) == sorted(map(tuple, b.dim_area.collect()))


def test_subregion_naming_a_repeated_continent_fails(spark, scratch_dir):
    rows = GOLDEN_ROWS + ["12,'903,Africa,30,Meteorological year,1,Temperature change,°C,,1.5,"]
    with pytest.raises(HierarchyError):
        build_star(golden_wide(spark, scratch_dir, rows))


def test_third_metric_gives_two_nulls(spark, scratch_dir):
    rows = GOLDEN_ROWS + ["1002,'901,Newland,30,Meteorological year,3,Temperature change (smoothed),°C,,0.3,0.4"]
    star = build_star(golden_wide(spark, scratch_dir, rows))
    got = reports.annual_by_country(star.star_rows()).where(F.col("m49_code") == "'901").collect()
    assert sorted((r["year"], r["temperature_change"], r["std_dev"]) for r in got) == [
        (2000, None, None), (2001, None, None)]


def test_second_africa_gives_a_group_of_two(spark, scratch_dir):
    # Without a subregion pointing at "Africa", two continent rows of that
    # name are a valid load and share one report group.
    rows = [r for r in GOLDEN_ROWS if "Eastern Africa" not in r]
    rows += ["12,'903,Africa,30,Meteorological year,1,Temperature change,°C,,1.5,"]
    star = build_star(golden_wide(spark, scratch_dir, rows), strict=False)
    got = reports.warming_by_continent(star.star_rows()).where(F.col("year") == 2000).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["avg_temp_change"], r["min_temp_change"], r["max_temp_change"], r["measurement_count"]) == (
        Decimal("1.00000000"), Decimal("0.5000"), Decimal("1.5000"), 2)
    assert abs(r["temp_variability"] - 0.707107) < 1e-6


def test_seasonal_groups_average_their_facts(spark, scratch_dir):
    star = build_star(golden_wide(spark, scratch_dir))
    rows = star.star_rows()
    extra = rows.where((F.col("period_type") == "season") & (F.col("year") == 2000)).withColumn(
        "value", F.lit(Decimal("0.5")).cast("decimal(10,4)"))
    got = reports.seasonal_patterns(rows.unionByName(extra)).collect()
    assert [(r["avg_value"], r["record_count"]) for r in got] == [(Decimal("-10.00000000"), 2)]


def test_checks_find_bad_month_and_orphan_key(spark, scratch_dir):
    star = build_star(golden_wide(spark, scratch_dir))
    bad_period = star.dim_time_period.withColumn(
        "month_number", F.when(F.col("period_code") == 1, F.lit(13)).otherwise(F.col("month_number")))
    bad_fact = star.fact.withColumn("area_key", F.when(F.col("fact_id") == 1, F.lit(99)).otherwise(F.col("area_key")))
    broken = replace(star, dim_time_period=bad_period, fact=bad_fact, keyed=None)
    domains = {(r["table_name"], r["rule"]): r["violations"] for r in checks.check_domains(broken).collect()}
    refs = {(r["table_name"], r["rule"]): r["violations"] for r in checks.check_references(broken).collect()}
    assert domains[("dim_time_period", "month_number")] == 1
    assert refs[("fact", "area_key")] == 1
    assert sum(domains.values()) == 1
    assert sum(refs.values()) == 1


def test_key_free_star_rows_fail_like_the_star(spark, scratch_dir):
    from thermostar.operators.star import long_star_rows

    repeated = GOLDEN_ROWS + ["12,'903,Africa,30,Meteorological year,1,Temperature change,°C,,1.5,"]
    with pytest.raises(HierarchyError):
        long_star_rows(golden_wide(spark, scratch_dir, repeated))
    without_subregion = [r for r in repeated if "Eastern Africa" not in r]
    # 8 wide rows, each with the 2 valid years.
    assert long_star_rows(golden_wide(spark, scratch_dir, without_subregion)).count() == 16


@pytest.mark.parametrize("job", [jobs.extreme_values, jobs.extreme_sample])
def test_unknown_period_fails_the_search_for_extremes(spark, scratch_dir, job):
    rows = replace_row(5, "1000,'404,Kenya,21,Dec-Jan-Feb,1,Temperature change,°C,,-20.5,")
    golden_wide(spark, scratch_dir, rows).write.parquet(f"{scratch_dir}/temperature_wide.parquet")
    with pytest.raises(UnknownPeriodError):
        job(spark, scratch_dir)


def test_reports_and_facts_replace_their_tables(spark, scratch_dir):
    for n, rows in enumerate((None, replace_row(3, "1000,'404,Kenya,30,Meteorological year,1,Temperature change,°C,25,7.5,20"))):
        golden_wide(spark, scratch_dir, rows).write.parquet(f"{scratch_dir}/{n}/temperature_wide.parquet")
        for job, table in ((jobs.staging_rows, "staging.raw_temperature"), (jobs.fact_rows, "core.fact_temperature"),
                           (jobs.annual_by_country, "analytics.annual_by_country")):
            returned = sorted(map(str, job(spark, f"{scratch_dir}/{n}").collect()))
            assert returned == sorted(map(str, jobs._store(spark, "tables").read(table).collect())), table
            assert any("7.5000" in r for r in returned) == bool(n)
