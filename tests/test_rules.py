"""Bad input fails the jobs that would pass it on, and is counted by the checks.

All rows are made up for the tests."""
import pytest

from tests.fixtures import GOLDEN_ROWS, golden_wide, replace_row
from thermostar.errors import ConflictError
from thermostar.operators import checks, quality, reports, series
from thermostar.operators.ids import with_dense_ids
from thermostar.operators.spread import spread_for_expansion
from thermostar.operators.reshape import unpivot_years
from thermostar.operators.star import build_star, long_star_rows, rank_wide, staging_of
from thermostar.sources.header import inspect_header


def annual(code, name, first, second):
    return f"{code},'{code},{name},30,Meteorological year,1,Temperature change,°C,,{first},{second}"


@pytest.mark.parametrize("cell", ["1000000", "abc"])
def test_unfit_cells_fail_and_are_counted(spark, scratch_dir, cell):
    wide = golden_wide(spark, scratch_dir, replace_row(3, annual(1000, "Kenya", cell, 1)))
    jobs = [lambda: build_star(wide).fact, lambda: build_star(wide).star_rows(), lambda: staging_of(rank_wide(wide, inspect_header(wide))),
            lambda: reports.annual_by_country(long_star_rows(wide))]
    for job in jobs:
        with pytest.raises(Exception, match="year cell"):
            job().collect()
    report = {r["rule"]: r["violations"] for r in checks.check_widths(build_star(wide, strict=False)).collect()}
    assert report["value_precision"] == 1


def test_repeated_series_fail_and_are_counted(spark, scratch_dir):
    wide = golden_wide(spark, scratch_dir, [*GOLDEN_ROWS, GOLDEN_ROWS[0]])
    for job in (build_star, long_star_rows):
        with pytest.raises(ConflictError, match="repeated series"):
            job(wide)
    report = {(r["table_name"], r["rule"]): r["violations"] for r in checks.integrity_report(build_star(wide, strict=False)).collect()}
    assert {k: n for k, n in report.items() if n} == {("fact", "grain"): 2}


def test_ranks_run_on_across_partitions(spark):
    rows = spark.range(1000).selectExpr("(id * 7919) % 1000 as n", "id % 3 as other").repartition(5)
    ranked = with_dense_ids(rows, ["n"], "rank", partitions=6)
    assert ranked.where("rank != n + 1").count() == 0 and ranked.selectExpr("count(distinct rank)").first()[0] == 1000
    assert ranked.rdd.getNumPartitions() > 1


def test_unpivot_keeps_every_year_column(spark, scratch_dir):
    found = {(r["m49_code"], r["months_code"], r["element_code"], r["year"]): r["value"] for r in unpivot_years(golden_wide(spark, scratch_dir)).collect()}
    assert len(found) == 24 and found["'001", 30, 1, 1879] == 0.1 and found["'002", 30, 1, 2001] is None and found["'404", 30, 1, 2000] == 1.00185


def test_quality_profile_counts_cells(spark, scratch_dir):
    row = quality.quality_profile(golden_wide(spark, scratch_dir)).first()
    assert (row["input_rows"], row["null_values"], row["bad_year_rows"], row["extreme_values"], row["retained_rows"]) == (24, 9, 8, 2, 16)


@pytest.fixture()
def countries(spark, scratch_dir):
    rows = [annual(1, "World", 1, 2), annual(2, "Africa", "0.5", "NA"), annual(14, "Eastern Africa", "0.4", "0.6"),
            annual(40, "Aland", "0.3", "1.7"), annual(41, "Bland", "1.0", "1.0"), annual(42, "Cland", "NA", "0.1")]
    return golden_wide(spark, scratch_dir, rows)


MEMBERS = [("'14", "'40"), ("'14", "'41"), ("'14", "'41"), ("'1", "'40"), ("'1", "'42"), ("'99", "'40")]


def test_countries_are_ranked_within_their_subregion(spark, countries):
    members = spark.createDataFrame(MEMBERS, "group_m49_code string, m49_code string")
    ranks = series.area_rank_by_decade(long_star_rows(countries), build_star(countries).dim_area, members).collect()
    assert [(r["subregion"], r["decade"], r["rank"], r["m49_code"], r["mean_change"]) for r in sorted(ranks, key=lambda r: r["m49_code"])] == [
        ("Eastern Africa", 2000, 1, "'40", 1.0), ("Eastern Africa", 2000, 1, "'41", 1.0)]


def test_groups_stand_beside_their_members(spark, countries):
    members = spark.createDataFrame(MEMBERS, "group_m49_code string, m49_code string")
    rows = series.group_reconciliation(long_star_rows(countries), members).collect()
    assert {(r["group_name"], r["year"]): (float(r["published_change"]), r["member_mean"], r["n_values"]) for r in rows} == {
        ("World", 2000): (1, 0.3, 1), ("World", 2001): (2, pytest.approx(0.9), 2),
        ("Eastern Africa", 2000): (0.4, 0.65, 2), ("Eastern Africa", 2001): (0.6, pytest.approx(1.35), 2)}


def test_series_reports_by_hand(countries):
    rows = long_star_rows(countries)
    assert {(r["m49_code"], r["year"]): str(r["diff_from_first"]) for r in series.compare_areas(rows, ["'1", "'2"]).collect()} == {
        ("'1", 2000): "0.0000", ("'1", 2001): "0.0000", ("'2", 2000): "-0.5000", ("'2", 2001): "None"}
    first = {r["m49_code"]: r["first_year"] for r in series.first_year_above_threshold(rows, 1.5).collect()}
    assert first == {"'40": 2001, "'41": None, "'42": None}
    means = {r["m49_code"]: (round(r["mean_change"], 6), r["n_values"]) for r in series.decade_mean_by_area(rows).collect()}
    assert means == {"'1": (1.5, 2), "'2": (0.5, 1), "'14": (0.5, 2), "'40": (1.0, 2), "'41": (1.0, 2), "'42": (0.1, 1)}
    assert len(series.continent_world_gap(rows).collect()) == 1
    cover = {r["m49_code"]: (r["n_rows"], r["n_values"], r["first_year"], r["last_year"]) for r in series.coverage_by_area(rows).collect()}
    assert cover["'2"] == (2, 1, 2000, 2000) and cover["'42"] == (2, 1, 2001, 2001)


def test_area_paths_follow_the_parents(spark, scratch_dir):
    found = {r["m49_code"]: (r["depth"], r["path"]) for r in series.area_ancestry(build_star(golden_wide(spark, scratch_dir)).dim_area).collect()}
    assert found["'014"] == (2, "World > Africa > Eastern Africa") and found["'404"] == (0, "Kenya")


def test_cells_are_parsed_once_before_the_years_become_rows(spark, scratch_dir):
    wide = golden_wide(spark, scratch_dir)
    staging = staging_of(rank_wide(wide, inspect_header(wide)))
    assert "Y2000" not in staging._jdf.queryExecution().executedPlan().toString()
    assert {r["year"] for r in staging.collect()} == set(inspect_header(wide).valid_year_columns().values())


def test_rows_to_be_grouped_are_cut_into_smaller_shares(spark):
    slots = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 100, numPartitions=slots)
    assert spread_for_expansion(rows, pieces=8).rdd.getNumPartitions() == 8 * slots
    assert spread_for_expansion(rows).rdd.getNumPartitions() == slots
