"""The eight-row golden fixture and its expected results."""
from decimal import Decimal

from pyspark.sql import functions as F

from tests.fixtures import golden_wide
from thermostar.operators import quality, reports
from thermostar.operators.reshape import wide_to_long
from thermostar.operators.star import build_star
from thermostar.plans.warehouse import table_counts


def _dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_area_and_period_type_counts(spark, scratch_dir):
    wide = golden_wide(spark, scratch_dir)
    assert _dict(quality.area_type_counts(wide), "area_type", "row_count") == {
        "country": 15, "world": 3, "continent": 3, "subregion": 3}
    assert _dict(quality.period_type_counts(wide), "period_type", "row_count") == {
        "annual": 18, "season": 3, "month": 3}


def test_quality_profile(spark, scratch_dir):
    row = quality.quality_profile(golden_wide(spark, scratch_dir)).collect()[0]
    assert row["input_rows"] == 24
    assert row["null_values"] == 9
    assert row["null_pct"] == 37.5
    assert row["bad_year_rows"] == 8
    assert row["extreme_values"] == 2
    assert row["retained_rows"] == 16


def test_extreme_sample(spark, scratch_dir):
    long = wide_to_long(golden_wide(spark, scratch_dir))
    got = [(r["position"], r["area_name"], r["year"], r["value"]) for r in quality.extreme_sample(long).collect()]
    assert got == [(1, "Kenya", 2000, -20.5), (2, "Kenya", 2001, 20.0001)]


def test_load_counts_and_parents(spark, scratch_dir):
    star = build_star(golden_wide(spark, scratch_dir))
    assert _dict(table_counts(star), "table_name", "row_count") == {
        "Staging": 16, "Areas": 5, "Time Periods": 3, "Metrics": 2, "Facts": 16}
    areas = {r["area_name"]: r for r in star.dim_area.collect()}
    keys = {r["area_key"]: r["area_name"] for r in areas.values()}
    assert keys[areas["Africa"]["parent_area_key"]] == "World"
    assert keys[areas["Eastern Africa"]["parent_area_key"]] == "Africa"
    for name in ["World", "Kenya", "Testland, Republic of"]:
        assert areas[name]["parent_area_key"] is None


def test_reports(spark, scratch_dir):
    star = build_star(golden_wide(spark, scratch_dir))
    rows = star.star_rows()
    annual = sorted(tuple(r) for r in reports.annual_by_country(rows).collect())
    assert annual == [
        ("'404", "Kenya", 2000, Decimal("1.0019"), Decimal("0.3000")),
        ("'404", "Kenya", 2001, Decimal("20.0000"), Decimal("21.0000")),
        ("'900", "Testland, Republic of", 2000, None, None),
        ("'900", "Testland, Republic of", 2001, Decimal("1.1000"), None),
    ]
    seasonal = [tuple(r) for r in reports.seasonal_patterns(rows).collect()]
    assert seasonal == [("'404", "Kenya", "country", "Dec–Jan–Feb", 2000, "Temperature change",
                         Decimal("-20.50000000"), 1)]
    cont = [tuple(r) for r in reports.warming_by_continent(rows).collect()]
    assert cont == [("Africa", 2000, Decimal("0.50000000"), Decimal("0.5000"), Decimal("0.5000"), 1, None)]


def test_staging_values_and_ids(spark, scratch_dir):
    star = build_star(golden_wide(spark, scratch_dir))
    staging = star.staging.orderBy("id").collect()
    assert [r["id"] for r in staging] == list(range(1, 17))
    keys = [(r["year"], r["area_code"], r["m49_code"], r["months_code"], r["element_code"]) for r in staging]
    assert keys == sorted(keys)
    kenya = {(r["year"], r["months_code"], r["element_code"]): r["value"] for r in staging if r["area_code"] == 1000}
    assert kenya[(2000, 30, 1)] == Decimal("1.0019")
    fact = star.fact.orderBy("fact_id")
    assert [r["fact_id"] for r in fact.collect()] == list(range(1, 17))
    assert fact.where(F.col("value").isNull()).count() == staging.__len__() - sum(
        1 for r in staging if r["value"] is not None)
