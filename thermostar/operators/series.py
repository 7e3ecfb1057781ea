"""Time-series analytics over the star rows.

"Annual change rows" are star rows of the annual period whose metric is
exactly 'Temperature change'.  Per-area windows are bounded: the fact grain
is unique, so one area's annual series holds at most one row per valid year
(321 rows), and partitioning a window by area can never build a huge group.
Aggregates that span all areas (medians, distinct counts, slopes) use
mergeable sketches or sums, so they are planned with map-side partial
aggregation.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermostar import vocab
from thermostar.errors import HierarchyError


def annual_change_rows(rows: DataFrame) -> DataFrame:
    return rows.where((F.col("period_type") == "annual") & (F.col("metric_name") == vocab.TEMPERATURE_CHANGE))


def _country_annual(rows: DataFrame) -> DataFrame:
    return annual_change_rows(rows).where(F.col("area_type") == "country")


def area_time_series(rows: DataFrame, m49_code: str, period_code: int, metric_name: str) -> DataFrame:
    """One area's series for one period and metric; missing values kept."""
    return rows.where(
        (F.col("m49_code") == m49_code) & (F.col("period_code") == period_code)
        & (F.col("metric_name") == metric_name)
    ).select("year", "value")


def compare_areas(rows: DataFrame, m49_codes: list) -> DataFrame:
    """Annual change of each listed area per year, and its difference from
    the first listed area in the same year (NULL when either is missing)."""
    codes = list(m49_codes)
    picked = annual_change_rows(rows).where(F.col("m49_code").isin(codes)).select(
        "m49_code", "area_name", "year", "value")
    first = picked.where(F.col("m49_code") == codes[0]).select(
        "year", F.col("value").alias("_first_value"))
    # The first area's series has at most one row per valid year: a proven
    # bound for the broadcast.
    joined = picked.join(F.broadcast(first), "year", "left")
    diff = (F.col("value") - F.col("_first_value")).cast("decimal(11,4)")
    return joined.select("m49_code", "area_name", "year", "value", diff.alias("diff_from_first"))


def continent_world_gap(rows: DataFrame) -> DataFrame:
    """Each continent's annual change minus the world's in the same year,
    where both are present.  Fails when two areas are typed world."""
    annual = annual_change_rows(rows).where(F.col("value").isNotNull())
    worlds = rows.where(F.col("area_type") == "world").select("m49_code").distinct().limit(2).collect()
    if len(worlds) > 1:
        raise HierarchyError("two areas are typed world")
    world = annual.where(F.col("area_type") == "world").select("year", F.col("value").alias("world_change"))
    continents = annual.where(F.col("area_type") == "continent").select(
        "m49_code", F.col("area_name").alias("continent"), "year", F.col("value").alias("continent_change"))
    # One world area: at most one row per valid year, so broadcasting is safe.
    joined = continents.join(F.broadcast(world), "year", "inner")
    gap = (F.col("continent_change") - F.col("world_change")).cast("decimal(11,4)")
    return joined.select("m49_code", "continent", "year", "continent_change", "world_change", gap.alias("gap"))


def first_year_above_threshold(rows: DataFrame, threshold: float = 1.5) -> DataFrame:
    """First year each country's annual change exceeded ``threshold``."""
    country = _country_annual(rows)
    hit = F.min(F.when(F.col("value") > F.lit(threshold), F.struct("year", "value")))
    out = country.groupBy("m49_code", "area_name").agg(hit.alias("_hit"))
    return out.select("m49_code", "area_name", F.col("_hit.year").alias("first_year"),
                      F.col("_hit.value").alias("value"))


def top_warming_countries(rows: DataFrame, first_year: int = 2015, last_year: int = 2024,
                          n: int = 10) -> DataFrame:
    """Countries ranked by mean annual change over a span of years; top n."""
    country = _country_annual(rows).where(F.col("value").isNotNull() & F.col("year").between(first_year, last_year))
    means = country.groupBy("m49_code", "area_name").agg(
        F.avg(F.col("value").cast("double")).alias("mean_change"),
        F.count(F.lit(1)).alias("years_with_data"))
    order = [F.col("mean_change").desc(), F.col("m49_code").asc()]
    top = means.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "m49_code", "area_name", "mean_change", "years_with_data")


def warming_trend_by_country(rows: DataFrame) -> DataFrame:
    """Least-squares slope of annual change against year, per decade."""
    country = _country_annual(rows).where(F.col("value").isNotNull())
    y, x = F.col("value").cast("double"), F.col("year").cast("double")
    out = country.groupBy("m49_code", "area_name").agg(
        F.regr_slope(y, x).alias("_slope"),
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    trend = F.when(F.col("n_years") >= 2, F.col("_slope") * 10.0)
    return out.select("m49_code", "area_name", trend.cast("double").alias("trend_per_decade"),
                      "n_years", "first_year", "last_year")


def decade_mean_by_area(rows: DataFrame) -> DataFrame:
    """Mean annual change per area (all types) and calendar decade."""
    annual = annual_change_rows(rows).where(F.col("value").isNotNull())
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return annual.groupBy("m49_code", decade.alias("decade")).agg(
        F.avg(F.col("value").cast("double")).alias("mean_change"),
        F.count(F.lit(1)).alias("n_values"))


def year_over_year_change(rows: DataFrame) -> DataFrame:
    """Each country-year's annual change and the change from the year before."""
    country = _country_annual(rows).select("m49_code", "year", "value")
    w = Window.partitionBy("m49_code").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_value = F.when(prev_year == F.col("year") - 1, F.lag("value").over(w))
    out = country.select("m49_code", "year", "value", prev_value.alias("previous_value"))
    change = (F.col("value") - F.col("previous_value")).cast("decimal(11,4)")
    return out.select("m49_code", "year", "value", "previous_value", change.alias("change"))


def rolling_ten_year_mean(rows: DataFrame, span: int = 10) -> DataFrame:
    """Trailing mean of the non-null annual change values of the last
    ``span`` calendar years (gaps are not filled)."""
    country = _country_annual(rows).select("m49_code", "year", F.col("value").cast("double").alias("v"))
    w = Window.partitionBy("m49_code").orderBy("year").rangeBetween(-(span - 1), 0)
    return country.select(
        "m49_code", "year",
        F.avg("v").over(w).alias("mean_10y"),
        F.count("v").over(w).cast("bigint").alias("n_values"),
    )


def seasonal_cycle_by_country(rows: DataFrame, dim_time_period: DataFrame, first_year: int = 1991,
                              last_year: int = 2020) -> DataFrame:
    """Mean temperature change of each season per country over a span."""
    seasons = rows.where(
        (F.col("area_type") == "country") & (F.col("period_type") == "season")
        & (F.col("metric_name") == vocab.TEMPERATURE_CHANGE) & F.col("value").isNotNull()
        & F.col("year").between(first_year, last_year))
    means = seasons.groupBy("m49_code", "period_code", F.col("period_name").alias("season")).agg(
        F.avg(F.col("value").cast("double")).alias("mean_change"), F.count(F.lit(1)).alias("n_values"))
    quarters = dim_time_period.select("period_code", "quarter")
    out = means.join(quarters, "period_code", "left")
    return out.select("m49_code", "period_code", "season", "quarter", "mean_change", "n_values")


def coverage_by_area(rows: DataFrame) -> DataFrame:
    """Rows, non-missing values and first and last year with data per area
    and metric (all periods)."""
    has = F.col("value").isNotNull()
    return rows.groupBy("m49_code", "metric_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.min(F.when(has, F.col("year"))).alias("first_year"),
        F.max(F.when(has, F.col("year"))).alias("last_year"),
    )


def approx_median_change_by_year(rows: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate median of countries' annual change per year (a mergeable
    quantile sketch) with the exact number of values."""
    country = _country_annual(rows).where(F.col("value").isNotNull())
    accuracy = max(1, int(round(1.0 / relative_error)))
    return country.groupBy("year").agg(
        F.percentile_approx(F.col("value").cast("double"), 0.5, accuracy).alias("median_change"),
        F.count(F.lit(1)).alias("n_values"))


def approx_reporting_areas(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct countries reporting per year
    (HyperLogLog++, mergeable across tasks)."""
    country = _country_annual(rows).where(F.col("value").isNotNull())
    return country.groupBy("year").agg(F.approx_count_distinct("m49_code", rsd).cast("bigint").alias("n_areas"))


def list_areas(dim_area: DataFrame) -> DataFrame:
    """Every area with its type and its parent's code and name."""
    parents = dim_area.select(F.col("area_key").alias("parent_area_key"),
                              F.col("m49_code").alias("parent_m49_code"), F.col("area_name").alias("parent_name"))
    out = dim_area.join(parents, "parent_area_key", "left")
    return out.select("m49_code", "area_code", "area_name", "area_type", "parent_m49_code", "parent_name")


def area_ancestry(dim_area: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Depth, root and ' > '-joined path of every area, following parent
    links to the top.

    Each round joins the current ancestor to its parent, so the number of
    rounds is the depth of the hierarchy (three for world > continent >
    subregion), not the number of areas.
    """
    links = dim_area.select(F.col("area_key").alias("_anc"), F.col("parent_area_key").alias("_next"),
                            F.col("area_name").alias("_anc_name"), F.col("m49_code").alias("_anc_m49"))
    state = dim_area.select(
        "area_key", "m49_code", F.lit(0).alias("depth"), F.col("area_key").alias("_anc"),
        F.col("parent_area_key").alias("_next"), F.col("m49_code").alias("root_m49_code"),
        F.col("area_name").alias("path"))
    limit = max_depth if max_depth is not None else dim_area.count()
    rounds = 0
    while state.where(F.col("_next").isNotNull()).limit(1).count() > 0:
        if rounds >= limit:
            raise HierarchyError("parent links form a cycle")
        up = links.select(F.col("_anc").alias("_next"), F.col("_next").alias("_after"), "_anc_name", "_anc_m49")
        stepped = state.join(up, "_next", "left")
        moving = F.col("_anc_name").isNotNull()
        state = stepped.select(
            "area_key", "m49_code",
            F.when(moving, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(moving, F.col("_next")).otherwise(F.col("_anc")).alias("_anc"),
            F.when(moving, F.col("_after")).alias("_next"),
            F.when(moving, F.col("_anc_m49")).otherwise(F.col("root_m49_code")).alias("root_m49_code"),
            F.when(moving, F.concat_ws(" > ", F.col("_anc_name"), F.col("path"))).otherwise(F.col("path")).alias("path"),
        )
        rounds += 1
    return state.select("m49_code", F.col("depth").cast("int"), "root_m49_code", "path")


def warming_forecast(rows: DataFrame, horizon: int = 10, min_years: int = 2) -> DataFrame:
    """Linear-trend forecast of each country's annual change for the
    ``horizon`` years after its last observed year.

    The fit is ordinary least squares on (year, value), computed from
    per-country sums (a partial aggregate), so no country's history is ever
    gathered in one place.  Countries with fewer than ``min_years`` values
    get no forecast rows.
    """
    country = _country_annual(rows).where(F.col("value").isNotNull())
    y, x = F.col("value").cast("double"), F.col("year").cast("double")
    fit = country.groupBy("m49_code", "area_name").agg(
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.count(F.lit(1)).alias("n_years"), F.max("year").alias("last_year"))
    fit = fit.where((F.col("n_years") >= min_years) & F.col("slope").isNotNull())
    years = F.explode(F.sequence(F.col("last_year") + 1, F.col("last_year") + horizon))
    out = fit.select("m49_code", "area_name", "slope", "intercept", "n_years", years.alias("year"))
    return out.select(
        "m49_code", "area_name", F.col("year").cast("int"),
        (F.col("intercept") + F.col("slope") * F.col("year")).alias("forecast_change"),
        (F.col("slope") * 10.0).alias("trend_per_decade"), "n_years")


def area_rank_by_decade(rows: DataFrame, areas: DataFrame, members: DataFrame) -> DataFrame:
    """Countries of each subregion ranked by their mean annual change per decade.

    ``members`` has an m49_code per group_m49_code.  A decade has at most ten
    annual values, so means are compared exactly as sums over a common
    number of values, 2520.
    """
    known = areas.select("m49_code", "area_name", "area_type")
    subregions = known.where("area_type = 'subregion'").select(F.col("m49_code").alias("group_m49_code"), F.col("area_name").alias("subregion"))
    belongs = members.select("group_m49_code", "m49_code").distinct().join(subregions, "group_m49_code")
    values = _country_annual(rows).where(F.col("value").isNotNull())
    means = values.groupBy("m49_code", (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")).agg(
        F.avg(F.col("value").cast("double")).alias("mean_change"),
        (F.sum("value") * (F.lit(2520) / F.count(F.lit(1))).cast("int")).alias("_exact"))
    order = Window.partitionBy("group_m49_code", "decade").orderBy(F.desc("_exact"))
    return (means.join(belongs, "m49_code").join(known.select("m49_code", "area_name"), "m49_code")
            .select(F.col("group_m49_code").alias("subregion_m49_code"), "subregion", "decade", F.rank().over(order).cast("int").alias("rank"),
                    "m49_code", "area_name", "mean_change"))


def group_reconciliation(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Each group's published annual change beside the mean of its members' values."""
    annual = annual_change_rows(rows)
    values = annual.where(F.col("value").isNotNull()).select("m49_code", "year", F.col("value").cast("double").alias("_value"))
    means = (members.select("group_m49_code", "m49_code").distinct().join(values, "m49_code").groupBy("group_m49_code", "year")
             .agg(F.avg("_value").alias("member_mean"), F.count("_value").alias("n_values")))
    groups = members.select("group_m49_code").distinct()
    published = annual.withColumnRenamed("m49_code", "group_m49_code").join(groups, "group_m49_code", "left_semi")
    return published.join(means, ["group_m49_code", "year"], "left").select(
        "group_m49_code", F.col("area_name").alias("group_name"), "year", F.col("value").alias("published_change"), "member_mean",
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"))
