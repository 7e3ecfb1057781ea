"""The star schema: staging rows, three dimensions and the fact.

Dimensions are built from the classified *wide* rows: every wide row yields
one long row per valid year column, so the distinct descriptions are the
same, but the distinct runs over 1/64 of the rows.  The fact keeps the
staging order: area keys follow (area_code, m49_code), period keys follow
period_code and metric keys follow metric_code, so ordering facts by
(year, area_key, period_key, metric_key) is ordering staging rows by
(year, area_code, m49_code, months_code, element_code).  When every
dimension is one row per natural key and no join key is null, the fact id
is therefore the staging id, and the fact needs no second ranking pass.
"""
from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermostar.errors import ConflictError, HierarchyError, UnknownPeriodError
from thermostar.functions import area_type_of, cell_decimal4, cell_is_missing, parent_name_of
from thermostar.operators.ids import dense_ranked, stored, with_dense_ids
from thermostar.operators.reshape import labelled, long_rows, typed_identifiers
from thermostar.operators.spread import spread_for_expansion
from thermostar.sources.header import WideHeader, inspect_header

STAGING_ORDER = ["year", "area_code", "m49_code", "months_code", "element_code"]

STAGING_COLUMNS = [
    "id", "area_code", "m49_code", "area_name", "months_code", "period_name",
    "element_code", "element_name", "unit", "year", "value",
]
DIM_AREA_COLUMNS = ["area_key", "area_code", "m49_code", "area_name", "area_type", "parent_area_key"]
DIM_PERIOD_COLUMNS = ["period_key", "period_code", "period_name", "period_type", "month_number", "quarter"]
DIM_METRIC_COLUMNS = ["metric_key", "metric_code", "metric_name", "unit"]
FACT_COLUMNS = ["fact_id", "area_key", "period_key", "metric_key", "year", "value"]
STAR_COLUMNS = [
    "m49_code", "area_name", "area_type", "period_code", "period_name", "period_type",
    "metric_code", "metric_name", "year", "value",
]

AREA = ["area_code", "m49_code", "area_name"]
PERIOD = ["months_code", "period_name"]
METRIC = ["element_code", "element_name", "unit"]
SERIES = ["m49_code", "months_code", "element_code"]


def require_known_periods(classified: DataFrame, limit: int = 20) -> None:
    """Fail, with an explicit action, when a period name is unknown.

    This cannot rely on ``raise_error`` alone: the optimizer prunes the
    check whenever the period type is not selected.
    """
    bad = (classified.where(F.col("period_type").isNull()).select("period_name").distinct()
           .limit(limit).collect())
    if bad:
        names = ", ".join(repr(r["period_name"]) for r in bad)
        raise UnknownPeriodError("unknown period names: " + names)


@dataclass
class Descriptions:
    """The distinct areas, periods and metrics of the input, each with the
    number of rows it describes, and the series that occur more than once."""

    areas: DataFrame
    periods: DataFrame
    metrics: DataFrame
    repeated: DataFrame


def describe(rows: DataFrame, per_series: int = 1) -> Descriptions:
    """Collect the descriptions in one scan of the identifier columns.

    Grouping sets count all four kinds of key together.  Series that occur
    at most ``per_series`` times are dropped, so the stored result has a row
    per area, period and metric, and one per repeated series.
    """
    columns = list(dict.fromkeys([*AREA, *PERIOD, *METRIC]))
    sets = {"area": AREA, "period": PERIOD, "metric": METRIC, "series": SERIES}
    marks = {kind: sum(1 << i for i, c in enumerate(reversed(columns)) if c not in keys) for kind, keys in sets.items()}
    counted = (rows.groupingSets([[F.col(c) for c in keys] for keys in sets.values()], *[F.col(c) for c in columns])
               .agg(F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("n_rows"))
               .where((F.col("_set") != marks["series"]) | (F.col("n_rows") > per_series)))
    found = stored(labelled(counted), "descriptions")

    def kind(name: str, extra: list) -> DataFrame:
        return found.where(F.col("_set") == marks[name]).select(*sets[name], *extra, "n_rows")

    return Descriptions(kind("area", ["area_type"]), kind("period", ["period_type", "month_number", "quarter"]),
                        kind("metric", []), kind("series", []))


def describe_wide(wide: DataFrame, header: WideHeader | None = None) -> Descriptions:
    """Descriptions of the rows that a load of ``wide`` keeps: none without a valid year."""
    header = header or inspect_header(wide)
    return describe(typed_identifiers(wide).where(F.lit(bool(header.valid_year_columns()))))


def _twice(rows: DataFrame, key: str, what: str) -> DataFrame:
    """The values of ``key`` that have two descriptions, as (what, value)."""
    return (rows.groupBy(key).count().where("count > 1")
            .select(F.lit(what).alias("what"), F.col(key).cast("string").alias("value")))


def key_problems(found: Descriptions) -> list:
    """Codes and names that do not identify one description, and missing
    codes, as (what, value); at most ten.  Without any, each dimension has
    one row per natural key and every fact finds exactly one of each."""
    named = found.periods.select("period_name", "months_code"), found.metrics.select("element_name", "element_code").distinct()
    parts = [
        _twice(found.areas, "m49_code", "m49 code with two descriptions"),
        _twice(found.periods, "months_code", "period code with two names"),
        _twice(named[0], "period_name", "period name with two codes"),
        _twice(found.metrics, "element_code", "metric code with two descriptions"),
        _twice(named[1], "element_name", "metric name with two codes"),
    ]
    for rows, key in ((found.areas, "m49_code"), (found.periods, "months_code"), (found.metrics, "element_code")):
        parts.append(rows.where(F.col(key).isNull()).select(F.lit(f"missing {key}").alias("what"), F.lit(None).cast("string").alias("value")))
    return reduce(DataFrame.unionByName, parts).limit(10).collect()


def require_consistent(found: Descriptions, series: bool = True) -> None:
    """Fail on an unknown period, on a code or name with two descriptions,
    on an ambiguous hierarchy and, with ``series``, on a repeated series."""
    require_known_periods(found.periods)
    require_hierarchy(found.areas)
    problems = [(r["what"], r["value"]) for r in key_problems(found) if not r["what"].startswith("missing")]
    if series:
        problems += [("repeated series", " / ".join(str(r[c]) for c in SERIES)) for r in found.repeated.limit(5).collect()]
    if problems:
        raise ConflictError("conflicting rows: " + "; ".join(f"{what} {value!r}" for what, value in problems))


def require_hierarchy(areas: DataFrame) -> None:
    """Fail on two world-typed areas, or two continents of a name that a
    subregion refers to."""
    worlds = areas.where(F.col("area_type") == "world").select(F.lit("two areas are typed world").alias("what"))
    named = (areas.where(F.col("area_type") == "continent").groupBy(F.col("area_name").alias("_parent")).count().where("count > 1")
             .join(areas.where(F.col("area_type") == "subregion").select(parent_name_of("area_name", "area_type").alias("_parent")),
                   "_parent", "left_semi").select(F.concat(F.lit("continent name matches two rows: "), "_parent").alias("what")))
    found = [r["what"] for r in worlds.limit(2).unionByName(named.limit(5)).collect()]
    if len([w for w in found if w.startswith("two")]) > 1 or any(w.startswith("continent") for w in found):
        raise HierarchyError(found[-1])


def build_dim_area(areas: DataFrame) -> DataFrame:
    """Distinct areas with dense keys (by area_code, m49_code) and parents.

    A continent points at the single world-typed row; a subregion points at
    the continent-typed row named by the vocabulary for its unstripped name.
    """
    order = ["area_code", "m49_code", "area_name", "area_type"]
    keyed = with_dense_ids(areas.select(*order).distinct(), order, "area_key", id_type="int")
    require_hierarchy(keyed)
    return stored(link_parents(keyed), "dim-area")


def link_parents(keyed: DataFrame) -> DataFrame:
    """Set parent_area_key on keyed areas (see ``build_dim_area``)."""
    of_type = F.col("area_type")
    parents = keyed.where(of_type.isin("world", "continent")).select(
        F.when(of_type == "world", "").otherwise(F.col("area_name")).alias("_parent_name"), F.col("area_key").alias("parent_area_key"))
    wanted = F.when(of_type == "continent", "").when(of_type == "subregion", parent_name_of("area_name", "area_type"))
    # Two continents of one name are allowed as long as no subregion refers to it.
    return (keyed.drop("parent_area_key").withColumn("_parent_name", wanted).join(parents, "_parent_name", "left")
            .select(*DIM_AREA_COLUMNS))


def _ranked_vocabulary(rows: DataFrame, order: list, key: str) -> DataFrame:
    """Keys 1..n for periods or metrics.  Their names come from a fixed
    vocabulary, so one task can rank them."""
    return stored(rows.select(*order).distinct().withColumn(key, F.row_number().over(Window.orderBy(*order))), key)


def build_dim_time_period(periods: DataFrame) -> DataFrame:
    """Distinct periods (NULLs compare equal) keyed 1..n by period_code."""
    order = ["period_code", "period_name", "period_type", "month_number", "quarter"]
    require_known_periods(periods)
    keyed = _ranked_vocabulary(periods.withColumnRenamed("months_code", "period_code"), order, "period_key")
    return keyed.select(*DIM_PERIOD_COLUMNS)


def build_dim_metric(metrics: DataFrame) -> DataFrame:
    """Distinct elements keyed 1..n by metric_code."""
    named = metrics.select(F.col("element_code").alias("metric_code"), F.col("element_name").alias("metric_name"), "unit")
    return _ranked_vocabulary(named, ["metric_code", "metric_name", "unit"], "metric_key").select(*DIM_METRIC_COLUMNS)


# Years of a wide row that are shuffled together, and long rows that a task can sort in memory.
YEARS_TOGETHER, SORTED_ROWS = 8, 4_000_000
WIDE_ORDER = ["area_code", "m49_code", "months_code", "element_code", "area_name", "period_name", "element_name", "unit"]


@dataclass
class RankedWide:
    """Wide rows with long names and a dense rank, from which the ids of all
    their long rows follow.

    Every wide row yields exactly one long row per valid year, and ids run
    year by year.  So with ``width`` wide rows, the row of rank r has the id
    k * width + r in the k-th valid year.  Only the wide rows are ranked and
    stored; long rows are a projection of them and are never shuffled.
    """

    rows: DataFrame
    width: int
    years: dict

    def in_years(self, columns: list, value: str, id_col: str, rows: DataFrame | None = None, strict: bool = True,
                 ranged: bool = False) -> DataFrame:
        """``columns`` with one row per valid year: the id, the year and the value at 4 decimals.

        With ``ranged`` each task gets neighbouring rows of a few years.  The
        values are shuffled in arrays of several years, before they become rows.
        """
        values = F.col("_values")
        if strict:
            problem = F.concat(F.lit("year cell does not fit decimal(10,4): "), F.get("_unfit", F.lit(0)))
            values = F.when(F.size("_unfit") > 0, F.raise_error(problem)).otherwise(values)
        wide, index = rows if rows is not None else self.rows, F.col("_index")
        if ranged and self.years:
            blocks = F.array(*[F.slice(values, first + 1, YEARS_TOGETHER) for first in range(0, len(self.years), YEARS_TOGETHER)])
            tasks = max(wide.sparkSession.sparkContext.defaultParallelism, self.width * len(self.years) // SORTED_ROWS + 1)
            wide = (wide.select(*columns, "_wide_rank", F.posexplode(blocks).alias("_block", "_values"))
                    .repartitionByRange(tasks, "_block", "_wide_rank"))
            columns, values, index = [*columns, "_block"], F.col("_values"), F.col("_block") * YEARS_TOGETHER + F.col("_index")
        long = wide.select(*columns, "_wide_rank", F.posexplode(values).alias("_index", value)).withColumn("_index", index)
        return (long.withColumn(id_col, F.col("_index").cast("bigint") * F.lit(self.width) + F.col("_wide_rank"))
                .withColumn("year", F.get(F.array(*map(F.lit, self.years.values())).cast("array<int>"), "_index"))
                .drop("_index", "_wide_rank", "_block"))


def rank_wide(wide: DataFrame, header: WideHeader) -> RankedWide:
    """Rank the wide rows and store them with their cells parsed: the rounded
    values in the order of the years as ``_values``, and the texts that are
    neither missing nor a number that fits as ``_unfit``.

    One array takes the place of a column per year, so later passes run
    compact code however many years there are.  The arrays are stored before
    the rows are ranked, since range partitioning reads its input twice.
    """
    years = dict(sorted(header.valid_year_columns().items(), key=lambda item: item[1]))
    cells = (spread_for_expansion(typed_identifiers(wide, list(years)))
             .select(*WIDE_ORDER, F.array(*years).cast("array<string>").alias("_cells"))
             .withColumn("_values", F.transform("_cells", lambda cell: cell_decimal4(cell))))
    unfit = F.filter("_cells", lambda cell, i: F.get("_values", i).isNull() & ~cell_is_missing(cell))
    parsed = stored(cells.select(*WIDE_ORDER, "_values", unfit.alias("_unfit")), "parsed-wide")
    return RankedWide(*dense_ranked(parsed, WIDE_ORDER, "_wide_rank"), years)


def staging_of(ranked: RankedWide, strict: bool = True) -> DataFrame:
    """The staging rows.  With ``strict`` a cell that is neither missing nor
    a number that fits fails the query; otherwise it becomes NULL."""
    described = [c for c in STAGING_COLUMNS if c not in ("id", "year", "value")]
    return ranked.in_years(described, "value", "id", strict=strict).select(*STAGING_COLUMNS)


def with_keys(rows: DataFrame, dim_area: DataFrame, dim_time_period: DataFrame, dim_metric: DataFrame) -> DataFrame:
    """``rows`` with the surrogate keys of their area, period and metric."""
    return (rows.join(dim_area.select("m49_code", "area_key"), "m49_code")
            .join(dim_time_period.select(F.col("period_code").alias("months_code"), "period_key"), "months_code")
            .join(dim_metric.select(F.col("metric_code").alias("element_code"), "metric_key"), "element_code"))


@dataclass
class Star:
    """Every table of one load, as DataFrames.

    A star built from a wide file also keeps the ranked wide rows, with and
    without keys, and the repeated series.  Most checks count on these, at
    1/64 of the long rows.
    """

    header: WideHeader | None
    staging: DataFrame
    dim_area: DataFrame
    dim_time_period: DataFrame
    dim_metric: DataFrame
    fact: DataFrame
    ranked: RankedWide | None = None
    keyed: DataFrame | None = None        # wide rows with keys; None when a dimension repeats a natural key
    repeated: DataFrame | None = None     # series on more than one wide row
    unrounded: DataFrame | None = None    # staging rows from long rows, with the value before rounding as ``given``
    ranged_fact: DataFrame | None = None  # the fact with neighbouring rows in one task, for storage by year

    def star_rows(self) -> DataFrame:
        return star_rows(self.fact, self.dim_area, self.dim_time_period, self.dim_metric)


def build_star(wide: DataFrame, strict: bool = True, header: WideHeader | None = None) -> Star:
    """Build staging, dimensions and fact from a wide frame.

    ``strict`` fails on a repeated series, on conflicting descriptions (one
    m49 code with two names, one period code with two names ...) and, when
    rows are read, on a cell that does not fit.  Without it the tables are
    built as a load would write them, so integrity checks can count the
    problems instead.  Unknown period names and an ambiguous hierarchy
    always fail.
    """
    header = header or inspect_header(wide)
    found = describe_wide(wide, header)
    if strict:
        require_consistent(found)
    dim_time_period = build_dim_time_period(found.periods)
    dim_area, dim_metric = build_dim_area(found.areas), build_dim_metric(found.metrics)
    ranked = rank_wide(wide, header)
    keyed = with_keys(ranked.rows, dim_area, dim_time_period, dim_metric)
    keys = ["area_key", "period_key", "metric_key"]
    one_to_one = not key_problems(found)
    fact = ranked.in_years(keys, "value", "fact_id", keyed, strict)
    if not one_to_one:
        fact = with_dense_ids(fact.drop("fact_id"), ["year", *keys, "value"], "fact_id")
    ranged = ranked.in_years(keys, "value", "fact_id", keyed, strict, ranged=True).select(*FACT_COLUMNS) if one_to_one else None
    return Star(header, staging_of(ranked, strict), dim_area, dim_time_period, dim_metric, fact.select(*FACT_COLUMNS),
                ranked, keyed if one_to_one else None, found.repeated, ranged_fact=ranged)


def star_rows(fact: DataFrame, dim_area: DataFrame, dim_time_period: DataFrame, dim_metric: DataFrame) -> DataFrame:
    """Every fact joined to its three dimensions; NULL values are kept.

    Reports read few of the periods, so the period is joined first."""
    return (fact.join(dim_time_period.select("period_key", "period_code", "period_name", "period_type"), "period_key")
            .join(dim_metric.select("metric_key", "metric_code", "metric_name"), "metric_key")
            .join(dim_area.select("area_key", "m49_code", "area_name", "area_type"), "area_key").select(*STAR_COLUMNS))


LONG_INPUT_COLUMNS = [
    "area_code", "m49_code", "area_name", "months_code", "period_name", "element_code", "element_name",
    "unit", "value", "year", "area_type", "period_type", "month_number", "quarter",
]


def build_star_from_long(long: DataFrame) -> Star:
    """Build the star from already reshaped, classified long rows.

    The staging value is the double rounded to 4 places, ties away from
    zero (Spark's decimal cast reads the double's shortest decimal text, so
    1.00185 gives 1.0019).  Repeated rows and values that do not fit are
    kept, so the integrity checks see them and reject the load.
    """
    missing = [c for c in LONG_INPUT_COLUMNS if c not in long.columns]
    if missing:
        raise ConflictError("long rows lack columns: " + ", ".join(missing))
    found = describe(long.select(*dict.fromkeys([*AREA, *PERIOD, *METRIC])))
    dim_time_period = build_dim_time_period(found.periods)
    dim_area, dim_metric = build_dim_area(found.areas), build_dim_metric(found.metrics)
    keys, given = ["area_key", "period_key", "metric_key"], F.col("given").try_cast("decimal(10,4)")
    if key_problems(found):
        unrounded = (with_dense_ids(long.select(*LONG_INPUT_COLUMNS), STAGING_ORDER, "id").withColumnRenamed("value", "given")
                     .withColumn("value", given))
        fact = with_dense_ids(with_keys(unrounded, dim_area, dim_time_period, dim_metric).drop("id"), ["year", *keys, "value"], "fact_id")
        return Star(None, unrounded.select(*STAGING_COLUMNS), dim_area, dim_time_period, dim_metric, fact.select(*FACT_COLUMNS), unrounded=unrounded)
    # Keys follow the order of the codes, so rows are ranked by their keys and get their texts back afterwards.
    coded = with_keys(long.select(*SERIES, "year", F.col("value").alias("given")), dim_area, dim_time_period, dim_metric)
    ranked = with_dense_ids(coded.select("year", *keys, "given"), ["year", *keys], "id").withColumn("value", given)
    unrounded = (ranked.join(dim_area.select("area_key", *AREA), "area_key")
                 .join(dim_time_period.select("period_key", F.col("period_code").alias("months_code"), "period_name"), "period_key")
                 .join(dim_metric.select("metric_key", F.col("metric_code").alias("element_code"), F.col("metric_name").alias("element_name"), "unit"), "metric_key"))
    fact = ranked.withColumnRenamed("id", "fact_id").select(*FACT_COLUMNS)
    return Star(None, unrounded.select(*STAGING_COLUMNS), dim_area, dim_time_period, dim_metric, fact, unrounded=unrounded, ranged_fact=fact)


def extend_dim_area(dim_area: DataFrame, areas: DataFrame) -> DataFrame:
    """Add areas (area_code, m49_code, area_name) whose m49_code is not yet
    in the dimension.  Existing keys never change; new areas get the keys
    after the current maximum, in (area_code, m49_code) order, and every
    parent link is recomputed over the extended set."""
    fresh = (areas.select(*AREA).distinct().join(dim_area.select("m49_code"), "m49_code", "left_anti")
             .withColumn("area_type", area_type_of("area_name")))
    top = dim_area.agg(F.max("area_key")).first()[0] or 0
    order = [*AREA, "area_type"]
    added = with_dense_ids(fresh.select(*order), order, "area_key").withColumn("area_key", (F.col("area_key") + top).cast("int"))
    every = dim_area.drop("parent_area_key").unionByName(added)
    require_hierarchy(every)
    return link_parents(every)


def long_star_rows(wide: DataFrame, header: WideHeader | None = None) -> DataFrame:
    """Star rows computed from the long rows, without building keys.

    Joining the fact to dimensions that hold one row per natural key gives
    back each long row's own descriptions, so once the descriptions are
    known to be consistent, the star rows are the long rows with the stored
    (rounded) value.  This skips the id ranking and three joins for
    read-only analyses; the warehouse load still builds and stores the keyed
    star.  A cell that does not fit fails the query that reads it.
    """
    header = header or inspect_header(wide)
    require_consistent(describe_wide(wide, header))
    long = long_rows(wide, header, strict_periods=False, keep_cell=True, pieces=8)
    return long.select(
        "m49_code", "area_name", "area_type", F.col("months_code").alias("period_code"), "period_name",
        "period_type", F.col("element_code").alias("metric_code"), F.col("element_name").alias("metric_name"),
        "year", cell_decimal4("cell", strict=True).alias("value"))
