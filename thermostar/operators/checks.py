"""Integrity checks of a would-be load.

Parquet tables enforce no constraints, so each rule of the warehouse is a
count of violating rows or keys.  Every check returns (table_name, rule,
violations) rows, zero counts included.  Rules on one table that need no
shuffle are evaluated together in a single scan of that table; only the
uniqueness rules group by a key.
"""
from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermostar import vocab
from thermostar.operators.star import SERIES, Star

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rule", T.StringType(), False),
    T.StructField("violations", T.LongType(), False),
])

REQUIRED = {
    "staging": ["id", "area_code", "m49_code", "area_name", "months_code", "period_name", "element_code",
                "element_name", "unit", "year"],
    "dim_area": ["area_key", "area_code", "m49_code", "area_name", "area_type"],
    "dim_time_period": ["period_key", "period_code", "period_name", "period_type"],
    "dim_metric": ["metric_key", "metric_code", "metric_name", "unit"],
    "fact": ["fact_id", "area_key", "period_key", "metric_key", "year"],
}


def _tables(star: Star) -> dict:
    return {
        "staging": star.staging,
        "dim_area": star.dim_area,
        "dim_time_period": star.dim_time_period,
        "dim_metric": star.dim_metric,
        "fact": star.fact,
    }


def _rule_rows(table: str, df: DataFrame, rules: dict) -> DataFrame:
    """Named count expressions evaluated in one aggregate over ``df``, as
    (table_name, rule, violations) rows."""
    exprs = [F.coalesce(expr, F.lit(0)).cast("bigint").alias(f"c{i}") for i, expr in enumerate(rules.values())]
    pairs = [F.struct(F.lit(rule).alias("rule"), F.col(f"c{i}").alias("violations")) for i, rule in enumerate(rules)]
    one = df.agg(*exprs).select(F.explode(F.array(*pairs)).alias("_r"))
    return one.select(F.lit(table).alias("table_name"), F.col("_r.rule").alias("rule"),
                      F.col("_r.violations").alias("violations"))


def _collect_rows(parts: list) -> list:
    """Run several small rule frames as one job and return their tuples."""
    if not parts:
        return []
    union = reduce(DataFrame.unionByName, parts)
    return [(r["table_name"], r["rule"], int(r["violations"])) for r in union.collect()]


def _frame(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def _not_null_rules(table: str) -> dict:
    return {f"not_null:{c}": F.count_if(F.col(c).isNull()) for c in REQUIRED[table]}


def _outside(col: str, allowed) -> Column:
    return F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(list(allowed)))


def _not_between(col: str, lo: int, hi: int) -> Column:
    return F.count_if(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))


def _domain_rules(table: str) -> dict:
    if table in ("staging", "fact"):
        return {"year_range": _not_between("year", vocab.MIN_YEAR, vocab.MAX_YEAR)}
    if table == "dim_area":
        return {"area_type": _outside("area_type", vocab.AREA_TYPES)}
    if table == "dim_time_period":
        return {
            "period_type": _outside("period_type", vocab.PERIOD_TYPES),
            "month_number": _not_between("month_number", 1, 12),
            "quarter": _not_between("quarter", 1, 4),
        }
    return {}


def _width_rules(bad_values: Column) -> dict:
    rules = {f"width:{col}": F.count_if(F.length(F.rtrim(F.col(col))) > width) for col, width in vocab.STAGING_WIDTHS.items()}
    return rules | {"value_precision": bad_values}


def _rows_for(star: Star, kinds: set) -> list:
    """Evaluate the scan-only rules of ``kinds`` (not_null, domain, width),
    one aggregate per table.

    Staging and fact rows of a wide file repeat each wide row once per valid
    year, so their rules are counted on the wide rows and multiplied.  Ids
    and years exist for every such row and lie in range by construction.
    """
    parts = []
    for table, df in _tables(star).items():
        rules = _not_null_rules(table) if "not_null" in kinds else {}
        rules |= _domain_rules(table) if "domain" in kinds else {}
        wide = {"staging": star.ranked and star.ranked.rows, "fact": star.keyed}.get(table)
        if wide is not None:
            years = list(star.ranked.years)
            rules = {rule: count * F.lit(len(years)) if rule.partition(":")[2] in wide.columns else F.lit(0) for rule, count in rules.items()}
            if table == "staging" and "width" in kinds:
                widths = _width_rules(F.sum(F.size("_unfit")))
                rules |= {rule: count if rule == "value_precision" else count * F.lit(len(years)) for rule, count in widths.items()}
            parts += [_rule_rows(table, wide, rules)] if rules else []
            continue
        if table == "staging" and "width" in kinds:
            df = star.unrounded
            rules |= _width_rules(F.count_if(F.col("given").isNotNull() & F.col("value").isNull()))
        if rules:
            parts.append(_rule_rows(table, df, rules))
    return _collect_rows(parts)


def check_not_null(star: Star) -> DataFrame:
    """Nulls in every required column of staging, dimensions and fact."""
    return _frame(star.staging.sparkSession, _rows_for(star, {"not_null"}))


def check_domains(star: Star) -> DataFrame:
    """Values outside the allowed ranges and label sets; NULL passes."""
    return _frame(star.staging.sparkSession, _rows_for(star, {"domain"}))


def check_widths(star: Star) -> DataFrame:
    """Texts longer than their staging width (trailing spaces ignored) and
    values that are not finite or do not fit decimal(10,4) after rounding."""
    rows = _rows_for(star, {"width"})
    return _frame(star.staging.sparkSession, [r for r in rows if r[0] == "staging"])


def _dup_keys(df: DataFrame, keys: list) -> int:
    return df.groupBy(*keys).count().where("count > 1").count()


def _dup_rule(table: str, rule: str, df: DataFrame, keys: list) -> DataFrame:
    """(table, rule, number of key values occurring more than once)."""
    dups = df.groupBy(*keys).count().where("count > 1")
    return dups.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _any_twice(df: DataFrame, keys: list, number: str) -> bool:
    """Whether any combination of ``keys`` and ``number`` occurs twice.

    Up to 64 neighbouring numbers share one group, with a bit for each, so
    few rows are shuffled when the rows lie in order.
    """
    bits = F.bit_or(F.expr(f"shiftleft(1L, cast({number} % 64 as int))"))
    groups = df.groupBy(*keys, F.expr(f"{number} div 64").alias("_block")).agg(F.count(F.lit(1)).alias("_n"), bits.alias("_bits"))
    return not groups.where(F.col("_n") > F.bit_count("_bits")).isEmpty()


def _grain_duplicates(star: Star) -> int:
    """Distinct (area_key, period_key, metric_key, year) values occurring
    more than once in the fact.

    Two long rows share a grain value only when they come from the same
    series and year, and each long row of a series fans out to one fact row
    per matching dimension row.  So the count is computed from the repeated
    series and the dimension multiplicities, with no shuffle of the fact.
    """
    if star.repeated is None:
        if not _any_twice(star.fact, ["year", "area_key", "metric_key"], "period_key"):
            return 0
        return _dup_keys(star.fact, ["area_key", "period_key", "metric_key", "year"])
    matches = star.repeated.select(*SERIES)
    for dim, code, key in ((star.dim_area, "m49_code", "m49_code"), (star.dim_time_period, "period_code", "months_code"),
                           (star.dim_metric, "metric_code", "element_code")):
        matches = matches.join(dim.select(F.col(code).alias(key)), key)
    return matches.count() * len(star.ranked.years)


def _id_rule(star: Star, table: str) -> DataFrame:
    """Duplicate row ids.

    Built from a wide file, an id is a one-to-one function of the year and
    the rank of the wide row, so an id repeats exactly when a rank does, once
    per year: the count is taken on the ranks instead of every long row.
    """
    rows, id_col = {"staging": (star.ranked and star.ranked.rows, "id"), "fact": (star.keyed, "fact_id")}[table]
    if rows is None:
        if not _any_twice(_tables(star)[table], [], id_col):
            return _frame(star.staging.sparkSession, [(table, id_col, 0)])
        return _dup_rule(table, id_col, _tables(star)[table], [id_col])
    counted = _dup_rule(table, id_col, rows, ["_wide_rank"])
    return counted.withColumn("violations", F.col("violations") * F.lit(len(star.ranked.years)))


def check_unique(star: Star) -> DataFrame:
    """Key values occurring more than once, including the fact grain."""
    spark = star.staging.sparkSession
    parts = [
        _id_rule(star, "staging"),
        _id_rule(star, "fact"),
        _dup_rule("dim_area", "area_key", star.dim_area, ["area_key"]),
        _dup_rule("dim_area", "m49_code", star.dim_area, ["m49_code"]),
        _dup_rule("dim_time_period", "period_key", star.dim_time_period, ["period_key"]),
        _dup_rule("dim_time_period", "period_code", star.dim_time_period, ["period_code"]),
        _dup_rule("dim_time_period", "period_name", star.dim_time_period, ["period_name"]),
        _dup_rule("dim_metric", "metric_key", star.dim_metric, ["metric_key"]),
        _dup_rule("dim_metric", "metric_code", star.dim_metric, ["metric_code"]),
        _dup_rule("dim_metric", "metric_name", star.dim_metric, ["metric_name"]),
    ]
    rows = _collect_rows(parts)
    rows.append(("fact", "grain", _grain_duplicates(star)))
    return _frame(spark, rows)


def check_references(star: Star) -> DataFrame:
    """Non-null foreign keys with no matching dimension row.

    The fact's three keys are resolved in one scan with left joins against
    the key sets of the dimensions; a fact built from a wide file repeats
    each wide row's keys once per year, so the wide rows stand in for it.
    """
    probe, times = (star.fact, 1) if star.keyed is None else (star.keyed, len(star.ranked.years))
    keys = {"area_key": star.dim_area, "period_key": star.dim_time_period, "metric_key": star.dim_metric}
    probe = probe.select(*keys)
    for key, dim in keys.items():
        probe = probe.join(dim.select(key).distinct().withColumn(f"_{key}", F.lit(True)), key, "left")
    fact_rules = _rule_rows("fact", probe, {
        key: F.count_if(F.col(key).isNotNull() & F.col(f"_{key}").isNull()) * F.lit(times) for key in keys})
    parents = star.dim_area.select(F.col("parent_area_key").alias("area_key")).where(F.col("area_key").isNotNull())
    orphans = parents.join(star.dim_area.select("area_key"), "area_key", "left_anti")
    parent_rule = orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit("dim_area").alias("table_name"), F.lit("parent_area_key").alias("rule"), "violations")
    return _frame(star.staging.sparkSession, _collect_rows([fact_rules, parent_rule]))


def integrity_report(star: Star) -> DataFrame:
    """Every integrity count of a would-be load; the load may go ahead only
    when all are zero."""
    spark = star.staging.sparkSession
    rows = _rows_for(star, {"not_null", "domain", "width"})
    parts = [_frame(spark, rows), check_unique(star), check_references(star)]
    return reduce(DataFrame.unionByName, parts)


def violations_of(report: DataFrame) -> list:
    """The (table_name, rule, violations) rows with a count above zero."""
    return [(r["table_name"], r["rule"], r["violations"]) for r in report.where("violations > 0").collect()]
