"""Figures of area groups that follow from their members.

``members`` tables have an m49_code per group_m49_code; repeated rows count
once, and an area counts in each of its groups.
"""
from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermostar import vocab
from thermostar.operators.ids import stored
from thermostar.operators.series import annual_change_rows

SKETCH_SIZE = 2048  # ranks are off by about 0.2 % of the values; a summary stays below 100 KB
BASE_YEAR = 2000


def yearly_summaries(rows: DataFrame, members: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """(group_m49_code, year, summary): a mergeable quantile sketch of the members' monthly changes."""
    monthly = rows.where((F.col("period_type") == "month") & (F.col("metric_name") == vocab.TEMPERATURE_CHANGE) & F.col("value").isNotNull())
    belongs = members.select("group_m49_code", "m49_code").distinct()
    return (monthly.select("m49_code", "year", F.col("value").cast("double").alias("value")).join(belongs, "m49_code")
            .groupBy("group_m49_code", "year").agg(F.kll_sketch_agg_double("value", F.lit(size)).alias("summary")))


def quantiles_by_decade(summaries: DataFrame) -> DataFrame:
    """Number of values, 10 % quantile, median and 90 % quantile per group and decade, from yearly summaries alone."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")
    merged = summaries.groupBy("group_m49_code", decade).agg(F.kll_merge_agg_double("summary").alias("summary"))
    at = {name: F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name) for name, q in (("p10", 0.1), ("median", 0.5), ("p90", 0.9))}
    return merged.select("group_m49_code", "decade", F.kll_sketch_get_n_double("summary").alias("n_values"), *at.values())


def consistent_forecast(rows: DataFrame, members: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Linear forecasts of all areas, moved as little as possible until every group equals the mean of its members.

    Each group gives one condition on the areas' forecasts.  The smallest
    change (in squares) that meets all of them is a combination of these
    conditions, found by solving a system with one unknown per group.  Own
    forecasts are lines, so the changes are too, and all years need only two
    solutions.  The system is solved on the driver: groups are a short
    published list, while areas and their values stay in Spark.
    """
    values = annual_change_rows(rows).where("value is not null").groupBy("m49_code", "year").agg(F.max("value").cast("double").alias("value"))
    year = (F.col("year") - BASE_YEAR).cast("double")
    lines = stored(values.groupBy("m49_code").agg(F.regr_intercept("value", year).alias("level"), F.regr_slope("value", year).alias("slope"), F.count("*").alias("n"))
                   .where("n >= 2").drop("n"), "lines")
    taking_part = lines.select("m49_code")
    belongs = (members.select("group_m49_code", "m49_code").distinct().join(taking_part, "m49_code", "left_semi")
               .join(taking_part.withColumnRenamed("m49_code", "group_m49_code"), "group_m49_code", "left_semi"))
    sizes = belongs.groupBy("group_m49_code").agg(F.count("*").alias("n"))
    # A condition: the group's own forecast less the mean of its members' is zero.
    conditions = stored(sizes.select("group_m49_code", F.col("group_m49_code").alias("m49_code"), F.lit(1.0).alias("weight"))
                        .union(belongs.join(sizes, "group_m49_code").select("group_m49_code", "m49_code", -1 / F.col("n")))
                        .groupBy("group_m49_code", "m49_code").agg(F.sum("weight").alias("weight")), "conditions")
    other = conditions.select(F.col("group_m49_code").alias("other"), "m49_code", F.col("weight").alias("other_weight"))
    overlaps = conditions.join(other, "m49_code").groupBy("group_m49_code", "other").agg(F.sum(F.col("weight") * F.col("other_weight"))).collect()
    gaps = conditions.join(lines, "m49_code").groupBy("group_m49_code").agg(
        F.sum(F.col("weight") * F.col("level")), F.sum(F.col("weight") * F.col("slope"))).collect()
    place = {r[0]: i for i, r in enumerate(gaps)}
    system = np.zeros((len(gaps), len(gaps)))
    for group, against, overlap in overlaps:
        system[place[group], place[against]] = overlap
    # Conditions may follow from one another; the least-squares solution then serves as well.
    shares = np.linalg.lstsq(system, np.array([r[1:] for r in gaps], float).reshape(-1, 2), rcond=1e-12)[0]
    solved = rows.sparkSession.createDataFrame([(g, *map(float, shares[i])) for g, i in place.items()],
                                               "group_m49_code string, level_share double, slope_share double")
    moves = (conditions.join(solved, "group_m49_code").groupBy("m49_code")
             .agg(F.sum(F.col("weight") * F.col("level_share")).alias("level_move"), F.sum(F.col("weight") * F.col("slope_share")).alias("slope_move")))
    ahead = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    every = lines.join(moves, "m49_code", "left").fillna(0.0).select("*", ahead)
    return every.select("m49_code", "year", (F.col("level") + F.col("slope") * year).alias("own_forecast"),
                        (F.col("level") - F.col("level_move") + (F.col("slope") - F.col("slope_move")) * year).alias("forecast"))
