"""How areas warm: changes of pace, robust trends and warm streaks.

An area's values of one period are at most one per valid year (321), so a
series is a bounded group.  Fits that no aggregate expresses run on such
groups in Arrow batches; everything across series stays in Spark.
"""
from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermostar import vocab
from thermostar.functions import month_number_of, strip_ws
from thermostar.operators.ids import dense_ranked
from thermostar.operators.reports import annual_by_country

# Tasks carry the functions of this module with them, so executors need only the third-party libraries.
register_pickle_by_value(sys.modules[__name__])

EQUAL_COST = 1e-9
CELLS_AT_ONCE = 1 << 21  # years times years of the series whose pairs are compared together


def _first_day(month: Column) -> Column:
    """The first day of a month counted from year 0."""
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def longest_warm_streaks(rows: DataFrame) -> DataFrame:
    """For every area with monthly rows, its longest run of months above 0 °C change.

    Months follow each other in the calendar, across the turn of the year too.
    A missing, null, 0 or negative month ends a streak; of equally long ones
    the latest counts.  An area without a warm month has 0 and null dates.
    """
    monthly = rows.where((F.col("period_type") == "month") & (F.col("metric_name") == vocab.TEMPERATURE_CHANGE))
    number = (F.col("year") * 12 + month_number_of(strip_ws("period_name")) - 1).cast("int")
    values = monthly.groupBy("m49_code", number.alias("month")).agg(F.max("value").alias("value"), F.max("area_name").alias("area_name"))
    # Consecutive warm months differ from their rank by the same number.
    rank = F.row_number().over(Window.partitionBy("m49_code").orderBy("month"))
    streaks = (values.where("value > 0").withColumn("streak", F.col("month") - rank).groupBy("m49_code", "streak")
               .agg(F.count(F.lit(1)).alias("n"), F.max("month").alias("last")))
    longest = streaks.groupBy("m49_code").agg(F.max(F.struct("n", "last")).alias("s"))
    areas = values.groupBy("m49_code").agg(F.max("area_name").alias("area_name"))
    return areas.join(longest, "m49_code", "left").select(
        "m49_code", "area_name", F.coalesce("s.n", F.lit(0)).cast("bigint").alias("n_months"),
        _first_day(F.col("s.last") - F.col("s.n") + 1).alias("first_month"), _first_day(F.col("s.last")).alias("last_month"))


def line_costs(years: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(costs, slopes): for values i to j, the squared distances from their
    least-squares line and its slope, as matrices over i and j."""
    n = len(years)
    x, y = years - years.mean(), values - values.mean()
    sums = [np.concatenate([[0], np.cumsum(v)]) for v in (x, y, x * x, x * y, y * y)]
    sx, sy, sxx, sxy, syy = (s[None, 1:] - s[:n, None] for s in sums)
    count = np.maximum(np.arange(1, n + 1)[None, :] - np.arange(n)[:, None], 1)
    vx, vxy, vy = sxx - sx * sx / count, sxy - sx * sy / count, syy - sy * sy / count
    slopes = np.divide(vxy, vx, out=np.zeros_like(vx), where=count > 1)
    return np.maximum(vy - slopes * vxy, 0), slopes


def best_segments(costs: np.ndarray, shortest: int, penalty: float) -> list[tuple[int, int]]:
    """(first, last) positions of the segments with the least total cost plus ``penalty`` each.

    Only a single segment may hold fewer than ``shortest`` values.  Costs less
    than ``EQUAL_COST`` apart are equal: fewer segments win, then earlier breaks.
    """
    n = len(costs)
    best: dict[int, tuple[float, int, int]] = {n: (0.0, 0, n)}  # start -> cost, segments, end of the first
    for start in range(n - shortest, -1, -1):
        choice = None
        for end in range(start + shortest, n + 1):
            if end in best:
                cost, segments = costs[start, end - 1] + penalty + best[end][0], best[end][1] + 1
                if choice is None or cost < choice[0] - EQUAL_COST or (cost < choice[0] + EQUAL_COST and segments < choice[1]):
                    choice = (cost, segments, end)
        if choice:
            best[start] = choice
    if 0 not in best or costs[0, n - 1] + penalty < best[0][0] + EQUAL_COST:
        return [(0, n - 1)]
    found, start = [], 0
    while start < n:
        found.append((start, best[start][2] - 1))
        start = best[start][2]
    return found


def warming_breaks(rows: DataFrame, shortest: int = 10, penalty: float = 1.5) -> DataFrame:
    """Each country's annual changes cut into segments of steady trend.

    The cut has the least sum of squared distances from the segments' own
    lines, plus ``penalty`` per segment.  Missing years neither end a segment
    nor count.
    """
    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("year")
        years = series["year"].to_numpy()
        costs, slopes = line_costs(years.astype(float), series["value"].to_numpy())
        return pd.DataFrame([(series["m49_code"].iloc[0], i, years[a], years[b], b - a + 1, slopes[a, b] * 10 if b > a else None)
                             for i, (a, b) in enumerate(best_segments(costs, shortest, penalty), 1)],
                            columns=["m49_code", "segment", "first_year", "last_year", "n_values", "trend_per_decade"])

    values = annual_by_country(rows).where("temperature_change is not null").select(
        "m49_code", "year", F.col("temperature_change").cast("double").alias("value"))
    return values.groupBy("m49_code").applyInPandas(
        cut, "m49_code string, segment int, first_year int, last_year int, n_values bigint, trend_per_decade double")


def rank_trend(years: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slope, z): the median slope over all pairs of years, and the
    Mann-Kendall statistic of whether later values tend to be larger.

    Takes one series, or several of equal length as the rows of two matrices.
    """
    n = values.shape[-1]
    early, late = np.triu_indices(n, 1)
    rises = values[..., late] - values[..., early]
    ordered = np.sort(values.reshape(-1, n), axis=1)
    first = np.ones(ordered.shape, bool)
    first[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    starts = np.flatnonzero(first)  # of the runs of equal values, row after row
    sizes = np.diff(starts, append=ordered.size)
    ties = np.bincount(starts // n, sizes * (sizes - 1) * (2 * sizes + 5)).reshape(values.shape[:-1])
    s = np.sign(rises).sum(axis=-1)
    z = np.divide(s - np.sign(s), np.sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18), out=np.zeros(np.shape(s)), where=s != 0)
    return np.median(rises / (years[..., late] - years[..., early]), axis=-1), z


def rank_trends(years: pd.Series, values: pd.Series) -> pd.DataFrame:
    """``rank_trend`` of many series, taking those of equal length together."""
    found, lengths = np.zeros((2, len(values))), values.map(len).to_numpy()
    for n in np.unique(lengths):
        same = np.flatnonzero(lengths == n)
        for part in np.array_split(same, -(-len(same) * int(n) ** 2 // CELLS_AT_ONCE)):
            found[:, part] = rank_trend(np.stack(years.iloc[part].to_list()), np.stack(values.iloc[part].to_list()))
    return pd.DataFrame({"slope": found[0], "z": found[1], "p": [math.erfc(abs(z) / math.sqrt(2)) for z in found[1]]})


def warming_significance(rows: DataFrame, least_values: int = 10, false_discoveries: float = 0.05) -> DataFrame:
    """Trend of every area and period with at least ``least_values`` values, and whether it is significant.

    All series are tested together: by the step-up rule on ranked
    probabilities, at most the share ``false_discoveries`` of the series
    called significant is expected to be chance.
    """
    # Whole numbers of a ten-thousandth keep equal values equal.
    values = rows.where((F.col("metric_name") == vocab.TEMPERATURE_CHANGE) & F.col("value").isNotNull()).select(
        "m49_code", F.col("period_code").cast("int"), "year", (F.col("value") * 10000).cast("bigint").alias("value"))
    series = (values.groupBy("m49_code", "period_code").agg(F.sort_array(F.collect_list(F.struct("year", "value"))).alias("s"))
              .where(F.size("s") >= least_values))
    trend = F.pandas_udf(rank_trends, "slope double, z double, p double")
    tested = series.select("m49_code", "period_code", F.size("s").cast("bigint").alias("n_values"), trend("s.year", "s.value").alias("t")).select(
        "m49_code", "period_code", "n_values", (F.col("t.slope") / 1000).alias("trend_per_decade"), F.col("t.z").alias("z_score"), "t.p")
    ranked, n_series = dense_ranked(tested, ["p", "m49_code", "period_code"], "rank")
    limit = ranked.where(F.col("p") <= false_discoveries * F.col("rank") / n_series).agg(F.max("p")).first()[0] if n_series else None
    return ranked.select("m49_code", "period_code", "n_values", "trend_per_decade", "z_score",
                         (F.col("p") <= F.lit(-1.0 if limit is None else limit)).alias("significant"))
