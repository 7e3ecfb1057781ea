"""Trend operators against brute force on small made-up series."""
import datetime as dt
import math
import random
from decimal import Decimal
from itertools import combinations
from statistics import median

import numpy as np
import pandas as pd
import pytest

from thermostar.operators.patterns import table_of, warming_patterns
from thermostar.operators.trends import longest_warm_streaks, rank_trend, rank_trends, warming_breaks, warming_significance

ROWS = ("m49_code string, area_name string, area_type string, period_code int, period_name string, period_type string, metric_code long, "
        "metric_name string, year int, value decimal(10,4)")
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]


def row(area, year, value, month=None, metric="Temperature change", kind="country"):
    period = (30, "Meteorological year", "annual") if month is None else (month, MONTHS[month - 1], "month")
    return (area, area.upper(), kind, *period, 1, metric, year, None if value is None else Decimal(str(value)))


def test_streaks_cross_years_and_end_at_gaps(spark):
    rng, rows = random.Random(1), []
    for area in "abcdefgh":
        months = [(y, m) for y in range(2000, 2006) for m in range(1, 13) if rng.random() > 0.05]
        rows += [row(area, y, rng.choice([1, 1, 1, 2, 0.5, 1, 0, -1, None]), m) for y, m in months]
    rows += [row("tie", 2001, 1, 1), row("tie", 2001, 0, 2), row("tie", 2001, 1, 3), row("cold", 2001, None, 5), row("cold", 2001, 3)]
    rows += [row("pad", 2001, 1, 12), (*row("pad", 2002, 2, 1)[:4], " January ", *row("pad", 2002, 2, 1)[5:]), row("pad", 2002, -2, 1)]
    expected = {}
    for area in {r[0] for r in rows}:
        best = {}
        for r in rows:
            if r[0] == area and r[5] == "month":
                key = r[8] * 12 + r[3] - 1
                best[key] = max(best.get(key, -99), -99 if r[9] is None else r[9])
        runs = [(b - a + 1, b) for a in best for b in range(a, a + 80) if all(best.get(k, 0) > 0 for k in range(a, b + 1))]
        n, last = max(runs, default=(0, None))
        days = [dt.date(k // 12, k % 12 + 1, 1) for k in (last - n + 1, last)] if n else [None, None]
        expected[area] = (area.upper(), n, *days)
    assert {r[0]: tuple(r)[1:] for r in longest_warm_streaks(spark.createDataFrame(rows, ROWS)).collect()} == expected
    assert expected["tie"][2] == dt.date(2001, 3, 1) and expected["pad"][1] == 2 and expected["cold"][1] == 0


def brute_cut(points, shortest, penalty):
    """Every possible cut, by least cost, then fewest segments, then earliest breaks."""
    def cost(part):
        x, y = np.array([p[0] for p in part], float), np.array([p[1] for p in part], float)
        fit = np.polyfit(x - x.mean(), y, 1) if len(part) > 1 else [0, y[0]]
        return float(((np.polyval(fit, x - x.mean()) - y) ** 2).sum())

    n, found = len(points), []
    for k in range(n // shortest if n >= shortest else 1):
        for breaks in combinations(range(1, n), k):
            edges = [0, *breaks, n]
            parts = [points[a:b] for a, b in zip(edges, edges[1:])]
            if k == 0 or min(map(len, parts)) >= shortest:
                found.append((round(sum(map(cost, parts)) + penalty * len(parts), 8), len(parts), breaks))
    return min(found or [(0, 1, ())])[2]


def test_breaks_are_the_cheapest_cut(spark):
    rng, series = random.Random(2), {}
    for i in range(12):
        slopes = [rng.choice([0, 0.5, -0.5, 1]) for _ in range(3)]
        years = [y for y in range(1990, 2008) if rng.random() > 0.1]
        value, points = 0.0, []
        for y in years:
            value += slopes[(y - 1990) // 6] + rng.gauss(0, 0.05)
            points.append((y, round(value, 3)))
        series[f"s{i}"] = points
    series |= {"flat": [(y, 1) for y in range(2000, 2012)], "one": [(2001, 3.5)], "two": [(2001, 1), (2004, 4)]}
    rows = [row(a, y, v) for a, points in series.items() for y, v in points] + [row("one", 2005, None), row("none", 2001, None)]
    found = {}
    for r in warming_breaks(spark.createDataFrame(rows, ROWS), shortest=4, penalty=0.3).orderBy("m49_code", "segment").collect():
        found.setdefault(r.m49_code, []).append(r)
    assert set(found) == set(series)
    for area, segments in found.items():
        points, breaks = series[area], brute_cut(series[area], 4, 0.3)
        edges = [0, *breaks, len(points)]
        assert [(s.segment, s.first_year, s.last_year, s.n_values) for s in segments] == [
            (i, points[a][0], points[b - 1][0], b - a) for i, (a, b) in enumerate(zip(edges, edges[1:]), 1)], area
        for s, a, b in zip(segments, edges, edges[1:]):
            slope = np.polyfit(*np.array(points[a:b], float).T, 1)[0] * 10 if b - a > 1 else None
            assert s.trend_per_decade == (None if slope is None else pytest.approx(slope, abs=1e-7))


def test_significance_by_hand_and_against_outliers(spark):
    rng = random.Random(3)
    series = {f"up{i}": [0.02 * y + rng.gauss(0, 0.1) for y in range(30)] for i in range(4)}
    series |= {f"noise{i}": [rng.choice([0.1, 0.2, 0.3]) for _ in range(20)] for i in range(8)} | {"flat": [1] * 12, "short": [1, 2, 3]}
    series["outlier"] = [*series["up0"][:-1], 500]
    rows = [row(a, 1990 + y, round(v, 4)) for a, values in series.items() for y, v in enumerate(values)]
    expected = {}
    for area in series:
        points = [(r[8], r[9]) for r in rows if r[0] == area]
        n = len(points)
        if n < 10:
            continue
        pairs = list(combinations(points, 2))
        s = sum((b[1] > a[1]) - (b[1] < a[1]) for a, b in pairs)
        sizes = [sum(q[1] == v for q in points) for v in {p[1] for p in points}]
        variance = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in sizes)) / 18
        z = (s - (s > 0) + (s < 0)) / math.sqrt(variance) if s else 0
        expected[area] = [n, 10 * float(median((b[1] - a[1]) / (b[0] - a[0]) for a, b in pairs)), z, math.erfc(abs(z) / math.sqrt(2))]
    ranked = sorted(e[3] for e in expected.values())
    limit = max((p for i, p in enumerate(ranked, 1) if p <= 0.05 * i / len(ranked)), default=-1)
    found = {r.m49_code: tuple(r)[2:] for r in warming_significance(spark.createDataFrame(rows, ROWS)).collect()}
    assert found == {a: (n, pytest.approx(slope), pytest.approx(z), p <= limit) for a, (n, slope, z, p) in expected.items()}
    assert found["up0"][3] and not found["flat"][3] and abs(found["outlier"][1] - found["up0"][1]) < 0.05
    assert not any(r.significant for r in warming_significance(spark.createDataFrame([r for r in rows if r[0] == "flat"], ROWS)).collect())


def test_rank_trend_of_a_rising_line():
    slope, z = rank_trend(np.arange(2000, 2010), np.arange(10) * 3)
    assert slope == 3 and z == pytest.approx(44 / math.sqrt(125))


def test_rank_trends_of_several_series_at_once():
    rng = np.random.default_rng(5)
    years = [np.sort(rng.choice(np.arange(1961, 2025), n, replace=False)) for n in (10, 12, 10, 64, 12)]
    values = [rng.integers(0, 9, len(y)) for y in years]
    found = rank_trends(pd.Series(years), pd.Series(values))
    assert [(r.slope, r.z) for r in found.itertuples()] == [rank_trend(y, v) for y, v in zip(years, values)]


def test_patterns_equal_a_local_decomposition(spark):
    rng = np.random.default_rng(4)
    years, shared = np.arange(2000, 2012), np.linspace(-1, 1, 12)
    values = {f"c{i}": np.round(rng.normal(0, 2) * shared + rng.normal(0, 0.2, 12), 4) for i in range(25)}
    gaps = {("c1", 2003), ("c2", 2000), ("c2", 2011)}
    rows = [row(c, int(y), None if (c, y) in gaps else float(v)) for c, series in values.items() for y, v in zip(years, series)] + [row("none", 2004, None)]
    table = np.array([[np.nan if (c, y) in gaps else v for y, v in zip(years, series)] for c, series in values.items()])
    cells = np.nan_to_num(table - np.nanmean(table, axis=1, keepdims=True))
    _, strengths, vectors = np.linalg.svd(cells)
    found, loadings = warming_patterns(spark.createDataFrame(rows, ROWS), 3)
    weights = found.toPandas().pivot(index="pattern", columns="year", values="weight").to_numpy()
    signs = np.sign(vectors[:3] @ (years - years.mean()))
    assert np.allclose(weights, vectors[:3] * signs[:, None], atol=1e-8)
    shares = {r.pattern: r.explained_share for r in found.collect()}
    assert np.allclose([shares[i] for i in (1, 2, 3)], strengths[:3] ** 2 / (cells ** 2).sum())
    stored = loadings.toPandas().pivot(index="m49_code", columns="pattern", values="loading").loc[list(values)].to_numpy()
    assert np.allclose(stored, cells @ weights.T, atol=1e-8)
    flat = spark.createDataFrame([row("a", 2000, 1), row("a", 2001, 1)], ROWS)
    assert warming_patterns(flat)[0].count() == 0 == warming_patterns(flat.limit(0))[0].count()


def test_table_of_series_with_gaps():
    series = pd.DataFrame({"years": [np.array([2001, 2000]), np.array([2003])], "cells": [np.array([0.5, -0.5]), np.array([2.0])]})
    assert table_of(series, [2000, 2001, 2003]).tolist() == [[-0.5, 0.5, 0], [0, 0, 2]]
    assert table_of(series[:0], [2000]).shape == (0, 1)
