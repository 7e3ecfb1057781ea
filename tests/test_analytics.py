"""Analyses without exact reference SQL, against brute-force versions.

Star rows here are made up for the tests."""
import math
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import types as T

from thermostar.operators import series
from thermostar.operators.clusters import country_warming_clusters

STAR_SCHEMA = T.StructType([
    T.StructField("m49_code", T.StringType()), T.StructField("area_name", T.StringType()),
    T.StructField("area_type", T.StringType()), T.StructField("period_code", T.IntegerType()),
    T.StructField("period_name", T.StringType()), T.StructField("period_type", T.StringType()),
    T.StructField("metric_code", T.LongType()), T.StructField("metric_name", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("value", T.DecimalType(10, 4)),
])


def annual_rows(values):
    """values: {(m49, year): float or None} -> annual change star rows."""
    return [(m, f"Area {m}", "country", 30, "Meteorological year", "annual", 1, "Temperature change", y,
             None if v is None else Decimal(str(round(v, 4)))) for (m, y), v in values.items()]


def test_approximate_median_and_distinct_counts(spark):
    rng = random.Random(7)
    values = {(f"'{i:07d}", y): (rng.uniform(-3, 3) if rng.random() > 0.1 else None)
              for i in range(400) for y in (2000, 2001)}
    rows = spark.createDataFrame(annual_rows(values), STAR_SCHEMA)
    medians = {r["year"]: r for r in series.approx_median_change_by_year(rows).collect()}
    counts = {r["year"]: r["n_areas"] for r in series.approx_reporting_areas(rows).collect()}
    for year in (2000, 2001):
        present = sorted(float(round(Decimal(str(round(v, 4))), 4)) for (m, y), v in values.items()
                         if y == year and v is not None)
        n = len(present)
        assert medians[year]["n_values"] == n
        target = math.ceil(n / 2)
        slack = math.ceil(0.01 * n)
        allowed = set(present[max(0, target - 1 - slack): target + slack])
        assert medians[year]["median_change"] in allowed
        assert abs(counts[year] - n) <= 0.05 * n


def test_trend_and_forecast_match_least_squares(spark):
    rng = random.Random(3)
    values = {}
    for i in range(5):
        slope = rng.uniform(-0.05, 0.05)
        for y in range(1961, 2025):
            if rng.random() > 0.2:
                values[(f"'{i:07d}", y)] = 0.3 + slope * (y - 1961) + rng.uniform(-0.2, 0.2)
    values[("'0000099", 2000)] = 1.0
    rows = spark.createDataFrame(annual_rows(values), STAR_SCHEMA)
    trends = {r["m49_code"]: r for r in series.warming_trend_by_country(rows).collect()}
    forecast = {(r["m49_code"], r["year"]): r["forecast_change"] for r in series.warming_forecast(rows).collect()}
    assert trends["'0000099"]["trend_per_decade"] is None
    for i in range(5):
        m = f"'{i:07d}"
        pts = sorted((y, float(Decimal(str(round(v, 4))))) for (mm, y), v in values.items() if mm == m)
        xs, ys = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts])
        slope, intercept = np.polyfit(xs, ys, 1)
        assert abs(trends[m]["trend_per_decade"] - 10 * slope) < 1e-9
        last = int(xs.max())
        for y in range(last + 1, last + 11):
            assert abs(forecast[(m, y)] - (intercept + slope * y)) < 1e-6
    assert not any(m == "'0000099" for m, _ in forecast)


def test_clusters_separate_distinct_profiles(spark):
    seasons = [(21, "Dec–Jan–Feb", 1), (22, "Mar–Apr–May", 2), (23, "June-July-August", 3),
               (24, "September-October-November", 4)]
    profiles = {"warm winters": [3.0, 0.0, 0.0, 0.0], "warm summers": [0.0, 0.0, 3.0, 0.0],
                "flat": [0.0, 0.0, 0.0, 0.0], "warm springs": [0.0, 3.0, 0.0, 0.0]}
    rows, group = [], {}
    rng = random.Random(11)
    for g, (label, base) in enumerate(profiles.items()):
        for k in range(6):
            m = f"'{g}{k:06d}"
            group[m] = label
            for (code, name, q), level in zip(seasons, base):
                for y in range(1991, 1996):
                    rows.append((m, f"Area {m}", "country", code, name, "season", 1, "Temperature change", y,
                                 Decimal(str(round(level + rng.uniform(-0.1, 0.1), 4)))))
    rows.append(("'9999999", "No seasons", "country", 30, "Meteorological year", "annual", 1,
                 "Temperature change", 1991, Decimal("1.0")))
    star = spark.createDataFrame(rows, STAR_SCHEMA)
    quarters = spark.createDataFrame([(c, "season", q) for c, _, q in seasons],
                                     "period_code int, period_type string, quarter int")
    out = {r["m49_code"]: r["cluster"] for r in country_warming_clusters(star, quarters).collect()}
    assert out["'9999999"] is None
    by_label = {}
    for m, label in group.items():
        by_label.setdefault(label, set()).add(out[m])
    assert all(len(c) == 1 for c in by_label.values())
    assert len({next(iter(c)) for c in by_label.values()}) == 4
