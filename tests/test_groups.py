"""Group figures against direct computation.  Areas, groups and values are made up for the test."""
import math
import random

import numpy as np
import pytest

from tests.test_trends import ROWS, row
from thermostar.operators import groups

MEMBERS = "group_m49_code string, m49_code string"


@pytest.mark.parametrize("size", [groups.SKETCH_SIZE, 400])
def test_decades_from_summaries_are_close(spark, size):
    rng = random.Random(1)
    rows = [row(f"a{a}", y, round(rng.gauss(a / 20, 1), 2), m) for a in range(40) for y in range(1995, 2003) for m in range(1, 13)]
    rows += [row("a0", 2005, None, 1), row("a1", 2001, 50), row("b", 2015, 3, 1), row("b", 2015, 1, 2)]
    members = [("all", f"a{a}") for a in range(40)] * 2 + [("few", "a0"), ("few", "b"), ("none", "zz")]
    summaries = groups.yearly_summaries(spark.createDataFrame(rows, ROWS), spark.createDataFrame(members, MEMBERS), size)
    found = {(r[0], r[1]): tuple(r)[2:] for r in groups.quantiles_by_decade(summaries).collect()}
    expected = {}
    for group, area in set(members):
        for r in rows:
            if r[0] == area and r[5] == "month" and r[9] is not None:
                expected.setdefault((group, r[8] // 10 * 10), []).append(float(r[9]))
    assert set(found) == set(expected)
    for key, values in expected.items():
        n, *quantiles = found[key]
        values.sort()
        assert n == len(values) and quantiles == sorted(quantiles)
        for q, value in zip((0.1, 0.5, 0.9), quantiles):
            wanted, slack = math.ceil(q * n), math.ceil(0.01 * n)
            assert any(values[i - 1] == value for i in range(max(1, wanted - slack), min(n, wanted + slack) + 1)), (key, q)


def test_forecasts_agree_with_members_and_move_least(spark):
    rng = random.Random(2)
    areas = [*"abcdefgh", "W", "N", "S", "dup"]
    rows = [row(a, y, round(rng.gauss(0, 1) + 0.03 * (y - 1990), 3)) for a in areas for y in range(1990, 2020, rng.randint(1, 3))]
    rows += [row("single", 2000, 1), row("alone", 2000, 1), row("alone", 2010, 2)]
    sets = {"W": "abcdefgh", "N": "abcd", "S": "efgh", "dup": "abcd"}
    members = [(g, m) for g, ms in sets.items() for m in ms] * 2 + [("W", "single"), ("single", "a"), ("S", "gone"), ("alone", "gone")]
    found = groups.consistent_forecast(spark.createDataFrame(rows, ROWS), spark.createDataFrame(members, MEMBERS), 2025, 2027).toPandas()
    assert set(found.m49_code) == {*areas, "alone"}
    for year, table in found.groupby("year"):
        table = table.set_index("m49_code")
        own = []
        for a in areas:
            points = np.array([(r[8], float(r[9])) for r in rows if r[0] == a]).T
            own.append(np.polyval(np.polyfit(points[0] - 2000, points[1], 1), year - 2000))
        conditions = np.array([[(a == g) - (a in ms) / len(ms) for a in areas] for g, ms in sets.items()])
        best = np.array(own) - np.linalg.pinv(conditions) @ conditions @ np.array(own)
        assert np.allclose(table.own_forecast[areas], own, atol=1e-7) and np.allclose(table.forecast[areas], best, atol=1e-7)
        assert table.forecast["alone"] == table.own_forecast["alone"]


def test_forecast_without_groups(spark):
    rows = spark.createDataFrame([row("a", 2000, 1), row("a", 2010, 2)], ROWS)
    found = groups.consistent_forecast(rows, spark.createDataFrame([], MEMBERS), 2020, 2020).collect()
    assert [(r.m49_code, round(r.forecast, 9)) for r in found] == [("a", 3.0)]
