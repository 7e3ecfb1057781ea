"""Days of issue are closed once, whatever the batches.  All rows are made up for the test."""
import datetime as dt
import random

import pytest

from thermostar.streaming.issue_days import DayCloser, counts_by_issue_day

START = dt.datetime(2025, 3, 1)


def brute(rows, grace=7):
    result = {}
    for day in {issued.date() for issued, _ in rows}:
        limit = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=grace + 1)
        closed = min((received for issued, received in rows if issued >= limit), default=None)
        mine = [received for issued, received in rows if issued.date() == day]
        on_time = sum(closed is None or r <= closed for r in mine)
        result[day] = (closed, on_time, len(mine) - on_time)
    return result


def feed(seed):
    rng, rows = random.Random(seed), []
    for hour in range(0, 24 * 40, 9):
        received = START + dt.timedelta(hours=hour)
        for _ in range(rng.randint(1, 3)):
            rows.append((received - dt.timedelta(hours=rng.choice([0, 1, 5, 30, 30, 200, 400, 900])), received))
    return rows


@pytest.mark.parametrize("seed,cuts", [(1, 3), (2, 6)])
def test_counts_do_not_depend_on_batches_or_repeats(spark, scratch_dir, seed, cuts):
    rows = feed(seed)
    edges = [0, *sorted(random.Random(seed).sample(range(1, len(rows)), cuts)), len(rows)]
    closer = DayCloser(f"{scratch_dir}/days")
    for epoch, (a, b) in enumerate(zip(edges, edges[1:])):
        batch = spark.createDataFrame(rows[a:b], "issued_at timestamp, received_at timestamp")
        for _ in range(1 + (epoch == 1)):  # the second batch is repeated, as after a stop
            closer(batch, epoch)
    assert {r.day: tuple(r)[1:] for r in counts_by_issue_day(spark, closer.root).collect()} == brute(rows)
    published = spark.read.parquet(f"{closer.root}/closed").where("epoch != 1")
    assert published.count() == published.select("day").distinct().count()
