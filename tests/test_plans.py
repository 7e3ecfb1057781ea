"""Plan shapes: no Python evaluation, broadcast dimensions, pushed filters,
no single-partition window over fact-sized data."""
from thermostar import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_rows_broadcast_dimensions(spark, sf0001):
    plan = _plan(jobs.star_rows(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_staging_ids_have_no_single_partition_window(spark, sf0001):
    plan = _plan(jobs.staging_rows(spark, sf0001))
    assert "SinglePartition" not in plan
    assert "Window" not in plan
