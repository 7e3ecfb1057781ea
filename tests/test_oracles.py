"""Every job with reference SQL gives the same rows as DuckDB."""
import pytest

from tests.oracle import compare
from thermostar import jobs
from thermostar.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, sf0001, name):
    compare(getattr(jobs, name)(spark, sf0001), sf0001, ORACLES[name])
