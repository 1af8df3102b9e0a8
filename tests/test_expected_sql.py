"""Each plan with expected SQL returns the same bag of rows as that SQL run by DuckDB."""

import pytest

from metropulse import jobs
from metropulse.plans import expected_sql, expected_sql_names
from metropulse.streaming import jobs as stream_jobs
from tests.compare import assert_same_bag

NAMES = expected_sql_names()


def job(name):
    return getattr(stream_jobs if name.startswith("stream_") else jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sf001(spark, sf001, name):
    df = job(name)(spark, sf001)
    assert_same_bag(df, sf001, expected_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_odd(spark, odd, name):
    df = job(name)(spark, odd)
    assert_same_bag(df, odd, expected_sql(name))
