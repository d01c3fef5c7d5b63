"""Every query that has a plain-SQL statement returns exactly that statement's rows."""

import pytest

from reelmetrics import jobs
from reelmetrics.plans.reference_sql import available, reference_sql
from tests.frames import assert_matches_sql


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), reference_sql(name), odd_dir)
