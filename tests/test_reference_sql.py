"""Spark jobs against their DuckDB reference queries, on the small and odd tables."""

import pytest
from helpers import assert_same, duck

from natalis.plans import jobs
from natalis.plans.reference import built_reference_sql, reference_sql, stamped_reference_sql

REFERENCE = reference_sql() | built_reference_sql()
STAMPED = stamped_reference_sql()


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(spark, request):
    """A folder of tables, and a connection to them and to the fact and star built from them."""
    base = request.getfixturevalue(request.param)
    con = duck(base)
    con.register("fact_build", jobs.fact_build(spark, base).toArrow())
    con.register("star_births", jobs.star_births(spark, base).toArrow())
    return base, con


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference(spark, tables, name):
    base, con = tables
    assert_same(getattr(jobs, name)(spark, base), con.sql(REFERENCE[name]).df())


@pytest.mark.parametrize("name", sorted(STAMPED))
def test_stamped_job_matches_reference(spark, tables, name):
    base, con = tables
    sql, stamp = STAMPED[name]
    assert_same(getattr(jobs, name)(spark, base), con.sql(sql).df(), drop=(stamp,))
