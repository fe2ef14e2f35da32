"""Check each exact (non-approximate) query against its reference SQL definition."""

from importlib.resources import files

import pytest

from fleetledger.datasets import RENTALS, USERS
from fleetledger.jobs.marts import ALL_MARTS
from fleetledger.jobs.reports import REPORTS
from fleetledger.operators.skew import find_hot_keys
from fleetledger.plans.definitions import load_plan_sql, load_query_sql
from fleetledger.queries import analyses, drilldowns, reports, tables
from fleetledger.sources.uploads import read_uploads
from tests.compare import assert_matches_sql


def _find_queries_with_sql(package: str, *modules) -> list:
    """Return the queries in ``modules`` that have a SQL file of the same name in ``package``."""
    names = sorted(
        path.name.removesuffix(".sql") for path in (files(package) / "sql").iterdir()
    )
    return [
        getattr(module, name)
        for module in modules
        for name in names
        if hasattr(module, name)
    ]


@pytest.mark.parametrize(
    "query", _find_queries_with_sql("fleetledger.plans", reports, tables, analyses)
)
def test_query_matches_sql(spark, mixed_dir, query):
    assert_matches_sql(
        query(spark, mixed_dir), load_plan_sql(query.__name__), mixed_dir
    )


@pytest.mark.parametrize(
    "query", _find_queries_with_sql("fleetledger.plans", tables, analyses)
)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(
        query(spark, empty_dir), load_plan_sql(query.__name__), empty_dir
    )


def test_skewed_tables_have_hot_keys(spark, skewed_dir):
    assert find_hot_keys(
        read_uploads(spark, skewed_dir, RENTALS), "vehicle_id"
    ).values == ("V1",)
    assert find_hot_keys(read_uploads(spark, skewed_dir, USERS), "user_id").values == (
        "U5",
    )


@pytest.mark.parametrize(
    "query", _find_queries_with_sql("fleetledger.queries", drilldowns)
)
def test_drilldown_matches_sql(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), load_query_sql(query.__name__), odd_dir)


def test_sql_over_marts(spark, odd_dir):
    assert_matches_sql(
        reports.sql_over_marts(spark, odd_dir), load_query_sql("mart_overview"), odd_dir
    )
