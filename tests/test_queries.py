"""Test that every query with a SQL equivalent returns the same result as that statement.

Queries on the same source directory run concurrently. This is several times faster on small tables
and verifies that the queries can share intermediate stages.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from parcelpace.queries.catalog import QUERIES
from parcelpace.queries.statements import build_statement, list_statement_names
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_matches_sql,
    assert_scalable_plan,
    configured,
    connect_duckdb,
)

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]
CLEANING_QUERIES = ["delivery_fact"]
OTHER_QUERIES = [name for name in QUERIES_WITH_SQL if name not in CLEANING_QUERIES]


def run_query_checks(spark, source_dir, query_names):
    """Check queries concurrently and return a completed future per query, holding any exception."""

    def check_query(name):
        result_df = QUERIES[name](spark, source_dir)
        assert_matches_sql(result_df, connect_duckdb(source_dir), build_statement(name))
        assert_scalable_plan(result_df)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample_tables(spark, sample_dir):
    """Run the cleaning job first so that the reports read the cleaned table."""
    return run_query_checks(spark, sample_dir, CLEANING_QUERIES) | run_query_checks(
        spark, sample_dir, OTHER_QUERIES
    )


@pytest.fixture(scope="module")
def on_messy_tables(spark, messy_dir):
    """Run the reports before the cleaning job so that each must request every lookup it needs."""
    with configured(spark, LARGE_TABLE_SETTINGS):
        return run_query_checks(spark, messy_dir, OTHER_QUERIES) | run_query_checks(
            spark, messy_dir, CLEANING_QUERIES
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_on_messy_tables(on_messy_tables, name):
    on_messy_tables[name].result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
