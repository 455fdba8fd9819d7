"""Test every query against its reference SQL definition on sample, edge-case and empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.comparing import DEFINITIONS, assert_matches_definition
from theragraph.catalog import all_queries

QUERIES = all_queries()


def check_query(spark: SparkSession, name: str, data_dir: str) -> int:
    result = QUERIES[name](spark, data_dir)
    plan = result._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    return (
        assert_matches_definition(result, name, data_dir)
        if name in DEFINITIONS
        else len(result.collect())
    )


def checked_queries(
    request, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Check the selected queries in a thread pool, since planning dominates run time on tables this small."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check_query, spark, name, data_dir) for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, small_dir):
    yield from checked_queries(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, strained_spark, awkward_dir):
    yield from checked_queries(request, strained_spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    yield from checked_queries(request, spark, empty_dir)


def test_every_sql_definition_has_registered_query():
    assert set(DEFINITIONS) <= set(QUERIES)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_sample_tables(on_sample_tables, name):
    assert on_sample_tables[name].result() > 0


@pytest.mark.parametrize("name", QUERIES)
def test_edge_case_tables_with_large_data_plans(on_awkward_tables, name):
    assert on_awkward_tables[name].result() > 0


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(on_empty_tables, name):
    # An empty first release still counts as a load, so it adds a row to the load ledger.
    assert on_empty_tables[name].result() == (1 if name == "resume_graph_load" else 0)
