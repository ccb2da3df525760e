"""Every query with reference SQL matches the result of running that SQL in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from loadloom.cli import discover_queries
from loadloom.operators.groups import BLOCK_ROWS_SETTING
from tests.comparing import assert_same_table, run_sql
from tests.making import EDGE_CASE_BLOCK_ROWS


def iter_queries_with_reference_sql():
    for name, query in discover_queries().items():
        module = f"{query.__module__}_sql"
        sql = importlib.util.find_spec(module) and getattr(
            importlib.import_module(module), name.upper(), None
        )
        if sql:
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir):
    """Yield futures for all selected cases. Query planning dominates their runtime, so they run concurrently."""
    small_block_session = spark.newSession()
    small_block_session.conf.set(BLOCK_ROWS_SETTING, str(EDGE_CASE_BLOCK_ROWS))
    args_by_dataset = {
        "data_dir": (spark, data_dir),
        "odd_dir": (small_block_session, odd_dir),
    }
    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)

    def submit(query, dataset):
        pool = stream_pool if query.__name__.startswith("stream") else batch_pool
        return pool.submit(lambda: query(*args_by_dataset[dataset]).toArrow())

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        (case["query"], case["tables"]): submit(case["query"], case["tables"])
        for case in cases
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_reference_sql()))
def test_query_matches_reference_sql(request, results, tables, query, sql):
    expected = run_sql(sql, request.getfixturevalue(tables))
    assert_same_table(results[query, tables].result(), expected, tolerance=1e-7)
