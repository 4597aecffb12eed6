"""Compare each query that has reference SQL against the result from DuckDB.

The edge-case tables are queried with automatic broadcast joins disabled to exercise the plans
used for large data. Plan checks cover both a query's result and every DataFrame it writes.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dimflow.queries import all_queries, expected_sql
from tests.support import assert_matches_sql, get_executed_plan, watching_writes

QUERIES_WITH_EXPECTED_SQL = {
    name: query for name, query in all_queries().items() if expected_sql(query)
}


def assert_plan_scales(df):
    plan = get_executed_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


def compare(query, spark, data_dir):
    result = query(spark, data_dir)
    assert_plan_scales(result)
    assert_matches_sql(result, data_dir, expected_sql(query))


@pytest.fixture(scope="module")
def comparisons(request, spark, small_tables, awkward_tables):
    """Yield futures for the selected comparisons, run concurrently since each uses little CPU."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = {
        "sample": (spark, small_tables),
        "awkward": (no_broadcast_session, awkward_tables),
    }
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    with watching_writes(assert_plan_scales):
        yield {
            case: pool.submit(
                compare, QUERIES_WITH_EXPECTED_SQL[case[1]], *inputs[case[0]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
