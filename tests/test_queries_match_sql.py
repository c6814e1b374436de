"""Test that every query with an exact result matches its reference SQL on exported, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_query_matches_sql
from wallglean.plans.catalogue import discover_queries, get_sql_statement

EXACT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_statement(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since a query on small tables leaves most cores idle.

    The exported tables use an unusual time zone, with automatic broadcast joins disabled to simulate large tables.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings = {
        "exported": (no_broadcast_session, data_root / "sf0.01"),
        "awkward": (spark, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool, futures = ThreadPoolExecutor(4), {}
    for case in selected_cases:
        session, data_dir = settings[case["tables"]]
        query = EXACT_QUERIES[case["name"]]
        futures[case["name"], case["tables"]] = pool.submit(
            assert_query_matches_sql, session, query, data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("tables", ["exported", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
