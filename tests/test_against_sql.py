"""Test that every exact query matches its reference SQL on realistic, edge-case, extreme and empty data."""

import pytest

from tallyhouse.plain_sql import build_sql_queries
from tallyhouse.registry import QUERIES
from tests.compare import assert_matches_sql
from tests.together import start_concurrent_checks

SQL_QUERIES = build_sql_queries()

# Maps each case to the names of its Spark session and data directory fixtures.
CASES = {
    "realistic": ("spark", "shop_dir"),
    "odd": ("large_scale_spark", "odd_dir"),
    "extreme": ("spark", "extreme_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def sql_comparisons(request):
    def prepare(name, case):
        spark, data_dir = map(request.getfixturevalue, CASES[case])
        return lambda: assert_matches_sql(
            QUERIES[name](spark, data_dir), SQL_QUERIES[name], data_dir
        )

    yield from start_concurrent_checks(request, prepare)


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(request, sql_comparisons, name, case):
    sql_comparisons[request.node.name].result()
