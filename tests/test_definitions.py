"""Test that every query with a SQL definition returns the same result as that definition."""

import pytest

from brewline.definitions import get_definition_path, load_sql_definition
from brewline.queries import all_queries
from tests.comparison import assert_matches_sql
from tests.concurrency import started_ahead

QUERIES_WITH_DEFINITIONS = {
    name: query
    for name, query in all_queries().items()
    if get_definition_path(query).exists()
}

# Streaming queries run against the edge-case data in the recovery tests.
BATCH_QUERIES = [
    name
    for name, query in QUERIES_WITH_DEFINITIONS.items()
    if ".plans." in query.__module__
]

ALWAYS_NONEMPTY_QUERIES = [
    "product_table_report",
    "product_column_profile",
    "calorie_cube",
    "count_and_preview_joined",
    "join_window_sweep",
    "upsert_products_from_csv",
    "product_alias_groups",
    "running_totals_history",
    "route_and_total_stream",
    "nutrient_correlations",
    "expire_stored_topics",
    "dump_and_restore_topics_csv",
    "subscribe_at_start_position",
]

CASES = [
    *((name, "sample") for name in QUERIES_WITH_DEFINITIONS),
    *((name, "odd") for name in BATCH_QUERIES),
    *((name, "empty") for name in ALWAYS_NONEMPTY_QUERIES),
]


@pytest.fixture(scope="module")
def checks(request, spark, small_dir, odd_dir, empty_dir):
    data_dirs = {"sample": small_dir, "odd": odd_dir, "empty": empty_dir}

    def check_case(case):
        query = QUERIES_WITH_DEFINITIONS[case[0]]
        data_dir = data_dirs[case[1]]
        assert_matches_sql(query(spark, data_dir), load_sql_definition(query), data_dir)

    with started_ahead(request, check_case) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_definition(checks, case):
    checks[case].result()
