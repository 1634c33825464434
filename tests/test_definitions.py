"""Check every query expressible in SQL against its reference SQL on clean, messy and empty tables."""

import pytest

from tests.background import cases_in_background
from tests.comparing import assert_matches_reference_sql
from tillroll.queries import all_queries
from tillroll.queries.definitions import SQL_FILES

# Queries whose reference SQL file has a different name.
SQL_NAME_BY_QUERY = {
    "build_marts": "mart_row_counts",
    "rebuild_mart_stage": "basket_stage_row_counts",
    "export_bi_extracts": "extract_row_counts",
    "full_refresh": "artifact_row_counts",
    "mine_basket_rules": "association_rules",
    "merge_order_updates": "current_order_lines",
    "refresh_rfm_after_updates": "refreshed_rfm",
    "refresh_cohorts_after_updates": "restated_cohorts",
    "stream_stg_order_items": "distinct_staged_lines",
    "stream_purchase_funnel": "purchase_funnel",
    "stream_daily_funnel": "daily_funnel",
    "stream_monthly_active_users": "monthly_active_users",
    "stream_rfm_metrics": "rfm_metrics",
    "stream_category_pairs": "category_pairs",
    "stream_order_updates": "current_category_totals",
}
QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name for name in QUERIES if SQL_NAME_BY_QUERY.get(name, name) in SQL_FILES
]
CASES = [
    (name, tables)
    for tables in ("clean", "messy", "empty")
    for name in QUERIES_WITH_SQL
    # Models cannot be trained on empty tables; test_jobs covers that failure.
    if (name, tables) != ("full_refresh", "empty")
]


@pytest.fixture(scope="module")
def comparisons(request, spark, tiny_dir, messy_dir, empty_dir):
    source_dirs = {"clean": tiny_dir, "messy": messy_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> None:
        assert_matches_reference_sql(
            QUERIES[name](spark, source_dirs[tables]),
            SQL_NAME_BY_QUERY.get(name, name),
            source_dirs[tables],
        )

    with cases_in_background(request, compare) as futures:
        yield futures


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
