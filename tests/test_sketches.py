import pytest

from tests.comparing import assert_same_rows, get_reference_rows, run_sql
from tillroll.operators import sketches
from tillroll.operators.funnel import COUNT_COLUMNS
from tillroll.queries.definitions import sql_definition
from tillroll.queries.funnel import approx_purchase_funnel
from tillroll.queries.overview import approx_buyer_counts

EXACT_BUYER_COUNTS_SQL = f"""
    SELECT grouping(line_month, country, category), line_month, country, category, count(*), count(DISTINCT user_id)
    FROM ({sql_definition("dated_lines")})
    GROUP BY CUBE (line_month, country, category)
"""
GROUPINGS = [
    "month,country,category",
    "month,country",
    "month,category",
    "month",
    "country,category",
    "country",
    "category",
    "all",
]


@pytest.fixture(params=["messy_dir", "medium_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_buyer_counts_are_within_tolerance_for_all_grouping_sets(
    spark, source_dir
):
    _, rows = run_sql(EXACT_BUYER_COUNTS_SQL, source_dir)
    exact = {(GROUPINGS[row[0]], *row[1:4]): row[4:] for row in rows}
    estimated = {
        row[:4]: row[4:] for row in approx_buyer_counts(spark, source_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group_key, (line_count, user_count) in exact.items():
        assert estimated[group_key] == (
            line_count,
            pytest.approx(user_count, rel=0.05, abs=2),
        )


def test_approx_funnel_is_within_tolerance_and_preserves_zero_counts(spark, source_dir):
    exact = {
        (row["traffic_source"], row["browser"]): row
        for row in get_reference_rows("purchase_funnel", source_dir)
    }
    estimated = {
        row[:2]: row for row in approx_purchase_funnel(spark, source_dir).collect()
    }
    _, event_rows = run_sql(
        "SELECT traffic_source, browser, count(*) FROM web_events GROUP BY ALL",
        source_dir,
    )
    assert_same_rows([row[:3] for row in estimated.values()], event_rows)
    for channel, row in exact.items():
        for column in COUNT_COLUMNS:
            assert estimated[channel][column] == pytest.approx(row[column], rel=0.05)


def test_approx_funnel_is_unaffected_by_duplicates_and_partitioning(spark):
    events_df = spark.range(200_000).selectExpr(
        "string(id) AS session_id",
        "'Ad' AS traffic_source",
        "'A' AS browser",
        "'cart' AS event_type",
    )
    baseline = sketches.approx_purchase_funnel(events_df).first()
    with_duplicates = sketches.approx_purchase_funnel(
        events_df.union(events_df.limit(5000)).repartition(3)
    ).first()
    assert baseline[3:] == with_duplicates[3:]
    assert baseline.sessions == pytest.approx(200_000, rel=0.05)
