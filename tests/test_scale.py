"""Tests for the query plan properties that determine scalability on large and skewed tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.reads import measure_records_read
from tests.settings import LARGE_DATA_CONF, settings
from tillroll import Shop
from tillroll.functions import joins
from tillroll.functions.running import with_rank
from tillroll.operators import (
    baskets,
    cohorts,
    features,
    funnel,
    overview,
    rfm,
    sampling,
)
from tillroll.parallel import parallel_map
from tillroll.plans import marts
from tillroll.queries import all_queries
from tillroll.storage.scratch import materialize

NO_SKEW_HANDLING_CONF = LARGE_DATA_CONF | {
    "spark.sql.shuffle.partitions": "100",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df) -> set[str]:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return set(
            re.findall(
                r"(\w+):",
                "".join(re.findall(r"ReadSchema: (\S+)", get_executed_plan(df))),
            )
        )


@pytest.fixture(scope="module")
def sales(spark, small_dir):
    return Shop(spark, small_dir).sales()


@pytest.fixture(scope="module")
def skewed_facts(spark):
    """Return a fact table where a third of the rows have key 7 and a sixth have a null key."""
    key_sql = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id END"
    return materialize(
        spark.range(60_000, numPartitions=8).selectExpr("id", f"{key_sql} AS key")
    )


def largest_task_share(df) -> float:
    rows_per_task = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(rows_per_task) / sum(rows_per_task)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_dimension_avoids_skew_and_matches_plain_join(spark, skewed_facts, how):
    dimension_df = spark.range(50_000).selectExpr("int(id) AS key", "-id AS attribute")
    with settings(spark, NO_SKEW_HANDLING_CONF):
        joined_df = joins.join_dimension(skewed_facts, dimension_df, "key", how)
        assert largest_task_share(joined_df) < 0.03
        assert_same_rows(joined_df, skewed_facts.join(dimension_df, "key", how))


def test_staging_view_handles_hot_user_without_aqe_skew_join(
    spark, medium_dir, warehouse
):
    with settings(spark, NO_SKEW_HANDLING_CONF):
        marts.build_relations(Shop(spark, medium_dir), warehouse, [marts.STAGING_VIEW])
    with settings(
        spark, NO_SKEW_HANDLING_CONF | {"spark.sql.autoBroadcastJoinThreshold": "60k"}
    ):
        view_df = spark.table(warehouse.catalog_name(marts.STAGING_VIEW)).select(
            "order_item_id"
        )
        assert (
            re.search(r"SortMergeJoin \[user_id", get_executed_plan(view_df))
            and get_executed_plan(view_df).count("SortMergeJoin") == 1
        )
        assert largest_task_share(view_df) < 0.03


def test_user_join_scans_order_items_once(spark, medium_dir):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        assert Shop(spark, medium_dir).sales().hot_users
        for name in ("stg_order_items", "order_rollup", "time_split"):
            assert (
                get_executed_plan(all_queries()[name](spark, medium_dir)).count(
                    "order_items.parquet"
                )
                == 1
            )


def test_find_hot_keys_returns_only_skewed_keys(spark, skewed_facts):
    assert set(joins.find_hot_keys(skewed_facts, "key")) == set(
        spark.sql("SELECT xxhash64(7L), xxhash64(NULL)").first()
    )
    assert joins.find_hot_keys(skewed_facts, "id") == []


def test_running_total_ranges_use_separate_partitions(spark, skewed_facts):
    with settings(spark, LARGE_DATA_CONF):
        assert (
            largest_task_share(
                with_rank(skewed_facts, ["key", "id"], "rank").filter("rank > 0")
            )
            < 1.5 / 8
        )


def test_pushdown_filter_stays_selective_for_large_batch_with_outlier_keys(spark):
    batch_df = spark.range(990_000, 1_000_000).union(spark.range(-5, 900_000, 30_000))
    filtered_df = spark.range(-10, 1_000_000).filter(
        joins.build_pushdown_filter(batch_df, "id")
    )
    assert batch_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 20_000


def test_results_match_reference_without_broadcast_joins(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 0.2)
    monkeypatch.setattr(joins, "SMALL_DIMENSION_BYTES", 0)
    query_names = [
        "stg_order_items",
        "product_affinity",
        "cross_sell_categories",
        "discounted_clv",
        "ordered_funnel",
    ]
    query_names += ["stream_rfm_metrics", "stream_category_pairs"]

    def check_query(name: str) -> None:
        assert_matches_reference_sql(
            all_queries()[name](spark, messy_dir),
            name.removeprefix("stream_"),
            messy_dir,
        )

    with settings(spark, LARGE_DATA_CONF):
        parallel_map(spark, check_query, query_names)


@pytest.mark.parametrize(
    "analysis",
    [
        rfm.rfm_totals,
        cohorts.cohort_retention,
        cohorts.churn_rate_history,
        features.ml_churn_clv_features,
        overview.country_distribution,
        overview.category_distribution,
        overview.monthly_active_users,
        baskets.order_category_baskets,
    ],
)
def test_marts_use_codegen_and_predicate_pushdown(spark, sales, analysis):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(analysis(sales))
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|ObjectHashAggregate|SortAggregate",
        plan,
    )
    assert "Not(EqualTo(status,Cancelled))" in plan


def test_scans_prune_unused_columns(spark, sales, small_dir):
    assert get_scanned_columns(overview.monthly_active_users(sales)) == {
        "id",
        "user_id",
        "product_id",
        "status",
        "created_at",
    }
    events_df = Shop(spark, small_dir).table("web_events")
    assert get_scanned_columns(funnel.purchase_funnel(events_df)) == {
        *funnel.SESSION_KEY,
        "event_type",
    }


def test_rfm_scoring_does_not_sort_or_shuffle_buyers(sales):
    assert not re.search(
        "Exchange|Sort|Window", get_executed_plan(rfm.segment_buyers(sales))
    )


def test_rfm_scores_share_buyer_scans(spark):
    metric_exprs = [
        "id AS user_id",
        "id % 900 AS recency_days",
        "id % 7 AS frequency",
        "id % 5000 / 4 AS monetary",
    ]
    buyers_df = materialize(spark.range(20_000).selectExpr(*metric_exprs))
    assert (
        0 < measure_records_read(spark, lambda: rfm.rfm_scores(buyers_df)) <= 4 * 20_000
    )


def test_stratified_split_shares_scans_across_classes(spark):
    users_df = materialize(spark.range(20_000).selectExpr("id", "id % 3 AS label"))
    assert (
        0
        < measure_records_read(
            spark, lambda: sampling.stratified_split(users_df, "id", "label")
        )
        <= 4 * 20_000
    )


def test_second_order_curve_shuffles_at_most_two_orders_per_user_and_task(sales):
    assert re.search(
        r"WindowGroupLimit .* 2, Partial",
        get_executed_plan(cohorts.second_order_curve(sales)),
    )
