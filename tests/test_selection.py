import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, median

from tests.comparing import assert_same_rows
from tests.shops import create_df
from tillroll.functions.running import (
    exact_medians_by_group,
    with_running_totals,
    top_n,
    with_rank,
)
from tillroll.functions.selection import (
    find_keys_at_ranks,
    exact_quantiles,
    ntile_sql,
    ntile_sql_per_value,
)

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
tied_or_extreme_floats = st.one_of(
    st.sampled_from([0.0, 1.0, float("-inf")]), st.floats(-1e300, 1e300)
)


@hypothesis_settings
@given(values=st.lists(tied_or_extreme_floats, max_size=60), tiles=st.integers(1, 7))
def test_ntile_sql_matches_window_function(spark, values, tiles):
    df = create_df(spark, enumerate(values), "id bigint, value double")
    ntile_expr = ntile_sql(df, ["value", "id"], tiles, len(values))
    rows = df.selectExpr(
        ntile_expr, f"ntile({tiles}) OVER (ORDER BY value, id)"
    ).collect()
    assert [row[0] for row in rows] == [row[1] for row in rows]


def test_rank_search_narrows_iteratively_on_skewed_values(spark):
    rng = random.Random(1)
    keys = [
        (1 if rng.random() < 0.7 else rng.randrange(50), 2**62 + i)
        for i in range(20_000)
    ]
    df = create_df(spark, keys, "value bigint, id bigint").repartition(5)
    ranks = [20_000, 1, 7_000, 7_001, 15_000]
    actual = find_keys_at_ranks(df, ["value", "id"], ranks, len(keys), sortable_rows=5)
    assert actual == [sorted(keys)[rank - 1] for rank in ranks]


def test_rank_search_handles_multiple_groups(spark):
    rng = random.Random(3)
    group_sizes = [3000, 0, 1, 500, 2000]
    keys = sorted(
        (group, rng.randrange(4), i)
        for group, size in enumerate(group_sizes)
        for i in range(size)
    )
    df = create_df(spark, keys, "lane int, value bigint, id bigint").repartition(5)
    ranks = [5501, 1, 3000, 3001, 4000]
    actual = find_keys_at_ranks(
        df, ["value", "id"], ranks, group_sizes, sortable_rows=20, group_number="lane"
    )
    assert actual == [keys[rank - 1][1:] for rank in ranks]


@pytest.mark.parametrize("size", [0, 1, 3, 1003])
def test_ntile_sql_per_value_matches_window_function(spark, size):
    value_exprs = [
        "(-id % 7)",
        "1L",
        "coalesce(if(id % 3 = 0, NULL, id % 50 / 4), double('-inf'))",
    ]
    ntile_exprs = ntile_sql_per_value(spark.range(size), value_exprs, "id", 5, size)
    window_exprs = [f"ntile(5) OVER (ORDER BY {expr}, id)" for expr in value_exprs]
    assert_same_rows(
        spark.range(size).selectExpr("id", *ntile_exprs),
        spark.range(size).selectExpr("id", *window_exprs),
    )


def test_rank_search_terminates_when_all_keys_are_equal(spark):
    assert find_keys_at_ranks(spark.range(100), ["7L"], [50], 100, sortable_rows=5) == [
        (7,)
    ]


@hypothesis_settings
@given(
    values=st.lists(
        st.none() | st.integers(-9, 9).map(float), min_size=1, max_size=30
    ).filter(any)
)
def test_quantiles_interpolate_and_skip_nulls(spark, values):
    df = create_df(spark, enumerate(values), "id bigint, value double")
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    expected = np.quantile(
        [value for value in values if value is not None], probabilities
    )
    assert exact_quantiles(df, "value", "id", probabilities) == pytest.approx(expected)


@pytest.fixture
def groups(spark):
    """Yield a DataFrame with one large group, a null group and many small groups.

    Partition coalescing is disabled so that the rows span several range partitions.
    """
    rng = random.Random(2)
    names = ["huge"] * 20 + [None, *"abcdefghij"]
    rows = [(rng.choice(names), i, rng.choice([None, *range(40)])) for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield create_df(
        spark, [*rows, ("blank", -1, None)], "name string, id bigint, value bigint"
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_totals_match_window_function(groups):
    df = groups.filter("value IS NOT NULL")
    expected_df = df.selectExpr(
        "*",
        "sum(value) OVER (PARTITION BY name ORDER BY id DESC)",
        "sum(value) OVER (PARTITION BY name)",
    )
    assert_same_rows(
        with_running_totals(df, [desc("id")], ["value"], ["name"]), expected_df
    )


def test_ranks_match_window_function(groups):
    expected_df = groups.selectExpr(
        "*", "row_number() OVER (ORDER BY value DESC, id) AS place"
    )
    assert_same_rows(with_rank(groups, [desc("value"), "id"], "place"), expected_df)
    top_df = top_n(groups, [desc("value"), "id"], 3, "place")
    assert_same_rows(top_df, expected_df.filter("place <= 3").select(*top_df.columns))


def test_group_medians_match_builtin_median(groups):
    expected_df = (
        groups.groupBy("name")
        .agg(median("value").alias("middle"))
        .filter("middle IS NOT NULL")
    )
    assert_same_rows(
        exact_medians_by_group(groups, "value", ["name"], "middle"), expected_df
    )
