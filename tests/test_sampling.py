import math
from collections import Counter

import pytest

from tests.comparing import assert_same_rows, get_reference_rows
from tests.shops import create_df
from tillroll.errors import SettingError
from tillroll.operators.sampling import (
    class_balance,
    holdout_split,
    sample_users,
    stratified_split,
)
from tillroll.queries import features as queries


def held_out(split_df) -> set:
    return {row[0] for row in split_df.filter("split = 'test'").collect()}


@pytest.mark.parametrize("size", [0, 1, 15, 16])
def test_holdout_size_is_20_percent_rounded_up(spark, size):
    assert len(held_out(holdout_split(spark.range(size), "id"))) == math.ceil(size / 5)


def test_holdout_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5000)
    test_ids = held_out(holdout_split(df, "id"))
    assert test_ids == held_out(holdout_split(df.orderBy(-df.id).repartition(3), "id"))
    assert len(test_ids & held_out(holdout_split(df, "id", seed=43))) == pytest.approx(
        200, abs=50
    )
    assert sum(key < 2500 for key in test_ids) == pytest.approx(500, abs=60)


@pytest.mark.parametrize("sizes", [(91, 9), (13, 13), (1, 1), (10, 0), (7, 3, 4)])
def test_stratified_split_preserves_class_proportions(spark, sizes):
    class_sizes = dict(zip(["yes", "no", None], sizes))
    df = create_df(
        spark, enumerate(Counter(class_sizes).elements()), "id bigint, label string"
    )
    test_counts = Counter(
        row.label
        for row in stratified_split(df, "id", "label").collect()
        if row.split == "test"
    )
    assert test_counts.total() == math.ceil(sum(sizes) / 5)
    assert all(
        abs(test_counts[label] - size / 5) < 1 for label, size in class_sizes.items()
    )


@pytest.mark.parametrize("size", [0, 300])
def test_stratified_split_holds_out_lowest_hashes_with_null_labels_and_duplicates(
    spark, size
):
    df = spark.range(size).selectExpr("id", "nullif(id % 3, 0) AS label")
    hash_rank_sql = "row_number() OVER (PARTITION BY label ORDER BY xxhash64(42L, id))"
    expected_df = df.selectExpr("*", f"if({hash_rank_sql} <= 20, 'test', 'train')")
    assert_same_rows(
        stratified_split(df.union(df), "id", "label", seed=42),
        expected_df.union(expected_df),
    )


def test_stratified_split_supports_many_classes(spark):
    split_df = stratified_split(
        spark.range(200).selectExpr("id", "id % 40 AS label"), "id", "label"
    )
    assert sorted(
        row.label for row in split_df.filter("split = 'test'").collect()
    ) == list(range(40))


def test_holdout_split_rejects_invalid_test_share(spark):
    with pytest.raises(SettingError, match="between 0 and 1"):
        holdout_split(spark.range(100), "id", test_share=20)


def test_split_queries_cover_exactly_the_complete_cases(spark, messy_dir):
    users = get_reference_rows("complete_cases", messy_dir)
    for query in (queries.holdout_split, queries.stratified_split):
        split_df = query(spark, messy_dir)
        assert_same_rows(
            split_df.drop("split"),
            [[user[name] for name in split_df.columns[:-1]] for user in users],
        )
        assert len(held_out(split_df)) == math.ceil(len(users) / 5)


def test_sample_users_is_deterministic_and_numbered_by_user_id(spark, messy_dir):
    users = [
        (user["user_id"],)
        for user in get_reference_rows("ml_churn_clv_features", messy_dir)
    ]
    sample = sorted(queries.sample_users(spark, messy_dir).collect())
    assert sample == list(enumerate(sorted({row.user_id for row in sample}), start=1))
    assert len(sample) == 50
    assert_same_rows(
        sample_users(create_df(spark, users, "user_id bigint").repartition(4)), sample
    )
    assert sample_users(create_df(spark, users[:3], "user_id bigint")).count() == 3


def test_class_balance_gives_each_class_equal_total_weight(spark):
    df = create_df(spark, [(1,), (1,), (1,), (0,)], "label bigint")
    assert_same_rows(class_balance(df, "label"), [(1, 3, 0.75, 2 / 3), (0, 1, 0.25, 2)])
