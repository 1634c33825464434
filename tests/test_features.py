import pytest

from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.shops import make_order_item, write_source_tables
from tillroll import Shop
from tillroll.functions.vocabulary import BITMASK_WIDTH
from tillroll.operators import features, orders
from tillroll.operators.encoding import (
    FOLD_SQL,
    NUM_FOLDS,
    SMOOTHING_WEIGHT,
    fit_target_encoding,
    fit_vocabulary,
    one_hot_encode,
)
from tillroll.storage.scratch import materialize


@pytest.fixture(scope="module")
def mart(example):
    return materialize(features.ml_churn_clv_features(example))


def test_worked_example(mart):
    # User 3's order straddles the cutoff, and user 4 has no history.
    expected = [
        (1, 2, 180, 30, 60, 1, 1.5, 1.5, 40, 0),
        (2, 1, 45, 15, 82, 0, 2, 0, 0, 1),
        (3, 1, 50, 50, 1, 0, 1, 0, 25, 0),
        (5, 1, 8, 8, 41, 0, 1, 0, 0, 1),
    ]
    assert_same_rows(mart.drop(*features.DEMOGRAPHICS), expected)


def test_corrected_features_are_not_inflated(example):
    corrected = features.ml_churn_clv_features(example, inflated=False).select(
        "user_id", "monetary", "return_rate"
    )
    assert_same_rows(corrected, [(1, 60, 0.5), (2, 15, 0), (3, 50, 0), (5, 8, 0)])


def test_future_order_with_null_price_counts_as_retained(spark, tmp_path):
    order_items = [
        make_order_item(1, 1, 1, 1, "2024-01-01", None),
        make_order_item(2, 2, 1, 1, "2024-12-01", None),
    ]
    sales = Shop(
        spark,
        write_source_tables(
            tmp_path, order_items=order_items, products=[{"id": 1}], users=[{"id": 1}]
        ),
    ).sales()
    user_features = features.ml_churn_clv_features(sales).select(
        "monetary", "avg_order_value", features.SPEND, features.CHURN
    )
    assert_same_rows(user_features, [(None, None, 0, 0)])


@pytest.mark.parametrize("categories", [BITMASK_WIDTH, BITMASK_WIDTH + 1])
def test_counts_categories_at_and_above_bitmask_width(spark, tmp_path, categories):
    products = [{"id": i, "category": str(i % categories)} for i in range(200)]
    order_items = [make_order_item(i, i // 150, 1, i, "2024-01-01") for i in range(200)]
    source_dir = write_source_tables(
        tmp_path, order_items=order_items, products=products, users=[{"id": 1}]
    )
    assert_matches_reference_sql(
        orders.order_rollup(Shop(spark, source_dir).sales()), "order_rollup", source_dir
    )


def test_complete_cases_drops_users_with_null_or_nan_features(mart):
    with_nan = mart.replace(45.0, float("nan"), "monetary")
    assert_same_rows(features.complete_cases(with_nan).select("user_id"), [(1,), (3,)])


def test_user_profile_keeps_null_features(mart):
    profile = {
        row.feature: row[2:] for row in features.user_profile(mart, [5, 404]).collect()
    }
    assert set(profile) == set(features.FEATURES)
    assert (profile["age"], profile["monetary"], profile["country"]) == (
        (None, None),
        (8, None),
        (None, "China"),
    )


def test_unseen_category_is_encoded_as_zeros(mart):
    vocabulary = materialize(fit_vocabulary(features.complete_cases(mart)))
    ordered_values = [row.value for row in vocabulary.orderBy("position").collect()]
    assert ordered_values == ["Brasil", "Brazil", "Deutschland", "F", "Ad"]
    vectors = dict(one_hot_encode(mart, vocabulary).collect())
    assert vectors[2] == [0, 1, 0, 1, 1, 1, 45, 15, 82, 0, 2, 0, 30]
    assert vectors[5] == [0, 0, 0, 1, 1, 1, 8, 8, 41, 0, 1, 0, None]


def test_one_hot_encoding_handles_high_cardinality(spark):
    numeric_exprs = (f"1D AS {name}" for name in features.NUMERIC_FEATURES)
    categorical_exprs = [
        "format_string('%05d', id) AS country",
        "'F' AS gender",
        "'Ad' AS traffic_source",
    ]
    users = spark.range(15_000).selectExpr(
        "id AS user_id", *categorical_exprs, *numeric_exprs
    )
    encoded = one_hot_encode(users, materialize(fit_vocabulary(users)))
    assert encoded.count() == 15_000
    for user_id, vector in encoded.filter("user_id IN (0, 10000, 14999)").collect():
        assert vector == [float(i == user_id) for i in range(15_000)] + [1.0] * 10


def test_target_encoding_matches_reference_and_aggregates_before_exploding(spark):
    users = spark.range(200).selectExpr(
        "id AS user_id",
        "if(id = 0, 'rare', string(id % 3)) AS country",
        "if(id % 7 = 0, NULL, string(id % 2)) AS gender",
        "'Search' AS traffic_source",
        "if(id % 11 = 5, NULL, id / 4) AS spend",
    )
    rows = users.selectExpr("*", f"{FOLD_SQL} AS fold").collect()

    def reference_effect(feature: str, value: str, held_out_fold: int | None) -> float:
        spends = [
            row.spend or 0
            for row in rows
            if row[feature] == value and row.fold != held_out_fold
        ]
        return (sum(spends) - len(spends) * 2.5) / (len(spends) + SMOOTHING_WEIGHT)

    effects = fit_target_encoding(users, "spend", 2.5)
    feature_values = {
        (name, row[name])
        for row in rows
        for name in features.CATEGORICAL_FEATURES
        if row[name] is not None
    }
    expected = {
        key: [
            reference_effect(*key, held_out_fold)
            for held_out_fold in (None, *range(NUM_FOLDS))
        ]
        for key in feature_values
    }
    assert {
        (row.feature, row.value): [row.effect, *row.effect_without]
        for row in effects.collect()
    } == expected
    _, plan_below_generate = (
        effects._jdf.queryExecution().optimizedPlan().toString().split("Generate")
    )
    assert "Aggregate" in plan_below_generate
