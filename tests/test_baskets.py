import random
from string import ascii_letters

import pytest
from pyspark.ml.fpm import FPGrowth

from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.shops import create_df
from tillroll import Shop
from tillroll.errors import SettingError
from tillroll.operators import baskets, rules
from tillroll.plans.marts import stored_basket_patterns


def create_category_sets_df(spark, *orders: str):
    return create_df(
        spark,
        enumerate(map(sorted, orders)),
        "order_id bigint, categories array<string>",
    )


def create_basket_patterns_df(spark, *orders: str):
    return baskets.basket_patterns(create_category_sets_df(spark, *orders))


def collect_rules_by_name(rules_df) -> dict:
    return {
        f"{''.join(rule.antecedents)}>{''.join(rule.consequents)}": rule
        for rule in rules_df.collect()
    }


@pytest.fixture(scope="module")
def itemsets(spark):
    return rules.frequent_itemsets(
        create_basket_patterns_df(spark, "ABC", "ABC", "AB", "D", "AD", ""),
        min_support=0.4,
    )


def test_lift_is_symmetric_and_sparse(example):
    patterns_df = baskets.basket_patterns(baskets.category_sets(example.valid_lines()))
    matrix_df = baskets.category_affinity_matrix(
        baskets.category_pairs(patterns_df), baskets.category_support(patterns_df)
    )
    expected = [
        ("A", "B", 2, 7 / 6),
        ("B", "A", 2, 7 / 6),
        ("A", "C", 1, 7 / 12),
        ("C", "A", 1, 7 / 12),
    ]
    assert_same_rows(matrix_df, expected)


@pytest.mark.parametrize(
    ("with_a", "with_b", "with_both", "lift", "is_rule"),
    [
        (9376, 9792, 592, 0.685183036, False),
        (4484, 4212, 246, 1.384060388, True),
        (171, 1698, 6, 2.195792780, False),
    ],
)
def test_rules_require_minimum_lift_and_support(
    spark, with_a, with_b, with_both, lift, is_rule
):
    rows = [
        (["A", "B"], with_both),
        (["A"], with_a - with_both),
        (["B"], with_b - with_both),
    ]
    rows.append((["C"], 106_261 - sum(order_count for _, order_count in rows)))
    patterns_df = create_df(spark, rows, "categories array<string>, orders bigint")
    matrix_df = baskets.category_affinity_matrix(
        baskets.category_pairs(patterns_df), baskets.category_support(patterns_df)
    )
    assert [row.lift for row in matrix_df.collect()] == pytest.approx([lift, lift])
    rule_rows = rules.association_rules(rules.frequent_itemsets(patterns_df)).collect()
    assert [rule.lift for rule in rule_rows] == pytest.approx(
        [lift, lift] if is_rule else []
    )


def test_lift_does_not_overflow_on_huge_counts(spark):
    patterns_df = create_df(
        spark,
        [(["A", "B"], 10**12), (["C"], 3 * 10**12)],
        "categories array<string>, orders bigint",
    )
    matrix_df = baskets.category_affinity_matrix(
        baskets.category_pairs(patterns_df), baskets.category_support(patterns_df)
    )
    assert [row.lift for row in matrix_df.collect()] == [4, 4]


def test_basket_matrix_aligns_with_category_list(spark):
    order_categories_df = create_category_sets_df(spark, "aB", "", "é").selectExpr(
        "order_id", "explode_outer(categories) AS category"
    )
    categories_df = baskets.category_list(order_categories_df)
    matrix_df = baskets.basket_matrix(order_categories_df, categories_df)
    assert_same_rows(categories_df, [("B", 1), ("a", 2), ("é", 3)])
    assert_same_rows(matrix_df, [(0, [True, True, False]), (2, [False, False, True])])


def test_splitting_large_order_into_blocks_preserves_all_pairs(spark, messy_dir):
    affinity_df = baskets.product_affinity(Shop(spark, messy_dir).sales(), block_size=4)
    assert_matches_reference_sql(affinity_df, "product_affinity", messy_dir)


def test_itemsets_cover_all_sizes_and_exclude_empty_baskets(itemsets):
    counts = {
        "".join(row.itemset): (row.orders, row.baskets) for row in itemsets.collect()
    }
    expected = {"A": 4, "B": 3, "C": 2, "D": 2, "AB": 3, "AC": 2, "BC": 2, "ABC": 2}
    assert counts == {
        itemset: (order_count, 5) for itemset, order_count in expected.items()
    }


def test_itemsets_match_fp_growth_for_wide_baskets(spark):
    rng = random.Random(5)
    orders = [rng.sample(ascii_letters[:9], rng.randint(1, 6)) for _ in range(200)] + [
        ascii_letters
    ] * 3
    expected_df = (
        FPGrowth(itemsCol="categories", minSupport=0.04)
        .fit(create_category_sets_df(spark, *orders))
        .freqItemsets
    )
    itemsets_df = rules.frequent_itemsets(
        create_basket_patterns_df(spark, *orders), min_support=0.04
    )
    assert_same_rows(
        itemsets_df.select("itemset", "orders"),
        expected_df.selectExpr("sort_array(items)", "freq"),
    )
    assert not itemsets_df.filter("item_count >= 4").isEmpty()


def test_min_support_check_avoids_floating_point_error(spark):
    # In floating point, 0.07 * 100 is slightly greater than 7.
    itemsets_df = rules.frequent_itemsets(
        create_basket_patterns_df(spark, *"A" * 7, *"B" * 6, *"C" * 87),
        min_support=0.07,
    )
    assert_same_rows(itemsets_df.select("itemset"), [(["A"],), (["C"],)])


def test_rules_allow_multiple_consequents(itemsets):
    lifts = {
        name: rule.lift
        for name, rule in collect_rules_by_name(
            rules.association_rules(itemsets)
        ).items()
    }
    lower_lifts = dict.fromkeys(["A>B", "B>A", "A>C", "C>A", "A>BC", "BC>A"], 1.25)
    higher_lifts = dict.fromkeys(["B>C", "C>B", "B>AC", "AC>B", "C>AB", "AB>C"], 5 / 3)
    assert lifts == pytest.approx(lower_lifts | higher_lifts)


def test_rule_metric_is_configurable_and_validated(itemsets):
    assert set(
        collect_rules_by_name(rules.association_rules(itemsets, "confidence", 1.0))
    ) == {
        "B>A",
        "C>A",
        "C>B",
        "C>AB",
        "AC>B",
        "BC>A",
    }
    with pytest.raises(SettingError, match="Unknown rule metric"):
        rules.association_rules(itemsets, "charm")


def test_category_in_every_basket_has_lift_one_and_no_undefined_metrics(spark):
    rules_by_name = collect_rules_by_name(
        rules.association_rules(
            rules.frequent_itemsets(create_basket_patterns_df(spark, "AB", "A", "A"))
        )
    )
    metrics = {
        name: (rule.lift, rule.conviction, rule.zhangs_metric, rule.certainty)
        for name, rule in rules_by_name.items()
    }
    assert metrics == {"A>B": (1, 1, 0, 0), "B>A": (1, float("inf"), 0, 0)}


def test_cross_sell_recommends_highest_confidence_unpurchased_category(spark, itemsets):
    user_categories_df = create_category_sets_df(
        spark, "A", "C", "ABC", "D", "AB"
    ).toDF("user_id", "owned")
    recommendations_df = rules.cross_sell_categories(
        user_categories_df, rules.association_rules(itemsets)
    )
    assert_same_rows(recommendations_df, [(0, "B", 0.75), (1, "A", 1), (4, "C", 2 / 3)])


@pytest.mark.parametrize("count", [1, 64, 65])
def test_stored_basket_patterns_avoid_collect_set_for_up_to_64_categories(
    spark, warehouse, count
):
    categories = [
        "",
        "Z",
        "z ",
        "it's",
        "é",
        "\uff5e",
        "\U0001f45f",
        *map(str, range(count)),
    ][:count]
    rows = [
        (order_id, category)
        for order_id in range(1, 9)
        for category in [None, *categories[::-order_id]]
    ] + [(0, None)]
    warehouse.replace_mart(
        "order_category_baskets",
        spark.createDataFrame(rows, "order_id long, category string"),
    )
    patterns_df = stored_basket_patterns(warehouse)
    expected_df = baskets.basket_patterns(
        baskets.category_sets(warehouse.mart("order_category_baskets"))
    )
    assert patterns_df.schema == expected_df.schema
    assert sorted(patterns_df.collect()) == sorted(expected_df.collect())
    assert (
        "collect_set" in patterns_df._jdf.queryExecution().optimizedPlan().toString()
    ) == (count > 64)
