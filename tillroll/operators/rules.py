"""Frequent category itemsets, association rules and rule-based cross-sell recommendations."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc

from tillroll.errors import SettingError
from tillroll.functions.columns import (
    named_exprs,
    number,
    collect_scalar,
    union_by_name,
)
from tillroll.functions.joins import join_dimension
from tillroll.functions.running import top_n
from tillroll.sources.sales import Sales
from tillroll.storage.scratch import materialize

MIN_SUPPORT = 0.002
MAX_LISTED_CATEGORIES = 10

# Rule metrics, from the number of baskets containing the antecedents (n_a), the consequents (n_c) and both (n_ac),
# out of n baskets. ``excess`` is n_ac * n - n_a * n_c, computed without rounding.
RULE_METRICS = {
    "antecedent_support": "n_a / n",
    "consequent_support": "n_c / n",
    "support": "n_ac / n",
    "confidence": "n_ac / n_a",
    "lift": "n_ac * n / (n_a * n_c)",
    "representativity": "1D",
    "leverage": "excess / (n * n)",
    "conviction": "coalesce(try_divide(n_a * (n - n_c), n * (n_a - n_ac)), double('inf'))",
    "zhangs_metric": "coalesce(try_divide(excess, greatest(n_ac * (n - n_a), n_a * (n_c - n_ac))), 0)",
    "jaccard": "n_ac / (n_a + n_c - n_ac)",
    "certainty": "coalesce(try_divide(excess, n_a * (n - n_c)), 0)",
    "kulczynski": "(n_ac / n_a + n_ac / n_c) / 2",
}
RULE_SIDES = ["antecedents", "consequents"]


def frequent_itemsets(
    patterns: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Find category itemsets of any size that meet ``min_support`` among non-empty materialized ``basket_patterns``.

    Columns: itemset, item_count, orders, support and baskets (the total basket count).

    Unlike Spark's FPGrowth, this supports weights, so it reads distinct baskets rather than every order. Subsets
    of small baskets are enumerated directly. While any basket is too large for that, itemsets are extended by
    one category per pass, and infrequent candidates are pruned.
    """
    total_baskets = (
        collect_scalar(patterns, "sum(if(size(categories) > 0, orders, 0))") or 1
    )
    min_count = math.ceil(Fraction(str(min_support)) * total_baskets)

    def filter_frequent(candidates: DataFrame) -> DataFrame:
        return (
            candidates.groupBy("itemset")
            .agg(*named_exprs(orders="sum(orders)"))
            .filter(f"orders >= {min_count}")
        )

    # Each row holds a frequent prefix within a basket and the remaining categories that could extend it.
    prefixes = patterns.selectExpr(
        "slice(categories, 1, 0) AS itemset", "categories AS rest", "orders"
    )
    itemset_dfs = []
    while (collect_scalar(prefixes, "max(size(rest))") or 0) > MAX_LISTED_CATEGORIES:
        extended = prefixes.selectExpr("*", "posexplode(rest)").selectExpr(
            "array_append(itemset, col) AS itemset",
            "slice(rest, pos + 2, size(rest)) AS rest",
            "orders",
        )
        itemset_dfs.append(materialize(filter_frequent(extended)))
        prefixes = extended.join(itemset_dfs[-1], "itemset", "left_semi")
    with_masks = prefixes.filter("size(rest) > 0").selectExpr(
        "*", _explode_subset_masks("rest")
    )
    itemset_dfs.append(
        filter_frequent(
            with_masks.selectExpr(
                f"concat(itemset, {_filter_by_mask('rest', 1)}) AS itemset", "orders"
            )
        )
    )
    return union_by_name(itemset_dfs).select(
        "itemset",
        *named_exprs(item_count="bigint(size(itemset))"),
        "orders",
        *named_exprs(
            support=f"orders / {number(total_baskets)}", baskets=number(total_baskets)
        ),
    )


def association_rules(
    itemsets: DataFrame, metric: str = "lift", min_threshold: float = 1.0
) -> DataFrame:
    """Generate all rules with non-empty antecedents and consequents whose ``metric`` is at least ``min_threshold``.

    Spark's built-in rules allow only one consequent, so itemset splits are enumerated here using bitmasks.
    """
    if metric not in RULE_METRICS:
        raise SettingError(
            f"Unknown rule metric {metric!r}; choose from {', '.join(RULE_METRICS)}."
        )
    itemsets = materialize(itemsets)
    candidate_rules = (
        itemsets.selectExpr(
            "itemset",
            "orders AS n_ac",
            "baskets AS n",
            _explode_subset_masks("itemset"),
        )
        .select(
            "n_ac",
            "n",
            *named_exprs(
                antecedents=_filter_by_mask("itemset", 1),
                consequents=_filter_by_mask("itemset", 0),
            ),
        )
        .filter("size(consequents) > 0")
        .join(
            itemsets.selectExpr("itemset AS antecedents", "orders AS n_a"),
            "antecedents",
        )
        .join(
            itemsets.selectExpr("itemset AS consequents", "orders AS n_c"),
            "consequents",
        )
    )
    counts = candidate_rules.selectExpr(
        *RULE_SIDES,
        *(
            f"double({count_col}) AS {count_col}"
            for count_col in ("n", "n_a", "n_c", "n_ac")
        ),
        "double(CAST(n_ac AS decimal(19)) * n - CAST(n_a AS decimal(19)) * n_c) AS excess",
    )
    if metric == "lift":
        strong_rules = counts.filter(
            f"excess >= {number(min_threshold - 1)} * n_a * n_c"
        )
    else:
        strong_rules = counts.filter(
            f"{RULE_METRICS[metric]} >= {number(min_threshold)}"
        )
    return strong_rules.select(*RULE_SIDES, *named_exprs(**RULE_METRICS))


def rule_sort_order() -> list[Column]:
    """Return the sort order for rules in reports. Lift is rounded to ignore floating-point noise."""
    return [F.round("lift", 9).desc(), *map(asc, RULE_SIDES)]


def top_rules(rules: DataFrame, limit: int = 30) -> DataFrame:
    """Return the rules with the highest lift."""
    return top_n(
        rules.select(*RULE_SIDES, "support", "confidence", "lift"),
        rule_sort_order(),
        limit,
        "rule_rank",
    )


def purchased_categories(sales: Sales) -> DataFrame:
    """Return the sorted, distinct non-null categories each buyer has purchased."""
    return sales.of_known_users(
        sales.lines()
        .groupBy("user_id")
        .agg(*named_exprs(owned="sort_array(collect_set(category))"))
    )


def cross_sell_categories(user_categories: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommend an unpurchased category to each buyer using the highest-confidence applicable rule.

    Expects materialized ``purchased_categories``. Buyers with the same categories get the same recommendation,
    so it is computed once per distinct set. The first antecedent is the join key, so each set is only compared
    with rules that start with one of its categories.
    """
    candidate_rules = rules.filter("size(consequents) = 1").selectExpr(
        "antecedents[0] AS cue",
        "antecedents",
        "consequents[0] AS category",
        "confidence",
    )
    best_offers = (
        user_categories.select("owned")
        .distinct()
        .selectExpr("owned", "explode(owned) AS cue")
        .join(candidate_rules, "cue")
        .filter(
            "NOT array_contains(owned, category) AND size(array_except(antecedents, owned)) = 0"
        )
        .groupBy(*named_exprs(owned_key="to_json(owned)"))
        .agg(
            *named_exprs(
                offer="min_by(struct(category, confidence), struct(-round(confidence, 9), category, antecedents))"
            )
        )
    )
    keyed_users = user_categories.select(
        "user_id", *named_exprs(owned_key="to_json(owned)")
    )
    return join_dimension(keyed_users, materialize(best_offers), "owned_key").select(
        "user_id", "offer.*"
    )


def _explode_subset_masks(array_col: str) -> str:
    """Build SQL that generates one row per non-empty subset of an array, encoded as the bitmask ``mask``."""
    return f"explode(sequence(1L, shiftleft(1L, size({array_col})) - 1)) AS mask"


def _filter_by_mask(array_col: str, bit: int) -> str:
    return f"filter({array_col}, (item, position) -> getbit(mask, position) = {bit})"
