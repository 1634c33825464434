"""Market basket analysis: co-purchases, lift, frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, rules
from tillroll.parallel import run_parallel
from tillroll.plans import basket_rules
from tillroll.plans.extracts import write_extract
from tillroll.queries.inputs import read_sales, prepare_warehouse_with_marts
from tillroll.sources.sales import Sales
from tillroll.storage.scratch import materialize
from tillroll.storage.warehouse import Warehouse


def order_category_baskets(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the basket mart, which holds the distinct product categories of each order."""
    return prepare_warehouse_with_marts(
        spark, source_dir, warehouse, "order_category_baskets"
    ).mart("order_category_baskets")


def category_pairs(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the category pairs mart, which holds the order count for each pair of categories."""
    pairs = baskets.category_pairs(
        _build_basket_patterns(read_sales(spark, source_dir))
    )
    return (warehouse or Warehouse.temporary(spark)).replace_mart(
        "category_pairs", pairs
    )


def basket_matrix(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the boolean order-by-category matrix and save its category ordering as ``category_list``."""
    order_baskets = materialize(
        baskets.order_category_baskets(read_sales(spark, source_dir))
    )
    categories = (warehouse or Warehouse.temporary(spark)).replace_mart(
        "category_list", baskets.category_list(order_baskets)
    )
    return baskets.basket_matrix(order_baskets, categories)


def category_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the count and share of orders that contain each category."""
    return baskets.category_support(
        materialize(_build_basket_patterns(read_sales(spark, source_dir)))
    )


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the distribution of orders by number of distinct categories."""
    return baskets.basket_size_distribution(
        _build_basket_patterns(read_sales(spark, source_dir))
    )


def category_affinity_matrix(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the heatmap extract with the lift of each co-purchased category pair, in both directions."""
    patterns = materialize(_build_basket_patterns(read_sales(spark, source_dir)))
    matrix = baskets.category_affinity_matrix(
        baskets.category_pairs(patterns), baskets.category_support(patterns)
    )
    return write_extract(
        warehouse or Warehouse.temporary(spark), "category_affinity_matrix", matrix
    )


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute co-purchase counts and lift at the product level."""
    return baskets.product_affinity(read_sales(spark, source_dir))


def frequent_itemsets(
    spark: SparkSession, source_dir: str, min_support: float = rules.MIN_SUPPORT
) -> DataFrame:
    """Find category itemsets of any size that meet ``min_support`` (0.2% of baskets by default)."""
    patterns = materialize(_build_basket_patterns(read_sales(spark, source_dir)))
    return rules.frequent_itemsets(patterns, min_support).drop("baskets")


def association_rules(
    spark: SparkSession,
    source_dir: str,
    metric: str = "lift",
    min_threshold: float = 1.0,
) -> DataFrame:
    """Mine rules from frequent category itemsets, keeping those whose ``metric`` is at least ``min_threshold``."""
    return _mine_rules(read_sales(spark, source_dir), metric, min_threshold)


def mine_basket_rules(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Mine the association rules from the basket mart and write them as CSV."""
    return basket_rules.mine_basket_rules(
        prepare_warehouse_with_marts(
            spark, source_dir, warehouse, "order_category_baskets"
        )
    )


def top_rules(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    count: int = 30,
) -> DataFrame:
    """Return the highest-lift rules from the warehouse's rules file, mining them first if no warehouse is given."""
    if warehouse is None:
        warehouse = Warehouse.temporary(spark)
        mine_basket_rules(spark, source_dir, warehouse)
    return rules.top_rules(basket_rules.read_basket_rules(warehouse), count)


def cross_sell_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend the best cross-sell category for each buyer based on the association rules."""
    sales = read_sales(spark, source_dir)
    buyer_categories, mined_rules = run_parallel(
        spark,
        lambda: materialize(rules.purchased_categories(sales)),
        lambda: _mine_rules(sales),
    )
    return rules.cross_sell_categories(buyer_categories, mined_rules)


def _build_basket_patterns(sales: Sales) -> DataFrame:
    return baskets.basket_patterns(baskets.category_sets(sales.valid_lines()))


def _mine_rules(
    sales: Sales, metric: str = "lift", min_threshold: float = 1.0
) -> DataFrame:
    return rules.association_rules(
        rules.frequent_itemsets(materialize(_build_basket_patterns(sales))),
        metric,
        min_threshold,
    )
