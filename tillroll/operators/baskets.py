"""Market basket analysis. An order here is all valid lines with the same order_id, regardless of user.

Whatever an order's size, its basket is a subset of the catalogue's few categories. Identical baskets are
aggregated first (``basket_patterns``), so pairs are generated once per pattern rather than once per order.
"""

from pyspark.sql import DataFrame

from tillroll.functions.columns import named_exprs, number, collect_scalar
from tillroll.functions.joins import join_small_dimension
from tillroll.functions.running import with_rank
from tillroll.functions.vocabulary import sorted_distinct
from tillroll.sources.sales import Sales
from tillroll.storage.scratch import materialize

PRODUCTS_PER_BLOCK = 256
PAIRS_PER_TASK = 10_000_000


def order_category_baskets(sales: Sales) -> DataFrame:
    """Return the distinct categories of each order, including null."""
    return sales.valid_lines().select("order_id", "category").distinct()


def category_sets(lines: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Return one row per order with its sorted non-null ``categories``, from valid lines or the basket mart.

    Passing the result of ``get_low_cardinality_values`` for the category column gives the same rows faster.
    """
    return lines.groupBy("order_id").agg(
        sorted_distinct("category", categories).alias("categories")
    )


def basket_patterns(baskets: DataFrame) -> DataFrame:
    """Count the ``orders`` for each distinct set of categories from ``category_sets``."""
    return baskets.groupBy("categories").agg(*named_exprs(orders="count(*)"))


def category_pairs(patterns: DataFrame) -> DataFrame:
    """Count the orders containing each pair of categories, with ``category_a < category_b``."""
    exploded = patterns.selectExpr(
        "*", "posexplode(categories) AS (position, category_a)"
    )
    pairs = exploded.selectExpr(
        "*", "explode(slice(categories, position + 2, size(categories))) AS category_b"
    )
    return pairs.groupBy("category_a", "category_b").agg(
        *named_exprs(co_purchase_orders="sum(orders)")
    )


def category_support(patterns: DataFrame) -> DataFrame:
    """Compute each category's order count and support. The denominator includes orders with no category."""
    exploded = patterns.selectExpr("explode(categories) AS category", "orders")
    counts = exploded.groupBy("category").agg(*named_exprs(orders="sum(orders)"))
    with_total = counts.withColumn(
        "total_orders", patterns.selectExpr("sum(orders)").scalar()
    )
    return with_total.selectExpr("*", "orders / total_orders AS support")


def basket_size_distribution(patterns: DataFrame) -> DataFrame:
    """Compute the share of orders by number of categories in the basket."""
    sizes = patterns.groupBy(*named_exprs(basket_size="bigint(size(categories))")).agg(
        *named_exprs(orders="sum(orders)")
    )
    return sizes.selectExpr("*", "orders / sum(orders) OVER () AS order_share")


def category_affinity_matrix(pairs: DataFrame, support: DataFrame) -> DataFrame:
    """Compute lift for ``category_pairs`` in both directions. Lift above 1 means above-chance co-occurrence."""
    symmetric_pairs = pairs.selectExpr(
        "stack(2, category_a, category_b, category_b, category_a) AS (category_a, category_b)",
        "co_purchase_orders",
    )
    return _with_lift(symmetric_pairs, support, "category")


def category_list(baskets: DataFrame) -> DataFrame:
    """Return each ``category`` in the basket mart with its 1-based ``position`` in code-point order."""
    return with_rank(
        baskets.select("category").dropna().distinct(), ["category"], "position"
    )


def basket_matrix(baskets: DataFrame, categories: DataFrame) -> DataFrame:
    """Multi-hot encode the basket mart as boolean arrays, with one element per row of a stored ``category_list``."""
    order_positions = (
        join_small_dimension(baskets, categories, "category")
        .groupBy("order_id")
        .agg(*named_exprs(held="collect_set(position)"))
    )
    multi_hot_sql = f"transform(array_repeat(0, {categories.count()}), (zero, at) -> array_contains(held, at + 1))"
    return order_positions.select("order_id", *named_exprs(present=multi_hot_sql))


def product_affinity(sales: Sales, block_size: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """Compute the co-purchase count and lift of every pair of products that share an order.

    An order's distinct products are bounded by the catalogue size, but the number of pairs is quadratic.
    Products are therefore split into blocks, and block pairs are repartitioned before being exploded, with a
    partition count based on the total number of product pairs. This spreads a bulk order across many tasks
    without dropping any pairs.
    """
    lines = sales.valid_lines()
    orders = materialize(
        lines.groupBy("order_id").agg(
            *named_exprs(products="sort_array(collect_set(product_id))")
        )
    )
    total_orders, total_pairs = collect_scalar(
        orders, "struct(count(*), coalesce(sum(pow(size(products), 2)) / 2, 0))"
    )
    num_partitions = max(
        orders.sparkSession.sparkContext.defaultParallelism,
        int(total_pairs // PAIRS_PER_TASK),
    )
    support = materialize(
        orders.selectExpr("explode(products) AS product")
        .groupBy("product")
        .agg(*named_exprs(orders="count(*)", total_orders=number(total_orders)))
    )
    block_pairs = (
        orders.filter("size(products) > 1")
        .selectExpr(
            "*", f"explode(sequence(1, size(products), {block_size})) AS start_a"
        )
        .selectExpr(
            "*", f"explode(sequence(start_a, size(products), {block_size})) AS start_b"
        )
        .selectExpr(
            "xxhash64(order_id, start_a, start_b) AS spread",
            f"slice(products, start_a, {block_size}) AS block_a",
            f"slice(products, start_b, {block_size}) AS block_b",
        )
        .repartition(num_partitions, "spread")
    )
    pairs = (
        block_pairs.selectExpr("explode(block_a) AS product_a", "block_b")
        .selectExpr("product_a", "explode(block_b) AS product_b")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(*named_exprs(co_purchase_orders="count(*)"))
    )
    return _with_lift(pairs, support, "product")


def _with_lift(pairs: DataFrame, support: DataFrame, item_col: str) -> DataFrame:
    col_a, col_b = f"{item_col}_a", f"{item_col}_b"
    pairs = join_small_dimension(
        pairs,
        support.selectExpr(
            f"{item_col} AS {col_a}", "orders AS orders_a", "total_orders"
        ),
        col_a,
    )
    pairs = join_small_dimension(
        pairs, support.selectExpr(f"{item_col} AS {col_b}", "orders AS orders_b"), col_b
    )
    lift_sql = (
        "double(co_purchase_orders) * total_orders / (double(orders_a) * orders_b)"
    )
    return pairs.selectExpr(col_a, col_b, "co_purchase_orders", f"{lift_sql} AS lift")
