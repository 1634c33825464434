"""Aggregate order lines to orders, and orders to buyers.

Both steps use partial aggregation before the shuffle, so a very large order or account does not cause task skew.
Measures that a caller does not select are pruned from the plan and cost nothing.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillroll.functions.columns import day, named_exprs
from tillroll.functions.vocabulary import count_distinct, get_low_cardinality_values
from tillroll.sources.sales import Sales

ORDER = ["user_id", "order_id"]


def order_totals(
    lines: DataFrame, all_categories: list[str] | None = None
) -> DataFrame:
    """Aggregate lines by user_id and order_id. The source has no order header, so the earliest line dates the order.

    Passing the catalogue's ``all_categories`` only speeds up the distinct category count.
    """
    return lines.groupBy(*ORDER).agg(
        *named_exprs(
            order_date="min(created_at)",
            last_line_at="max(created_at)",
            line_count="count(*)",
            cents="sum(cents)",
            order_has_return="bool_or(returned_at IS NOT NULL)",
            categories="collect_set(category)",
        ),
        count_distinct("category", all_categories).alias("categories_in_order"),
    )


def merge_order_totals(new_totals: DataFrame, existing_totals: DataFrame) -> DataFrame:
    """Merge the ``order_totals`` of new lines with the existing totals of the same orders."""
    categories_sql = "array_union(new.categories, coalesce(old.categories, array()))"
    return (
        new_totals.alias("new")
        .join(existing_totals.alias("old"), ORDER, "left")
        .select(
            *ORDER,
            *named_exprs(
                order_date="least(new.order_date, old.order_date)",
                last_line_at="greatest(new.last_line_at, old.last_line_at)",
                line_count="new.line_count + coalesce(old.line_count, 0)",
                cents="coalesce(new.cents + old.cents, new.cents, old.cents)",
                order_has_return="new.order_has_return OR old.order_has_return IS TRUE",
                categories=categories_sql,
                categories_in_order=f"bigint(size({categories_sql}))",
            ),
        )
    )


def user_totals(
    orders: DataFrame, counted: str = "true", **extra_aggs: str
) -> DataFrame:
    """Aggregate the ``order_totals`` matching the ``counted`` predicate by user, plus any unfiltered ``extra_aggs``."""
    filter_clause = f"FILTER (WHERE {counted})"
    return orders.groupBy("user_id").agg(
        *named_exprs(
            frequency=f"count(*) {filter_clause}",
            cents=f"sum(cents) {filter_clause}",
            first_order_date=f"date(min(order_date) {filter_clause})",
            last_order_date=f"date(max(order_date) {filter_clause})",
            last_line_date=f"date(max(last_line_at) {filter_clause})",
            returned_orders=f"count_if(order_has_return) {filter_clause}",
            priced_orders=f"count(cents) {filter_clause}",
            line_count=f"sum(line_count) {filter_clause}",
            order_categories=f"sum(categories_in_order) {filter_clause}",
            **extra_aggs,
        )
    )


def update_user_totals(
    totals: DataFrame, old_orders: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Incrementally update ``user_totals`` for the users in ``new_orders``, which replace ``old_orders``.

    A late-arriving line can backdate a user's last order to before other orders that are not in this batch.
    In exactly that case, ``last_order_date`` is null and the caller must look it up.
    """
    count_columns = [
        "frequency",
        "returned_orders",
        "priced_orders",
        "line_count",
        "order_categories",
    ]
    is_backdated_sql = "old.last_order_date = total.last_order_date AND new.last_order_date < total.last_order_date"
    update_exprs = named_exprs(
        **{
            column: f"new.{column} + coalesce(total.{column}, 0) - coalesce(old.{column}, 0)"
            for column in count_columns
        },
        cents="coalesce(new.cents + (total.cents - coalesce(old.cents, 0)), new.cents, total.cents)",
        first_order_date="least(new.first_order_date, total.first_order_date)",
        last_order_date=f"if({is_backdated_sql}, NULL, greatest(new.last_order_date, total.last_order_date))",
        last_line_date="greatest(new.last_line_date, total.last_line_date)",
    )
    return (
        user_totals(new_orders)
        .alias("new")
        .join(user_totals(old_orders).alias("old"), "user_id", "left")
        .join(totals.alias("total"), "user_id", "left")
        .select("user_id", *update_exprs)
    )


def buyer_totals(sales: Sales, *user_columns: str) -> DataFrame:
    """Return ``user_totals`` for every user with valid lines, joined with the given account columns."""
    orders = order_totals(
        sales.lines(), get_low_cardinality_values(sales.products, "category")
    )
    return sales.of_known_users(user_totals(orders), *user_columns)


def buyer_totals_around(
    sales: Sales, cutoff: datetime.date | None, *user_columns: str
) -> DataFrame:
    """Return ``buyer_totals`` before the cutoff, plus spend on or after it as ``later_cents`` (null if no lines).

    Both are computed in one scan by grouping each user's later lines into one extra order with a null order_id.
    """
    lines = sales.lines().withColumn(
        "order_id", expr(f"if(date(created_at) < {day(cutoff)}, order_id, NULL)")
    )
    totals = user_totals(
        order_totals(lines, get_low_cardinality_values(sales.products, "category")),
        counted="order_id IS NOT NULL",
        later_cents="sum(coalesce(cents, 0)) FILTER (WHERE order_id IS NULL)",
    )
    return sales.of_known_users(totals.filter("frequency > 0"), *user_columns)


def order_rollup(sales: Sales) -> DataFrame:
    """Derive the order headers that the source lacks: date, value, return flag and category count."""
    orders = order_totals(
        sales.lines(), get_low_cardinality_values(sales.products, "category")
    )
    return sales.join_users(orders, sales.accounts()).selectExpr(
        "user_id",
        "order_id",
        "order_date",
        "cents / 100 AS order_value",
        "order_has_return",
        "categories_in_order",
    )


def spend_per_user(sales: Sales, output_col: str) -> DataFrame:
    """Sum spend for each user_id with lines, or 0 if none has a price. Meant to be joined to known users."""
    return (
        sales.lines()
        .groupBy("user_id")
        .agg(*named_exprs(**{output_col: "coalesce(sum(cents), 0) / 100"}))
    )
