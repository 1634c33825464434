"""Order lines enriched with product and user attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.functions.joins import (
    join_dimension,
    join_small_dimension,
    build_salt_exprs,
)
from tillroll.sources.sales import Sales
from tillroll.sources.schemas import TABLES

# Source columns that are renamed in the staging view.
COLUMN_RENAMES = {
    "order_items": {
        "id": "order_item_id",
        "status": "order_item_status",
        "created_at": "order_created_at",
    },
    "products": {"id": "product_id", "cost": "product_cost"},
    "users": {"id": "user_id", "created_at": "user_signup_at"},
}
COLUMNS = {
    COLUMN_RENAMES[table].get(column, column): data_type
    for table in COLUMN_RENAMES
    for column, data_type in TABLES[table].items()
}
SCHEMA = ", ".join(f"{column} {data_type}" for column, data_type in COLUMNS.items())


def stg_order_items(
    order_items: DataFrame,
    products: DataFrame,
    users: DataFrame,
    hot_users: Sequence[int] | None = None,
) -> DataFrame:
    """Inner join order lines of any status to their user and product. Duplicate rows are preserved.

    Users are joined first to keep the long product text columns out of the one large shuffle.
    Pass the user ids from ``find_hot_keys`` as ``hot_users`` to skip the skew detection scan.
    """
    lines = order_items.selectExpr(*_staged_columns("order_items"))
    staged_users = users.selectExpr(*_staged_columns("users"))
    with_user = join_dimension(
        lines, staged_users, "user_id", spread_by=["order_item_id"], hot=hot_users
    )
    return join_small_dimension(
        with_user, products.selectExpr(*_staged_columns("products")), "product_id"
    ).select(*COLUMNS)


def valid_order_lines(sales: Sales) -> DataFrame:
    """Return the staged order lines that count as sales."""
    return stg_order_items(sales.counted_items(), sales.products, sales.users)


def orphan_lines(
    order_items: DataFrame,
    products: DataFrame,
    users: DataFrame,
    hot_users: Sequence[int] | None = None,
) -> DataFrame:
    """Return the order lines dropped by staging, with ``unknown_product`` and ``unknown_user`` reason flags."""
    product_keys = products.selectExpr("id AS product_id", "true AS has_product")
    lines = join_small_dimension(order_items, product_keys, "product_id", "left")
    user_keys = users.selectExpr("id AS user_id", "true AS has_user")
    lines = join_dimension(
        lines, user_keys, "user_id", "left", spread_by=["id"], hot=hot_users
    )
    reason_exprs = [
        "has_product IS NULL AS unknown_product",
        "has_user IS NULL AS unknown_user",
    ]
    return lines.selectExpr(*order_items.columns, *reason_exprs).filter(
        "unknown_product OR unknown_user"
    )


def build_staging_view_sql(sales: Sales, **relations: str) -> str:
    """Build the catalog view SQL equivalent to ``stg_order_items``, given the SQL name of each source table.

    User ids that are currently hot keys are salted in the SQL itself, so the join avoids skew in any reader's session.
    """
    salt, all_salts = build_salt_exprs(
        sales.users.sparkSession,
        sales.hot_users,
        "bigint(user_id)",
        "bigint(id)",
        ["id"],
    )
    salt_cols = {
        "order_items": [f"{salt} AS salt"],
        "products": [],
        "users": [f"{all_salts} AS salt"],
    }
    order_items, products, users = (
        f"(SELECT {', '.join(_staged_columns(table) + salt_cols[table])} FROM {relations[table]})"
        for table in COLUMN_RENAMES
    )
    joined = f"{order_items} JOIN {users} USING (user_id, salt) JOIN {products} USING (product_id)"
    return f"SELECT {', '.join(COLUMNS)} FROM {joined}"


def _staged_columns(table: str) -> list[str]:
    renames = COLUMN_RENAMES[table]
    return [
        f"CAST({column} AS {data_type}) AS {renames.get(column, column)}"
        for column, data_type in TABLES[table].items()
    ]
