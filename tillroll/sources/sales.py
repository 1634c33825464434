"""Valid order lines, the input to every order analysis."""

from __future__ import annotations

import datetime
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from tillroll.functions.columns import cents, day, collect_scalar
from tillroll.functions.joins import (
    can_broadcast,
    find_hot_keys,
    join_dimension,
    join_small_dimension,
)
from tillroll.storage.scratch import materialize

# The order_items columns required by ``Sales.lines``, plus order_id.
LINE_INPUT_COLUMNS = ("order_id", "user_id", "product_id", "status", "sale_price")
LATEST_LINES_PROBE_LIMIT = 32


@dataclass(frozen=True)
class Sales:
    """Access to valid order lines: those whose product and user exist and whose status is neither null nor excluded.

    Returned lines and duplicate rows are included. The user is validated last: per-user analyses first aggregate
    ``lines()`` and then call ``of_known_users``, so the lines of a high-volume account are aggregated map-side
    and are never shuffled to a single task. Other analyses use ``valid_lines()``.
    """

    order_items: DataFrame
    products: DataFrame
    users: DataFrame
    excluded_statuses: tuple[str, ...] = ("Cancelled",)

    def counted_items(self) -> DataFrame:
        """Return the source rows with a non-null user ID and a status that is neither null nor excluded."""
        items = self.order_items.filter("status IS NOT NULL AND user_id IS NOT NULL")
        return items.filter(~col("status").isin(*self.excluded_statuses))

    def lines(self) -> DataFrame:
        """Return lines with ``category`` and price in ``cents``, applying every check except that the user exists."""
        categories = self.products.selectExpr("id AS product_id", "category")
        lines = join_small_dimension(self.counted_items(), categories, "product_id")
        return lines.withColumn("cents", expr(cents("sale_price")))

    def valid_lines(self, *user_columns: str) -> DataFrame:
        """Return the valid lines, enriched with the given user columns."""
        return self.join_users(self.lines(), self.accounts(*user_columns))

    def join_users(self, df: DataFrame, accounts: DataFrame) -> DataFrame:
        """Join lines or orders to a dimension with one row per user, distributing hot keys by order ID to avoid skew."""
        hot_keys = [] if can_broadcast(accounts) else self.hot_users
        return join_dimension(
            df, accounts, "user_id", spread_by=["order_id"], hot=hot_keys
        )

    @cached_property
    def hot_users(self) -> list[int]:
        """The skewed user IDs from ``find_hot_keys``, sampled once and reused for all joins."""
        return find_hot_keys(self.order_items, "user_id")

    def accounts(self, *columns: str) -> DataFrame:
        return self.users.selectExpr("id AS user_id", *columns)

    def of_known_users(self, df: DataFrame, *user_columns: str) -> DataFrame:
        """Keep the rows whose user exists and add the given user columns. For DataFrames with few rows per user."""
        return df.join(self.accounts(*user_columns), "user_id")

    def with_items(self, order_items: DataFrame) -> Sales:
        return replace(self, order_items=order_items)

    def before(self, date: datetime.date | None) -> Sales:
        return self.with_items(
            self.order_items.filter(f"created_at < {_start_of_day_sql(date)}")
        )

    def since(self, date: datetime.date | None) -> Sales:
        return self.with_items(
            self.order_items.filter(f"created_at >= {_start_of_day_sql(date)}")
        )

    def as_known_on(self, date: datetime.date | None) -> Sales:
        """Return a point-in-time view as of the start of ``date``, excluding later lines and later returns."""
        returned_at_as_of = expr(
            f"if(returned_at < {_start_of_day_sql(date)}, returned_at, NULL)"
        )
        return self.with_items(
            self.order_items.withColumn("returned_at", returned_at_as_of)
        ).before(date)

    def latest_date(self) -> datetime.date | None:
        """Return the date of the latest valid line, used as the reference date, or None if no line is valid.

        Check the most recent few lines first, which avoids joining the whole table if any of them is valid.
        """
        recent_items = (
            self.counted_items()
            .orderBy(desc("created_at"))
            .limit(LATEST_LINES_PROBE_LIMIT)
        )
        with_product = broadcast(recent_items).join(
            self.products.selectExpr("id AS product_id"), "product_id"
        )
        recent_valid_lines = broadcast(with_product).join(self.accounts(), "user_id")
        return _latest_date(recent_valid_lines) or _latest_date(self.valid_lines())

    def stored(self) -> MaterializedSales:
        """Validate the lines once and materialise only the columns that marts need, for reuse across marts."""
        lines = self.valid_lines().select(
            "user_id", "order_id", "created_at", "returned_at", "cents", "category"
        )
        return MaterializedSales(materialize(lines), self.products, self.users)


class MaterializedSales(Sales):
    """Sales whose ``order_items`` are already validated. Users are joined only when user columns are requested."""

    def lines(self) -> DataFrame:
        return self.order_items

    def valid_lines(self, *user_columns: str) -> DataFrame:
        return super().valid_lines(*user_columns) if user_columns else self.order_items

    def of_known_users(self, df: DataFrame, *user_columns: str) -> DataFrame:
        return super().of_known_users(df, *user_columns) if user_columns else df

    def latest_date(self) -> datetime.date | None:
        return _latest_date(self.order_items)


def _start_of_day_sql(date: datetime.date | None) -> str:
    return f"CAST({day(date)} AS timestamp_ntz)"


def _latest_date(lines: DataFrame) -> datetime.date | None:
    return collect_scalar(lines, "date(max(created_at))")
