"""Streaming jobs that compare each order line batch with stored state: staging, category pairs and order updates."""

from functools import cache, cached_property

from pyspark.sql import DataFrame

from tillroll.functions.columns import named_exprs, null_safe_join_condition
from tillroll.functions.joins import (
    can_broadcast,
    find_hot_keys,
    build_batch_key_filter,
)
from tillroll.operators import baskets, staging, updates
from tillroll.parallel import run_parallel
from tillroll.sources import schemas
from tillroll.sources.sales import LINE_INPUT_COLUMNS
from tillroll.storage.scratch import Scratch
from tillroll.storage.table import Table
from tillroll.streaming.job import StreamJob, add_to_totals


class StagingStream(StreamJob):
    """Deduplicates and stages incoming order lines, quarantining those with no matching product or user.

    Deduplication uses the ids in the staging and quarantine tables, which avoids a second copy in stream state.
    Whenever ``users`` changes, quarantined lines are revalidated and those that now pass are staged.
    """

    name = "stg_order_items"
    source = "order_items"
    user_columns = [column for column in schemas.TABLES["users"] if column != "id"]

    @cached_property
    def staged(self) -> Table:
        return self.table("staged", staging.SCHEMA)

    @cached_property
    def quarantine(self) -> Table:
        return self.table(
            "quarantine",
            f"{schemas.ddl('order_items')}, unknown_product boolean, unknown_user boolean",
        )

    def apply(self, batch_df: DataFrame, version: int, scratch: Scratch) -> None:
        quarantined_df = self.quarantine.read(before=version).select(batch_df.columns)
        deduped_df = batch_df.distinct()
        if version > 1:
            seen_ids_df = (
                self.staged.read(before=version)
                .selectExpr("order_item_id AS id")
                .unionByName(quarantined_df.select("id"))
            )
            deduped_df = deduped_df.join(
                build_batch_key_filter(batch_df, "id")(seen_ids_df), "id", "left_anti"
            )
        new_lines_df = scratch.keep(deduped_df)
        new_and_quarantined_df = new_lines_df.unionByName(quarantined_df)

        @cache
        def get_users_and_hot_keys(
            candidates_df: DataFrame,
        ) -> tuple[DataFrame, list[int]]:
            """Return the lines' users and hot ``user_id`` keys, cached for reuse across both table writes."""
            users_df = scratch.keep(
                self._users_of(scratch.keep(candidates_df.select("user_id").distinct()))
            )
            return users_df, (
                []
                if can_broadcast(users_df)
                else find_hot_keys(candidates_df, "user_id")
            )

        # Commit the quarantine first as the source of truth, so a replayed batch splits its lines the same way.
        if not self.quarantine.has(version):
            with self.accounts.updated_from(self.shop) as users_changed:
                candidates_df, write = (
                    (new_and_quarantined_df, self.quarantine.replace)
                    if users_changed
                    else (new_lines_df, self.quarantine.add)
                )
                write(
                    staging.orphan_lines(
                        candidates_df,
                        self.sales.products,
                        *get_users_and_hot_keys(candidates_df),
                    ),
                    version,
                )
        candidates_df = (
            new_and_quarantined_df if self.quarantine.is_one_batch() else new_lines_df
        )
        valid_df = candidates_df.join(self.quarantine.last_batch(), "id", "left_anti")
        self.staged.add(
            staging.stg_order_items(
                valid_df, self.sales.products, *get_users_and_hot_keys(candidates_df)
            ),
            version,
        )

    def result_sql(self) -> str:
        return f"SELECT * FROM {self.staged.as_sql()}"

    def _users_of(self, lines_df: DataFrame) -> DataFrame:
        return self.accounts.of(lines_df).withColumnRenamed("user_id", "id")


class CategoryPairsStream(StreamJob):
    """Incrementally updates co-purchase counts as an order's lines arrive across batches.

    When an order gains a category, its previous basket's pairs are retracted and the new basket's pairs are added.
    """

    name = "category_pairs"
    source = "order_items"

    @cached_property
    def baskets(self) -> Table:
        return self.table(
            "baskets",
            "order_id bigint, categories array<string>",
            ["order_id"],
            sorted_by="order_id",
        )

    @cached_property
    def pairs(self) -> Table:
        return self.table(
            "pairs", "category_a string, category_b string, co_purchase_orders bigint"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*LINE_INPUT_COLUMNS)

    def apply(self, batch_df: DataFrame, version: int, scratch: Scratch) -> None:
        order_categories_df = (
            self.sales.with_items(batch_df)
            .lines()
            .select("user_id", "order_id", "category")
            .distinct()
        )
        eligible_df = self.accounts.admit(
            self.shop, scratch.keep(order_categories_df), version
        )
        existing_baskets_df = self.baskets.read(
            before=version, only=build_batch_key_filter(eligible_df, "order_id")
        )
        changed_baskets_df = scratch.keep(
            baskets.category_sets(eligible_df)
            .join(
                existing_baskets_df.withColumnRenamed("categories", "old"),
                "order_id",
                "left",
            )
            .selectExpr(
                "order_id",
                "old",
                "sort_array(array_union(categories, coalesce(old, array()))) AS categories",
            )
            .filter("NOT categories <=> old")
        )
        signed_baskets_df = changed_baskets_df.selectExpr(
            "stack(2, categories, 1L, old, -1L) AS (categories, orders)"
        )
        basket_deltas_df = signed_baskets_df.groupBy("categories").agg(
            *named_exprs(orders="sum(orders)")
        )
        run_parallel(
            self.spark,
            lambda: self.baskets.add(changed_baskets_df.drop("old"), version),
            lambda: add_to_totals(
                self.pairs,
                baskets.category_pairs(basket_deltas_df),
                ["category_a", "category_b"],
                version,
            ),
        )

    def result_sql(self) -> str:
        return f"SELECT * FROM {self.pairs.as_sql()}"


class OrderUpdatesStream(StreamJob):
    """Applies the change feed to the snapshot and maintains line counts, buyer counts and revenue per category.

    For each changed line, the old state is retracted and the new state is added. A user is no longer counted
    in a category once their line count in it drops to zero.
    """

    name = "order_updates"
    source = "order_item_updates"
    holding = ["user_id", "category"]

    @cached_property
    def lines(self) -> Table:
        return self.table(
            "lines", schemas.ddl("order_item_updates"), ["id"], sorted_by="id"
        )

    @cached_property
    def holdings(self) -> Table:
        schema = "user_id bigint, category string, line_count bigint"
        return self.table("holdings", schema, self.holding, sorted_by="user_id")

    @cached_property
    def categories(self) -> Table:
        return self.table(
            "categories",
            "category string, line_count bigint, users bigint, priced bigint, cents double",
        )

    def prepare(self) -> None:
        """Load the snapshot as version 0, unless a previous run already loaded it."""
        if not all(
            table.exists() for table in (self.lines, self.holdings, self.categories)
        ):
            self.lines.replace(updates.snapshot_states(self.sales.order_items), 0)
            with Scratch(self.spark) as scratch:
                self._book(
                    self.lines.read(before=1).selectExpr("*", "1 AS sign"), 0, scratch
                )

    def apply(self, batch_df: DataFrame, version: int, scratch: Scratch) -> None:
        existing_lines_df = scratch.keep(
            self.lines.read(before=version, only=build_batch_key_filter(batch_df, "id"))
        )
        changes_df = scratch.keep(
            updates.filter_newer_changes(
                updates.get_latest_changes(batch_df), existing_lines_df
            )
        )
        replaced_df = existing_lines_df.join(changes_df.select("id"), "id", "left_semi")
        signed_lines_df = changes_df.selectExpr("*", "1 AS sign").unionByName(
            replaced_df.selectExpr("*", "-1 AS sign")
        )
        run_parallel(
            self.spark,
            lambda: self.lines.add(changes_df, version),
            lambda: self._book(signed_lines_df, version, scratch),
        )

    def result_sql(self) -> str:
        gmv = "if(priced > 0, cents / 100, NULL)"
        return f"SELECT category, line_count, users, {gmv} AS gmv FROM {self.categories.as_sql()} WHERE line_count > 0"

    def _book(self, signed_lines_df: DataFrame, version: int, scratch: Scratch) -> None:
        """Update the running totals by adding lines with ``sign`` 1 and retracting those with ``sign`` -1."""
        sales = self.sales.with_items(signed_lines_df.filter("NOT is_deleted"))
        agg_exprs = {
            "line_count": "sum(sign)",
            "priced": "sum(if(cents IS NULL, 0, sign))",
            "cents": "sum(sign * cents)",
        }
        batch_deltas_df = scratch.keep(
            sales.lines().groupBy(*self.holding).agg(*named_exprs(**agg_exprs))
        )
        eligible_df = self.accounts.admit(self.shop, batch_deltas_df, version)
        net_deltas_df = eligible_df.groupBy(*self.holding).agg(
            *named_exprs(**{name: f"sum({name})" for name in agg_exprs})
        )
        existing_counts_df = self.holdings.read(
            before=version, only=build_batch_key_filter(eligible_df, "user_id")
        )
        deltas_with_counts_df = scratch.keep(
            net_deltas_df.alias("moves")
            .join(
                existing_counts_df.alias("held"),
                null_safe_join_condition("moves", "held", self.holding),
                "left",
            )
            .selectExpr("moves.*", "coalesce(held.line_count, 0) AS before")
        )
        updated_counts_df = deltas_with_counts_df.selectExpr(
            *self.holding, "before + line_count AS line_count"
        )
        category_deltas_df = deltas_with_counts_df.selectExpr(
            "category",
            "line_count",
            "bigint(before + line_count > 0) - bigint(before > 0) AS users",
            "priced",
            "cents",
        )
        run_parallel(
            self.spark,
            lambda: self.holdings.add(updated_counts_df, version),
            lambda: add_to_totals(
                self.categories, category_deltas_df, ["category"], version
            ),
        )
