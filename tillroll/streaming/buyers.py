"""Streaming jobs that maintain per-buyer RFM metrics and model scores."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillroll.functions.joins import build_batch_key_filter, join_dimension
from tillroll.operators import features, models, orders, rfm
from tillroll.plans.training import load_models
from tillroll.sources.sales import LINE_INPUT_COLUMNS
from tillroll.storage.scratch import Scratch
from tillroll.storage.table import Table
from tillroll.streaming.job import StreamJob

ORDER_TOTALS_SCHEMA = (
    "user_id bigint, order_id bigint, order_date timestamp_ntz, last_line_at timestamp_ntz, line_count bigint,"
    " cents double, order_has_return boolean, categories array<string>, categories_in_order bigint"
)
USER_TOTALS_SCHEMA = (
    "user_id bigint, frequency bigint, cents double, first_order_date date, last_order_date date, last_line_date date,"
    " returned_orders bigint, priced_orders bigint, line_count bigint, order_categories bigint"
)
SCORES_SCHEMA = (
    "user_id bigint, as_of_date date, frequency bigint, monetary double, recency_days bigint,"
    " churn_probability double, predicted_spend double"
)


class BuyerStream(StreamJob):
    """Merges incoming order lines into the stored order totals and applies the deltas to the buyer totals.

    The cost per line is therefore independent of the buyer's order history. Totals are maintained for every user
    ID, even those not yet in ``users``, so no data is lost for late-arriving users.
    """

    source = "order_items"

    @cached_property
    def orders(self) -> Table:
        return self.table(
            "orders", ORDER_TOTALS_SCHEMA, ["order_id", "user_id"], sorted_by="order_id"
        )

    @cached_property
    def buyers(self) -> Table:
        return self.table(
            "buyers", USER_TOTALS_SCHEMA, ["user_id"], sorted_by="user_id"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*LINE_INPUT_COLUMNS, "created_at", "returned_at")

    def order_totals(self, lines_df: DataFrame) -> DataFrame:
        return orders.order_totals(lines_df)

    def apply(self, batch_df: DataFrame, version: int, scratch: Scratch) -> None:
        incoming_df = self.order_totals(self.sales.with_items(batch_df).lines())
        existing_df = scratch.keep(
            self.orders.read(
                before=version, only=build_batch_key_filter(batch_df, *self.orders.key)
            )
        )
        self.orders.add(orders.merge_order_totals(incoming_df, existing_df), version)

        new_orders_df = self.orders.last_batch()
        old_orders_df = existing_df.join(new_orders_df, orders.ORDER, "left_semi")
        totals_df = self.buyers.read(
            before=version, only=build_batch_key_filter(new_orders_df, "user_id")
        )
        updated_df = scratch.keep(
            orders.update_user_totals(totals_df, old_orders_df, new_orders_df).select(
                totals_df.columns
            )
        )
        self.buyers.add(self._with_last_orders(updated_df), version)

    def _with_last_orders(self, totals_df: DataFrame) -> DataFrame:
        """Recompute totals from the full order history for the few buyers whose last order date moved earlier."""
        stale_users_df = totals_df.filter("last_order_date IS NULL").select("user_id")
        if stale_users_df.isEmpty():
            return totals_df
        user_orders_df = self.orders.read(
            only=lambda df: join_dimension(df, stale_users_df, "user_id", "left_semi")
        )
        return totals_df.filter("last_order_date IS NOT NULL").unionByName(
            orders.user_totals(user_orders_df)
        )


class RfmMetricsStream(BuyerStream):
    """Updates each buyer's recency, frequency, spend and return rate as order lines arrive.

    Dates are stored instead of recency, so a newer line for one buyer does not rewrite every other buyer's row.
    The view computes recency and filters out unknown users, so a batch never reads ``users``.
    """

    name = "rfm_metrics"

    def order_totals(self, lines_df: DataFrame) -> DataFrame:
        """Compute order totals without collecting categories, which RFM does not use."""
        return (
            super()
            .order_totals(lines_df)
            .withColumn("categories", expr("CAST(array() AS array<string>)"))
        )

    def result_sql(self) -> str:
        users_relation = (
            self.shop.location("users").sql_name()
            if self.sales.users.inputFiles()
            else "range(0)"
        )
        known_buyers_sql = f"SELECT * FROM {self.buyers.as_sql()} SEMI JOIN {users_relation} ON id = user_id"
        metric_exprs = rfm.metric_expressions(
            today="(SELECT max(last_line_date) FROM known)"
        )
        return f"WITH known AS ({known_buyers_sql}) SELECT {', '.join(metric_exprs)} FROM known"


class UserScoresStream(BuyerStream):
    """Rescores buyers with the saved models as their order lines arrive, as of the day after their latest line."""

    name = "user_scores"
    user_columns = features.DEMOGRAPHICS
    saved_models: list[models.BoostedModel]

    @cached_property
    def scores(self) -> Table:
        return self.table("scores", SCORES_SCHEMA, ["user_id"])

    def prepare(self) -> None:
        """Load the models before the stream starts, to fail fast if one is missing."""
        self.saved_models = load_models(self.warehouse)

    def apply(self, batch_df: DataFrame, version: int, scratch: Scratch) -> None:
        super().apply(batch_df, version, scratch)
        user_ids_df = self.accounts.admit(
            self.shop, self.buyers.last_batch().select("user_id"), version
        )
        totals_df = self.buyers.read(
            only=build_batch_key_filter(user_ids_df, "user_id")
        )
        enriched_df = totals_df.join(self.accounts.of(user_ids_df), "user_id")
        as_of_df = enriched_df.selectExpr(
            "*", "date_add(last_line_date, 1) AS as_of_date"
        )
        features_df = features.complete_cases(
            features.features_from_totals(as_of_df, "as_of_date", keep=["as_of_date"])
        )
        scores_df = models.score_users(features_df, *self.saved_models).select(
            "user_id",
            "as_of_date",
            "frequency",
            "monetary",
            "recency_days",
            "churn_probability",
            "predicted_spend",
        )
        self.scores.add(scores_df, version)

    def result_sql(self) -> str:
        return f"SELECT * FROM {self.scores.as_sql()}"
