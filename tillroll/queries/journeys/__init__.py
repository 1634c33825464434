"""Customer journey queries that combine clickstream events with orders."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import features, journeys, orders
from tillroll.sources.shop import Shop
from tillroll.storage.scratch import run_and_materialize
from tillroll.storage.warehouse import Warehouse


def browsing_features(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the browsing mart, which holds pre-cutoff recency and engagement for the users in the feature mart."""
    shop = Shop(spark, source_dir)
    sales = shop.sales()
    cutoff = features.cutoff_date(sales)
    buyers = sales.of_known_users(
        sales.before(cutoff).lines().select("user_id").distinct()
    )
    browsing = journeys.browsing_features(buyers, shop.table("web_events"), cutoff)
    return (warehouse or Warehouse.temporary(spark)).replace_mart(
        "browsing_features", browsing
    )


def order_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each order to its buyer's first-touch and last-touch channels within a 30-day lookback window."""
    shop = Shop(spark, source_dir)
    events = shop.table("web_events")
    return run_and_materialize(
        spark,
        lambda: journeys.order_attribution(orders.order_rollup(shop.sales()), events),
    )


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sessions with an add-to-cart event but no purchase, along with the user's next order."""
    shop = Shop(spark, source_dir)
    events = shop.table("web_events")
    return run_and_materialize(
        spark,
        lambda: journeys.abandoned_carts(events, orders.order_rollup(shop.sales())),
    )
