"""Purchase funnel analysis on clickstream events."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import funnel, rfm, sketches
from tillroll.queries.inputs import prepare_warehouse_with_marts
from tillroll.sources.shop import Shop
from tillroll.storage.warehouse import Warehouse


def session_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per session, with flags for the funnel stages it reached."""
    return funnel.session_flags(_read_events(spark, source_dir))


def purchase_funnel(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the funnel mart, which holds sessions per stage and conversion rates by traffic source and browser."""
    return prepare_warehouse_with_marts(
        spark, source_dir, warehouse, "purchase_funnel"
    ).mart("purchase_funnel")


def approx_purchase_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the funnel counts in a single pass, for very large clickstreams."""
    return sketches.approx_purchase_funnel(_read_events(spark, source_dir))


def funnel_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the funnel counts by traffic source across all browsers."""
    return funnel.funnel_by_source(
        funnel.purchase_funnel(_read_events(spark, source_dir))
    )


def funnel_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the overall four-stage funnel, with each stage's share of all sessions."""
    return funnel.funnel_stages(funnel.purchase_funnel(_read_events(spark, source_dir)))


def funnel_top_channels(
    spark: SparkSession, source_dir: str, count: int = 20
) -> DataFrame:
    """Return the top traffic source and browser combinations by session count."""
    return funnel.funnel_top_channels(
        funnel.purchase_funnel(_read_events(spark, source_dir)), count
    )


def daily_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate events and funnel stages by day and traffic source."""
    return funnel.daily_funnel(_read_events(spark, source_dir))


def ordered_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the strict funnel (view, cart and purchase in chronological order) and the time to conversion."""
    return funnel.ordered_funnel(_read_events(spark, source_dir))


def funnel_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute session conversion by RFM segment."""
    shop = Shop(spark, source_dir)
    return funnel.funnel_by_segment(
        shop.table("web_events"), rfm.segment_buyers(shop.sales())
    )


def _read_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return Shop(spark, source_dir).table("web_events")
