"""Streaming jobs, each run until all available source data has been processed.

With the same warehouse, a later call resumes from the checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.inputs import prepare_warehouse_with_models
from tillroll.sources.shop import Shop
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming.buyers import RfmMetricsStream, UserScoresStream
from tillroll.streaming.counts import (
    DailyFunnelStream,
    MonthlyActiveUsersStream,
    PurchaseFunnelStream,
)
from tillroll.streaming.job import StreamJob
from tillroll.streaming.lines import (
    CategoryPairsStream,
    OrderUpdatesStream,
    StagingStream,
)


def stream_stg_order_items(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain a deduplicated staging table, quarantining lines with no matching product or user."""
    return _run_available_now(StagingStream, spark, source_dir, warehouse)


def stream_purchase_funnel(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the funnel mart as click events arrive."""
    return _run_available_now(PurchaseFunnelStream, spark, source_dir, warehouse)


def stream_daily_funnel(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update daily traffic and funnel stage counts as click events arrive."""
    return _run_available_now(DailyFunnelStream, spark, source_dir, warehouse)


def stream_monthly_active_users(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the count of distinct buyers per month as order lines arrive."""
    return _run_available_now(MonthlyActiveUsersStream, spark, source_dir, warehouse)


def stream_rfm_metrics(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update each buyer's recency, frequency, spend and return rate as order lines arrive."""
    return _run_available_now(RfmMetricsStream, spark, source_dir, warehouse)


def stream_category_pairs(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update category co-purchase counts, handling orders whose lines arrive in different micro-batches."""
    return _run_available_now(CategoryPairsStream, spark, source_dir, warehouse)


def stream_order_updates(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the order line change feed and update buyer counts and revenue per category."""
    return _run_available_now(OrderUpdatesStream, spark, source_dir, warehouse)


def stream_user_scores(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rescore buyers as their order lines arrive. Train the models first if no warehouse is given."""
    return _run_available_now(
        UserScoresStream,
        spark,
        source_dir,
        prepare_warehouse_with_models(spark, source_dir, warehouse),
    )


def _run_available_now(
    job_class: type[StreamJob],
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None,
) -> DataFrame:
    return job_class(
        Shop(spark, source_dir), warehouse or Warehouse.temporary(spark)
    ).catch_up()
