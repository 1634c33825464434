"""RFM metrics, scores, segments and related reports."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import features, orders, rfm, segments
from tillroll.parallel import run_parallel
from tillroll.plans.extracts import write_extract
from tillroll.queries.inputs import read_sales, prepare_warehouse_with_marts
from tillroll.storage.scratch import materialize
from tillroll.storage.warehouse import Warehouse


def rfm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each buyer's order count, spend, recency, tenure and return rate."""
    return rfm.buyer_metrics(read_sales(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str, num_tiles: int = 5) -> DataFrame:
    """Return the RFM metrics with their exact quantile scores (quintiles by default)."""
    return rfm.rfm_scores(rfm_metrics(spark, source_dir), num_tiles)


def approx_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, so that tied buyers get the same score."""
    return rfm.approx_rfm_scores(rfm_metrics(spark, source_dir))


def rfm_user_features(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the RFM mart: metrics, quintile scores and one of five segments for each buyer."""
    return prepare_warehouse_with_marts(
        spark, source_dir, warehouse, "rfm_user_features"
    ).mart("rfm_user_features")


def rfm_user_detail(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    country: str | None = None,
) -> DataFrame:
    """Write the scatter plot extract: each buyer's metrics, segment and standardised country name."""
    sales = read_sales(spark, source_dir)
    detail = segments.rfm_user_detail(rfm.segment_buyers(sales), sales.users, country)
    return write_extract(
        warehouse or Warehouse.temporary(spark), "rfm_user_detail", detail
    )


def rfm_quadrants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each buyer to a quadrant, split at the median order count and the median spend."""
    return rfm.rfm_quadrants(rfm.rfm_totals(read_sales(spark, source_dir)))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the size, spend and return rate of each of the five segments."""
    return segments.segment_summary(rfm.segment_buyers(read_sales(spark, source_dir)))


def country_segment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the segment breakdown for each country."""
    sales = read_sales(spark, source_dir)
    detail = segments.rfm_user_detail(rfm.segment_buyers(sales), sales.users)
    return segments.country_segment_mix(
        materialize(detail.select("country", "user_segment", "frequency", "monetary"))
    )


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise buyer transitions between segments over the last 90 days."""
    sales = read_sales(spark, source_dir)
    previous_segments, current_segments = run_parallel(
        spark,
        lambda: rfm.segment_buyers(sales.before(features.cutoff_date(sales))),
        lambda: rfm.segment_buyers(sales),
    )
    return segments.segment_migration(previous_segments, current_segments)


def churn_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report subsequent churn and spend for each segment as assigned 90 days ago."""
    sales = read_sales(spark, source_dir)
    cutoff = features.cutoff_date(sales)
    post_cutoff_spend = orders.spend_per_user(sales.since(cutoff), "spend")
    return segments.churn_by_segment(
        rfm.segment_buyers(sales.before(cutoff)), post_cutoff_spend
    )
