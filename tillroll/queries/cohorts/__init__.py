"""Monthly cohorts of first-time buyers."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cohorts
from tillroll.queries.inputs import read_sales, prepare_warehouse_with_marts
from tillroll.storage.scratch import materialize
from tillroll.storage.warehouse import Warehouse


def cohort_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count first-time buyers per month."""
    return cohorts.cohort_sizes(read_sales(spark, source_dir))


def cohort_retention(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the retention mart, which holds the share of each cohort that purchases in each subsequent month."""
    return prepare_warehouse_with_marts(
        spark, source_dir, warehouse, "cohort_retention"
    ).mart("cohort_retention")


def cohort_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the retention heatmap, with one row per cohort and one array element per month offset."""
    return cohorts.cohort_matrix(
        materialize(cohorts.cohort_retention(read_sales(spark, source_dir)))
    )


def cohort_value_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute retention and realized lifetime value by cohort and acquisition channel."""
    return cohorts.cohort_value_by_channel(read_sales(spark, source_dir))


def churn_rate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the 90-day churn rate and spend per user as of the start of each past month."""
    return cohorts.churn_rate_history(read_sales(spark, source_dir))


def first_order_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute overall and 30-day first-order conversion by sign-up month and channel."""
    return cohorts.first_order_conversion(read_sales(spark, source_dir))


def second_order_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the repeat purchase curve by time from first to second order."""
    return cohorts.second_order_curve(read_sales(spark, source_dir))
