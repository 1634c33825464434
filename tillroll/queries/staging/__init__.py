"""Staging queries for order lines and orders."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import orders, staging
from tillroll.plans.marts import STAGING_VIEW
from tillroll.queries.inputs import read_sales
from tillroll.sources.shop import ORDER_TABLES, Shop


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines enriched with product and buyer attributes, and register them as a temporary view."""
    lines = staging.stg_order_items(*Shop(spark, source_dir).tables(*ORDER_TABLES))
    lines.createOrReplaceTempView(STAGING_VIEW)
    return lines


def valid_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged lines that count as sales: those with a status other than Cancelled."""
    return staging.valid_order_lines(read_sales(spark, source_dir))


def order_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate order lines to orders, since the source has no order header table."""
    return orders.order_rollup(read_sales(spark, source_dir))
