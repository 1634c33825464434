"""Margin and fulfilment queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import operations
from tillroll.queries.inputs import read_sales
from tillroll.storage.scratch import run_and_materialize


def margin_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up margin (revenue net of returns and product cost) from brand level to the shop total."""
    return operations.margin_rollup(read_sales(spark, source_dir))


def fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute shipping, delivery and return durations by order month and country."""
    return run_and_materialize(
        spark, lambda: operations.fulfilment_times(read_sales(spark, source_dir))
    )
