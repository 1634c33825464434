"""Initial snapshot loads and incremental updates from the change feed."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.parallel import run_parallel
from tillroll.plans import incremental, marts
from tillroll.sources.shop import Shop
from tillroll.storage.warehouse import Warehouse


def merge_order_updates(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the order lines, then merge inserts, updates and deletes into them."""
    shop = Shop(spark, source_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    incremental.store_order_lines(shop, warehouse)
    return incremental.merge_order_updates(shop, warehouse)


def refresh_rfm_after_updates(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the RFM mart, refresh it for the changed lines, and report each buyer's previous segment."""
    shop, warehouse = Shop(spark, source_dir), warehouse or Warehouse.temporary(spark)
    _, impact = run_parallel(
        spark,
        lambda: incremental.store_rfm(shop, warehouse),
        lambda: incremental.compute_update_impact(shop),
    )
    return incremental.refresh_rfm(impact, warehouse)


def refresh_cohorts_after_updates(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the retention mart, refresh it for the changed lines, and report which cells were restated."""
    shop, warehouse = Shop(spark, source_dir), warehouse or Warehouse.temporary(spark)
    _, impact = run_parallel(
        spark,
        lambda: incremental.store_cohorts(shop, warehouse),
        lambda: incremental.compute_update_impact(shop),
    )
    return incremental.refresh_cohorts(impact, warehouse)


def refresh_warehouse_after_updates(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the change feed to the warehouse's view and all order marts. Build a warehouse first if none is given."""
    shop = Shop(spark, source_dir)
    if warehouse is None:
        warehouse = Warehouse.temporary(spark)
        run_parallel(
            spark,
            lambda: marts.build_marts(shop, warehouse),
            lambda: incremental.store_order_lines(shop, warehouse),
        )
    return incremental.refresh_warehouse(shop, warehouse)
