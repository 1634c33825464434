"""End-to-end jobs that build and validate the warehouse. Each returns a summary of its output."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audit
from tillroll.plans import extracts, marts, reports
from tillroll.plans import full_refresh as refresh
from tillroll.queries.inputs import prepare_warehouse_with_marts
from tillroll.sources.shop import ORDER_TABLES, Shop
from tillroll.storage.warehouse import Warehouse


def build_marts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the staging view and all nine marts in one namespace."""
    return marts.build_marts(
        Shop(spark, source_dir), warehouse or Warehouse.temporary(spark)
    ).drop("stage")


def rebuild_mart_stage(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    prefix: str = "05",
) -> DataFrame:
    """Rebuild only the stages whose name starts with ``prefix`` (the basket marts by default)."""
    return marts.build_marts(
        Shop(spark, source_dir), warehouse or Warehouse.temporary(spark), prefix
    ).drop("kind")


def export_bi_extracts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the four CSV extracts for the map, scatter, cohort and affinity charts."""
    shop = Shop(spark, source_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    marts.build_relations(shop, warehouse, extracts.REQUIRED_MARTS)
    return extracts.export_bi_extracts(shop, warehouse)


def full_refresh(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the full pipeline from the source tables to marts, saved models, basket rules and extracts."""
    return refresh.full_refresh(
        Shop(spark, source_dir), warehouse or Warehouse.temporary(spark)
    )


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the source schemas and count the rows that marts and models would drop, duplicate or split."""
    return audit.source_audit(
        *Shop(spark, source_dir).tables(*ORDER_TABLES, "web_events")
    )


def mart_reconciliation(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile revenue, buyers and monthly activity across the stored marts."""
    return marts.reconcile_marts(
        prepare_warehouse_with_marts(
            spark, source_dir, warehouse, *audit.RECONCILED_MARTS
        )
    )


def dashboard_reports(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the nine dashboard reports in long format, building their marts first if no warehouse is given."""
    if warehouse is None:
        warehouse = Warehouse.temporary(spark)
        marts.build_marts(Shop(spark, source_dir), warehouse)
    return reports.dashboard_reports(warehouse)
