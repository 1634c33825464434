"""Helpers for loading and preparing query inputs."""

from pyspark.sql import SparkSession

from tillroll.plans.marts import build_relations
from tillroll.plans.training import FEATURE_MART, save_both_models
from tillroll.sources.sales import Sales
from tillroll.sources.shop import Shop
from tillroll.storage.warehouse import Warehouse


def read_sales(spark: SparkSession, source_dir: str) -> Sales:
    return Shop(spark, source_dir).sales()


def prepare_warehouse_with_marts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None, *mart_names: str
) -> Warehouse:
    """Rebuild the named marts and return the warehouse, creating a temporary one if none is given."""
    warehouse = warehouse or Warehouse.temporary(spark)
    build_relations(Shop(spark, source_dir), warehouse, list(mart_names))
    return warehouse


def prepare_warehouse_with_models(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    """Return the given warehouse unchanged, or create a temporary one with the feature mart and both saved models."""
    if warehouse is None:
        warehouse = prepare_warehouse_with_marts(spark, source_dir, None, FEATURE_MART)
        save_both_models(warehouse)
    return warehouse
