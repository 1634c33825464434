"""Overview KPIs and their breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import features, overview, rfm, sketches
from tillroll.parallel import parallel_map, run_parallel
from tillroll.plans import extracts
from tillroll.queries.inputs import read_sales, prepare_warehouse_with_marts
from tillroll.storage.scratch import materialize
from tillroll.storage.warehouse import Warehouse


def country_distribution(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the mart of buyer counts and gross merchandise value per country."""
    return prepare_warehouse_with_marts(
        spark, source_dir, warehouse, "country_distribution"
    ).mart("country_distribution")


def category_distribution(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the mart of buyer counts and gross merchandise value per product category."""
    return prepare_warehouse_with_marts(
        spark, source_dir, warehouse, "category_distribution"
    ).mart("category_distribution")


def monthly_active_users(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the mart of distinct buyer counts per calendar month."""
    return prepare_warehouse_with_marts(
        spark, source_dir, warehouse, "monthly_active_users"
    ).mart("monthly_active_users")


def approx_buyer_counts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store mergeable sketches of the buyers, and estimate every roll-up of month, country and category from them."""
    sketch_table = (warehouse or Warehouse.temporary(spark)).table("buyer_sketches")
    sketch_table.replace(sketches.buyer_sketches(read_sales(spark, source_dir)))
    return sketches.approx_buyer_counts(sketch_table.read())


def country_gmv_map(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the map extract: buyer counts and gross merchandise value per standardised country name."""
    countries = extracts.country_map(
        overview.country_distribution(read_sales(spark, source_dir))
    )
    return extracts.write_extract(
        warehouse or Warehouse.temporary(spark), "country_gmv_map", countries
    )


def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row with buyer count, gross merchandise value, average order value and mean return rate."""
    # None of the KPIs uses recency, so skip the scan for the reference date.
    return overview.overview_kpis(
        rfm.compute_metrics(rfm.rfm_totals(read_sales(spark, source_dir)), today=None)
    )


def top_n_plus_other(spark: SparkSession, source_dir: str, top_n: int = 9) -> DataFrame:
    """Return the top countries and categories by buyer count, aggregating the rest of each into one row."""
    sales = read_sales(spark, source_dir)
    distributions = [
        overview.country_distribution(sales),
        overview.category_distribution(sales),
    ]
    buyer_counts = parallel_map(
        spark, lambda df: materialize(df.drop("gmv")), distributions
    )
    return overview.top_countries_and_categories(*buyer_counts, top_n)


def retained_vs_churned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the prior order frequency and spend of retained and churned users."""
    return overview.retained_vs_churned(
        features.ml_churn_clv_features(read_sales(spark, source_dir))
    )


def insight_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row with churn rate, spread of segment return rates, mean frequency and the top country."""
    sales = read_sales(spark, source_dir)
    buyers, labelled_users = run_parallel(
        spark,
        lambda: rfm.segment_buyers(sales),
        lambda: features.ml_churn_clv_features(sales),
    )
    return overview.insight_summary(
        buyers, labelled_users, overview.country_distribution(sales)
    )
