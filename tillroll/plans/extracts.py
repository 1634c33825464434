"""CSV extracts for BI tools, one per chart: a map, a scatter plot and two heat maps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, lit

from tillroll.errors import MissingArtifactError
from tillroll.functions.columns import union_by_name
from tillroll.operators import baskets, cohorts, overview, segments
from tillroll.parallel import parallel_map
from tillroll.plans.marts import stored_basket_patterns
from tillroll.sources.shop import Shop
from tillroll.storage.csv_files import is_complete, read_csv, read_header, write_csv
from tillroll.storage.scratch import materialize, scratch_scope
from tillroll.storage.warehouse import Warehouse

SCHEMAS = {
    "country_gmv_map": "country string, users bigint, gmv double",
    "rfm_user_detail": (
        "user_id bigint, country string, frequency bigint, monetary double, recency_days bigint,"
        " tenure_days bigint, return_rate double, user_segment string"
    ),
    "cohort_retention": (
        "cohort_month date, months_since_signup bigint, active_users bigint, cohort_users bigint, retention_rate double"
    ),
    "category_affinity_matrix": "category_a string, category_b string, co_purchase_orders bigint, lift double",
}
REQUIRED_MARTS = [
    "country_distribution",
    "rfm_user_features",
    "cohort_retention",
    "order_category_baskets",
    "category_pairs",
]


def write_extract(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite one extract and read it back with the declared schema."""
    write_csv(df, warehouse.extract(name))
    return read_extract(warehouse, name)


def read_extract(warehouse: Warehouse, name: str) -> DataFrame:
    if not is_complete(warehouse.extract(name)):
        raise MissingArtifactError(
            f"The extract {name} is not in {warehouse.root}; run export_bi_extracts first."
        )
    return read_csv(warehouse.extract(name), SCHEMAS[name])


def country_map(countries: DataFrame) -> DataFrame:
    """Build the country map extract, sorted by descending user count."""
    return overview.country_gmv_map(countries).orderBy(desc("users"), "country")


def export_bi_extracts(
    shop: Shop, warehouse: Warehouse, patterns: DataFrame | None = None
) -> DataFrame:
    """Overwrite all four extracts from the current marts and return the header and row count of each.

    Pass ``patterns`` if the ``stored_basket_patterns`` are already materialized.
    """

    def build_affinity_matrix() -> DataFrame:
        basket_patterns = (
            stored_basket_patterns(warehouse) if patterns is None else patterns
        )
        support = materialize(baskets.category_support(basket_patterns))
        return baskets.category_affinity_matrix(
            warehouse.mart("category_pairs"), support
        )

    extract_builders = {
        "country_gmv_map": lambda: country_map(warehouse.mart("country_distribution")),
        "rfm_user_detail": lambda: segments.rfm_user_detail(
            warehouse.mart("rfm_user_features"), shop.table("users")
        ),
        "cohort_retention": lambda: warehouse.mart("cohort_retention").orderBy(
            *cohorts.COHORT_CELL_KEY
        ),
        "category_affinity_matrix": build_affinity_matrix,
    }

    def export(name: str) -> DataFrame:
        records = write_extract(warehouse, name, extract_builders[name]())
        header = ",".join(read_header(warehouse.extract(name)))
        return records.agg(
            lit(name).alias("extract_name"),
            lit(header).alias("header"),
            count("*").alias("row_count"),
        )

    with scratch_scope(shop.spark):
        return union_by_name(parallel_map(shop.spark, export, SCHEMAS))
