"""Build the staging view and the nine marts, all at once or stage by stage."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillroll.errors import SettingError
from tillroll.functions.columns import named_exprs, union_by_name
from tillroll.functions.vocabulary import get_low_cardinality_values
from tillroll.operators import (
    audit,
    baskets,
    cohorts,
    features,
    funnel,
    overview,
    rfm,
    staging,
)
from tillroll.parallel import parallel_map
from tillroll.sources.sales import Sales
from tillroll.sources.shop import ORDER_TABLES, Shop
from tillroll.storage.scratch import materialize, scratch_scope
from tillroll.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_VIEW = "stg_order_items"
# Maps each stage to its relations. Partial rebuilds select stages by name.
STAGES = {
    "01_staging": [STAGING_VIEW],
    "02_rfm": ["rfm_user_features"],
    "03_cohort": ["cohort_retention"],
    "04_funnel": ["purchase_funnel"],
    "05_basket": ["order_category_baskets", "category_pairs"],
    "06_ml_features": ["ml_churn_clv_features"],
    "07_overview_dims": [
        "country_distribution",
        "category_distribution",
        "monthly_active_users",
    ],
}
SALES_MARTS = {
    "rfm_user_features": rfm.segment_buyers,
    "cohort_retention": cohorts.cohort_retention,
    "order_category_baskets": baskets.order_category_baskets,
    "ml_churn_clv_features": features.ml_churn_clv_features,
    "country_distribution": overview.country_distribution,
    "category_distribution": overview.category_distribution,
    "monthly_active_users": overview.monthly_active_users,
}
# With at least this many sales marts, it is cheaper to scan and join the sources once and share the result.
MIN_MARTS_TO_MATERIALIZE = 4

# Returns the result of ``stored_basket_patterns``. Call it only after the basket mart is built.
PatternsProvider = Callable[[], DataFrame]


def build_relations(
    shop: Shop,
    warehouse: Warehouse,
    names: list[str],
    patterns: PatternsProvider | None = None,
) -> None:
    """Rebuild the named relations, submitting them in order and running independent ones in parallel.

    All sources and catalog names are validated before any write, and intermediate results are cleaned up
    on exit. ``category_pairs`` is derived from the basket mart's patterns; callers that want to reuse them
    can supply their own ``patterns`` provider.
    """
    sources = {
        table
        for name in names
        for table in (["web_events"] if name == "purchase_funnel" else ORDER_TABLES)
    }
    shop.tables(*sorted(sources))
    for name in names:
        (
            warehouse.check_view_name
            if name == STAGING_VIEW
            else warehouse.check_mart_name
        )(name)

    dependency_chains = {name: [name] for name in names}
    products = None
    if dependency_chains.keys() >= {"order_category_baskets", "category_pairs"}:
        dependency_chains["order_category_baskets"] += dependency_chains.pop(
            "category_pairs"
        )
        products = shop.table("products")
    patterns = patterns or partial(stored_basket_patterns, warehouse, products)

    with scratch_scope(shop.spark):
        sales = _load_sales_for_marts(shop, names)

        def build_chain(chain: list[str]) -> None:
            for name in chain:
                _build_relation(shop, sales, warehouse, name, patterns)
                log.info("Built %s", warehouse.catalog_name(name))

        parallel_map(shop.spark, build_chain, dependency_chains.values())


def build_marts(
    shop: Shop,
    warehouse: Warehouse,
    prefix: str = "",
    patterns: PatternsProvider | None = None,
) -> DataFrame:
    """Rebuild the stages whose name starts with ``prefix`` and return each relation's row count via the catalog."""
    stage_by_relation = {
        name: stage
        for stage, names in STAGES.items()
        if stage.startswith(prefix)
        for name in names
    }
    if not stage_by_relation:
        raise SettingError(
            f"No stage starts with {prefix!r}; the stages are {', '.join(STAGES)}."
        )
    build_relations(shop, warehouse, list(stage_by_relation), patterns)
    return union_by_name(
        shop.spark.table(warehouse.catalog_name(name)).agg(
            *named_exprs(
                stage=f"'{stage}'",
                relation=f"'{name}'",
                kind="'view'" if name == STAGING_VIEW else "'table'",
                row_count="count(*)",
            )
        )
        for name, stage in stage_by_relation.items()
    )


def stored_basket_patterns(
    warehouse: Warehouse, products: DataFrame | None = None
) -> DataFrame:
    """Compute the basket mart's patterns. Pass its source ``products`` to avoid scanning the mart for categories."""
    mart = warehouse.mart("order_category_baskets")
    categories = (
        None if products is None else get_low_cardinality_values(products, "category")
    )
    return baskets.basket_patterns(
        baskets.category_sets(
            mart, categories or get_low_cardinality_values(mart, "category")
        )
    )


def reconcile_marts(warehouse: Warehouse) -> DataFrame:
    """Reconcile revenue, buyers and monthly activity across the stored marts and report any mismatches."""
    totals = materialize(audit.mart_reconciliation(warehouse.mart))
    mismatches = [row.asDict() for row in totals.filter("NOT agrees").collect()]
    if mismatches:
        log.warning("The marts in %s disagree: %s", warehouse.root, mismatches)
    warehouse.report("mart_reconciliation", {"disagreements": mismatches})
    return totals


def _load_sales_for_marts(shop: Shop, names: list[str]) -> Sales | None:
    sales_mart_count = sum(name in SALES_MARTS for name in names)
    if not sales_mart_count:
        return None
    return (
        shop.sales().stored()
        if sales_mart_count >= MIN_MARTS_TO_MATERIALIZE
        else shop.sales()
    )


def _build_relation(
    shop: Shop,
    sales: Sales | None,
    warehouse: Warehouse,
    name: str,
    patterns: PatternsProvider,
) -> None:
    if name == STAGING_VIEW:
        sources = {table: shop.location(table).sql_name() for table in ORDER_TABLES}
        warehouse.replace_view(
            name, staging.build_staging_view_sql(shop.sales(), **sources)
        )
    elif name == "purchase_funnel":
        warehouse.replace_mart(name, funnel.purchase_funnel(shop.table("web_events")))
    elif name == "category_pairs":
        warehouse.replace_mart(name, baskets.category_pairs(patterns()))
    else:
        warehouse.replace_mart(name, SALES_MARTS[name](sales))
