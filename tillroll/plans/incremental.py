"""Incrementally update stored order lines and marts from the change feed.

The ``store_*`` jobs run once per snapshot and save a baseline. The other jobs derive their result from that
baseline and the full feed, so they are idempotent and can be rerun as the feed grows without double counting.

Only ``refresh_warehouse`` modifies the shared marts, and it updates all of them to keep them consistent. The RFM and
retention refreshes recompute only the affected users and write to separate marts.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillroll.errors import MissingArtifactError
from tillroll.functions.columns import named_exprs, union_by_name
from tillroll.functions.joins import join_dimension
from tillroll.operators import audit, cohorts, rfm, updates
from tillroll.plans import marts
from tillroll.sources.sales import Sales
from tillroll.sources.shop import Shop
from tillroll.storage.scratch import Scratch, materialize, scratch_scope
from tillroll.storage.warehouse import Warehouse

LINES = "order_lines"
CURRENT_LINES = "current_order_lines"
RFM_MART = "incremental_rfm_user_features"
RETENTION_MART = "incremental_cohort_retention"
RFM_TOTALS = "snapshot_rfm_totals"
RFM_SEGMENTS = "snapshot_rfm_segments"
COHORT_CELLS = "snapshot_cohort_cells"
# Marts derived from order lines, mapped to their key columns.
ORDER_MARTS = {
    "rfm_user_features": ["user_id"],
    "cohort_retention": cohorts.COHORT_CELL_KEY,
    "order_category_baskets": ["order_id", "category"],
    "category_pairs": ["category_a", "category_b"],
    "ml_churn_clv_features": ["user_id"],
    "country_distribution": ["country"],
    "category_distribution": ["category"],
    "monthly_active_users": ["month"],
}


class UpdateImpact(NamedTuple):
    """The users affected by the change feed, and all of their sales before and after it is applied."""

    users: DataFrame
    before: Sales
    after: Sales


def store_order_lines(shop: Shop, warehouse: Warehouse) -> None:
    """Write the snapshot to the order lines table, one row per id."""
    warehouse.table(LINES, ["id"]).replace(
        updates.snapshot_states(shop.table("order_items"))
    )


def merge_order_updates(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Merge inserts, updates and deletes into the order lines table in one step, writing only the changed lines."""
    table = warehouse.table(LINES, ["id"])
    if not table.exists():
        raise _missing_baseline_error(warehouse, LINES)
    with Scratch(shop.spark) as scratch:
        changes = scratch.keep(
            updates.get_latest_changes(shop.table("order_item_updates"))
        )
        pruning_predicate = updates.build_state_pruning_predicate(changes)
        current_states = table.read(
            only=lambda states: states.filter(pruning_predicate).join(
                changes.select("id"), "id", "left_semi"
            )
        )
        table.add(updates.filter_newer_changes(changes, current_states))
    return updates.get_active_lines(table.read())


def refresh_warehouse(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Merge the feed into the stored lines, rebuild the staging view and all order marts from them, and reconcile.

    Returns the change counts for each mart. The snapshot is stored first if the order lines table does not exist.
    """
    previous_marts = {name: warehouse.mart(name) for name in ORDER_MARTS}
    if not warehouse.table(LINES).exists():
        store_order_lines(shop, warehouse)
    current_table = warehouse.table(CURRENT_LINES)
    current_table.replace(merge_order_updates(shop, warehouse))
    updated_shop = shop.relisted(order_items=current_table.versions.latest_path())
    marts.build_relations(updated_shop, warehouse, [marts.STAGING_VIEW, *ORDER_MARTS])
    with scratch_scope(shop.spark):
        marts.reconcile_marts(warehouse)
    return union_by_name(
        audit.count_mart_changes(
            previous_marts[name], warehouse.mart(name), key_cols
        ).selectExpr(f"'{name}' AS mart", "*")
        for name, key_cols in ORDER_MARTS.items()
    )


def store_rfm(shop: Shop, warehouse: Warehouse) -> None:
    """Store the RFM mart for the deduplicated snapshot, along with its baseline totals and segments."""
    sales = shop.sales()
    totals = warehouse.table(RFM_TOTALS)
    totals.replace(rfm.rfm_totals(sales.with_items(sales.order_items.distinct())))
    mart = warehouse.replace_mart(
        RFM_MART, rfm.rfm_user_features(rfm.rfm_metrics(totals.read()))
    )
    warehouse.table(RFM_SEGMENTS).replace(
        mart.selectExpr("user_id", "user_segment AS previous_segment")
    )


def refresh_rfm(impact: UpdateImpact, warehouse: Warehouse) -> DataFrame:
    """Refresh the RFM mart to match a full rebuild, and return it with each buyer's snapshot segment.

    Only affected users are re-aggregated. Recency and ntile scores are relative, so they are recomputed for all buyers.
    """
    unaffected = _read_baseline(warehouse, RFM_TOTALS).join(
        impact.users, "user_id", "left_anti"
    )
    totals = materialize(unaffected.unionByName(rfm.rfm_totals(impact.after)))
    mart = warehouse.replace_mart(
        RFM_MART, rfm.rfm_user_features(rfm.rfm_metrics(totals))
    )
    return mart.join(_read_baseline(warehouse, RFM_SEGMENTS), "user_id", "left")


def store_cohorts(shop: Shop, warehouse: Warehouse) -> None:
    """Store the retention mart for the snapshot, along with its baseline active user counts."""
    cells = warehouse.table(COHORT_CELLS)
    cells.replace(cohorts.active_users_per_cell(shop.sales()))
    warehouse.replace_mart(RETENTION_MART, cohorts.with_retention_rates(cells.read()))


def refresh_cohorts(impact: UpdateImpact, warehouse: Warehouse) -> DataFrame:
    """Insert, update and delete cells of the retention mart, and return each cell with its change type.

    The affected users' previous counts are subtracted from the baseline and their current counts are added.
    """
    retractions = cohorts.active_users_per_cell(impact.before).selectExpr(
        *cohorts.COHORT_CELL_KEY, "-active_users AS active_users"
    )
    cells = (
        union_by_name(
            [
                _read_baseline(warehouse, COHORT_CELLS),
                retractions,
                cohorts.active_users_per_cell(impact.after),
            ]
        )
        .groupBy(*cohorts.COHORT_CELL_KEY)
        .agg(*named_exprs(active_users="sum(active_users)"))
        .filter("active_users > 0")
    )
    previous_mart = warehouse.mart(RETENTION_MART)
    restated = materialize(
        cohorts.restatements(previous_mart, cohorts.with_retention_rates(cells))
    )
    warehouse.replace_mart(
        RETENTION_MART,
        restated.filter("change_type != 'deleted'").select(*previous_mart.columns),
    )
    return restated


def compute_update_impact(shop: Shop) -> UpdateImpact:
    """Find the affected users and materialize their order lines, in two scans of the snapshot."""
    sales = shop.sales()
    changes = materialize(updates.get_latest_changes(shop.table("order_item_updates")))
    users = materialize(updates.affected_users(sales.order_items, changes))
    user_lines = materialize(
        join_dimension(
            sales.order_items, users, "user_id", "left_semi", spread_by=["id"]
        )
    )
    return UpdateImpact(
        users,
        sales.with_items(user_lines),
        sales.with_items(updates.apply_changes(user_lines, changes)),
    )


def _read_baseline(warehouse: Warehouse, name: str) -> DataFrame:
    table = warehouse.table(name)
    if not table.exists():
        raise _missing_baseline_error(warehouse, name)
    return table.read()


def _missing_baseline_error(warehouse: Warehouse, name: str) -> MissingArtifactError:
    return MissingArtifactError(
        f"The table {name} is not in {warehouse.root}; run store_snapshot first."
    )
