"""Apply a change data capture (CDC) feed to the order line snapshot.

Each line's state carries the version of the change that set it. Deleted lines are kept as tombstones, so a
late-arriving older change cannot restore them. This makes applying changes idempotent and order-independent.
"""

from pyspark.sql import DataFrame

from tillroll.functions.columns import named_exprs
from tillroll.functions.joins import join_dimension
from tillroll.sources.schemas import ORDER_ITEMS

CHANGE_VERSION_SQL = "struct(updated_at, update_id)"


def snapshot_states(order_items: DataFrame) -> DataFrame:
    """Return one state per distinct snapshot line, with a null version that any change supersedes."""
    return order_items.distinct().select(
        *named_exprs(
            update_id="bigint(NULL)",
            updated_at="CAST(NULL AS timestamp_ntz)",
            is_deleted="false",
        ),
        *ORDER_ITEMS,
    )


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each order line, breaking ties by highest update_id."""
    return (
        updates.groupBy("id")
        .agg(*named_exprs(latest=f"max_by(struct(*), {CHANGE_VERSION_SQL})"))
        .select("latest.*")
    )


def build_state_pruning_predicate(changes: DataFrame) -> str:
    """Build a SQL predicate for the states to compare with materialized changes, letting scans skip snapshot files.

    Snapshot states have a null update_id. If any change also has a null update_id, all states are compared.
    """
    return (
        "update_id IS NOT NULL"
        if changes.filter("update_id IS NULL").isEmpty()
        else "true"
    )


def filter_newer_changes(changes: DataFrame, states: DataFrame) -> DataFrame:
    """Keep the changes from ``get_latest_changes`` that are newer than their line's state, or whose line has no state."""
    current_versions = states.selectExpr("id", f"{CHANGE_VERSION_SQL} AS known_stamp")
    newer_changes = changes.join(current_versions, "id", "left").filter(
        f"known_stamp IS NULL OR known_stamp < {CHANGE_VERSION_SQL}"
    )
    return newer_changes.select(*changes.columns)


def get_active_lines(states: DataFrame) -> DataFrame:
    """Return the non-deleted order lines with the snapshot schema."""
    return states.filter("NOT is_deleted").select(*ORDER_ITEMS)


def apply_changes(order_items: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``get_latest_changes`` to the snapshot, returning one row per id."""
    unchanged = order_items.distinct().join(changes.select("id"), "id", "left_anti")
    return unchanged.unionByName(get_active_lines(changes))


def affected_users(order_items: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the users referenced by a changed line before or after the change. No other user's history is affected."""
    previous_users = join_dimension(
        order_items, changes.select("id"), "id", "left_semi"
    ).select("user_id")
    return (
        previous_users.unionByName(changes.select("user_id"))
        .filter("user_id IS NOT NULL")
        .distinct()
    )
