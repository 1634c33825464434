import pytest

from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    get_reference_rows,
)
from tests.reads import measure_records_read
from tests.shops import (
    append_source_file,
    change,
    make_order_item,
    make_messy_tables,
    write_source_tables,
)
from tillroll import Shop, Warehouse, cli
from tillroll.errors import MissingArtifactError
from tillroll.operators import updates
from tillroll.plans import incremental
from tillroll.queries.updates import (
    merge_order_updates,
    refresh_cohorts_after_updates,
    refresh_rfm_after_updates,
    refresh_warehouse_after_updates,
)


def write_merged_snapshot(source_dir: str, output_dir) -> str:
    """Write the messy dataset with all updates applied to its order items snapshot."""
    return write_source_tables(
        output_dir,
        **make_messy_tables()
        | {"order_items": get_reference_rows("current_order_lines", source_dir)},
    )


def test_merge_applies_latest_change_per_order_item(spark, tmp_path):
    def make_priced_item(item_id, price):
        return make_order_item(item_id, 1, 1, 1, "2024-01-01", price)

    change_feed = [
        change(1, "2024-02-02", make_priced_item(2, None)),
        change(2, "2024-02-01", make_priced_item(2, 7.0)),
        change(3, "2024-02-01", make_priced_item(3, 7.0)),
        change(4, "2024-02-01", make_priced_item(3, 7.0), deleted=True),
        change(5, "2024-02-01", make_priced_item(4, 7.0), deleted=True),
        change(6, "2024-02-02", make_priced_item(4, 8.0)),
        change(7, "1999-01-01", make_priced_item(5, 9.0)),
        change(8, "2024-02-01", make_priced_item(6, 7.0), deleted=True),
    ]
    snapshot = [make_priced_item(item_id, 1.0) for item_id in (1, 1, 2, 3, 4)]
    merged = merge_order_updates(
        spark,
        write_source_tables(
            tmp_path, order_items=snapshot, order_item_updates=change_feed * 2
        ),
    )
    assert_same_rows(
        merged.select("id", "sale_price"), [(1, 1), (2, None), (4, 8), (5, 9)]
    )


def test_merge_does_not_scan_stored_snapshot(spark, tmp_path, warehouse):
    snapshot = [
        make_order_item(item_id, 1, 1, 1, "2024-01-01") for item_id in range(5000)
    ]
    change_feed = [change(1, "2024-02-01", snapshot[17] | {"sale_price": 7.0})]
    shop = Shop(
        spark,
        write_source_tables(
            tmp_path, order_items=snapshot, order_item_updates=change_feed
        ),
    )
    incremental.store_order_lines(shop, warehouse)
    for _ in range(2):
        assert (
            0
            < measure_records_read(
                spark, lambda: incremental.merge_order_updates(shop, warehouse)
            )
            < 50
        )
    assert_same_rows(
        warehouse.table(incremental.LINES, ["id"])
        .read()
        .filter("sale_price = 7")
        .select("id"),
        [(17,)],
    )


@pytest.mark.parametrize("update_id, price", [(3, 7), (None, 10)])
def test_change_without_timestamp_needs_update_id_to_overwrite_snapshot_row(
    spark, tmp_path, update_id, price
):
    existing_item = make_order_item(1, 1, None, None, "2024-01-01")
    new_item = make_order_item(2, 1, None, None, "2024-01-01")
    change_feed = [
        item | {"update_id": update_id, "is_deleted": False, "sale_price": 7.0}
        for item in (existing_item, new_item)
    ]
    merged = merge_order_updates(
        spark,
        write_source_tables(
            tmp_path,
            order_items=[existing_item, existing_item],
            order_item_updates=change_feed * 2,
        ),
    )
    assert_same_rows(merged.select("id", "sale_price"), [(1, price), (2, 7)])


def test_repeated_incremental_updates_match_full_rebuild(spark, tmp_path):
    tables = make_messy_tables()
    change_feed = tables.pop("order_item_updates")
    source_dir = write_source_tables(tmp_path / "source", **tables)
    target_args = ["--target", str(tmp_path / "target"), "--namespace", "growing"]

    def run_and_reconcile(*args: str) -> None:
        assert cli.main([*args, "--source", source_dir, *target_args], spark) == 0
        assert cli.main(["reconcile_marts", *target_args], spark) == 0

    run_and_reconcile("build_marts")
    run_and_reconcile("store_snapshot")
    for batch in (change_feed[:200], change_feed[200:], []):
        append_source_file(source_dir, "order_item_updates", batch)
        run_and_reconcile(
            "apply_updates", "--output", str(tmp_path / f"changes{len(batch)}")
        )
    assert [
        row[2:] for row in spark.read.parquet(str(tmp_path / "changes0")).collect()
    ] == [(0, 0, 0)] * 8

    warehouse = Warehouse(spark, tmp_path / "target")
    lines_table = warehouse.table(incremental.LINES, ["id"])
    assert (
        lines_table.last_batch().isEmpty()
        and warehouse.mart_table("purchase_funnel").versions.next_number() == 1
    )
    assert_matches_reference_sql(
        updates.get_active_lines(lines_table.read()), "current_order_lines", source_dir
    )
    merged_dir = write_merged_snapshot(source_dir, tmp_path / "merged")
    for name in ["stg_order_items", *incremental.ORDER_MARTS]:
        assert_matches_reference_sql(spark.table(f"growing.{name}"), name, merged_dir)


def test_refresh_reports_change_counts_per_mart(spark, messy_dir, tmp_path):
    merged_dir = write_merged_snapshot(messy_dir, tmp_path)
    expected = []
    for name, key_columns in incremental.ORDER_MARTS.items():
        old, new = (
            {
                tuple(map(row.get, key_columns)): row
                for row in get_reference_rows(name, source_dir)
            }
            for source_dir in (messy_dir, merged_dir)
        )
        updated_count = sum(
            old[key] != pytest.approx(new[key], abs=1e-6)
            for key in old.keys() & new.keys()
        )
        expected.append(
            (
                name,
                len(new),
                len(new.keys() - old.keys()),
                updated_count,
                len(old.keys() - new.keys()),
            )
        )
    assert_same_rows(refresh_warehouse_after_updates(spark, messy_dir), expected)


def test_refreshing_affected_users_does_not_write_shared_marts(
    spark, messy_dir, warehouse
):
    refresh_rfm_after_updates(spark, messy_dir, warehouse)
    refresh_cohorts_after_updates(spark, messy_dir, warehouse)
    expected_rfm = [
        list(row.values())[:-1]
        for row in get_reference_rows("refreshed_rfm", messy_dir)
    ]
    assert_same_rows(warehouse.mart(incremental.RFM_MART), expected_rfm)
    expected_retention = [
        list(row.values())[:-2]
        for row in get_reference_rows("restated_cohorts", messy_dir)
        if row["active_users"]
    ]
    assert_same_rows(warehouse.mart(incremental.RETENTION_MART), expected_retention)
    second_refresh = incremental.refresh_cohorts(
        incremental.compute_update_impact(Shop(spark, messy_dir)), warehouse
    )
    assert second_refresh.filter("change_type != 'unchanged'").isEmpty()
    assert not any(
        warehouse.mart_table(name).exists() for name in incremental.ORDER_MARTS
    )


def test_merge_requires_stored_snapshot(spark, example_dir, warehouse):
    with pytest.raises(MissingArtifactError, match="run store_snapshot first"):
        incremental.merge_order_updates(Shop(spark, example_dir), warehouse)
