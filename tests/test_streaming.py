"""Tests that streams match the batch results after out-of-order input, mid-batch failures and restarts."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.background import cases_in_background
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.reads import get_job_group_records_read
from tests.settings import LARGE_DATA_CONF, settings
from tests.shops import (
    append_source_file,
    change,
    create_df,
    make_order_item,
    make_messy_tables,
    write_source_tables,
)
from tillroll import Shop, Warehouse, cli
from tillroll.errors import MissingArtifactError
from tillroll.operators import features, models, orders
from tillroll.plans import training
from tillroll.queries.inputs import prepare_warehouse_with_marts
from tillroll.storage import table as table_module
from tillroll.storage.table import LAYERS_PER_MERGE
from tillroll.streaming import STREAMS
from tillroll.streaming.accounts import UserLookup

# Stream name -> (source table, table whose write is interrupted, reference query for the result).
CASES = {
    "stg_order_items": ("order_items", "quarantine", "distinct_staged_lines"),
    "purchase_funnel": ("web_events", "totals", "purchase_funnel"),
    "daily_funnel": ("web_events", "totals", "daily_funnel"),
    "monthly_active_users": ("order_items", "totals", "monthly_active_users"),
    "rfm_metrics": ("order_items", "buyers", "rfm_metrics"),
    "category_pairs": ("order_items", "pairs", "category_pairs"),
    "order_updates": ("order_item_updates", "categories", "current_category_totals"),
}


def stop(*_, **__):
    raise RuntimeError("stopped on purpose")


def run_with_interruptions(
    spark, base_dir, warehouse, name: str, source: str, interrupted_table: str
):
    """Stream the messy dataset as three files, failing the second batch midway and again just before its commit."""
    tables = make_messy_tables()
    rows = tables.pop(source)
    source_dir = write_source_tables(base_dir, **tables, **{source: rows[0::3]})
    append_source_file(source_dir, source, rows[1::3])

    def create_job():
        return STREAMS[name](Shop(spark, source_dir), warehouse, files_per_batch=1)

    for fail_mid_batch in (True, False):
        job = create_job()

        def apply_and_fail(
            batch,
            version,
            scratch,
            job=job,
            apply=job.apply,
            fail_mid_batch=fail_mid_batch,
        ):
            if version == 2 and fail_mid_batch:
                getattr(job, interrupted_table).versions.publish = stop
            apply(batch, version, scratch)
            if version == 2:
                stop()

        job.apply = apply_and_fail
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job.catch_up()

    append_source_file(source_dir, source, rows[2::3])
    job = create_job()
    job.catch_up()
    return job, source_dir


@pytest.fixture(scope="module")
def resumed_streams(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def check_stream(name: str) -> None:
        source, interrupted_table, reference_query = CASES[name]
        warehouse = Warehouse.temporary(spark)
        job, source_dir = run_with_interruptions(
            spark, base_dir / name, warehouse, name, source, interrupted_table
        )
        assert_matches_reference_sql(job.result(), reference_query, source_dir)
        assert_matches_reference_sql(
            spark.table(warehouse.catalog_name(f"stream_{name}")),
            reference_query,
            source_dir,
        )
        if name == "stg_order_items":
            output_ids_df = (
                job.result()
                .select("order_item_id")
                .union(job.quarantine.read().select("id"))
            )
            assert_same_rows(
                output_ids_df, job.shop.table("order_items").select("id").distinct()
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table_module, "LAYERS_PER_MERGE", 3)
        with cases_in_background(request, check_stream) as futures:
            yield futures


@pytest.mark.parametrize("name", CASES)
def test_stream_is_exactly_once_across_restarts(resumed_streams, name):
    resumed_streams[(name,)].result()


def test_streaming_scores_match_batch_scores(spark, tmp_path, messy_dir):
    warehouse = prepare_warehouse_with_marts(
        spark, messy_dir, None, training.FEATURE_MART
    )
    training.save_both_models(warehouse, models.Boosting(trees=3, min_leaf_users=5))
    job, _ = run_with_interruptions(
        spark, tmp_path, warehouse, "user_scores", "order_items", "scores"
    )

    assert_matches_reference_sql(
        job.result().drop("churn_probability", "predicted_spend"),
        "live_score_inputs",
        messy_dir,
    )
    totals_df = orders.buyer_totals(
        Shop(spark, messy_dir).sales(), *features.DEMOGRAPHICS
    )
    as_of_df = totals_df.selectExpr("*", "last_line_date + 1 AS as_of_date")
    features_df = features.features_from_totals(
        as_of_df, "as_of_date", keep=["as_of_date"]
    )
    batch_scores_df = models.score_users(features_df, *job.saved_models).filter(
        "scored"
    )
    assert_same_rows(job.result(), batch_scores_df.select(*job.result().columns))


def test_scoring_does_not_start_without_models(spark, example_dir, warehouse):
    with pytest.raises(MissingArtifactError, match="train_churn_model"):
        STREAMS["user_scores"](Shop(spark, example_dir), warehouse).start()


def test_late_arriving_first_line_backdates_order(spark, tmp_path, warehouse):
    initial_lines = [
        make_order_item(1, 1, 1, 1, "2024-01-01"),
        make_order_item(2, 2, 1, 1, "2024-01-31"),
    ]
    source_dir = write_source_tables(
        tmp_path, order_items=initial_lines, products=[{"id": 1}], users=[{"id": 1}]
    )
    job = STREAMS["rfm_metrics"](Shop(spark, source_dir), warehouse)
    query = job.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert_same_rows(job.result(), [(1, 2, 20, 0, 30, 0)])
        append_source_file(
            source_dir, "order_items", [make_order_item(3, 2, 1, 1, "2024-01-11")]
        )
        query.processAllAvailable()
        assert_same_rows(job.result(), [(1, 2, 30, 20, 10, 0)])
    finally:
        query.stop()


@pytest.mark.parametrize(
    "name", ["rfm_metrics", "monthly_active_users", "category_pairs", "order_updates"]
)
def test_users_added_mid_stream_are_counted(spark, tmp_path, warehouse, name):
    def make_order(user_id: int) -> list[dict]:
        lines = [
            make_order_item(
                10 * user_id + product_id, user_id, user_id, product_id, "2024-01-01"
            )
            for product_id in (1, 2)
        ]
        return [change(line["id"], "2024-01-02", line) for line in lines]

    source, _, reference_query = CASES[name]
    products = [{"id": 1, "category": "A"}, {"id": 2, "category": "B"}]
    source_dir = write_source_tables(
        tmp_path,
        products=products,
        users=[{"id": 1}],
        **{source: make_order(1) + make_order(2)},
    )
    query = STREAMS[name](Shop(spark, source_dir), warehouse).start(
        every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_source_file(source_dir, "users", [{"id": 2}, {"id": 3}])
        append_source_file(source_dir, source, make_order(3))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_reference_sql(
        spark.table(warehouse.catalog_name(f"stream_{name}")),
        reference_query,
        source_dir,
    )


def test_buyers_of_product_added_mid_stream_count_as_active(spark, tmp_path, warehouse):
    users = [{"id": 1}, {"id": 2}]
    initial_lines = [make_order_item(1, 1, 1, 1, "2024-01-01")]
    source_dir = write_source_tables(
        tmp_path, products=[{"id": 1}], users=users, order_items=initial_lines
    )
    job = STREAMS["monthly_active_users"](Shop(spark, source_dir), warehouse)
    query = job.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        append_source_file(source_dir, "products", [{"id": 2}])
        append_source_file(
            source_dir,
            "order_items",
            [
                make_order_item(2, 2, 1, 2, "2024-01-02"),
                make_order_item(3, 3, 2, 2, "2024-01-03"),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [(date(2024, 1, 1), 2)])


def test_staging_releases_quarantined_lines_for_user_added_mid_stream(
    spark, tmp_path, warehouse
):
    initial_lines = [
        make_order_item(1, 1, 5, 1, "2024-01-01"),
        make_order_item(3, 3, 6, 1, "2024-01-01"),
        make_order_item(4, 1, 5, 9, "2024-01-01"),
    ]
    source_dir = write_source_tables(
        tmp_path, products=[{"id": 1}], order_items=initial_lines
    )
    job = STREAMS["stg_order_items"](Shop(spark, source_dir), warehouse)
    query = job.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        append_source_file(source_dir, "users", [{"id": 5, "city": "Lima"}])
        append_source_file(
            source_dir,
            "order_items",
            [make_order_item(2, 2, 5, 1, "2024-01-02"), initial_lines[0]],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result().select("order_item_id", "city"), [(1, "Lima"), (2, "Lima")]
    )
    assert_same_rows(
        job.quarantine.read().select("id", "unknown_user"), [(3, True), (4, False)]
    )


def test_line_is_not_lost_when_stream_fails_after_quarantine_release(
    spark, tmp_path, warehouse
):
    source_dir = write_source_tables(
        tmp_path,
        products=[{"id": 1}],
        order_items=[make_order_item(1, 1, 5, 1, "2024-01-01")],
    )
    job = STREAMS["stg_order_items"](Shop(spark, source_dir), warehouse)
    job.catch_up()
    append_source_file(source_dir, "users", [{"id": 5}])
    append_source_file(
        source_dir, "order_items", [make_order_item(2, 2, 6, 1, "2024-01-02")]
    )
    job.staged.versions.publish = stop
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up()

    resumed_job = STREAMS["stg_order_items"](Shop(spark, source_dir), warehouse)
    assert_same_rows(resumed_job.catch_up().select("order_item_id"), [(1,)])
    assert_same_rows(resumed_job.quarantine.read().select("id"), [(2,)])


def test_user_lookup_picks_up_new_and_rewritten_files(spark, tmp_path, warehouse):
    source_dir = write_source_tables(tmp_path / "a shop", users=[{"id": 1}])
    user_lookup = UserLookup(warehouse.stream("test"))

    def admit_users(version: int, *user_ids: int) -> list[int]:
        df = create_df(spark, [(user_id,) for user_id in user_ids], "user_id bigint")
        return sorted(
            row.user_id
            for row in user_lookup.admit(Shop(spark, source_dir), df, version).collect()
        )

    assert admit_users(1, 1, 2, 3) == [1]
    append_source_file(source_dir, "users", [{"id": 2}])
    assert admit_users(1, 1, 2, 3) == [1], "a repeated batch keeps its decision"
    assert admit_users(2, 1) == [1, 2] and user_lookup.users.last_batch().count() == 1
    rewritten_dir = write_source_tables(
        tmp_path / "rewritten", users=[{"id": 3}, {"id": 4}]
    )
    shutil.copy(
        Path(rewritten_dir) / "users.parquet" / "part-001.parquet",
        Path(source_dir) / "users.parquet",
    )
    assert admit_users(3, 1) == [3] and admit_users(4) == []


def get_stream_records_read(spark, query) -> int:
    """Return the number of records scanned by a completed streaming query."""
    return get_job_group_records_read(spark, query.runId)


def test_staging_looks_up_users_once_per_batch(spark, tmp_path, warehouse):
    batch_size = 20_000
    users = [{"id": user_id} for user_id in range(1500)]
    source_dir = write_source_tables(tmp_path, products=[{"id": 1}], users=users)
    job = STREAMS["stg_order_items"](Shop(spark, source_dir), warehouse)
    read_amplification = []
    for line_ids in (range(batch_size), range(batch_size, 2 * batch_size)):
        lines = [
            make_order_item(i, i, i % len(users) if i % 5 else 7, 1, "2024-01-01")
            for i in line_ids
        ]
        append_source_file(source_dir, "order_items", lines)
        with settings(spark, LARGE_DATA_CONF):
            query = job.start()
            query.awaitTermination()
        read_amplification.append(get_stream_records_read(spark, query) / batch_size)
    assert_matches_reference_sql(job.result(), "distinct_staged_lines", source_dir)
    # Only the second batch has to deduplicate against stored IDs.
    assert 1 < read_amplification[0] < 6 and 1 < read_amplification[1] < 11


@pytest.mark.parametrize(
    "session", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_staging_quarantines_null_keys_and_ignores_duplicates_and_empty_batches(
    spark, tmp_path, warehouse, session
):
    keys = [
        (1, 1, 1),
        (1, 1, 1),
        (2, None, 1),
        (3, 1, None),
        (4, 9, 9),
        (5, 1, 1),
        (5, None, 1),
    ]
    lines = [
        make_order_item(line_id, 1, user_id, product_id, "2024-01-01", status=None)
        for line_id, user_id, product_id in keys
    ]
    source_dir = write_source_tables(tmp_path, products=[{"id": 1}], users=[{"id": 1}])
    job = STREAMS["stg_order_items"](Shop(spark, source_dir), warehouse)
    for batch_lines in (lines, [], lines):
        append_source_file(source_dir, "order_items", batch_lines)
        with settings(spark, session):
            assert_same_rows(
                job.catch_up().select("order_item_id", "order_item_status"), [(1, None)]
            )
        quarantine_df = job.quarantine.read().select(
            "id", "unknown_product", "unknown_user"
        )
        assert_same_rows(
            quarantine_df,
            [(2, False, True), (3, True, False), (4, True, True), (5, False, True)],
        )


@pytest.mark.parametrize("name", ["rfm_metrics", "order_updates"])
def test_small_batch_avoids_full_scan_of_stored_rows(
    spark, medium_dir, tmp_path, warehouse, monkeypatch, name
):
    monkeypatch.setattr(table_module, "LAYERS_PER_MERGE", LAYERS_PER_MERGE)
    source, _, reference_query = CASES[name]
    source_dir = write_source_tables(
        tmp_path, products=[{"id": i, "category": "A"} for i in range(1, 20_000)]
    )
    for table in ("order_items.parquet", "users.parquet"):
        shutil.copy(Path(medium_dir) / table, tmp_path / table / "history.parquet")
    job = STREAMS[name](Shop(spark, source_dir), warehouse)
    job.catch_up()

    history_df = job.shop.table("order_items")
    sparse_updates = [
        row.asDict() | {"sale_price": 1.0}
        for row in history_df.filter("id % 5000 = 17").collect()
    ]
    records_read = []
    for rows in (
        [],
        [change(line["id"], "2026-01-01", line) for line in sparse_updates],
    ):
        append_source_file(
            source_dir,
            source,
            rows
            or [change(0, "2026-01-01", make_order_item(0, 0, -1, 1, "2026-01-01"))],
        )
        query = job.start()
        query.awaitTermination()
        records_read.append(get_stream_records_read(spark, query))
    assert_matches_reference_sql(job.result(), reference_query, source_dir)
    # Every batch reads the products table, which is a fixed cost because it does not grow.
    assert (
        len(sparse_updates) > 20
        and records_read[0] < 2.5 * 20_000
        and 0 < records_read[1] - records_read[0] < history_df.count() / 8
    )


def test_rerun_without_new_files_is_idempotent(spark, example_dir, tmp_path):
    command = [
        "stream",
        "monthly_active_users",
        "--source",
        example_dir,
        "--target",
        str(tmp_path),
    ]
    assert cli.main(command, spark) == cli.main(command, spark) == 0
    job = STREAMS["monthly_active_users"](
        Shop(spark, example_dir), Warehouse(spark, tmp_path)
    )
    assert_same_rows(
        job.result(),
        [(date(2024, month, 1), 2 if month < 3 else 1) for month in range(1, 7)],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
