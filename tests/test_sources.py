from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows
from tests.shops import make_order_item, write_source_tables
from tillroll import Sales, Shop
from tillroll.errors import SchemaError
from tillroll.operators import staging
from tillroll.sources.sales import LATEST_LINES_PROBE_LIMIT

PRODUCT = {
    "id": [1],
    "category": ["A"],
    "department": ["Kids"],
    "brand": ["B"],
    "cost": [1.0],
    "retail_price": [2.0],
}


def write_and_read_products(spark, source_dir, columns):
    pq.write_table(pa.table(columns), source_dir / "products.parquet")
    return Shop(spark, source_dir).table("products")


def test_schema_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="users is not at"):
        Shop(spark, tmp_path).table("users")


def test_schema_error_reports_missing_column(spark, tmp_path):
    with pytest.raises(SchemaError, match="products, the column category is missing"):
        write_and_read_products(
            spark,
            tmp_path,
            {name: values for name, values in PRODUCT.items() if name != "category"},
        )


def test_schema_error_reports_type_mismatch(spark, tmp_path):
    with pytest.raises(SchemaError, match="cost is string, not double"):
        write_and_read_products(spark, tmp_path, PRODUCT | {"cost": ["1"]})


def test_accepts_narrower_types_and_extra_columns(spark, tmp_path):
    columns = {
        "sku": ["x"],
        **PRODUCT,
        "id": pa.array([1], pa.int32()),
        "cost": pa.array([1.5], pa.float32()),
    }
    assert_same_rows(
        write_and_read_products(spark, tmp_path, columns),
        [(1, "A", "Kids", "B", 1.5, 2.0)],
    )


def test_partitioned_table_has_only_declared_columns(spark, tmp_path):
    for partition in ("day=1", "day=2"):
        (tmp_path / "products.parquet" / partition).mkdir(parents=True)
        pq.write_table(
            pa.table(PRODUCT),
            tmp_path / "products.parquet" / partition / "part.parquet",
        )
    shop = Shop(spark, tmp_path)
    assert shop.table("products").distinct().count() == 1
    assert shop.stream("products", files_per_batch=1).columns == list(PRODUCT)


def test_empty_directory_is_read_as_empty_table(spark, tmp_path):
    (tmp_path / "products.parquet").mkdir()
    assert Shop(spark, tmp_path).table("products").collect() == []


def test_timezone_aware_timestamps_are_read_as_utc(spark, example, tmp_path):
    tz_aware_df = example.users.withColumn(
        "created_at", expr("TIMESTAMP'2024-01-01 02:00:00Z'")
    )
    tz_aware_df.write.parquet(str(tmp_path / "users.parquet"))
    assert Shop(spark, tmp_path).table("users").first().created_at == datetime(
        2024, 1, 1, 2
    )


def test_staging_drops_orphans_and_sales_drop_excluded_statuses(example):
    tables = example.order_items, example.products, example.users
    assert staging.stg_order_items(*tables).count() == 13
    assert staging.valid_order_lines(example).count() == 11
    assert_same_rows(
        staging.orphan_lines(*tables).select("id", "unknown_product", "unknown_user"),
        [(14, True, False)],
    )


@pytest.mark.parametrize(
    ("excluded", "lines"), [((), 12), (("Cancelled", "Returned"), 10)]
)
def test_excluded_statuses_are_configurable(example, excluded, lines):
    assert (
        Sales(example.order_items, example.products, example.users, excluded)
        .valid_lines()
        .count()
        == lines
    )


def test_latest_date_ignores_invalid_lines(example):
    assert example.latest_date() == date(2024, 6, 30)


def test_latest_date_is_found_when_orphans_exceed_probe_limit(spark, tmp_path):
    orphans = [
        make_order_item(i, i, 99, 1, "2024-05-01")
        for i in range(LATEST_LINES_PROBE_LIMIT + 1)
    ]
    lines = [make_order_item(-1, -1, 1, 1, "2024-02-03"), *orphans]
    write_source_tables(
        tmp_path, order_items=lines, products=[{"id": 1}], users=[{"id": 1}]
    )
    assert Shop(spark, tmp_path).sales().latest_date() == date(2024, 2, 3)


def test_point_in_time_sales_exclude_later_lines_and_returns(example):
    snapshot_df = example.as_known_on(date(2024, 4, 1)).valid_lines()
    assert_same_rows(
        snapshot_df.select("id", "returned_at"),
        [(line_id, None) for line_id in (1, 2, 3, 5, 6, 7, 8, 11)],
    )
