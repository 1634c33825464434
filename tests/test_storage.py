from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import assert_same_rows
from tests.shops import create_df
from tillroll import Shop, Warehouse, scratch_scope
from tillroll.errors import MissingArtifactError, SettingError
from tillroll.parallel import run_parallel
from tillroll.plans import marts
from tillroll.storage import table as table_module
from tillroll.storage.csv_files import read_csv, read_header, write_csv
from tillroll.storage.location import Location
from tillroll.storage.scratch import Scratch, materialize, get_checkpoint_dir
from tillroll.storage.table import Table

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path / "table")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_removes_only_its_own_directory(spark):
    unrelated_df = materialize(spark.range(3))
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(5)).count() == 5
    assert not scratch.folder.exists()
    assert unrelated_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_failed_write_preserves_previous_version(spark, folder):
    table = Table(folder)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert_same_rows(Table(folder).read(), [(0,), (1,)])
    assert len(list(Path(folder.path).iterdir())) == 1


def test_unwritten_table_is_empty_with_schema_and_raises_without(folder):
    assert Table(folder, schema=KEY_VALUE_SCHEMA).read().collect() == []
    with pytest.raises(MissingArtifactError):
        Table(folder).read()


def test_upsert_keeps_latest_row_and_ignores_replayed_version(spark, folder):
    table = Table(folder, ["key"], KEY_VALUE_SCHEMA)
    table.replace(
        create_df(spark, [("a", 1), ("b", 1), (None, 1)], KEY_VALUE_SCHEMA), 0
    )
    table.add(create_df(spark, [("a", 2), (None, 2), ("c", 2)], KEY_VALUE_SCHEMA), 1)
    table.add(create_df(spark, [("a", None)], KEY_VALUE_SCHEMA), 2)
    table.add(create_df(spark, [("b", 99)], KEY_VALUE_SCHEMA), 2)
    assert_same_rows(table.read(), [("a", None), ("b", 1), (None, 2), ("c", 2)])
    assert_same_rows(
        table.read(before=2, only=lambda df: df.filter("key = 'a'")), [("a", 2)]
    )
    with pytest.raises(SettingError, match="is at version 2, ahead of 1"):
        table.add(create_df(spark, [], KEY_VALUE_SCHEMA), 1)


@pytest.mark.parametrize("key", [[], ["key"]])
def test_batches_are_compacted_into_fewer_directories(spark, folder, key, monkeypatch):
    monkeypatch.setattr(table_module, "LAYERS_PER_MERGE", 2)
    table = Table(folder, key, KEY_VALUE_SCHEMA)
    batches = [(str(version % 3), version) for version in range(1, 12)]
    for row in batches:
        table.add(create_df(spark, [row], KEY_VALUE_SCHEMA), row[1])
    assert_same_rows(table.read(), batches[-3:] if key else batches)
    assert_same_rows(spark.sql(f"SELECT * FROM {table.as_sql()}"), table.read())
    assert_same_rows(table.read(before=11), batches[-4:-1] if key else batches[:-1])
    assert [(layer.first, layer.last) for layer in table.versions.in_force()] == [
        (1, 7),
        (8, 9),
        (10, 10),
        (11, 11),
    ]
    assert len(list(Path(folder.path).iterdir())) == 5


def test_batch_can_read_from_layers_compacted_by_its_own_write(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(table_module, "LAYERS_PER_MERGE", 4)
    table = Table(folder, ["key"], KEY_VALUE_SCHEMA)
    table.replace(create_df(spark, [("a", 0)], KEY_VALUE_SCHEMA))
    for _ in range(5):
        table.add(table.read().selectExpr("key", "value + 1 AS value"))
    assert_same_rows(table.read(), [("a", 5)])


def test_versions_from_previous_runs_are_listed_but_not_deleted(spark, tmp_path):
    for run in range(5):
        Warehouse(spark, tmp_path, "earlier_runs").replace_mart(
            "numbers", spark.range(run)
        )
    assert len(list((tmp_path / "marts" / "numbers").iterdir())) == 5
    assert len(Warehouse(spark, tmp_path).superseded_folders()) == 2
    assert len(Warehouse(spark, tmp_path, keep_versions=2).superseded_folders()) == 3
    assert spark.table("earlier_runs.numbers").count() == 4


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "Zoë's 100% data", "awkward")
    for size in (3, 4):
        warehouse.replace_mart("numbers", spark.range(size))
        assert spark.table("awkward.numbers").count() == size


def test_warehouse_rejects_invalid_namespace(spark, tmp_path):
    with pytest.raises(SettingError, match="namespace"):
        Warehouse(spark, tmp_path, "a`b")


def test_csv_round_trip_is_lossless(spark, folder):
    # Synthetic strings that cover CSV quoting, escaping and encoding edge cases.
    texts = [
        "a,b",
        'say "hi"',
        '"',
        " padded ",
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "back\\",
        "#hash",
        "浴衣",
    ]
    rows = [
        (text, date(2024, 2, 29), 0.1 + 0.2)
        for text in [*texts, "\t", "null", "", None]
    ]
    rows.append(("last", None, float("inf")))
    schema = "text string, day date, amount double"
    write_csv(create_df(spark, [("old", None, None)], schema), folder)
    write_csv(create_df(spark, rows, schema).repartition(3), folder)
    assert set(map(tuple, read_csv(folder, schema).collect())) == set(rows)
    assert read_csv(folder, schema).count() == len(rows)
    assert read_header(folder) == ["text", "day", "amount"]


def test_failed_export_preserves_previous_extract(spark, warehouse):
    extract = warehouse.extract("numbers")
    write_csv(spark.range(2), extract)
    with pytest.raises(Exception, match="stopped"):
        write_csv(
            spark.range(1, numPartitions=1).selectExpr(
                "bigint(raise_error('stopped')) AS id"
            ),
            extract,
        )
    assert_same_rows(read_csv(extract, "id bigint"), [(0,), (1,)])
    assert warehouse.superseded_folders() == []
    write_csv(spark.range(1), extract)
    assert len(warehouse.superseded_folders()) == 1


def test_partial_output_of_killed_run_is_listed_as_superseded(spark, warehouse):
    orphaned_dir = warehouse.root / "marts" / "numbers" / "00000000-00000000-killed"
    (orphaned_dir / "part-0").write_text("half")
    warehouse.replace_mart("numbers", spark.range(2))
    assert warehouse.superseded_folders() == [str(orphaned_dir)]


def test_replace_mart_handles_schema_change(spark, warehouse):
    warehouse.replace_mart("numbers", spark.range(1))
    reopened_warehouse = Warehouse(spark, str(warehouse.root), warehouse.namespace)
    reopened_warehouse.replace_mart(
        "numbers", create_df(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA)
    )
    assert_same_rows(
        spark.table(warehouse.catalog_name("numbers")), [("a", 1), ("b", 2)]
    )


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        ("TABLE {} USING parquet", "cohort_retention"),
        ("VIEW {}", "cohort_retention"),
        ("TABLE {} USING parquet", "stg_order_items"),
    ],
)
def test_catalog_name_conflict_raises_before_any_write(
    spark, example_dir, warehouse, kind, name
):
    spark.sql(f"CREATE DATABASE {warehouse.namespace}")
    spark.sql(
        f"CREATE {kind.format(warehouse.catalog_name(name))} AS SELECT 7 AS theirs"
    )
    with pytest.raises(SettingError, match="does not belong"):
        marts.build_marts(Shop(spark, example_dir), warehouse)
    assert not warehouse.root.exists()
    assert_same_rows(spark.table(warehouse.catalog_name(name)), [(7,)])


def test_scratch_scope_cleans_up_intermediate_files_and_temporary_warehouses(spark):
    with scratch_scope(spark):
        df, warehouse = run_parallel(
            spark,
            lambda: materialize(spark.range(3)),
            lambda: Warehouse.temporary(spark),
        )
        warehouse.replace_mart("numbers", df)
    assert not any(Location(spark, file).exists() for file in df.inputFiles())
    assert not warehouse.root.exists() and not spark.catalog.databaseExists(
        warehouse.namespace
    )


def test_build_marts_cleans_up_intermediate_files(spark, example_dir, tmp_path):
    paths_before = get_checkpoint_dir(spark).find("*")
    marts.build_marts(
        Shop(spark, example_dir), Warehouse(spark, tmp_path, "tidy")
    ).collect()
    assert get_checkpoint_dir(spark).find("*") == paths_before
