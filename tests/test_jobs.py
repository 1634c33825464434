"""End-to-end job tests run through the CLI. Each invocation creates fresh objects."""

import csv
import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests import shops
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    get_reference_rows,
)
from tests.reads import measure_records_read
from tillroll import Shop, Warehouse, cli
from tillroll.errors import FitError, MissingArtifactError
from tillroll.operators import baskets, features
from tillroll.operators.models import Boosting
from tillroll.parallel import parallel_map
from tillroll.plans import basket_rules, extracts, marts, reports, scoring
from tillroll.plans.full_refresh import full_refresh
from tillroll.storage.csv_files import read_csv

RELATIONS = [name for names in marts.STAGES.values() for name in names]


class JobEnvironment:
    """A source directory and target warehouse to run CLI commands against."""

    def __init__(self, spark, source_dir: str, base_dir: Path, namespace: str):
        self.spark = spark
        self.source_dir = source_dir
        self.target = base_dir / "target"
        self.namespace = namespace

    def run(self, *args: str, source: bool = True) -> int:
        target_args = ["--target", str(self.target), "--namespace", self.namespace]
        return cli.main(
            [*args, *target_args, *(["--source", self.source_dir] if source else [])],
            self.spark,
        )

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.target, self.namespace)

    def records(self, extract: str) -> list[dict]:
        records = []
        for path in sorted((self.target / "extracts" / extract).glob("*.csv")):
            with path.open(encoding="utf-8", newline="") as csv_file:
                records += csv.DictReader(csv_file)
        return records


@pytest.fixture(scope="module")
def site(spark, messy_dir, example_dir, tmp_path_factory):
    """Return an environment fully refreshed over another dataset's marts and extracts."""
    base_dir = tmp_path_factory.mktemp("site")
    previous_env = JobEnvironment(spark, example_dir, base_dir, "refreshed")
    assert (
        previous_env.run("build_marts") == previous_env.run("export_bi_extracts") == 0
    )
    current_env = JobEnvironment(spark, messy_dir, base_dir, "refreshed")
    assert (
        current_env.run(
            "full_refresh", "--trees", "2", "--output", str(base_dir / "artifacts")
        )
        == 0
    )
    return current_env


def test_full_refresh_replaces_every_artifact(spark, site):
    assert_matches_reference_sql(
        spark.read.parquet(str(site.target.parent / "artifacts")),
        "artifact_row_counts",
        site.source_dir,
    )


def test_full_refresh_computes_basket_patterns_and_complete_cases_once(
    spark, messy_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(baskets, "basket_patterns", Mock(wraps=baskets.basket_patterns))
    monkeypatch.setattr(features, "complete_cases", Mock(wraps=features.complete_cases))
    artifacts = full_refresh(Shop(spark, messy_dir), warehouse, Boosting(trees=1))
    assert_matches_reference_sql(artifacts, "artifact_row_counts", messy_dir)
    assert baskets.basket_patterns.call_count == features.complete_cases.call_count == 1


@pytest.mark.parametrize("listed, scans", [(5, 1), (70, 2)])
def test_low_category_cardinality_avoids_second_basket_scan(
    spark, warehouse, listed, scans
):
    basket_items = spark.range(3000).selectExpr(
        "id DIV 3 AS order_id", "string(nullif(id % 3, 0)) AS category"
    )
    warehouse.replace_mart("order_category_baskets", basket_items)
    products = shops.create_df(
        spark, [(None,), *((str(i),) for i in range(listed))], "category string"
    )

    def count_patterns() -> None:
        assert_same_rows(
            marts.stored_basket_patterns(warehouse, products), [(["1", "2"], 1000)]
        )

    assert measure_records_read(spark, count_patterns) == scans * 3000


def test_every_relation_can_be_read_by_name(spark, site):
    table_types = {
        table.name: table.tableType
        for table in spark.catalog.listTables("refreshed")
        if not table.isTemporary
    }
    assert table_types == dict.fromkeys(RELATIONS, "EXTERNAL") | {
        marts.STAGING_VIEW: "VIEW"
    }
    parallel_map(
        spark,
        lambda name: assert_matches_reference_sql(
            spark.table(f"refreshed.{name}"), name, site.source_dir
        ),
        RELATIONS,
    )


@pytest.mark.parametrize("name", extracts.SCHEMAS)
def test_extracts_match_reference_sql(site, name):
    assert_matches_reference_sql(
        read_csv(site.warehouse().extract(name), extracts.SCHEMAS[name]),
        name,
        site.source_dir,
    )


def test_csv_extracts_preserve_order_and_special_characters_for_external_readers(site):
    countries = site.records("country_gmv_map")
    rules = site.records("basket_rules")
    assert {"A, B", "two\r\nlines", "Germany ", "#1"} <= {
        record["country"] for record in countries
    }
    assert 'Heels 3", up' in {
        name for record in rules for name in json.loads(record["antecedents"])
    }
    for values in (
        [int(row["users"]) for row in countries],
        [round(float(row["lift"]), 9) for row in rules],
    ):
        assert values == sorted(values, reverse=True)


@pytest.mark.parametrize(
    "words",
    [
        "train_churn_model --trees 1",
        "train_clv_model --trees 1",
        "score_users",
        "mine_basket_rules",
        "top_rules",
        "superseded",
    ],
)
def test_downstream_jobs_require_only_the_warehouse(site, words):
    assert site.run(*words.split(), source=False) == 0


@pytest.mark.parametrize("name", reports.REPORTS)
def test_warehouse_reports_match_reference_sql(spark, site, tmp_path, name):
    assert (
        site.run("report", name, "--output", str(tmp_path / "rows"), source=False) == 0
    )
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "rows")), name, site.source_dir
    )


def test_dashboard_includes_all_report_cells_without_reading_sources(site):
    expected = []
    for name, report in reports.REPORTS.items():
        for row in get_reference_rows(name, site.source_dir):
            key = [str(row.pop(column)) for column in report.key]
            for column, cell in row.items():
                elements = (
                    [([str(i)], element) for i, element in enumerate(cell)]
                    if isinstance(cell, list)
                    else [([], cell)]
                )
                for key_suffix, value in elements:
                    values = (None, value) if isinstance(value, str) else (value, None)
                    expected.append((name, key + key_suffix, column, *values))
    cells = reports.dashboard_reports(site.warehouse())
    assert_same_rows(cells, expected)
    assert all(str(site.target) in path for path in cells.inputFiles())


def test_user_prediction_lookup_reads_from_warehouse(spark, site, tmp_path):
    scores = scoring.score_users(site.warehouse())
    scored = scores.filter("scored").first()
    incomplete = scores.filter("NOT scored").first()
    requested_ids = map(
        str, [scored.user_id, scored.user_id, incomplete.user_id, 2**40]
    )
    assert (
        site.run(
            "user_prediction_lookup",
            *requested_ids,
            "--output",
            str(tmp_path / "rows"),
            source=False,
        )
        == 0
    )
    result = spark.read.parquet(str(tmp_path / "rows"))
    features_by_user = {
        row["user_id"]: row
        for row in get_reference_rows("ml_churn_clv_features", site.source_dir)
    }
    expected_predictions = [
        (scored.user_id, "scored", *scored[2:]),
        (incomplete.user_id, "incomplete", None, None),
    ]
    expected_predictions.append((2**40, "no_history", None, None))
    assert_same_rows(
        result,
        [
            (*row, *map(features_by_user.get(row[0], {}).get, result.columns[4:]))
            for row in expected_predictions
        ],
    )


def test_rfm_user_detail_filters_warehouse_by_country(spark, site, tmp_path):
    assert (
        site.run(
            "rfm_user_detail",
            "--country",
            "Brazil",
            "--output",
            str(tmp_path / "rows"),
            source=False,
        )
        == 0
    )
    expected = [
        row.values()
        for row in get_reference_rows("rfm_user_detail", site.source_dir)
        if row["country"] == "Brazil"
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "rows")), expected)


def test_stage_rebuild_leaves_other_stages_unchanged(spark, site):
    def get_latest_paths():
        return {
            name: site.warehouse().mart_table(name).versions.latest_path()
            for name in RELATIONS
        }

    paths_before = get_latest_paths()
    assert site.run("rebuild_mart_stage", "05") == 0
    assert {
        name for name, path in get_latest_paths().items() if path != paths_before[name]
    } == set(marts.STAGES["05_basket"])


def test_unknown_stage_prefix_logs_error_and_writes_nothing(
    spark, example_dir, tmp_path, caplog
):
    env = JobEnvironment(spark, example_dir, tmp_path, "untouched")
    assert env.run("rebuild_mart_stage", "02_RFM") == 1
    assert "No stage starts with '02_RFM'" in caplog.text
    assert not env.target.exists()


def test_missing_source_table_fails_refresh_before_any_write(spark, tmp_path, caplog):
    for table in ("order_items", "products", "users"):
        shops.append_source_file(tmp_path, table, [])
    env = JobEnvironment(spark, str(tmp_path), tmp_path, "untouched")
    assert env.run("full_refresh") == 1
    assert "web_events is not at" in caplog.text
    assert not env.target.exists()


def test_mart_failure_skips_downstream_jobs(spark, example_dir, warehouse, monkeypatch):
    def failing_mart(sales):
        return sales.users.selectExpr("string(raise_error('stopped')) AS id")

    monkeypatch.setitem(marts.SALES_MARTS, "cohort_retention", failing_mart)
    with pytest.raises(Exception, match="stopped"):
        full_refresh(Shop(spark, example_dir), warehouse)
    assert not warehouse.root.find("{models,extracts}")
    monkeypatch.undo()
    rebuilt = marts.build_marts(Shop(spark, example_dir), warehouse)
    assert_matches_reference_sql(rebuilt.drop("stage"), "mart_row_counts", example_dir)


def test_full_refresh_raises_without_sales(spark, empty_dir, warehouse):
    with pytest.raises(FitError):
        full_refresh(Shop(spark, empty_dir), warehouse)


def test_missing_artifact_error_names_upstream_job(warehouse):
    with pytest.raises(MissingArtifactError, match="run build_marts first"):
        basket_rules.mine_basket_rules(warehouse)
    with pytest.raises(MissingArtifactError, match="run mine_basket_rules first"):
        basket_rules.read_basket_rules(warehouse)


def test_stale_mart_fails_reconciliation(spark, example_dir, tmp_path):
    env = JobEnvironment(spark, example_dir, tmp_path, "reconciled")
    assert env.run("build_marts") == env.run("reconcile_marts", source=False) == 0
    warehouse = env.warehouse()
    warehouse.replace_mart(
        "monthly_active_users", warehouse.mart("monthly_active_users").limit(1)
    )
    assert env.run("reconcile_marts", source=False) == 1
    assert {
        row["measure"]
        for row in warehouse.read_report("mart_reconciliation")["disagreements"]
    } == {"user_months"}


def test_query_command_prints_result(spark, example_dir, capsys):
    assert cli.main(["query", "overview_kpis", "--source", example_dir], spark) == 0
    assert "258.0" in capsys.readouterr().out
