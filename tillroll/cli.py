"""Run a job or a query from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.errors import TillrollError
from tillroll.functions.columns import create_enumerated_df
from tillroll.operators import rules
from tillroll.operators.models import Boosting
from tillroll.plans import (
    basket_rules,
    extracts,
    incremental,
    marts,
    reports,
    scoring,
    training,
)
from tillroll.plans import full_refresh as refresh
from tillroll.queries import all_queries
from tillroll.session import build_session
from tillroll.sources.shop import Shop
from tillroll.storage.scratch import scratch_scope
from tillroll.storage.versions import RETAINED_VERSIONS
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming import STREAMS

log = logging.getLogger("tillroll")

MAX_DISPLAY_ROWS = 30
ARGUMENTS = {
    "--source": {
        "required": True,
        "help": "folder with the source tables as <table>.parquet",
    },
    "--target": {"required": True, "help": "root folder of the warehouse"},
    "--namespace": {"default": "marts", "help": "catalog namespace of the marts"},
    "--keep-versions": {
        "type": int,
        "default": RETAINED_VERSIONS,
        "help": "versions of each table and model to retain",
    },
    "--country": {"help": "show only the buyers of this country"},
    "--trees": {
        "type": int,
        "default": Boosting.trees,
        "help": "most trees that boosting may grow",
    },
    "--depth": {"type": int, "default": Boosting.depth, "help": "depth of each tree"},
    "--learning-rate": {
        "type": float,
        "default": Boosting.learning_rate,
        "help": "weight of each further tree",
    },
    "--min-support": {
        "type": float,
        "default": rules.MIN_SUPPORT,
        "help": "share of baskets that a set must reach",
    },
    "--min-lift": {
        "type": float,
        "default": 1.0,
        "help": "lift that a rule must reach",
    },
    "--every": {
        "help": "keep running and look for new files at this interval, such as '5 minutes'"
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; without it the first rows are shown"
    },
    "prefix": {"help": f"start of a stage name: {', '.join(marts.STAGES)}"},
    "user_ids": {"type": int, "nargs": "+", "metavar": "USER_ID"},
    "report": {"choices": list(reports.REPORTS)},
    "stream": {"choices": sorted(STREAMS)},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
TARGET_ARGS = ["--target", "--namespace", "--keep-versions"]
SOURCE_AND_TARGET_ARGS = ["--source", *TARGET_ARGS]
BOOSTING_ARGS = ["--trees", "--depth", "--learning-rate"]


class Run:
    """A command's parsed arguments and the objects built from them."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @cached_property
    def shop(self) -> Shop:
        return Shop(self.spark, self.args.source)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.args.target, self.args.namespace, self.args.keep_versions
        )

    @property
    def boosting(self) -> Boosting:
        return Boosting(self.args.trees, self.args.depth, self.args.learning_rate)


def build_marts(run: Run) -> DataFrame:
    """Build the staging view and all nine marts."""
    return marts.build_marts(run.shop, run.warehouse)


def rebuild_mart_stage(run: Run) -> DataFrame:
    """Rebuild only the stages whose name starts with a prefix."""
    return marts.build_marts(run.shop, run.warehouse, run.args.prefix)


def train_churn_model(run: Run) -> DataFrame:
    """Train, evaluate and save the churn classifier from the feature mart."""
    return training.train_churn_model(run.warehouse, run.boosting)


def churn_early_stopping(run: Run) -> DataFrame:
    """Train and save the churn classifier with early stopping, and show its learning curve."""
    return training.churn_early_stopping(run.warehouse, run.boosting)


def train_clv_model(run: Run) -> DataFrame:
    """Train, evaluate and save the spend regressor, and fit the probabilistic lifetime value model."""
    return training.train_clv_model(run.warehouse, run.boosting)


def mine_basket_rules(run: Run) -> DataFrame:
    """Mine association rules from the basket mart and write them as CSV."""
    return basket_rules.mine_basket_rules(
        run.warehouse, run.args.min_support, run.args.min_lift
    )


def export_bi_extracts(run: Run) -> DataFrame:
    """Write the four CSV extracts from the current marts."""
    return extracts.export_bi_extracts(run.shop, run.warehouse)


def score_users(run: Run) -> DataFrame:
    """Score every user in the feature mart with the saved models."""
    return scoring.score_users(run.warehouse)


def user_prediction_lookup(run: Run) -> DataFrame:
    """Show both saved models' predictions and input features for the given users."""
    user_ids_df = create_enumerated_df(
        run.spark, run.args.user_ids, "user_id"
    ).selectExpr("bigint(user_id) AS user_id")
    return scoring.user_prediction_lookup(run.warehouse, user_ids_df)


def report(run: Run) -> DataFrame:
    """Build one dashboard report from the stored marts."""
    return reports.report(run.warehouse, run.args.report)


def dashboard_reports(run: Run) -> DataFrame:
    """Build all dashboard reports from the stored marts as a single table of report cells."""
    return reports.dashboard_reports(run.warehouse)


def rfm_user_detail(run: Run) -> DataFrame:
    """List the buyers in the RFM detail extract with their metrics and segment, optionally filtered by country."""
    buyers_df = extracts.read_extract(run.warehouse, "rfm_user_detail")
    return (
        buyers_df
        if run.args.country is None
        else buyers_df.filter(col("country") == run.args.country)
    )


def full_refresh(run: Run) -> DataFrame:
    """Rebuild all marts, models, rules and extracts from the source tables."""
    return refresh.full_refresh(run.shop, run.warehouse, run.boosting)


def reconcile_marts(run: Run) -> DataFrame:
    """Reconcile the stored marts against each other and fail on any mismatch."""
    totals_df = marts.reconcile_marts(run.warehouse)
    _check_reconciliation(run.warehouse)
    return totals_df


def store_snapshot(run: Run) -> None:
    """Store a new snapshot of the order lines as the baseline for apply_updates. Marts are not modified."""
    incremental.store_order_lines(run.shop, run.warehouse)


def apply_updates(run: Run) -> DataFrame:
    """Merge the change feed, refresh the staging view and all order marts, and show what changed."""
    changes_df = incremental.refresh_warehouse(run.shop, run.warehouse)
    _check_reconciliation(run.warehouse)
    return changes_df


def stream(run: Run) -> DataFrame:
    """Start or resume a streaming job. Without --every, it stops after processing all available data."""
    job = STREAMS[run.args.stream](run.shop, run.warehouse)
    job.start(run.args.every).awaitTermination()
    return job.result()


def superseded(run: Run) -> None:
    """Print the folders of superseded versions that are no longer needed, without deleting them."""
    for folder in run.warehouse.superseded_folders():
        print(folder)


def retention_targets(run: Run) -> DataFrame:
    """Rank current high-value buyers by churn risk using the saved models."""
    return scoring.retention_targets(run.shop.sales(), run.warehouse).orderBy(
        "risk_rank"
    )


def top_rules(run: Run) -> DataFrame:
    """List the strongest association rules in the saved rules file."""
    return rules.top_rules(basket_rules.read_basket_rules(run.warehouse))


def query(run: Run) -> DataFrame:
    """Run a named query directly against the source tables."""
    return all_queries()[run.args.query](run.spark, run.args.source)


def _check_reconciliation(warehouse: Warehouse) -> None:
    if warehouse.read_report("mart_reconciliation")["disagreements"]:
        raise TillrollError(
            "The stored marts disagree; see the report mart_reconciliation."
        )


COMMANDS: dict[Callable[[Run], DataFrame | None], list[str]] = {
    build_marts: SOURCE_AND_TARGET_ARGS,
    rebuild_mart_stage: ["prefix", *SOURCE_AND_TARGET_ARGS],
    train_churn_model: [*TARGET_ARGS, *BOOSTING_ARGS],
    churn_early_stopping: [*TARGET_ARGS, *BOOSTING_ARGS],
    train_clv_model: [*TARGET_ARGS, *BOOSTING_ARGS],
    mine_basket_rules: [*TARGET_ARGS, "--min-support", "--min-lift"],
    export_bi_extracts: SOURCE_AND_TARGET_ARGS,
    top_rules: TARGET_ARGS,
    score_users: TARGET_ARGS,
    user_prediction_lookup: ["user_ids", *TARGET_ARGS],
    report: ["report", *TARGET_ARGS],
    dashboard_reports: TARGET_ARGS,
    rfm_user_detail: [*TARGET_ARGS, "--country"],
    retention_targets: SOURCE_AND_TARGET_ARGS,
    full_refresh: [*SOURCE_AND_TARGET_ARGS, *BOOSTING_ARGS],
    reconcile_marts: TARGET_ARGS,
    store_snapshot: SOURCE_AND_TARGET_ARGS,
    apply_updates: SOURCE_AND_TARGET_ARGS,
    stream: ["stream", *SOURCE_AND_TARGET_ARGS, "--every"],
    superseded: TARGET_ARGS,
    query: ["query", "--source"],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for argument in [*arguments, "--output"]:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session(f"tillroll {args.command.__name__}")
    try:
        with scratch_scope(spark):
            result_df = args.command(Run(spark, args))
            if result_df is not None and args.output:
                result_df.write.parquet(args.output)
            elif result_df is not None:
                result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    except TillrollError as error:
        log.error("%s", error)
        return 1
    return 0
