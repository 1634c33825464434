"""Mine association rules from the basket mart and write them to a CSV file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, to_json

from tillroll.errors import MissingArtifactError
from tillroll.operators import rules
from tillroll.parallel import run_parallel
from tillroll.plans.marts import stored_basket_patterns
from tillroll.storage.csv_files import is_complete, read_csv, write_csv
from tillroll.storage.scratch import materialize, run_and_materialize
from tillroll.storage.warehouse import Warehouse

RULES_FILE = "basket_rules"
# Antecedents and consequents are stored as JSON arrays, so category names can contain any character.
FILE_SCHEMA = ", ".join(
    [
        *(f"{side} string" for side in rules.RULE_SIDES),
        *(f"{name} double" for name in rules.RULE_METRICS),
    ]
)
MAX_REPORTED_RULES = 20


def mine_basket_rules(
    warehouse: Warehouse,
    min_support: float = rules.MIN_SUPPORT,
    min_lift: float = 1.0,
    patterns: DataFrame | None = None,
) -> DataFrame:
    """Mine association rules, overwrite the rules file in descending lift order, and report the top rules.

    Pass ``patterns`` if the ``stored_basket_patterns`` are already materialized.
    """

    def mine_rules() -> DataFrame:
        basket_patterns = (
            materialize(stored_basket_patterns(warehouse))
            if patterns is None
            else patterns
        )
        itemsets = rules.frequent_itemsets(basket_patterns, min_support)
        return rules.association_rules(itemsets, "lift", min_lift)

    mined_rules = run_and_materialize(warehouse.spark, mine_rules)
    serialized_rules = mined_rules.orderBy(*rules.rule_sort_order()).withColumns(
        {side: to_json(side) for side in rules.RULE_SIDES}
    )
    rule_count, top_rule_rows, _ = run_parallel(
        warehouse.spark,
        mined_rules.count,
        rules.top_rules(mined_rules, MAX_REPORTED_RULES).collect,
        lambda: write_csv(serialized_rules, warehouse.extract(RULES_FILE)),
    )
    warehouse.report(
        RULES_FILE,
        {"rules": rule_count, "strongest": [row.asDict() for row in top_rule_rows]},
    )
    return mined_rules


def read_basket_rules(warehouse: Warehouse) -> DataFrame:
    """Read the rules written by ``mine_basket_rules``."""
    folder = warehouse.extract(RULES_FILE)
    if not is_complete(folder):
        raise MissingArtifactError(
            f"There is no rules file at {folder}; run mine_basket_rules first."
        )
    return read_csv(folder, FILE_SCHEMA).withColumns(
        {side: from_json(side, "array<string>") for side in rules.RULE_SIDES}
    )
