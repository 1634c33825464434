"""End-to-end pipeline from source tables to marts, models, rules and extracts."""

from functools import cache

from pyspark.sql import DataFrame

from tillroll.functions.columns import create_enumerated_df, union_by_name
from tillroll.operators.models import Boosting
from tillroll.parallel import run_parallel
from tillroll.plans import basket_rules, extracts, marts, training
from tillroll.sources.shop import Shop
from tillroll.storage.scratch import scratch_scope
from tillroll.storage.warehouse import Warehouse


def full_refresh(
    shop: Shop, warehouse: Warehouse, boosting_config: Boosting = Boosting()
) -> DataFrame:
    """Rebuild every artifact and list each with its row count as read back from storage.

    Downstream jobs start only after all marts are built. Every job fully overwrites its output, so a run
    interrupted at any point can be recovered by rerunning it.
    """
    with scratch_scope(shop.spark) as scratch:

        @cache
        def get_basket_patterns() -> DataFrame:
            """Compute the basket patterns once for the category pairs, the rules and the affinity extract."""
            return scratch.keep(
                marts.stored_basket_patterns(warehouse, shop.table("products"))
            )

        relations = marts.build_marts(shop, warehouse, patterns=get_basket_patterns)
        *_, extract_summary = run_parallel(
            shop.spark,
            lambda: training.train_both_models(warehouse, boosting_config),
            lambda: basket_rules.mine_basket_rules(
                warehouse, patterns=get_basket_patterns()
            ),
            lambda: extracts.export_bi_extracts(shop, warehouse, get_basket_patterns()),
        )
    saved_models = create_enumerated_df(
        shop.spark,
        [
            name
            for name in training.TRAINING_JOB_BY_MODEL
            if warehouse.model(name).in_force()
        ],
        "artifact",
    )
    rules = basket_rules.read_basket_rules(warehouse)
    return union_by_name(
        [
            relations.selectExpr("kind", "relation AS artifact", "row_count"),
            saved_models.selectExpr(
                "'model' AS kind", "artifact", "bigint(NULL) AS row_count"
            ),
            rules.selectExpr(
                "'csv' AS kind",
                f"'{basket_rules.RULES_FILE}' AS artifact",
                "count(*) AS row_count",
            ),
            extract_summary.selectExpr(
                "'csv' AS kind", "extract_name AS artifact", "row_count"
            ),
        ]
    )
