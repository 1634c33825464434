"""Data quality checks for source tables and marts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillroll.functions.columns import (
    named_exprs,
    null_safe_join_condition,
    union_by_name,
)
from tillroll.operators.features import DEMOGRAPHICS
from tillroll.operators.funnel import SESSION_KEY

# Measures that must reconcile across marts, as (measure, mart, aggregate expression).
RECONCILIATION_TOTALS = [
    ("gmv", "rfm_user_features", "sum(monetary)"),
    ("gmv", "country_distribution", "sum(gmv)"),
    ("gmv", "category_distribution", "sum(gmv)"),
    ("buyers", "rfm_user_features", "count(*)"),
    ("buyers", "country_distribution", "sum(users)"),
    (
        "buyers",
        "cohort_retention",
        "sum(cohort_users) FILTER (WHERE months_since_signup = 0)",
    ),
    ("user_months", "cohort_retention", "sum(active_users)"),
    ("user_months", "monthly_active_users", "sum(active_users)"),
]
RECONCILED_MARTS = list(dict.fromkeys(mart for _, mart, _ in RECONCILIATION_TOTALS))


def source_audit(
    order_items: DataFrame, products: DataFrame, users: DataFrame, web_events: DataFrame
) -> DataFrame:
    """Count the source rows that marts and models would silently drop, double-count or split.

    Checks that need a shuffle pre-aggregate by key, so a hot key shuffles only one row per task.
    """
    session_variants = _count_rows_by_key(web_events, *SESSION_KEY)
    sessions = session_variants.groupBy("session_id").agg(
        *named_exprs(row_count="sum(row_count)", variants="count(*)")
    )
    is_incomplete = " OR ".join(f"{column} IS NULL" for column in DEMOGRAPHICS)
    return union_by_name(
        [
            _check_duplicate_ids("order_items", order_items),
            _check_conditions(
                "order_items",
                _links(order_items, "user_id", users),
                unknown_user="found IS NULL",
            ),
            _check_conditions(
                "order_items",
                _links(order_items, "product_id", products),
                unknown_product="found IS NULL",
            ),
            _check_conditions(
                "order_items",
                _with_unit_row_count(order_items),
                null_status="status IS NULL",
                null_price="sale_price IS NULL",
            ),
            _check_conditions(
                "products",
                _with_unit_row_count(products),
                null_category="category IS NULL",
            ),
            _check_conditions(
                "users", _with_unit_row_count(users), incomplete=is_incomplete
            ),
            _check_duplicate_ids("web_events", web_events),
            _check_conditions(
                "web_events",
                sessions,
                null_session="session_id IS NULL",
                split_session="session_id IS NOT NULL AND variants > 1",
            ),
        ]
    )


def mart_reconciliation(read_mart: Callable[[str], DataFrame]) -> DataFrame:
    """Total each shared measure in every mart that has it, and flag whether the totals match to the cent."""

    def compute_totals(mart: str) -> DataFrame:
        measures = {
            measure: f"double(coalesce({agg_sql}, 0))"
            for measure, mart_name, agg_sql in RECONCILIATION_TOTALS
            if mart_name == mart
        }
        sums = read_mart(mart).agg(*named_exprs(mart=f"'{mart}'", **measures))
        return sums.unpivot("mart", list(measures), "measure", "total").select(
            "measure", "mart", "total"
        )

    totals = union_by_name(map(compute_totals, RECONCILED_MARTS))
    window_sql = "OVER (PARTITION BY measure)"
    within_tolerance = f"max(total) {window_sql} - min(total) {window_sql} <= 0.01D + 1e-9 * max(abs(total)) {window_sql}"
    return totals.select("*", *named_exprs(agrees=within_tolerance))


def count_mart_changes(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row with the new mart version's row count and its inserted, updated and deleted key counts.

    Doubles are compared with a tolerance to ignore floating-point differences caused by summation order.
    """

    def build_change_condition(column: str, dtype: str) -> str:
        old_col = f"old.{column}"
        new_col = f"new.{column}"
        exceeds_tolerance = f"abs({old_col} - {new_col}) > 1e-6 + 1e-9 * greatest(abs({old_col}), abs({new_col}))"
        return f"coalesce({exceeds_tolerance if dtype == 'double' else 'NULL'}, NOT {old_col} <=> {new_col})"

    has_changed = " OR ".join(
        [
            "false",
            *(
                build_change_condition(*field)
                for field in new.drop(*key_columns).dtypes
            ),
        ]
    )
    old, new = old.selectExpr("*", "true AS was").alias("old"), new.selectExpr(
        "*", "true AS stays"
    ).alias("new")
    return old.join(
        new, null_safe_join_condition("old", "new", key_columns), "full"
    ).agg(
        *named_exprs(
            row_count="count(stays)",
            inserted_rows="count_if(was IS NULL)",
            updated_rows=f"count_if(was AND stays AND ({has_changed}))",
            deleted_rows="count_if(stays IS NULL)",
        )
    )


def _with_unit_row_count(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "1L AS row_count")


def _count_rows_by_key(df: DataFrame, *key_columns: str) -> DataFrame:
    return df.groupBy(*key_columns).agg(*named_exprs(row_count="count(*)"))


def _links(df: DataFrame, foreign_key: str, dimension: DataFrame) -> DataFrame:
    return _count_rows_by_key(df, foreign_key).join(
        dimension.selectExpr(f"id AS {foreign_key}", "true AS found"),
        foreign_key,
        "left",
    )


def _check_duplicate_ids(table: str, df: DataFrame) -> DataFrame:
    """Count duplicate IDs. IDs are sequential, so each block of 64 is shuffled as a single bitmap."""
    bitmaps = df.groupBy(*named_exprs(block="shiftright(id, 6)")).agg(
        *named_exprs(row_count="count(*)", ids="bit_or(shiftleft(1L, int(id & 63)))")
    )
    return _summarise_checks(table, bitmaps, {"repeated": "row_count - bit_count(ids)"})


def _check_conditions(
    table: str, groups: DataFrame, **failure_conditions: str
) -> DataFrame:
    return _summarise_checks(
        table,
        groups,
        {
            check: f"if({condition}, row_count, 0)"
            for check, condition in failure_conditions.items()
        },
    )


def _summarise_checks(
    table: str, groups: DataFrame, failure_count_exprs: dict[str, str]
) -> DataFrame:
    """Return one row per check, summing ``row_count`` and the check's failure count over all groups."""
    count_exprs = {"total_rows": "row_count", **failure_count_exprs}
    sums = groups.agg(
        *named_exprs(
            **{name: f"coalesce(sum({expr}), 0)" for name, expr in count_exprs.items()}
        )
    )
    checks = sums.unpivot(
        "total_rows", list(failure_count_exprs), "check_name", "failed_rows"
    )
    return checks.selectExpr(
        f"'{table}' AS table_name", "check_name", "failed_rows", "total_rows"
    )
