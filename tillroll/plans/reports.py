"""Dashboard reports, served from the stored marts without reading any source table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillroll.functions.columns import union_by_name
from tillroll.operators import cohorts, funnel, overview, segments
from tillroll.parallel import parallel_map
from tillroll.storage.warehouse import Warehouse


class Report(NamedTuple):
    """A report definition: its operator, input marts and unique key columns."""

    operator: Callable[..., DataFrame]
    marts: list[str]
    key: list[str]


REPORTS = {
    "overview_kpis": Report(overview.overview_kpis, ["rfm_user_features"], []),
    "segment_summary": Report(
        segments.segment_summary, ["rfm_user_features"], ["user_segment"]
    ),
    "retained_vs_churned": Report(
        overview.retained_vs_churned, ["ml_churn_clv_features"], ["user_group"]
    ),
    "top_n_plus_other": Report(
        overview.top_countries_and_categories,
        ["country_distribution", "category_distribution"],
        ["dimension", "display_order"],
    ),
    "insight_summary": Report(
        overview.insight_summary,
        ["rfm_user_features", "ml_churn_clv_features", "country_distribution"],
        [],
    ),
    "cohort_matrix": Report(
        cohorts.cohort_matrix, ["cohort_retention"], ["cohort_month"]
    ),
    "funnel_by_source": Report(
        funnel.funnel_by_source, ["purchase_funnel"], ["traffic_source"]
    ),
    "funnel_stages": Report(funnel.funnel_stages, ["purchase_funnel"], ["stage"]),
    "funnel_top_channels": Report(
        funnel.funnel_top_channels, ["purchase_funnel"], ["channel_rank"]
    ),
}


def report(warehouse: Warehouse, name: str) -> DataFrame:
    """Compute a single report, with its own schema, from the currently stored marts."""
    return REPORTS[name].operator(*map(warehouse.mart, REPORTS[name].marts))


def dashboard_reports(warehouse: Warehouse) -> DataFrame:
    """Union all reports into one long-format table so that a dashboard can load them in a single read."""
    return union_by_name(
        parallel_map(
            warehouse.spark,
            lambda name: _unpivot_report(name, report(warehouse, name)),
            REPORTS,
        )
    )


def _unpivot_report(name: str, df: DataFrame) -> DataFrame:
    """Unpivot non-key columns to one row per value. Arrays are exploded, with the element index appended to the key."""
    key_columns = REPORTS[name].key
    for column, dtype in df.dtypes:
        if dtype.startswith("array"):
            other_columns = df.drop(column).columns
            df, key_columns = df.selectExpr(
                *other_columns, f"posexplode({column}) AS (element, {column})"
            ), [*key_columns, "element"]
    stack_args = [
        (
            f"'{column}', double(NULL), {column}"
            if dtype == "string"
            else f"'{column}', double({column}), string(NULL)"
        )
        for column, dtype in df.drop(*key_columns).dtypes
    ]
    return df.selectExpr(
        f"'{name}' AS report",
        f"CAST(array({', '.join(f'string({column})' for column in key_columns)}) AS array<string>) AS row_key",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, numeric_value, text_value)",
    )
