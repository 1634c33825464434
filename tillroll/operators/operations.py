"""Post-sale order line metrics: gross margin, and shipping, delivery and return times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    cents,
    month_start_sql,
    named_exprs,
    null_safe_join_condition,
    round_to_cents_sql,
)
from tillroll.functions.running import exact_quantiles_by_group
from tillroll.sources.sales import Sales
from tillroll.storage.scratch import materialize

PRODUCT_HIERARCHY = ["department", "category", "brand"]
# Start and end timestamp columns of each fulfilment stage.
STAGES = {
    "ship": ("created_at", "shipped_at"),
    "deliver": ("shipped_at", "delivered_at"),
    "return": ("delivered_at", "returned_at"),
}
STAGE_KEY = ["month", "country", "stage"]


def margin_rollup(sales: Sales) -> DataFrame:
    """Roll up GMV, net revenue and gross margin by department, category and brand, with a grand total.

    Lines are pre-aggregated by product, so the catalogue's long strings are joined to only one row each.
    """
    product_totals = (
        sales.valid_lines()
        .groupBy("product_id")
        .agg(
            *named_exprs(
                lines="count(*)",
                returned="count(returned_at)",
                sold="sum(cents)",
                kept="sum(cents) FILTER (WHERE returned_at IS NULL)",
                kept_and_priced="count(cents) FILTER (WHERE returned_at IS NULL)",
            )
        )
        .join(sales.products.withColumnRenamed("id", "product_id"), "product_id")
    )
    amount_exprs = {
        "gmv": "sold",
        "net_revenue": "kept",
        "gross_margin": f"kept - kept_and_priced * {cents('cost')}",
    }
    totals = product_totals.rollup(*PRODUCT_HIERARCHY).agg(
        *named_exprs(
            depth=f"bigint({len(PRODUCT_HIERARCHY)} - bit_count(grouping_id()))",
            line_count="sum(lines)",
            returned_lines="sum(returned)",
            uncosted_lines="sum(lines - returned - if(cost IS NULL, 0, kept_and_priced))",
            **{
                name: f"{round_to_cents_sql(f'(coalesce(sum({expr}), 0) / 100)')} / 100"
                for name, expr in amount_exprs.items()
            },
        )
    )
    return totals.select("depth", *totals.drop("depth").columns)


def fulfilment_times(sales: Sales) -> DataFrame:
    """Summarize stage durations in hours by order month and country, counting unfinished and negative ones separately.

    Exact quantiles are computed from counts per duration, so no single task has to process all of a group's lines.
    """
    stages_sql = ", ".join(
        f"'{stage}', {start_col}, {end_col}"
        for stage, (start_col, end_col) in STAGES.items()
    )
    durations = materialize(
        sales.valid_lines("country")
        .selectExpr(
            "country",
            "created_at",
            f"stack({len(STAGES)}, {stages_sql}) AS (stage, began, ended)",
        )
        .filter("began IS NOT NULL")
        .withColumn("month", F.expr(month_start_sql("created_at")))
        .selectExpr(*STAGE_KEY, "CAST(ended - began AS decimal(18, 6)) AS seconds")
    )
    counts = durations.groupBy(*STAGE_KEY).agg(
        *named_exprs(
            timed_lines="count_if(seconds >= 0)",
            unended_lines="count_if(seconds IS NULL)",
            backward_lines="count_if(seconds < 0)",
            avg_hours="try_divide(double(sum(seconds) FILTER (WHERE seconds >= 0)), 3600 * count_if(seconds >= 0))",
        )
    )
    quantiles = exact_quantiles_by_group(
        durations.filter("seconds >= 0"),
        "seconds",
        STAGE_KEY,
        {"median": 0.5, "p90": 0.9},
    )
    joined = counts.alias("counts").join(
        quantiles.alias("spread"),
        null_safe_join_condition("counts", "spread", STAGE_KEY),
        "left",
    )
    return joined.selectExpr(
        "counts.*", "median / 3600 AS median_hours", "p90 / 3600 AS p90_hours"
    )
