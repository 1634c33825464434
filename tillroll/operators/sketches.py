"""Approximate distinct counts using mergeable sketches, which avoid shuffling user and session ids."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import month_start_sql, named_exprs
from tillroll.operators.funnel import CHANNEL_COLUMNS, COUNT_CONDITIONS
from tillroll.sources.sales import Sales

DIMENSIONS = ["month", "country", "category"]
# 2^14 buckets per sketch give a standard error of about 0.8%.
SKETCH_LG_K = 14
# Every task emits a full sketch for the largest channel. Merge in buckets first to avoid a single-task bottleneck.
MERGE_BUCKET_SQL = "spark_partition_id() % 512"


def buyer_sketches(sales: Sales) -> DataFrame:
    """A line count and a HyperLogLog sketch of the buyers per month, country and category."""
    lines = sales.valid_lines("country").selectExpr(
        "*", f"{month_start_sql('created_at')} AS month"
    )
    return lines.groupBy(*DIMENSIONS).agg(
        *named_exprs(
            line_count="count(*)", buyers=f"hll_sketch_agg(user_id, {SKETCH_LG_K})"
        )
    )


def approx_buyer_counts(sketches: DataFrame) -> DataFrame:
    """Compute line counts and approximate distinct buyers for all eight grouping sets from ``buyer_sketches`` alone."""
    grouped_dimensions_sql = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in DIMENSIONS
    )
    rolled_up = sketches.cube(*DIMENSIONS).agg(
        *named_exprs(
            grouped_by=f"coalesce(nullif(concat_ws(',', {grouped_dimensions_sql}), ''), 'all')",
            line_count="sum(line_count)",
            approx_users="hll_sketch_estimate(hll_union_agg(buyers))",
        )
    )
    return rolled_up.select("grouped_by", *DIMENSIONS, "line_count", "approx_users")


def approx_purchase_funnel(events: DataFrame) -> DataFrame:
    """Estimate funnel counts per traffic source and browser in a single pass.

    A theta sketch keeps the smallest session hashes. It is exact for small channels and is unaffected by
    duplicate events or event order.
    """
    # Hash first so that a null or empty session id also counts as a session.
    hashed_events = events.selectExpr(
        *CHANNEL_COLUMNS, "event_type", "xxhash64(session_id) AS visit"
    )
    sketch_exprs = {
        count_col: f"theta_sketch_agg(if({condition}, visit, NULL), {SKETCH_LG_K})"
        for count_col, condition in COUNT_CONDITIONS.items()
    }
    estimate_exprs = {
        count_col: f"theta_sketch_estimate(theta_union_agg({count_col}, {SKETCH_LG_K}))"
        for count_col in COUNT_CONDITIONS
    }
    partial_sketches = hashed_events.groupBy(
        *CHANNEL_COLUMNS, *named_exprs(lane=MERGE_BUCKET_SQL)
    ).agg(*named_exprs(event_rows="count(*)", **sketch_exprs))
    return partial_sketches.groupBy(*CHANNEL_COLUMNS).agg(
        *named_exprs(event_rows="sum(event_rows)", **estimate_exprs)
    )
