"""Recency, frequency and monetary (RFM) metrics, scores and segments for each buyer."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillroll.functions.columns import (
    day,
    named_exprs,
    number,
    collect_scalar,
    round_to_cents_sql,
)
from tillroll.functions.selection import exact_quantiles, ntile_sql_per_value
from tillroll.operators.orders import order_totals, user_totals
from tillroll.parallel import parallel_map
from tillroll.sources.sales import Sales
from tillroll.storage.scratch import materialize

# Segment labels as the dashboards show them, in display order.
HIGH_VALUE_ACTIVE = "高价值活跃用户"
NEW_OR_PROMISING = "新用户/潜力用户"
GENERAL = "一般用户"
DORMANT = "沉睡/低价值用户"
HIGH_VALUE_AT_RISK = "高价值流失预警"
SEGMENTS = (HIGH_VALUE_ACTIVE, NEW_OR_PROMISING, GENERAL, DORMANT, HIGH_VALUE_AT_RISK)
# Score conditions for each segment; buyers matching none default to GENERAL.
SEGMENT_RULES = {
    HIGH_VALUE_ACTIVE: "r_score >= 4 AND f_score >= 4 AND m_score >= 4",
    HIGH_VALUE_AT_RISK: "r_score <= 2 AND f_score >= 4 AND m_score >= 4",
    NEW_OR_PROMISING: "r_score >= 4 AND f_score <= 2",
    DORMANT: "r_score <= 2 AND f_score <= 2",
}

# Sort key for each score. Higher is better, and buyers with a null monetary value rank lowest on spend.
SCORE_SORT_KEYS = {
    "r_score": "(-recency_days)",
    "f_score": "frequency",
    "m_score": f"coalesce({round_to_cents_sql('monetary')}, double('-inf'))",
}
TOTALS_COLUMNS = [
    "user_id",
    "frequency",
    "cents",
    "first_order_date",
    "last_order_date",
    "last_line_date",
    "returned_orders",
]


def rfm_totals(sales: Sales) -> DataFrame:
    """Aggregate the per-buyer RFM inputs that are independent of other buyers' orders."""
    return sales.of_known_users(user_totals(order_totals(sales.lines()))).select(
        *TOTALS_COLUMNS
    )


def compute_metrics(totals: DataFrame, today: datetime.date | None) -> DataFrame:
    """Compute unscored metrics from ``rfm_totals``, with recency relative to ``today``."""
    return totals.selectExpr(*metric_expressions(day(today)))


def metric_expressions(today: str) -> list[str]:
    """Return the SQL expressions for ``compute_metrics``, given the reference date as SQL."""
    return [
        "user_id",
        "frequency",
        "cents / 100 AS monetary",
        f"bigint(datediff({today}, last_order_date)) AS recency_days",
        "bigint(datediff(last_order_date, first_order_date)) AS tenure_days",
        "returned_orders / frequency AS return_rate",
    ]


def rfm_metrics(totals: DataFrame) -> DataFrame:
    """Compute metrics from materialized totals as of the latest order line date across all buyers."""
    return compute_metrics(totals, today=collect_scalar(totals, "max(last_line_date)"))


def buyer_metrics(sales: Sales) -> DataFrame:
    """Compute ``rfm_metrics`` for all buyers, materializing the totals because scoring scans them repeatedly."""
    return rfm_metrics(materialize(rfm_totals(sales)))


def rfm_scores(metrics: DataFrame, num_tiles: int = 5) -> DataFrame:
    """Add exact R, F and M ntile scores over all buyers, and their sum. Ties are broken by user_id.

    A single search finds the tile boundaries for all three scores, without sorting or shuffling the buyers.
    """
    score_exprs = ntile_sql_per_value(
        metrics, list(SCORE_SORT_KEYS.values()), "user_id", num_tiles, metrics.count()
    )
    scored = metrics.select(
        "*", *named_exprs(**dict(zip(SCORE_SORT_KEYS, score_exprs)))
    )
    return scored.selectExpr("*", f"{' + '.join(SCORE_SORT_KEYS)} AS rfm_total")


def rfm_user_features(metrics: DataFrame) -> DataFrame:
    """Build the RFM mart: metrics, quintile scores and segment for each buyer."""
    when_clauses = " ".join(
        f"WHEN {rule} THEN '{label}'" for label, rule in SEGMENT_RULES.items()
    )
    return rfm_scores(metrics).selectExpr(
        "*", f"CASE {when_clauses} ELSE '{GENERAL}' END AS user_segment"
    )


def segment_buyers(sales: Sales) -> DataFrame:
    """Build the RFM mart from order lines."""
    return rfm_user_features(buyer_metrics(sales))


def approx_rfm_scores(
    metrics: DataFrame, num_tiles: int = 5, relative_error: float = 0.0002
) -> DataFrame:
    """Score buyers using single-pass approximate quantiles. Unlike exact ntiles, equal values get the same score.

    Each boundary's rank is off by at most ``relative_error`` times the buyer count. Task sketches are tree-aggregated.
    """
    probabilities = [i / num_tiles for i in range(1, num_tiles)]
    boundaries = metrics.select(*named_exprs(**SCORE_SORT_KEYS)).approxQuantile(
        list(SCORE_SORT_KEYS), probabilities, relative_error
    )
    score_exprs = {
        name: " + ".join(
            ["1L", *(f"bigint({sort_key} > {number(bound)})" for bound in bounds)]
        )
        for (name, sort_key), bounds in zip(SCORE_SORT_KEYS.items(), boundaries)
    }
    return metrics.select(
        "user_id", "frequency", "monetary", "recency_days", *named_exprs(**score_exprs)
    )


def rfm_quadrants(totals: DataFrame) -> DataFrame:
    """Flag whether each buyer is above the exact median order count and the exact median spend."""
    buyers = materialize(
        totals.selectExpr(
            "user_id",
            "frequency",
            f"{round_to_cents_sql('(cents / 100)')} / 100 AS monetary",
        )
    )
    metric_cols = ["frequency", "monetary"]
    medians = parallel_map(
        totals.sparkSession,
        lambda metric: exact_quantiles(buyers, metric, "user_id", [0.5])[0],
        metric_cols,
    )
    with_medians = buyers.withColumns(
        {
            f"median_{metric}": lit(median).cast("double")
            for metric, median in zip(metric_cols, medians)
        }
    )
    return with_medians.selectExpr(
        "*",
        *(
            f"({metric} > median_{metric}) IS TRUE AS high_{metric}"
            for metric in metric_cols
        ),
    )
