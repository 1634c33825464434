"""Reports built on the RFM mart: segment size, geography, migration and predictive value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillroll.functions.columns import (
    cents,
    create_enumerated_df,
    named_exprs,
    null_safe_join_condition,
)
from tillroll.functions.running import exact_medians_by_group, with_rank
from tillroll.operators.overview import standardize_countries
from tillroll.operators.rfm import HIGH_VALUE_ACTIVE, HIGH_VALUE_AT_RISK, SEGMENTS

TOTAL_SPEND_SQL = f"sum({cents('monetary')}) / 100"


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Summarize users, spend and mean return rate for all five segments; empty segments have null metrics."""
    metrics = rfm.groupBy("user_segment").agg(
        *named_exprs(
            users="count(*)",
            monetary=f"coalesce({TOTAL_SPEND_SQL}, 0)",
            return_rate="avg(return_rate)",
        )
    )
    segments = create_enumerated_df(
        rfm.sparkSession, SEGMENTS, "user_segment", "display_order"
    )
    return segments.join(metrics, "user_segment", "left").selectExpr(
        "user_segment",
        "display_order",
        "users",
        "users / sum(users) OVER () AS user_share",
        "monetary",
        "return_rate",
    )


def rfm_user_detail(
    rfm: DataFrame, users: DataFrame, country: str | None = None
) -> DataFrame:
    """Join each buyer's metrics and segment to their standardized country, optionally filtering to one country."""
    countries = standardize_countries(users.selectExpr("id AS user_id", "country"))
    metrics = rfm.drop("r_score", "f_score", "m_score", "rfm_total")
    detail = countries.join(metrics, "user_id", "right")
    return detail if country is None else detail.filter(col("country") == country)


def country_segment_mix(detail: DataFrame) -> DataFrame:
    """Aggregate ``rfm_user_detail`` by country and segment, with user share, total spend and median spend."""
    group_cols = ["country", "user_segment"]
    segment_stats = detail.groupBy(*group_cols).agg(
        *named_exprs(
            users="count(*)", avg_frequency="avg(frequency)", gmv=TOTAL_SPEND_SQL
        )
    )
    medians = exact_medians_by_group(detail, "monetary", group_cols, "median_monetary")
    return (
        segment_stats.alias("sizes")
        .join(
            medians.alias("middles"),
            null_safe_join_condition("sizes", "middles", group_cols),
            "left",
        )
        .selectExpr(
            "sizes.country",
            "sizes.user_segment",
            "users",
            "users / sum(users) OVER (PARTITION BY sizes.country) AS share_of_country",
            "avg_frequency",
            "gmv",
            "median_monetary",
        )
    )


def segment_migration(previous_rfm: DataFrame, current_rfm: DataFrame) -> DataFrame:
    """Count segment transitions between two RFM marts; new buyers have a null ``from_segment``."""
    transitions = current_rfm.selectExpr("user_id", "user_segment AS to_segment").join(
        previous_rfm.selectExpr("user_id", "user_segment AS from_segment"),
        "user_id",
        "left",
    )
    counts = transitions.groupBy("from_segment", "to_segment").agg(
        *named_exprs(users="count(*)")
    )
    return counts.selectExpr(
        "*", "users / sum(users) OVER (PARTITION BY from_segment) AS share_of_from"
    )


def churn_by_segment(previous_rfm: DataFrame, future_spend: DataFrame) -> DataFrame:
    """Compute subsequent churn and spend per RFM segment. ``future_spend`` holds each retained user's ``spend``."""
    return (
        previous_rfm.join(future_spend, "user_id", "left")
        .groupBy("user_segment")
        .agg(
            *named_exprs(
                users="count(*)",
                churned_users="count_if(spend IS NULL)",
                churn_rate="count_if(spend IS NULL) / count(*)",
                avg_future_spend=f"coalesce(sum({cents('spend')}), 0) / 100 / count(*)",
            )
        )
    )


def high_value_buyers(rfm: DataFrame) -> DataFrame:
    return rfm.filter(col("user_segment").isin(HIGH_VALUE_ACTIVE, HIGH_VALUE_AT_RISK))


def rank_by_churn_risk(scores: DataFrame) -> DataFrame:
    """Add ``risk_rank``: 1 for the user most likely to churn."""
    return with_rank(scores, [desc("churn_probability"), "user_id"], "risk_rank")
