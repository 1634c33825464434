"""Headline figures, and buyers and revenue by country, category and month."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from tillroll.functions.columns import (
    cents,
    create_enumerated_df,
    month_start_sql,
    named_exprs,
    null_safe_join_condition,
    union_by_name,
)
from tillroll.functions.running import top_n
from tillroll.sources.sales import Sales

# Maps local spellings in the user table to the English names that map tools can geocode.
COUNTRY_ALIASES = {"Brasil": "Brazil", "Deutschland": "Germany"}
# Dashboard label ("other") for the row that aggregates all values outside the top N.
OTHER = "其他"


def country_distribution(sales: Sales) -> DataFrame:
    """Compute buyer count and gross merchandise value per country, without standardizing country names."""
    spend = sales.lines().groupBy("user_id").agg(*named_exprs(cents="sum(cents)"))
    return _buyers_and_gmv(sales.of_known_users(spend, "country"), "country")


def category_distribution(sales: Sales) -> DataFrame:
    """Compute buyer count and gross merchandise value per category. A user counts once in each category bought."""
    spend = (
        sales.lines()
        .groupBy("user_id", "category")
        .agg(*named_exprs(cents="sum(cents)"))
    )
    return _buyers_and_gmv(sales.of_known_users(spend), "category")


def monthly_active_users(sales: Sales) -> DataFrame:
    """Count distinct buyers per calendar month."""
    user_months = (
        sales.lines()
        .selectExpr("user_id", f"{month_start_sql('created_at')} AS month")
        .distinct()
    )
    return (
        sales.of_known_users(user_months)
        .groupBy("month")
        .agg(*named_exprs(active_users="count(*)"))
    )


def standardize_countries(
    df: DataFrame, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Replace ``country`` values that exactly match an alias with the standard name."""
    return df.replace(dict(aliases), subset="country")


def country_gmv_map(
    countries: DataFrame, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Prepare ``country_distribution`` for a map by merging country aliases and dropping null countries."""
    standardized = standardize_countries(
        countries.filter("country IS NOT NULL"), aliases
    )
    return standardized.groupBy("country").agg(
        *named_exprs(users="sum(users)", gmv=f"coalesce(sum({cents('gmv')}), 0) / 100")
    )


def overview_kpis(metrics: DataFrame) -> DataFrame:
    """Aggregate the RFM metrics to one row: buyer count, revenue, average order value and mean return rate."""
    gmv_sql = f"coalesce(sum({cents('monetary')}), 0) / 100"
    return metrics.agg(
        *named_exprs(
            users="count(*)",
            gmv=gmv_sql,
            avg_order_value=f"{gmv_sql} / sum(frequency)",
            avg_return_rate="avg(return_rate)",
        )
    )


def top_n_plus_other(
    df: DataFrame, label_col: str, value_col: str, count: int = 9
) -> DataFrame:
    """Return the top ``count`` rows of a materialized distribution, plus an "other" row summing any remaining rows."""
    df = df.selectExpr(f"{label_col} AS label", value_col)
    top_rows = top_n(
        df, [desc(value_col), asc_nulls_last("label")], count, "display_order"
    )
    remaining_rows = df.alias("rest").join(
        top_rows.alias("leaders"),
        null_safe_join_condition("rest", "leaders", ["label"]),
        "left_anti",
    )
    other_rows = remaining_rows.select(
        *named_exprs(display_order=f"{count + 1}L", label=f"'{OTHER}'"), value_col
    )
    return top_rows.unionByName(
        other_rows.groupBy("display_order", "label").agg(
            F.sum(value_col).alias(value_col)
        )
    )


def top_countries_and_categories(
    countries: DataFrame, categories: DataFrame, count: int = 9
) -> DataFrame:
    """Union ``top_n_plus_other`` by buyer count for both materialized distributions, tagged by ``dimension``."""
    return union_by_name(
        top_n_plus_other(df, dimension, "users", count).selectExpr(
            f"'{dimension}' AS dimension", "*"
        )
        for dimension, df in (("country", countries), ("category", categories))
    )


def retained_vs_churned(features: DataFrame) -> DataFrame:
    """Compare retained and churned users by their mean pre-cutoff ``frequency`` and ``monetary`` in the feature mart."""
    means = features.groupBy(*named_exprs(position="churned_next_90d + 1")).agg(
        *named_exprs(avg_frequency="avg(frequency)", avg_monetary="avg(monetary)")
    )
    groups = create_enumerated_df(
        features.sparkSession, ["Retained", "Churned"], "user_group"
    )
    return groups.join(means, "position", "left").drop("position")


def insight_summary(
    rfm: DataFrame, features: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return one summary row: churn rate, range of segment return rates, mean frequency and top country by buyers."""
    segments = rfm.groupBy("user_segment").agg(
        *named_exprs(
            return_rate="avg(return_rate)", orders="sum(frequency)", users="count(*)"
        )
    )
    segment_stats = segments.agg(
        *named_exprs(
            min_segment_return_rate="min(return_rate)",
            max_segment_return_rate="max(return_rate)",
            avg_frequency="sum(orders) / sum(users)",
        )
    )
    top_country = countries.orderBy(desc("users"), asc_nulls_last("country")).limit(1)
    summary = segment_stats.select(
        features.selectExpr("avg(churned_next_90d)").scalar().alias("churn_rate"),
        "*",
        top_country.selectExpr(
            "struct(country AS top_country, users AS top_country_users)"
        )
        .scalar()
        .alias("largest"),
    )
    return summary.select("*", "largest.*").drop("largest")


def _buyers_and_gmv(spend: DataFrame, dimension: str) -> DataFrame:
    return spend.groupBy(dimension).agg(
        *named_exprs(users="count(*)", gmv="sum(cents) / 100")
    )
