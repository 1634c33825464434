"""Model features from before a cutoff date, and churn and spend labels from the cutoff onwards."""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.functions.columns import day, named_exprs
from tillroll.operators.orders import buyer_totals, buyer_totals_around
from tillroll.sources.sales import Sales

HORIZON_DAYS = 90

# The eleven model features, in vector order within each type, and the two labels.
CATEGORICAL_FEATURES = ("country", "gender", "traffic_source")
NUMERIC_FEATURES = (
    "frequency",
    "monetary",
    "avg_order_value",
    "recency_days",
    "tenure_days",
    "avg_categories_per_order",
    "return_rate",
    "age",
)
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
CHURN, SPEND = "churned_next_90d", "clv_next_90d"

DEMOGRAPHICS = ("country", "gender", "age", "traffic_source")
HAS_ALL_FEATURES_SQL = " AND ".join(
    [
        *(f"{feature} IS NOT NULL" for feature in FEATURES),
        *(f"NOT isnan({feature})" for feature in NUMERIC_FEATURES),
    ]
)


def cutoff_date(sales: Sales, horizon_days: int = HORIZON_DAYS) -> datetime.date | None:
    """Return the date one horizon before the latest valid line. The label window spans ``horizon_days + 1`` dates."""
    latest_date = sales.latest_date()
    return latest_date and latest_date - datetime.timedelta(horizon_days)


def time_split(sales: Sales, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Mark each valid line as history or future. An order may have lines on both sides of the cutoff."""
    cutoff_sql = day(cutoff_date(sales, horizon_days))
    dated_lines = sales.valid_lines().selectExpr(
        "id AS order_item_id",
        "order_id",
        "user_id",
        "date(created_at) AS line_date",
        f"{cutoff_sql} AS cutoff",
    )
    return dated_lines.selectExpr(
        "*", "if(line_date < cutoff, 'history', 'future') AS period"
    )


def features_from_totals(
    totals: DataFrame, cutoff_sql: str, inflated: bool = True, keep: Iterable[str] = ()
) -> DataFrame:
    """Derive features as of ``cutoff_sql`` from ``buyer_totals`` with demographics, retaining the ``keep`` columns.

    By default ``monetary`` and ``return_rate`` are multiplied by the user's line count. That is the
    established definition of the mart, which saved models and dashboards depend on. ``inflated=False`` gives
    the actual spend and a rate between 0 and 1.
    """
    factor = "double(line_count)" if inflated else "1D"
    return totals.select(
        "user_id",
        *DEMOGRAPHICS,
        "frequency",
        *named_exprs(
            monetary=f"cents * {factor} / 100",
            avg_order_value="try_divide(cents, 100 * priced_orders)",
            recency_days=f"bigint(datediff({cutoff_sql}, last_order_date))",
            tenure_days="bigint(datediff(last_order_date, first_order_date))",
            avg_categories_per_order="try_divide(order_categories, frequency)",
            return_rate=f"try_divide(returned_orders * {factor}, frequency)",
        ),
        *keep,
    )


def user_features(
    sales: Sales, cutoff: datetime.date | None, inflated: bool = True
) -> DataFrame:
    """Compute features for users with a valid line before the cutoff. Returns count even if made after it."""
    return features_from_totals(
        buyer_totals(sales.before(cutoff), *DEMOGRAPHICS), day(cutoff), inflated
    )


def labelled_features(
    sales: Sales, cutoff: datetime.date | None, inflated: bool = True
) -> DataFrame:
    """Return ``user_features`` with labels: spend from the cutoff onwards, and churn if that period has no lines."""
    totals = buyer_totals_around(sales, cutoff, *DEMOGRAPHICS)
    labels = {
        SPEND: "coalesce(later_cents, 0) / 100",
        CHURN: "bigint(later_cents IS NULL)",
    }
    return features_from_totals(
        totals.select("*", *named_exprs(**labels)), day(cutoff), inflated, keep=labels
    )


def ml_churn_clv_features(
    sales: Sales, horizon_days: int = HORIZON_DAYS, inflated: bool = True
) -> DataFrame:
    """Build the feature mart: ``labelled_features`` at the latest cutoff with a complete label window."""
    return labelled_features(sales, cutoff_date(sales, horizon_days), inflated)


def complete_cases(features: DataFrame) -> DataFrame:
    """Filter to users with all eleven features. Missing values are not imputed and outliers are kept."""
    return features.filter(HAS_ALL_FEATURES_SQL)


def user_profile(
    features: DataFrame, user_ids: Iterable[int] | None = None
) -> DataFrame:
    """Unpivot the eleven features of all or selected users into name/value rows to display with a prediction."""
    if user_ids is not None:
        features = features.filter(col("user_id").isin(list(user_ids)))
    stack_rows = [
        *(f"'{name}', double({name}), string(NULL)" for name in NUMERIC_FEATURES),
        *(f"'{name}', double(NULL), {name}" for name in CATEGORICAL_FEATURES),
    ]
    return features.selectExpr(
        "user_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (feature, numeric_value, text_value)",
    )
