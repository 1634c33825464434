"""Clickstream and order analysis: browsing features, channel attribution and abandoned carts.

Both tables can be heavily skewed towards one account, so orders are never joined to events on user_id alone.
They are sorted into a single range-partitioned timeline and then joined on their ordinal in it.
"""

import datetime

from pyspark.sql import DataFrame

from tillroll.functions.columns import day, named_exprs
from tillroll.functions.joins import join_dimension
from tillroll.functions.running import assign_asof_ordinals
from tillroll.operators.features import HORIZON_DAYS
from tillroll.operators.funnel import SESSION_OWNER_SQL, SESSION_KEY

ATTRIBUTION_HOURS = 720
IS_ABANDONED = (
    "bool_or(event_type <=> 'cart') AND NOT bool_or(event_type <=> 'purchase')"
)
BROWSING_COUNTS = (
    "sessions",
    "recent_sessions",
    "email_sessions",
    "abandoned_sessions",
    "product_views",
)
BROWSING_FEATURES = ("browsing_recency_days", *BROWSING_COUNTS)


def browsing_features(
    users: DataFrame, events: DataFrame, cutoff: datetime.date | None
) -> DataFrame:
    """Add each user's browsing recency and activity counts before the cutoff. Duplicate events count once.

    Users without events get counts of 0 and a null recency.
    """
    sessions = (
        events.filter(
            f"user_id IS NOT NULL AND created_at < CAST({day(cutoff)} AS timestamp_ntz)"
        )
        .groupBy("user_id", *SESSION_KEY)
        .agg(
            *named_exprs(
                days_ago=f"bigint(datediff({day(cutoff)}, date(max(created_at))))",
                is_abandoned=IS_ABANDONED,
                product_views="count(DISTINCT if(event_type = 'product', id, NULL))",
            )
        )
    )
    browsing_stats = sessions.groupBy("user_id").agg(
        *named_exprs(
            browsing_recency_days="min(days_ago)",
            sessions="count(*)",
            recent_sessions=f"count_if(days_ago <= {HORIZON_DAYS})",
            email_sessions="count_if(traffic_source = 'Email')",
            abandoned_sessions="count_if(is_abandoned)",
            product_views="sum(product_views)",
        )
    )
    return users.join(browsing_stats, "user_id", "left").fillna(0, BROWSING_COUNTS)


def order_attribution(
    orders: DataFrame, events: DataFrame, lookback_hours: int = ATTRIBUTION_HOURS
) -> DataFrame:
    """Return each order with its first-touch channel, last-touch channel and touch count in the lookback window."""
    touches = events.filter(
        "user_id IS NOT NULL AND traffic_source IS NOT NULL"
    ).selectExpr("user_id", "created_at AS time", "0 AS side", "id", "traffic_source")
    # Both window bounds are inclusive: on equal timestamps, the start sorts before the touches and the end after them.
    bounds_sql = f"stack(2, order_date - INTERVAL {lookback_hours} HOURS, -1, order_date, 1) AS (time, side)"
    order_columns = ["user_id", "order_id", "order_date", "order_value"]
    sort_columns = ["user_id", "time", "side", "id"]
    touches, bounds = assign_asof_ordinals(
        touches.distinct(), orders.selectExpr(*order_columns, bounds_sql), sort_columns
    )

    attributed = bounds.groupBy(*order_columns).agg(
        *named_exprs(first="min(ordinal) + 1", last="max(ordinal)")
    )
    for bound in ("first", "last"):
        sources = touches.selectExpr(
            f"ordinal AS {bound}", f"traffic_source AS {bound}_source"
        )
        attributed = join_dimension(
            attributed, sources, bound, "left", spread_by=["order_id"]
        )
    return attributed.selectExpr(
        *order_columns,
        *(
            f"if(first <= last, {bound}_source, NULL) AS {bound}_touch_source"
            for bound in ("first", "last")
        ),
        "last - first + 1 AS touch_events",
    )


def abandoned_carts(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each abandoned-cart session with the user's first order at or after its last cart event."""
    last_cart_sql = "max(created_at) FILTER (WHERE event_type = 'cart')"
    sessions = events.groupBy(*SESSION_KEY).agg(
        *named_exprs(
            user_id=SESSION_OWNER_SQL, time=last_cart_sql, is_abandoned=IS_ABANDONED
        )
    )
    order_events = orders.selectExpr(
        "user_id", "order_date AS time", "order_id", "order_value"
    )
    # Carts have a null order_id, so they sort before orders with the same timestamp.
    order_events, carts = assign_asof_ordinals(
        order_events,
        sessions.filter("is_abandoned"),
        ["user_id", "time", "order_id", *SESSION_KEY],
    )

    next_orders = order_events.selectExpr(
        "struct(user_id, ordinal - 1 AS ordinal) AS place",
        "struct(order_id AS next_order_id, time AS next_order_at, order_value AS next_order_value) AS next",
    )
    joined = join_dimension(
        carts.selectExpr("*", "struct(user_id, ordinal) AS place"),
        next_orders,
        "place",
        "left",
        SESSION_KEY,
    )
    return joined.selectExpr(*SESSION_KEY, "user_id", "time AS last_cart_at", "next.*")
