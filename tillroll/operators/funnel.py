"""The purchase funnel: sessions that view a product, add to cart and purchase.

A session is a distinct (session_id, traffic_source, browser), compared with null-safe equality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from tillroll.functions.columns import named_exprs, null_safe_join_condition
from tillroll.functions.running import exact_medians_by_group, top_n
from tillroll.storage.scratch import materialize

CHANNEL_COLUMNS = ["traffic_source", "browser"]
SESSION_KEY = ["session_id", *CHANNEL_COLUMNS]
# A session is attributed to its last signed-in user.
SESSION_OWNER_SQL = (
    "max_by(user_id, struct(created_at, id)) FILTER (WHERE user_id IS NOT NULL)"
)
# Maps each funnel stage to its event type.
STAGES = {"viewed_product": "product", "added_to_cart": "cart", "purchased": "purchase"}
# Maps each count column to the event condition that qualifies a session for it.
COUNT_CONDITIONS = {"sessions": "true"} | {
    f"sessions_{stage}": f"event_type = '{event_type}'"
    for stage, event_type in STAGES.items()
}
COUNT_COLUMNS = list(COUNT_CONDITIONS)
# Maps each rate to its (numerator, denominator) columns.
RATES = {
    "view_to_cart_rate": ("sessions_added_to_cart", "sessions_viewed_product"),
    "cart_to_purchase_rate": ("sessions_purchased", "sessions_added_to_cart"),
    "overall_conversion_rate": ("sessions_purchased", "sessions"),
}
# Chart labels for the four count columns.
COUNT_LABELS = ["Sessions", "Viewed Product", "Added to Cart", "Purchased"]


def session_flags(events: DataFrame) -> DataFrame:
    """Return one row per session with an independent flag for each stage, regardless of event order."""
    return events.groupBy(*SESSION_KEY).agg(*_stage_flags())


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Compute sessions per stage and conversion rates for each traffic source and browser."""
    return with_conversion_rates(
        session_flags(events).groupBy(*CHANNEL_COLUMNS).agg(*_stage_counts())
    )


def with_conversion_rates(counts: DataFrame) -> DataFrame:
    """Add the three conversion rates; null on a zero denominator. Stages are independent, so a rate may exceed 1."""
    return counts.selectExpr(
        "*",
        *(
            f"try_divide({numerator}, {denominator}) AS {rate}"
            for rate, (numerator, denominator) in RATES.items()
        ),
    )


def funnel_by_source(funnel: DataFrame) -> DataFrame:
    """Sum the funnel mart's counts per non-null traffic source."""
    return (
        funnel.filter("traffic_source IS NOT NULL")
        .groupBy("traffic_source")
        .agg(*_summed_counts())
    )


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """Aggregate the funnel across all non-null traffic sources into one row per stage."""
    totals = funnel.filter("traffic_source IS NOT NULL").agg(*_summed_counts())
    stage_structs = (
        f"struct('{label}' AS stage, {position}L AS stage_order, {count_col} AS sessions,"
        f" try_divide({count_col}, sessions) AS session_share)"
        for position, (label, count_col) in enumerate(
            zip(COUNT_LABELS, COUNT_COLUMNS), start=1
        )
    )
    return totals.selectExpr(f"inline(array({', '.join(stage_structs)}))")


def funnel_top_channels(funnel: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` rows of the funnel mart by number of sessions."""
    return top_n(
        funnel,
        [desc("sessions"), *map(asc_nulls_last, CHANNEL_COLUMNS)],
        count,
        "channel_rank",
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Count distinct events and sessions per stage for each date and traffic source."""
    distinct_events = events.selectExpr(
        "id", "date(created_at) AS event_date", "event_type", *SESSION_KEY
    ).distinct()
    sessions = distinct_events.groupBy("event_date", *SESSION_KEY).agg(
        *named_exprs(events="count(*)"), *_stage_flags()
    )
    return sessions.groupBy("event_date", "traffic_source").agg(
        *named_exprs(event_count="sum(events)"), *_stage_counts()
    )


def funnel_by_segment(events: DataFrame, rfm: DataFrame) -> DataFrame:
    """Compute the funnel by the RFM segment of each session's attributed user."""
    sessions = events.groupBy(*SESSION_KEY).agg(
        *named_exprs(user_id=SESSION_OWNER_SQL), *_stage_flags()
    )
    # Aggregate per user before the join to avoid skew from anonymous sessions and very active users.
    user_counts = sessions.groupBy("user_id").agg(*_stage_counts())
    segment_sql = (
        "coalesce(user_segment, if(user_id IS NULL, 'anonymous', 'non_buyer'))"
    )
    return (
        user_counts.join(rfm.select("user_id", "user_segment"), "user_id", "left")
        .groupBy(*named_exprs(user_segment=segment_sql))
        .agg(*named_exprs(users="count(user_id)"), *_summed_counts())
        .selectExpr("*", "sessions_purchased / sessions AS overall_conversion_rate")
    )


def session_paths(events: DataFrame) -> DataFrame:
    """Find each session's earliest view, cart and purchase times, each at or after the previous step."""
    bounds = {
        f"{prefix}_{step}": f"{agg_func}(if(event_type = '{step}', created_at, NULL))"
        for step in ("cart", "purchase")
        for prefix, agg_func in (("first", "min"), ("last", "max"))
    }
    first_view_sql = "min(if(event_type = 'product', created_at, NULL))"
    sessions = materialize(
        events.groupBy(*SESSION_KEY).agg(*named_exprs(view_at=first_view_sql, **bounds))
    )

    # Only sessions with a cart before the first view, or a purchase before a cart, need a second pass over events.
    out_of_order = sessions.filter(
        "view_at <= last_cart AND (first_cart < view_at OR first_purchase < last_cart)"
    )
    end_date_sql = "date(greatest(last_cart, last_purchase))"
    session_days = out_of_order.selectExpr(
        *SESSION_KEY, f"explode(sequence(date(view_at), {end_date_sql})) AS day"
    ).alias("days")
    step_events = events.filter("event_type IN ('cart', 'purchase')")
    step_events = step_events.selectExpr(
        *SESSION_KEY, "event_type", "created_at", "date(created_at) AS day"
    ).alias("steps")
    step_events = materialize(
        step_events.join(
            session_days,
            null_safe_join_condition("steps", "days", [*SESSION_KEY, "day"]),
            "left_semi",
        )
    )
    return _resolve_step_time(
        _resolve_step_time(sessions, step_events, "view_at", "cart"),
        step_events,
        "cart_at",
        "purchase",
    )


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Compute the strict funnel, where steps must occur in order, with the median time from view to purchase."""
    duration_sql = "double(CAST(purchase_at - view_at AS decimal(18, 6)))"
    outcomes = materialize(
        session_paths(events).select(
            *CHANNEL_COLUMNS,
            *named_exprs(
                viewed="view_at IS NOT NULL",
                carted="cart_at IS NOT NULL",
                seconds=duration_sql,
            ),
        )
    )
    counts = outcomes.groupBy(*CHANNEL_COLUMNS).agg(
        *named_exprs(
            sessions="count(*)",
            viewed="count_if(viewed)",
            carted_after_view="count_if(carted)",
            purchased_after_cart="count(seconds)",
        )
    )
    medians = exact_medians_by_group(
        outcomes, "seconds", CHANNEL_COLUMNS, "median_seconds"
    )
    joined = counts.alias("counts").join(
        medians.alias("middles"),
        null_safe_join_condition("counts", "middles", CHANNEL_COLUMNS),
        "left",
    )
    return joined.select("counts.*", "median_seconds")


def _resolve_step_time(
    sessions: DataFrame, events: DataFrame, start_col: str, step: str
) -> DataFrame:
    """Replace ``first_<step>`` and ``last_<step>`` with ``<step>_at``, the earliest time at or after ``start_col``.

    The two bounds resolve nearly every session. Events are searched only when the step occurs on both sides
    of the start time. The join key includes the calendar day to avoid skew from very long sessions.
    """
    first_col = f"first_{step}"
    last_col = f"last_{step}"
    output_col = f"{step}_at"
    spans_start = f"({first_col} < {start_col} AND {start_col} <= {last_col})"
    resolved_from_bounds = sessions.filter(f"{spans_start} IS NOT TRUE").selectExpr(
        "*", f"if({first_col} >= {start_col}, {first_col}, NULL) AS {output_col}"
    )
    session_days = sessions.filter(spans_start).selectExpr(
        "*", f"explode(sequence(date({start_col}), date({last_col}))) AS day"
    )
    step_events = events.filter(f"event_type = '{step}'").selectExpr(
        *SESSION_KEY, "date(created_at) AS day", "created_at"
    )
    resolved_from_events = (
        session_days.alias("days")
        .join(
            step_events.alias("steps"),
            null_safe_join_condition("days", "steps", [*SESSION_KEY, "day"]),
        )
        .filter(f"created_at >= {start_col}")
        .groupBy(*(f"days.{column}" for column in sessions.columns))
        .agg(F.min("created_at").alias(output_col))
    )
    return resolved_from_bounds.unionByName(resolved_from_events).drop(
        first_col, last_col
    )


def _stage_flags() -> list[Column]:
    return named_exprs(
        **{
            stage: f"bool_or(event_type <=> '{event_type}')"
            for stage, event_type in STAGES.items()
        }
    )


def _stage_counts() -> list[Column]:
    return named_exprs(
        sessions="count(*)",
        **{f"sessions_{stage}": f"count_if({stage})" for stage in STAGES},
    )


def _summed_counts() -> list[Column]:
    return named_exprs(
        **{column: f"coalesce(sum({column}), 0)" for column in COUNT_COLUMNS}
    )
