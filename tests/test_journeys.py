from datetime import date

from tests.comparing import assert_same_rows
from tests.shops import (
    parse_timestamp,
    make_order_item,
    assign_event_ids,
    make_session_events,
    write_source_tables,
)
from tillroll.queries import journeys, operations

SECONDS_PER_HOUR = 3600
SINGLE_BUYER_TABLES = {"products": [{"id": 1}], "users": [{"id": 1}]}


def test_attribution_window_bounds_are_inclusive(spark, tmp_path):
    offsets_by_source = {
        "too early": -1,
        "first": 0,
        None: 5,
        "tied": 720 * SECONDS_PER_HOUR,
        "last": 720 * SECONDS_PER_HOUR,
        "too late": 720 * SECONDS_PER_HOUR + 1,
    }
    events = assign_event_ids(
        *(
            make_session_events("s", ("home", offset), source=source, user_id=1)
            for source, offset in offsets_by_source.items()
        )
    )
    order_items = [
        make_order_item(1, 1, 1, 1, "2024-04-09 01:00"),
        make_order_item(2, 2, 1, 1, "2024-01-01"),
    ]
    source_dir = write_source_tables(
        tmp_path, order_items=order_items, web_events=events * 2, **SINGLE_BUYER_TABLES
    )
    attribution = journeys.order_attribution(spark, source_dir)
    assert_same_rows(
        attribution.drop("user_id", "order_date"),
        [(1, 10, "first", "last", 3), (2, 10, None, None, 0)],
    )


def test_abandoned_cart_matches_first_order_at_or_after_cart_time(spark, tmp_path):
    events = assign_event_ids(
        make_session_events("same instant", ("cart", -60), ("cart", 0), user_id=1),
        make_session_events("afterwards", ("cart", 1), user_id=1),
        make_session_events("anonymous", ("cart", -60)),
        make_session_events("bought", ("purchase", -90), ("cart", -60), user_id=1),
    )
    order_items = [
        make_order_item(1, 9, 1, 1, "2024-03-10 01:00"),
        make_order_item(2, 8, 1, 1, "2024-03-10 01:00", 5.0),
    ]
    order_items.append(make_order_item(3, 7, 1, 1, "2024-03-10 00:59:30"))
    carts = journeys.abandoned_carts(
        spark,
        write_source_tables(
            tmp_path, order_items=order_items, web_events=events, **SINGLE_BUYER_TABLES
        ),
    )
    expected = [
        ("same instant", 1, 8, 5),
        ("afterwards", 1, None, None),
        ("anonymous", None, None, None),
    ]
    assert_same_rows(
        carts.select("session_id", "user_id", "next_order_id", "next_order_value"),
        expected,
    )


def test_browsing_features_ignore_events_at_or_after_cutoff(spark, tmp_path):
    # The cutoff is 2024-03-11, so the purchase is excluded and the cart counts as abandoned.
    events = assign_event_ids(
        make_session_events(
            "s",
            ("product", 0),
            ("cart", 5),
            ("purchase", 23 * SECONDS_PER_HOUR),
            user_id=1,
        )
    )
    order_items = [
        make_order_item(1, 1, 1, 1, "2024-01-01"),
        make_order_item(2, 2, 1, 1, "2024-06-09"),
    ]
    source_dir = write_source_tables(
        tmp_path, order_items=order_items, web_events=events * 2, **SINGLE_BUYER_TABLES
    )
    assert_same_rows(
        journeys.browsing_features(spark, source_dir), [(1, 1, 1, 1, 1, 1, 1)]
    )


def test_margin_excludes_returns_and_items_with_null_price_or_cost(spark, tmp_path):
    products = [{"id": 1, "department": "Men", "cost": 4.0}, {"id": 2}]
    order_items = [
        make_order_item(1, 1, 1, 1, "2024-01-01"),
        make_order_item(2, 1, 1, 1, "2024-01-01", None),
        make_order_item(3, 1, 1, 2, "2024-01-01", 7.0),
    ]
    order_items.append(
        make_order_item(
            4, 1, 1, 1, "2024-01-01", 20.0, returned_at=parse_timestamp("2024-02-01")
        )
    )
    source_dir = write_source_tables(
        tmp_path, order_items=order_items, products=products, users=[{"id": 1}]
    )
    margins = operations.margin_rollup(spark, source_dir)
    expected = [
        (0, None, 4, 1, 2, 37, 17, 6),
        (1, "Men", 3, 1, 1, 30, 10, 6),
        (1, None, 1, 0, 1, 7, 7, 0),
    ]
    assert_same_rows(margins.filter("depth < 2").drop("category", "brand"), expected)


def test_fulfilment_quantiles_are_interpolated(spark, tmp_path):
    ship_times = [
        parse_timestamp("2024-03-10 01:00"),
        parse_timestamp("2024-03-10 03:00"),
        parse_timestamp("2024-03-10 13:00"),
        parse_timestamp("2024-03-09"),
        None,
    ]
    order_items = [
        make_order_item(i, 1, 1, 1, "2024-03-10", shipped_at=shipped_at)
        for i, shipped_at in enumerate(ship_times)
    ]
    result = operations.fulfilment_times(
        spark,
        write_source_tables(tmp_path, order_items=order_items, **SINGLE_BUYER_TABLES),
    )
    expected = [
        ("ship", 3, 1, 1, 17 / 3, 3, 11),
        ("deliver", 0, 4, 0, None, None, None),
    ]
    assert_same_rows(result, [(date(2024, 3, 1), None, *row) for row in expected])
