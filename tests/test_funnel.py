from tests.comparing import assert_same_rows
from tests.shops import (
    create_df,
    assign_event_ids,
    make_session_events,
    write_source_tables,
)
from tillroll import Shop
from tillroll.operators import funnel

SECONDS_PER_DAY = 86_400


def create_events_df(spark, source_dir, *sessions):
    return Shop(
        spark, write_source_tables(source_dir, web_events=assign_event_ids(*sessions))
    ).table("web_events")


def test_stages_are_independent_and_sessions_are_split_by_browser(spark, example_dir):
    expected = [
        ("Email", "Chrome", 3, 2, 1, 2, 0.5, 2, 2 / 3),
        ("Email", "Safari", 1, 0, 0, 0, None, None, 0),
    ]
    assert_same_rows(
        funnel.purchase_funnel(Shop(spark, example_dir).table("web_events")), expected
    )


def test_ordered_funnel_skips_out_of_order_events(spark, tmp_path):
    early_events = [("cart", 0), ("purchase", 5), ("product", 10), ("purchase", 20)]
    events = create_events_df(
        spark,
        tmp_path,
        make_session_events(
            "a",
            *early_events,
            ("cart", 3 * SECONDS_PER_DAY),
            ("cart", 4 * SECONDS_PER_DAY),
            ("purchase", 9 * SECONDS_PER_DAY),
            browser="days apart",
        ),
        make_session_events(
            "b", ("purchase", 7), ("cart", 7), ("product", 7), browser="all at once"
        ),
        make_session_events(
            "c", ("product", 0), ("purchase", 1), ("cart", 2), browser="purchase first"
        ),
        make_session_events("d", ("cart", 0), ("purchase", 1), browser="no view"),
        make_session_events(
            None, ("product", 0), ("cart", 1), ("purchase", 5400.25), browser=None
        ),
        make_session_events(
            "e", ("product", 0), ("cart", 1), ("purchase", 2), browser=None
        ),
    )
    expected = [
        ("days apart", 1, 1, 1, 1, 9 * SECONDS_PER_DAY - 10),
        ("all at once", 1, 1, 1, 1, 0),
        ("purchase first", 1, 1, 1, 0, None),
        ("no view", 1, 0, 0, 0, None),
        (None, 2, 2, 2, 2, 2701.125),
    ]
    assert_same_rows(funnel.ordered_funnel(events).drop("traffic_source"), expected)


def test_session_is_attributed_to_last_signed_in_user(spark, tmp_path):
    events = create_events_df(
        spark,
        tmp_path,
        make_session_events("shared", ("purchase", 5), user_id=3),
        make_session_events("shared", ("home", 5), user_id=1),
        make_session_events("shared", ("home", 0), user_id=2),
        make_session_events("shared", ("home", 9)),
        make_session_events("stranger", ("cart", 0), user_id=2),
        make_session_events("nobody", ("product", 0)),
    )
    result = funnel.funnel_by_segment(
        events, create_df(spark, [(1, "loyal")], "user_id bigint, user_segment string")
    )
    expected = [
        ("loyal", 1, 1, 0, 0, 1, 1),
        ("non_buyer", 1, 1, 0, 1, 0, 0),
        ("anonymous", 0, 1, 1, 0, 0, 0),
    ]
    assert_same_rows(result, expected)
