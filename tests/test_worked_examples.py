"""Tests that check reports against hand-calculated results on small datasets."""

from datetime import date

import pytest

from tests.comparing import assert_same_rows
from tests.shops import (
    parse_timestamp,
    make_order_item,
    assign_event_ids,
    make_session_events,
    write_source_tables,
)
from tillroll.operators.rfm import (
    DORMANT,
    GENERAL,
    HIGH_VALUE_ACTIVE,
    HIGH_VALUE_AT_RISK,
    NEW_OR_PROMISING,
)
from tillroll.queries import all_queries, cohorts, jobs

# Before the cutoff, example users 1, 2, 3 and 5 had RFM scores of 2-4-4, 1-1-2, 4-2-3 and 3-3-1.
EXPECTED = {
    "segment_migration": [
        (HIGH_VALUE_AT_RISK, HIGH_VALUE_ACTIVE, 1, 1),
        (DORMANT, DORMANT, 1, 1),
        (NEW_OR_PROMISING, GENERAL, 1, 1),
        (GENERAL, GENERAL, 1, 1),
        (None, GENERAL, 1, 1),
    ],
    "churn_by_segment": [
        (HIGH_VALUE_AT_RISK, 1, 0, 0, 40),
        (DORMANT, 1, 1, 1, 0),
        (NEW_OR_PROMISING, 1, 0, 0, 25),
        (GENERAL, 1, 1, 1, 0),
    ],
    "country_segment_mix": [
        ("Brazil", HIGH_VALUE_ACTIVE, 1, 0.5, 3, 100, 100),
        ("Brazil", DORMANT, 1, 0.5, 1, 15, 15),
        ("Germany", GENERAL, 1, 1, 1, 75, 75),
        ("China", GENERAL, 2, 1, 1, 68, 34),
    ],
    "rfm_quadrants": [
        (1, 3, 100, 1, 60, True, True),
        (2, 1, 15, 1, 60, False, False),
        (3, 1, 75, 1, 60, False, True),
        (4, 1, 60, 1, 60, False, False),
        (5, 1, 8, 1, 60, False, False),
    ],
    "insight_summary": [(0.5, 0, 1 / 3, 7 / 5, "China", 2)],
    "retained_vs_churned": [("Retained", 1.5, 115), ("Churned", 1, 26.5)],
    "funnel_by_source": [("Email", 4, 2, 1, 2)],
    "funnel_stages": [
        ("Sessions", 1, 4, 1),
        ("Viewed Product", 2, 2, 0.5),
        ("Added to Cart", 3, 1, 0.25),
        ("Purchased", 4, 2, 0.5),
    ],
    "funnel_top_channels": [
        (1, "Email", "Chrome", 3, 2, 1, 2, 0.5, 2, 2 / 3),
        (2, "Email", "Safari", 1, 0, 0, 0, None, None, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows_on_example_shop(spark, example_dir, name):
    assert_same_rows(all_queries()[name](spark, example_dir), EXPECTED[name])


def test_quick_conversion_requires_first_order_within_30_days_after_signup(
    spark, tmp_path
):
    first_order_times = [
        "2023-12-31",
        "2024-01-01 08:00",
        "2024-01-31 23:00",
        "2024-02-01",
    ]
    lines = [
        make_order_item(user_id, user_id, user_id, 1, timestamp)
        for user_id, timestamp in enumerate(first_order_times)
    ]
    lines.append(make_order_item(9, 9, 0, 1, "2024-01-02"))
    users = [
        {
            "id": user_id,
            "traffic_source": "Ad",
            "created_at": parse_timestamp("2024-01-01 12:00"),
        }
        for user_id in range(5)
    ]
    source_dir = write_source_tables(
        tmp_path, order_items=lines, products=[{"id": 1}], users=users
    )
    assert_same_rows(
        cohorts.first_order_conversion(spark, source_dir),
        [(date(2024, 1, 1), "Ad", 5, 4, 2, 1, 0.8)],
    )


def test_second_order_curve_right_censors_one_time_buyers(spark, tmp_path):
    # Users 1 and 2 reorder after 2 and 10 days. User 3 is censored after 10 days, user 4 after 5.
    order_days = {1: [1, 3, 4], 2: [1, 11], 3: [1], 4: [6]}
    lines = [
        make_order_item(100 * user_id + day, day, user_id, 1, f"2024-01-{day:02}")
        for user_id in order_days
        for day in order_days[user_id]
    ]
    source_dir = write_source_tables(
        tmp_path,
        order_items=lines,
        products=[{"id": 1}],
        users=[{"id": user_id} for user_id in order_days],
    )
    assert_same_rows(
        cohorts.second_order_curve(spark, source_dir),
        [(2, 4, 1, 1 / 4), (10, 2, 1, 5 / 8)],
    )


def test_source_audit_counts_each_data_quality_issue(spark, tmp_path):
    lines = [make_order_item(1, 1, 1, 1, "2024-01-01", None)] * 3 + [
        make_order_item(65, 1, None, 7, "2024-01-01", status=None)
    ]
    lines.append(make_order_item(3, 1, 7, 1, "2024-01-01", status=""))
    events = assign_event_ids(
        make_session_events("a", ("home", 0)),
        make_session_events("a", ("home", 1), browser=None),
        make_session_events("", ("home", 0)),
    )
    events += [
        events[0],
        *({"id": 10 + i, "browser": browser} for i, browser in enumerate("AB")),
    ]
    users = [
        {"id": 1, "country": "", "gender": "F", "age": 0, "traffic_source": "Ad"},
        {"id": 2, "country": "Peru"},
    ]
    source_dir = write_source_tables(
        tmp_path,
        order_items=lines,
        products=[{"id": 1}],
        users=users,
        web_events=events,
    )
    expected = {
        ("order_items", 5): {
            "repeated": 2,
            "unknown_user": 2,
            "unknown_product": 1,
            "null_status": 1,
            "null_price": 3,
        },
        ("products", 1): {"null_category": 1},
        ("users", 2): {"incomplete": 1},
        ("web_events", 6): {"repeated": 1, "null_session": 2, "split_session": 3},
    }
    expected_rows = [
        (table, *check, total)
        for (table, total), checks in expected.items()
        for check in checks.items()
    ]
    assert_same_rows(jobs.source_audit(spark, source_dir), expected_rows)
