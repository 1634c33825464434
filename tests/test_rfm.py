import math

import pytest

from tests.comparing import assert_same_rows
from tests.shops import create_df
from tillroll.operators import rfm, segments
from tillroll.queries import rfm as queries

METRICS_SCHEMA = (
    "user_id bigint, frequency bigint, monetary double, recency_days bigint"
)


@pytest.fixture(scope="module")
def mart(example):
    return rfm.segment_buyers(example)


def test_worked_example(mart):
    expected = [
        (1, 3, 100, 0, 151, 1 / 3, 5, 5, 5, 15, rfm.HIGH_VALUE_ACTIVE),
        (2, 1, 15, 172, 0, 0, 1, 1, 2, 4, rfm.DORMANT),
        (3, 1, 75, 91, 0, 0, 3, 2, 4, 9, rfm.GENERAL),
        (4, 1, 60, 46, 0, 0, 4, 3, 3, 10, rfm.GENERAL),
        (5, 1, 8, 131, 0, 0, 2, 4, 1, 7, rfm.GENERAL),
    ]
    assert_same_rows(mart, expected)


def test_segment_summary_includes_empty_segments(mart):
    summary = segments.segment_summary(mart).select(
        "display_order", "users", "user_share", "monetary"
    )
    expected = [
        (1, 1, 0.2, 100),
        (2, None, None, None),
        (3, 3, 0.6, 143),
        (4, 1, 0.2, 15),
        (5, None, None, None),
    ]
    assert_same_rows(summary, expected)


def test_country_filter_normalises_names_and_preserves_segments(mart, example):
    detail = segments.rfm_user_detail(mart, example.users, country="Brazil")
    assert_same_rows(
        detail.select("user_id", "user_segment"),
        [(1, rfm.HIGH_VALUE_ACTIVE), (2, rfm.DORMANT)],
    )


def test_monetary_score_ranks_by_cents_with_nulls_first_and_user_id_tiebreak(spark):
    spend = [0.1 + 0.2, 0.3, None, -4.0, 0.296]
    metrics = create_df(
        spark,
        [(user_id, 1, amount, 0) for user_id, amount in enumerate(spend)],
        METRICS_SCHEMA,
    )
    assert_same_rows(
        rfm.rfm_scores(metrics).select("user_id", "m_score"),
        [(0, 3), (1, 4), (2, 1), (3, 2), (4, 5)],
    )


def test_uses_lowest_scores_when_fewer_buyers_than_quintiles(spark):
    metrics = create_df(spark, [(1, 2, 5.0, 9), (2, 1, 9.0, 3)], METRICS_SCHEMA)
    assert_same_rows(
        rfm.rfm_scores(metrics).select("user_id", *rfm.SCORE_SORT_KEYS),
        [(1, 1, 2, 1), (2, 2, 1, 2)],
    )


@pytest.mark.parametrize("tables", ["messy_dir", "medium_dir", "empty_dir"])
def test_approximate_scores_are_within_tolerance_and_equal_for_ties(
    spark, tables, request
):
    buyers = (
        queries.approx_rfm_scores(spark, request.getfixturevalue(tables))
        .toArrow()
        .to_pandas()
    )
    tolerance = 0.001 + 1 / max(len(buyers), 1)
    sort_keys = {
        "r_score": -buyers.recency_days,
        "f_score": buyers.frequency,
        "m_score": buyers.monetary.round(2).fillna(-math.inf),
    }
    for score_column, sort_key in sort_keys.items():
        fraction_below = (sort_key.rank(method="min") - 1) / len(buyers)
        assert (
            buyers[score_column]
            .between(
                1 + 5 * (fraction_below - tolerance) // 1,
                1 + 5 * (fraction_below + tolerance) // 1,
            )
            .all()
        )
        assert buyers[score_column].between(1, 5).all()
        assert (buyers[score_column].groupby(sort_key).nunique() == 1).all()
        assert buyers[score_column].groupby(sort_key).first().is_monotonic_increasing
