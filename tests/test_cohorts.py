from datetime import date

from tests.comparing import assert_same_rows
from tillroll.operators import cohorts

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in range(1, 6))


def test_retention_is_sparse_and_starts_at_one(example):
    expected = [
        (JANUARY, 0, 2, 2, 1),
        (JANUARY, 1, 1, 2, 0.5),
        (JANUARY, 5, 1, 2, 0.5),
        (FEBRUARY, 0, 1, 1, 1),
        (MARCH, 0, 1, 1, 1),
        (MARCH, 1, 1, 1, 1),
        (MAY, 0, 1, 1, 1),
    ]
    assert_same_rows(cohorts.cohort_retention(example), expected)


def test_cohort_matrix_has_nulls_for_months_without_orders(example):
    matrix = dict(cohorts.cohort_matrix(cohorts.cohort_retention(example)).collect())
    assert matrix[JANUARY] == [1, 0.5, None, None, None, 0.5]
    assert matrix[MAY] == [1, None, None, None, None, None]


def test_cumulative_gmv_carries_forward_through_months_without_orders(example):
    january_df = cohorts.cohort_value_by_channel(example).filter(
        "cohort_month = DATE'2024-01-01'"
    )
    gmv_df = january_df.select("months_since_signup", "gmv", "cumulative_gmv_per_user")
    assert_same_rows(
        gmv_df,
        [
            (0, 45, 22.5),
            (1, 30, 37.5),
            (2, 0, 37.5),
            (3, 0, 37.5),
            (4, 0, 37.5),
            (5, 40, 57.5),
        ],
    )


def test_churn_history_horizon_bounds_are_inclusive(example):
    # User 1 is churned at the March cutoff, but active at the April cutoff due to an order line exactly 90 days later.
    expected = [
        (FEBRUARY, 2, 1, 0.5, 15),
        (MARCH, 3, 3, 1, 0),
        (APRIL, 4, 2, 0.5, 65 / 4),
    ]
    assert_same_rows(cohorts.churn_rate_history(example), expected)
