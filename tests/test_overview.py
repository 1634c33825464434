import pytest

from tests.comparing import assert_same_rows
from tests.shops import create_df
from tillroll.functions.columns import cents
from tillroll.operators import overview, rfm


def test_country_gmv_map_normalises_country_names(example):
    countries = overview.country_gmv_map(overview.country_distribution(example))
    assert_same_rows(
        countries, [("Brazil", 2, 115), ("China", 2, 68), ("Germany", 1, 75)]
    )


def test_overview_kpis(example):
    assert_same_rows(
        overview.overview_kpis(rfm.buyer_metrics(example)), [(5, 258, 258 / 7, 1 / 15)]
    )


@pytest.mark.parametrize(
    ("count", "expected"),
    [
        (4, [(1, "z", 9), (2, "B", 5), (3, "a", 5), (4, None, 5)]),
        (2, [(1, "z", 9), (2, "B", 5), (3, overview.OTHER, 10)]),
    ],
)
def test_top_n_adds_other_bucket_only_when_rows_remain(spark, count, expected):
    df = create_df(
        spark, [(None, 5), ("a", 5), ("B", 5), ("z", 9)], "name string, users bigint"
    )
    assert_same_rows(overview.top_n_plus_other(df, "name", "users", count), expected)


def test_monetary_sums_are_exact_and_preserve_fractional_cents(spark):
    total_expr = f"sum({cents('price')}) / 100"
    assert (
        spark.range(100_000)
        .selectExpr("19.99D AS price")
        .selectExpr(total_expr)
        .first()[0]
        == 1_999_000
    )
    assert create_df(spark, [(1 / 3,)] * 3, "price double").selectExpr(
        total_expr
    ).first()[0] == pytest.approx(1, abs=1e-12)
