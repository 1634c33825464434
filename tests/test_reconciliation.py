import pytest

from tests.comparing import assert_same_rows
from tests.reads import measure_records_read
from tillroll.operators import audit
from tillroll.storage.scratch import materialize


@pytest.mark.parametrize("size", [0, 100])
def test_each_mart_is_scanned_once_and_null_amounts_sum_to_zero(spark, size):
    count_exprs = [
        f"1L AS {column}" for column in ("users", "cohort_users", "active_users")
    ]
    amount_exprs = [f"double(NULL) AS {column}" for column in ("monetary", "gmv")]
    df = spark.range(size).selectExpr(
        *count_exprs, *amount_exprs, "0L AS months_since_signup"
    )
    marts = {name: materialize(df) for name in audit.RECONCILED_MARTS}
    expected = [
        (measure, mart, 0 if measure == "gmv" else size, True)
        for measure, mart, _ in audit.RECONCILIATION_TOTALS
    ]

    def reconcile() -> None:
        assert_same_rows(audit.mart_reconciliation(marts.get), expected)

    assert measure_records_read(spark, reconcile) == size * len(marts)
