"""Faster distinct-value aggregations for low-cardinality columns such as category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    getbit,
    lit,
    size,
    sort_array,
    when,
)

BITMASK_WIDTH = 64


def get_low_cardinality_values(df: DataFrame, column: str) -> list[str] | None:
    """Return a string column's sorted distinct non-null values, or None if there are more than ``BITMASK_WIDTH``."""
    rows = (
        df.select(column)
        .filter(f"{column} IS NOT NULL")
        .distinct()
        .orderBy(column)
        .take(BITMASK_WIDTH + 1)
    )
    return [value for (value,) in rows] if len(rows) <= BITMASK_WIDTH else None


def count_distinct(column: str, values: list[str] | None) -> Column:
    """Build an aggregate that counts distinct non-null values.

    ``values`` is the result of ``get_low_cardinality_values`` for the column, or None. A bitwise OR with one bit
    per value keeps the aggregation in generated code, at half the cost of ``collect_set``.
    """
    if not values:
        return size(collect_set(column)).cast("long")
    return coalesce(bit_count(_bitmask_agg(column, values)), lit(0)).cast("long")


def sorted_distinct(column: str, values: list[str] | None) -> Column:
    """Build an aggregate that returns the distinct non-null values as a sorted array. See ``count_distinct``."""
    if not values:
        return sort_array(collect_set(column))
    mask = _bitmask_agg(column, values)
    empty_array = F.array()
    value_arrays = (
        when(getbit(mask, lit(bit)) == 1, lit([value]))
        for bit, value in enumerate(values)
    )
    return concat(*(array.otherwise(empty_array) for array in value_arrays))


def _bitmask_agg(column: str, values: list[str]) -> Column:
    position = array_position(lit(values), col(column)).cast("int")
    return bit_or(call_function("shiftleft", expr("1L"), position - 1))
