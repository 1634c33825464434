"""Small helpers for writing columns as SQL expressions."""

import datetime
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, posexplode
from pyspark.sql.types import StructType


def named_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per ``name="SQL expression"``, for use in ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def number(value: float | None) -> str:
    """Return an exact SQL literal: BIGINT for an integer, otherwise DOUBLE."""
    if value is None:
        return "double(NULL)"
    return f"({value}L)" if isinstance(value, int) else f"double('{float(value)!r}')"


def day(value: datetime.date | None) -> str:
    """Return a SQL date literal, or NULL for ``None`` (such as a date aggregated from an empty table)."""
    return "date(NULL)" if value is None else f"DATE'{value.isoformat()}'"


def month_start_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def month_diff_sql(start_date: str, end_date: str) -> str:
    """Return SQL for the number of calendar months from ``start_date`` to ``end_date``."""
    return f"bigint(12 * (year({end_date}) - year({start_date})) + month({end_date}) - month({start_date}))"


def cents(dollars: str) -> str:
    """Return SQL that converts dollars to cents, giving an exact whole number for whole-cent amounts.

    Whole numbers sum exactly in floating point, so totals do not depend on partitioning and reversed
    amounts cancel out exactly. Fractional cents are preserved, not rounded.
    """
    return f"if(rint({dollars} * 100) / 100 = {dollars}, rint({dollars} * 100), {dollars} * 100)"


def round_to_cents_sql(dollars: str) -> str:
    """Return SQL that converts dollars to whole cents, rounding half away from zero.

    This is many times faster than ``round`` on a double.
    """
    return f"(rint({dollars} * 100 + signum({dollars}) * 1e-7) + 0D)"


def null_safe_join_condition(
    left_alias: str, right_alias: str, key_cols: Sequence[str]
) -> Column:
    """Build a null-safe equality join condition between two aliased DataFrames."""
    return expr(
        " AND ".join(
            f"{left_alias}.{column} <=> {right_alias}.{column}" for column in key_cols
        )
    )


def create_enumerated_df(
    spark: SparkSession,
    values: Iterable,
    value_col: str,
    position_col: str = "position",
) -> DataFrame:
    """Create one row per value with its 1-based position, for reports with a fixed set of rows."""
    exploded_df = spark.range(1, numPartitions=1).select(posexplode(lit(list(values))))
    return exploded_df.selectExpr(
        f"col AS {value_col}", f"bigint(pos + 1) AS {position_col}"
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def collect_scalar(df: DataFrame, expression: str):
    """Collect the value of a single-row SQL expression, such as an aggregate, for later use as a constant."""
    ((value,),) = df.selectExpr(expression).collect()
    return value


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
