"""Running totals, ranks and quantiles for groups of any size.

A standard window processes each group in a single task. These helpers range-partition the rows by sort order
instead, then sum each partition independently and offset it by the total of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, struct

from tillroll.functions.columns import named_exprs, number
from tillroll.functions.joins import join_small_dimension
from tillroll.storage.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<col>`` (including the current row) and ``total_<col>`` per group for each value column.

    ``order_by`` must uniquely order the rows within each group.
    """
    # Range boundaries are sampled, so materialize the partition assignment before it is used twice.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    keyed_df = partitioned_df.withColumn("_piece", struct("_range", *by))

    # These windows process one row per range, so each group has at most one row per shuffle partition.
    group_window = (
        f"PARTITION BY {', '.join(f'_piece.{column}' for column in by)}" if by else ""
    )
    preceding_window = f"{group_window} ORDER BY _piece._range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = materialize(
        keyed_df.groupBy("_piece")
        .agg(
            *named_exprs(**{value_col: f"sum({value_col})" for value_col in value_cols})
        )
        .selectExpr(
            "_piece",
            *(
                f"coalesce(sum({value_col}) OVER ({preceding_window}), 0) AS _before_{value_col}"
                for value_col in value_cols
            ),
            *(
                f"sum({value_col}) OVER ({group_window}) AS total_{value_col}"
                for value_col in value_cols
            ),
        )
    )

    # Repartition by ID to give each range its own partition; hash partitioning would cause collisions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined_df = join_small_dimension(keyed_df, offsets_df, "_piece").repartitionById(
        num_partitions, "_range"
    )
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined_df.select(
        *df.columns,
        *(
            (col(f"_before_{value_col}") + F.sum(value_col).over(running_window)).alias(
                f"running_{value_col}"
            )
            for value_col in value_cols
        ),
        *(f"total_{value_col}" for value_col in value_cols),
    )


def assign_asof_ordinals(
    items_df: DataFrame, probes_df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Assign each item a 1-based ``ordinal`` and each probe the ordinal of the preceding item in their combined order.

    This turns an as-of or time-range join into an equi-join on ordinals, regardless of how many rows share a user.
    ``order_by`` must not produce ties between items, or between an item and a probe.
    """
    combined_df = items_df.withColumn("item", lit(1)).unionByName(
        probes_df.withColumn("item", lit(0)), allowMissingColumns=True
    )
    ordinals_df = materialize(
        with_running_totals(combined_df, order_by, ["item"]).withColumnRenamed(
            "running_item", "ordinal"
        )
    )
    return (
        ordinals_df.filter("item = 1").select(*items_df.columns, "ordinal"),
        ordinals_df.filter("item = 0").select(*probes_df.columns, "ordinal"),
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order."""
    ranked_df = with_running_totals(df.withColumn("row", lit(1)), order_by, ["row"])
    return ranked_df.select(*df.columns, col("running_row").alias(rank_col))


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows with their rank as the first column. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).cast("long").alias(rank_col), "*"
    )


def exact_medians_by_group(
    df: DataFrame, value_col: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, omitting all-null groups."""
    return exact_quantiles_by_group(df, value_col, by, {output_col: 0.5})


def exact_quantiles_by_group(
    df: DataFrame, value_col: str, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of each group's non-null values, omitting all-null groups."""
    histogram_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*by, value_col)
        .agg(*named_exprs(ties="count(*)"))
    )

    def build_quantile_sql(probability: float) -> str:
        position = f"({number(probability)} * (total_ties - 1))"
        lower, upper = (
            f"double(min({value_col}) FILTER (WHERE running_ties > {round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    ranked_df = with_running_totals(histogram_df, [value_col], ["ties"], by)
    return ranked_df.groupBy(*by).agg(
        *named_exprs(
            **{
                name: build_quantile_sql(probability)
                for name, probability in probabilities.items()
            }
        )
    )
