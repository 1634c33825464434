"""Join helpers for skewed keys and for tables of very different sizes."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    shiftright,
    xxhash64,
)

from tillroll.functions.columns import day, number, null_safe_join_condition

SAMPLED_SHARE = 0.01
MAX_HOT_KEYS = 200
MIN_HOT_KEY_OCCURRENCES = 10
SALTS_PER_PARTITION = 8
SMALL_DIMENSION_BYTES = 32 * 2**20
MAX_PUSHDOWN_KEYS = 1000
MAX_PUSHDOWN_RANGES = 200
# Longer IN lists are pushed down to Parquet only as a min/max range.
KEYS_PER_IN_LIST = 10


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] = (),
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key; ``how`` is inner, left or left_semi.

    Fact rows with a hot key are salted by their ``spread_by`` columns (all by default), and the matching dimension
    row is replicated for every salt. Adaptive query execution handles milder skew. Pass a precomputed
    ``find_hot_keys`` result as ``hot`` to scan the facts only once. The choice of hot keys never changes the result.
    """
    if hot is None:
        hot = (
            []
            if fact_df.isStreaming or can_broadcast(dim_df)
            else find_hot_keys(fact_df, key)
        )
    if not hot:
        return fact_df.join(dim_df, key, how)
    # Cast to the fact key's type, since equal values only hash the same when their types match.
    dim_key_sql = f"try_cast({key} AS {dict(fact_df.dtypes)[key]})"
    fact_salt_sql, dim_salt_sql = build_salt_exprs(
        fact_df.sparkSession, hot, key, dim_key_sql, spread_by or fact_df.columns
    )
    salted_df = fact_df.withColumn("_salt", expr(fact_salt_sql))
    return salted_df.join(
        dim_df.withColumn("_salt", expr(dim_salt_sql)), [key, "_salt"], how
    ).drop("_salt")


def build_salt_exprs(
    spark: SparkSession,
    hot: Sequence[int],
    fact_key: str,
    dim_key: str,
    spread_by: Sequence[str],
) -> tuple[str, str]:
    """Return SQL expressions that salt a fact row and explode a dimension row across all salts for its key."""
    num_salts = SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    hot_hashes_sql = ", ".join(f"{key_hash}L" for key_hash in hot) or "NULL"
    return (
        f"if(xxhash64({fact_key}) IN ({hot_hashes_sql}), int(pmod(xxhash64({', '.join(spread_by)}), {num_salts})), 0)",
        f"explode(sequence(0, if(xxhash64({dim_key}) IN ({hot_hashes_sql}), {num_salts - 1}, 0)))",
    )


def join_small_dimension(
    fact_df: DataFrame, dim_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension that is expected to stay small, such as the product catalogue.

    Broadcasts the dimension if its estimated size allows, and otherwise falls back to ``join_dimension``.
    """
    if estimate_size_bytes(dim_df) <= SMALL_DIMENSION_BYTES:
        return fact_df.join(broadcast(dim_df), key, how)
    return join_dimension(fact_df, dim_df, key, how)


def build_batch_key_filter(
    batch_df: DataFrame, *key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large stored table to the batch's keys with a null-safe semi join.

    The table should be sorted by the first key column, which must be a non-null integer or date.
    """
    get_pushdown_filter = cache(lambda: build_pushdown_filter(batch_df, key[0]))

    def filter_by_batch_keys(df: DataFrame) -> DataFrame:
        keys_df = batch_df.select(*key).distinct().alias("batch")
        return (
            df.filter(get_pushdown_filter())
            .alias("stored")
            .join(
                keys_df, null_safe_join_condition("stored", "batch", key), "left_semi"
            )
        )

    return filter_by_batch_keys


def build_pushdown_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate covering the batch's integer or date keys, so that scans can skip pages.

    Uses IN lists for up to ``MAX_PUSHDOWN_KEYS`` distinct keys. Beyond that, integers use range predicates and
    dates are not filtered.
    """
    key_rows = batch_df.select(column).dropna().distinct().take(MAX_PUSHDOWN_KEYS + 1)
    if len(key_rows) > MAX_PUSHDOWN_KEYS:
        return (
            _build_range_filter(batch_df, column)
            if isinstance(key_rows[0][0], int)
            else lit(True)
        )
    literals = [
        number(value) if isinstance(value, int) else day(value)
        for (value,) in sorted(key_rows)
    ]
    in_lists = [
        ", ".join(literals[start : start + KEYS_PER_IN_LIST])
        for start in range(0, len(literals), KEYS_PER_IN_LIST)
    ]
    return expr(
        " OR ".join(f"{column} IN ({in_list})" for in_list in in_lists) or "false"
    )


def _build_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate that covers all values with at most about ``MAX_PUSHDOWN_RANGES`` aligned ranges.

    Uses the narrowest buckets that fit the limit and merges adjacent ones.
    """
    shifts = range(7, 64, 4)
    (bucket_counts,) = batch_df.agg(
        *(approx_count_distinct(shiftright(column, shift)) for shift in shifts)
    ).collect()
    shift = next(
        shift
        for shift, count in zip(shifts, bucket_counts)
        if count <= MAX_PUSHDOWN_RANGES
    )
    buckets = {
        bucket
        for (bucket,) in batch_df.select(shiftright(column, shift))
        .dropna()
        .distinct()
        .collect()
    }
    starts = sorted(bucket << shift for bucket in buckets if bucket - 1 not in buckets)
    ends = sorted(
        (bucket + 1 << shift) - 1 for bucket in buckets if bucket + 1 not in buckets
    )
    return expr(
        " OR ".join(
            f"{column} >= {start}L AND {column} <= {end}L"
            for start, end in zip(starts, ends)
        )
    )


def find_hot_keys(fact_df: DataFrame, key: str) -> list[int]:
    """Return the ``xxhash64`` of each key, including null, that makes up at least 1 / ``MAX_HOT_KEYS`` of a sample."""
    sample_df = fact_df.select(xxhash64(key).alias("fingerprint")).sample(
        SAMPLED_SHARE, seed=0
    )
    counts_df = sample_df.groupBy("fingerprint").agg(F.count("*").alias("seen"))
    threshold = greatest(
        counts_df.agg(F.sum("seen")).scalar() / MAX_HOT_KEYS,
        lit(MIN_HOT_KEY_OCCURRENCES),
    )
    return sorted(
        row.fingerprint for row in counts_df.filter(col("seen") >= threshold).collect()
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will auto-broadcast the DataFrame, in which case a join has no shuffle skew to handle."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate in bytes, which for a table scan is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
