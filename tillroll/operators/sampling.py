"""Reproducible random splits and samples of exact size.

Rows are ranked by a seeded hash of their key, so the result does not depend on row order,
partitioning or task retries. A split finds the cutoff hash and then compares each row against it.
"""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    when,
)

from tillroll.errors import SettingError
from tillroll.functions.columns import named_exprs, number
from tillroll.functions.running import top_n
from tillroll.functions.selection import key_greater_than_sql, find_keys_at_ranks

TEST_FRACTION = 0.2
SEED = 42


def holdout_split(
    df: DataFrame, key_col: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` to a materialized DataFrame: 'test' for ``test_share`` of the rows, rounded up, else 'train'."""
    row_count = df.count()
    (is_test,) = _build_quota_predicates(
        df,
        _hash_sort_keys(key_col, seed),
        [math.ceil(_to_fraction(test_share) * row_count)],
        [row_count],
    )
    return df.withColumn("split", expr(f"if({is_test}, 'test', 'train')"))


def stratified_split(
    df: DataFrame,
    key_col: str,
    label_col: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Like ``holdout_split``, but preserve each class's proportion in the test set to within one row.

    Scans are shared across classes, but each has its own cutoff hash, so ``label_col`` should not be a metric or an id.
    """
    class_sizes = dict(df.groupBy(label_col).count().orderBy(label_col).collect())
    test_counts = _allocate_test_counts(class_sizes, _to_fraction(test_share))
    # array_position returns null for a null label; nulls sort first, so default to position 1.
    position = coalesce(array_position(lit(list(class_sizes)), col(label_col)), lit(1))
    indexed = df.withColumn("_class", position.cast("int") - 1)
    predicates = _build_quota_predicates(
        indexed,
        _hash_sort_keys(key_col, seed),
        list(test_counts.values()),
        list(class_sizes.values()),
        "_class",
    )
    test_conditions = (
        col(label_col).eqNullSafe(label) & expr(predicate)
        for label, predicate in zip(class_sizes, predicates)
    )
    is_test = array_contains(array(lit(False), *test_conditions), True)
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def sample_users(users: DataFrame, sample_size: int = 50, seed: int = 1) -> DataFrame:
    """Sample ``sample_size`` users without replacement and rank them by ascending user_id."""
    sampled = (
        users.select("user_id")
        .orderBy(*map(expr, _hash_sort_keys("user_id", seed)))
        .limit(sample_size)
    )
    return top_n(sampled, ["user_id"], sample_size, "sample_rank")


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return each class's size and share, and the row weight that gives all classes the same total weight."""
    class_sizes = df.groupBy(label_col).agg(*named_exprs(users="count(*)"))
    return class_sizes.select(
        "*",
        *named_exprs(
            user_share="users / sum(users) OVER ()", weight="avg(users) OVER () / users"
        ),
    )


def _hash_sort_keys(key_col: str, seed: int) -> list[str]:
    """Return two seeded hash expressions to sort by; the second breaks ties when the first collides."""
    return [
        f"xxhash64({number(seed)}, {key_col})",
        f"xxhash64({key_col}, {number(seed)})",
    ]


def _build_quota_predicates(
    df: DataFrame,
    sort_keys: list[str],
    quotas: list[int],
    group_sizes: list[int],
    group_number: str = "0",
) -> list[str]:
    """Build one SQL predicate per group that selects the group's quota of rows in ``sort_keys`` order."""
    ranks = [
        offset + quota
        for offset, quota in zip(accumulate(group_sizes, initial=0), quotas)
        if quota
    ]
    cutoffs = iter(
        find_keys_at_ranks(df, sort_keys, ranks, group_sizes, group_number=group_number)
    )
    return [
        f"NOT {key_greater_than_sql(sort_keys, next(cutoffs))}" if quota else "false"
        for quota in quotas
    ]


def _to_fraction(share: float) -> Fraction:
    if not 0 <= share <= 1:
        raise SettingError(f"A share must lie between 0 and 1, not {share}.")
    return Fraction(str(share))


def _allocate_test_counts(class_sizes: dict, test_share: Fraction) -> dict:
    """Allocate integer test counts per class that sum to the overall count, using the largest remainder method."""
    test_counts = {
        label: math.floor(test_share * size) for label, size in class_sizes.items()
    }
    unallocated = math.ceil(test_share * sum(class_sizes.values())) - sum(
        test_counts.values()
    )
    for label in sorted(
        class_sizes, key=lambda label: -(test_share * class_sizes[label] % 1)
    )[:unallocated]:
        test_counts[label] += 1
    return test_counts
