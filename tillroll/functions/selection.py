"""Exact order statistics without sorting or shuffling the table.

To find the row at a given rank, lower and upper bounds for its key are estimated from a sample, one scan counts
the rows in each key range, and only the range that contains the rank is kept. This repeats until the range is
small enough to sort: once for millions of rows, about three times for hundreds of billions. Sampling affects
only how fast the search converges, never the result.

A key is a list of numeric, non-null SQL expressions that together uniquely identify a row, so a heavily skewed
value is split across ranges like any other.

Several groups of rows can be searched in the same scans. Each has its own sample and bounds, so its ranges are no
larger than if it were searched alone.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import named_exprs, number

SMALLEST_SAMPLE, LARGEST_SAMPLE = 4_000, 50_000
MAX_SORT_ROWS = 2_000_000

Key = tuple[float, ...]


def find_keys_at_ranks(
    df: DataFrame,
    key_exprs: Sequence[str],
    ranks: Sequence[int],
    row_count: int | Sequence[int],
    sortable_rows: int = MAX_SORT_ROWS,
    group_number: str = "0",
) -> list[Key]:
    """Return the keys at the given 1-based ranks in ascending key order. ``df`` is scanned several times.

    To search several groups, pass a SQL expression for the 0-based ``group_number`` and the group sizes as
    ``row_count``. Ranks are then cumulative across groups.
    """
    if not ranks:
        return []
    key_cols = [f"part_{index}" for index in range(len(key_exprs))]
    df = df.select(
        *named_exprs(group_number=group_number, **dict(zip(key_cols, key_exprs)))
    )
    group_sizes = dict(
        enumerate(row_count if isinstance(row_count, Sequence) else [row_count])
    )
    while True:
        bounds = _sample_range_bounds(df, key_cols, ranks, group_sizes)
        ranges = [
            (group, index)
            for group in bounds
            for index in range(len(bounds[group]) + 1)
        ]
        range_id_sql = _case_by_group_sql(
            {
                group: _range_index_sql(
                    key_cols, bounds[group], ranges.index((group, 0))
                )
                for group in bounds
            }
        )
        range_sizes = dict(sorted(df.groupBy(F.expr(range_id_sql)).count().collect()))
        positions = _locate_ranks(ranks, range_sizes)
        target_sizes = {
            ranges[range_id]: range_sizes[range_id] for range_id, _ in sorted(positions)
        }
        predicates = (
            f"group_number = {group} AND {_in_range_sql(key_cols, bounds[group], index)}"
            for group, index in target_sizes
        )
        df = df.filter(" OR ".join(predicates))
        if max(target_sizes.values()) <= sortable_rows or sum(
            target_sizes.values()
        ) == sum(group_sizes.values()):
            return _collect_keys_at_positions(df, range_id_sql, positions)
        offsets = dict(zip(target_sizes, accumulate(target_sizes.values(), initial=0)))
        ranks = [offsets[ranges[range_id]] + rank for range_id, rank in positions]
        group_sizes = Counter()
        for (group, _), size in target_sizes.items():
            group_sizes[group] += size


def key_greater_than_sql(key_exprs: Sequence[str], bound: Key) -> str:
    """Build a SQL predicate that tests whether a row's key is lexicographically greater than ``bound``."""
    first_expr = key_exprs[0]
    first_bound = number(bound[0])
    if len(key_exprs) == 1:
        return f"({first_expr} > {first_bound})"
    return f"if({first_expr} = {first_bound}, {key_greater_than_sql(key_exprs[1:], bound[1:])}, {first_expr} > {first_bound})"


def ntile_sql(
    df: DataFrame,
    key_exprs: Sequence[str],
    num_tiles: int,
    row_count: int,
    bounds: Sequence[Key] | None = None,
) -> str:
    """Build SQL equivalent to ``ntile(num_tiles) OVER (ORDER BY key_exprs)`` by comparing with each tile's last key.

    Pass those keys as ``bounds`` if they are already known.
    """
    if bounds is None:
        bounds = find_keys_at_ranks(
            df, key_exprs, _tile_boundary_ranks(num_tiles, row_count), row_count
        )
    return " + ".join(
        [
            "1L",
            *(f"bigint({key_greater_than_sql(key_exprs, bound)})" for bound in bounds),
        ]
    )


def ntile_sql_per_value(
    df: DataFrame, values: Sequence[str], row_id: str, num_tiles: int, row_count: int
) -> list[str]:
    """Build ``ntile_sql`` for several values in one shared set of scans, comparing them in their common type."""
    boundary_ranks = _tile_boundary_ranks(num_tiles, row_count)
    exploded_df = df.selectExpr(
        f"posexplode(array({', '.join(values)})) AS (position, value)",
        f"{row_id} AS row_id",
    )
    ranks = [
        position * row_count + rank
        for position in range(len(values))
        for rank in boundary_ranks
    ]
    bounds = iter(
        find_keys_at_ranks(
            exploded_df,
            ["value", "row_id"],
            ranks,
            [row_count] * len(values),
            group_number="position",
        )
    )
    return [
        ntile_sql(
            df,
            [value, row_id],
            num_tiles,
            row_count,
            list(islice(bounds, len(boundary_ranks))),
        )
        for value in values
    ]


def exact_quantiles(
    df: DataFrame, value: str, row_id: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute exact quantiles of the non-null values, using linear interpolation."""
    df = df.filter(f"{value} IS NOT NULL")
    row_count = df.count()
    if not row_count:
        return [None] * len(probabilities)
    positions = [1 + probability * (row_count - 1) for probability in probabilities]
    ranks = sorted(
        {
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        }
    )
    value_by_rank = {
        rank: key[0]
        for rank, key in zip(
            ranks, find_keys_at_ranks(df, [value, row_id], ranks, row_count)
        )
    }
    neighbours = [
        (value_by_rank[math.floor(position)], value_by_rank[math.ceil(position)])
        for position in positions
    ]
    return [
        low + (high - low) * (position % 1.0)
        for position, (low, high) in zip(positions, neighbours)
    ]


def _tile_boundary_ranks(num_tiles: int, row_count: int) -> list[int]:
    """Return the last rank of each non-empty tile except the final one."""
    tile_size, remainder = divmod(row_count, num_tiles)
    end_ranks = [
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    ]
    return [rank for rank in end_ranks if rank < row_count]


def _case_by_group_sql(expressions: Mapping[int, str]) -> str:
    return f"CASE group_number {' '.join(f'WHEN {group} THEN {expr}' for group, expr in expressions.items())} END"


def _sample_range_bounds(
    df: DataFrame,
    key_cols: Sequence[str],
    ranks: Sequence[int],
    group_sizes: dict[int, int],
) -> dict[int, list[Key]]:
    """Return sorted range bounds per group: the keys three standard errors either side of each rank in a bounded sample."""
    fractions, bound_exprs = {}, {}
    for group, rank in _locate_ranks(ranks, group_sizes):
        sample_size = min(
            max(group_sizes[group] // 50, SMALLEST_SAMPLE), LARGEST_SAMPLE
        )
        quantile = rank / group_sizes[group]
        fractions[group] = number(min(0.25, sample_size / group_sizes[group]))
        position, std_error = (
            f"size(keys) * {number(quantile)}",
            f"sqrt(size(keys) * {number(quantile * (1 - quantile))} + 1)",
        )
        bound_exprs.setdefault(group, []).extend(
            f"get(keys, int({position} {sign} 3 * {std_error}))" for sign in "-+"
        )
    # Partition by group so that each sample is sorted in a separate task.
    sampled_df = df.filter(
        f"rand(0) < {_case_by_group_sql(fractions)}"
    ).repartitionById(max(group_sizes) + 1, "group_number")
    samples = sampled_df.groupBy("group_number").agg(
        *named_exprs(keys=f"sort_array(collect_list(struct({', '.join(key_cols)})))")
    )
    bounds_sql = _case_by_group_sql(
        {group: f"array({', '.join(exprs)})" for group, exprs in bound_exprs.items()}
    )
    bounds = dict(samples.selectExpr("group_number", bounds_sql).collect())
    return {
        group: sorted({tuple(key) for key in bounds.get(group, []) if key is not None})
        for group in group_sizes
    }


def _range_index_sql(
    key_cols: Sequence[str], bounds: Sequence[Key], offset: int = 0
) -> str:
    """Build a SQL binary search that returns ``offset`` plus the number of bounds below a row's key."""
    if not bounds:
        return f"int({offset})"
    middle = len(bounds) // 2
    lower = _range_index_sql(key_cols, bounds[:middle], offset)
    upper = _range_index_sql(key_cols, bounds[middle + 1 :], offset + middle + 1)
    return f"if({key_greater_than_sql(key_cols, bounds[middle])}, {upper}, {lower})"


def _in_range_sql(key_cols: Sequence[str], bounds: Sequence[Key], index: int) -> str:
    above_start = key_greater_than_sql(key_cols, bounds[index - 1]) if index else "true"
    above_end = (
        key_greater_than_sql(key_cols, bounds[index])
        if index < len(bounds)
        else "false"
    )
    return f"({above_start} AND NOT {above_end})"


def _locate_ranks(ranks: Sequence[int], sizes: dict[int, int]) -> list[tuple[int, int]]:
    """Map each global rank to (range id, rank within that range)."""
    range_ids = list(sizes)
    offsets = list(accumulate(sizes.values(), initial=0))
    indices = [bisect_left(offsets, rank) - 1 for rank in ranks]
    return [
        (range_ids[index], rank - offsets[index]) for index, rank in zip(indices, ranks)
    ]


def _collect_keys_at_positions(
    df: DataFrame, range_id_sql: str, positions: Sequence[tuple[int, int]]
) -> list[Key]:
    """Collect the key at each (range id, rank) position.

    Each range is sorted in its own partition; hash partitioning would put several ranges in one.
    """
    _, *key_cols = df.columns
    partitioned_df = df.select(
        *named_exprs(slice=range_id_sql), *key_cols
    ).repartitionById(max(index for index, _ in positions) + 1, "slice")
    ranked_df = partitioned_df.select(
        *named_exprs(
            place=f"row_number() OVER (PARTITION BY slice ORDER BY {', '.join(key_cols)})"
        ),
        "*",
    )
    selected_df = ranked_df.filter(
        " OR ".join(
            f"(slice = {index} AND place = {rank})" for index, rank in positions
        )
    )
    key_by_position = {
        (index, rank): tuple(key) for rank, index, *key in selected_df.collect()
    }
    return [key_by_position[position] for position in positions]
