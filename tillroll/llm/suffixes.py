"""Executor-side helpers for sampling suffixes, sorting them and detecting repeated substrings."""

from collections.abc import Callable

import numpy as np

from tillroll.llm.texts import (
    GOLDEN_RATIO,
    LOW_BYTE_MASKS,
    TextBlock,
    distinct,
    sliding_uint64_view,
    mix,
)

POSITION_MASK = np.uint64(2**32 - 1)


def sample_suffixes(
    block: TextBlock, length: int, key_bytes: int
) -> dict[str, np.ndarray]:
    """Sample suffixes using minimizers, so identical windows of ``length`` bytes select the same suffix.

    A window's minimizer is the position whose next ``key_bytes`` bytes have the lowest hash. Adjacent windows
    usually share one. For each run of windows with the same minimizer, return the ``text`` index, the first window's
    ``start``, the minimizer's ``position``, the last window's ``end``, and the suffix's prefix hash as ``key``.
    """
    width = min(key_bytes, 8)
    hashes = mix(sliding_uint64_view(block.raw) & LOW_BYTE_MASKS[width])
    hashes = _widen_windows(
        hashes, width, key_bytes, lambda left, right: left * GOLDEN_RATIO + right
    )
    indexed_hashes = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _widen_windows(indexed_hashes, 1, length - key_bytes + 1, np.minimum)

    is_long_enough = block.sizes >= length
    change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    boundaries = distinct(
        np.concatenate(
            [
                change_points,
                block.starts[is_long_enough],
                block.ends[is_long_enough] - length + 1,
            ]
        )
    )
    text_indices = np.searchsorted(block.starts, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + length <= block.ends[text_indices]
    text_indices, start, end = (
        text_indices[in_bounds],
        boundaries[:-1][in_bounds],
        boundaries[1:][in_bounds] - 1 + length,
    )
    position = (minimizers[start] & POSITION_MASK).view(np.int64)

    keep_mask = ~_find_redundant_suffixes(
        block.raw, start, end, hashes[position], length
    )
    buffer_offsets = {"start": start, "position": position, "end": end}
    text_offsets = {
        name: (offsets - block.starts[text_indices])[keep_mask]
        for name, offsets in buffer_offsets.items()
    }
    return {
        "text": text_indices[keep_mask],
        "key": hashes[position[keep_mask]].view(np.int64),
        **text_offsets,
    }


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows, using Bentley-Sedgewick multikey quicksort.

    All active ranges are processed together. Each is partitioned three ways around a pivot on one column, and
    only the rows equal to the pivot advance to the next column.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    start = np.array([0])
    size = np.array([len(keys)])
    depth = np.array([0])
    while (is_active := (size > 1) & (depth < keys.shape[1])).any():
        start = start[is_active]
        size = size[is_active]
        depth = depth[is_active]
        range_ids = np.repeat(np.arange(len(size)), size)
        rows = order[
            np.arange(len(range_ids)) + (start + size - np.cumsum(size))[range_ids]
        ]
        values = keys[rows, depth[range_ids]]
        pivot = keys[order[start + rng.integers(size)], depth][range_ids]
        subranges = []
        for mask, depth_increment in (
            (values < pivot, 0),
            (values == pivot, 1),
            (values > pivot, 0),
        ):
            selected_range_ids = range_ids[mask]
            counts = np.bincount(selected_range_ids, minlength=len(size))
            order[
                np.arange(len(selected_range_ids))
                + (start + counts - np.cumsum(counts))[selected_range_ids]
            ] = rows[mask]
            subranges.append((start, counts, depth + depth_increment))
            start = start + counts
        start, size, depth = map(np.concatenate, zip(*subranges))
    return order


def sort_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the LCP array (each sorted string's common prefix length with its predecessor)."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    width = (sizes.max() // 8 + 2) * 8
    byte_matrix = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    keys = byte_matrix.view(">u8").astype(np.uint64)
    keys[:, -1] = sizes  # Break ties by length to distinguish zero bytes from padding.
    order = multikey_quicksort(keys)

    byte_matrix = byte_matrix[order]
    sizes = sizes[order]
    is_mismatch = byte_matrix[1:] != byte_matrix[:-1]
    is_mismatch[:, -1] = True
    return order, np.append(
        0, np.minimum(is_mismatch.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))
    )


def find_repeat_extents(
    suffixes: list[bytes], left_contexts: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeated windows extend left and right of each suffix's start, or 0 for both if there are none.

    ``left_contexts`` holds the bytes preceding each suffix. Two windows starting ``offset`` bytes before their
    suffixes are equal if the last ``offset`` context bytes and the first ``length - offset`` suffix bytes match.
    Both conditions define contiguous runs in sorted order, which avoids pairwise suffix comparisons.
    """
    suffix_order, suffix_lcp = sort_strings(suffixes)
    context_order, context_lcp = sort_strings(
        [context[::-1] for context in left_contexts]
    )
    context_rank = np.argsort(context_order)[suffix_order]
    left = np.zeros(len(suffixes), np.int64)
    right = np.zeros(len(suffixes), np.int64)
    for offset in range(max(0, length - suffix_lcp.max()), context_lcp.max() + 1):
        matches_previous = suffix_lcp >= length - offset
        candidates = np.flatnonzero(
            matches_previous | np.append(matches_previous[1:], False)
        )
        run_keys = (
            np.cumsum(~matches_previous[candidates]) << 32
            | np.cumsum(context_lcp < offset)[context_rank[candidates]]
        )
        _, run_ids, run_sizes = np.unique(
            run_keys, return_inverse=True, return_counts=True
        )
        repeat_indices = suffix_order[candidates[run_sizes[run_ids] > 1]]
        left[repeat_indices] = offset
        right[repeat_indices] = np.maximum(right[repeat_indices], length - offset)
    return left, right


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_redundant_suffixes(
    raw: bytes, start: np.ndarray, end: np.ndarray, key: np.ndarray, length: int
) -> np.ndarray:
    """Flag redundant suffixes in periodic text.

    Periodic text produces the same segment once per period, but one segment per half window is enough to cover it.
    """
    data = np.frombuffer(raw, np.uint8)
    period = np.diff(start)
    is_periodic = (
        (key[1:] == key[:-1]) & (period == np.diff(end)) & (period < length // 2)
    )
    for shift in distinct(period[is_periodic]):
        candidates = np.flatnonzero(is_periodic & (period == shift))
        cumulative_mismatches = np.append(0, np.cumsum(data[shift:] != data[:-shift]))
        is_periodic[candidates] = (
            cumulative_mismatches[end[candidates]]
            == cumulative_mismatches[start[candidates]]
        )
    is_redundant = np.zeros(len(start), bool)
    is_redundant[1:-1] = (
        is_periodic[:-1]
        & is_periodic[1:]
        & (np.diff(start // max(1, length // 2))[:-1] == 0)
    )
    return is_redundant
