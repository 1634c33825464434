"""Executor-side text processing, vectorised with NumPy over small blocks of UTF-8 bytes.

A task holds one Arrow batch and one block's arrays at a time, so memory usage scales with the longest text rather
than the partition size.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2**18
SPACE = ord(" ")
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(ascii_characters: Iterable[str]) -> bytes:
    """Build a translation table that preserves the given characters and non-ASCII bytes, mapping the rest to spaces."""
    allowed_codes = set(map(ord, ascii_characters))
    return bytes(
        code if code in allowed_codes or code > 127 else SPACE for code in range(256)
    )


LETTERS = _build_translation_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_translation_table(string.ascii_letters + string.digits)
NON_WHITESPACE = _build_translation_table(
    chr(code) for code in range(128) if chr(code) not in string.whitespace
)


def lower_ascii(text: bytes) -> bytes:
    return text.lower()


def fold_case(text: bytes) -> bytes:
    """Apply Unicode case folding."""
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").casefold().encode()
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_odd_integers(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit integers that are reproducible across machines."""
    return mix(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO + np.uint64(seed)
    ) | np.uint64(1)


def sliding_uint64_view(raw: bytes) -> np.ndarray:
    """Return a zero-copy view of each 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))


def slice_to_arrow(raw: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the byte slices between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(raw)],
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def matches(index: np.ndarray, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join probes to a sorted index, returning the probe position and index position of each match."""
    match_starts = np.searchsorted(index, probes)
    counts = np.searchsorted(index, probes, "right") - match_starts
    probe_indices = np.repeat(np.arange(len(probes)), counts)
    return (
        probe_indices,
        np.arange(len(probe_indices))
        + (match_starts + counts - np.cumsum(counts))[probe_indices],
    )


class RaggedArray:
    """One numeric list per text, stored contiguously. The list for text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values = values
        self.bounds = bounds
        self.sizes = np.diff(bounds)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def shingles(self, width: int) -> RaggedArray:
        """Hash each shingle of ``width`` consecutive hashes. A shorter, non-empty list yields a single shingle."""
        remaining = self._remaining()
        sums = self.values.copy()
        for offset, factor in enumerate(
            random_odd_integers(width - 1, seed=0), start=1
        ):
            sums[:-offset] += (
                self.values[offset:] * (remaining[:-offset] > offset) * factor
            )
        return self._of_shingles(mix(sums), remaining, width)

    def numbered_shingles(self, width: int) -> RaggedArray:
        """Like ``shingles``, but assign collision-free IDs instead of hashes. Values must be positive integers.

        Each ID encodes the shingle's values as digits. IDs are replaced by their dense rank before they can overflow.
        """
        remaining = self._remaining()
        shingle_ids = self.values.astype(np.int64)
        base = int(self.values.max(initial=0)) + 1
        for offset in range(1, width):
            if (int(shingle_ids.max(initial=0)) + 1) * base >= 2**63:
                shingle_ids = np.searchsorted(distinct(shingle_ids), shingle_ids)
            shingle_ids *= base
            shingle_ids[:-offset] += self.values[offset:] * (
                remaining[:-offset] > offset
            )
        return self._of_shingles(shingle_ids, remaining, width)

    def _remaining(self) -> np.ndarray:
        """Return the number of values from each position (inclusive) to the end of its list."""
        return np.repeat(self.bounds[1:], self.sizes) - np.arange(len(self.values))

    def _of_shingles(
        self, shingle_values: np.ndarray, remaining: np.ndarray, width: int
    ) -> RaggedArray:
        keep_mask = remaining >= width
        keep_mask[self.bounds[:-1][self.sizes > 0]] = True
        counts = np.maximum(self.sizes - width + 1, self.sizes > 0)
        return RaggedArray(shingle_values[keep_mask], np.append(0, np.cumsum(counts)))


def shingle_sets(texts: list[bytes], alphabet: bytes, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle IDs for exact verification of hash-based candidates.

    The IDs encode the actual words and are only comparable between texts in the same call.
    """
    return list(
        map(
            distinct, TextBlock(texts).numbered_words(alphabet).numbered_shingles(width)
        )
    )


def exact_shingles(text: bytes, alphabet: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return a short passage's shingles as word tuples. For full documents, ``shingle_sets`` uses far less memory."""
    words = text.translate(alphabet).split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


class TextBlock:
    """A batch of texts packed into one buffer, each surrounded by spaces, along with their rows' other columns."""

    def __init__(
        self, items: list[bytes], columns: Mapping[str, pa.Array] | None = None
    ):
        self.items = items
        self.columns = columns or {}
        self.raw = b" ".join([b"", *items, b" " * 8])
        self.sizes = np.fromiter(map(len, items), np.int64, len(items))
        self.ends = np.cumsum(self.sizes + 1)
        self.starts = self.ends - self.sizes

    def __len__(self) -> int:
        return len(self.items)

    def per_text(self, values: np.ndarray, positions: np.ndarray) -> RaggedArray:
        """Group values by text using their buffer positions, which must be in ascending order."""
        return RaggedArray(
            values, np.append(np.searchsorted(positions, self.starts), len(positions))
        )

    def word_spans(self, alphabet: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end buffer offsets of each word (a maximal run of alphabet bytes)."""
        is_word_byte = np.frombuffer(self.raw.translate(alphabet), np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        return boundaries[0::2], boundaries[1::2]

    def words(self, alphabet: bytes) -> RaggedArray:
        """Return a 64-bit hash of each word."""
        return self.hashed(*self.word_spans(alphabet))

    def numbered_words(self, alphabet: bytes) -> RaggedArray:
        """Dictionary-encode words as 1-based IDs local to this block."""
        starts, ends = self.word_spans(alphabet)
        word_bytes = self.raw.translate(alphabet).translate(None, b" ")
        offsets = np.append(0, np.cumsum(ends - starts))
        return self.per_text(
            slice_to_arrow(word_bytes, offsets).dictionary_encode().indices.to_numpy()
            + 1,
            starts,
        )

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        """Return a 64-bit hash of each span. Hashing is vectorised for short spans, eight bytes at a time."""
        uint64_view = sliding_uint64_view(self.raw)
        lengths = ends - starts
        hashes = mix(
            (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining = lengths[pending] - offset
            hashes[pending] = mix(
                hashes[pending]
                ^ (
                    uint64_view[starts[pending] + offset]
                    & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for span_index in pending:
            hashes[span_index] = xxhash.xxh3_64_intdigest(
                self.raw[starts[span_index] : ends[span_index]]
            )
        return self.per_text(hashes, starts)


def map_text_blocks(
    df: DataFrame, block_fn: Callable[[TextBlock], Mapping], schema: str, **options
) -> DataFrame:
    """Apply ``block_fn`` to each text block independently, using ``map_text_partitions``."""
    return map_text_partitions(
        df, lambda blocks: map(block_fn, blocks), schema, **options
    )


def map_text_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[TextBlock]], Iterable[Mapping]],
    schema: str,
    normalise: Callable[[bytes], bytes] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pass each partition's ``text`` column in blocks to ``partition_fn``, which yields output columns keyed by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[TextBlock]:
        for batch in batches:
            texts, num_bytes, start_row = [], 0, 0
            for end_row, value in enumerate(batch["text"], start=1):
                text = value.as_py() or b""
                texts.append(normalise(text) if normalise else text)
                num_bytes += len(text)
                if num_bytes >= block_bytes or end_row == batch.num_rows:
                    yield TextBlock(
                        texts,
                        {
                            name: batch[name][start_row:end_row]
                            for name in batch.schema.names
                            if name != "text"
                        },
                    )
                    texts, num_bytes, start_row = [], 0, end_row

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(iter_blocks(batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.withColumn("text", col("text").cast("binary")).mapInArrow(
        process_partition, schema
    )
