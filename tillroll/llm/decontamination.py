"""Benchmark decontamination: find short test items inside long documents by MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between an item and a long document even if the document
contains the whole item. As in LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each
partition is matched against document segments at most a few times its item size. The containment threshold then
gives a lower bound on the MinHash collision probability, which determines the signature length. Every candidate
is verified against the exact shingles of the whole document.

The corpus is never shuffled: the index is sent to the scan tasks, in blocks of bounded size for large benchmarks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillroll.errors import SettingError
from tillroll.functions.columns import (
    named_exprs,
    create_empty_df,
    collect_scalar,
    union_by_name,
)
from tillroll.llm.documents import select_valid_documents, exclude_documents
from tillroll.llm.texts import (
    LETTERS_AND_DIGITS,
    RaggedArray,
    TextBlock,
    distinct,
    fold_case,
    map_text_blocks,
    matches,
    random_odd_integers,
    shingle_sets,
)
from tillroll.storage.scratch import materialize

MATCHES_SCHEMA = "doc_id long, item_id long, containment double"
INDEX_BYTES = 2**25
SEGMENT_RATIO = 4
MAX_FALSE_NEGATIVE_RATE = 1e-6
PREFILTER_SLOTS = 2**22


def signature_length(threshold: float) -> int:
    """Return the number of MinHash values needed to meet ``MAX_FALSE_NEGATIVE_RATE`` for an item at the threshold.

    An item's minimum-hash shingle is in the document with probability ``threshold``. If so, it is also the minimum
    of its segment with probability at least ``1 / (1 + SEGMENT_RATIO)``, however the shared shingles are distributed.
    """
    return math.ceil(
        math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-threshold / (1 + SEGMENT_RATIO))
    )


class SizePartition:
    """A sorted index of MinHash values for items whose sizes are within a factor of two."""

    def __init__(
        self, segment_size: int, item_indices: np.ndarray, signatures: np.ndarray
    ):
        self.segment = segment_size
        order = np.argsort(signatures, axis=None)
        self.minima = signatures.ravel()[order]
        self.items = item_indices[order // signatures.shape[1]].astype(np.int32)
        self.screen = np.zeros(
            min(PREFILTER_SLOTS, 64 << len(order).bit_length()), bool
        )
        self.screen[self._slots(self.minima)] = True

    def find(self, minhashes: np.ndarray) -> np.ndarray:
        """Return the positions in ``minhashes`` of values that occur in any item's signature."""
        candidates = np.flatnonzero(self.screen[self._slots(minhashes)])
        return candidates[
            self.minima.take(
                np.searchsorted(self.minima, minhashes[candidates]), mode="clip"
            )
            == minhashes[candidates]
        ]

    def _slots(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes.view(np.int64) & len(self.screen) - 1


class ContainmentIndex:
    """A MinHash containment index over a block of benchmark items."""

    def __init__(
        self,
        item_ids: list[int],
        items: list[bytes],
        threshold: float,
        shingle_words: int,
    ):
        self.item_ids, self.items = item_ids, items
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.factors = random_odd_integers(signature_length(threshold), seed=4)

        shingles = self._shingles(TextBlock(items))
        non_empty = np.flatnonzero(shingles.sizes)
        minhashes = [
            np.minimum.reduceat(shingles.values * factor, shingles.bounds[non_empty])
            for factor in self.factors
        ]
        segment_sizes = np.array(
            [
                SEGMENT_RATIO << len(distinct(hashes)).bit_length() - 1
                for hashes in shingles
                if len(hashes)
            ]
        )
        self.partitions = [
            SizePartition(
                size,
                non_empty[segment_sizes == size],
                np.transpose(minhashes)[segment_sizes == size],
            )
            for size in distinct(segment_sizes).tolist()
        ]

    def search(self, texts: TextBlock) -> dict:
        """Return the verified matches in a block of documents."""
        candidates: dict[int, np.ndarray] = {}
        for text_index, item_indices in self._candidates(self._shingles(texts)):
            candidates[text_index] = (
                np.append(candidates[text_index], item_indices)
                if text_index in candidates
                else item_indices
            )
        result = {"doc_id": [], "item_id": [], "containment": []}
        for text_index, item_index, containment in self._verified(texts, candidates):
            result["doc_id"].append(texts.columns["doc_id"][text_index].as_py())
            result["item_id"].append(self.item_ids[item_index])
            result["containment"].append(containment)
        return result

    def _verified(
        self, texts: TextBlock, candidates: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item index, containment) for candidates whose exact containment meets the threshold.

        Each text is joined to all its candidates at once, so a prompt shared by thousands of items stays cheap.
        """
        if not candidates:
            return
        items = distinct(np.concatenate(list(candidates.values())))
        all_texts = [
            *(self.items[item] for item in items),
            *(texts.items[text_index] for text_index in candidates),
        ]
        sets = shingle_sets(all_texts, LETTERS_AND_DIGITS, self.shingle_words)
        item_sizes = np.array(list(map(len, sets[: len(items)])))
        item_shingles = np.concatenate(sets[: len(items)])
        order = np.argsort(item_shingles)
        item_shingles = item_shingles[order]
        shingle_to_item = np.repeat(np.arange(len(items)), item_sizes)[order]
        for (text_index, candidate_items), text_shingles in zip(
            candidates.items(), sets[len(items) :]
        ):
            containment = (
                np.bincount(
                    shingle_to_item[matches(item_shingles, text_shingles)[1]],
                    minlength=len(items),
                )
                / item_sizes
            )
            positions = np.searchsorted(items, candidate_items)
            for position in positions[containment[positions] >= self.threshold]:
                yield text_index, items[position], containment[position]

    def _shingles(self, texts: TextBlock) -> RaggedArray:
        return texts.words(LETTERS_AND_DIGITS).shingles(self.shingle_words)

    def _candidates(self, shingles: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, item indices) per partition for items that share a MinHash value with a text segment."""
        if not self.partitions or not len(shingles.values):
            return
        segment_size = self.partitions[0].segment
        max_segment_size = self.partitions[-1].segment
        padded = np.pad(
            shingles.values, (0, -len(shingles.values) % max_segment_size), "edge"
        )
        columns = np.ascontiguousarray(padded.reshape(-1, segment_size).T)
        signatures = np.array(
            [(columns * factor).min(axis=0) for factor in self.factors]
        )
        for partition in self.partitions:
            while segment_size < partition.segment:
                segment_size = 2 * segment_size
                signatures = np.minimum(signatures[:, 0::2], signatures[:, 1::2])
            hash_indices, segment_indices = np.divmod(
                partition.find(signatures.ravel()), signatures.shape[1]
            )
            # A segment can span adjacent texts, so attribute the MinHash value to every text that contains its shingle.
            hashes = (
                padded.reshape(-1, segment_size)[segment_indices]
                * self.factors[hash_indices, None]
            )
            hits, offsets = np.nonzero(
                hashes == signatures[hash_indices, segment_indices, None]
            )
            text_indices = shingles.owners_of(
                np.minimum(
                    segment_indices[hits] * segment_size + offsets,
                    len(shingles.values) - 1,
                )
            )
            minhashes = hashes[hits, offsets]
            for text_index in distinct(text_indices).tolist():
                _, entries = matches(
                    partition.minima, distinct(minhashes[text_indices == text_index])
                )
                yield text_index, distinct(partition.items[entries])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    shingle_words: int = 5,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Find documents that contain at least a ``threshold`` fraction of a benchmark item's distinct shingles.

    Returns ``doc_id``, ``item_id`` and ``containment`` for each match.

    Words are case-folded runs of letters and digits, so punctuation and whitespace do not affect matching.
    An item shorter than one shingle matches only a document of exactly the same words; an item with no words
    matches nothing. Items with a null id are still searched for. Items are deduplicated, but duplicate
    documents produce duplicate matches.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise SettingError(
            "The threshold must lie above 0 and at most at 1, and a shingle needs a word."
        )
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "binary(text) AS text"
    ).filter("text IS NOT NULL")
    total_bytes = collect_scalar(
        items, f"coalesce(sum(length(text) + {12 * signature_length(threshold)}L), 0)"
    )
    num_blocks = math.ceil(total_bytes / index_bytes)

    match_dfs = [create_empty_df(docs.sparkSession, MATCHES_SCHEMA)]
    for block in range(num_blocks):
        rows = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block)
            .distinct()
            .collect()
        )
        ids = [row.item_id for row in rows]
        texts = [fold_case(bytes(row.text)) for row in rows]
        index = ContainmentIndex(ids, texts, threshold, shingle_words)
        match_dfs.append(
            materialize(
                map_text_blocks(
                    select_valid_documents(docs),
                    index.search,
                    MATCHES_SCHEMA,
                    normalise=fold_case,
                )
            )
        )
    return union_by_name(match_dfs)


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``containment`` (0 if no match) for each row."""
    doc_stats = (
        find_contamination(docs, benchmark, **options)
        .groupBy("doc_id")
        .agg(
            *named_exprs(
                n_items="count(DISTINCT struct(item_id))",
                containment="max(containment)",
            )
        )
    )
    return (
        select_valid_documents(docs)
        .join(doc_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(containment, 0) AS containment",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, **options))
