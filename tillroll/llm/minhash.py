"""MinHash signatures, LSH banding, and in-memory comparison of a bounded group of documents within a task."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np

from tillroll.llm.texts import (
    NON_WHITESPACE,
    RaggedArray,
    TextBlock,
    distinct,
    matches,
    mix,
    random_odd_integers,
    shingle_sets,
)


class CellMember(NamedTuple):
    """A document in a cell, either a resident (build side) or a visitor (probe side).

    ``label`` is the id of a document known to be in the same connected component.
    """

    cell: int
    is_visitor: bool
    label: int
    text: bytes
    shingles: np.ndarray
    signature: np.ndarray
    buckets: np.ndarray


class MinHash:
    """MinHash LSH with ``num_hashes`` universal multiply-add-shift hash functions, tuned to a Jaccard threshold.

    The band width and minimum signature agreement are each maximised subject to a false negative rate of at most
    ``miss_rate`` for pairs exactly at the threshold. The rate is far lower for more similar pairs.
    """

    def __init__(
        self,
        threshold: float,
        shingle_words: int,
        num_hashes: int = 256,
        miss_rate: float = 1e-6,
    ):
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.shingle_words = shingle_words
        self.factors = random_odd_integers(num_hashes, seed=1)
        self.offsets = random_odd_integers(num_hashes, seed=2)

        def compute_required_bands(width: int) -> float:
            return (
                1
                if threshold == 1
                else math.log(miss_rate) / math.log1p(-max(threshold**width, 1e-9))
            )

        feasible_widths = [
            width
            for width in range(1, num_hashes + 1)
            if compute_required_bands(width) <= num_hashes // width
        ]
        self.width = max(feasible_widths, default=1)
        self.bands = min(math.ceil(compute_required_bands(self.width)), num_hashes)
        binomial_pmf = (
            math.comb(num_hashes, k)
            * threshold**k
            * (1 - threshold) ** (num_hashes - k)
            for k in range(num_hashes)
        )
        self.min_agreement = sum(
            cumulative_prob <= miss_rate for cumulative_prob in accumulate(binomial_pmf)
        )

    def sketch(self, texts: TextBlock) -> dict:
        """Return one row per text with its size, a digest for exact deduplication, and its bucket in each band."""
        shingles = self.shingles(texts)
        return {
            "doc_id": texts.columns["doc_id"],
            "n_bytes": texts.sizes,
            "n_shingles": [len(distinct(doc_shingles)) for doc_shingles in shingles],
            "digest": [hashlib.sha256(text).digest() for text in texts.items],
            "buckets": list(self.buckets(self.signatures(shingles))),
        }

    def shingle_rows(self, texts: TextBlock) -> dict:
        """Explode each input row into one row per distinct shingle of its text."""
        distinct_shingles = list(map(distinct, self.shingles(texts)))
        row_idx = np.repeat(
            np.arange(len(distinct_shingles)), list(map(len, distinct_shingles))
        )
        repeated_columns = {
            name: column.take(row_idx) for name, column in texts.columns.items()
        }
        return {
            **repeated_columns,
            "shingle": np.concatenate(distinct_shingles).view(np.int64),
        }

    def shingles(self, texts: TextBlock) -> RaggedArray:
        return texts.words(NON_WHITESPACE).shingles(self.shingle_words)

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        has_shingles = shingles.sizes > 0
        keys = shingles.values >> 32
        starts = shingles.bounds[:-1][has_shingles]
        hashed = np.empty_like(keys)
        minima = np.empty((len(self.factors), len(starts)), np.uint64)
        for factor, offset, row in zip(self.factors, self.offsets, minima):
            np.add(np.multiply(keys, factor, out=hashed), offset, out=hashed)
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(has_shingles), len(self.factors)), np.uint32)
        signatures[has_shingles] = minima.T >> 32
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        num_banded_hashes = self.bands * self.width
        terms = mix(
            signatures[:, :num_banded_hashes] + self.offsets[:num_banded_hashes]
        )
        return terms.reshape(-1, self.bands, self.width).sum(axis=2).view(np.int64)

    def link(self, blocks: Iterator[TextBlock]) -> Iterator[dict]:
        """Yield a partition's near-duplicate edges. The input must be sorted by cell, with residents first."""
        for _, members in groupby(
            self._members(blocks), key=lambda member: member.cell
        ):
            edges = np.array(list(self._link_cell(members)), np.int64).reshape(-1, 2)
            if len(edges):
                yield {"doc_id": edges[:, 0], "component_id": edges[:, 1]}

    def is_similar(self, overlap, size, other_size):
        """Check whether the Jaccard similarity reaches the threshold, using integer arithmetic."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def _members(self, blocks: Iterator[TextBlock]) -> Iterator[CellMember]:
        for texts in blocks:
            shingles = self.shingles(texts)
            signatures = self.signatures(shingles)
            columns = (
                texts.columns[name].to_pylist()
                for name in ("cell", "is_visitor", "label")
            )
            yield from map(
                CellMember,
                *columns,
                texts.items,
                map(distinct, shingles),
                signatures,
                self.buckets(signatures),
            )

    def _link_cell(self, members: Iterable[CellMember]) -> Iterator[tuple[int, int]]:
        """Yield one cell's edges. Only residents are held in memory; any number of visitors can be streamed."""
        cell = None
        for is_visitor, group in groupby(members, key=lambda member: member.is_visitor):
            if not is_visitor:
                cell = Cell(self, list(group))
                for idx in range(1, len(cell.residents)):
                    yield from cell.join(
                        cell.residents[idx], cell.labels[idx], among=idx
                    )
            elif cell:
                for visitor in group:
                    yield from cell.join(
                        visitor, visitor.label, among=len(cell.residents)
                    )


class Cell:
    """In-memory index of a bounded group of documents (the residents) and their current component labels."""

    def __init__(self, minhash: MinHash, residents: list[CellMember]):
        self.scheme = minhash
        self.residents = residents
        self.labels = np.array([resident.label for resident in residents])
        self.signatures = np.array([resident.signature for resident in residents])
        self.buckets = np.array([resident.buckets for resident in residents])
        self.sizes = np.array([len(resident.shingles) for resident in residents])
        self.shingles, shingle_idx = np.unique(
            np.concatenate([resident.shingles for resident in residents]),
            return_inverse=True,
        )
        self.is_held_by = np.zeros((len(self.shingles), len(residents)), bool)
        self.is_held_by[
            shingle_idx, np.repeat(np.arange(len(residents)), self.sizes)
        ] = True

    def join(
        self, member: CellMember, label: int, among: int
    ) -> Iterator[tuple[int, int]]:
        """Match a document against the first ``among`` residents, yielding one label pair per component merge."""
        for resident_idx in self._similar(
            member, np.flatnonzero(self.labels[:among] != label)
        ):
            if self.labels[resident_idx] != label and self._confirmed(
                member, self.residents[resident_idx]
            ):
                label, old_label = sorted((label, self.labels[resident_idx]))
                self.labels[self.labels == old_label] = label
                yield old_label, label

    def _similar(self, member: CellMember, candidates: np.ndarray) -> np.ndarray:
        """Filter resident indices by shared bucket, signature agreement, then Jaccard similarity of shingle hashes."""
        candidates = candidates[
            (self.buckets[candidates] == member.buckets).any(axis=1)
        ]
        candidates = candidates[
            (self.signatures[candidates] == member.signature).sum(axis=1)
            >= self.scheme.min_agreement
        ]
        if not len(candidates):
            return candidates
        _, shingle_idx = matches(self.shingles, member.shingles)
        overlaps = self.is_held_by[shingle_idx].sum(axis=0)[candidates]
        return candidates[
            self.scheme.is_similar(
                overlaps, len(member.shingles), self.sizes[candidates]
            )
        ]

    def _confirmed(self, *pair: CellMember) -> bool:
        left, right = shingle_sets(
            [member.text for member in pair], NON_WHITESPACE, self.scheme.shingle_words
        )
        return self.scheme.is_similar(
            len(np.intersect1d(left, right, assume_unique=True)), len(left), len(right)
        )
