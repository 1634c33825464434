"""Language identification with bit-sliced Bloom filters over the byte n-grams of words.

Every language has a Bloom filter of its typical n-grams. The filters share their hash functions and are stored
slot by slot, so one probe returns the bitmask of all languages that contain an n-gram. A text is assigned to the
language with the most hits, after correcting for false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

from tillroll.functions.joins import join_small_dimension
from tillroll.llm.documents import select_valid_documents, exclude_documents
from tillroll.llm.texts import (
    BLOCK_BYTES,
    LETTERS,
    LOW_BYTE_MASKS,
    SPACE,
    RaggedArray,
    TextBlock,
    fold_case,
    sliding_uint64_view,
    map_text_partitions,
    map_text_blocks,
    random_odd_integers,
)
from tillroll.storage.scratch import Scratch, materialize

UNDETERMINED = "und"
ORDERS = (3, 5)
NUM_HASHES = 2
SLOTS_PER_NGRAM = 16
FILTER_BYTES = 2**26
MAX_BUFFERED_COUNTS = 2**20
BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


class LanguageFilters:
    """Bloom filters for all languages: bit ``b`` of ``masks[row, slot]`` belongs to language ``8 * row + b``."""

    def __init__(self, languages: list[str], masks: np.ndarray):
        self.languages, self.masks = languages, masks
        set_bit_counts = [
            np.count_nonzero(masks[index // 8] & 1 << index % 8)
            for index in range(len(languages))
        ]
        self.false_positive_rates = (
            np.array(set_bit_counts) / masks.shape[1]
        ) ** NUM_HASHES

    def shares(self, texts: TextBlock) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros(len(texts))
        for ngrams in _extract_ngrams(texts):
            slots, bin_offsets = (
                _slots(ngrams.values, self.masks.shape[1]),
                ngrams.owners() * 256,
            )
            totals += ngrams.sizes
            for row_index, row in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([row[probe] for probe in slots])
                histogram = np.bincount(
                    bin_offsets + hit_masks, minlength=256 * len(texts)
                )
                hits[:, row_index] += histogram.reshape(-1, 256) @ BITS_OF_BYTE
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        return np.clip(
            (hit_rates - self.false_positive_rates)
            / np.maximum(1 - self.false_positive_rates, 1e-9),
            0,
            1,
        )


def build_language_filters(
    docs: DataFrame,
    min_frequency: float = 2e-6,
    max_ratio: float = 4.0,
    filter_bytes: int = FILTER_BYTES,
) -> LanguageFilters:
    """Build the Bloom filters from all rows with a non-null ``lang``, including duplicate rows.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_frequency`` and it is at
    most ``max_ratio`` times as frequent in any other language, which excludes quoted and mislabelled text.
    Languages are ordered by amount of training text, largest first. The total filter size is capped at
    ``filter_bytes``. Reaching the cap raises the false positive rate, which scoring corrects for; no language or
    n-gram is dropped.
    """
    labelled_df = (
        select_valid_documents(docs, "lang")
        .filter(col("lang").isNotNull())
        .select("lang", "text")
    )
    partial_counts = map_text_partitions(
        labelled_df,
        _count_ngrams,
        "lang string, ngram long, seen long",
        normalise=fold_case,
    )
    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.keep(
            partial_counts.groupBy("lang", "ngram").agg(F.sum("seen").alias("seen"))
        )
        totals = scratch.keep(counts.groupBy("lang").agg(F.sum("seen").alias("total")))
        profiles = scratch.keep(
            join_small_dimension(counts, totals, "lang")
            .withColumn("share", col("seen") / col("total"))
            .filter(col("share") >= min_frequency)
            .withColumn("highest", F.max("share").over(Window.partitionBy("ngram")))
            .filter(col("share") * max_ratio >= col("highest"))
            .select("lang", "total", "ngram")
        )
        return _build_bloom_filters(profiles, filter_bytes)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``has_letter`` for each row, based only on its text.

    The score is the fraction of the text's n-grams found in the predicted language. Ties, including at 0, go to
    the language with the most training text. A text with no letters is labelled ``und`` with score 0, as is every
    text if ``filters`` has no languages. Duplicate rows are preserved.
    """
    labels = pa.array([UNDETERMINED, *filters.languages])

    def predict_block(texts: TextBlock) -> dict:
        label_indices = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if filters.languages:
            has_letter = texts.columns["has_letter"].to_numpy(zero_copy_only=False)
            lang_scores = filters.shares(texts)
            label_indices = (lang_scores.argmax(axis=1) + 1) * has_letter
            scores = lang_scores.max(axis=1) * has_letter
        return {
            **texts.columns,
            "lang_pred": labels.take(label_indices),
            "score": scores,
        }

    valid_df = select_valid_documents(docs).withColumn(
        "has_letter", col("text").rlike(r"\p{L}")
    )
    schema = "doc_id long, lang_pred string, score double, has_letter boolean"
    return map_text_blocks(valid_df, predict_block, schema, normalise=fold_case)


def drop_unidentified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.05
) -> DataFrame:
    """Keep documents that contain a letter and score at least ``min_score`` in some language, preserving all columns.

    If ``filters`` has no languages, scores are meaningless and only the letter check applies.
    """
    is_low_score = col("score") < (min_score if filters.languages else 0)
    return exclude_documents(
        docs,
        materialize(
            identify_languages(docs, filters).filter(~col("has_letter") | is_low_score)
        ),
    )


def _build_bloom_filters(profiles: DataFrame, filter_bytes: int) -> LanguageFilters:
    """Build the Bloom filters on the executors and collect only the final masks, packed eight slots per word."""
    lang_stats = sorted(
        profiles.groupBy("lang", "total").count().collect(),
        key=lambda row: (-row.total, row.lang),
    )
    languages = [row.lang for row in lang_stats]
    num_rows = math.ceil(len(lang_stats) / 8)
    target_slots = SLOTS_PER_NGRAM * max(
        (row["count"] for row in lang_stats), default=0
    )
    num_slots = 2 ** max(
        3,
        min(
            max(8, target_slots.bit_length()),
            (filter_bytes // max(num_rows, 1)).bit_length() - 1,
        ),
    )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, bit = np.divmod(
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64),
                8,
            )
            for slot in _slots(batch["ngram"].to_numpy().view(np.uint64), num_slots):
                word, byte = np.divmod(row * num_slots + slot, 8)
                yield pa.record_batch({"word": word, "bits": 1 << (8 * byte + bit)})

    bitmap = (
        profiles.mapInArrow(set_bits, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    nonzero_words = bitmap.toArrow()
    masks = np.zeros(num_rows * num_slots // 8, "<i8")
    masks[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return LanguageFilters(languages, masks.view(np.uint8).reshape(num_rows, num_slots))


def _slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    """Return the slot indices of the n-grams for each hash function. ``num_slots`` must be a power of two."""
    return [
        (ngrams * factor >> 65 - num_slots.bit_length()).view(np.int64)
        for factor in random_odd_integers(NUM_HASHES, seed=3)
    ]


def _extract_ngrams(texts: TextBlock) -> Iterator[RaggedArray]:
    """Yield the byte n-grams of each space-padded word, packed into integers, in batches of bounded size."""
    letters = texts.raw.translate(LETTERS)
    windows = sliding_uint64_view(letters)
    is_letter = np.frombuffer(letters, np.uint8) != SPACE
    for order, batch_start in product(ORDERS, range(0, len(windows), 2 * BLOCK_BYTES)):
        batch_end = min(batch_start + 2 * BLOCK_BYTES, len(windows))
        interior_masks = [
            is_letter[batch_start + offset : batch_end + offset]
            for offset in range(1, order - 1)
        ]
        starts = batch_start + np.flatnonzero(np.logical_and.reduce(interior_masks))
        yield texts.per_text(windows[starts] & LOW_BYTE_MASKS[order], starts + 1)


def _count_ngrams(blocks: Iterator[TextBlock]) -> Iterator[dict]:
    """Yield partial counts per language and n-gram, aggregated map-side in a fixed-size buffer."""
    buffer: list[pa.Table] = []
    for texts in blocks:
        texts_by_language: dict[str, list[bytes]] = {}
        for language, text in zip(texts.columns["lang"].to_pylist(), texts.items):
            texts_by_language.setdefault(language, []).append(text)
        for language, language_texts in texts_by_language.items():
            for ngrams in _extract_ngrams(TextBlock(language_texts)):
                values, counts = np.unique(
                    ngrams.values.view(np.int64), return_counts=True
                )
                buffer.append(
                    pa.table(
                        {
                            "lang": pa.repeat(language, len(values)),
                            "ngram": values,
                            "seen": counts,
                        }
                    )
                )
        if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
            buffer = [pa.table(_sum_counts(buffer))]
            if len(buffer[0]) > MAX_BUFFERED_COUNTS // 2:
                yield _sum_counts([buffer.pop()])
    if buffer:
        yield _sum_counts(buffer)


def _sum_counts(counts: list[pa.Table]) -> dict:
    sums = (
        pa.concat_tables(counts)
        .group_by(["lang", "ngram"], use_threads=False)
        .aggregate([("seen", "sum")])
    )
    return {
        name.removesuffix("_sum"): sums[name].combine_chunks()
        for name in sums.column_names
    }
