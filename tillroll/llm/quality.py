"""Document quality classifier: a support vector machine with naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are hashed binary indicators of word n-grams and word-shape n-grams. Each is scaled by the log ratio of
its document counts in the two classes, computed over all labelled training documents. A linear model with hinge
loss is then fitted by dual coordinate descent (Hsieh et al., 2008) on a bounded sample. Its margins are calibrated
to probabilities by Platt scaling on a split of the sample held out from both the ratios and the fit.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tillroll.llm.documents import prefiltered_join, select_valid_documents
from tillroll.llm.texts import (
    NON_WHITESPACE,
    RaggedArray,
    TextBlock,
    distinct,
    map_text_partitions,
    map_text_blocks,
    mix,
)
from tillroll.storage.scratch import Scratch

FEATURE_BITS = 18
WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 3, 6)
COUNT_SLICES = 64
CALIBRATION_PARTS = 5
# A word's shape uses the character classes of its first and last bytes. Unlisted bytes share one extra class.
BYTE_CLASSES = [string.ascii_uppercase, string.digits, ".,;:", string.punctuation]
CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(BYTE_CLASSES, 1)
                if chr(code) in chars
            ),
            0,
        )
        for code in range(256)
    ],
    np.uint8,
)


class QualityModel(NamedTuple):
    """Linear model whose log odds are ``sum(weights) / sqrt(sum(ratios ** 2)) + bias`` over a text's features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, features: RaggedArray) -> np.ndarray:
        text_idx = features.owners()
        num_texts = len(features.sizes)
        norms = np.sqrt(
            np.bincount(text_idx, self.ratios[features.values] ** 2, num_texts)
        )
        return (
            np.bincount(text_idx, self.weights[features.values], num_texts)
            / np.where(norms > 0, norms, 1)
            + self.bias
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_features: int = 30_000_000,
    cost: float = 1.0,
    seed: int = 42,
) -> QualityModel:
    """Train a model on the documents that ``labels`` (``doc_id``, ``label``) marks as 1 (good) or 0 (bad).

    Invalid and conflicting labels are ignored. Duplicate labels count once, but duplicate documents each count.
    The SVM is fitted in a single task on at most ``sample_rows`` documents, sampled by a hash of their id, and
    loads at most ``sample_features`` features of four bytes each. With no labels, every score is 0.5.
    """
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(select_valid_documents(docs), "doc_id", "left_semi")
        .select("doc_id", "label", xxhash64("doc_id", lit(seed)).alias("lot"))
    )
    with Scratch(docs.sparkSession) as scratch:
        persisted_labels = scratch.keep(valid_labels)
        is_calibration = (col("lot") % CALIBRATION_PARTS == 0).alias("calibrates")
        sample = scratch.keep(
            persisted_labels.orderBy("lot")
            .limit(sample_rows)
            .select("*", is_calibration)
        )
        training_labels = scratch.keep(
            persisted_labels.join(sample.filter("calibrates"), "doc_id", "left_anti")
        )
        ratios = _log_count_ratios(
            prefiltered_join(select_valid_documents(docs), training_labels).select(
                "label", "text"
            )
        )

        def fit_partition(blocks: Iterator[TextBlock]) -> Iterator[dict]:
            model = _fit(blocks, ratios, sample_features, cost)
            yield {"weights": [model.weights.tobytes()], "bias": [model.bias]}

        sampled_docs = (
            select_valid_documents(docs)
            .join(broadcast(sample), "doc_id")
            .repartition(1)
            .sortWithinPartitions("lot")
        )
        model_rows = map_text_partitions(
            sampled_docs, fit_partition, "weights binary, bias double"
        ).collect()
    if not model_rows:
        return QualityModel(ratios, np.zeros_like(ratios), 0.0)
    return QualityModel(
        ratios, np.frombuffer(model_rows[0].weights), model_rows[0].bias
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that it is good based only on its full text.

    A null or empty text has no features and is scored from the bias alone. Duplicate input rows are preserved.
    """

    def score_texts(texts: TextBlock) -> dict:
        return {
            **texts.columns,
            "score": _sigmoid(model.log_odds(extract_ngram_features(texts))),
        }

    return map_text_blocks(
        select_valid_documents(docs), score_texts, "doc_id long, score double"
    )


def extract_ngram_features(texts: TextBlock) -> RaggedArray:
    """Return the distinct hashed n-gram features of each text.

    A word's shape also encodes whether it ends a line or repeats the previous word.
    """
    text_bytes, (starts, ends) = np.frombuffer(texts.raw, np.uint8), texts.word_spans(
        NON_WHITESPACE
    )
    words = texts.hashed(starts, ends)
    is_repeat = words.values == np.roll(words.values, 1)
    is_repeat[words.bounds[:-1][words.sizes > 0]] = False
    shape_codes = (
        CLASS_OF_BYTE[text_bytes[starts]] * 32
        + CLASS_OF_BYTE[text_bytes[ends - 1]] * 4
        + (text_bytes[ends] == ord("\n")) * 2
    )
    shapes = RaggedArray(
        mix((shape_codes + is_repeat + 1).astype(np.uint64)), words.bounds
    )

    ngrams = [*map(words.shingles, WORD_ORDERS), *map(shapes.shingles, SHAPE_ORDERS)]
    keys = [
        hashes.owners() << FEATURE_BITS
        | (hashes.values >> 64 - FEATURE_BITS).view(np.int64)
        for hashes in ngrams
    ]
    keys = distinct(np.concatenate(keys))
    return RaggedArray(
        keys & 2**FEATURE_BITS - 1,
        np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS),
    )


def dual_coordinate_descent(
    rows: list[np.ndarray],
    targets: list[int],
    ratios: np.ndarray,
    cost: float,
    epochs: int = 30,
    tolerance: float = 0.05,
) -> QualityModel:
    """Fit a linear SVM with hinge loss to ``targets`` of -1 or 1. Feature rows are scaled by ``ratios``,
    L2-normalised and given a constant bias feature of 1. Each step solves exactly for one row's dual variable.
    """
    squared_ratios = ratios**2
    weights = np.zeros_like(ratios)
    bias = 0.0
    norms = [float(np.sqrt(squared_ratios[row].sum())) or 1.0 for row in rows]
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_violation = 0.0
        for idx in rng.permutation(len(rows)).tolist():
            row, target, norm = rows[idx], targets[idx], norms[idx]
            gradient = target * (weights.take(row).sum() / norm + bias) - 1
            if step := min(max(duals[idx] - gradient / 2, 0.0), cost) - duals[idx]:
                duals[idx] += step
                weights[row] += step * target / norm * squared_ratios.take(row)
                bias += step * target
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance:
            break
    return QualityModel(ratios, weights, bias)


def _log_count_ratios(labelled_docs: DataFrame) -> np.ndarray:
    """Compute the smoothed naive Bayes log-count ratio of each feature.

    Each task counts into a fixed-size array. Its slices are summed on the executors, and only the sums are collected.
    """

    def count_features(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        counts = np.zeros(2 << FEATURE_BITS, np.int64)
        for texts in blocks:
            features = extract_ngram_features(texts)
            np.add.at(
                counts,
                features.values * 2
                + texts.columns["label"].to_numpy()[features.owners()],
                1,
            )
        if counts.any():
            yield {
                "slice": range(COUNT_SLICES),
                "counts": [
                    slice_counts.tobytes()
                    for slice_counts in np.split(counts, COUNT_SLICES)
                ],
            }

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for slice_id, slice_counts in zip(
                batch["slice"].to_pylist(), batch["counts"]
            ):
                sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(
                    slice_counts.as_buffer(), np.int64
                )
        for slice_id, total in sums.items():
            yield pa.record_batch({"slice": [slice_id], "counts": [total.tobytes()]})

    partial_counts = map_text_partitions(
        labelled_docs, count_features, "slice long, counts binary"
    )
    smoothed_counts = np.ones((COUNT_SLICES, (2 << FEATURE_BITS) // COUNT_SLICES))
    for slice_id, slice_counts in (
        partial_counts.repartition("slice")
        .mapInArrow(sum_slices, partial_counts.schema)
        .collect()
    ):
        smoothed_counts[slice_id] += np.frombuffer(slice_counts, np.int64)
    negative_counts, positive_counts = smoothed_counts.reshape(-1, 2).T
    return np.log(positive_counts / positive_counts.sum()) - np.log(
        negative_counts / negative_counts.sum()
    )


def _fit(
    blocks: Iterator[TextBlock], ratios: np.ndarray, feature_budget: int, cost: float
) -> QualityModel:
    rows = {False: [], True: []}
    targets = {False: [], True: []}
    for texts in blocks:
        columns = (texts.columns[name].to_pylist() for name in ("label", "calibrates"))
        for features, label, is_calibration in zip(
            extract_ngram_features(texts), *columns
        ):
            if (feature_budget := feature_budget - len(features)) >= 0:
                rows[is_calibration].append(features.astype(np.int32))
                targets[is_calibration].append(2 * label - 1)
    model = dual_coordinate_descent(rows[False], targets[False], ratios, cost)
    margins = np.array(
        [
            model.log_odds(RaggedArray(row, np.array([0, len(row)])))[0]
            for row in rows[True]
        ]
    )
    slope, intercept = _platt_scaling(margins, np.array(targets[True]) > 0)
    return QualityModel(ratios, slope * model.weights, slope * model.bias + intercept)


def _platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, num_iterations: int = 500
) -> tuple[float, float]:
    """Fit a logistic regression on the margins and return its slope and intercept.

    Weak L2 regularisation towards a slope of 2 keeps the fit well defined for any sample. Each step uses a fixed
    upper bound on the Hessian and therefore never overshoots.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([2.0, 0.0])
    l2_penalty = 0.2
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + l2_penalty * np.eye(2))
    coefs = prior
    for _ in range(num_iterations):
        coefs = coefs - inv_hessian_bound @ (
            inputs.T @ (_sigmoid(inputs @ coefs) - is_positive)
            + l2_penalty * (coefs - prior)
        )
    return max(coefs[0], 1e-3), coefs[1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
