import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from tillroll.functions import boosting
from tillroll.functions.boosting import (
    SIZE_SUMS,
    TARGET_SUMS,
    _compute_block_stats,
    _compute_loss,
    _rebatch,
    fit_gbt,
)

GBT_PARAMS = {
    "weightCol": "weight",
    "maxDepth": 3,
    "maxBins": 64,
    "minInstancesPerNode": 20,
    "seed": 42,
}


@pytest.fixture
def assembler(spark):
    return VectorAssembler(
        inputCols=["fine", "coarse", "constant", "signed"], outputCol="features"
    )


def create_training_df(spark, num_rows: int, partitions: int = 3):
    df = spark.range(num_rows, numPartitions=partitions).selectExpr(
        "pmod(hash(1, id), 100000) / 1000 AS fine",
        "pmod(hash(2, id), 5) AS coarse",
        "7 AS constant",
        "hash(3, id) % 300 AS signed",
        "pmod(hash(4, id), 90) AS noise",
        "1 + id % 3 / 7 AS weight",
        "id % 10 = 0 AS validates",
    )
    spend_expr = "fine * coarse / 4 + abs(signed) / 5 + noise"
    return df.selectExpr(
        "*", f"{spend_expr} AS spend", f"int({spend_expr} < 90) AS churned"
    )


def test_classifier_matches_spark_ml(spark, assembler, monkeypatch):
    monkeypatch.setattr("tillroll.functions.boosting.ROWS_PER_BLOCK", 2000)
    df = create_training_df(spark, 15_000)
    estimator = GBTClassifier(labelCol="churned", maxIter=7, **GBT_PARAMS)
    model, train_losses, validation_losses = fit_gbt(
        df, assembler, estimator, lambda losses: False
    )
    train_df, validation_df = (
        assembler.transform(df.filter(condition))
        for condition in ("NOT validates", "validates")
    )
    reference_model = estimator.fit(train_df)
    actual, expected = (
        [row.probability[1] for row in m.transform(validation_df).collect()]
        for m in (model, reference_model)
    )
    assert actual == pytest.approx(expected, rel=1e-9)
    assert model.featureImportances.toArray() == pytest.approx(
        reference_model.featureImportances.toArray()
    )
    # Spark reports twice the log loss.
    assert 2 * np.array(train_losses) == pytest.approx(
        reference_model.evaluateEachIteration(train_df)
    )
    assert 2 * np.array(validation_losses) == pytest.approx(
        reference_model.evaluateEachIteration(validation_df)
    )


def test_early_stopping_adds_no_more_trees_and_unpersists_data(spark, assembler):
    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_cached_rdd_ids()
    estimator = GBTClassifier(labelCol="churned", maxIter=10**6, **GBT_PARAMS)
    model, *loss_curves = fit_gbt(
        create_training_df(spark, 500),
        assembler,
        estimator,
        lambda losses: len(losses) == 6,
    )
    assert [model.getNumTrees, *map(len, loss_curves)] == [6, 6, 6]
    assert get_cached_rdd_ids() <= initial_rdd_ids


def test_fits_single_leaf_with_empty_partitions_and_too_few_rows_to_split(
    spark, assembler, monkeypatch
):
    monkeypatch.setattr("tillroll.functions.boosting.SUMS_PER_REDUCER", 3)
    monkeypatch.setattr("tillroll.functions.boosting.FEWEST_TASK_ROWS", 0.5)
    df = create_training_df(spark, 5, partitions=8)
    estimator = GBTRegressor(labelCol="constant", maxIter=1, **GBT_PARAMS)
    model, *_ = fit_gbt(df, assembler, estimator, lambda losses: False)
    assert model.totalNumNodes == 1
    assert model.transform(assembler.transform(df)).first().prediction == pytest.approx(
        7
    )


def test_root_histograms_are_exact_and_skip_size_sums_after_first_tree():
    rng = np.random.default_rng(1)
    bins, (labels, weights, margins) = rng.integers(
        0, 9, (3, 500), np.uint8
    ), rng.random((3, 500))

    def build_reference_histogram(targets):
        terms = weights, weights * targets, weights * targets * targets, None
        return np.array(
            [
                [np.bincount(feature_bins, term, 10) for feature_bins in bins]
                for term in terms
            ]
        )

    (first_histogram,), _ = _compute_block_stats(
        False, 10, [], (), (0,), [(bins, labels, weights, None)] * 2
    )
    (later_histogram,), _ = _compute_block_stats(
        False, 10, [], (), (0,), [(bins, labels, weights, margins)] * 2
    )
    assert np.array_equal(first_histogram, build_reference_histogram(labels))
    assert np.array_equal(
        later_histogram[TARGET_SUMS],
        build_reference_histogram(2 * (labels - margins))[TARGET_SUMS],
    )
    assert not later_histogram[SIZE_SUMS].any()


@pytest.mark.parametrize("margin", [-1e4, -3, 0, 0.2, 30, 1e4])
def test_log_loss_is_numerically_stable(margin):
    loss, _ = _compute_loss(True, np.ones(1), np.ones(1), np.array([margin]))
    assert loss == pytest.approx(np.logaddexp(0, -2 * margin), rel=1e-14, abs=0)


@pytest.mark.parametrize("batch_rows", [1, 3, 4, 100])
def test_rebatch_preserves_all_rows_regardless_of_input_batch_size(
    monkeypatch, batch_rows
):
    monkeypatch.setattr("tillroll.functions.boosting.ROWS_PER_BLOCK", 4)
    rows = [[i / 3, None if i == 5 else -i] for i in range(10)]
    blocks = list(_rebatch(pa.table({"numbers": rows}).to_batches(batch_rows), 2))
    assert list(map(len, blocks)) == [4, 4, 2]
    assert np.array_equal(np.concatenate(blocks), np.array(rows, float), equal_nan=True)


@pytest.mark.parametrize(
    ("kind", "label"), [(GBTRegressor, "spend"), (GBTClassifier, "churned")]
)
def test_speculative_root_split_reduces_passes_without_changing_model(
    spark, assembler, monkeypatch, kind, label
):
    df = create_training_df(spark, 3000)
    estimator = kind(labelCol=label, maxIter=8, **GBT_PARAMS)
    pass_counts = []

    def spy_on_total(sums, original_total=boosting._total):
        pass_counts[-1] += 1
        return original_total(sums)

    def fit() -> tuple:
        pass_counts.append(0)
        model, *loss_curves = fit_gbt(df, assembler, estimator, lambda losses: False)
        return model.toDebugString, loss_curves

    monkeypatch.setattr(boosting, "_total", spy_on_total)
    speculative_result = fit()
    baseline_passes = 1 + 8 * 3
    assert pass_counts[0] <= baseline_passes - 4
    for bad_prediction in ([], [([(0, 2, 0)], [2])]):
        monkeypatch.setattr(
            boosting, "_likely_level", lambda *_, prediction=bad_prediction: prediction
        )
        assert fit() == speculative_result and pass_counts[-1] == baseline_passes


@pytest.mark.parametrize(("label", "size"), [(127, 1), (128, 8), (0.5, 8), (1e300, 8)])
def test_labels_and_weights_are_downcast_to_int8_only_when_lossless(label, size):
    batch = pa.record_batch({"numbers": [[0.0, label, 3.0, 0.0]]})
    (serialized_block,) = boosting._build_blocks([[0.5]], False, [batch])
    (_, labels, weights, _), _ = pickle.loads(serialized_block[0][0].as_py())
    assert (labels.tolist(), labels.nbytes, weights.tolist(), weights.nbytes) == (
        [label],
        size,
        [3],
        1,
    )


def test_histogram_sums_do_not_overflow_on_int8_inputs():
    block = (
        np.zeros((1, 1), np.uint8),
        np.array([127], np.int8),
        np.array([3], np.int8),
        None,
    )
    assert boosting._build_histogram(False, 1, block).ravel().tolist() == [
        3,
        3 * 127,
        3 * 127**2,
        1,
    ]
