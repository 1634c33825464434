"""Histogram-based gradient boosting, with histograms aggregated across Spark partitions.

Binned features are cached in columnar NumPy blocks. Each tree level takes one pass, in which executors return only
sums per node, feature and bin. The candidate splits, training rules and resulting model match Spark ML, whose own
fit allocates several objects per row in every pass and does not support early stopping with patience.

The root pass also speculatively computes the level below the predicted root split. The split is always chosen from
the actual statistics: a correct prediction saves a pass, and an incorrect one is discarded.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cached margins are refreshed after this many trees; each pass applies any newer trees on the fly.
TREES_PER_REFRESH = 5
ROWS_PER_BLOCK = 50_000
FEWEST_TASK_ROWS, MOST_TASK_ROWS = 5_000, 500_000
SUMS_PER_REDUCER = 256
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Indices into a node's four sums: two depend on the targets, and two only on which rows are in the node.
TARGET_SUMS, SIZE_SUMS = [1, 2], [0, 3]
ROOT_LEVEL = [], [0]

GBTEstimator = GBTClassifier | GBTRegressor
# (bin indices per feature, labels, weights, margins) for a batch of rows.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# (node, feature, last bin of the left child). The i-th split of a tree creates nodes 2i + 1 and 2i + 2.
Split = tuple[int, int, int]
# A tree's splits and each node's contribution to the margin.
BoostingStep = tuple[list[Split], np.ndarray]
# A partially built tree's splits and the nodes to compute histograms for.
TreeLevel = tuple[list[Split], list[int]]


class Tree(NamedTuple):
    """A fitted tree. ``sums`` holds each node's weight, weighted target sum, weighted sum of squares and row count."""

    splits: list[Split]
    gains: list[float]
    sums: np.ndarray
    weight: float

    @property
    def step(self) -> BoostingStep:
        return self.splits, self.sums[:, 1] / self.sums[:, 0] * self.weight


def fit_gbt(
    df: DataFrame,
    assembler: VectorAssembler,
    estimator: GBTEstimator,
    should_stop: Callable[[list[float]], bool],
) -> tuple[GBTClassificationModel | GBTRegressionModel, list[float], list[float]]:
    """Fit a GBT model on the rows where ``validates`` is false. The input is scanned several times.

    Returns the model with the training and validation loss (mean log loss or squared error) after each tree.
    Boosting stops early once ``should_stop`` returns true for the validation losses. Every tree uses all training
    rows and all features.
    """
    thresholds = _find_candidate_splits(
        assembler.transform(df.filter("NOT validates")), estimator
    )
    is_classifier = isinstance(estimator, GBTClassifier)
    width = max(map(len, thresholds)) + 1
    columns = [
        *assembler.getInputCols(),
        estimator.getLabelCol(),
        estimator.getWeightCol(),
        "validates",
    ]
    partitioned_df = df.repartition(_choose_num_partitions(df)).sortWithinPartitions(
        *columns
    )
    arrays_df = partitioned_df.select(
        array(*(col(name).cast("double") for name in columns)).alias("numbers")
    )
    blocks_df = arrays_df.mapInArrow(
        partial(_build_blocks, thresholds, is_classifier), "blocks binary"
    )
    cached_rdds = [
        blocks_df.rdd.map(lambda row: pickle.loads(row.blocks)).persist(
            CACHE_STORAGE_LEVEL
        )
    ]
    (
        trees,
        pending_steps,
        speculative_levels,
        speculative_stats,
        train_losses,
        validation_losses,
    ) = ([], [], [], [], [], [])

    def aggregate_stats(*levels: TreeLevel) -> tuple[np.ndarray, ...]:
        return _total(
            cached_rdds[-1].map(
                partial(
                    _compute_level_stats, is_classifier, width, pending_steps, levels
                )
            )
        )

    def get_histograms(level: TreeLevel) -> np.ndarray:
        return (
            speculative_stats[0]
            if level in speculative_levels
            else aggregate_stats(level)[0]
        )

    try:
        (root_hist,), _ = aggregate_stats(ROOT_LEVEL)
        while len(trees) < estimator.getMaxIter() and not should_stop(
            validation_losses
        ):
            tree, histograms = _grow_tree(
                root_hist,
                get_histograms,
                estimator,
                estimator.getStepSize() if trees else 1.0,
            )
            speculative_levels = (
                _likely_level(tree, histograms, estimator) if trees else []
            )
            trees.append(tree)
            pending_steps = [*pending_steps, tree.step]
            if len(pending_steps) == TREES_PER_REFRESH:
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(partial(_update_margins, pending_steps))
                    .persist(CACHE_STORAGE_LEVEL)
                )
                pending_steps = []
            (next_root_hist,), (losses, weights), *speculative_stats = aggregate_stats(
                ROOT_LEVEL, *speculative_levels
            )
            root_hist[TARGET_SUMS] = next_root_hist[TARGET_SUMS]
            train_losses.append(float(losses[0] / weights[0]))
            validation_losses.append(float(losses[1] / weights[1]))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return (
        _to_spark_model(df.sparkSession, estimator, trees, thresholds),
        train_losses,
        validation_losses,
    )


def _choose_num_partitions(df: DataFrame) -> int:
    """Choose a partition count that needs the fewest full task waves, as task startup is costly for short passes."""
    num_rows = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        math.ceil(num_rows / FEWEST_TASK_ROWS),
        num_cores * math.ceil(num_rows / MOST_TASK_ROWS / num_cores),
    )


def _rebatch(
    batches: Iterable[pa.RecordBatch], num_columns: int
) -> Iterator[np.ndarray]:
    """Yield rows in fixed-size chunks so that the summation order does not depend on the Arrow batch size."""
    buffer = []
    for batch in batches:
        buffer.append(
            batch[0].flatten().to_numpy(zero_copy_only=False).reshape(-1, num_columns)
        )
        while sum(map(len, buffer)) > ROWS_PER_BLOCK:
            chunk, *buffer = np.split(np.concatenate(buffer), [ROWS_PER_BLOCK])
            yield chunk
    if buffer:
        yield np.concatenate(buffer)


def _build_blocks(
    thresholds: list[list[float]],
    is_classifier: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield pickled (training, validation) block pairs, with class labels encoded as -1 and 1 and margins unset."""
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))
    for chunk in _rebatch(batches, len(thresholds) + 3):
        blocks = []
        for is_validation in (False, True):
            *features, labels, weights, _ = chunk[
                chunk[:, -1] == is_validation
            ].T.copy()
            bins = np.array(
                [
                    np.searchsorted(edges, values)
                    for edges, values in zip(thresholds, features)
                ],
                bin_dtype,
            )
            blocks.append(
                (
                    bins,
                    _downcast(2 * labels - 1 if is_classifier else labels),
                    _downcast(weights),
                    None,
                )
            )
        yield pa.record_batch({"blocks": [pickle.dumps(blocks)]})


def _downcast(column: np.ndarray) -> np.ndarray:
    """Downcast to int8 if lossless (class labels, unit weights), since every pass transfers the blocks to Python."""
    with np.errstate(invalid="ignore"):
        int8_column = column.astype(np.int8)
    return int8_column if np.array_equal(int8_column, column) else column


def _update_margins(steps: Sequence[BoostingStep], blocks: list[Block]) -> list[Block]:
    updated_blocks = []
    for bins, labels, weights, margins in blocks:
        for splits, node_values in steps:
            deltas = node_values.take(_assign_leaves(bins, splits))
            margins = deltas if margins is None else margins + deltas
        updated_blocks.append((bins, labels, weights, margins))
    return updated_blocks


def _assign_leaves(bins: np.ndarray, splits: Sequence[Split]) -> np.ndarray:
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 * len(splits)))
    for split_index, (node, feature, split_bin) in enumerate(splits):
        left_child_offset = nodes.dtype.type(2 * split_index + 1 - node)
        nodes += (nodes == node) * (left_child_offset + (bins[feature] > split_bin))
    return nodes


def _compute_level_stats(
    is_classifier: bool,
    width: int,
    pending_steps: list[BoostingStep],
    levels: Sequence[TreeLevel],
    blocks: list[Block],
) -> tuple[np.ndarray, ...]:
    """Run ``_compute_block_stats`` for each level and return the results as a flat tuple."""
    if ROOT_LEVEL in levels:
        blocks, pending_steps = _update_margins(pending_steps, blocks), []
    return tuple(
        stats
        for level in levels
        for stats in _compute_block_stats(
            is_classifier, width, pending_steps, *level, blocks
        )
    )


def _compute_block_stats(
    is_classifier: bool,
    width: int,
    pending_steps: list[BoostingStep],
    splits: Sequence[Split],
    nodes: Sequence[int],
    blocks: list[Block],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute histograms for the given nodes and, at the root, the training and validation loss and weight totals.

    Every root contains the same rows, so per-bin weights and row counts are computed only for the first tree's root.
    """
    if not splits:
        blocks = _update_margins(pending_steps, blocks)
        losses = [
            _compute_loss(is_classifier, *block[1:])
            for block in blocks
            if block[-1] is not None
        ]
        return (
            np.array(
                [
                    _build_histogram(
                        is_classifier, width, blocks[0], with_sizes=not losses
                    )
                ]
            ),
            np.array(losses).T,
        )
    leaves = _assign_leaves(blocks[0][0], splits)
    node_rows = (np.flatnonzero(leaves == node) for node in nodes)
    node_blocks = [
        [None if column is None else column.take(rows, axis=-1) for column in blocks[0]]
        for rows in node_rows
    ]
    return np.array(
        [
            _build_histogram(is_classifier, width, node_block)
            for node_block in _update_margins(pending_steps, node_blocks)
        ]
    ), np.empty(0)


def _build_histogram(
    is_classifier: bool, width: int, block: Block, with_sizes: bool = True
) -> np.ndarray:
    """Compute a node's four sums by feature and bin.

    The first tree fits the labels; later trees fit the negative gradient.
    """
    bins, labels, weights, margins = block
    if margins is None:
        targets = labels.astype(float)
    else:
        with np.errstate(over="ignore"):
            targets = (
                4 * labels / (1 + np.exp(2 * labels * margins))
                if is_classifier
                else 2 * (labels - margins)
            )
    weighted_targets = weights * targets
    histogram = np.zeros((4, len(bins), width))
    histogram[TARGET_SUMS] = _sums_by_bin(
        bins, width, weighted_targets, weighted_targets * targets
    )
    if with_sizes:
        histogram[SIZE_SUMS] = _sums_by_bin(bins, width, weights, 1)
    return histogram


def _sums_by_bin(
    bins: np.ndarray, width: int, first: np.ndarray, second: np.ndarray | int
) -> list[np.ndarray]:
    """Sum two inputs by feature and bin, packing them into complex numbers to accumulate both in one pass."""
    terms = np.empty(len(first), complex)
    sums = np.zeros((len(bins), width), complex)
    terms.real, terms.imag = first, second
    for feature_sums, feature_bins in zip(sums, bins):
        np.add.at(feature_sums, feature_bins.astype(np.intp), terms)
    return [sums.real, sums.imag]


def _compute_loss(
    is_classifier: bool, labels: np.ndarray, weights: np.ndarray, margins: np.ndarray
) -> tuple[float, float]:
    if is_classifier:
        # Compute ln(1 + e^log_odds) without overflow, several times faster than np.logaddexp.
        log_odds = -2 * labels * margins
        losses = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
    else:
        losses = (labels - margins) ** 2
    return (weights * losses).sum(), weights.sum()


def _total(stats_rdd: RDD) -> tuple[np.ndarray, ...]:
    depth = math.ceil(math.log(max(stats_rdd.getNumPartitions(), 2), SUMS_PER_REDUCER))
    return stats_rdd.treeReduce(
        lambda left, right: tuple(map(np.add, left, right)), depth
    )


def _grow_tree(
    root_hist: np.ndarray,
    get_histograms: Callable[[TreeLevel], np.ndarray],
    estimator: GBTEstimator,
    weight: float,
) -> tuple[Tree, dict[int, np.ndarray]]:
    """Grow a tree level by level and return it with the histograms of the nodes above its last level.

    Uses histogram subtraction: only the smaller child is scanned, and its sibling is derived from the parent.
    """
    splits, gains, sums, histograms, level_start = (
        [],
        [],
        [root_hist[:, 0].sum(axis=1)],
        {0: root_hist},
        0,
    )
    for depth in range(estimator.getMaxDepth()):
        impure_nodes = [
            node
            for node in range(level_start, len(sums))
            if abs(_variance(sums[node])) >= sys.float_info.epsilon
        ]
        if not impure_nodes:
            break
        if depth:
            siblings = [
                sorted((node, node + 1), key=lambda child: sums[child][3])
                for node in range(level_start, len(sums), 2)
            ]
            smaller_hists = get_histograms(
                (splits, [smaller for smaller, _ in siblings])
            )
            for (smaller, larger), (parent, _, _), smaller_hist in zip(
                siblings, splits[level_start // 2 :], smaller_hists
            ):
                larger_hist = histograms[parent] - smaller_hist
                histograms[smaller], histograms[larger] = smaller_hist, np.where(
                    larger_hist[3], larger_hist, 0
                )
        level_start = len(sums)
        for node in impure_nodes:
            gain, feature, split_bin, child_sums = _find_best_split(
                histograms[node], sums[node], estimator
            )
            if gain > 0:
                splits.append((node, feature, split_bin))
                gains.append(gain)
                sums += child_sums
    return Tree(splits, gains, np.array(sums), weight), histograms


def _find_best_split(
    histogram: np.ndarray, sums: np.ndarray, estimator: GBTEstimator
) -> tuple[float, int, int, list[np.ndarray]]:
    """Return the gain, feature, bin and child sums of the split with the largest variance reduction."""
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        total_weight = left[0] + right[0]
        gain = (
            _variance(sums)
            - left[0] / total_weight * _variance(left)
            - right[0] / total_weight * _variance(right)
        )
    gain[np.minimum(left[3], right[3]) < estimator.getMinInstancesPerNode()] = 0
    feature, split_bin = divmod(int(gain.argmax()), gain.shape[1])
    return (
        float(gain[feature, split_bin]),
        feature,
        split_bin,
        [side[:, feature, split_bin] for side in (left, right)],
    )


def _likely_level(
    tree: Tree, histograms: dict[int, np.ndarray], estimator: GBTEstimator
) -> list[TreeLevel]:
    """Predict the level below the next tree's root, if any, so that it can be computed speculatively.

    A row's target decreases by about twice this tree's contribution to its margin. A leaf without a histogram is
    assumed to have its parent's bin distribution, except for the feature its parent was split on.
    """
    bin_weights = {node: histogram[0] for node, histogram in histograms.items()}
    for split_index, (node, feature, split_bin) in enumerate(tree.splits):
        parent_weights = bin_weights.pop(node)
        left_mask = np.arange(parent_weights.shape[1]) <= split_bin
        for child, child_mask in enumerate(
            (left_mask, ~left_mask), 2 * split_index + 1
        ):
            if child not in bin_weights:
                bin_weights[child] = (
                    parent_weights * tree.sums[child, 0] / tree.sums[node, 0]
                )
                bin_weights[child][feature] = parent_weights[feature] * child_mask
    root_hist, (_, node_values) = histograms[0].copy(), tree.step
    root_hist[1] -= 2 * sum(
        node_values[leaf] * leaf_weights for leaf, leaf_weights in bin_weights.items()
    )
    gain, feature, split_bin, (left, right) = _find_best_split(
        root_hist, root_hist[:, 0].sum(axis=1), estimator
    )
    smaller_child = 1 if left[3] <= right[3] else 2
    return (
        [([(0, feature, split_bin)], [smaller_child])]
        if gain > 0 and estimator.getMaxDepth() > 1
        else []
    )


def _variance(sums: np.ndarray) -> np.ndarray:
    weight, target_sum, sum_squares, _ = sums
    return (sum_squares - target_sum * target_sum / weight) / weight


def _find_candidate_splits(
    train_df: DataFrame, estimator: GBTEstimator
) -> list[list[float]]:
    """Validate the rows and return Spark ML's candidate splits per feature, which its Python API does not expose."""
    jvm = train_df.sparkSession._jvm

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")

    estimator._transfer_params_to_java()
    instances = get_scala_object("util.DatasetUtils").extractInstances(
        estimator._java_obj, train_df._jdf, jvm.scala.Option.empty()
    )
    strategy = jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(estimator.getMaxBins())
    metadata = get_scala_object("tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    feature_splits = get_scala_object("tree.impl.RandomForest").findSplits(
        instances, metadata, estimator.getSeed()
    )
    return [[split.threshold() for split in splits] for splits in feature_splits]


def _to_spark_model(
    spark: SparkSession,
    estimator: GBTEstimator,
    trees: Sequence[Tree],
    thresholds: list[list[float]],
):
    """Convert the trees to a Spark ML model for scoring and persistence in the JVM.

    Calls the JVM constructors directly because the Python API does not expose them.
    """
    jvm = spark._jvm
    java_array = estimator._new_java_array
    ml, double = jvm.org.apache.spark.ml, jvm.double
    leaf_node_cls = ml.tree.LeafNode
    internal_node_cls = ml.tree.InternalNode
    split_cls = ml.tree.ContinuousSplit
    tree_cls = ml.regression.DecisionTreeRegressionModel
    calculator_cls = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

    def to_java_tree(tree: Tree):
        nodes = {}
        split_index_by_node = {
            node: split_index for split_index, (node, _, _) in enumerate(tree.splits)
        }
        for node, sums in reversed(list(enumerate(tree.sums.tolist()))):
            mean = sums[1] / sums[0]
            impurity_stats = calculator_cls(java_array(sums[:3], double), int(sums[3]))
            if (split_index := split_index_by_node.get(node)) is None:
                nodes[node] = leaf_node_cls(mean, _variance(sums), impurity_stats)
                continue
            _, feature, split_bin = tree.splits[split_index]
            split_args = (
                nodes[2 * split_index + 1],
                nodes[2 * split_index + 2],
                split_cls(feature, thresholds[feature][split_bin]),
            )
            nodes[node] = internal_node_cls(
                mean,
                _variance(sums),
                tree.gains[split_index],
                *split_args,
                impurity_stats,
            )
        return tree_cls(nodes[0], len(thresholds))

    model_cls = ml.classification.GBTClassificationModel
    model_cls = (
        model_cls
        if isinstance(estimator, GBTClassifier)
        else ml.regression.GBTRegressionModel
    )
    java_trees = java_array(list(map(to_java_tree, trees)), tree_cls)
    weights = java_array([tree.weight for tree in trees], double)
    return estimator._copyValues(
        estimator._create_model(
            model_cls(estimator.uid, java_trees, weights, len(thresholds))
        )
    )
