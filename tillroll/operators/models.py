"""Gradient-boosted tree models for churn and spend, each with its fitted target encoding."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, element_at, expr, lit

from tillroll.errors import FitError
from tillroll.functions.boosting import fit_gbt
from tillroll.functions.columns import (
    create_enumerated_df,
    named_exprs,
    number,
    collect_scalar,
)
from tillroll.functions.running import top_n
from tillroll.functions.selection import ntile_sql
from tillroll.operators.encoding import fit_target_encoding, apply_target_encoding
from tillroll.operators.features import (
    CHURN,
    FEATURES,
    HAS_ALL_FEATURES_SQL,
    NUMERIC_FEATURES,
    SPEND,
    CATEGORICAL_FEATURES,
)
from tillroll.operators.metrics import roc_auc
from tillroll.operators.sampling import SEED, holdout_split, stratified_split
from tillroll.storage.scratch import materialize

USERS_PER_SHUFFLE_GROUP = 10_000
VALIDATION_FRACTION = 0.1
SMALL_VALIDATION_SIZE = 1000
BASE_PARTITIONS = 8
USERS_PER_PARTITION = 100_000
LOSS_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for both models. Boosting runs for at most ``trees`` iterations, and stops early once
    ``patience`` consecutive trees have not reduced the loss on a 10% validation split.
    """

    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    min_leaf_users: int = 20
    bins: int = 64
    seed: int = SEED
    patience: int = 10


class LearningCurve(NamedTuple):
    """Sizes of the training and validation splits, and their losses indexed by tree count, starting at 0."""

    fitted_users: int
    validation_users: int
    fitted_losses: list[float]
    validation_losses: list[float]


@dataclass(frozen=True)
class BoostedModel:
    """A fitted GBT pipeline and the ``fit_target_encoding`` table that encodes its categorical features."""

    effects: DataFrame
    pipeline: PipelineModel
    curve: LearningCurve | None = None

    @property
    def trees(self):
        return self.pipeline.stages[-1]

    def transform(self, users: DataFrame) -> DataFrame:
        return self.pipeline.transform(apply_target_encoding(users, self.effects))

    def save(self, path: str) -> None:
        self.effects.write.parquet(f"{path}/effects")
        self.pipeline.write().session(self.effects.sparkSession).save(
            f"{path}/pipeline"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        return cls(
            spark.read.parquet(f"{path}/effects"),
            PipelineModel.read().session(spark).load(f"{path}/pipeline"),
        )


def churn_model(
    users: DataFrame,
    config: Boosting = Boosting(),
    numbers: Sequence[str] = NUMERIC_FEATURES,
    must_validate: bool = False,
) -> BoostedModel:
    """Fit the churn classifier on materialized complete cases, with balanced class weights in each split.

    With ``must_validate``, raise ``FitError`` unless the validation split contains both classes.
    """
    split_df = _with_validation(
        stratified_split(users, "user_id", CHURN, VALIDATION_FRACTION, config.seed)
    )
    class_sizes = {
        (is_validation, label): count
        for is_validation, label, count in split_df.groupBy("validates", CHURN)
        .count()
        .collect()
    }
    if (
        not class_sizes.keys() >= {(False, 0), (False, 1)}
        or must_validate
        and len(class_sizes) < 4
    ):
        raise FitError(
            "The churn model needs both churned and retained users to learn from and to validate on."
        )
    split_sizes = {
        is_validation: class_sizes.get((is_validation, 0), 0)
        + class_sizes.get((is_validation, 1), 0)
        for is_validation in (False, True)
    }
    when_clauses = (
        f"WHEN ({is_validation}, {label}L) THEN {number(split_sizes[is_validation] / 2 / size)}"
        for (is_validation, label), size in class_sizes.items()
    )
    weighted_df = split_df.selectExpr(
        "*", f"CASE (validates, {CHURN}) {' '.join(when_clauses)} END AS weight"
    )
    return _fit(
        GBTClassifier(labelCol=CHURN), math.log(2), weighted_df, config, numbers
    )


def fit_clv_model(users: DataFrame, config: Boosting = Boosting()) -> BoostedModel:
    """Fit a squared-error regressor for next-90-day spend on materialized complete cases."""
    split_df = _with_validation(
        holdout_split(users, "user_id", VALIDATION_FRACTION, config.seed)
    )
    estimator = GBTRegressor(labelCol=SPEND, lossType="squared")
    return _fit(
        estimator,
        math.inf,
        split_df.selectExpr("*", "1D AS weight"),
        config,
        NUMERIC_FEATURES,
    )


def learning_curve(model: BoostedModel) -> DataFrame:
    """Return a newly fitted model's learning curve, with one row per tree count. Loaded models have no curve."""
    train_count, validation_count, *losses = model.curve
    return create_enumerated_df(
        model.effects.sparkSession, map(list, zip(*losses)), "loss"
    ).selectExpr(
        "position - 1 AS trees",
        f"{number(train_count)} AS fitted_users",
        f"{number(validation_count)} AS validation_users",
        "loss[0] AS fitted_loss",
        "loss[1] AS validation_loss",
    )


def find_early_stopping_round(losses: Sequence[float], patience: int) -> int | None:
    """Return the first tree count at which none of the last ``patience`` losses improves on the loss before them."""
    for tree_count in range(patience, len(losses)):
        if (
            min(losses[tree_count - patience + 1 : tree_count + 1])
            >= losses[tree_count - patience] - LOSS_TOLERANCE
        ):
            return tree_count
    return None


def predict_churn(users: DataFrame, model: BoostedModel) -> DataFrame:
    """Add ``churn_probability``."""
    return model.transform(users).select(
        *users.columns, vector_to_array("probability")[1].alias("churn_probability")
    )


def predict_spend(users: DataFrame, model: BoostedModel) -> DataFrame:
    """Add ``predicted_spend``, which is not clipped at 0."""
    return model.transform(users).selectExpr(
        *users.columns, "double(prediction) AS predicted_spend"
    )


def score_users(
    users: DataFrame, churn_classifier: BoostedModel, spend_regressor: BoostedModel
) -> DataFrame:
    """Add both predictions in one scan. Users with a missing feature get ``scored`` = false and null predictions."""
    scored = predict_spend(
        predict_churn(
            users.selectExpr("*", f"{HAS_ALL_FEATURES_SQL} AS scored"), churn_classifier
        ),
        spend_regressor,
    )
    prediction_columns = ("churn_probability", "predicted_spend")
    return scored.withColumns(
        {name: expr(f"if(scored, {name}, NULL)") for name in prediction_columns}
    )


def churn_drivers(
    holdout_df: DataFrame, model: BoostedModel, seed: int = SEED
) -> DataFrame:
    """Rank features by permutation importance (drop in ROC AUC) on a materialized holdout set.

    ``gain_share`` is the feature's share of the trees' split gain, a complementary measure from the training data.
    To permute values, users are hashed into buckets of bounded size and each takes the next user's value.
    """
    num_buckets = math.ceil(max(holdout_df.count(), 1) / USERS_PER_SHUFFLE_GROUP)
    hash_sql = f"xxhash64('shuffle', {seed}, user_id)"
    window_sql = f"OVER (PARTITION BY pmod({hash_sql}, {num_buckets}) ORDER BY {hash_sql}, user_id)"
    features_sql = f"struct({', '.join(FEATURES)})"
    # Position 0 is the unpermuted baseline; position i takes the i-th feature from the neighbouring row.
    permuted = (
        holdout_df.selectExpr(
            "*",
            f"coalesce(lead({features_sql}) {window_sql}, first({features_sql}) {window_sql}) AS neighbour",
        )
        .selectExpr("*", f"explode(sequence(0L, {len(FEATURES)})) AS position")
        .selectExpr(
            CHURN,
            "position",
            *(
                f"if(position = {position}, neighbour.{name}, {name}) AS {name}"
                for position, name in enumerate(FEATURES, start=1)
            ),
        )
    )
    auc_drops = roc_auc(
        predict_churn(permuted, model), CHURN, "churn_probability", ["position"]
    ).select(
        "position",
        *named_exprs(
            auc_drop="max(if(position = 0, roc_auc, NULL)) OVER () - roc_auc",
            shuffled_auc="roc_auc",
        ),
    )
    gains = lit(model.trees.featureImportances.toArray().tolist())
    importances = (
        create_enumerated_df(holdout_df.sparkSession, FEATURES, "feature")
        .join(auc_drops, "position", "left")
        .withColumn("gain_share", element_at(gains, expr("int(position)")))
        .drop("position")
    )
    return top_n(
        importances,
        [desc("auc_drop"), desc("gain_share"), "feature"],
        len(FEATURES),
        "importance_rank",
    )


def churn_calibration(
    holdout_df: DataFrame, train_churn_rate: float, num_bins: int = 10
) -> DataFrame:
    """Compare predicted and actual churn in equal-frequency bins of materialized predictions, highest risk first.

    The corrected probability uses the training churn rate to undo the effect of the balanced class weights.
    """
    decile_sql = ntile_sql(
        holdout_df, ["(-churn_probability)", "user_id"], num_bins, holdout_df.count()
    )
    churn_sql = f"churn_probability * {number(train_churn_rate)}"
    retention_sql = f"(1 - churn_probability) * {number(1 - train_churn_rate)}"
    return holdout_df.groupBy(*named_exprs(risk_decile=decile_sql)).agg(
        *named_exprs(
            users="count(*)",
            churned_users=f"sum({CHURN})",
            churn_rate=f"avg({CHURN})",
            avg_probability="double(avg(CAST(churn_probability AS decimal(18, 15))))",
            avg_corrected_probability=f"double(avg(CAST({churn_sql} / ({churn_sql} + {retention_sql}) AS decimal(18, 15))))",
        )
    )


def get_training_partition_count(users: int) -> int:
    """Return a partition count that keeps partitions within ``USERS_PER_PARTITION``.

    Split candidates are sampled per partition, so depending only on the user count makes the model
    reproducible on any cluster.
    """
    return BASE_PARTITIONS + users // USERS_PER_PARTITION


def _with_validation(split_df: DataFrame) -> DataFrame:
    return split_df.withColumn("validates", col("split") == "test")


def _fit(
    estimator: GBTClassifier | GBTRegressor,
    initial_loss: float,
    users: DataFrame,
    config: Boosting,
    numbers: Sequence[str],
) -> BoostedModel:
    """Fit the target encoding and the trees on the training split."""
    label_col = estimator.getLabelCol()
    label_mean = (
        f"double(avg(CAST({label_col} AS decimal(18, 4))) FILTER (WHERE NOT validates))"
    )
    user_count, validation_count, label_mean = collect_scalar(
        users, f"struct(count(*), count_if(validates), {label_mean})"
    )
    if user_count == validation_count:
        raise FitError(f"{user_count} complete users are too few to train on.")
    encoding = materialize(
        fit_target_encoding(users.filter("NOT validates"), label_col, label_mean)
    )
    input_columns = [
        *(f"{feature}_effect" for feature in CATEGORICAL_FEATURES),
        *numbers,
    ]
    assembler = VectorAssembler(
        inputCols=input_columns, outputCol="features", handleInvalid="keep"
    )
    estimator.setParams(
        weightCol="weight",
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        minInstancesPerNode=config.min_leaf_users,
        maxBins=config.bins,
        seed=config.seed,
    )

    def should_stop_early(validation_losses: list[float]) -> bool:
        return bool(
            find_early_stopping_round(
                [initial_loss, *validation_losses], config.patience
            )
        )

    encoded = apply_target_encoding(users, encoding, learned_from="NOT validates")
    partitioned = encoded.repartition(
        get_training_partition_count(user_count), "user_id"
    ).sortWithinPartitions("user_id")
    examples = partitioned.select(
        *input_columns, "weight", "validates", label_col
    ).persist()
    try:
        gbt_model, *loss_curves = fit_gbt(
            examples, assembler, estimator, should_stop_early
        )
    finally:
        examples.unpersist()
    curve = LearningCurve(
        user_count - validation_count,
        validation_count,
        *([initial_loss, *losses] for losses in loss_curves),
    )
    return BoostedModel(encoding, PipelineModel([assembler, gbt_model]), curve)
