"""Categorical feature encoding. Fitted encodings are DataFrames, so there is no limit on cardinality."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.functions.columns import named_exprs, number
from tillroll.functions.joins import join_small_dimension
from tillroll.functions.running import with_rank
from tillroll.operators.features import NUMERIC_FEATURES, CATEGORICAL_FEATURES

NUM_FOLDS = 5
SMOOTHING_WEIGHT = 20
FOLD_SQL = f"int(pmod(xxhash64('fold', user_id), {NUM_FOLDS}))"


def fit_vocabulary(users: DataFrame) -> DataFrame:
    """Assign each ``feature`` and ``value`` a 1-based ``position``, in code-point order within each feature."""
    return with_rank(
        _unpivot_categorical_features(users).distinct(), ["block", "value"], "position"
    ).drop("block")


def one_hot_encode(users: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build each user's ``features``: a 0/1 indicator per row of a stored vocabulary, then the numeric features."""
    matches_position = " OR ".join(
        f"{feature}_learned.position <=> at + 1" for feature in CATEGORICAL_FEATURES
    )
    one_hot_sql = f"transform(array_repeat(0, {vocabulary.count()}), (zero, at) -> double({matches_position}))"
    numeric_sql = ", ".join(f"double({feature})" for feature in NUMERIC_FEATURES)
    return _join_encodings(users, vocabulary).selectExpr(
        "user_id", f"concat({one_hot_sql}, array({numeric_sql})) AS features"
    )


def fit_target_encoding(
    users: DataFrame, label_col: str, global_mean: float
) -> DataFrame:
    """Compute the ``effect`` of each ``feature`` and ``value``: its mean label minus ``global_mean``.

    Smoothing shrinks the effects of rare values towards 0. ``effect_without`` holds the out-of-fold effects,
    which prevent target leakage: a tree could otherwise recover a user's own label from the encoding.
    Decimal sums are slow, so labels are aggregated once and only the totals are expanded by feature and fold.
    """

    def build_effect_sql(condition: str) -> str:
        total, count = (
            f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"
            for column in ("total", "users")
        )
        return f"(double({total}) - {count} * {number(global_mean)}) / ({count} + {SMOOTHING_WEIGHT})"

    out_of_fold_sql = ", ".join(
        build_effect_sql(f"fold != {fold}") for fold in range(NUM_FOLDS)
    )
    effects = named_exprs(
        effect=build_effect_sql("true"), effect_without=f"array({out_of_fold_sql})"
    )
    totals = users.groupBy(*CATEGORICAL_FEATURES, *named_exprs(fold=FOLD_SQL)).agg(
        *named_exprs(
            total=f"sum(CAST({label_col} AS decimal(18, 4)))", users="count(*)"
        )
    )
    return (
        _unpivot_categorical_features(totals, ["fold", "total", "users"])
        .groupBy("feature", "value")
        .agg(*effects)
    )


def apply_target_encoding(
    users: DataFrame, effects: DataFrame, learned_from: str | None = None
) -> DataFrame:
    """Add ``<feature>_effect`` for each categorical feature, defaulting to 0 for unseen values.

    Training users, identified by the SQL condition ``learned_from``, get out-of-fold effects.
    """

    def build_effect_sql(encoding_col: str) -> str:
        return (
            f"if({learned_from}, {encoding_col}.effect_without[{FOLD_SQL}], {encoding_col}.effect)"
            if learned_from
            else f"{encoding_col}.effect"
        )

    effect_exprs = (
        f"coalesce({build_effect_sql(f'{feature}_learned')}, 0) AS {feature}_effect"
        for feature in CATEGORICAL_FEATURES
    )
    return _join_encodings(users, effects).selectExpr(*users.columns, *effect_exprs)


def _unpivot_categorical_features(
    df: DataFrame, extra_columns: Iterable[str] = ()
) -> DataFrame:
    stack_args = ", ".join(
        f"{index}, '{feature}', {feature}"
        for index, feature in enumerate(CATEGORICAL_FEATURES)
    )
    unpivoted = df.selectExpr(
        f"stack({len(CATEGORICAL_FEATURES)}, {stack_args}) AS (block, feature, value)",
        *extra_columns,
    )
    return unpivoted.filter("value IS NOT NULL")


def _join_encodings(users: DataFrame, encodings: DataFrame) -> DataFrame:
    """Left join the matching encoding row for each categorical feature as the struct ``<feature>_learned``."""
    for feature in CATEGORICAL_FEATURES:
        lookup = encodings.filter(col("feature") == feature)
        lookup = lookup.selectExpr(
            f"value AS {feature}", f"struct(*) AS {feature}_learned"
        )
        users = join_small_dimension(users, lookup, feature, "left")
    return users
