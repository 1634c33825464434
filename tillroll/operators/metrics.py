"""Exact evaluation metrics for any DataFrame of labels and predictions. Binary labels are 1 and 0."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillroll.functions.columns import create_enumerated_df, named_exprs
from tillroll.functions.running import with_running_totals

REPORTED_METRICS = ("precision", "recall", "f1")


def class_counts(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Count the ``support``, ``predictions`` and true positives (``hits``) of each class in either column."""
    confusion_matrix = df.groupBy(
        *named_exprs(truth=f"string({label_col})", guess=f"string({prediction_col})")
    ).count()
    unpivoted = confusion_matrix.selectExpr(
        "stack(2, truth, count, 0L, 0L, guess, 0L, count, if(truth <=> guess, count, 0L))"
        " AS (row_name, support, predictions, hits)"
    )
    return unpivoted.groupBy("row_name").agg(
        *named_exprs(
            support="sum(support)", predictions="sum(predictions)", hits="sum(hits)"
        )
    )


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro averages, weighted averages and accuracy."""
    class_metrics = class_counts(df, label_col, prediction_col).select(
        "row_name",
        "support",
        *named_exprs(
            precision="coalesce(try_divide(hits, predictions), 0)",
            recall="coalesce(try_divide(hits, support), 0)",
            f1="2 * hits / (predictions + support)",
        ),
    )
    # Every row of the report is a weighted mean over classes; accuracy is the recall weighted by support.
    contributions = class_metrics.selectExpr(
        "support",
        """stack(4,
            row_name, 1L, precision, recall, f1,
            'macro avg', 1L, precision, recall, f1,
            'weighted avg', support, precision, recall, f1,
            'accuracy', support, recall, recall, recall
        ) AS (row_name, weight, precision, recall, f1)""",
    )
    weighted_means = {
        metric: f"sum(weight * {metric}) / sum(weight)" for metric in REPORTED_METRICS
    }
    return contributions.groupBy("row_name").agg(
        *named_exprs(**weighted_means, support="sum(support)")
    )


def balanced_accuracy(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Compute the mean recall over the classes present in the labels."""
    return class_counts(df, label_col, prediction_col).agg(
        *named_exprs(balanced_accuracy="avg(try_divide(hits, support))")
    )


def score_curve(
    df: DataFrame, label_col: str, score_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, with running totals in descending score order.

    All ranking metrics are derived from this curve. Scores are not binned, and tied rows are counted together.
    """
    histogram = df.groupBy(*group_by, *named_exprs(score=score_col)).agg(
        *named_exprs(
            positives=f"count_if({label_col} = 1)",
            negatives=f"count_if({label_col} = 0)",
        )
    )
    return with_running_totals(
        histogram, [desc("score")], ["positives", "negatives"], group_by
    )


def ranking_metrics(curve: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, ROC AUC and average precision from a ``score_curve``.

    ROC AUC is the probability that a positive outscores a negative, with ties counting half. Average precision is the
    mean, over positives, of the precision at their score: step-wise, unlike Spark's area under the PR curve.
    A metric is null if a class it requires is empty.
    """
    concordant_pairs_sql = "sum(negatives * (running_positives - positives / 2))"
    precision_sum_sql = (
        "sum(positives * (running_positives / (running_positives + running_negatives)))"
    )
    return curve.groupBy(*group_by).agg(
        *named_exprs(
            positives="sum(positives)",
            negatives="sum(negatives)",
            roc_auc=f"try_divide({concordant_pairs_sql}, double(sum(positives)) * sum(negatives))",
            average_precision=f"try_divide({precision_sum_sql}, sum(positives))",
        )
    )


def roc_auc(
    df: DataFrame, label_col: str, score_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return ranking_metrics(
        score_curve(df, label_col, score_col, group_by), group_by
    ).drop("average_precision")


def average_precision(
    df: DataFrame, label_col: str, score_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact step-wise average precision."""
    return ranking_metrics(
        score_curve(df, label_col, score_col, group_by), group_by
    ).drop("negatives", "roc_auc")


def threshold_sweep(curve: DataFrame) -> DataFrame:
    """Compute per-class recall and balanced accuracy at each threshold, predicting positive if score >= threshold."""
    recalls = curve.select(
        *named_exprs(
            threshold="score",
            recall_positive="try_divide(running_positives, total_positives)",
            recall_negative="try_divide(total_negatives - running_negatives, total_negatives)",
        )
    )
    mean_recall_sql = "coalesce((recall_positive + recall_negative) / 2, recall_positive, recall_negative)"
    return recalls.select("*", *named_exprs(balanced_accuracy=mean_recall_sql))


def single_feature_metrics(
    df: DataFrame, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute ``ranking_metrics`` for each feature, using its value rounded to six decimals as the score."""
    integer_columns = {name for name, dtype in df.dtypes if dtype.endswith("int")}
    values_sql = ", ".join(
        f"double({name})" if name in integer_columns else f"round({name}, 6)"
        for name in features
    )
    scores = df.selectExpr(label_col, f"posexplode(array({values_sql}))").selectExpr(
        label_col, "pos + 1L AS position", "col"
    )
    metrics = ranking_metrics(
        score_curve(scores, label_col, "col", ["position"]), ["position"]
    )
    feature_metrics = create_enumerated_df(df.sparkSession, features, "feature").join(
        metrics, "position", "left"
    )
    return feature_metrics.drop("position").fillna(0, ["positives", "negatives"])


def regression_metrics(
    df: DataFrame, label_col: str, prediction_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, actual and predicted totals, MAE and R squared (null if the label is constant)."""
    r2_sql = f"if(min({label_col}) < max({label_col}), 1 - avg(pow({label_col} - {prediction_col}, 2)) / var_pop({label_col}), NULL)"
    return df.groupBy(*group_by).agg(
        *named_exprs(
            users="count(*)",
            actual_total=f"sum({label_col})",
            predicted_total=f"sum({prediction_col})",
            mae=f"avg(abs({label_col} - {prediction_col}))",
            r2=r2_sql,
        )
    )
