"""Evaluation metrics for a binary classifier, computed from its predictions.

Input rows hold the label in ``churned``, the predicted class in ``prediction`` and the probability of
class 1 in ``p_churn``. Operators accept grouping columns, so one job can evaluate many models or segments.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.numeric import finite_or_null, ratio_or_zero
from churnlake.operators.ordering import compute_running_totals

# The (label, prediction) pair counted by each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
SCORE_COLUMNS = ("accuracy_score", "precision_score", "recall_score", "f1_score")
# Minimum scores a model must reach to pass the quality gate.
QUALITY_GATE_THRESHOLDS = {"accuracy_score": 0.8, "f1_score": 0.8}
# Log loss clips probabilities to this minimum so that one confidently wrong prediction cannot make it infinite.
MIN_PROBABILITY = 1e-15


def filter_valid_predictions(df: DataFrame) -> DataFrame:
    """Return the rows whose label and prediction are both 0 or 1."""
    return df.filter(F.col("churned").isin(0, 1) & F.col("prediction").isin(0, 1))


def scores_from_confusion_matrix() -> dict[str, Column]:
    """Build expressions for accuracy and class 1 precision, recall and F1 from the columns ``tp, fp, tn, fn``."""
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    return {
        "accuracy_score": ratio_or_zero(tp + tn, tp + fp + tn + fn),
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def classification_metrics(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, the confusion matrix counts and the four scores after :func:`filter_valid_predictions`."""
    cell_counts = (
        F.count_if(
            (F.col("churned") == label) & (F.col("prediction") == prediction)
        ).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    )
    return (
        filter_valid_predictions(df)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), *cell_counts)
        .withColumns(scores_from_confusion_matrix())
    )


def confusion_matrix(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group, one for each (label, prediction) pair, with its count and share."""
    cells = (
        F.struct(
            F.lit(label).cast("long").alias("churned"),
            F.lit(prediction).cast("long").alias("prediction"),
            F.col(name).alias("n"),
            ratio_or_zero(F.col(name), F.col("n")).alias("share"),
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    )
    return classification_metrics(df, group_cols).select(
        *group_cols, F.inline(F.array(*cells))
    )


def rank_scores(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct probability and add their running totals.

    The result is the input to both :func:`roc_curve` and :func:`probability_metrics`.
    """
    counts_df = (
        _filter_valid_probabilities(df)
        .groupBy(*group_cols, "p_churn")
        .agg(*_class_counts())
    )
    return compute_running_totals(
        counts_df, group_cols, ["p_churn"], ["positives", "negatives"]
    )


def roc_curve(ranked_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct probability, counting each class's rows at or above that threshold."""
    tp, fp = (
        F.col(f"{name}_total") - F.col(f"{name}_running") + F.col(name)
        for name in ("positives", "negatives")
    )
    return ranked_df.select(
        *group_cols,
        F.col("p_churn").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, "positives_total").alias("tpr"),
        F.try_divide(fp, "negatives_total").alias("fpr"),
    )


def probability_metrics(
    ranked_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_scored``, ``log_loss`` and the exact ``roc_auc``, counting each tied pair as 0.5."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    p = F.col("p_churn")
    epsilon = F.lit(MIN_PROBABILITY)
    loss = -positives * F.log(F.greatest(p, epsilon)) - negatives * F.log(
        F.greatest(1 - p, epsilon)
    )
    u_statistic = F.sum(positives * (F.col("negatives_running") - negatives / 2))
    return ranked_df.groupBy(*group_cols).agg(
        F.sum(positives + negatives).alias("n_scored"),
        (F.sum(loss) / F.sum(positives + negatives)).alias("log_loss"),
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
    )


def approximate_auc(
    df: DataFrame, group_cols: Sequence[str] = (), num_quantiles: int = 400
) -> DataFrame:
    """Compute exact class counts and an AUC accurate to ``1.6 / num_quantiles``, in one pass without sorting.

    A quantile sketch summarizes each class's scores as ``num_quantiles`` evenly spaced quantiles. Unlike
    fixed bins, quantiles adapt to the distribution even when the scores are tightly clustered.
    """
    levels = F.expr(
        f"array({', '.join(f'{(index + 0.5) / num_quantiles}D' for index in range(num_quantiles))})"
    )
    sketches = (
        F.percentile_approx(
            F.when(F.col("churned") == label, F.col("p_churn")),
            levels,
            5 * num_quantiles,
        ).alias(name)
        for label, name in ((1, "_high"), (0, "_low"))
    )
    sketches_df = (
        _filter_valid_probabilities(df)
        .groupBy(*group_cols)
        .agg(*_class_counts(), *sketches)
    )
    # Mann-Whitney rank sum, averaged over both tie-breaking orders.
    rank_sum = (
        _rank_sum("_high", "_low", ties=-1) + _rank_sum("_high", "_low", ties=1)
    ) / 2
    auc = (rank_sum - num_quantiles * (num_quantiles - 1) / 2) / num_quantiles**2
    return sketches_df.select(
        *group_cols, "positives", "negatives", auc.alias("roc_auc")
    )


def quality_gate(
    metrics: Column, thresholds: Mapping[str, float] = QUALITY_GATE_THRESHOLDS
) -> dict[str, Column]:
    """Build ``checked``, ``failed`` and ``passed`` for a map of metrics, skipping missing or non-finite metrics."""
    checked_count, failed_count = F.lit(0), F.lit(0)
    for name, threshold in thresholds.items():
        value = finite_or_null(metrics[name])
        checked_count += value.isNotNull().cast("int")
        failed_count += F.when(value < threshold, 1).otherwise(0)
    return {
        "checked": checked_count,
        "failed": failed_count,
        "passed": failed_count == 0,
    }


def compare_metrics(
    df: DataFrame, baseline_col: str, candidate_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per finite metric in the map ``baseline_col``, with its change in the map ``candidate_col``.

    A metric missing from the candidate defaults to 0. The percentage change is 0 when the baseline is 0.
    """
    improvement = F.col("candidate") - F.col("baseline")
    return (
        df.select(
            *keep_cols,
            F.col(candidate_col).alias("_candidate"),
            F.explode(baseline_col).alias("metric", "baseline"),
        )
        .filter(finite_or_null("baseline").isNotNull())
        .withColumn(
            "candidate",
            F.coalesce(
                finite_or_null(F.try_element_at("_candidate", "metric")), F.lit(0.0)
            ),
        )
        .withColumns(
            {
                "improvement": improvement,
                "improvement_pct": ratio_or_zero(100 * improvement, F.col("baseline")),
            }
        )
        .drop("_candidate")
    )


def _filter_valid_probabilities(df: DataFrame) -> DataFrame:
    return df.filter(F.col("churned").isin(0, 1) & F.col("p_churn").between(0.0, 1.0))


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("churned") == 1).alias("positives"),
        F.count_if(F.col("churned") == 0).alias("negatives"),
    ]


def _rank_sum(scores_col: str, other_scores_col: str, ties: int) -> Column:
    """Sum the zero-based ranks of ``scores_col`` across both arrays; ``ties`` ranks its ties first (-1) or last (1)."""

    def tag_scores(column: str, tag: int) -> Column:
        return F.transform(
            column,
            lambda score: F.struct(score.alias("score"), F.lit(tag).alias("tag")),
        )

    merged = F.sort_array(
        F.concat(tag_scores(scores_col, ties), tag_scores(other_scores_col, 0))
    )
    ranks = F.transform(merged, lambda entry, rank: F.abs(entry["tag"]) * rank)
    return F.aggregate(ranks, F.lit(0.0), lambda acc, rank: acc + rank)
