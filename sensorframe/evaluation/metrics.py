"""Confusion matrix counts, derived classification metrics and log loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from sensorframe.functions.arithmetic import ratio_or_zero
from sensorframe.functions.flags import apply_threshold

DEFAULT_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")

# Clip scores this far from 0 and 1 to avoid log(0).
_SCORE_CLIP = 1e-15


def is_valid_prediction() -> Column:
    """Check that the label is 0 or 1 and the score is in [0, 1]. Treat a null result as invalid."""
    return col("y").isin(0, 1) & col("score").between(0, 1)


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep only valid predictions. The other operators in this package assume valid input."""
    return predictions.filter(is_valid_prediction())


def confusion_aggregates(predicted: Column, label: Column) -> list[Column]:
    """Build the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates for two 0/1 columns. Rows with a null are ignored."""
    cell_index = label * 2 + predicted
    return [
        count_if(cell_index == index).alias(name)
        for index, name in enumerate(CONFUSION_COLUMNS)
    ]


def confusion_counts(
    predictions: DataFrame,
    threshold: Column | float = DEFAULT_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion matrix counts per group at the given threshold."""
    return predictions.groupBy(*by).agg(
        *confusion_aggregates(apply_threshold("score", threshold), col("y"))
    )


def with_ratio_metrics(counts: DataFrame, *names: str) -> DataFrame:
    """Add the named metrics to the confusion counts, or all six if none are named.

    Precision, recall and F1 are 0 when the denominator is zero. Sensitivity and specificity are null in that case, to
    distinguish an absent class from one that is always misclassified.
    """
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    metrics = {
        "accuracy": try_divide(tp + tn, tn + fp + fn + tp),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "sensitivity": try_divide(tp, tp + fn),
        "specificity": try_divide(tn, tn + fp),
    }
    return counts.withColumns({name: metrics[name] for name in names or metrics})


def classification_metrics(
    predictions: DataFrame,
    threshold: Column | float = DEFAULT_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion counts and all six ratio metrics per group."""
    return with_ratio_metrics(confusion_counts(predictions, threshold, by))


def sensitivity_specificity(
    predictions: DataFrame,
    threshold: Column | float = DEFAULT_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion counts, sensitivity and specificity per group."""
    return with_ratio_metrics(
        confusion_counts(predictions, threshold, by), "sensitivity", "specificity"
    )


def weighted_log_loss(
    predictions: DataFrame, pos_weight: Column | float = 1.0, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean log loss per group, both unweighted and with positives weighted by ``pos_weight``.

    The weight is applied after aggregation, so a column weight may reference ``by``, ``n_positive`` and ``n_negative``.
    """
    score = least(greatest("score", lit(_SCORE_CLIP)), lit(1 - _SCORE_CLIP))
    is_positive = col("y") == 1
    class_losses = predictions.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_if(is_positive).alias("n_positive"),
        count_if(~is_positive).alias("n_negative"),
        avg(when(is_positive, -log(score)).otherwise(0.0)).alias("_missed"),
        avg(when(~is_positive, -log1p(-score)).otherwise(0.0)).alias("_raised"),
    )
    return class_losses.withColumn("pos_weight", lit(pos_weight).cast("double")).select(
        *by,
        "n_rows",
        "pos_weight",
        (col("_missed") + col("_raised")).alias("log_loss"),
        (col("pos_weight") * col("_missed") + col("_raised")).alias("weighted_loss"),
    )
