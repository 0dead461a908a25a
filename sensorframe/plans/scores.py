"""Jobs that evaluate saved predictions. Rows with no ground-truth label or a score outside [0, 1] are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from sensorframe.evaluation import comparison, metrics, roc
from sensorframe.evaluation.alarms import compute_alarm_metrics
from sensorframe.evaluation.bootstrap import bootstrap_auc
from sensorframe.evaluation.calibration import brier_scores, fit_calibration
from sensorframe.evaluation.metrics import CONFUSION_COLUMNS
from sensorframe.evaluation.thresholds import (
    BY_ACCURACY,
    BY_F1,
    best_threshold,
    threshold_curve,
)
from sensorframe.plans.inputs import StudyInputs
from sensorframe.schemas import SAVED_SCORES
from sensorframe.sources.output import OutputWriter
from sensorframe.sources.scratch import materialize
from sensorframe.sources.stores import PredictionStore

PRIMARY_MODEL = "network"
BASELINE_MODELS = ("forest", "boosted")

_MODEL_KEYS = ["model"]
_MODEL_SPLIT_KEYS = ["model", "split"]


def compute_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and standard classification metrics per model and split at a threshold of 0.5."""
    return metrics.classification_metrics(
        StudyInputs(spark, data_dir).scores(), by=_MODEL_SPLIT_KEYS
    )


def compute_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and split."""
    return roc.roc_auc(StudyInputs(spark, data_dir).scores(), _MODEL_SPLIT_KEYS)


def compute_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per model and split, with one point per distinct score."""
    return roc.roc_points(StudyInputs(spark, data_dir).scores(), _MODEL_SPLIT_KEYS)


def estimate_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC curve per model and split with 101 points, so it can be plotted regardless of data size."""
    return roc.approx_roc_curve(
        StudyInputs(spark, data_dir).scores(), _MODEL_SPLIT_KEYS
    )


def find_best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best decision threshold on validation data, separately for F1 and accuracy."""
    return best_threshold(
        StudyInputs(spark, data_dir).scores("val"), BY_F1, BY_ACCURACY, by=_MODEL_KEYS
    )


def write_tuned_threshold_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each split's metrics at the validation-tuned threshold (by accuracy for the network, otherwise by F1)."""
    scores_df = StudyInputs(spark, data_dir).scores()
    metrics_df = comparison.tuned_metrics(
        scores_df, BY_F1, {PRIMARY_MODEL: BY_ACCURACY}
    )
    report_df = metrics_df.join(
        roc.roc_auc(scores_df, _MODEL_SPLIT_KEYS), _MODEL_SPLIT_KEYS
    ).select(
        *_MODEL_SPLIT_KEYS,
        "threshold",
        *CONFUSION_COLUMNS,
        "accuracy",
        "precision",
        "recall",
        "f1",
        "specificity",
        "auc"
    )
    return OutputWriter.at(spark, out_dir).parquet("report", report_df)


def evaluate_early_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's event detection, lead time and false alarms at its tuned threshold."""
    scores_df = StudyInputs(spark, data_dir).scores()
    metrics_df = comparison.tuned_metrics(
        scores_df.filter(col("split") == "val"), BY_F1, {PRIMARY_MODEL: BY_ACCURACY}
    )
    joined_df = scores_df.join(
        materialize(metrics_df.select("model", "threshold"), "thresholds"),
        "model",
        "left",
    )
    return compute_alarm_metrics(
        joined_df.fillna(metrics.DEFAULT_THRESHOLD, ["threshold"]),
        [*_MODEL_SPLIT_KEYS, "threshold"],
    )


def compute_f1_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test precision, recall and F1 at thresholds from 0.10 to 0.85."""
    curve_df = threshold_curve(
        StudyInputs(spark, data_dir).scores("test"), by=_MODEL_KEYS
    )
    return curve_df.selectExpr(
        "model", "threshold_pct", "tp + fp AS n_predicted", "precision", "recall", "f1"
    )


def compute_shuffled_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test predictions with shuffled labels and the resulting ROC AUC, which should be near 0.5."""
    test_df = StudyInputs(spark, data_dir).scores("test").select(*SAVED_SCORES.names)
    shuffled_df = materialize(roc.shuffle_labels(test_df, _MODEL_KEYS), "shuffled")
    return shuffled_df.join(
        materialize(roc.shuffled_auc(shuffled_df, _MODEL_KEYS), "areas"), "model"
    )


def compute_weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and class-weighted log loss per model and split.

    The positive class weight is the model's ratio of negatives to positives in the train split.
    """
    train_class_ratio = expr(
        "if(split = 'train', try_divide(nullif(n_negative, 0), n_positive), NULL)"
    )
    pos_weight = coalesce(
        F.max(train_class_ratio).over(Window.partitionBy("model")), lit(1.0)
    )
    return metrics.weighted_log_loss(
        StudyInputs(spark, data_dir).scores(), pos_weight, _MODEL_SPLIT_KEYS
    )


def write_comparison(
    test_df: DataFrame, out: OutputWriter, known: DataFrame | None = None
) -> DataFrame:
    """Compare the baselines with the network, writing results to ``comparison`` and ROC curves to ``comparison_roc``."""
    comparison_df = out.parquet(
        "comparison",
        comparison.compare_models(test_df, PRIMARY_MODEL, BASELINE_MODELS, known),
    )
    compared_scores_df = test_df.join(
        comparison_df.filter(col("status") == "compared"), "model", "left_semi"
    )
    out.parquet("comparison_roc", roc.roc_points(compared_scores_df, _MODEL_KEYS))
    return comparison_df


def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank models by test ROC AUC, skipping those whose scored sample count does not match the network's."""
    inputs = StudyInputs(spark, data_dir)
    return write_comparison(
        inputs.scores("test"), OutputWriter.at(spark, out_dir), known=inputs.predictions
    )


def compute_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and ROC AUC per model and test user, to find users for whom a model performs poorly."""
    test_df = StudyInputs(spark, data_dir).scores("test")
    keys = ["model", "user_key"]
    return metrics.sensitivity_specificity(test_df, by=keys).join(
        roc.roc_auc(test_df, keys).select(*keys, "auc"), keys
    )


def compare_paired_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classification errors for each pair of models on the test samples that both have scored."""
    return comparison.paired_errors(StudyInputs(spark, data_dir).scores("test"))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each model's probability calibration on validation data and evaluate it by Brier score on test data."""
    inputs = StudyInputs(spark, data_dir)
    calibration_df = fit_calibration(inputs.scores("val"), _MODEL_KEYS)
    report_df = calibration_df.join(
        brier_scores(inputs.scores("test"), calibration_df, _MODEL_KEYS),
        "model",
        "left",
    )
    return report_df.withColumnRenamed("n_rows", "n_val")


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for each model's test ROC AUC from 1,000 user-level bootstrap resamples."""
    return bootstrap_auc(StudyInputs(spark, data_dir).scores("test"), _MODEL_KEYS)


def replace_model_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = "forest_small",
) -> DataFrame:
    """Save all test predictions, overwrite those of ``model`` with only its valid rows, and return all stored rows."""
    test_df = StudyInputs(spark, data_dir).predictions.filter(col("split") == "test")
    store = PredictionStore(spark, OutputWriter.at(spark, out_dir).path("predictions"))
    store.save_each(test_df)
    store.save(
        model, metrics.filter_valid_predictions(test_df).filter(col("model") == model)
    )
    return store.load()
