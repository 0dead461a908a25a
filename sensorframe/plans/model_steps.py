"""Standalone jobs for individual modelling and evaluation steps.

Model sizes default to those used in the study. Training jobs skip tuning and reports, and also score the train split.
"""

from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, when

from sensorframe.evaluation import metrics, roc, thresholds
from sensorframe.functions.arithmetic import flatten_features
from sensorframe.functions.flags import apply_threshold
from sensorframe.models.early_stopping import fit_early_stopping
from sensorframe.models.layout import score_samples
from sensorframe.models.perceptron import fit_perceptron, perceptron_learner
from sensorframe.models.trees import fit_boosted_trees, fit_random_forest
from sensorframe.operators.balance import count_classes
from sensorframe.operators.cleaning import select_model_columns
from sensorframe.operators.scaling import IDENTITY_SCALER, fit_scaler
from sensorframe.operators.splits import filter_by_split, compute_split_overlap
from sensorframe.plans.inputs import StudyInputs
from sensorframe.plans.training import score_with_checkpoint
from sensorframe.schemas import CHANNELS, CONTEXT_COLUMNS, FEATURE_KEY, SAMPLE_KEY
from sensorframe.sources.output import OutputWriter
from sensorframe.sources.scratch import create_scratch_dir
from sensorframe.sources.stores import ModelStore, PredictionStore, SampleStore

_MODEL_SPLIT_KEYS = ["model", "split"]


def select_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model input columns and the target from the feature table."""
    return select_model_columns(StudyInputs(spark, data_dir).features)


def fit_custom_split_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sensor channel scaler on the custom train split and return its statistics."""
    inputs = StudyInputs(spark, data_dir)
    return fit_scaler(
        filter_by_split(inputs.buckets, inputs.given_splits, "train"), CHANNELS
    ).table(spark)


def scale_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the model inputs of all splits using statistics from the train split."""
    cohort = StudyInputs(spark, data_dir).cohort
    return cohort.scaler.apply(cohort.rows).select(
        *FEATURE_KEY, "split", *CHANNELS, *CONTEXT_COLUMNS
    )


def build_unscaled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build samples in their original units, for inspection or for models that apply their own scaling."""
    return StudyInputs(spark, data_dir).cohort.samples(IDENTITY_SCALER)


def build_unscaled_flat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled samples, each flattened into a single feature array."""
    return build_unscaled_samples(spark, data_dir).select(
        *SAMPLE_KEY, flatten_features().alias("features"), "y"
    )


def _write_sample_store(inputs: StudyInputs, out_dir: str | None = None) -> SampleStore:
    store = SampleStore(
        inputs.spark, OutputWriter.at(inputs.spark, out_dir).path("samples")
    )
    store.save(inputs.cohort.samples())
    return store


def load_held_out_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all samples, then load the validation and test splits without scanning the train split."""
    return _write_sample_store(StudyInputs(spark, data_dir), out_dir).load(
        "val", "test"
    )


def _fit_and_score(
    inputs: StudyInputs, fit_fn: Callable[[DataFrame, DataFrame], Transformer | None]
) -> DataFrame:
    """Call ``fit_fn`` on the train and val splits, then score all samples. Scores are null if it returns no model."""
    store = _write_sample_store(inputs)
    return score_samples(fit_fn(store.load("train"), store.load("val")), store.load())


def score_with_random_forest(
    spark: SparkSession, data_dir: str, trees: int = 300, depth: int = 12
) -> DataFrame:
    """Fit a random forest and score all samples."""
    return _fit_and_score(
        StudyInputs(spark, data_dir),
        lambda train_df, _: fit_random_forest(train_df, trees, depth),
    )


def score_with_boosted_trees(
    spark: SparkSession, data_dir: str, trees: int = 300, depth: int = 6
) -> DataFrame:
    """Fit boosted trees and score all samples."""
    return _fit_and_score(
        StudyInputs(spark, data_dir),
        lambda train_df, _: fit_boosted_trees(train_df, trees, depth),
    )


def score_with_perceptron(
    spark: SparkSession, data_dir: str, iterations: int = 30
) -> DataFrame:
    """Fit a perceptron on a class-balanced resample of the train split and score all samples."""
    return _fit_and_score(
        StudyInputs(spark, data_dir),
        lambda train_df, _: fit_perceptron(train_df, iterations=iterations),
    )


def score_with_early_stopped_perceptron(
    spark: SparkSession, data_dir: str, epochs: int = 30, patience: int = 5
) -> DataFrame:
    """Fit a perceptron with early stopping and score all samples."""

    def fit_model(train_df: DataFrame, val_df: DataFrame) -> Transformer | None:
        if not all(count_classes(train_df)) or val_df.isEmpty():
            return None
        with perceptron_learner(train_df, val_df) as learner:
            return fit_early_stopping(
                spark, learner, create_scratch_dir(spark, "epochs"), epochs, patience
            ).model

    return _fit_and_score(StudyInputs(spark, data_dir), fit_model)


def deployed_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = 300,
    depth: int = 12,
) -> DataFrame:
    """Fit a random forest, save it with its scalers to ``deployed_forest``, then reload it and score rebuilt samples."""
    inputs = StudyInputs(spark, data_dir)
    store = ModelStore(spark, OutputWriter.at(spark, out_dir).path("deployed_forest"))
    model = fit_random_forest(_write_sample_store(inputs).load("train"), trees, depth)
    scaler = inputs.cohort.scaler
    if model is not None:
        store.save(model, scaler)
        model, scaler = store.load()
    return score_samples(model, inputs.cohort.samples(scaler))


def compute_score_separation(
    spark: SparkSession, data_dir: str, trees: int = 300, depth: int = 12
) -> DataFrame:
    """Compute the forest's mean score per split and class. Wider class separation on train indicates overfitting."""
    grouped = score_with_random_forest(spark, data_dir, trees, depth).groupBy(
        "split", "y"
    )
    return grouped.agg(count("*").alias("n_samples"), avg("score").alias("mean_score"))


def compute_daily_network_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network checkpoint's mean and maximum score per user and calendar day."""
    scores_df = score_with_checkpoint(spark, data_dir)
    return scores_df.groupBy(
        "user_key", col("anchor_ts").cast("date").alias("day")
    ).agg(
        count("*").alias("n_samples"),
        avg("score").alias("mean_score"),
        F.max("score").alias("peak_score"),
    )


def import_test_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import a previous study's test predictions into the prediction store for comparison with new models."""
    store = PredictionStore(spark, OutputWriter.at(spark, out_dir).path("predictions"))
    store.save_each(
        StudyInputs(spark, data_dir).predictions.filter(col("split") == "test")
    )
    return store.load()


def check_prediction_split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users shared between splits in the saved predictions. Any overlap inflates the held-out metrics."""
    return compute_split_overlap(StudyInputs(spark, data_dir).predictions)


def predict_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Add the predicted class at ``threshold`` to each saved prediction, or null if the score is not in [0, 1]."""
    predicted_class = when(
        col("score").between(0, 1), apply_threshold("score", threshold)
    )
    return StudyInputs(spark, data_dir).predictions.withColumn(
        "predicted", predicted_class
    )


def compute_confusion_by_model(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each model's confusion matrix across all splits."""
    return metrics.confusion_counts(
        StudyInputs(spark, data_dir).scores(), threshold, ["model"]
    )


def compute_detection_by_hour(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each model's test sensitivity and specificity by hour of day."""
    test_df = (
        StudyInputs(spark, data_dir)
        .scores("test")
        .withColumn("hour", hour("anchor_ts"))
    )
    return metrics.sensitivity_specificity(test_df, threshold, ["model", "hour"])


def tune_thresholds_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best threshold by F1 per model and split, to check how well a tuned threshold generalises."""
    return thresholds.best_threshold(
        StudyInputs(spark, data_dir).scores(), thresholds.BY_F1, by=_MODEL_SPLIT_KEYS
    )


def compute_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and all derived metrics per model and split at thresholds from 0.10 to 0.85."""
    return thresholds.threshold_curve(
        StudyInputs(spark, data_dir).scores(), by=_MODEL_SPLIT_KEYS
    ).drop("threshold")


def compute_chance_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC per model and split after permuting the labels."""
    return roc.permutation_auc(StudyInputs(spark, data_dir).scores(), _MODEL_SPLIT_KEYS)
