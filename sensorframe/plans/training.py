"""Model training jobs for the study, and inference from a saved network checkpoint.

A training job fits on the train users, tunes its decision threshold on the validation users and evaluates on the test
users. It returns the scored validation and test samples, or no rows if the training set is missing a class. Samples
in ``out_dir`` are reused if they are up to date. ``design`` accepts the fields of ``SampleDesign``; models trained on
a non-default sample design are written to a separate subdirectory.
"""

from dataclasses import astuple, replace
from zlib import crc32

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from sensorframe.evaluation import roc
from sensorframe.evaluation.metrics import (
    classification_metrics,
    filter_valid_predictions,
)
from sensorframe.evaluation.thresholds import (
    BY_ACCURACY,
    BY_F1,
    Tuning,
    best_threshold,
    threshold_curve,
)
from sensorframe.functions.flags import apply_threshold
from sensorframe.models.checkpoints import Checkpoint
from sensorframe.models.early_stopping import Fit, fit_early_stopping
from sensorframe.models.fusion import fusion_learner, score_sequences
from sensorframe.models.layout import score_samples
from sensorframe.models.perceptron import fit_perceptron, perceptron_learner
from sensorframe.models.trees import fit_boosted_trees, fit_random_forest
from sensorframe.operators.balance import count_classes
from sensorframe.plans.inputs import StudyInputs
from sensorframe.plans.scores import PRIMARY_MODEL, write_comparison
from sensorframe.plans.stages import SYMPTOM_TARGET, Stages, StageSamples
from sensorframe.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    SAMPLE_KEY,
    SampleDesign,
    build_schema,
)
from sensorframe.sources.output import OutputWriter, collect_records
from sensorframe.sources.stores import PredictionStore, SampleStore
from sensorframe.sources.tables import create_local_df

LOSS_HISTORY = build_schema(
    round=INT, train_loss=DOUBLE, val_loss=DOUBLE, is_best=BOOLEAN
)
EVENT_FORECAST_DESIGN = SampleDesign(
    steps=8,
    shift=12,
    target="event_attack",
    channels=(
        "hr_zscore",
        "hr_diff",
        "hr_std",
        "steps_sum",
        "intensity_mean",
        "activity_level",
    ),
    context=("hour", "temperature", "humidity", "pm2_5", "no2"),
)


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = 300,
    depth: int = 12,
    **design: object,
) -> DataFrame:
    """Train the random forest baseline on the heart-rate target, and save its test scores as ``forest``."""
    return run_forest(
        *_prepare_samples_and_output(spark, data_dir, out_dir, design), trees, depth
    )


def train_symptom_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = 300,
    depth: int = 12,
    day_mode: str = "day_of_year",
) -> DataFrame:
    """Train the random forest on reported symptoms, and save its test scores as ``symptom_forest``."""
    stages = Stages(spark, data_dir, out_dir, day_mode)
    samples = stages.samples(SampleDesign(target=SYMPTOM_TARGET))
    return run_forest(
        samples, stages.out, trees, depth, name=f"{stages.prefix}symptom_forest"
    )


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = 300,
    depth: int = 6,
    **design: object,
) -> DataFrame:
    """Train the boosted-tree baseline, and save its test scores as ``boosted``."""
    return run_boosted(
        *_prepare_samples_and_output(spark, data_dir, out_dir, design), trees, depth
    )


def train_perceptron(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **design: object
) -> DataFrame:
    """Train a one-hidden-layer perceptron on class-balanced samples, and save its test scores as ``perceptron``."""
    samples, out = _prepare_samples_and_output(spark, data_dir, out_dir, design)
    return _evaluate(
        "perceptron",
        _score_holdout(fit_perceptron(samples.load("train")), samples),
        BY_ACCURACY,
        out,
    )


def train_fusion_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = 30,
    **design: object,
) -> DataFrame:
    """Train the convolutional and recurrent network, and compare it with any baselines in the same ``out_dir``."""
    return run_network(
        *_prepare_samples_and_output(spark, data_dir, out_dir, design), epochs
    )


def run_configured_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "experiment",
    epochs: int = 30,
    **design: object,
) -> DataFrame:
    """Build samples from a custom design, train a network sized to match, and save both in the subdirectory ``name``.

    The default design forecasts a heart-rate event three hours ahead. The result includes each sample's inputs.
    """
    stages = Stages(spark, data_dir, out_dir)
    samples = stages.samples(replace(EVENT_FORECAST_DESIGN, **design), f"{name}/")
    out = stages.out.within(name)
    holdout_df = samples.load("val", "test").withColumn(
        "inputs", struct("x_time", "x_env")
    )
    scores_df = _fit_and_score_network(samples, holdout_df, out, epochs)
    scores_df = scores_df.select(
        *SAMPLE_KEY, "anchor_ts", "split", "inputs.*", "y", "score"
    )
    return _evaluate(PRIMARY_MODEL, scores_df, BY_ACCURACY, out)


def early_stopping_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = 30,
    patience: int = 5,
) -> DataFrame:
    """Return the loss history of a small perceptron trained with early stopping, resuming any run in ``out_dir``."""
    samples, out = _prepare_samples_and_output(spark, data_dir, out_dir, {})
    train_df = samples.load("train")
    val_df = samples.load("val")
    if not all(count_classes(train_df)) or val_df.isEmpty():
        return create_local_df(spark, [], LOSS_HISTORY)
    with perceptron_learner(train_df, val_df) as learner:
        checkpoint_dir = _get_checkpoint_dir(
            out, "perceptron", samples, learner.settings
        )
        fit = fit_early_stopping(spark, learner, checkpoint_dir, epochs, patience)
        restored_loss = learner.validation_loss(fit.model)
    out.report(
        "best_epoch",
        {
            "epoch": fit.best.number,
            "val_loss": fit.best.val_loss,
            "restored": restored_loss,
        },
    )
    return _build_loss_history(spark, fit)


def score_with_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all samples using the network weights and scaler statistics from the saved checkpoint."""
    inputs = StudyInputs(spark, data_dir)
    checkpoint = inputs.checkpoint
    return score_sequences(inputs.cohort.samples(checkpoint.scaler), checkpoint.weights)


def run_forest(
    samples: SampleStore,
    out: OutputWriter,
    trees: int,
    depth: int = 12,
    name: str = "forest",
) -> DataFrame:
    """Fit, tune and evaluate a random forest on stored samples."""
    model = fit_random_forest(samples.load("train"), trees, depth)
    return _evaluate(name, _score_holdout(model, samples), BY_F1, out)


def run_boosted(
    samples: SampleStore, out: OutputWriter, trees: int, depth: int = 6
) -> DataFrame:
    """Fit, tune and evaluate boosted trees on stored samples."""
    model = fit_boosted_trees(samples.load("train"), trees, depth)
    return _evaluate("boosted", _score_holdout(model, samples), BY_F1, out)


def run_network(samples: StageSamples, out: OutputWriter, epochs: int) -> DataFrame:
    """Fit, tune and evaluate the fusion network on stored samples, and write the data for its evaluation charts."""
    holdout_df = _evaluate(
        PRIMARY_MODEL,
        _fit_and_score_network(samples, samples.load(), out, epochs),
        BY_ACCURACY,
        out,
    )
    test_df = holdout_df.filter(col("split") == "test")
    group_cols = ["split"]
    out.report(
        f"{PRIMARY_MODEL}_shuffled",
        collect_records(roc.permutation_auc(test_df, group_cols)),
    )
    out.parquet(f"{PRIMARY_MODEL}/roc", roc.roc_points(test_df, group_cols))
    out.parquet(f"{PRIMARY_MODEL}/threshold_curve", threshold_curve(test_df))
    write_comparison(
        filter_valid_predictions(
            PredictionStore(out.spark, out.path("predictions")).load()
        ),
        out,
    )
    return holdout_df


def _prepare_samples_and_output(
    spark: SparkSession, data_dir: str, out_dir: str | None, design: dict
) -> tuple[StageSamples, OutputWriter]:
    """Return the stored samples for a design and the output writer for models trained on them."""
    stages = Stages(spark, data_dir, out_dir)
    sample_design = SampleDesign(**design)
    return stages.samples(sample_design), (
        stages.out.within(f"{sample_design.label}models")
        if sample_design.label
        else stages.out
    )


def _fit_and_score_network(
    samples: StageSamples, inference_df: DataFrame, out: OutputWriter, epochs: int
) -> DataFrame:
    """Fit and save the network, then score ``inference_df`` with the reloaded checkpoint."""
    spark = out.spark
    train_df = samples.load("train")
    val_df = samples.load("val")
    if not all(count_classes(train_df)):
        return score_samples(None, inference_df).limit(0)
    # If the cohort is too small to have validation samples, select the best epoch on the training set.
    with fusion_learner(train_df, train_df if val_df.isEmpty() else val_df) as learner:
        fit = fit_early_stopping(
            spark,
            learner,
            _get_checkpoint_dir(out, PRIMARY_MODEL, samples, learner.settings),
            epochs,
        )
    Checkpoint(fit.model.weights, samples.scaler, samples.design).save(
        spark, out.path(PRIMARY_MODEL)
    )
    out.parquet(f"{PRIMARY_MODEL}/losses", _build_loss_history(spark, fit).coalesce(1))
    checkpoint = Checkpoint.load(spark, out.path(PRIMARY_MODEL))
    return score_sequences(inference_df, checkpoint.weights, checkpoint.network)


def _score_holdout(model: Transformer | None, samples: SampleStore) -> DataFrame:
    scores_df = score_samples(model, samples.load("val", "test"))
    return scores_df if model else scores_df.limit(0)


def _evaluate(
    name: str, scores_df: DataFrame, tuning: Tuning, out: OutputWriter
) -> DataFrame:
    """Write a model's scores, tune its threshold, report metrics per split and save the test predictions."""
    out.retract(name)
    scores_df = out.parquet(f"{name}/scores", scores_df)
    split_col = col("split")
    threshold = (
        best_threshold(scores_df.filter(split_col == "val"), tuning).first().threshold
    )
    metrics_df = classification_metrics(scores_df, threshold, ["split"]).join(
        roc.roc_auc(scores_df, ["split"]), "split"
    )
    out.report(name, {"threshold": threshold, "splits": collect_records(metrics_df)})
    PredictionStore(out.spark, out.path("predictions")).save(
        name, scores_df.filter(split_col == "test")
    )
    prediction_cols = {
        "threshold": lit(threshold),
        "predicted": apply_threshold("score", threshold),
    }
    return (
        scores_df.filter(split_col != "train")
        .drop("anchor_ts")
        .withColumns(prediction_cols)
    )


def _get_checkpoint_dir(
    out: OutputWriter, name: str, samples: StageSamples, settings: object
) -> str:
    """Return a checkpoint directory keyed by sample version and settings, so changing either restarts training."""
    return out.path(
        f"{name}/epochs-{crc32(repr((samples.edition, settings)).encode()):08x}"
    )


def _build_loss_history(spark: SparkSession, fit: Fit) -> DataFrame:
    return create_local_df(
        spark,
        [(*astuple(epoch), epoch == fit.best) for epoch in fit.history],
        LOSS_HISTORY,
    )
