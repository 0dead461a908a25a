"""Jobs that assign splits, fit scalers and build training samples."""

from pyspark.sql import DataFrame, SparkSession

from sensorframe.functions.arithmetic import flatten_features
from sensorframe.operators import balance
from sensorframe.operators.cleaning import drop_missing, union_by_name
from sensorframe.operators.resampling import to_timestamped_readings
from sensorframe.operators.scaling import read_scaler_statistics
from sensorframe.operators.splits import (
    clean_assignment,
    assign_splits,
    compute_split_overlap,
)
from sensorframe.plans.inputs import StudyInputs
from sensorframe.plans.stages import SYMPTOM_TARGET, Stages
from sensorframe.schemas import BUCKETS, SAMPLE_KEY, SPLITS, SampleDesign
from sensorframe.sources.scratch import materialize


def split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically shuffle users with at least one bucket and split them 70/15/15 into train, val and test."""
    return assign_splits(
        drop_missing(
            to_timestamped_readings(StudyInputs(spark, data_dir).readings), ["hr"]
        )
    )


def check_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of custom splits. A nonzero count indicates data leakage."""
    return compute_split_overlap(StudyInputs(spark, data_dir).given_splits)


def get_buckets_by_custom_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sensor buckets to the custom split assignment. A user assigned to two splits appears in both."""
    inputs = StudyInputs(spark, data_dir)
    return inputs.buckets.join(
        clean_assignment(inputs.given_splits), "user_key"
    ).select("split", *BUCKETS.names)


def fit_scalers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save each model input's mean and scale on the train split, and return the reloaded statistics."""
    stages = Stages(spark, data_dir, out_dir)
    stages.cohort().scaler.save(spark, stages.out.path("scalers"))
    return read_scaler_statistics(spark, stages.out.path("scalers"))


def prepare_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **design: object
) -> DataFrame:
    """Write scaled samples by split: a 20-bucket lookback, the next bucket's context, and the following bucket's target.

    ``design`` overrides the ``SampleDesign`` defaults for ``steps``, ``shift``, ``target``, ``channels`` or ``context``.
    """
    return Stages(spark, data_dir, out_dir).samples(SampleDesign(**design)).load()


def prepare_symptom_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day_mode: str = "day_of_year",
) -> DataFrame:
    """Write scaled samples with reported symptoms as the target, for days with a questionnaire response."""
    return (
        Stages(spark, data_dir, out_dir, day_mode)
        .samples(SampleDesign(target=SYMPTOM_TARGET))
        .load()
    )


def load_flat_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all splits from the sample store and flatten each sample into the 148 features used by the tree models."""
    store = Stages(spark, data_dir, out_dir).samples()
    samples_df = union_by_name(*[store.load(split) for split in SPLITS])
    return samples_df.select(
        *SAMPLE_KEY, "split", flatten_features().alias("features"), "y"
    )


def build_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each split's user, feature row and sample counts, positive rate and sample shape."""
    return StudyInputs(spark, data_dir).cohort.summary()


def _load_train_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        StudyInputs(spark, data_dir)
        .cohort.sample_keys()
        .filter("split = 'train'")
        .drop("split")
    )


def compute_train_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training class weights for each weighting scheme the models use to handle class imbalance."""
    return balance.compute_class_weights(_load_train_keys(spark, data_dir))


def resample_train_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the train split with replacement so that the classes are approximately balanced."""
    return balance.resample_balanced(
        materialize(_load_train_keys(spark, data_dir), "train")
    )
