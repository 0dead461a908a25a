"""Input tables shared across jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sensorframe import schemas
from sensorframe.evaluation.metrics import filter_valid_predictions
from sensorframe.models.checkpoints import Checkpoint, load_checkpoint
from sensorframe.operators.cleaning import select_model_columns
from sensorframe.operators.cohort import Cohort
from sensorframe.operators.features import create_feature_table
from sensorframe.operators.labels import add_symptom_label
from sensorframe.operators.resampling import (
    aggregate_sensor_buckets,
    to_timestamped_readings,
)
from sensorframe.operators.series import Series
from sensorframe.sources import files
from sensorframe.sources.scratch import materialize, create_scratch_dir
from sensorframe.sources.shards import (
    read_shard_lines,
    explode_upload_lines_parallel,
    write_uploads_as_files,
)
from sensorframe.sources.tables import read_table, resolve_table_path


class StudyInputs:
    """Provides the raw tables in a study directory and the shared intermediate tables derived from them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, str(folder)

    def table(self, name: str, schema: StructType) -> DataFrame:
        """Read a raw table, raising an error if any column in ``schema`` is missing."""
        return read_table(self.spark, self.folder, name, schema)

    def state_of(self, name: str) -> files.FileListing:
        """List the data files of a raw table or export directory, for change detection between runs."""
        path = f"{self.folder}/{name}"
        is_export_dir = name == "watch_files" and files.is_directory(self.spark, path)
        return files.list_data_files(
            self.spark,
            (
                path
                if is_export_dir
                else resolve_table_path(self.spark, self.folder, name)
            ),
        )

    @cached_property
    def readings(self) -> DataFrame:
        """Raw watch readings."""
        return self.table("watch_readings", schemas.READINGS)

    @cached_property
    def synced_readings(self) -> DataFrame:
        """Raw watch readings with sync timestamps, for jobs that need arrival times."""
        return self.table("watch_readings", schemas.SYNCED_READINGS)

    @cached_property
    def uploads(self) -> DataFrame:
        """Uploaded watch exports, one file per row."""
        return self.table("watch_files", schemas.UPLOADS)

    def lines(self) -> DataFrame:
        """Read watch export lines from the ``watch_files`` directory if it exists, otherwise from the uploads table."""
        export_dir = f"{self.folder}/watch_files"
        if files.is_directory(self.spark, export_dir):
            return read_shard_lines(self.spark, export_dir)
        return explode_upload_lines_parallel(self.uploads)

    def export_lines(self) -> DataFrame:
        """Read watch export lines from CSV files, first writing uploads to a scratch directory if needed."""
        export_dir = f"{self.folder}/watch_files"
        if not files.is_directory(self.spark, export_dir):
            export_dir = create_scratch_dir(self.spark, "exports")
            write_uploads_as_files(self.uploads, export_dir)
        return read_shard_lines(self.spark, export_dir)

    @cached_property
    def environment(self) -> DataFrame:
        """Weather and air quality per user and day."""
        return self.table("daily_environment", schemas.ENVIRONMENT)

    @cached_property
    def questionnaire(self) -> DataFrame:
        """Daily symptom questionnaire entries."""
        return self.table("daily_questionnaire", schemas.QUESTIONNAIRE)

    @cached_property
    def given_splits(self) -> DataFrame:
        """Custom user-to-split assignment supplied by the caller."""
        return self.table("user_splits", schemas.SPLIT_ASSIGNMENT)

    @cached_property
    def predictions(self) -> DataFrame:
        """Unfiltered saved predictions, including invalid rows."""
        return self.table("model_scores", schemas.PREDICTIONS)

    @cached_property
    def checkpoint(self) -> Checkpoint:
        """The network checkpoint, including its scalers."""
        return load_checkpoint(self.table("network_checkpoint", schemas.TENSORS))

    def scores(self, split: str | None = None) -> DataFrame:
        """Return the saved predictions that are valid for evaluation, optionally filtered to one split."""
        valid_df = filter_valid_predictions(self.predictions)
        return valid_df.filter(col("split") == split) if split else valid_df

    @cached_property
    def labels(self) -> DataFrame:
        """The attack label for each questionnaire entry."""
        return add_symptom_label(self.questionnaire).select(*schemas.LABELS.names)

    @cached_property
    def buckets(self) -> DataFrame:
        """15-minute sensor buckets, recomputed from the readings on every Spark action."""
        return aggregate_sensor_buckets(to_timestamped_readings(self.readings))

    @cached_property
    def stored_buckets(self) -> DataFrame:
        """Sensor buckets materialized in a scratch table, for jobs that read them more than once."""
        return materialize(self.buckets, "buckets")

    def bucket_series(self, *channels: str) -> Series:
        """Return the given bucket channels as a per-user time series, scanning the readings only once."""
        return Series.of(
            materialize(self.buckets.select(*schemas.BUCKET_KEY, *channels), "buckets")
        )

    @cached_property
    def features(self) -> DataFrame:
        """The feature table built from materialized buckets. Only the columns a job selects are computed."""
        return create_feature_table(
            environment=self.environment, buckets=self.stored_buckets
        )

    @cached_property
    def cohort(self) -> Cohort:
        """Materialized model inputs with the heart rate target."""
        model_inputs_df = select_model_columns(
            self.features, keep=(*schemas.FEATURE_KEY, "event_attack")
        )
        return Cohort(materialize(model_inputs_df, "features"))
