"""Stores that persist samples, predictions and models between jobs."""

from dataclasses import dataclass
from zlib import crc32

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sensorframe.operators.scaling import Scaler
from sensorframe.schemas import SAMPLES, SAVED_SCORES
from sensorframe.sources.scratch import SAMPLE_WRITE_OPTIONS
from sensorframe.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class SampleStore:
    """Training samples stored as Parquet, partitioned by split."""

    spark: SparkSession
    path: str

    def save(self, samples: DataFrame) -> None:
        """Overwrite the entire store, dropping any split that is absent from ``samples``."""
        writer = (
            samples.select(*SAMPLES.names)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.options(**SAMPLE_WRITE_OPTIONS).partitionBy("split").parquet(self.path)

    def load(self, *splits: str) -> DataFrame:
        """Load the given splits using partition pruning, or all samples if no split is given."""
        samples = (
            self.spark.read.schema(SAMPLES).parquet(self.path).select(*SAMPLES.names)
        )
        return samples.filter(col("split").isin(*splits)) if splits else samples


@dataclass(frozen=True)
class PredictionStore:
    """Test scores and ground-truth labels for multiple models, stored together for comparison."""

    spark: SparkSession
    path: str

    def save(self, model: str, scores: DataFrame) -> None:
        """Overwrite all rows for ``model``, even if ``scores`` is empty. Other models' rows are preserved."""
        table = self._table()
        partitions = {crc32(model.encode())}
        colliding_scores = table.read(partitions).filter(col("model") != model)
        new_scores = scores.withColumn("model", lit(model)).select(*SAVED_SCORES.names)
        table.rewrite(partitions, new_scores.unionByName(colliding_scores))

    def save_each(self, scores: DataFrame) -> None:
        """Overwrite the rows for every model in the ``model`` column of ``scores`` in a single partitioned write."""
        table = self._table()
        df = scores.select(*SAVED_SCORES.names)
        models = scores.select("model").distinct()
        partitions = table.partitions_of(models)
        table.rewrite(
            partitions,
            df.unionByName(table.read(partitions).join(models, "model", "left_anti")),
        )

    def load(self) -> DataFrame:
        """Load the scores of all models."""
        return self._table().read()

    def superseded(self) -> list[str]:
        """Return the folders of overwritten scores, which a retention job may delete."""
        return self._table().superseded()

    def _table(self) -> SnapshotTable:
        # Partition by checksum because not every model name round-trips through a folder name.
        return SnapshotTable(
            self.spark, self.path, SAVED_SCORES, F.crc32(col("model").cast("binary"))
        )


@dataclass(frozen=True)
class ModelStore:
    """A fitted classifier stored with its feature scaler."""

    spark: SparkSession
    path: str

    def save(self, model: Transformer, scaler: Scaler) -> None:
        """Overwrite the stored model and scaler."""
        PipelineModel([model]).write().overwrite().save(f"{self.path}/classifier")
        scaler.save(self.spark, f"{self.path}/scalers")

    def load(self) -> tuple[Transformer, Scaler]:
        """Load the model and scaler using only the files under ``path``."""
        return PipelineModel.load(f"{self.path}/classifier").stages[0], Scaler.load(
            self.spark, f"{self.path}/scalers"
        )
