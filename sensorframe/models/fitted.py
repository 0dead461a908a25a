"""Fitted classifiers backed by NumPy arrays, exposed as persistable Spark ML pipeline stages."""

import io
from abc import abstractmethod

import numpy as np
from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sensorframe.sources import files


class ArrayModel(Model, MLReadable, MLWritable):
    """Base model that adds ``score``, the probability of class 1, computed from the ``features`` array column."""

    def __init__(self, **arrays: np.ndarray) -> None:
        super().__init__()
        self.arrays = arrays

    @abstractmethod
    def probability(self, features: Column) -> Column:
        """Return the probability of class 1 for a flattened sample."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", self.probability(col("features")))

    def write(self) -> DefaultParamsWriter:
        return _ArrayModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ArrayModelReader(cls)


class _ArrayModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **self.instance.arrays)
        files.write_bytes(self.sparkSession, f"{path}/arrays.npz", buffer.getvalue())


class _ArrayModelReader(DefaultParamsReader):
    def load(self, path: str) -> ArrayModel:
        model = super().load(path)
        model.arrays = dict(
            np.load(
                io.BytesIO(files.read_bytes(self.sparkSession, f"{path}/arrays.npz"))
            )
        )
        return model
