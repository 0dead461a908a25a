"""Save and load the fusion network and its scalers as a table with one row per tensor."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from sensorframe.models.network import Network
from sensorframe.operators.scaling import Scaler
from sensorframe.schemas import STUDY_DESIGN, TENSORS, SampleDesign
from sensorframe.sources import files


class CheckpointError(ValueError):
    """Raised when a checkpoint is invalid or incompatible with the network."""


@dataclass(frozen=True)
class Checkpoint:
    """Model state needed for inference: the flattened network weights, the input scaler and the sample design."""

    weights: np.ndarray
    scaler: Scaler
    design: SampleDesign = STUDY_DESIGN

    @property
    def network(self) -> Network:
        """The network architecture for these weights."""
        return _build_network(self.design)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the tensors and the sample design to ``folder``."""
        save_checkpoint(spark, self, f"{folder}/network_checkpoint.parquet")
        files.write_json(spark, f"{folder}/design.json", asdict(self.design))

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "Checkpoint":
        """Load a checkpoint, including its sample design, from a folder written by ``save``."""
        design = SampleDesign(**files.read_json(spark, f"{folder}/design.json"))
        return load_checkpoint(
            spark.read.schema(TENSORS).parquet(f"{folder}/network_checkpoint.parquet"),
            design,
        )


def load_checkpoint(df: DataFrame, design: SampleDesign = STUDY_DESIGN) -> Checkpoint:
    """Load a checkpoint, rejecting missing or duplicate tensors, shape mismatches and invalid values."""
    shapes = _build_network(design).shapes
    scaler_cols = _scaler_columns(design)
    scaler_shapes = {
        f"{name}.{stat}": (len(cols),)
        for name, cols in scaler_cols.items()
        for stat in ("mean", "scale")
    }
    tensors = read_tensors(df, shapes | scaler_shapes)
    for name, tensor in tensors.items():
        if (
            name.endswith(".scale")
            and (tensor <= 0).any()
            or name.endswith(".running_var")
            and (tensor < 0).any()
        ):
            raise CheckpointError(f"{name} holds an impossible spread")

    def get_scaler_stat(stat: str) -> dict[str, float]:
        values = np.concatenate([tensors[f"{name}.{stat}"] for name in scaler_cols])
        return dict(zip(design.inputs, values.tolist(), strict=True))

    weights = np.concatenate([tensors[name].ravel() for name in shapes])
    return Checkpoint(
        weights,
        Scaler(
            get_scaler_stat("mean"), get_scaler_stat("scale"), context=design.context
        ),
        design,
    )


def save_checkpoint(spark: SparkSession, checkpoint: Checkpoint, path: str) -> None:
    """Write a checkpoint's tensors to a single Parquet file."""
    scaler_stats = {"mean": checkpoint.scaler.mean, "scale": checkpoint.scaler.scale}
    scaler_tensors = {
        f"{name}.{stat}": np.array([values[column] for column in columns])
        for name, columns in _scaler_columns(checkpoint.design).items()
        for stat, values in scaler_stats.items()
    }
    write_tensors(
        spark, checkpoint.network.tensors(checkpoint.weights) | scaler_tensors, path
    )


def _build_network(design: SampleDesign) -> Network:
    return Network(len(design.channels), len(design.context))


def _scaler_columns(design: SampleDesign) -> dict[str, tuple[str, ...]]:
    return {"scaler_time": design.channels, "scaler_env": design.context}


def read_tensors(
    df: DataFrame, shapes: Mapping[str, tuple[int, ...]]
) -> dict[str, np.ndarray]:
    """Collect and validate the tensors listed in ``shapes``. Other tensors are ignored."""
    table = df.where(col("tensor_name").isin(*shapes)).limit(len(shapes) + 1).toArrow()
    names = table["tensor_name"].to_pylist()
    if len(set(names)) < len(names):
        raise CheckpointError(
            f"Tensors occur twice: {sorted({name for name in names if names.count(name) > 1})}"
        )
    if missing := sorted(set(shapes) - set(names)):
        raise CheckpointError(f"Tensors are missing: {missing}")
    tensors = {}
    for name, dims, weights in zip(
        names, table["dims"].to_pylist(), table["weights"], strict=True
    ):
        shape = shapes[name]
        values = np.array(weights.values if weights.is_valid else [], np.float32)
        if tuple(dims or ()) != shape or len(values) != math.prod(shape):
            raise CheckpointError(
                f"{name} has shape {dims} and {len(values)} values, but needs shape {list(shape)}"
            )
        if not np.isfinite(values).all():
            raise CheckpointError(f"{name} holds values that are not finite")
        tensors[name] = values.reshape(shape)
    return tensors


def write_tensors(
    spark: SparkSession, tensors: Mapping[str, np.ndarray], path: str
) -> None:
    """Write a model's tensors to a single Parquet file."""
    columns = {
        "tensor_name": list(tensors),
        "dims": [list(tensor.shape) for tensor in tensors.values()],
        "weights": [tensor.ravel().astype(np.float32) for tensor in tensors.values()],
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(columns, to_arrow_schema(TENSORS)), sink, use_dictionary=False
    )
    files.write_bytes(spark, path, sink.getvalue().to_pybytes())
