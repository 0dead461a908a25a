"""Sample partitioning and feature vector assembly for training and scoring."""

import math
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, flatten, floor, lit

from sensorframe.functions.arithmetic import flatten_features
from sensorframe.models.fitted import ArrayModel
from sensorframe.schemas import SAMPLE_KEY
from sensorframe.session import SAMPLES_PER_TASK

RUN_ORDER = ("user_key", "run", "anchor_no")

_SAMPLES_PER_RUN = 256
# Small datasets are still split across several tasks, provided each gets enough samples to justify its overhead.
_SMALL_FIT_TASKS, _FEWEST_TASK_SAMPLES = 8, 4_000


def repartition_samples(
    samples: DataFrame, n_partitions: int, keys: Sequence[str] = SAMPLE_KEY
) -> DataFrame:
    """Hash-partition samples into ``n_partitions`` partitions (at least two) and sort within each.

    Partitioning and row order depend only on the unique ``keys``. Learners draw random numbers by row position, so a
    partition that is recomputed after executor loss must be identical to the original.
    """
    return samples.repartition(max(2, n_partitions), *keys).sortWithinPartitions(*keys)


def repartition_by_run(samples: DataFrame, n_samples: int) -> DataFrame:
    """Repartition short runs of consecutive samples into partitions of bounded size, sorted by ``RUN_ORDER``.

    Consecutive samples share all but one step of their history, so a run compresses well in the shuffle. Partitioning
    depends only on the data, so a seeded fit is reproducible on any cluster.
    """
    min_partitions = min(_SMALL_FIT_TASKS, n_samples // _FEWEST_TASK_SAMPLES)
    runs_df = samples.withColumn("run", floor(col("anchor_no") / _SAMPLES_PER_RUN))
    partitioned_df = runs_df.repartition(
        max(2, min_partitions, math.ceil(n_samples / SAMPLES_PER_TASK)), *RUN_ORDER[:-1]
    )
    return partitioned_df.sortWithinPartitions(*RUN_ORDER)


def select_modality(modality: str) -> Column:
    """Return the model input column for a modality: ``sensor`` history, ``environment`` or ``both``."""
    return {
        "sensor": flatten("x_time"),
        "environment": col("x_env"),
        "both": flatten_features(),
    }[modality]


def vectorize(samples: DataFrame, modality: str = "both") -> DataFrame:
    """Replace the input array columns with the ``features`` vector that MLlib expects."""
    return samples.withColumn(
        "features", array_to_vector(select_modality(modality))
    ).drop("x_time", "x_env")


def score_samples(
    model: Transformer | None, samples: DataFrame, modality: str = "both"
) -> DataFrame:
    """Replace the input array columns with ``score``: the probability of class 1, or null if ``model`` is None."""
    if model is None:
        return samples.drop("x_time", "x_env").withColumn(
            "score", lit(None).cast("double")
        )
    if isinstance(model, ArrayModel):
        return samples.withColumn(
            "score", model.probability(select_modality(modality))
        ).drop("x_time", "x_env")
    vectors_df = vectorize(samples, modality)
    passthrough_cols = [name for name in vectors_df.columns if name != "features"]
    return model.transform(vectors_df).select(
        *passthrough_cols, vector_to_array("probability")[1].alias("score")
    )
