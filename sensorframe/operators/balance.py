"""Class weighting and resampling for imbalanced data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from sensorframe.operators.skew import shuffled_running_sums
from sensorframe.schemas import SAMPLE_KEY
from sensorframe.session import compute_num_tasks

# Keeps a weight finite when a class is absent.
_COUNT_EPSILON = 1e-6
_DRAWS_PER_TASK = 500_000


def _aggregate_class_counts(train: DataFrame, label_col: str) -> DataFrame:
    y = col(label_col)
    return train.agg(
        count_if(y == 0).alias("_negatives"), count_if(y == 1).alias("_positives")
    )


def count_classes(train: DataFrame, label_col: str = "y") -> tuple[int, int]:
    """Return the negative and positive row counts."""
    return tuple(_aggregate_class_counts(train, label_col).first())


def compute_class_weights(train: DataFrame, label_col: str = "y") -> DataFrame:
    """Return one row per observed class, with its sample count and its weight under each scheme.

    ``balanced_weight`` gives both classes the same total weight, as the random forest requires. ``sampler_weight`` is
    the inverse frequency. ``boosting_weight`` and ``loss_weight`` are 1 for negatives and the negative-to-positive
    ratio for positives.
    """
    n_negative = col("_negatives")
    n_positive = col("_positives")
    class_size = col("n_samples")
    class_counts_df = _aggregate_class_counts(train, label_col).select(
        "*", posexplode(array(n_negative, n_positive)).alias(label_col, "n_samples")
    )
    is_positive = col(label_col) == 1
    return class_counts_df.filter(class_size > 0).select(
        label_col,
        class_size,
        ((n_negative + n_positive) / (2 * class_size)).alias("balanced_weight"),
        (1 / (class_size + _COUNT_EPSILON)).alias("sampler_weight"),
        when(is_positive, n_negative / (class_size + _COUNT_EPSILON))
        .otherwise(1.0)
        .alias("boosting_weight"),
        when(is_positive, n_negative / class_size).otherwise(1.0).alias("loss_weight"),
    )


def resample_balanced(
    train: DataFrame,
    label_col: str = "y",
    key_cols: Sequence[str] = SAMPLE_KEY,
    seed: int = 42,
) -> DataFrame:
    """Resample with replacement to the input row count, with both classes equally likely. Adds ``draw_no``.

    Each draw number is hashed to a class and a row number within that class, then matched to its row by an equi-join.
    The result depends only on the seed and on ``key_cols``, which must uniquely identify each row.
    """
    spark = train.sparkSession
    n_negative, n_positive = count_classes(train, label_col)
    n_rows = n_negative + n_positive
    n_partitions = compute_num_tasks(spark, n_rows, _DRAWS_PER_TASK)
    draw_ids_df = spark.range(1, n_rows + 1, 1, n_partitions).toDF("draw_no")
    random_label = pmod(xxhash64(lit(seed), lit("class"), "draw_no"), lit(2)).cast(
        "int"
    )
    class_size = when(col(label_col) == 1, n_positive).otherwise(n_negative)
    draws_df = draw_ids_df.withColumn(
        label_col,
        random_label if n_negative and n_positive else lit(int(n_positive > 0)),
    ).withColumn(
        "_place", pmod(xxhash64(lit(seed), lit("place"), "draw_no"), class_size) + 1
    )
    numbered_df = shuffled_running_sums(
        train, [label_col], key_cols, seed, {"_place": lit(1)}, n_partitions
    )
    draws_df, numbered_df = (
        df.repartition(n_partitions, label_col, "_place")
        for df in (draws_df, numbered_df)
    )
    return draws_df.join(numbered_df.hint("merge"), [label_col, "_place"]).select(
        "draw_no", *train.columns
    )
