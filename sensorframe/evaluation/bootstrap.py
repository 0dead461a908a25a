"""Cluster bootstrap confidence intervals for ROC AUC. Resamples users, whose samples overlap and are not independent."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, percentile
from pyspark.sql.types import BinaryType

from sensorframe.evaluation.roc import roc_steps
from sensorframe.operators.skew import shuffled_running_sums
from sensorframe.schemas import DOUBLE, LONG, build_schema
from sensorframe.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores share a bin only while fpr + tpr changes by less than 1 / _GRID_SIZE, which keeps the AUC error below 0.001.
_GRID_SIZE = 256
_N_BINS = 4 * _GRID_SIZE + 1
_REPLICATES_PER_ROW = 20


def bootstrap_auc(
    predictions: DataFrame,
    by: Sequence[str],
    unit_col: str = "user_key",
    replicates: int = 1000,
    level: float = 0.95,
    seed: int = 42,
    block_units: int = 4096,
) -> DataFrame:
    """Compute ``n_users``, the exact ``auc`` and its bootstrap percentile interval for each group with both classes.

    Each resampling unit is reduced to a score histogram to avoid copying predictions per replicate. A task processes
    one block of units: it samples their draw counts for each replicate and multiplies those by the histograms.
    """
    by = list(by)
    steps = materialize(_bin_roc_steps(predictions, by), "steps")
    histograms = (
        predictions.join(steps.select(*by, "score", "bin"), [*by, "score"])
        .groupBy(*by, unit_col, (col("y") * _N_BINS + col("bin")).alias("cell"))
        .count()
    )
    ranks = shuffled_running_sums(
        predictions.select(*by, unit_col).distinct(),
        by,
        [unit_col],
        seed,
        {"number": lit(1)},
    )
    blocks = histograms.join(ranks, [*by, unit_col]).withColumn(
        "block", expr(f"(number - 1) div {block_units}")
    )

    def resample(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        bin_counts = _compute_replicate_histograms(
            block, key[-1].as_py(), block_units, replicates, seed
        )
        offsets = range(0, replicates, _REPLICATES_PER_ROW)
        chunks = [
            bin_counts[offset : offset + _REPLICATES_PER_ROW].tobytes()
            for offset in offsets
        ]
        return pa.table(
            _repeat_group_key(by, key, len(chunks))
            | {"first": list(offsets), "tallies": chunks}
        )

    def compute_aucs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        aucs = _compute_replicate_aucs(
            sum(
                np.frombuffer(chunk.as_py())
                for batch in batches
                for chunk in batch["tallies"]
            )
        )
        yield pa.record_batch(_repeat_group_key(by, key, len(aucs)) | {"area": aucs})

    key_schema = predictions.select(*by).schema
    resampled = blocks.groupBy(*by, "block").applyInArrow(
        resample, build_schema(key_schema, first=LONG, tallies=BinaryType())
    )
    aucs = resampled.groupBy(*by, "first").applyInArrow(
        compute_aucs, build_schema(key_schema, area=DOUBLE)
    )
    tail_prob = (1 - level) / 2
    bounds = aucs.groupBy(*by).agg(
        percentile("area", tail_prob).alias("auc_low"),
        percentile("area", 1 - tail_prob).alias("auc_high"),
    )
    unit_counts = predictions.groupBy(*by).agg(
        count_distinct(unit_col).alias("n_users")
    )
    return unit_counts.join(
        steps.groupBy(*by).agg(F.sum("area").alias("auc")), by
    ).join(bounds, by, "left")


def _bin_roc_steps(predictions: DataFrame, by: list[str]) -> DataFrame:
    """Compute the AUC contribution and bin of each distinct score. A score with many ties gets its own bin."""
    return roc_steps(predictions, by).selectExpr(
        *by,
        "score",
        "negatives / fp_total * (tp - positives / 2) / tp_total AS area",
        f"floor({_GRID_SIZE} * ((fp - negatives) / fp_total + (tp - positives) / tp_total))"
        f" + floor({_GRID_SIZE} * (fpr + tpr)) AS bin",
    )


def _repeat_group_key(
    names: list[str], key: tuple[pa.Scalar, ...], n_rows: int
) -> dict[str, pa.Array]:
    return {
        name: pa.repeat(value, n_rows)
        for name, value in zip(names, key[:-1], strict=True)
    }


def _count_block_draws(
    block: int, block_units: int, n_units: int, replicates: int, seed: int
) -> np.ndarray:
    """Return the number of draws allocated to ``block`` in each replicate.

    The block range is bisected, splitting the draws binomially, until one block remains. Each split is seeded by its
    range, so tasks get the same result without coordination and the counts across blocks sum to exactly ``n_units``.
    """
    draws = np.full(replicates, n_units)
    low = 0
    high = -(-n_units // block_units)
    while high - low > 1:
        mid = (low + high) // 2
        left_prob = (
            (mid - low)
            * block_units
            / (min(high * block_units, n_units) - low * block_units)
        )
        left_draws = np.random.default_rng([seed, low, high]).binomial(draws, left_prob)
        draws, low, high = (
            (left_draws, low, mid) if block < mid else (draws - left_draws, mid, high)
        )
    return draws


def _compute_replicate_histograms(
    table: pa.Table, block: int, block_units: int, replicates: int, seed: int
) -> np.ndarray:
    """Compute the contribution of one block of units to each replicate's histogram."""
    n_units = table["number_total"][0].as_py()
    offset = block * block_units
    histograms = np.zeros((min(block_units, n_units - offset), 2 * _N_BINS))
    histograms[table["number"].to_numpy() - 1 - offset, table["cell"].to_numpy()] = (
        table["count"].to_numpy()
    )
    draws = _count_block_draws(block, block_units, n_units, replicates, seed)
    probabilities = np.full(len(histograms), 1 / len(histograms))
    return (
        np.random.default_rng([seed, block, block + 1])
        .multinomial(draws, probabilities)
        .astype(float)
        @ histograms
    )


def _compute_replicate_aucs(bin_counts: np.ndarray) -> np.ndarray:
    """Compute the ROC AUC of each replicate that has both classes. Bins are in descending score order."""
    negatives, positives = bin_counts.reshape(-1, 2, _N_BINS).transpose(1, 0, 2)
    concordant_pairs = (negatives * (positives.cumsum(axis=1) - positives / 2)).sum(
        axis=1
    )
    total_pairs = positives.sum(axis=1) * negatives.sum(axis=1)
    return concordant_pairs[total_pairs > 0] / total_pairs[total_pairs > 0]
