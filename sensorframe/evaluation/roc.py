"""ROC curves and AUC, computed without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from sensorframe.functions.flags import to_flag
from sensorframe.operators.skew import (
    number_duplicates,
    running_sums,
    shuffled_running_sums,
)
from sensorframe.session import get_shuffle_partitions
from sensorframe.sources.scratch import materialize

_BLOCKS_PER_TASK = 4
# Pair counts overflow 64-bit integers at a few billion predictions.
_PAIR_COUNT_TYPE = "decimal(18,0)"


def count_labels_by_score(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score, and add a ``block`` index ordered by score.

    Ties are aggregated before the shuffle. Blocks are split at quantiles, so they stay balanced when scores are skewed.
    """
    n_blocks = _BLOCKS_PER_TASK * get_shuffle_partitions(predictions.sparkSession)
    quantiles = predictions.approxQuantile(
        "score", [i / n_blocks for i in range(1, n_blocks)], 0.5 / n_blocks
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    counts = predictions.groupBy(*by, "score").agg(
        count_if(col("y") == 1).alias("positives"),
        count_if(col("y") == 0).alias("negatives"),
    )
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="block").transform(
        counts
    )
    return bucketed.withColumn("block", col("block").cast("int"))


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` per group. AUC is null for single-class groups.

    Concordant pairs are counted within each score block, then across blocks using their totals. Ties count as 0.5.
    """
    positives = col("positives").cast(_PAIR_COUNT_TYPE)
    negatives = col("negatives").cast(_PAIR_COUNT_TYPE)

    def merge_pair_counts(
        counts: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        preceding = (
            Window.partitionBy(*group_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        negatives_below = coalesce(F.sum("negatives").over(preceding), lit(0))
        cumulative = counts.withColumn(
            "_beaten", (2 * negatives_below).cast(_PAIR_COUNT_TYPE)
        )
        return cumulative.groupBy(*group_cols).agg(
            F.sum(col("_half_pairs") + positives * col("_beaten")).alias("_half_pairs"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )

    score_counts = count_labels_by_score(predictions, by).withColumn(
        "_half_pairs", positives * negatives
    )
    group_counts = merge_pair_counts(
        merge_pair_counts(score_counts, [*by, "block"], "score"), by, "block"
    )
    auc = try_divide(
        col("_half_pairs").cast("double"), 2 * (positives * negatives).cast("double")
    )
    return group_counts.select(
        *by,
        coalesce("positives", lit(0)).alias("n_positive"),
        coalesce("negatives", lit(0)).alias("n_negative"),
        auc.alias("auc"),
    )


def roc_steps(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extend ``count_labels_by_score`` with ``point_no``, ``fpr`` and ``tpr`` in descending score order.

    Groups without both classes are dropped.
    """
    sums = {"point_no": lit(1), "tp": col("positives"), "fp": col("negatives")}
    steps = running_sums(
        count_labels_by_score(predictions, by), by, -col("block"), [desc("score")], sums
    )
    rates = {"fpr": try_divide("fp", "fp_total"), "tpr": try_divide("tp", "tp_total")}
    return steps.filter((col("tp_total") > 0) & (col("fp_total") > 0)).withColumns(
        rates
    )


def roc_points(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's full ROC curve: the origin as ``point_no`` 0, then one point per distinct score."""
    point = struct("point_no", col("score").alias("threshold"), "fpr", "tpr")
    origin = expr(
        "named_struct('point_no', 0L, 'threshold', double(NULL), 'fpr', 0D, 'tpr', 0D)"
    )
    points = when(col("point_no") == 1, array(origin, point)).otherwise(array(point))
    return roc_steps(predictions, by).select(*by, inline(points))


def approx_roc_curve(
    predictions: DataFrame, by: Sequence[str] = (), resolution: int = 1000
) -> DataFrame:
    """Estimate the ``auc`` and the ``tpr`` at each integer ``fpr_pct`` from 0 to 100, for groups with both classes.

    Each class's score distribution is approximated by ``resolution`` evenly spaced quantiles from a single-pass sketch.
    The error in the rates and AUC is at most about ``1 / resolution``, and no prediction rows are shuffled.
    """
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / resolution!r}D' for i in range(resolution))})"
    )

    def quantiles(label: int) -> Column:
        return percentile_approx(
            when(col("y") == label, col("score")), probabilities, 5 * resolution
        )

    sketches = (
        predictions.groupBy(*by)
        .agg(quantiles(1).alias("_positive"), quantiles(0).alias("_negative"))
        .dropna(subset=["_positive", "_negative"])
    )
    quantile_scores = sketches.select(
        *by, posexplode(concat("_negative", "_positive")).alias("_index", "score")
    )
    counts = quantile_scores.groupBy(*by, "score").agg(
        count_if(col("_index") >= resolution).alias("_rise"),
        count_if(col("_index") < resolution).alias("_run"),
    )
    score_window = Window.partitionBy(*by).orderBy(desc("score"))
    vertices = counts.withColumns(
        {
            "_tp": F.sum("_rise").over(score_window),
            "_fp": F.sum("_run").over(score_window),
        }
    )
    tp, fp, delta_tp, delta_fp = map(col, ("_tp", "_fp", "_rise", "_run"))
    auc = (
        F.sum(delta_fp * (tp - delta_tp / 2)).over(Window.partitionBy(*by))
        / resolution**2
    )

    # Interpolate each grid point on the segment extending to its right, so a vertical step yields its highest TPR.
    segments = vertices.filter(delta_fp > 0).withColumn("auc", auc)
    grid_fp = col("fpr_pct") * resolution / 100
    grid = segments.withColumn("fpr_pct", explode(sequence(lit(0), lit(100))))
    matched = grid.filter(
        (grid_fp >= fp - delta_fp) & ((grid_fp < fp) | (fp == resolution))
    )
    tpr = when(col("fpr_pct") == 100, 1.0).otherwise(
        (tp - delta_tp * (fp - grid_fp) / delta_fp) / resolution
    )
    return matched.select(*by, "fpr_pct", tpr.alias("tpr"), "auc")


def shuffle_labels(
    predictions: DataFrame, by: Sequence[str] = (), seed: int = 42
) -> DataFrame:
    """Add ``shuffled_y``, a random permutation of each group's ``y`` that is independent of input row order.

    Rows are ranked randomly and the first n are labelled 1, where n is the number of positives in the group.
    """
    numbered = number_duplicates(predictions, "_copy")
    ranked = shuffled_running_sums(
        numbered, by, numbered.columns, seed, {"_rank": lit(1), "_positives": col("y")}
    )
    return ranked.select(
        *predictions.columns,
        to_flag(col("_rank") <= col("_positives_total")).alias("shuffled_y"),
    )


def shuffled_auc(shuffled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC against the permuted labels from ``shuffle_labels``. A value far from 0.5 indicates leakage."""
    aucs = roc_auc(shuffled.withColumn("y", col("shuffled_y")), by)
    return aucs.select(*by, col("auc").alias("shuffled_auc"))


def permutation_auc(
    predictions: DataFrame, by: Sequence[str] = (), seed: int = 42
) -> DataFrame:
    """Permute each group's labels and return only the resulting ``shuffled_auc``."""
    shuffled = shuffle_labels(predictions, by, seed).select(*by, "score", "shuffled_y")
    return shuffled_auc(materialize(shuffled, "shuffled"), by)
