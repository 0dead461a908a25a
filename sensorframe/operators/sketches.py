"""Approximate cohort statistics from mergeable sketches. Only sketches are shuffled, so hot keys cause no skew."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
)

from sensorframe.operators.cleaning import drop_missing


def approx_quantiles_by_key(
    df: DataFrame,
    key: str,
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 1000,
) -> DataFrame:
    """Compute ``n_values`` and the named approximate quantiles for each key.

    Each quantile is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles_expr = percentile_approx(
        value_col, list(quantiles.values()), accuracy
    ).alias("_quantiles")
    summary = (
        drop_missing(df, [key, value_col])
        .groupBy(key)
        .agg(count("*").alias("n_values"), quantiles_expr)
    )
    return summary.select(
        key,
        "n_values",
        *[col("_quantiles")[i].alias(name) for i, name in enumerate(quantiles)]
    )


def estimate_active_users(
    df: DataFrame, key: str = "user_key", day_col: str = "date", precision: int = 14
) -> DataFrame:
    """Return the row count and estimated daily and trailing 7-day distinct keys for each day number with data.

    Uses HyperLogLog sketches with ``2 ** precision`` registers. The default precision has a standard error of 0.8%.
    """
    daily = (
        drop_missing(df, [key, day_col])
        .groupBy(day_col)
        .agg(count("*").alias("_rows"), hll_sketch_agg(key, precision).alias("_sketch"))
    )
    exploded = daily.withColumn("_age", explode(sequence(lit(0), lit(6))))
    is_same_day = col("_age") == 0
    weekly = exploded.groupBy((col(day_col) + col("_age")).alias(day_col)).agg(
        F.max(when(is_same_day, col("_rows"))).alias("n_readings"),
        F.max(when(is_same_day, hll_sketch_estimate("_sketch"))).alias("users_day"),
        hll_sketch_estimate(hll_union_agg("_sketch")).alias("users_week"),
    )
    return weekly.filter(col("n_readings").isNotNull())
