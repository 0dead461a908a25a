"""Data profiling: table shapes, missing values, class distributions and duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from sensorframe.functions.arithmetic import measured
from sensorframe.functions.clock import is_valid_clock_time, is_valid_day_offset
from sensorframe.functions.columns import to_column
from sensorframe.operators.cleaning import drop_missing, nan_to_null
from sensorframe.schemas import READINGS


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given order, using a per-partition top-N instead of a full sort."""
    return df.orderBy(*[to_column(name).asc_nulls_last() for name in order_by]).limit(n)


def get_table_shape(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for the whole table, or for each group in ``by``."""
    return (
        df.groupBy(*by)
        .agg(count("*").alias("n_rows"))
        .withColumn("n_columns", lit(len(df.columns)))
    )


def count_missing_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count null and NaN values in a single pass, returning one row per column along with the table shape."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
            count_if(to_column(name).isNull()).alias("n_missing"),
        )
        for name in columns or df.columns
    ]
    return (
        nan_to_null(df)
        .agg(array(*column_stats).alias("_cells"))
        .select(inline("_cells"))
    )


def get_distinct_keys(df: DataFrame, key: str = "user_key") -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return df.select(key).filter(col(key).isNotNull()).distinct()


def compute_class_distribution(
    df: DataFrame, label_col: str, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``share`` and ``frequency_rank`` for each non-null class.

    Ties are ranked by ascending class value. If ``weight`` is given, weights are summed instead of counting rows.
    """
    count_expr = count("*") if weight is None else F.sum(weight)
    counts = (
        drop_missing(df, [label_col])
        .groupBy(*by, label_col)
        .agg(count_expr.alias("n_rows"))
        .filter(col("n_rows") > 0)
    )
    rank_window = Window.partitionBy(*by).orderBy(desc("n_rows"), label_col)
    total = F.sum("n_rows").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumns(
        {
            "share": col("n_rows") / total,
            "frequency_rank": row_number().over(rank_window),
        }
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], row_id: str
) -> DataFrame:
    """Return duplicated non-null keys with their row count, number of distinct versions and row ID range."""
    versions = (
        nan_to_null(drop_missing(df, keys))
        .groupBy(*keys, *value_cols)
        .agg(
            count("*").alias("n_rows"),
            F.min(row_id).alias("first_id"),
            F.max(row_id).alias("last_id"),
        )
    )
    key_stats = versions.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
    )
    return key_stats.filter(col("n_rows") > 1)


def reading_status() -> Column:
    """Return the first validation check that a raw reading fails, or ``ok`` if it passes them all.

    The checks are ``no_user``, ``no_date``, ``bad_time``, ``bad_date`` and ``no_hr``, in that order. A date is invalid
    if it is roughly 2,000 years or more from the study, where it cannot be converted to a timestamp.
    """
    return (
        when(col("user_key").isNull(), "no_user")
        .when(col("date").isNull(), "no_date")
        .when(col("time").isNull() | ~is_valid_clock_time("time"), "bad_time")
        .when(~is_valid_day_offset("date"), "bad_date")
        .when(measured("hr").isNull(), "no_hr")
        .otherwise("ok")
    )


def summarise_statuses(readings: DataFrame) -> DataFrame:
    """Count readings, distinct users and duplicates (excluding the first occurrence) per ``status``."""
    versions = (
        nan_to_null(readings)
        .groupBy("status", *READINGS.names)
        .agg(count("*").alias("_copies"))
    )
    return versions.groupBy("status").agg(
        F.sum("_copies").alias("n_rows"),
        count_distinct("user_key").alias("n_users"),
        F.sum(col("_copies") - 1).alias("n_repeats"),
    )


def compute_correlations(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of each feature with each target, or null if either is constant.

    The columns must have no missing values. Features are unpivoted so that the number of aggregate expressions does
    not grow with the number of features.
    """
    feature_values = array(*[col(name).cast("double") for name in features])
    # Append an all-null row so that every feature appears in the result even for empty input. Aggregates ignore it.
    padded = df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    unpivoted = padded.select(
        *targets, posexplode(feature_values).alias("_index", "_value")
    )

    def build_correlation_struct(target: str) -> Column:
        has_variance = (F.min("_value") < F.max("_value")) & (
            F.min(target) < F.max(target)
        )
        pearson = try_divide(
            covar_pop("_value", target), stddev_pop("_value") * stddev_pop(target)
        )
        correlation = when(has_variance, measured(pearson)).alias("correlation")
        return struct(
            lit(target).alias("target"), count(target).alias("n_rows"), correlation
        )

    per_feature = unpivoted.groupBy("_index").agg(
        array(*map(build_correlation_struct, targets)).alias("_targets")
    )
    return per_feature.select(
        lit(list(features))[col("_index")].alias("feature"), inline("_targets")
    )
