"""Join daily tables to sensor rows.

The daily tables grow with the cohort, so there is no broadcast hint; Spark broadcasts them only if they are small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from sensorframe.functions.clock import MINUTES_PER_DAY, day_key
from sensorframe.operators.cleaning import nan_to_null
from sensorframe.operators.resampling import BUCKET_MINUTES
from sensorframe.operators.skew import skew_safe_left_join
from sensorframe.schemas import DAY_KEY

_BUCKETS_PER_DAY = MINUTES_PER_DAY // BUCKET_MINUTES


def join_daily_context(
    buckets: DataFrame, context: DataFrame, day_mode: str = "day_of_year"
) -> DataFrame:
    """Add ``date`` to each bucket and left-join that day's context columns.

    Unmatched buckets get null context values. Duplicate context rows for a day duplicate that day's buckets. Context
    columns whose names collide with bucket columns are prefixed with ``context_``.
    """
    dated_df = buckets.withColumn("date", day_key("datetime", day_mode))
    conflicting_cols = (set(context.columns) & set(dated_df.columns)) - set(DAY_KEY)
    context = nan_to_null(context).withColumnsRenamed(
        {name: f"context_{name}" for name in conflicting_cols}
    )
    return skew_safe_left_join(dated_df, context, DAY_KEY, _BUCKETS_PER_DAY)


def count_rows_after_context_join(
    buckets: DataFrame, context: DataFrame, day_mode: str = "day_of_year"
) -> DataFrame:
    """Compute each user's row ``count`` after ``join_daily_context`` from daily counts, without running that join."""
    daily_counts_df = buckets.groupBy(
        "user_key", day_key("datetime", day_mode).alias("date")
    ).agg(count("*").alias("buckets"))
    joined_df = daily_counts_df.join(
        context.groupBy(*DAY_KEY).agg(count("*").alias("matches")),
        list(DAY_KEY),
        "left",
    )
    return joined_df.groupBy("user_key").agg(
        F.sum(col("buckets") * coalesce("matches", lit(1))).alias("count")
    )


def join_labels(
    df: DataFrame,
    labels: DataFrame,
    on: Sequence[str] = DAY_KEY,
    keep_unlabelled: bool = False,
    label_col: str = "asthma_attack",
) -> DataFrame:
    """Join each row to every label for its day. Unlabelled rows are dropped unless ``keep_unlabelled`` is set."""
    joined_df = skew_safe_left_join(df, labels, on, _BUCKETS_PER_DAY)
    return (
        joined_df if keep_unlabelled else joined_df.filter(col(label_col).isNotNull())
    )
