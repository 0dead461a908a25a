"""Build sliding-window training samples from time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    lit,
)

from sensorframe.operators.scaling import Scaler
from sensorframe.operators.series import Series
from sensorframe.schemas import (
    CHANNELS,
    CONTEXT_COLUMNS,
    HISTORY_STEPS,
    SPLITS,
    STRING,
    build_schema,
)
from sensorframe.sources.tables import create_local_df


def select_anchor_rows(
    series: Series,
    target: str = "event_attack_window",
    steps: int = HISTORY_STEPS,
    horizon: int = 1,
) -> DataFrame:
    """Select rows with at least ``steps`` preceding and ``horizon`` following rows, regardless of time gaps.

    Adds ``anchor_no`` and ``anchor_ts``, the row's position in its series and its timestamp, as well as ``y`` and
    ``target_ts``, the ``target`` value and timestamp ``horizon`` rows ahead.
    """

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        sources = {"y": target, "target_ts": series.order[0], "last_no": "anchor_no"}
        return {
            name: lead(source, horizon).over(window) for name, source in sources.items()
        }

    df = series.numbered("anchor_no").slide(build_lead_columns, ahead=horizon).table()
    anchors = df.filter((col("anchor_no") > steps) & col("last_no").isNotNull())
    return anchors.withColumn("anchor_ts", col(series.order[0])).drop("last_no")


def add_sequence_inputs(
    series: Series,
    channels: Sequence[str] = CHANNELS,
    context: Sequence[str] = CONTEXT_COLUMNS,
    steps: int = HISTORY_STEPS,
) -> Series:
    """Add ``x_time`` (channels of up to ``steps`` preceding rows, oldest first) and ``x_env`` (current context)."""
    history = collect_list("_step")
    with_arrays = series.with_columns(
        {"_step": array(*channels), "x_env": array(*context)}
    )
    return with_arrays.slide(
        lambda window: {"x_time": history.over(window.rowsBetween(-steps, -1))},
        back=steps,
    )


def make_sequences(
    series: Series,
    channels: Sequence[str] = CHANNELS,
    context: Sequence[str] = CONTEXT_COLUMNS,
    target: str = "event_attack_window",
    steps: int = HISTORY_STEPS,
    horizon: int = 1,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one sample per anchor row, with its history, context, target and ``passthrough_cols``.

    Each value is replicated ``steps`` times, but only after the shuffle. Avoid shuffling the samples again.
    """
    samples = select_anchor_rows(
        add_sequence_inputs(series, channels, context, steps), target, steps, horizon
    )
    return samples.select(
        series.key, "anchor_no", "anchor_ts", *passthrough_cols, "x_time", "x_env", "y"
    )


def scale_samples(
    samples: DataFrame,
    scaler: Scaler,
    channels: Sequence[str] = CHANNELS,
    context: Sequence[str] = CONTEXT_COLUMNS,
) -> DataFrame:
    """Standardise samples built from unscaled data, so the same samples can be reused with different scalers."""

    def build_scaling_sql(array_col: str, names: Sequence[str]) -> str:
        stats = [
            (scaler.mean.get(name, 0.0), scaler.scale.get(name, 1.0)) for name in names
        ]
        terms = [
            f"({array_col}[{i}] - double('{mean}')) / double('{scale}')"
            for i, (mean, scale) in enumerate(stats)
        ]
        return f"array({', '.join(terms)})"

    history_sql = f"transform(x_time, step -> {build_scaling_sql('step', channels)})"
    return samples.withColumns(
        {
            "x_time": expr(history_sql),
            "x_env": expr(build_scaling_sql("x_env", context)),
        }
    )


def add_continuity_checks(
    series: Series, minutes: int, steps: int = HISTORY_STEPS, horizon: int = 1
) -> Series:
    """Add continuity checks for the sample anchored at each row, covering its oldest step through its target.

    ``has_gap``: two consecutive rows are more than ``minutes`` apart.
    ``has_repeat``: two consecutive rows have the same timestamp.
    ``span_minutes``: the elapsed time between the first and last rows.
    """
    timestamp = col(series.order[0])

    def minutes_between(start: Column, end: Column) -> Column:
        return (end - start).cast("interval minute").cast("long")

    def build_continuity_columns(window: WindowSpec) -> dict[str, Column]:
        sample_window = window.rowsBetween(1 - steps, horizon)
        return {
            "has_gap": F.max("_pause").over(sample_window) > minutes,
            "has_repeat": F.min("_pause").over(sample_window) == 0,
            "span_minutes": minutes_between(
                lag(timestamp, steps).over(window),
                lead(timestamp, horizon).over(window),
            ),
        }

    with_gaps = series.slide(
        lambda window: {
            "_pause": minutes_between(lag(timestamp).over(window), timestamp)
        },
        back=1,
    )
    return with_gaps.slide(build_continuity_columns, back=steps, ahead=horizon)


def summarise_splits(
    assignment: DataFrame, sizes: DataFrame, samples: DataFrame
) -> DataFrame:
    """Summarise the user, feature row and sample counts, positive rate and sample shape of each split.

    Always returns three rows. ``sizes`` holds each user's row ``count``. All samples are complete, so the shape is
    read from the first one.
    """
    dimensions = {
        "n_steps": "size(x_time)",
        "n_channels": "size(x_time[0])",
        "n_context": "size(x_env)",
    }
    dimension_sizes = samples.selectExpr(*dimensions.values()).first() or [None] * len(
        dimensions
    )
    shape = {
        name: lit(size).cast("int")
        for name, size in zip(dimensions, dimension_sizes, strict=True)
    }
    users = assignment.join(sizes, "user_key", "left")
    user_stats = users.groupBy("split").agg(
        count("*").alias("n_users"), F.sum("count").alias("n_rows")
    )
    sample_stats = samples.groupBy("split").agg(
        count("*").alias("n_samples"), avg("y").alias("positive_rate")
    )
    splits = create_local_df(
        samples.sparkSession, [(name,) for name in SPLITS], build_schema(split=STRING)
    )
    summary = splits.join(user_stats, "split", "left").join(
        sample_stats.withColumns(shape), "split", "left"
    )
    return summary.fillna(0, ["n_users", "n_rows", "n_samples"])
