"""Event-level evaluation of a model as an alarm system, using runs of consecutive points instead of single samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from sensorframe.functions.clock import microseconds_since
from sensorframe.functions.flags import to_flag
from sensorframe.operators.series import Series
from sensorframe.sources.scratch import materialize

_MICROS_PER_MINUTE = 60_000_000
_RUN_COLUMNS = ("episode", "alarm")


def compute_alarm_metrics(
    predictions: DataFrame, by: Sequence[str], gap_minutes: int = 15
) -> DataFrame:
    """Compute detection and lead time metrics per group of valid predictions. ``by`` must include ``threshold``.

    Predictions are aggregated to one point per user and timestamp, using the maximum ``y`` and score. An episode is a
    run of points with ``y`` = 1, and an alarm is a run with scores above the threshold. A gap longer than
    ``gap_minutes`` ends either run. An episode is detected if it shares a point with an alarm; its lead time is measured
    from the start of the first such alarm to the start of the episode. An alarm overlapping no episode is a false alarm.
    """
    points = materialize(_assign_run_ids(predictions, by, gap_minutes), "points")
    episodes, alarms = (
        points.filter(col(run_col).isNotNull())
        .groupBy("key", run_col)
        .agg(
            F.min("moment").alias(f"{run_col}_start"), F.min(other_col).alias(other_col)
        )
        for run_col, other_col in (_RUN_COLUMNS, _RUN_COLUMNS[::-1])
    )
    lead_minutes = (col("episode_start") - col("alarm_start")) / _MICROS_PER_MINUTE
    episode_alarms = episodes.join(alarms.drop("episode"), ["key", "alarm"], "left")
    facts = [
        episode_alarms.select(
            "key", lit("episode").alias("kind"), lead_minutes.alias("lead")
        ),
        alarms.select(
            "key",
            when(col("episode").isNull(), "false alarm").otherwise("true alarm"),
            lit(None),
        ),
        points.select("key", "day").distinct().select("key", lit("day"), lit(None)),
    ]

    def count_kinds(*kinds: str) -> Column:
        return count_if(col("kind").isin(*kinds))

    grouped = (
        facts[0]
        .union(facts[1])
        .union(facts[2])
        .groupBy(*[col("key")[name].alias(name) for name in by])
    )
    return grouped.agg(
        count_kinds("episode").alias("n_episodes"),
        count_kinds("true alarm", "false alarm").alias("n_alarms"),
        count("lead").alias("n_caught"),
        count_if(col("lead") > 0).alias("n_early"),
        avg("lead").alias("mean_lead_minutes"),
        count_kinds("false alarm").alias("n_false_alarms"),
        (count_kinds("false alarm") / count_kinds("day")).alias("false_alarms_per_day"),
    )


def _assign_run_ids(
    predictions: DataFrame, by: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Assign ``episode`` and ``alarm`` run ids to each point. An id is null if the point is outside such a run."""
    points = predictions.groupBy(struct(*by, "user_key").alias("key"), "anchor_ts").agg(
        (F.max("y") == 1).alias("in_episode"),
        bool_or(col("score") > col("threshold")).alias("in_alarm"),
    )
    points = materialize(
        points.withColumn("moment", microseconds_since("anchor_ts")), "points"
    )

    def flag_run_starts(window: WindowSpec) -> dict[str, Column]:
        within_gap = (
            col("moment") - lag("moment").over(window)
            <= gap_minutes * _MICROS_PER_MINUTE
        )
        continues = {
            run: coalesce(within_gap & lag(f"in_{run}").over(window), lit(False))
            for run in _RUN_COLUMNS
        }
        return {
            f"starts_{run}": to_flag(col(f"in_{run}") & ~continues[run])
            for run in _RUN_COLUMNS
        }

    flagged = Series.of(points, "key", ["moment"]).slide(flag_run_starts, back=1)
    numbered = flagged.running_sums(
        {run: col(f"starts_{run}") for run in _RUN_COLUMNS}
    ).table()
    run_ids = [when(col(f"in_{run}"), col(run)).alias(run) for run in _RUN_COLUMNS]
    return numbered.select(
        "key", "moment", col("anchor_ts").cast("date").alias("day"), *run_ids
    )
