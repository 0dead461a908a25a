"""Data quality audits for joins, labels and samples. Review these before relying on model metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from sensorframe.evaluation.metrics import confusion_aggregates, with_ratio_metrics
from sensorframe.functions.clock import day_key
from sensorframe.operators.cleaning import drop_missing, nan_to_null
from sensorframe.operators.joins import join_labels
from sensorframe.operators.labels import (
    attack_flag,
    get_latest_per_day,
    get_max_label_per_day,
)
from sensorframe.operators.profiling import (
    compute_class_distribution,
    compute_correlations,
)
from sensorframe.operators.resampling import BUCKET_MINUTES
from sensorframe.operators.sequences import select_anchor_rows, add_continuity_checks
from sensorframe.plans.events import detect_heart_rate_events
from sensorframe.plans.inputs import StudyInputs
from sensorframe.schemas import (
    CHANNELS,
    CONTEXT_COLUMNS,
    DAY_KEY,
    FEATURE_KEY,
    FEATURES,
    INT,
    SYMPTOMS,
    build_schema,
)
from sensorframe.sources.tables import create_local_df

_DAY_KEY_COLUMNS = list(DAY_KEY)
# The target's 12-row window ends at the row after the anchor, so it overlaps the last 10 rows of the history.
_TARGET_OVERLAP_ROWS = 10
_OUTLIER_ZSCORE = 3


def _count_rows_per_day(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*DAY_KEY).agg(count("*").alias(name))


def audit_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the heart-rate event, the training target and the questionnaire label.

    Multiplying daily row counts by daily label counts gives the labelled table's counts without materializing it.
    """
    inputs = StudyInputs(spark, data_dir)
    label_counts_df = inputs.labels.groupBy(*DAY_KEY).agg(
        count("*").alias("entries"), F.sum("asthma_attack").alias("attacks")
    )
    feature_counts_df = inputs.features.groupBy(*DAY_KEY).agg(
        count("*").alias("n"),
        F.sum("event_attack").alias("events"),
        F.sum("event_attack_window").alias("targets"),
    )
    weighted_df = feature_counts_df.join(
        label_counts_df, _DAY_KEY_COLUMNS, "left"
    ).selectExpr(
        """stack(6,
            'event_attack', 0, n - events, 'event_attack', 1, events,
            'event_attack_window', 0, n - targets, 'event_attack_window', 1, targets,
            'asthma_attack', 0, n * (entries - attacks), 'asthma_attack', 1, n * attacks
        ) AS (target, value, weight)"""
    )
    return compute_class_distribution(weighted_df, "value", ["target"], col("weight"))


def audit_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched buckets and output rows per user for the environment and label joins."""
    inputs = StudyInputs(spark, data_dir)
    daily_counts_df = (
        _count_rows_per_day(
            inputs.buckets.withColumn("date", day_key("datetime")), "buckets"
        )
        .join(
            _count_rows_per_day(inputs.environment, "contexts"),
            _DAY_KEY_COLUMNS,
            "left",
        )
        .join(
            _count_rows_per_day(inputs.questionnaire, "labels"),
            _DAY_KEY_COLUMNS,
            "left",
        )
    )
    return daily_counts_df.groupBy("user_key").agg(
        F.sum("buckets").alias("n_buckets"),
        expr("sum(if(contexts IS NULL, buckets, 0)) AS n_no_environment"),
        expr("sum(if(labels IS NULL, buckets, 0)) AS n_no_label"),
        expr("sum(buckets * coalesce(contexts, 1)) AS n_feature_rows"),
        expr(
            "sum(buckets * coalesce(contexts, 1) * coalesce(labels, 0)) AS n_labelled_rows"
        ),
    )


def audit_day_key_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate bucket labels joined on day of year against the same-day labels joined on day offset."""
    inputs = StudyInputs(spark, data_dir)
    modes = ("day_of_year", "offset")
    labels_df = get_max_label_per_day(inputs.labels)
    label_name = when(col("asthma_attack") == 1, "attack").otherwise("clear")
    daily_counts_df = inputs.buckets.groupBy(
        "user_key", *[day_key("datetime", mode).alias(mode) for mode in modes]
    ).count()
    for mode in modes:
        lookup_df = labels_df.select(
            "user_key", col("date").alias(mode), label_name.alias(f"by_{mode}")
        )
        daily_counts_df = daily_counts_df.join(lookup_df, ["user_key", mode], "left")
    return (
        daily_counts_df.fillna("none")
        .groupBy(*[f"by_{mode}" for mode in modes])
        .agg(
            F.sum("count").alias("n_buckets"),
            count_distinct("user_key").alias("n_users"),
        )
    )


def audit_missing_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's share of attack labels that are positive only because missing answers default to yes."""
    entries_df = drop_missing(StudyInputs(spark, data_dir).questionnaire, ["user_key"])
    counts_df = entries_df.groupBy("user_key").agg(
        count("*").alias("n_entries"),
        count_if(greatest(*[isnull(name) for name in SYMPTOMS])).alias("n_skipped"),
        F.sum(attack_flag(missing=False)).alias("n_attack_stated"),
        F.sum(attack_flag(missing=True)).alias("n_attack_default"),
    )
    n_assumed = col("n_attack_default") - col("n_attack_stated")
    return counts_df.withColumn(
        "assumed_share", try_divide(n_assumed, "n_attack_default")
    )


def audit_proxy_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-user agreement between days with a heart-rate event and days with reported symptoms."""
    labels_df = get_max_label_per_day(StudyInputs(spark, data_dir).labels)
    events_df = detect_heart_rate_events(spark, data_dir).withColumn(
        "date", day_key("datetime", "offset")
    )
    daily_df = (
        events_df.groupBy(*DAY_KEY)
        .agg(F.max("event_attack").alias("flagged"))
        .join(labels_df, _DAY_KEY_COLUMNS)
    )
    counts_df = daily_df.groupBy("user_key").agg(
        *confusion_aggregates(col("flagged"), col("asthma_attack"))
    )
    return with_ratio_metrics(counts_df, "sensitivity", "specificity")


def compare_lagged_exposures(
    spark: SparkSession, data_dir: str, lags: tuple[int, ...] = (0, 1, 2, 4)
) -> DataFrame:
    """Compare mean weather and air quality between attack and non-attack days at each lag, given in days."""
    inputs = StudyInputs(spark, data_dir)
    exposure_df = get_latest_per_day(
        nan_to_null(inputs.environment.select("env_id", *DAY_KEY, *CONTEXT_COLUMNS)),
        ["env_id"],
    )
    lagged_df = get_max_label_per_day(inputs.labels).withColumn(
        "lag_days", explode(lit(list(lags)))
    )
    joined_df = lagged_df.withColumn("date", col("date") - col("lag_days")).join(
        exposure_df, _DAY_KEY_COLUMNS
    )

    def build_comparison_expr(measure: str) -> Column:
        attack, other = (
            f"if(asthma_attack = {label}, {measure}, NULL)" for label in (1, 0)
        )
        return expr(
            f"struct('{measure}' AS measure, lag_days, count({attack}) AS n_attack, count({other}) AS n_other,"
            f" avg({attack}) AS mean_attack, avg({other}) AS mean_other)"
        )

    # Add a placeholder row per lag so that lags with no join matches still appear in the result.
    placeholders_df = create_local_df(
        spark, [(lag,) for lag in lags], build_schema(lag_days=INT)
    )
    grouped_by_lag = joined_df.unionByName(
        placeholders_df, allowMissingColumns=True
    ).groupBy("lag_days")
    return grouped_by_lag.agg(
        array(*map(build_comparison_expr, CONTEXT_COLUMNS)).alias("measures")
    ).select(inline("measures"))


def audit_sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's samples that contain a wear-time gap or a duplicate bucket, and report the longest span."""
    cohort = StudyInputs(spark, data_dir).cohort
    return (
        select_anchor_rows(add_continuity_checks(cohort.series, BUCKET_MINUTES))
        .groupBy("user_key", "split")
        .agg(
            count("*").alias("n_samples"),
            count_if("has_gap").alias("n_with_gap"),
            count_if("has_repeat").alias("n_with_repeat"),
            count_if(~col("has_gap") & ~col("has_repeat")).alias("n_unbroken"),
            F.max("span_minutes").alias("max_span_minutes"),
        )
    )


def evaluate_history_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a persistence baseline on each split.

    The baseline predicts the target only from events in a sample's own history. A useful model must outperform it.
    """
    baseline_series = StudyInputs(spark, data_dir).cohort.series.slide(
        lambda window: {
            "seen": F.max("event_attack").over(
                window.rowsBetween(-_TARGET_OVERLAP_ROWS, -1)
            )
        },
        back=_TARGET_OVERLAP_ROWS,
    )
    counts_df = (
        select_anchor_rows(baseline_series)
        .groupBy("split")
        .agg(*confusion_aggregates(col("seen"), col("y")))
    )
    return with_ratio_metrics(counts_df, "accuracy", "recall", "f1")


def audit_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the held-out users' features after applying the scalers fitted on the training split.

    Without drift, means are near 0 and standard deviations near 1.
    """
    cohort = StudyInputs(spark, data_dir).cohort
    feature_cols = [*CHANNELS, *CONTEXT_COLUMNS]
    held_out_df = cohort.scaler.apply(cohort.rows.filter(col("split") != "train"))
    return (
        held_out_df.unpivot("split", feature_cols, "column_name", "scaled")
        .groupBy("split", "column_name")
        .agg(
            count("*").alias("n_rows"),
            avg("scaled").alias("scaled_mean"),
            stddev_pop("scaled").alias("scaled_std"),
            count_if(F.abs("scaled") > _OUTLIER_ZSCORE).alias("n_outliers"),
        )
    )


def compute_feature_target_correlations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute each feature's correlation with the heart-rate target and with reported symptoms, over labelled rows."""
    inputs = StudyInputs(spark, data_dir)
    target_cols = ("event_attack_window", "asthma_attack")
    feature_cols = [
        name
        for name in FEATURES.names
        if name not in (*FEATURE_KEY, "date", *target_cols)
    ]
    return compute_correlations(
        join_labels(inputs.features, inputs.labels), feature_cols, target_cols
    )
