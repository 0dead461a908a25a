"""Jobs that profile and ingest raw data and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sensorframe.functions.columns import quote_identifier
from sensorframe.operators import profiling, watch_lines
from sensorframe.operators.cleaning import union_with_source_column
from sensorframe.operators.sketches import (
    estimate_active_users,
    approx_quantiles_by_key,
)
from sensorframe.plans.inputs import StudyInputs
from sensorframe.plans.stages import Stages
from sensorframe.schemas import (
    COMBINED_READINGS,
    CONTEXT_COLUMNS,
    DAY_KEY,
    INHALER_COLUMN,
    RAW_TABLES,
    SYMPTOMS,
)
from sensorframe.sources.output import OutputWriter
from sensorframe.sources.tables import read_external_csv


def profile_watch_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the file count and missing value count for each column of the watch exports.

    Also writes each file's columns and first five rows to ``file_heads`` for manual inspection.
    """
    lines_df = StudyInputs(spark, data_dir).lines()
    writer = OutputWriter.at(spark, out_dir)
    writer.parquet("file_heads", watch_lines.file_heads(lines_df))
    profiles_df = writer.parquet(
        "file_columns", watch_lines.profile_file_columns(lines_df).drop("inferred_type")
    )
    return watch_lines.aggregate_column_profiles(profiles_df)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each column in each watch export, to detect schema drift and corrupt columns."""
    return watch_lines.profile_file_columns(StudyInputs(spark, data_dir).lines()).drop(
        "n_rows"
    )


def combine_watch_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge watch exports with varying schemas into one typed, timestamped, sorted table and return the saved rows."""
    return (
        Stages(spark, data_dir, out_dir)
        .exported_readings()
        .select(*COMBINED_READINGS.names)
    )


def import_csv_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import external CSV exports of the readings, environment and questionnaire into typed tables.

    ``out_dir`` can then be used as ``data_dir`` for other jobs. Returns the saved rows with a ``source`` column.
    """
    writer = OutputWriter.at(spark, out_dir)
    paths = {name: f"{data_dir}/{name}.csv" for name in RAW_TABLES}
    tables = {
        name: read_external_csv(spark, paths[name], schema)
        for name, schema in RAW_TABLES.items()
    }
    for name, df in tables.items():
        schema_columns = RAW_TABLES[name].names
        reordered_df = df.select(
            *schema_columns,
            *[
                quote_identifier(c)
                for c in sorted(df.columns)
                if c not in schema_columns
            ],
        )
        tables[name] = writer.parquet(f"{name}.parquet", reordered_df)
    return union_with_source_column("source", tables)


def quarantine_watch_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lines rejected by ``combine_watch_files``, with their source file and rejection reason."""
    parsed_df = watch_lines.parse_lines(StudyInputs(spark, data_dir).lines())
    return OutputWriter.at(spark, out_dir).parquet(
        "quarantine", watch_lines.get_rejected_lines(parsed_df)
    )


def validate_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write raw readings to accepted and quarantine partitions in one pass, and count them by first failed check.

    Readings with a missing heart rate are accepted because their step counts are still usable.
    """
    status_df = StudyInputs(spark, data_dir).readings.withColumn(
        "status", profiling.reading_status()
    )
    destination = when(col("status").isin("ok", "no_hr"), "accepted").otherwise(
        "quarantine"
    )
    validated_df = OutputWriter.at(spark, out_dir).parquet(
        "validated", status_df.withColumn("table", destination), "table"
    )
    return profiling.summarise_statuses(validated_df)


def preview_questionnaire(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the first five raw questionnaire entries and write the column names to a report."""
    questionnaire_df = StudyInputs(spark, data_dir).questionnaire
    OutputWriter.at(spark, out_dir).report(
        "questionnaire_columns", questionnaire_df.columns
    )
    return profiling.preview(questionnaire_df, ["entry_id"])


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of each raw table and the null or NaN count of each column."""
    inputs = StudyInputs(spark, data_dir)
    tables = {
        "watch_readings": inputs.readings,
        "daily_environment": inputs.environment,
        "daily_questionnaire": inputs.questionnaire,
    }
    return union_with_source_column(
        "table_name",
        {name: profiling.count_missing_values(df) for name, df in tables.items()},
    )


def find_duplicate_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user-day keys in the daily tables, which cause fan-out when joined to sensor rows."""
    inputs = StudyInputs(spark, data_dir)
    duplicates = {
        "daily_environment": profiling.find_duplicate_keys(
            inputs.environment, DAY_KEY, CONTEXT_COLUMNS, "env_id"
        ),
        "daily_questionnaire": profiling.find_duplicate_keys(
            inputs.questionnaire, DAY_KEY, [*SYMPTOMS, INHALER_COLUMN], "entry_id"
        ),
    }
    return union_with_source_column("source", duplicates)


def estimate_hr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's resting, typical and peak heart rate as the 5th, 50th and 95th percentiles."""
    quantiles = {"hr_p05": 0.05, "hr_p50": 0.5, "hr_p95": 0.95}
    return approx_quantiles_by_key(
        StudyInputs(spark, data_dir).readings, "user_key", "hr", quantiles
    )


def estimate_active_wearers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users with a heart rate reading per day and per trailing seven-day window."""
    return estimate_active_users(
        StudyInputs(spark, data_dir).readings.dropna(subset=["hr"])
    )
