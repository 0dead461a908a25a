"""Data preparation stages of a study, each persisted as a table and built from its upstream tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import quote_identifier
from sensorframe.operators import watch_lines
from sensorframe.operators.balance import count_classes
from sensorframe.operators.cleaning import sort_by_key_and_time
from sensorframe.operators.cohort import Cohort, validate_design
from sensorframe.operators.features import create_feature_table
from sensorframe.operators.joins import join_labels
from sensorframe.operators.labels import get_max_label_per_day
from sensorframe.operators.resampling import (
    aggregate_sensor_buckets,
    to_timestamped_readings,
)
from sensorframe.operators.scaling import Scaler
from sensorframe.operators.splits import validate_disjoint_splits
from sensorframe.plans.inputs import StudyInputs
from sensorframe.schemas import DAY_KEY, FEATURE_KEY, STUDY_DESIGN, SampleDesign
from sensorframe.sources.csv_tables import write_compressed_csv, write_csv
from sensorframe.sources.output import OutputWriter, collect_records
from sensorframe.sources.scratch import materialize, scratch_scope
from sensorframe.sources.stores import SampleStore
from sensorframe.sources.tables import table_exists

SYMPTOM_TARGET = "asthma_attack"

_PREFIXES = {"day_of_year": "", "offset": "same_day_"}


@dataclass(frozen=True)
class StageTable:
    """A stage's Parquet table. ``edition`` is a version identifier that changes on every rewrite."""

    out: OutputWriter
    name: str
    edition: str
    compresses_export: bool = False

    @cached_property
    def rows(self) -> DataFrame:
        """The persisted table as a DataFrame."""
        return self.out.spark.read.parquet(self.out.path(f"{self.name}.parquet"))

    def exported(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Write the stage's CSV export for external tools if it is missing or stale, and return the Parquet table."""
        write = write_compressed_csv if self.compresses_export else write_csv
        self.out.once(
            self.name,
            lambda: write(transform(self.rows), self.out.path(self.name)),
            self.edition,
        )
        return self.rows


@dataclass(frozen=True)
class StageSamples(SampleStore):
    """Persisted samples with the design and scaler used to generate them."""

    design: SampleDesign
    scaler_path: str
    edition: str

    @cached_property
    def scaler(self) -> Scaler:
        """The saved scaler, fitted on the training users' rows."""
        return Scaler.load(self.spark, self.scaler_path)


class Stages:
    """The stage tables in ``out_dir``. Accessing one builds it and its upstream tables only if missing or stale.

    A table is stale once one of its raw input files has changed or an upstream table has been rebuilt.
    Buckets come from the watch exports if ``from_exports`` is set or the study has no ``watch_readings``. Tables
    joined using ``day_mode="offset"`` are stored separately with the prefix ``same_day_``. Their CSV exports are
    compressed because their many numeric values take five times the space as text.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        day_mode: str = "day_of_year",
        from_exports: bool = False,
    ) -> None:
        if day_mode not in _PREFIXES:
            raise ValueError(
                f"day_mode must be one of {list(_PREFIXES)}, not {day_mode!r}"
            )
        self.inputs = StudyInputs(spark, data_dir)
        self.out = OutputWriter.at(spark, out_dir)
        self.day_mode = day_mode
        self.prefix = _PREFIXES[day_mode]
        self._needs_exports = from_exports
        self._from_exports = from_exports or not table_exists(
            spark, data_dir, "watch_readings"
        )

    @cached_property
    def readings(self) -> StageTable:
        """The valid readings parsed from the watch exports."""

        def build() -> DataFrame:
            lines_df = self.inputs.export_lines()
            header_names = watch_lines.collect_header_names(lines_df)
            if self._needs_exports and (header_names or not lines_df.isEmpty()):
                watch_lines.validate_required_columns(header_names)
            return watch_lines.get_valid_readings(
                watch_lines.parse_lines(lines_df),
                watch_lines.extra_column_exprs(header_names),
            )

        return self._table("readings", build, [self.inputs.state_of("watch_files")])

    def exported_readings(self) -> DataFrame:
        """Return the readings after updating their CSV export, which is sorted by user and time."""
        return self.readings.exported(sort_by_key_and_time)

    @cached_property
    def buckets(self) -> StageTable:
        """The sensor readings aggregated into 15-minute buckets."""
        source_version = (
            self.readings.edition
            if self._from_exports
            else self.inputs.state_of("watch_readings")
        )

        def build() -> DataFrame:
            return aggregate_sensor_buckets(
                to_timestamped_readings(
                    self.readings.rows if self._from_exports else self.inputs.readings
                )
            )

        return self._table("buckets", build, [source_version])

    @cached_property
    def labels(self) -> StageTable:
        """The label of every questionnaire entry."""
        return self._table(
            "labels",
            lambda: self.inputs.labels,
            [self.inputs.state_of("daily_questionnaire")],
        )

    @cached_property
    def features(self) -> StageTable:
        """The feature table. Building it also writes a report of its shape and target class distribution."""

        def build() -> DataFrame:
            return create_feature_table(
                self.buckets.rows, self.inputs.environment, self.day_mode
            )

        def build_report(stored_df: DataFrame) -> Mapping:
            class_counts = count_classes(stored_df, "event_attack_window")
            class_proportions = {
                label: count / sum(class_counts)
                for label, count in enumerate(class_counts)
                if count
            }
            return {
                "n_rows": sum(class_counts),
                "n_columns": len(stored_df.columns),
                "event_attack_window": class_proportions,
            }

        source_versions = [
            self.inputs.state_of("daily_environment"),
            self.buckets.edition,
        ]
        return self._table(
            f"{self.prefix}features", build, source_versions, build_report
        )

    @cached_property
    def labelled(self) -> StageTable:
        """The features joined to daily labels, one row per match. Building it also reports dropped unlabelled rows."""
        features, labels = self.features, self.labels

        def build() -> DataFrame:
            columns = [*features.rows.columns, "entry_id", SYMPTOM_TARGET]
            return join_labels(features.rows, labels.rows).select(
                *map(quote_identifier, columns)
            )

        def build_report(stored_df: DataFrame) -> Mapping:
            unlabelled_days_df = (
                features.rows.groupBy(*DAY_KEY)
                .count()
                .join(labels.rows, list(DAY_KEY), "left_anti")
            )
            n_missing = unlabelled_days_df.agg(F.sum("count")).first()[0] or 0
            class_counts = {
                label: count
                for label, count in enumerate(count_classes(stored_df, SYMPTOM_TARGET))
                if count
            }
            before_drop = {
                "n_rows": sum(class_counts.values()) + n_missing,
                "n_missing_labels": n_missing,
            }
            after_drop = {"n_rows": sum(class_counts.values()), "n_missing_labels": 0}
            return {
                "before_drop": before_drop,
                "after_drop": after_drop,
                SYMPTOM_TARGET: class_counts,
            }

        return self._table(
            f"{self.prefix}labelled",
            build,
            [features.edition, labels.edition],
            build_report,
        )

    def cohort(self, design: SampleDesign = STUDY_DESIGN) -> Cohort:
        """Build a cohort from the stored features. The symptom target is the maximum label per user and day, or null."""
        features_df = self.features.rows
        if design.target != SYMPTOM_TARGET:
            validate_design(features_df, design)
            return Cohort(features_df, design)
        validate_design(features_df, replace(design, target=STUDY_DESIGN.target))
        labelled_df = features_df.join(
            materialize(get_max_label_per_day(self.labels.rows), "labels"),
            list(DAY_KEY),
            "left",
        )
        return Cohort(
            materialize(
                labelled_df.select(*FEATURE_KEY, *design.inputs, design.target),
                "features",
            ),
            design,
        )

    def samples(
        self, design: SampleDesign = STUDY_DESIGN, name: str | None = None
    ) -> StageSamples:
        """Return scaled samples, persisted as ``<name>samples`` along with ``<name>scalers`` and a split report.

        The default name is specific to the design, so samples of different designs never overwrite each other.
        """
        name = f"{self.prefix}{design.label}" if name is None else name
        store = SampleStore(self.out.spark, self.out.path(f"{name}samples"))
        scaler_path = self.out.path(f"{name}scalers")

        def write() -> None:
            with scratch_scope(self.out.spark):
                cohort = self.cohort(design)
                validate_disjoint_splits(cohort.assignment)
                cohort.scaler.save(self.out.spark, scaler_path)
                store.save(cohort.samples())
                self.out.report(
                    f"{name}splits", collect_records(cohort.summary(store.load()))
                )

        source_versions = [
            self.features.edition,
            self.labels.edition if design.target == SYMPTOM_TARGET else None,
        ]
        version = self.out.once(f"{name}samples", write, design, *source_versions)
        return StageSamples(store.spark, store.path, design, scaler_path, version)

    def _table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        source_versions: list,
        build_report: Callable[..., Mapping] | None = None,
    ) -> StageTable:
        def write() -> None:
            with scratch_scope(self.out.spark):
                stored_df = self.out.parquet(f"{name}.parquet", build())
            if build_report:
                self.out.report(name, build_report(stored_df))

        version = self.out.once(f"{name}.parquet", write, *source_versions)
        return StageTable(
            self.out,
            name,
            version,
            compresses_export=name.startswith(_PREFIXES["offset"]),
        )
