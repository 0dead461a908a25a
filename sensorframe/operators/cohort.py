"""Build scaled training samples from a stored feature table."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from sensorframe.functions.columns import to_column
from sensorframe.operators.scaling import IDENTITY_SCALER, Scaler, fit_scaler
from sensorframe.operators.sequences import (
    select_anchor_rows,
    make_sequences,
    summarise_splits,
)
from sensorframe.operators.series import Series
from sensorframe.operators.splits import filter_by_split, assign_splits
from sensorframe.schemas import FEATURE_ORDER, SAMPLE_KEY, STUDY_DESIGN, SampleDesign
from sensorframe.sources.scratch import materialize


def validate_design(features: DataFrame, design: SampleDesign) -> None:
    """Raise ValueError if a design column is missing or non-numeric in ``features``, or if the target is not binary."""
    numeric_cols = {
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    }
    if invalid_cols := [
        name for name in (*design.inputs, design.target) if name not in numeric_cols
    ]:
        raise ValueError(
            f"The feature table has no numeric columns called: {', '.join(invalid_cols)}"
        )
    if not features.filter(~to_column(design.target).isin(0, 1)).isEmpty():
        raise ValueError(f"The target {design.target} holds values other than 0 and 1")


class Cohort:
    """A stored feature table split by user into train, val and test. Properties are computed lazily and cached."""

    def __init__(
        self, features: DataFrame, design: SampleDesign = STUDY_DESIGN
    ) -> None:
        self.features, self.design = features, design

    @cached_property
    def sizes(self) -> DataFrame:
        """The ``count`` of feature rows per user."""
        return materialize(self.features.groupBy("user_key").count(), "sizes")

    @cached_property
    def assignment(self) -> DataFrame:
        """Each user's shuffled ``position`` and assigned ``split``."""
        return materialize(assign_splits(self.sizes), "splits")

    @cached_property
    def scaler(self) -> Scaler:
        """The scaler fitted on the training split."""
        train_df = filter_by_split(self.features, self.assignment, "train")
        return fit_scaler(train_df, self.design.inputs, self.design.context)

    @cached_property
    def _splits(self) -> DataFrame:
        # The scaler cannot be fitted without training users, so all splits are empty in that case.
        splits_df = self.assignment.select("user_key", "split")
        return (
            splits_df.limit(0)
            if splits_df.filter(col("split") == "train").isEmpty()
            else splits_df
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The unscaled feature rows joined with each user's ``split``."""
        return self.features.join(self._splits, "user_key")

    @cached_property
    def series(self) -> Series:
        """The unscaled feature rows and their ``split``, as a time series per user."""
        return Series.of(self.features, order=FEATURE_ORDER, sizes=self.sizes).lookup(
            self._splits
        )

    def sample_keys(self) -> DataFrame:
        """Return each sample's key, split and target without building its feature arrays."""
        anchors_df = select_anchor_rows(
            self.series, self.design.target, self.design.steps, self.design.shift
        )
        return anchors_df.filter(col("y").isNotNull()).select(*SAMPLE_KEY, "split", "y")

    def samples(
        self,
        scaler: Scaler | None = None,
        per_user: DataFrame | None = None,
        shift: int | None = None,
    ) -> DataFrame:
        """Return the samples with a non-null target, scaled by ``scaler`` or, by default, the training statistics.

        ``per_user`` must have one row per user. Its columns are joined before the feature arrays are built.
        ``shift`` overrides the design's shift and adds ``target_ts``, the timestamp of the target row.
        """
        design = self.design
        series = self.series.led_by("split")
        passthrough_cols = ["split"]
        if shift is not None:
            design = replace(design, shift=shift)
            passthrough_cols = [*passthrough_cols, "target_ts"]
        if per_user is not None:
            user_cols = per_user.drop("user_key").columns
            series = series.lookup(per_user).led_by(*user_cols)
            passthrough_cols = passthrough_cols + user_cols
        # Copy the unscaled target to y, since the target may also be an input feature.
        scaled_series = series.with_columns(
            {
                "y": to_column(design.target).cast("int"),
                **(scaler or self.scaler).columns(),
            }
        )
        samples_df = make_sequences(
            scaled_series,
            design.channels,
            design.context,
            "y",
            design.steps,
            design.shift,
            passthrough_cols,
        )
        return samples_df.filter(col("y").isNotNull())

    def summary(self, samples: DataFrame | None = None) -> DataFrame:
        """Run ``summarise_splits`` on stored ``samples``, or on newly generated ones if none are given."""
        return summarise_splits(
            self.assignment,
            self.sizes,
            self.samples(IDENTITY_SCALER) if samples is None else samples,
        )
