"""Skew-safe window operations over ordered rows per key. Long series are split across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from sensorframe.functions.columns import alias_columns
from sensorframe.operators.skew import running_sums
from sensorframe.session import (
    get_max_group_rows,
    get_shuffle_partitions,
    compute_num_tasks,
)
from sensorframe.sources.scratch import materialize

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

# Many segments per task balance the load, and at this size the overlap between segments still adds under 1% more rows.
_SEGMENT_ROWS = 4096


@dataclass(frozen=True)
class Series:
    """A DataFrame treated as one ordered series per key. Transformations add columns and preserve all rows.

    Create one with ``Series.of``, chain operators with ``pipe`` and get the result with ``table``. All window
    operations in the chain share one shuffle and one sort.
    """

    rows: DataFrame
    key: str
    order: tuple[str, ...]
    given: frozenset[str]
    leading: tuple[str, ...] = field(default=(), kw_only=True)

    @staticmethod
    def of(
        df: DataFrame,
        key: str = "user_key",
        order: Sequence[str] = ("datetime",),
        sizes: DataFrame | None = None,
    ) -> Series:
        """Create a ``Series`` from ``df``. Keys must not be null, and ``order`` must be unique within a key.

        Row counts per key determine which series are segmented and how many partitions are used. Adaptive query
        execution (AQE) would size partitions by their input, which window operations can expand many times over.
        Counting requires an extra scan, so pass each key's ``count`` as ``sizes`` unless ``df`` is cheap to read
        twice (for example, a stored table).
        """
        spark, order, input_cols = df.sparkSession, tuple(order), frozenset(df.columns)
        sizes = df.groupBy(key).count() if sizes is None else sizes
        max_group_rows = get_max_group_rows(spark)
        is_long = col("count") > max_group_rows
        totals = sizes.agg(
            *[F.sum(when(condition, col("count"))) for condition in (~is_long, is_long)]
        ).first()
        n_short, n_long = (total or 0 for total in totals)

        def build_unsegmented(subset: DataFrame) -> Series:
            return Series(
                subset.repartition(compute_num_tasks(spark, n_short), key),
                key,
                order,
                input_cols,
            )

        def build_segmented(subset: DataFrame) -> Series:
            return SegmentedSeries.cut(
                subset,
                key,
                order,
                min(max_group_rows, _SEGMENT_ROWS),
                compute_num_tasks(spark, n_long),
            )

        if not n_long:
            return build_unsegmented(df)
        if not n_short:
            return build_segmented(df)
        long_keys = materialize(sizes.filter(is_long).select(key), "long")
        short_series = build_unsegmented(df.join(long_keys, key, "left_anti"))
        return MixedSeries(
            short_series.rows,
            key,
            order,
            input_cols,
            build_segmented(df.join(long_keys, key, "left_semi")),
        )

    def slide(
        self, build_columns: WindowColumns, back: int = 0, ahead: int = 0
    ) -> Series:
        """Add window columns whose frames span at most ``back`` preceding and ``ahead`` following rows."""
        window = Window.partitionBy(*self.leading, self.key).orderBy(*self.order)
        return replace(self, rows=self.rows.withColumns(build_columns(window)))

    def led_by(self, *names: str) -> Series:
        """Set the leading sort columns for unsegmented series within a partition. They must be constant per key.

        A write partitioned by the first of these columns then avoids re-sorting the widened rows.
        """
        return replace(self, leading=names)

    def with_columns(self, columns: dict[str, Column]) -> Series:
        """Add columns that depend only on the current row."""
        return self.slide(lambda _: columns)

    def numbered(self, name: str) -> Series:
        """Add a 1-based row number within each series."""
        return self.slide(lambda window: {name: row_number().over(window).cast("long")})

    def lookup(self, lookup_df: DataFrame) -> Series:
        """Join a lookup table, which must have exactly one row for every key."""
        return replace(self, rows=self.rows.join(lookup_df, self.key))

    def totals(self, aggregates: dict[str, Column]) -> Series:
        """Add aggregates computed over all rows of each series."""
        frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        return self.slide(
            lambda w: {
                name: expr.over(w.rowsBetween(*frame))
                for name, expr in aggregates.items()
            }
        )

    def running_sums(self, values: dict[str, Column]) -> Series:
        """Add cumulative sums of non-null ``values`` within each series, including the current row."""
        frame = (Window.unboundedPreceding, Window.currentRow)
        return self.slide(
            lambda w: {
                name: F.sum(value).over(w.rowsBetween(*frame))
                for name, value in values.items()
            }
        )

    def pipe(self, operator: Callable[..., Series], *args, **kwargs) -> Series:
        """Call ``operator`` with this series as its first argument."""
        return operator(self, *args, **kwargs)

    def table(self) -> DataFrame:
        """Return the result as a DataFrame, dropping temporary columns (underscore-prefixed and not in the input)."""
        df = self._settled()
        return df.drop(
            *[
                name
                for name in df.columns
                if name.startswith("_") and name not in self.given
            ]
        )

    def _settled(self) -> DataFrame:
        return self.rows


@dataclass(frozen=True)
class SegmentedSeries(Series):
    """Series split into segments of ``size`` rows, each processed as a separate window partition.

    Sliding-window columns are queued and then computed together. Each segment overlaps its neighbours by enough rows
    to cover the queued window frames, so the results match those of the unsegmented series.
    """

    size: int
    tasks: int
    queued: tuple[WindowColumns, ...] = ()
    back: int = 0
    ahead: int = 0

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        key: str,
        order: tuple[str, ...],
        segment_size: int,
        num_partitions: int,
    ) -> SegmentedSeries:
        """Number the rows of each series using range partitioning, and assign them to segments."""
        num_partitions = max(num_partitions, get_shuffle_partitions(df.sparkSession))
        partitioned = df.repartitionByRange(num_partitions, key, *order)
        # Range boundaries are sampled, so materialize the rows to give both downstream branches the same partitioning.
        partitioned = materialize(
            partitioned.withColumn("_range", spark_partition_id()), "ranges"
        )
        numbered = running_sums(
            partitioned, [key], "_range", order, {"_position": lit(1)}
        )
        segmented = numbered.withColumn(
            "_segment", _segment_index(col("_position"), segment_size)
        )
        materialized = materialize(
            segmented.drop("_range", "_position_total"), "segments"
        )
        return cls(
            materialized,
            key,
            order,
            frozenset(df.columns),
            segment_size,
            num_partitions,
        )

    def slide(
        self, build_columns: WindowColumns, back: int = 0, ahead: int = 0
    ) -> Series:
        return replace(
            self,
            queued=(*self.queued, build_columns),
            back=self.back + back,
            ahead=self.ahead + ahead,
        )

    def numbered(self, name: str) -> Series:
        return self.with_columns({name: col("_position")})

    def lookup(self, lookup_df: DataFrame) -> Series:
        join_keys = [self.key, "_segment"]
        segment_lookup = (
            self.rows.select(*join_keys).distinct().join(lookup_df, self.key)
        )
        return self._over(self._settled().join(segment_lookup, join_keys))

    def totals(self, aggregates: dict[str, Column]) -> Series:
        return self.lookup(
            self._settled().groupBy(self.key).agg(*alias_columns(aggregates))
        )

    def running_sums(self, values: dict[str, Column]) -> Series:
        summed = running_sums(
            self._settled(), [self.key], "_segment", self.order, values
        )
        return self._over(summed.drop(*[f"{name}_total" for name in values]))

    def _over(self, df: DataFrame) -> Series:
        return replace(self, rows=df, queued=(), back=0, ahead=0)

    def _settled(self) -> DataFrame:
        if not self.queued:
            return self.rows
        position = col("_position")
        first_segment = _segment_index(
            greatest(position - self.ahead, lit(1)), self.size
        )
        last_segment = _segment_index(position + self.back, self.size)
        replicated = self.rows.withColumn(
            "_host", explode(sequence(first_segment, last_segment))
        )
        # Repartition explicitly, or the planner would skip the shuffle for rows already partitioned by the key alone.
        df = replicated.repartition(self.tasks, self.key, "_host")
        window = Window.partitionBy(self.key, "_host").orderBy(*self.order)
        for build_columns in self.queued:
            df = df.withColumns(build_columns(window))
        return df.filter(col("_host") == col("_segment")).drop("_host")


@dataclass(frozen=True)
class MixedSeries(Series):
    """Unsegmented series in ``rows`` plus segmented ones in ``long``, so only long series incur segmentation costs."""

    long: Series

    def slide(
        self, build_columns: WindowColumns, back: int = 0, ahead: int = 0
    ) -> Series:
        return self._both(lambda series: series.slide(build_columns, back, ahead))

    def numbered(self, name: str) -> Series:
        return self._both(lambda series: series.numbered(name))

    def lookup(self, lookup_df: DataFrame) -> Series:
        return self._both(lambda series: series.lookup(lookup_df))

    def totals(self, aggregates: dict[str, Column]) -> Series:
        return self._both(lambda series: series.totals(aggregates))

    def running_sums(self, values: dict[str, Column]) -> Series:
        return self._both(lambda series: series.running_sums(values))

    def _both(self, transform: Callable[[Series], Series]) -> Series:
        return replace(
            self,
            rows=transform(Series(self.rows, self.key, self.order, self.given)).rows,
            long=transform(self.long),
        )

    def _settled(self) -> DataFrame:
        return self.rows.unionByName(self.long._settled(), allowMissingColumns=True)


def _segment_index(position: Column, segment_size: int) -> Column:
    return floor((position - 1) / segment_size)
