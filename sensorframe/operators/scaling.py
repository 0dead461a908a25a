"""Feature standardisation using statistics fitted on the training data only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, posexplode, stddev_pop, when

from sensorframe.functions.columns import to_column, quote_identifier
from sensorframe.schemas import CHANNELS, CONTEXT_COLUMNS, SCALER_STATISTICS
from sensorframe.sources.tables import create_local_df


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler: per-column mean and scale, the training row count and the ``context`` column names."""

    mean: Mapping[str, float]
    scale: Mapping[str, float]
    n_rows: int | None = None
    context: Sequence[str] = field(default=CONTEXT_COLUMNS, compare=False)

    def columns(self) -> dict[str, Column]:
        """Return the expression ``(x - mean) / scale`` for each fitted column, keyed by column name."""
        return {
            name: (to_column(name) - mean) / self.scale[name]
            for name, mean in self.mean.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its standardised value."""
        return df.withColumns(self.columns())

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row of statistics per column, labelled ``env`` for context columns and ``time`` otherwise."""
        rows = [
            (
                name,
                "env" if name in self.context else "time",
                self.n_rows,
                self.mean[name],
                self.scale[name],
            )
            for name in self.mean
        ]
        return create_local_df(spark, rows, SCALER_STATISTICS)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaler statistics to ``path`` as Parquet, overwriting any existing data."""
        self.table(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Scaler:
        """Load a scaler written to ``path`` by ``save``."""
        rows = read_scaler_statistics(spark, path).collect()
        means, scales = (
            {row.column_name: row[statistic] for row in rows}
            for statistic in ("mean", "scale")
        )
        context = [row.column_name for row in rows if row.scaler == "env"]
        return Scaler(means, scales, rows[0].n_rows if rows else 0, context)


IDENTITY_SCALER = Scaler({}, {})


def read_scaler_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved scaler's statistics as a DataFrame."""
    return spark.read.schema(SCALER_STATISTICS).parquet(path)


def fit_scaler(
    train_df: DataFrame,
    columns: Sequence[str] = CHANNELS + CONTEXT_COLUMNS,
    context: Sequence[str] = CONTEXT_COLUMNS,
) -> Scaler:
    """Fit each column's mean and population standard deviation in one pass. Empty input yields an empty scaler.

    Constant columns get a scale of 1. They are detected by comparing min and max, because floating-point error can
    make their standard deviation non-zero.
    """
    unpivoted = train_df.select(
        posexplode(array(*map(quote_identifier, columns)).cast("array<double>")).alias(
            "index", "value"
        )
    )
    stddev_expr = when(F.min("value") < F.max("value"), stddev_pop("value"))
    stats = sorted(
        unpivoted.groupBy("index")
        .agg(F.count("*"), avg("value"), stddev_expr)
        .collect()
    )
    means = {columns[index]: mean for index, _, mean, _ in stats}
    scales = {columns[index]: stddev or 1.0 for index, _, _, stddev in stats}
    return Scaler(
        means, scales, max((count for _, count, _, _ in stats), default=0), context
    )
