"""Write a job's tables and reports to its output directory."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorframe.sources import files
from sensorframe.sources.csv_tables import write_and_reload_csv
from sensorframe.sources.scratch import create_scratch_dir

logger = logging.getLogger("sensorframe")


@dataclass(frozen=True)
class OutputWriter:
    """Writes named tables and reports under one directory, overwriting any output with the same name."""

    spark: SparkSession
    folder: str

    @staticmethod
    def at(spark: SparkSession, folder: str | None = None) -> OutputWriter:
        """Create a writer for ``folder``, defaulting to a new scratch directory."""
        return OutputWriter(
            spark, str(folder) if folder else create_scratch_dir(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the table or subdirectory ``name``."""
        return f"{self.folder}/{name}"

    def within(self, name: str) -> OutputWriter:
        """Return a writer for the subdirectory ``name``."""
        return OutputWriter(self.spark, self.path(name))

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a CSV table and return the reloaded DataFrame."""
        return write_and_reload_csv(df, self.path(name))

    def parquet(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return the reloaded DataFrame."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def once(
        self, name: str, write_fn: Callable[[], object], *dependencies: object
    ) -> str:
        """Call ``write_fn`` to populate directory ``name``, unless already completed with the same ``dependencies``.

        Returns the output's version ID. Dependencies are settings, file listings of raw tables, and version IDs of
        upstream outputs. The ID changes on every write, which invalidates all downstream outputs. The completion
        marker is written last, inside the directory, so partial or deleted output is never treated as complete.
        """
        marker_path = self.path(f"{name}/_FINISHED")
        cache_key = repr(dependencies)
        if files.exists(self.spark, marker_path):
            version, _, stored_key = (
                files.read_bytes(self.spark, marker_path).decode().partition("\n")
            )
            if stored_key == cache_key:
                logger.info("%s is up to date", name)
                return version
        self.retract(name)
        write_fn()
        version = uuid.uuid4().hex
        files.write_bytes(self.spark, marker_path, f"{version}\n{cache_key}".encode())
        return version

    def retract(self, name: str) -> None:
        """Invalidate any completion marker that ``once`` wrote in directory ``name``, before rewriting its contents."""
        if files.exists(self.spark, marker_path := self.path(f"{name}/_FINISHED")):
            files.write_bytes(self.spark, marker_path, b"being redone")

    def report(self, name: str, metrics: Mapping | list) -> None:
        """Log a small set of metrics and write them to ``reports/<name>.json``."""
        logger.info("%s: %s", name, metrics)
        files.write_json(self.spark, self.path(f"reports/{name}.json"), metrics)


def collect_records(summary_df: DataFrame) -> list[dict]:
    """Collect a fixed-size summary, such as one row per split, as dictionaries for a report."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]
