"""Parquet tables with atomic updates, whose write cost is proportional to the size of the update."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from sensorframe.functions.columns import quote_identifier
from sensorframe.schemas import BOOLEAN, LONG, build_schema
from sensorframe.sources import files
from sensorframe.sources.tables import empty_table

Transform = Callable[[DataFrame], DataFrame]

_MAX_FOLDERS = 16


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class SnapshotTable:
    """A partitioned Parquet table with a commit log, where each update writes a new data folder.

    An update writes its rows and then publishes a small commit file listing the active folders. Readers use the
    latest commit, so a failure at any point leaves the previous snapshot readable. The commit also records the last
    processed input ``position``, and updates at or before that position are skipped, which makes batch retries
    idempotent. Concurrent writers are not supported.

    ``partition`` is a non-null, low-cardinality integer expression, such as a calendar period. ``merge`` combines rows
    from multiple updates and must give the same result however they are grouped. It is applied on read, and when
    compacting the newer folders of a partition that has accumulated too many.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column,
        merge: Transform = _identity,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition.cast("long")
        self._merge = merge
        self._written: set[str] = set()
        commit_files = files.list_names(spark, f"{path}/commits")
        self._version = len(commit_files)
        self._commit = (
            self._load(commit_files[-1])
            if commit_files
            else {"position": None, "folders": []}
        )

    @property
    def position(self) -> int | None:
        """The last committed input position, or None if no update has specified one."""
        return self._commit["position"]

    def has_reached(self, position: int | None) -> bool:
        """Return whether the update at ``position`` has already been committed."""
        return (
            position is not None
            and self.position is not None
            and position <= self.position
        )

    def history(self) -> list[int | None]:
        """Return the input position of each commit, oldest first."""
        return [commit["position"] for commit in self._commits()]

    def superseded(self) -> list[str]:
        """Return the folders no longer referenced by the last two commits, which a retention job may delete.

        A run only cleans up such folders automatically if it wrote them itself.
        """
        snapshots = [set(commit["folders"]) for commit in self._commits()]
        paths = (
            f"{self.path}/{folder}"
            for folder in set().union(*snapshots[:-2]).difference(*snapshots[-2:])
        )
        return sorted(path for path in paths if files.exists(self.spark, path))

    def partitions(self) -> set[int]:
        """Return the partition values in the current snapshot."""
        return set(map(_parse_partition_value, self._commit["folders"]))

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of ``rows``."""
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    def read(
        self,
        partitions: Collection[int] | None = None,
        key_filter: Transform = _identity,
    ) -> DataFrame:
        """Read the given partitions (default: all) of the current snapshot. The result survives one more update.

        ``key_filter`` filters on key columns before the merge, so that only matching rows are shuffled.
        """
        folders = [
            f
            for f in self._commit["folders"]
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        return self._merge(key_filter(self._scan(folders))).select(
            *map(quote_identifier, self.schema.names)
        )

    def append(self, rows: DataFrame, position: int | None = None) -> None:
        """Append ``rows`` and compact partitions as needed, unless ``position`` is already committed."""
        if not self.has_reached(position):
            folders_to_compact = list(self._crowded_folders())
            rows = rows.select(*map(quote_identifier, self.schema.names))
            rows = (
                self._merge(self._scan(folders_to_compact).unionByName(rows))
                if folders_to_compact
                else rows
            )
            self._publish(self._write(rows), folders_to_compact, position)

    def add_partition(self, number: int, rows: DataFrame) -> None:
        """Append ``rows`` as a single table partition, without shuffling or sorting."""
        folder = f"{self._new_folder()}/partition={number}"
        self._typed(rows).write.parquet(f"{self.path}/{folder}")
        self._publish([folder], [], None)

    def rewrite(self, partitions: Collection[int], rows: DataFrame) -> None:
        """Truncate ``partitions`` and append ``rows`` in a single commit."""
        self._publish(
            self._write(rows),
            [
                f
                for f in self._commit["folders"]
                if _parse_partition_value(f) in partitions
            ],
            None,
        )

    def _crowded_folders(self) -> Iterator[str]:
        """Yield the folders to compact in each partition that has reached the folder limit.

        Folders are taken newest first. After a minimum count, selection stops at the first folder that is larger than
        all newer ones combined.
        """
        by_partition = defaultdict(list)
        for folder in reversed(self._commit["folders"]):
            by_partition[_parse_partition_value(folder)].append(folder)
        for folders in (
            folders for folders in by_partition.values() if len(folders) >= _MAX_FOLDERS
        ):
            total_size = 0
            for index, folder in enumerate(folders):
                size = files.size(self.spark, f"{self.path}/{folder}")
                if index >= _MAX_FOLDERS // 2 and size > total_size:
                    break
                total_size += size
                yield folder

    def _publish(
        self, added: list[str], replaced: Collection[str], position: int | None
    ) -> None:
        previous = self._commit["folders"]
        retained = [folder for folder in previous if folder not in replaced]
        commit = {
            "position": self.position if position is None else position,
            "folders": retained + added,
        }
        files.write_json_atomic(
            self.spark, f"{self.path}/commits/{self._version:012d}.json", commit
        )
        self._version, self._commit = self._version + 1, commit
        self._expire(still_read=set(previous))
        self._written.update(added)

    def _load(self, name: str) -> dict:
        return files.read_json(self.spark, f"{self.path}/commits/{name}")

    def _commits(self) -> Iterator[dict]:
        return map(self._load, files.list_names(self.spark, f"{self.path}/commits"))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )

    def _new_folder(self) -> str:
        return f"data/{self._version:012d}-{uuid.uuid4().hex}"

    def _typed(self, rows: DataFrame) -> DataFrame:
        casts = [
            f"CAST({quote_identifier(f.name)} AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
            for f in self.schema
        ]
        return rows.selectExpr(*casts)

    def _write(self, rows: DataFrame) -> list[str]:
        folder = self._new_folder()
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalanced_df = (
            self._typed(rows)
            .withColumn("partition", self.partition)
            .hint("rebalance", col("partition"))
        )
        # Sorting by the leading column lets filtered reads skip most Parquet pages.
        sorted_df = rebalanced_df.sortWithinPartitions(
            "partition", quote_identifier(self.schema.names[0])
        )
        sorted_df.write.partitionBy("partition").parquet(f"{self.path}/{folder}")
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{folder}")
        ]

    def _expire(self, still_read: set[str]) -> None:
        """Delete folders written by this instance that the last two commits no longer reference."""
        for folder in self._written - still_read:
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, f"{self.path}/{folder}"
            )
            fs.delete(hadoop_path, True)
        self._written &= still_read


class UpsertTable(SnapshotTable):
    """A merge-on-read table whose updates replace all rows for a key. ``keys`` must determine the partition.

    Each update appends its rows plus one tombstone per key. A tombstone hides older rows with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column,
        keys: Sequence[str],
    ):
        super().__init__(
            spark,
            path,
            build_schema(schema, _version=LONG, _is_mark=BOOLEAN),
            partition,
            self._drop_hidden,
        )
        self.keys = list(keys)

    def read(
        self,
        partitions: Collection[int] | None = None,
        key_filter: Transform = _identity,
    ) -> DataFrame:
        return (
            super()
            .read(partitions, key_filter)
            .filter("_is_mark IS NULL")
            .drop("_version", "_is_mark")
        )

    def replace(
        self, scope: DataFrame, rows: DataFrame, position: int | None = None
    ) -> None:
        """Delete existing rows whose non-null keys appear in ``scope``, and insert ``rows``."""
        tombstones = (
            scope.select(*self.keys).distinct().withColumn("_is_mark", lit(True))
        )
        changes = rows.unionByName(tombstones, allowMissingColumns=True)
        self.append(changes.withColumn("_version", lit(self._version)), position)

    def upsert(self, rows: DataFrame, position: int | None = None) -> None:
        """Insert ``rows``, replacing any existing rows with the same keys."""
        self.replace(rows, rows, position)

    def _drop_hidden(self, rows: DataFrame) -> DataFrame:
        tombstones = (
            rows.filter("_is_mark").select(*self.keys, "_version").alias("mark")
        )
        key_conditions = [col(f"row.{key}") == col(f"mark.{key}") for key in self.keys]
        is_newer = col("mark._version") > coalesce("row._version", lit(-1))
        return rows.alias("row").join(
            tombstones, [*key_conditions, is_newer], "left_anti"
        )


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
