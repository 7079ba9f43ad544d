"""Fault-tolerant Parquet tables with idempotent micro-batch writes.

Each batch has its own directory, which is committed once Spark writes its ``_SUCCESS`` marker. A replayed
batch overwrites an uncommitted directory and skips a committed one, so no row is lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exitcast.runtime import collect_at_most, create_local_df
from exitcast.sources.storage import (
    list_committed_folders,
    is_file,
    literal,
    matching_paths,
    write_output,
)

# A merge-on-read table is compacted into a new snapshot after this many batches, which bounds read cost.
BATCHES_PER_SNAPSHOT = 32
# The batch id of the snapshot that holds a table's initial rows.
INITIAL_BATCH_ID = -1
MAX_PERIODS = 100_000


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table, read as the union of its committed batches."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids, oldest first."""
        return sorted(
            int(name.removeprefix("batch="))
            for name in list_committed_folders(self.spark, self.path)
        )

    def append(
        self, df: DataFrame, batch_id: int, partition_by: str | None = None
    ) -> None:
        """Write a batch unless it is already committed."""
        if not is_file(self.spark, f"{self.folder(batch_id)}/_SUCCESS"):
            write_output(
                df,
                self.folder(batch_id),
                partial(DataFrameWriter.parquet, partitionBy=partition_by),
            )

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        folders = map(self.folder, self.batch_ids() if batch_ids is None else batch_ids)
        return _read_folders(self.spark, folders, self.schema)


def _read_folders(
    spark: SparkSession, folders: Iterable[str], schema: StructType | str
) -> DataFrame:
    paths = list(map(literal, folders))
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


@dataclass(frozen=True)
class DeduplicatedFeed:
    """A stored feed, partitioned by integer ``period`` and deduplicated however late duplicates arrive.

    Duplicates share their ``key`` and period, so a batch is checked only against the partitions for its
    own periods. The query needs no state store, and no watermark that would drop late rows. Every
    ``BATCHES_PER_SNAPSHOT`` batches are compacted into one to limit the number of small files read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str

    def _table(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.path}/{name}", self.schema)

    def _folders(self, batch_glob: str, periods: Iterable[int] | None) -> list[str]:
        partition_glob = (
            "*" if periods is None else "{" + ",".join(map(str, periods)) + "}"
        )
        return matching_paths(
            self.spark, self.path, f"{batch_glob}/part={partition_glob}"
        )

    def _folders_before(
        self, batch_id: int, periods: Iterable[int] | None
    ) -> list[str]:
        compacted_ids = range(BATCHES_PER_SNAPSHOT - 1, batch_id, BATCHES_PER_SNAPSHOT)
        recent_ids = range(len(compacted_ids) * BATCHES_PER_SNAPSHOT, batch_id)
        batch_paths = [
            *(f"compacted/batch={i}" for i in compacted_ids),
            *(f"recent/batch={i}" for i in recent_ids),
        ]
        return [
            folder
            for batch_path in batch_paths
            for folder in self._folders(batch_path, periods)
        ]

    def before(self, batch_id: int, periods: Iterable[int]) -> DataFrame:
        """Read the rows that earlier batches stored for ``periods``. Other partitions are not scanned."""
        return _read_folders(
            self.spark, self._folders_before(batch_id, sorted(periods)), self.schema
        )

    def periods_before(self, batch_id: int) -> set[int]:
        """Return the periods present in earlier batches, parsed from the partition directory names."""
        return _parse_periods(self._folders_before(batch_id, None))

    def take(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, set[int]]:
        """Store the rows not seen in earlier batches, and return the stored rows and their periods.

        Duplicates within the batch are combined map-side, so a hot key does not skew the shuffle.
        """
        new_rows = batch.dropDuplicates([self.key])
        if batch_id:
            period_rows = collect_at_most(
                batch.select("period").distinct(), MAX_PERIODS, "periods in a batch"
            )
            existing_rows = self.before(batch_id, [row.period for row in period_rows])
            new_rows = new_rows.join(
                existing_rows.select(self.key), self.key, "left_anti"
            ).select(batch.columns)
        self._table("recent").append(
            new_rows.withColumn("part", F.col("period")), batch_id, "part"
        )

        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            ids_to_compact = range(batch_id + 1 - BATCHES_PER_SNAPSHOT, batch_id + 1)
            folders = (
                folder
                for i in ids_to_compact
                for folder in self._folders(f"recent/batch={i}", None)
            )
            recent_rows = _read_folders(self.spark, folders, self.schema)
            rebalanced = recent_rows.withColumn("part", F.col("period")).hint(
                "rebalance", "part"
            )
            self._table("compacted").append(rebalanced, batch_id, "part")
        folders = self._folders(f"recent/batch={batch_id}", None)
        return _read_folders(self.spark, folders, self.schema), _parse_periods(folders)


def _parse_periods(folders: Iterable[str]) -> set[int]:
    return {int(folder.rpartition("=")[2]) for folder in folders}


class MergeOnReadTable:
    """A table with one row per key, read by merging the latest snapshot with subsequent change batches.

    ``merge`` reduces rows with the table's schema to one per key, and must be associative and
    commutative. Each batch is merged exactly once. The cost of an upsert scales with the size of
    the batch rather than the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.snapshots = AppendOnlyTable(spark, f"{path}/snapshots", schema)
        self.changes = AppendOnlyTable(spark, f"{path}/changes", schema)
        self.merge = merge

    def _current(self) -> tuple[list[int], list[int]]:
        """Return the ids of the latest snapshot, if any, and of the change batches after it."""
        snapshot_ids = self.snapshots.batch_ids()[-1:]
        return snapshot_ids, [
            i
            for i in self.changes.batch_ids()
            if i > max(snapshot_ids, default=INITIAL_BATCH_ID)
        ]

    def start_with(self, df: DataFrame) -> None:
        """Write the initial snapshot, with one row per key, unless a snapshot already exists."""
        if not self.snapshots.batch_ids():
            self.snapshots.append(df, INITIAL_BATCH_ID)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have one row per key."""
        self.changes.append(df, batch_id)
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            self.compact()

    def compact(self) -> None:
        """Merge pending changes into a new snapshot. Older directories are no longer read."""
        _, pending_ids = self._current()
        if pending_ids:
            self.snapshots.append(self.read(), pending_ids[-1])

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        snapshot_ids, pending_ids = self._current()
        if len(snapshot_ids) + len(pending_ids) <= 1:
            return (
                self.snapshots.read(snapshot_ids)
                if snapshot_ids
                else self.changes.read(pending_ids)
            )
        return self.merge(
            self.snapshots.read(snapshot_ids).unionByName(
                self.changes.read(pending_ids)
            )
        )
