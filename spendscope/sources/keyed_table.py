"""Merge-on-read upserts on plain Parquet.

A table is a folder of consecutively versioned writes: a snapshot holds all rows, and each later ``N-changes`` delta
holds only inserted and updated rows. The cost of an upsert therefore scales with the delta, not the table. A delta is
committed once Spark writes its success marker, and a snapshot once the ``_snapshots/N`` manifest lists its folders.
Rewriting a version overwrites it, so an interrupted job is safe to rerun. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendscope.plans.joins import BloomFilter, join_on
from spendscope.plans.ordered import last_per_key
from spendscope.schemas import LONG, extend_schema
from spendscope.sources import files

_VERSION_COLUMN = "table_version"
_PARTITION_COLUMN = "part"
_SNAPSHOTS_DIR = "_snapshots"

# Maps each partition value to its folder, relative to the table root. An unpartitioned table uses the single key "".
_PartitionFolders = dict[str, str]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per value of ``keys``, compared using null-safe equality.

    By default, the latest write for a key wins. If ``precedence`` defines an ordering, the row that
    sorts highest wins regardless of when it was written. After ``compact_after`` upserts, the changed
    partitions are compacted into a new snapshot to keep reads fast. Older folders are retained for
    readers that still use them.

    ``partition`` is a non-null integer expression, such as a week number, that must be the same for all
    versions of a row. Files are sorted by ``order`` to enable Parquet data skipping on those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[Column | str] = ()
    compact_after: int = 64
    partition: Column | None = None
    order: Sequence[str] = ()

    def next_version(self) -> int:
        """Return the version after the last committed write, or 0 if there is none."""
        return self._live_writes()[1].stop

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, which must have unique keys."""
        self._write_snapshot(rows, self.next_version(), {})

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Insert or replace rows. Keys must be unique unless ``precedence`` resolves the duplicates.

        Streaming jobs pass the batch ID as the version, which makes batch replays idempotent.
        Returns the rows as written.
        """
        snapshot, delta_versions = self._live_writes(before=version)
        if version not in (None, delta_versions.stop):
            raise ValueError(
                f"{self.path} lacks version {delta_versions.stop}, so {version} cannot be written"
            )
        if len(delta_versions) >= self.compact_after:
            changed_partitions = {
                name
                for folders in self._changed_folders(delta_versions)
                for name in folders
            }
            self._write_snapshot(
                self.read(delta_versions.stop, partitions=changed_partitions),
                delta_versions[-1],
                snapshot,
            )
        return self._scan([self._write(rows, delta_versions.stop, "changes")]).drop(
            _VERSION_COLUMN
        )

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``."""
        return [
            partition
            for (partition,) in rows.select(self.partition).distinct().collect()
        ]

    def written_keys(
        self, before: int | None = None, partitions: Collection[int | str] | None = None
    ) -> DataFrame:
        """Return the same keys as ``read`` without the deduplication shuffle, so rewritten keys may be repeated."""
        snapshot, delta_versions = self._live_writes(before)
        return self._scan(
            [snapshot, *self._changed_folders(delta_versions)], partitions
        ).select(*self.keys)

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partitions: Collection[int | str] | None = None,
    ) -> DataFrame:
        """Read the current state of the table, or its state before the given version.

        ``only`` is a filter or semi-join applied before the merge, so it must use columns that are the same for all
        versions of a row. If ``partitions`` is given, other partitions are pruned without listing their files.
        """
        snapshot, delta_versions = self._live_writes(before)
        delta_folders = self._changed_folders(delta_versions)

        def merge_writes(writes: Sequence[_PartitionFolders]) -> DataFrame:
            rows = only(self._scan(writes, partitions))
            if self.precedence or len(writes) > 1:
                rows = last_per_key(
                    rows, self.keys, [*self.precedence, _VERSION_COLUMN]
                )
            return rows.drop(_VERSION_COLUMN)

        if self.precedence or not snapshot or not delta_versions:
            return merge_writes(
                [snapshot, *delta_folders] if snapshot else delta_folders
            )
        # Deduplicate only the deltas. The snapshot is usually far larger, so join only its rows that may have changed.
        snapshot_rows = merge_writes([snapshot])
        delta_rows = merge_writes(delta_folders)
        bloom_filter = BloomFilter(
            only(self._scan(delta_folders, partitions)), self.keys
        )
        false_positives = join_on(
            bloom_filter.hits(snapshot_rows),
            delta_rows,
            self.keys,
            "left_anti",
            match_nulls=True,
        )
        return (
            bloom_filter.misses(snapshot_rows)
            .unionByName(false_positives)
            .unionByName(delta_rows)
        )

    def _live_writes(
        self, before: int | None = None
    ) -> tuple[_PartitionFolders, range]:
        """Return the latest snapshot, if any, and the delta versions after it. Older writes are not listed."""
        manifest_names = files.names(
            self.spark, files.join(self.path, _SNAPSHOTS_DIR, "[0-9]*")
        )
        snapshot_version = max(
            (
                int(name)
                for name in manifest_names
                if before is None or int(name) < before
            ),
            default=-1,
        )
        end = snapshot_version + 1
        while end != before and files.get_completion_time_ms(
            self.spark, files.join(self.path, _format_version_name(end, "changes"))
        ):
            end += 1
        manifest = (
            files.read_text(
                self.spark, files.join(self.path, _SNAPSHOTS_DIR, str(snapshot_version))
            )
            if snapshot_version >= 0
            else "{}"
        )
        return json.loads(manifest), range(snapshot_version + 1, end)

    def _changed_folders(self, versions: Iterable[int]) -> list[_PartitionFolders]:
        return [
            self._folders(_format_version_name(version, "changes"))
            for version in versions
        ]

    def _folders(self, version_name: str) -> _PartitionFolders:
        if self.partition is None:
            return {"": version_name}
        names = files.names(
            self.spark, files.join(self.path, version_name, f"{_PARTITION_COLUMN}=*")
        )
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): files.join(version_name, name)
            for name in names
        }

    def _scan(
        self,
        writes: Sequence[_PartitionFolders],
        partitions: Collection[int | str] | None = None,
    ) -> DataFrame:
        partition_filter = None if partitions is None else set(map(str, partitions))
        folders = [
            folder
            for write in writes
            for name, folder in write.items()
            if partition_filter is None or name in partition_filter
        ]
        schema = extend_schema(self.schema, **{_VERSION_COLUMN: LONG})
        if not folders:
            return (
                self.spark.range(0)
                .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(
            *[files.join(self.path, folder) for folder in folders]
        )

    def _write_snapshot(
        self, rows: DataFrame, version: int, previous_snapshot: _PartitionFolders
    ) -> None:
        """Write a snapshot and its manifest. Partitions absent from ``rows`` reuse the previous snapshot's folders."""
        folders = previous_snapshot | self._write(rows, version, "snapshot")
        files.write_text_atomically(
            self.spark,
            files.join(self.path, _SNAPSHOTS_DIR),
            str(version),
            json.dumps(folders),
        )

    def _write(self, rows: DataFrame, version: int, kind: str) -> _PartitionFolders:
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        rows = rows.select(*columns, F.lit(version).cast(LONG).alias(_VERSION_COLUMN))
        partition_columns = []
        if self.partition is not None:
            rows = rows.withColumn(_PARTITION_COLUMN, self.partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            partition_columns = [_PARTITION_COLUMN]
        if self.order:
            rows = rows.sortWithinPartitions(*partition_columns, *self.order)
        writer = files.get_overwrite_writer(
            rows, files.join(self.path, _format_version_name(version, kind))
        ).partitionBy(partition_columns)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.option("partitionOverwriteMode", "static").parquet(
            files.join(self.path, _format_version_name(version, kind))
        )
        return self._folders(_format_version_name(version, kind))


def _format_version_name(version: int, kind: str) -> str:
    return f"{version:010d}-{kind}"
