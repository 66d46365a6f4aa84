"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder under `data` and becomes visible only once a commit file under
`commits` references it. A failed job therefore leaves the table unchanged, and queries reading
an older version are unaffected. Concurrent writers are not supported.

A long-running writer deletes its own superseded files after the retention period. Files left
by other runs are never deleted, only reported by `unused_folders`.
"""

import json
import math
import time
import uuid
from collections import Counter, deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from voltloom.functions import ticks
from voltloom.functions.numbers import floor_div
from voltloom.session import get_long_series_threshold
from voltloom.sources.files import Folder
from voltloom.sources.scans import limit_listing_parallelism
from voltloom.sources.schemas import conform_to_schema

_PARTITION_COLUMN = "part"
_SLICE_COLUMN = "_slice"
# Partition IDs wrap around, which bounds the partition count regardless of the data.
_MAX_PARTITIONS = 2**22
# A write creates at least one file per partition, so databases hash into a fixed number of buckets.
_DATABASE_BUCKETS = 32
_BUCKETS_PER_DAY = 4
# Bump whenever the mapping from rows to partition IDs changes.
_PARTITIONING_VERSION = 2
_DEFAULT_PARTITION = "0"
# A partition with this many folders is compacted by the next append.
_MAX_FOLDERS_PER_PARTITION = 8
_RETENTION_SECONDS = 6 * 3600


class UnreadableTableError(RuntimeError):
    """Raised when a table's path contains something other than a valid table version."""


@dataclass(frozen=True)
class TableVersion:
    number: int = 0
    # Data folders by partition ID.
    parts: dict[str, list[str]] = field(default_factory=dict)
    # ID of the last committed micro-batch, if a stream writes to the table.
    batch: int | None = None
    numbering: int = _PARTITIONING_VERSION


class VersionedTable:
    """A versioned table at `path` that reads as empty until the first write.

    `partition_expr` computes each row's partition ID; an update rewrites only the affected
    partitions. Files are sorted by `sort_by` to enable data skipping on those columns.
    A superseded version remains readable for `retention_seconds`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_expr: Column | None = None,
        sort_by: Sequence[str] = (),
        retention_seconds: float = _RETENTION_SECONDS,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root = Folder(spark, path)
        self._commits = Folder(spark, self._root / "commits")
        self._part = (
            None
            if partition_expr is None
            else pmod(partition_expr, lit(_MAX_PARTITIONS))
        )
        self._sort_by = sort_by
        self.retention_seconds = retention_seconds
        # Paths written by this instance: those still in use, and superseded ones with a timestamp.
        self._own: set[str] = set()
        self._superseded: deque[tuple[float, set[str]]] = deque()

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        commits = self._commits.names()
        if not commits:
            if set(self._root.names()) - {"commits", "data"}:
                raise UnreadableTableError(
                    f"{self._root.path} holds data, but no stored table"
                )
            return TableVersion()
        try:
            metadata = json.loads(self._commits.read_text(commits[-1]))
            partitioning_version = (
                metadata["numbering"] if "numbering" in metadata else 1
            )
            return TableVersion(
                metadata["number"],
                metadata["parts"],
                metadata["batch"],
                partitioning_version,
            )
        except (Py4JJavaError, ValueError, KeyError, TypeError) as error:
            raise UnreadableTableError(
                f"{self._commits / commits[-1]} cannot be read"
            ) from error

    def has_batch(self, batch: int) -> bool:
        """Return whether a micro-batch is already committed, so that a replay can be skipped."""
        last_batch = self.version().batch
        return last_batch is not None and batch <= last_batch

    def folders(self) -> list[str]:
        """Return the data paths of the current version."""
        return self._paths(self.version(), None)

    def unused_folders(self) -> list[str]:
        """Return the data folders that the current version does not reference, for cleanup."""
        referenced = {
            name.split("/")[1]
            for names in self.version().parts.values()
            for name in names
        }
        data_folder = Folder(self.spark, self._root / "data")
        return [
            data_folder / name for name in data_folder.names() if name not in referenced
        ]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current version, pruned where possible to the partitions that `near` maps to."""
        version = self.version()
        is_full_scan = (
            near is None
            or not version.parts
            or version.numbering != _PARTITIONING_VERSION
        )
        return self._read(version, None if is_full_scan else self._parts_of(near))

    def replace(
        self, rows: DataFrame | Iterable[DataFrame], folders_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with one or more DataFrames in a single commit."""
        base_version, partitions = self.version(), {}
        for df in [rows] if isinstance(rows, DataFrame) else rows:
            partitions = _merge_partition_folders(
                partitions, self._write(df, folders_by)
            )
        self._commit(base_version, partitions, None)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append the rows and compact any partition that has reached the folder limit."""
        base_version = self._renumbered()
        to_compact = {
            partition
            for partition, names in base_version.parts.items()
            if len(names) >= _MAX_FOLDERS_PER_PARTITION
        }
        retained = {
            partition: names
            for partition, names in base_version.parts.items()
            if partition not in to_compact
        }
        if to_compact:
            rows = self._read(base_version, to_compact).union(
                conform_to_schema(rows, self.schema, self._root.path)
            )
        self._commit(
            base_version, _merge_partition_folders(retained, self._write(rows)), batch
        )

    def rewrite(
        self,
        near: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
        arranged: bool = False,
    ) -> None:
        """Rewrite the partitions that the rows of `near` map to by applying `transform`.

        Set `arranged` to skip a shuffle when each task of the result holds few table partitions.
        """
        base_version = self._renumbered()
        affected = self._parts_of(near)
        retained = {
            partition: names
            for partition, names in base_version.parts.items()
            if partition not in affected
        }
        written = (
            self._write(transform(self._read(base_version, affected)), (), arranged)
            if affected
            else {}
        )
        self._commit(base_version, _merge_partition_folders(retained, written), batch)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        outdated: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Delete existing rows matching `outdated` (default: `rows`) on `keys`, then insert `rows`."""
        outdated = rows if outdated is None else outdated

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                outdated.select(*keys), [*keys], "left_anti"
            ).unionByName(rows)

        self.rewrite(outdated, apply_upsert, batch)

    def merge(self, rows: DataFrame, keys: Sequence[str], *aggregates: Column) -> None:
        """Merge the rows into the table, aggregating new and existing rows to one row per key.

        The keys must determine the partition. Rows are shuffled once, by partition, and written
        directly; large partitions are salted to spread them across tasks.
        """
        base_version = self._renumbered()
        row_counts = self._part_sizes(rows)
        affected = {*map(str, row_counts)}
        retained = {
            partition: names
            for partition, names in base_version.parts.items()
            if partition not in affected
        }
        written = {}
        if affected:
            existing_df = self._read(base_version, affected)
            combined_df = self._numbered(existing_df.unionByName(rows))
            salted_df = self._sliced(
                combined_df, keys, row_counts + self._part_sizes(existing_df)
            )
            grouped = salted_df.repartition(_PARTITION_COLUMN, _SLICE_COLUMN).groupBy(
                _PARTITION_COLUMN, *keys, _SLICE_COLUMN
            )
            written = self._save(
                conform_to_schema(
                    grouped.agg(*aggregates), combined_df.schema, self._root.path
                )
            )
        self._commit(base_version, _merge_partition_folders(retained, written), None)

    def _part_sizes(self, rows: DataFrame) -> Counter[int]:
        return Counter(dict(rows.groupBy(self._part_number()).count().collect()))

    def _part_number(self) -> Column:
        return (
            lit(_DEFAULT_PARTITION).cast("long") if self._part is None else self._part
        )

    def _sliced(
        self, rows: DataFrame, keys: Sequence[str], row_counts: Counter[int]
    ) -> DataFrame:
        """Add partition ID and slice (salt) columns. Rows with equal keys share a slice."""
        # Target several slices per task so that hash partitioning distributes them evenly.
        rows_per_slice = get_long_series_threshold(self.spark, row_counts.total()) / 2
        slice_counts = [
            math.ceil(row_count / rows_per_slice) for row_count in row_counts.values()
        ]
        slice_counts_df = self.spark.createDataFrame(
            pa.table({_PARTITION_COLUMN: [*row_counts], _SLICE_COLUMN: slice_counts})
        )
        # Hash on the sort keys so that adjacent rows stay in the same file and compress well.
        key_hash = xxhash64(*([key for key in keys if key in self._sort_by] or keys))
        with_partition_df = rows.withColumn(_PARTITION_COLUMN, self._part_number())
        joined_df = with_partition_df.join(
            broadcast(slice_counts_df), _PARTITION_COLUMN, "left"
        )
        return joined_df.withColumn(_SLICE_COLUMN, pmod(key_hash, _SLICE_COLUMN))

    def _renumbered(self) -> TableVersion:
        """Return the latest version, migrating it first if it uses an older partitioning scheme."""
        base_version = self.version()
        if base_version.numbering == _PARTITIONING_VERSION or self._part is None:
            return base_version
        self._commit(base_version, self._write(self._read(base_version, None)), None)
        return self.version()

    def _parts_of(self, rows: DataFrame) -> set[str]:
        if self._part is None:
            return {_DEFAULT_PARTITION}
        return {
            str(partition)
            for (partition,) in rows.select(self._part).distinct().collect()
        }

    def _paths(self, version: TableVersion, partitions: set[str] | None) -> list[str]:
        selected_folders = (
            names
            for partition, names in version.parts.items()
            if partitions is None or partition in partitions
        )
        return [self._root / name for names in selected_folders for name in names]

    def _read(self, version: TableVersion, partitions: set[str] | None) -> DataFrame:
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self.schema).parquet(
                *self._paths(version, partitions)
            )

    def _write(
        self, rows: DataFrame, folders_by: Sequence[str] = (), arranged: bool = False
    ) -> dict[str, list[str]]:
        rows = self._numbered(rows)
        if self._part is not None and not arranged:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            rows = rows.hint("rebalance", _PARTITION_COLUMN)
        return self._save(rows, folders_by)

    def _numbered(self, rows: DataFrame) -> DataFrame:
        """Conform the rows to the schema and add the partition ID if the table is partitioned."""
        rows = conform_to_schema(rows, self.schema, self._root.path)
        return (
            rows
            if self._part is None
            else rows.withColumn(_PARTITION_COLUMN, self._part)
        )

    def _save(
        self, rows: DataFrame, folders_by: Sequence[str] = ()
    ) -> dict[str, list[str]]:
        """Write rows prepared by `_numbered` without a shuffle. Return new folders by partition."""
        write_folder = f"data/{uuid.uuid4().hex}"
        if self._part is not None:
            folders_by = [_PARTITION_COLUMN]
        if self._sort_by:
            rows = rows.sortWithinPartitions(*folders_by, *self._sort_by)
        rows.write.parquet(self._root / write_folder, partitionBy=[*folders_by])
        if self._part is None:
            return {_DEFAULT_PARTITION: [write_folder]}
        partition_folders = Folder(self.spark, self._root / write_folder).names()
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{write_folder}/{name}"]
            for name in partition_folders
        }

    def _commit(
        self,
        base_version: TableVersion,
        partitions: dict[str, list[str]],
        batch: int | None,
    ) -> None:
        version = TableVersion(
            base_version.number + 1,
            partitions,
            base_version.batch if batch is None else batch,
        )
        commit_file = f"{version.number:012}.json"
        self._commits.publish_text(commit_file, json.dumps(asdict(version)))
        in_use = {f"commits/{commit_file}", *chain(*partitions.values())}
        self._superseded.append((time.monotonic(), self._own - in_use))
        self._own = (self._own & in_use) | in_use.difference(
            *base_version.parts.values()
        )
        self._remove_expired()

    def _remove_expired(self) -> None:
        expired, cutoff = set(), time.monotonic() - self.retention_seconds
        while self._superseded and self._superseded[0][0] <= cutoff:
            expired |= self._superseded.popleft()[1]
        retained = self._own.union(*(names for _, names in self._superseded))
        retained_write_folders = {_get_write_folder(name) for name in retained}
        for name in {
            (
                name
                if _get_write_folder(name) in retained_write_folders
                else _get_write_folder(name)
            )
            for name in expired
        }:
            self._root.remove_own(name)


def partition_by_database(buckets: int = _DATABASE_BUCKETS) -> Column:
    """Return a partition ID that hashes `db` into a fixed number of buckets."""
    return pmod(xxhash64("db"), lit(buckets))


def partition_by_database_and_day(tick_column: str = "date_time") -> Column:
    """Return a partition ID that hashes `db` into a few buckets per day."""
    day = zeroifnull(floor_div(tick_column, ticks.DAY))
    return day * _BUCKETS_PER_DAY + partition_by_database(_BUCKETS_PER_DAY)


def _get_write_folder(path: str) -> str:
    """Return the write folder containing a partition folder. Other paths are returned unchanged."""
    return path.partition(f"/{_PARTITION_COLUMN}=")[0]


def _merge_partition_folders(
    existing: dict[str, list[str]], added: dict[str, list[str]]
) -> dict[str, list[str]]:
    return existing | {
        partition: existing.get(partition, []) + names
        for partition, names in added.items()
    }
