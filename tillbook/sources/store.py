"""Versioned Parquet tables under one location, with atomic multi-table commits.

Overwriting Parquet in place deletes the old files before the new ones are complete, so a failed job can
lose a month of data or leave the raw and fact tables inconsistent. Instead, Spark writes every change to a
new folder, and a small manifest file then lists the current folders::

    <location>/fct_transactions/write=<id>/invoice_month=2024-11-30/part-....parquet
    <location>/_versions/0000000007.json

Readers see the previous version until the manifest exists. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext, suppress
from dataclasses import asdict, dataclass, field, replace
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources.folders import Folder, StorageUsage
from tillbook.sources.scratch import session_setting

_log = logging.getLogger(__name__)
Result = TypeVar("Result")

FILE_BYTES = 128 * 2**20
_VERSIONS_DIR = "_versions"
_UNPARTITIONED = ""
_MAX_ATTEMPTS = 20
# A file counts as small if it is below this fraction of the compaction target size.
_SMALL_FILE_RATIO = 1 / 8
# Small pages without dictionary encoding minimize the data read by key lookups on a sorted table.
_LOOKUP_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 500,
    "parquet.block.size": 2**23,
    "parquet.enable.dictionary": False,
}
# Keeping one writer open per partition lets a task avoid sorting and spilling. Small buffers bound its memory use.
_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "64")
_CONCURRENT_WRITE_OPTIONS = {
    "parquet.block.size": 2**22,
    "parquet.dictionary.page.size": 2**18,
}


class MissingTableError(LookupError):
    """The table does not exist at this location."""


class ConcurrentUpdateError(RuntimeError):
    """Another job committed a conflicting change first. None of this update is visible, so it is safe to retry."""


@dataclass(frozen=True)
class TableEntry:
    """A table's metadata in a version manifest.

    ``written_in`` is the update that last changed its rows, ``changed_in`` tracks the same per partition, and
    ``replaced_in`` is the update that last fully replaced it. Compaction changes only ``folders``.
    ``row_count`` is set by ``replace(counted=True)`` and cleared when the rows next change.
    """

    schema: dict
    partition_by: str | None
    folders: dict[str, list[str]]
    written_in: int
    changed_in: dict[str, int] = field(default_factory=dict)
    replaced_in: int = 0
    sorted_by: str | None = None
    row_count: int | None = None


class Tables:
    """A snapshot of the tables at one version. Writes are visible here immediately, and elsewhere only after commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        version: int,
        entries: dict[str, TableEntry],
    ):
        self.spark = spark
        self.version = version
        self.entries = entries
        self._root = root
        self._forgotten: set[str] = set()

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def folders(self, name: str) -> dict[str, list[str]]:
        """Return a table's folders, keyed by partition value as a string."""
        return self.entries[name].folders if name in self else {}

    def schema(self, name: str) -> StructType:
        """Return a table's schema, or an empty schema if the table does not exist."""
        return (
            StructType.fromJson(self.entries[name].schema)
            if name in self
            else StructType()
        )

    def read(
        self,
        name: str,
        partitions: Iterable | None = None,
        *,
        if_absent: StructType | None = None,
    ) -> DataFrame:
        """Read a table, or only the given partitions. With an ``if_absent`` schema, a missing table reads as empty."""
        if name not in self:
            if if_absent is None:
                raise MissingTableError(
                    f"There is no table {name} at {self._root.path}. Build it first."
                )
            return self._empty(if_absent)
        return self._scan(
            name,
            self._folders_of(
                name, self.folders(name) if partitions is None else partitions
            ),
        )

    def count(self, name: str) -> int:
        """Return a table's row count, scanning the table only if no count was recorded at write time."""
        row_count = self.entries[name].row_count if name in self else None
        return self.read(name).count() if row_count is None else row_count

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        rebalance: bool = True,
        counted: bool = False,
    ) -> None:
        """Overwrite a table with ``df``. With ``counted``, record the row count so that ``count`` avoids a scan."""
        self.forget(name)
        self._add(name, df, partition_by, rebalance=rebalance, counted=counted)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        partitions: Iterable,
        *,
        rebalance: bool = True,
    ) -> None:
        """Drop ``partitions`` from a table and append ``df``. Existing files in other partitions are untouched."""
        self._add(
            name,
            df,
            partition_by,
            replaced=set(self._folders_of(name, partitions)),
            rebalance=rebalance,
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        sorted_by: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the appended rows as stored.

        Schemas are merged, and columns missing from existing or appended rows read as null. ``sorted_by`` optimizes
        the table for lookups on that column. Without ``rebalance``, each task writes the rows it already holds.
        """
        return self._scan(
            name,
            self._add(name, df, partition_by, sorted_by=sorted_by, rebalance=rebalance),
        )

    def forget(self, *names: str) -> None:
        """Drop tables from this version without deleting their files."""
        self._forgotten.update(names)
        for name in names:
            self.entries.pop(name, None)

    def written_partitions(self, name: str) -> list[str]:
        """Return the partitions of a table that the current update has written to."""
        return [
            partition
            for partition, version in self.entries[name].changed_in.items()
            if version == self.version
        ]

    def fragmented(self, name: str, max_folders: int) -> list[str]:
        """Return the partitions of a table that appends have spread over more than ``max_folders`` folders."""
        return [
            partition
            for partition, folders in self.folders(name).items()
            if len(folders) > max_folders
        ]

    def usage(self, *folders: str) -> StorageUsage:
        """Return the total count and size of the data files in the given table ``folders``."""
        usages = [self._root.parquet_usage(folder) for folder in folders]
        return StorageUsage(
            sum(usage.files for usage in usages), sum(usage.size for usage in usages)
        )

    def merge_small_folders(
        self,
        name: str,
        max_folders: int,
        small_bytes: int = FILE_BYTES,
        partitions: Iterable[str] | None = None,
    ) -> int:
        """Compact folders that are small or contain small files, and return the number of folders replaced.

        Each of ``partitions`` (by default the ``fragmented`` ones) is compacted only if those folders contain more
        than ``max_folders`` files in total and the average file size is small.
        """
        small_file_bytes = small_bytes * _SMALL_FILE_RATIO
        to_compact = {}
        for partition in (
            self.fragmented(name, max_folders) if partitions is None else partitions
        ):
            usages = {
                folder: self.usage(folder) for folder in self.folders(name)[partition]
            }
            candidates = {
                folder: u
                for folder, u in usages.items()
                if u.size < max(small_bytes, u.files * small_file_bytes)
            }
            num_files = sum(u.files for u in candidates.values())
            total_bytes = sum(u.size for u in candidates.values())
            if num_files > max(max_folders, math.ceil(total_bytes / small_file_bytes)):
                to_compact[partition] = list(candidates)
        self.rewrite(name, to_compact)
        return sum(map(len, to_compact.values()))

    def rewrite(
        self,
        name: str,
        folders: Mapping[str, list[str]],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the given ``folders`` into one folder of large files per partition, without recording a data change."""
        if not folders:
            return
        entry = self.entries[name]
        source_folders = [folder for paths in folders.values() for folder in paths]
        if entry.sorted_by:
            self._write(
                name,
                entry,
                transform(self._scan(name, source_folders)),
                replaced=set(source_folders),
            )
        else:
            self._record(
                name,
                entry,
                self._copy_partitions(name, folders, transform),
                replaced=set(source_folders),
            )

    def _copy_partitions(
        self,
        name: str,
        folders: Mapping[str, list[str]],
        transform: Callable[[DataFrame], DataFrame],
    ) -> dict[str, str]:
        """Copy each partition's ``folders`` into one new folder, and return the new folders keyed by partition.

        A single write for all partitions would shuffle and sort data that is already partitioned on disk. Running
        one write per partition in parallel avoids both.
        """
        write_dir = self._new_folder(name)
        partition_col = self.entries[name].partition_by

        def copy_partition(partition: str) -> str:
            df = transform(self._scan(name, folders[partition]))
            target_dir = write_dir
            if partition_col:
                df = df.drop(partition_col)
                target_dir = f"{write_dir}/{partition_col}={partition}"
            num_files = max(1, self.usage(*folders[partition]).size // FILE_BYTES)
            df.coalesce(num_files).write.parquet(self._root / target_dir)
            return target_dir

        with ThreadPoolExecutor(self.spark.sparkContext.defaultParallelism) as pool:
            futures = {
                key: pool.submit(
                    inheritable_thread_target(self.spark)(copy_partition), key
                )
                for key in folders
            }
            try:
                return {key: future.result() for key, future in futures.items()}
            finally:
                pool.shutdown(cancel_futures=True)

    def _new_folder(self, name: str) -> str:
        return f"{name}/write=v{self.version}-{uuid.uuid4().hex[:12]}"

    def _folders_of(self, name: str, partitions: Iterable) -> list[str]:
        return [
            folder
            for key in sorted(set(map(str, partitions)))
            for folder in self.folders(name).get(key, ())
        ]

    def _add(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        replaced: Container[str] = (),
        sorted_by: str | None = None,
        rebalance: bool = True,
        counted: bool = False,
    ) -> list[str]:
        empty_entry = TableEntry(
            {},
            partition_by,
            {},
            0,
            replaced_in=self.version if name in self._forgotten else 0,
        )
        schema = self._widened_schema(name, df.schema).jsonValue()
        entry = replace(
            self.entries.get(name, empty_entry),
            schema=schema,
            written_in=self.version,
            sorted_by=sorted_by,
        )
        if partition_by and rebalance and not sorted_by:
            # Rebalancing writes each small partition as one file and splits large partitions across tasks.
            df = df.hint("rebalance", partition_by)
        observation = Observation()
        if counted:
            # Observe after the shuffle: Spark only avoids double-counting retried tasks in the final stage.
            df = df.observe(observation, F.count("*").alias("rows"))
        new_folders = self._write(name, entry, df, replaced, unsorted=not rebalance)
        changed_in = {key: entry.changed_in.get(key, 0) for key in self.folders(name)}
        changed_in |= dict.fromkeys(new_folders, self.version)
        row_count = observation.get["rows"] if counted else None
        self.entries[name] = replace(
            self.entries[name], changed_in=changed_in, row_count=row_count
        )
        return list(new_folders.values())

    def _write(
        self,
        name: str,
        entry: TableEntry,
        df: DataFrame,
        replaced: Container[str],
        unsorted: bool = False,
    ) -> dict[str, str]:
        """Write ``df`` to supersede the ``replaced`` folders, and return the new folders keyed by partition."""
        write_dir = self._new_folder(name)
        partition_cols = [entry.partition_by] if entry.partition_by else []
        writer = df.write
        if entry.sorted_by:
            sort_cols = [*partition_cols, entry.sorted_by]
            writer = (
                df.repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
                .write.options(**_LOOKUP_WRITE_OPTIONS)
            )
        elif unsorted:
            writer = writer.options(**_CONCURRENT_WRITE_OPTIONS)
        with (
            session_setting(df.sparkSession, *_CONCURRENT_WRITERS_CONF)
            if unsorted
            else nullcontext()
        ):
            writer.partitionBy(partition_cols).parquet(self._root / write_dir)

        new_folders = {_UNPARTITIONED: write_dir}
        if entry.partition_by:
            prefix = f"{entry.partition_by}="
            partition_dirs = (
                child
                for child in self._root.names_in(write_dir)
                if child.startswith(prefix)
            )
            new_folders = {
                child.removeprefix(prefix): f"{write_dir}/{child}"
                for child in partition_dirs
            }
        self._record(name, entry, new_folders, replaced)
        return new_folders

    def _record(
        self,
        name: str,
        entry: TableEntry,
        new_folders: Mapping[str, str],
        replaced: Container[str],
    ) -> None:
        folders = {
            key: [path for path in paths if path not in replaced]
            for key, paths in entry.folders.items()
        }
        for key, new_folder in new_folders.items():
            folders.setdefault(key, []).append(new_folder)
        self.entries[name] = replace(
            entry, folders={key: paths for key, paths in folders.items() if paths}
        )

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        schema = self.schema(name)
        if not folders:
            return self._empty(schema)
        reader = self.spark.read.schema(schema)
        paths = [self._root / folder for folder in folders]
        if self.entries[name].partition_by is None:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self._root / name)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _widened_schema(self, name: str, incoming_schema: StructType) -> StructType:
        columns = {column.name.lower(): column for column in self.schema(name)}
        for column in incoming_schema:
            existing = columns.setdefault(column.name.lower(), column)
            if existing.dataType.simpleString() != column.dataType.simpleString():
                raise TypeError(
                    f"Table {name} holds {existing.simpleString()}, not {column.simpleString()}."
                )
            existing.metadata = existing.metadata | column.metadata
        return StructType(list(columns.values()))

    def _empty(self, schema: StructType) -> DataFrame:
        null_cols = (
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        )
        return self.spark.range(0).select(*null_cols).filter(F.lit(False))


class TableStore:
    """A versioned table store that supports concurrent readers and writers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, str(location))
        self.location = self._root.path
        self._last_seen = 0

    def current(self) -> Tables:
        """Return the latest committed snapshot. Version 0 is empty.

        Version numbers have no gaps, so an exponential search from the last one seen avoids listing all manifests.
        """
        latest_version, step = self._last_seen, 1
        while step:
            if self._root.has(_version_file_path(latest_version + step)):
                latest_version = latest_version + step
                step = 2 * step
            else:
                step //= 2
        self._last_seen = latest_version
        return self.as_of(latest_version)

    def as_of(self, version: int) -> Tables:
        manifest = (
            json.loads(self._root.read_text(_version_file_path(version)))
            if version
            else {}
        )
        return Tables(
            self.spark,
            self._root,
            version,
            {name: TableEntry(**entry) for name, entry in manifest.items()},
        )

    @contextmanager
    def update(self) -> Iterator[Tables]:
        """Atomically commit all writes in the block as one new version, unless the block raises.

        Concurrency control is optimistic: other jobs may commit in the meantime, and ``ConcurrentUpdateError`` is
        raised only if one of them changed a table that this block also changes.
        """
        base = self.current()
        tables = Tables(self.spark, self._root, base.version + 1, dict(base.entries))
        yield tables
        changed_tables = _find_changed_tables(base, tables)
        while changed_tables:
            latest = self.current()
            if conflicts := changed_tables & _find_changed_tables(base, latest):
                raise ConcurrentUpdateError(
                    f"Another job changed {', '.join(sorted(conflicts))} in {self.location}."
                )
            entries = latest.entries | {
                name: tables.entries.get(name) for name in sorted(changed_tables)
            }
            manifest_json = json.dumps(
                {name: asdict(entry) for name, entry in entries.items() if entry}
            )
            with suppress(FileExistsError):
                self._root.create_text(
                    _version_file_path(latest.version + 1), manifest_json
                )
                return

    def run(self, job: Callable[[Tables], Result]) -> Result:
        """Run ``job`` in a single ``update``, retrying against the latest version on a commit conflict."""
        for _ in range(_MAX_ATTEMPTS - 1):
            try:
                with self.update() as tables:
                    return job(tables)
            except ConcurrentUpdateError as exc:
                _log.info("%s Running the job again.", exc)
        with self.update() as tables:
            return job(tables)

    def superseded_folders(self) -> list[str]:
        """List folders the current version does not reference. A retention policy may delete them once no job needs them."""
        tables = self.current()
        referenced = {
            folder
            for name in tables.entries
            for folders in tables.folders(name).values()
            for folder in folders
        }
        children = (
            f"{name}/{child}"
            for name in self._root.names_in("")
            for child in self._root.names_in(name)
        )
        unreferenced = []
        for write_dir in (
            child
            for child in children
            if "/write=" in child and child not in referenced
        ):
            partition_dirs = {
                f"{write_dir}/{child}"
                for child in self._root.names_in(write_dir)
                if "=" in child
            }
            unreferenced += (
                sorted(partition_dirs - referenced)
                if partition_dirs & referenced
                else [write_dir]
            )
        return [self._root / folder for folder in unreferenced]


def _find_changed_tables(old: Tables, new: Tables) -> set[str]:
    return {
        name
        for name in old.entries | new.entries
        if old.entries.get(name) != new.entries.get(name)
    }


def _version_file_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:010d}.json"
