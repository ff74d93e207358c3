"""Lookups and upserts in tables that are too large to read or rewrite for every micro-batch."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.store import Tables

UPSERT_VERSION_COLUMN = "_upserted_in"
_LOOKUP_RANGES = 16


def near(stored: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter a table sorted by a non-null ``key`` to a few ranges that cover the keys in ``wanted``.

    The range predicates are pushed down to the Parquet reader, which skips all other pages. Small key sets get one
    range per key, and large but clustered ones, such as new invoice numbers, still skip most of a long history.
    """
    keys_df = wanted.select(key).distinct().repartitionByRange(_LOOKUP_RANGES, key)
    key_ranges = (
        keys_df.withColumn("slice", F.spark_partition_id())
        .groupBy("slice")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return stored.filter(
        reduce(
            or_,
            (F.col(key).between(low, high) for _, low, high in key_ranges),
            F.lit(False),
        )
    )


def _filter_latest_rows(stored: DataFrame) -> DataFrame:
    latest_version = F.max(UPSERT_VERSION_COLUMN).over(
        Window.partitionBy(*stored.schema[UPSERT_VERSION_COLUMN].metadata["keys"])
    )
    return (
        stored.withColumn("_current", F.col(UPSERT_VERSION_COLUMN) == latest_version)
        .filter("_current")
        .drop("_current")
    )


def filter_current_rows(stored: DataFrame) -> DataFrame:
    """Drop rows superseded by later upserts. A table without an upsert version column is returned unchanged."""
    return (
        _filter_latest_rows(stored).drop(UPSERT_VERSION_COLUMN)
        if UPSERT_VERSION_COLUMN in stored.columns
        else stored
    )


def _select_folders_to_compact(tables: Tables, folders: list[str]) -> list[str]:
    """Select the last two folders, then add earlier ones while each is at most twice the size of those selected."""
    sizes = [tables.usage(folder).size for folder in folders]
    start_index = len(folders) - 2
    while start_index > 0 and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
        start_index -= 1
    return folders[start_index:]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row for each value of its non-null ``keys``, stored in key order.

    An upsert appends only the changed rows, tagged with the warehouse version, and readers take the latest row per
    key. A partition holds at most ``max_upserts`` folders, which bounds the row versions per key. Past that limit,
    recent folders are compacted, dropping superseded rows. A large older folder is skipped until they reach half its size.
    """

    name: str
    keys: tuple[str, ...]
    partition_by: str | None = None
    max_upserts: int = 8

    @property
    def _sorted_by(self) -> str:
        return next(key for key in self.keys if key != self.partition_by)

    def read(
        self,
        tables: Tables,
        partitions: Iterable | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally restricted to ``partitions`` and to the keys in ``matching``."""
        df = tables.read(self.name, partitions)
        if matching is not None:
            df = near(df, matching, self._sorted_by).join(
                matching.select(*self.keys), list(self.keys), "left_semi"
            )
        return filter_current_rows(df)

    def with_stored(
        self, tables: Tables, changes_df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Union ``changes_df`` with the current rows for the same keys, ready to be merged and upserted."""
        if self.name not in tables:
            return changes_df
        return changes_df.unionByName(
            self.read(tables, partitions, matching=changes_df).select(
                *changes_df.columns
            )
        )

    def upsert(self, tables: Tables, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key and return the written rows. Call at most once per warehouse version."""
        version_col = F.lit(tables.version).alias(
            UPSERT_VERSION_COLUMN, metadata={"keys": list(self.keys)}
        )
        written_df = tables.append(
            self.name,
            df.select("*", version_col),
            self.partition_by,
            sorted_by=self._sorted_by,
        )
        folders = tables.folders(self.name)
        folders_to_compact = {
            partition: _select_folders_to_compact(tables, folders[partition])
            for partition in tables.fragmented(self.name, self.max_upserts)
        }
        tables.rewrite(self.name, folders_to_compact, _filter_latest_rows)
        return written_df.drop(UPSERT_VERSION_COLUMN)
