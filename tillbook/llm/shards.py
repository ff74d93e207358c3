"""Shard a corpus and compute corpus-wide hash frequencies with a packed shuffle.

Deduplication processes about one hash per word. Shuffling one row per hash would move several times the size of
the corpus. Instead, each shard pre-aggregates its hashes and emits one packed row per hash bucket, and each bucket
returns one packed row per shard. Texts are shuffled once, and later passes reuse that shuffle.

Documents are partitioned by id, so duplicates are spread evenly, and a bucket receives a hash at most once per shard
regardless of its frequency. A task holds one shard or one bucket in memory at a time.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import pack_rows, unpack

_SMALLEST_SHARD = 6 * 2**20
_LARGEST_SHARD = 64 * 2**20
# Minimum amount of text that a packed row must represent to justify its overhead.
_TEXT_BYTES_PER_PACKED_ROW = 400
_SHARDS_PER_CORE = 3


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def pack_by_bucket(
    shard_id: int, sorted_buckets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per non-empty bucket, with that bucket's slice of each column packed as binary."""
    offsets = np.flatnonzero(np.diff(sorted_buckets, prepend=-1, append=-2))
    packed = {name: pack_rows(values, offsets) for name, values in columns.items()}
    bucket_ids = sorted_buckets[offsets[:-1]]
    return pa.table(
        {
            "bucket": bucket_ids,
            "shard": np.full(len(bucket_ids), shard_id, np.int64),
            **packed,
        }
    )


def _slots(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return hash_to_bucket(hashes, num_buckets) << 32 | hashes.astype(np.uint32)


def _sort_documents(documents: pa.Table) -> pa.Table:
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _count_bucket_hashes(received: pa.Table) -> pa.Table:
    keys, offsets = unpack(received["keys"], np.uint32)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, unpack(received["counts"], np.uint32)[0])
    log_frequencies = np.ceil(2 * np.log2(totals)).astype(np.uint8)[key_indices]
    return received.select(["bucket", "shard"]).append_column(
        "magnitudes", pack_rows(log_frequencies, offsets)
    )


def decode_log_frequencies(
    hashes: np.ndarray, frequencies: pa.Table, num_buckets: int
) -> np.ndarray:
    """Decode a shard's rows from ``ShardedCorpus.count`` into the corpus-wide frequency of each of its hashes.

    The scale is logarithmic, and zero means that the hash occurs once. Hashes are keyed by their bucket and 32 bits,
    so collisions overestimate a few frequencies, consistently across shards. Frequencies are never underestimated.
    """
    log_frequencies = unpack(frequencies.sort_by("bucket")["magnitudes"], np.uint8)[0]
    return log_frequencies[
        np.unique(_slots(hashes, num_buckets), return_inverse=True)[1]
    ]


class ShardedCorpus:
    """``documents`` partitioned into shards of about ``shard_bytes`` of text, with an equal number of hash buckets.

    More shards mean less data per packed row, so the default shard size grows with the square root of the corpus size,
    from 6 to 64 MiB. A task needs about twenty times that in memory. Results do not depend on the shard size.

    Callbacks receive a shard's documents sorted by ``doc_id`` (nulls last) and text, in the same order in every pass.
    """

    def __init__(self, documents: DataFrame, shard_bytes: int | None = None):
        corpus_bytes = (
            documents.agg(
                F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
            ).first()[0]
            or 0
        )
        shard_bytes = shard_bytes or np.clip(
            math.sqrt(corpus_bytes * _TEXT_BYTES_PER_PACKED_ROW),
            _SMALLEST_SHARD,
            _LARGEST_SHARD,
        )
        num_cores = documents.sparkSession.sparkContext.defaultParallelism
        self.number = max(
            math.ceil(corpus_bytes / shard_bytes), _SHARDS_PER_CORE * num_cores
        )
        self._documents = documents.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(self.number))
        )

    def count(self, hash_func: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count hashes across all shards. Pass the result to ``apply`` and read it with ``decode_log_frequencies``."""
        num_buckets = self.number

        def count_shard_hashes(documents: pa.Table) -> pa.Table:
            slots, counts = np.unique(
                _slots(hash_func(documents), num_buckets), return_counts=True
            )
            shard_id = documents["shard"][0].as_py()
            return pack_by_bucket(
                shard_id,
                slots >> 32,
                keys=slots.astype(np.uint32),
                counts=counts.astype(np.uint32),
            )

        shards = self._documents.groupBy("shard")
        partial_counts = shards.applyInArrow(
            count_shard_hashes, "bucket long, shard long, keys binary, counts binary"
        )
        return partial_counts.groupBy("bucket").applyInArrow(
            _count_bucket_hashes, "bucket long, shard long, magnitudes binary"
        )

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        side_input: DataFrame,
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the documents with ``side_input`` by shard and call ``func`` on each pair of groups."""
        # For some types, such as timestamps and maps, Spark passes in a different Arrow type than it expects back.
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

        def apply_sorted(documents: pa.Table, received: pa.Table) -> pa.Table:
            return func(_sort_documents(documents), received).cast(arrow_schema)

        return (
            self._documents.groupBy("shard")
            .cogroup(side_input.groupBy("shard"))
            .applyInArrow(apply_sorted, schema)
        )
