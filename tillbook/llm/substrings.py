"""Exact substring deduplication with difference-cover anchors (Burkhardt and Kärkkäinen, 2003).

A difference cover is a set of residues such that any two positions can be shifted into the set by a common offset of
less than one period. Short *anchors* are hashed only at those positions. Two identical windows therefore always
contain an identical anchor at the same offset, regardless of their positions in their documents. There are three passes:

1. Count anchors across the corpus.
2. Extend each repeated anchor to the windows that contain it, and find each window's first occurrence.
3. Remove all other occurrences from their documents.

Occurrences are never compared pairwise, so the cost stays linear even for a passage in a third of all documents.
Windows are keyed by their hash bucket and 64 additional bits. Bucket size is bounded, so the collision rate is about
one in 10^13 windows with a shared anchor, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.arrays import (
    SPANS_TYPE,
    lengths_to_offsets,
    merge_spans,
    pack_rows,
    concat_ranges,
    row_sums,
    to_span_array,
    unpack,
)
from tillbook.llm.shards import (
    ShardedCorpus,
    hash_to_bucket,
    decode_log_frequencies,
    pack_by_bucket,
)
from tillbook.llm.words import TokenizedTexts, iter_utf8_slices, hash_windows

# Perfect difference sets, keyed by period. These are the smallest possible difference covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
_MIN_ANCHOR_WORDS = 8
_RESULT_SCHEMA = f"text string, n_words long, n_removed long, removed {SPANS_TYPE}"


@dataclass(frozen=True)
class _Anchoring:
    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "_Anchoring":
        """Choose the sparsest cover whose anchors are still long enough not to repeat by chance."""
        max_period = max(1, window + 1 - _MIN_ANCHOR_WORDS)
        return cls(
            window, max(period for period in DIFFERENCE_COVERS if period <= max_period)
        )

    def anchors(
        self, hashes: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every anchor."""
        width = self.window - self.period + 1
        num_positions = np.maximum(np.diff(doc_offsets) - width + 1, 0)
        num_periods = -(-num_positions // self.period)
        offsets = self.period * concat_ranges(0, num_periods)[:, None] + np.array(
            DIFFERENCE_COVERS[self.period]
        )
        starts = (np.repeat(doc_offsets[:-1], num_periods)[:, None] + offsets)[
            offsets < np.repeat(num_positions, num_periods)[:, None]
        ]
        return starts, hash_windows(hashes, starts, width)

    def extend(self, anchors: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
        """Return the sorted start positions of all windows that contain one of ``anchors``."""
        doc_indices = np.searchsorted(doc_offsets, anchors, "right") - 1
        first = np.maximum(anchors - self.period + 1, doc_offsets[doc_indices])
        last = np.minimum(anchors, doc_offsets[doc_indices + 1] - self.window)
        starts, ends = merge_spans(
            first[first <= last], last[first <= last] + 1, doc_offsets
        )
        return concat_ranges(starts, ends - starts)


def _hash_words(documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes, word_counts = [], []
    for texts in iter_utf8_slices(documents["text"]):
        words = TokenizedTexts(texts)
        hashes.append(words.hashes())
        word_counts.append(np.diff(words.bounds))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(word_counts))


def _find_candidate_windows(shards: ShardedCorpus, anchoring: _Anchoring) -> DataFrame:
    """Return each shard's first occurrence of every window with a shared anchor, and its within-shard ``repeats``."""
    num_buckets = shards.number

    def find_shard_candidates(documents: pa.Table, frequencies: pa.Table) -> pa.Table:
        hashes, doc_offsets = _hash_words(documents)
        anchors, anchor_hashes = anchoring.anchors(hashes, doc_offsets)
        starts = anchoring.extend(
            anchors[
                decode_log_frequencies(anchor_hashes, frequencies, num_buckets) > 0
            ],
            doc_offsets,
        )
        keys = hash_windows(hashes, starts, anchoring.window)
        buckets = hash_to_bucket(
            hash_windows(hashes, starts, anchoring.window, family=1), num_buckets
        )
        order = np.lexsort((keys, buckets))
        starts = starts[order].astype(np.uint32)
        keys = keys[order]
        buckets = buckets[order]
        is_first = np.ones(len(starts), bool)
        is_first[1:] = (keys[1:] != keys[:-1]) | (buckets[1:] != buckets[:-1])

        doc_ids = (
            documents["doc_id"]
            .cast(pa.int64())
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()
        )
        window_doc_ids = doc_ids[
            np.searchsorted(doc_offsets, starts[is_first], "right") - 1
        ]
        packed = pack_by_bucket(
            documents["shard"][0].as_py(),
            buckets[is_first],
            keys=keys[is_first],
            ids=window_doc_ids,
            starts=starts[is_first],
        )
        repeat_runs = np.stack(
            merge_spans(starts[~is_first], starts[~is_first] + 1, doc_offsets), axis=1
        )
        repeats = [
            repeat_runs.tobytes() if row == 0 else b"" for row in range(len(packed))
        ]
        return packed.append_column("repeats", pa.array(repeats, pa.binary()))

    frequencies = shards.count(
        lambda documents: anchoring.anchors(*_hash_words(documents))[1]
    )
    schema = "bucket long, shard long, keys binary, ids binary, starts binary, repeats binary"
    return shards.apply(find_shard_candidates, frequencies, schema)


def _find_cross_shard_duplicates(claims: pa.Table) -> pa.Table:
    """For each shard, return the windows that also occur in a document with a smaller id."""
    keys, offsets = unpack(claims["keys"], np.uint64)
    doc_ids = unpack(claims["ids"], np.int64)[0]
    starts = unpack(claims["starts"], np.uint32)[0]
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    min_doc_ids = np.full(len(distinct_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, key_indices, doc_ids)
    duplicate_indices = np.flatnonzero(doc_ids > min_doc_ids[key_indices])
    duplicate_starts = pack_rows(
        starts[duplicate_indices], np.searchsorted(duplicate_indices, offsets)
    )
    return claims.select(["shard", "repeats"]).append_column("beaten", duplicate_starts)


def _remove_word_spans(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    """Remove spans of words from ``text``, preserving a line break next to a span removed from the middle."""
    words = TokenizedTexts([text.encode()])
    data = words.data[: words.text_starts[1] - 1]
    pieces = []
    position = words.text_starts[0]
    for start, end in zip(starts, ends):
        if start > 0:
            pieces.append(data[position : words.ends[start - 1]])
        position = words.starts[end] if end < len(words) else len(data)
        if start > 0 and end < len(words):
            gaps = (
                data[words.ends[start - 1] : words.starts[start]],
                data[words.ends[end - 1] : position],
            )
            pieces.append(max(gaps, key=lambda gap: gap.count(b"\n")))
    return b"".join([*pieces, data[position:]]).decode()


def _remove_duplicate_windows(
    documents: pa.Table, duplicates: pa.Table, window: int
) -> dict[str, pa.Array]:
    word_counts = np.concatenate(
        [
            np.diff(TokenizedTexts(texts).bounds)
            for texts in iter_utf8_slices(documents["text"])
        ]
    )
    doc_offsets = lengths_to_offsets(word_counts)
    duplicate_starts = unpack(duplicates["beaten"], np.uint32)[0].astype(np.int64)
    repeat_runs = (
        unpack(duplicates["repeats"], np.uint32)[0].astype(np.int64).reshape(-1, 2)
    )
    last_starts = np.concatenate((duplicate_starts, repeat_runs[:, 1] - 1))
    starts, ends = merge_spans(
        np.concatenate((duplicate_starts, repeat_runs[:, 0])),
        last_starts + window,
        doc_offsets,
    )

    texts = documents["text"].to_pylist()
    span_offsets = np.searchsorted(starts, doc_offsets)
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        texts[row] = _remove_word_spans(
            texts[row],
            starts[row_spans] - doc_offsets[row],
            ends[row_spans] - doc_offsets[row],
        )
    return {
        "text": pa.array(texts, pa.string()),
        "n_words": pa.array(word_counts),
        "n_removed": pa.array(row_sums(ends - starts, span_offsets)),
        "removed": to_span_array(starts, ends, doc_offsets),
    }


def _deduplicate_substrings(
    documents: DataFrame, window: int, shard_bytes: int | None
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the result with input columns aliased to avoid collisions, and expressions that restore their names."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    names = documents.columns
    aliases = [
        name if name in ("doc_id", "text") else f"carried_{i}"
        for i, name in enumerate(names)
    ]
    documents = documents.toDF(*aliases)
    passthrough_fields = [field for field in documents.schema if field.name != "text"]

    def deduplicate_shard(shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        return pa.table(
            {field.name: shard[field.name] for field in passthrough_fields}
            | _remove_duplicate_windows(shard, duplicates, window)
        )

    shards = ShardedCorpus(documents, shard_bytes)
    candidates = _find_candidate_windows(shards, _Anchoring.for_window(window))
    duplicates = candidates.groupBy("bucket").applyInArrow(
        _find_cross_shard_duplicates, "shard long, repeats binary, beaten binary"
    )
    deduplicated = shards.apply(
        deduplicate_shard,
        duplicates,
        StructType(
            [*passthrough_fields, *StructType.fromDDL(_RESULT_SCHEMA)]
        ).toNullable(),
    )
    return deduplicated, {
        name: F.col(alias).alias(name) for name, alias in zip(names, aliases)
    }


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, shard_bytes: int | None = None
) -> DataFrame:
    """Keep only the first occurrence of every sequence of ``window`` words.

    Words are split on whitespace and compared exactly. A word is removed if it lies in a window that also starts
    earlier, in a document with a smaller id or in the same document. All windows are evaluated against the input.

    Returns every row with the deduplicated ``text``, the original ``n_words``, ``n_removed``, and the ``removed`` spans
    as word positions from ``start`` to ``end`` (exclusive). These four replace columns of the same name; other columns
    are preserved. Texts with nothing to remove are unchanged, including those that are null, empty or shorter than a
    window. A fully duplicated text becomes empty. Rows with the same id are ordered by text, so one of two identical
    rows keeps its words. Rows with a null id are ordered last.
    """
    result_columns = ("n_words", "n_removed", "removed")
    deduplicated, columns = _deduplicate_substrings(
        documents.drop(*result_columns), window, shard_bytes
    )
    return deduplicated.select(*columns.values(), *result_columns)


def drop_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    length_column: str | None = None,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Like ``remove_repeated_passages``, but return only the input columns and drop rows that lose every word.

    If ``length_column`` exists, it is updated to the new character count for each shortened text.
    """
    deduplicated, columns = _deduplicate_substrings(documents, window, shard_bytes)
    is_changed = F.col("n_removed") > 0
    if length_column in columns:
        length = F.length("text").cast(documents.schema[length_column].dataType)
        columns[length_column] = (
            F.when(is_changed, length)
            .otherwise(columns[length_column])
            .alias(length_column)
        )
    return deduplicated.filter(
        ~is_changed | (F.col("n_removed") < F.col("n_words"))
    ).select(*columns.values())
