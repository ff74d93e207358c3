"""Detect benchmark contamination in documents with a map-side Wu-Manber search that needs no shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    SPANS_TYPE,
    to_list_array,
    merge_spans,
    to_span_array,
    to_struct_array,
)
from tillbook.llm.expressions import let
from tillbook.llm.words import make_text_udf
from tillbook.llm.wu_manber import WuManberMatcher, tokenize_words
from tillbook.sources.scratch import stage

BENCHMARK_CHUNK_BYTES = 16 * 2**20
_RESULT_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")


def _chunk_benchmark(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield the items in one or more chunks, each within ``part_bytes`` unless a single item is larger."""
    chunk, chunk_size = [], 0
    items = benchmark.filter(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string"), "text"
    )
    for item_id, text in items.toLocalIterator():
        encoded = text.encode()
        if chunk and chunk_size + len(encoded) > part_bytes:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append((item_id, encoded))
        chunk_size += len(encoded) + 64
    yield chunk


def _findings(items: list[tuple[str | None, bytes]], window: int) -> Column:
    """Return a struct column with the matches of one benchmark chunk in ``row.text``."""
    matcher = WuManberMatcher([text for _, text in items], window)
    item_ids = pa.array([item_id for item_id, _ in items], pa.string())

    def search(texts: list[bytes]) -> pa.Array:
        words = tokenize_words(texts)
        spans, (row_indices, item_indices) = matcher.search(words)
        row_indices, item_indices = np.divmod(
            np.sort(np.unique(row_indices << 32 | item_indices)), 2**32
        )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            spans=to_span_array(*merge_spans(*spans, words.bounds), words.bounds),
            items=to_list_array(
                item_ids.take(item_indices),
                np.searchsorted(row_indices, np.arange(len(texts) + 1)),
            ),
        )

    return make_text_udf(
        search, f"struct<n_words: bigint, spans: {SPANS_TYPE}, items: array<string>>"
    )("row.text")


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """

    def merge(endpoints: Column) -> Column:
        starts, ends = endpoints[0], endpoints[1]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge)


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with a ``found`` array holding one result per benchmark chunk."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    matches_df = documents.select(F.struct("*").alias("row"))
    for chunk_index, chunk in enumerate(_chunk_benchmark(benchmark, part_bytes)):
        if chunk_index == 0:
            matches_df = matches_df.withColumn(
                "found", F.array(_findings(chunk, window))
            )
        else:
            # Materialise the previous pass so that a task never holds the search tables of two chunks at once.
            matches_df = stage(matches_df).withColumn(
                "found", F.array_append("found", _findings(chunk, window))
            )
    return matches_df


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Find every ``window``-word n-gram of a ``benchmark`` item (``item_id``, ``text``) in the documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so matching ignores
    punctuation and spacing. An item shorter than ``window`` must match in full; one without words matches nothing.

    Returns every input row, including duplicates, with ``n_words``, ``n_hit`` (number of matched words), ``hit_spans``
    (word positions from ``start`` to ``end``, exclusive), ``item_ids`` (distinct, as sorted strings) and
    ``contaminated``. These overwrite existing columns of the same names. A null text has no words. An item with a null
    id still matches but is omitted from ``item_ids``, items that share an id count as one, and an empty benchmark
    matches nothing.

    Executors receive the search tables for at most ``part_bytes`` of benchmark text at a time; the tables are about ten
    times that size. Each additional chunk costs a pass over the documents, so set it as high as memory allows.
    """
    chunk_matches = F.col("found")
    spans = F.col("spans")
    matches_df = _find_benchmark_matches(
        documents.drop(*_RESULT_COLUMNS), benchmark, window, part_bytes
    )
    return matches_df.withColumn(
        "spans", _merge_overlapping_spans(F.flatten(chunk_matches["spans"]))
    ).select(
        "row.*",
        chunk_matches[0]["n_words"].alias("n_words"),
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_hit"),
        spans.alias("hit_spans"),
        F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(chunk_matches["items"])))
        ).alias("item_ids"),
        (F.size(spans) > 0).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return the documents in which ``find_benchmark_passages`` finds no match, with their schema unchanged."""
    matches_df = _find_benchmark_matches(documents, benchmark, window, part_bytes)
    return matches_df.filter(F.size(F.flatten("found.spans")) == 0).select("row.*")
