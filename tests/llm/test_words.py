import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split
from tillbook.llm import expressions
from tillbook.llm.arrays import (
    lengths_to_offsets,
    distinct_per_row,
    merge_spans,
    pack_rows,
    unpack,
)
from tillbook.llm.samples import bounded_sample
from tillbook.llm.words import TokenizedTexts, iter_utf8_slices

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("ab\x00é🙂 \n\t", max_size=60)))
def test_tokenization_matches_reference_without_hash_collisions(texts):
    words = TokenizedTexts([text.encode() for text in texts])
    expected = [word.encode() for text in texts for word in split(text)]
    assert words.spellings(np.arange(len(words))).to_pylist() == expected
    assert np.diff(words.bounds).tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(words.hashes()))
        == len(set(expected))
        == len(set(zip(words.hashes(), expected)))
    )
    assert len(words.line_starts()) == sum(
        bool(split(line)) for text in texts for line in text.split("\n")
    )


def test_long_word_hash_depends_on_chunk_order():
    a, b = "a" * 8, "b" * 8
    assert (
        len(
            set(
                TokenizedTexts(
                    [f"{a}{a}{b} {a}{b}{a} {b}{a}{a} {a}{a}{b}\0".encode()]
                ).hashes()
            )
        )
        == 4
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(0, 5))))
def test_ragged_arrays_round_trip_and_deduplicate_per_row(rows):
    values, offsets = np.array(sum(rows, []), np.int64), lengths_to_offsets(
        [len(row) for row in rows]
    )
    values, offsets = distinct_per_row(*unpack(pack_rows(values, offsets), np.int64))
    assert [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        sorted(set(row)) for row in rows
    ]


def test_adjacent_spans_merge_within_but_not_across_rows():
    starts, ends = merge_spans(
        np.array([5, 0, 1, 10, 14]), np.array([10, 5, 2, 12, 15]), np.array([0, 10, 20])
    )
    assert list(zip(starts, ends)) == [(0, 10), (10, 12), (14, 15)]


def test_utf8_slices_do_not_split_texts():
    texts = ["x" * 700_000, None, "y" * 3_000_000, "z"]
    slices = list(iter_utf8_slices(pa.array(texts)))
    assert len(slices) > 1 and sum(slices, []) == [
        (text or "").encode() for text in texts
    ]


def test_native_word_split_matches_reference_regex(spark):
    result_rows = (
        documents(spark, EDGE_CASE_TEXTS).select(expressions.words("text")).collect()
    )
    assert [row[0] for row in result_rows] == [split(text) for text in EDGE_CASE_TEXTS]


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(
            spark.range(5000, numPartitions=num_partitions), 40, "id"
        ).collect()
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 40
    )
