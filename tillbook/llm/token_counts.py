"""Count tokens per document and per part, encoding each document only once.

Tokens can cross part boundaries, so encoding parts separately gives counts that do not sum to the document total.
Instead, the full text is encoded, each token is mapped to its character span, and those spans are interval-joined to
the spans of the parts. Both lists are sorted and belong to one document, so the join is a binary search within the
scan. A token that spans several parts is allocated to exactly one, using one of the ``ALLOCATION_RULES``.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    row_sums,
    to_struct_array,
)

# Allocate a token to the part with its first character, its last, or the largest overlap (ties go to the earlier part).
ALLOCATION_RULES = ("first", "last", "largest")
# Pre-tokenisation pattern for byte-level BPE vocabularies. Whitespace is matched in bounded chunks, which gives the
# same splits as a single greedy match but avoids a regex stack overflow on runs of millions of characters.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,999}(?!\S))+|\s+"""
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

_SLICE_BYTES = 2**20
_TOKEN_COUNTS_TYPE = """struct<n_tokens: bigint, n_crossing: bigint,
    sections: array<struct<start: bigint, end: bigint, n_tokens: bigint>>>"""


def load_tokenizer(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a byte-level BPE tokenizer from a ranks file, by default ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``.

    The file is read on the driver and its contents are serialised with the tasks. Special tokens are treated as text.
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    entries = (line.split() for line in vocab_path.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        vocab_path.stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def split_sentences(text: Column | str = "text") -> Column:
    """Split text after each line break and after the space that follows sentence-ending punctuation."""
    return F.regexp_extract_all(
        text, F.lit(r"(?!\z)(?:[^.!?\n]+|[.!?](?! ))*+(?:[.!?] |\n|\z)"), 0
    )


def _get_token_byte_lengths(tokenizer: tiktoken.Encoding) -> np.ndarray:
    lengths = np.zeros(tokenizer.n_vocab, np.int64)
    for token in tokenizer.token_byte_values():
        lengths[tokenizer.encode_single_token(token)] = len(token)
    return lengths


def _get_character_spans(
    content: bytes, byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end character offsets. A span includes characters the token only partly covers."""
    cumulative_chars = np.cumsum(np.frombuffer(content, np.uint8) & 0xC0 != 0x80)
    byte_offsets = lengths_to_offsets(byte_lengths)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, char_offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's part index and whether it spans several. Part ``i`` is ``char_offsets[i]:char_offsets[i + 1]``."""
    first = np.searchsorted(char_offsets, starts, "right") - 1
    last = np.searchsorted(char_offsets, ends, "left") - 1
    is_crossing = first < last
    if rule != "largest":
        return (first if rule == "first" else last), is_crossing
    parts_per_token = (last - first + 1)[is_crossing]
    token_indices = np.repeat(np.flatnonzero(is_crossing), parts_per_token)
    part_indices = concat_ranges(first[is_crossing], parts_per_token)
    overlaps = np.minimum(
        ends[token_indices], char_offsets[part_indices + 1]
    ) - np.maximum(starts[token_indices], char_offsets[part_indices])
    first[is_crossing] = part_indices[
        np.lexsort((-overlaps, token_indices))[lengths_to_offsets(parts_per_token)[:-1]]
    ]
    return first, is_crossing


def _count_batch_tokens(
    parts: pa.ListArray,
    tokenizer: tiktoken.Encoding,
    byte_lengths: np.ndarray,
    rule: str,
) -> pa.Array:
    texts = pc.binary_join(parts, "").to_pylist()
    encoded = [tokenizer.encode_to_numpy(text, disallowed_special=()) for text in texts]
    token_offsets = lengths_to_offsets([len(tokens) for tokens in encoded])
    tokens = np.concatenate([np.empty(0, np.uint32), *encoded])
    char_offsets = lengths_to_offsets(pc.utf8_length(parts.flatten()).to_numpy())
    part_indices, is_crossing = _allocate_tokens(
        *_get_character_spans("".join(texts).encode(), byte_lengths[tokens]),
        char_offsets,
        rule,
    )

    part_offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    doc_starts = np.repeat(char_offsets[part_offsets[:-1]], np.diff(part_offsets))
    counts = np.bincount(part_indices, minlength=len(doc_starts))
    sections = to_list_array(
        to_struct_array(
            start=char_offsets[:-1] - doc_starts,
            end=char_offsets[1:] - doc_starts,
            n_tokens=counts,
        ),
        part_offsets,
    )
    return to_struct_array(
        n_tokens=np.diff(token_offsets),
        n_crossing=row_sums(is_crossing, token_offsets),
        sections=sections,
    )


def _iter_slices(parts: pa.ListArray) -> Iterator[pa.ListArray]:
    doc_bytes = row_sums(
        pc.binary_length(parts.flatten()).to_numpy(),
        lengths_to_offsets(parts.value_lengths().to_numpy()),
    )
    split_points = [
        0,
        *(np.flatnonzero(np.diff(np.cumsum(doc_bytes) // _SLICE_BYTES)) + 1),
        len(parts),
    ]
    return (parts[start:end] for start, end in zip(split_points, split_points[1:]))


def _build_token_counts_column(
    parts: Column, tokenizer: tiktoken.Encoding, rule: str
) -> Column:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {ALLOCATION_RULES}.")
    byte_lengths = _get_token_byte_lengths(tokenizer)

    def count(batch: pa.Array) -> pa.Array:
        slices = _iter_slices(batch.cast(pa.list_(pa.string())))
        return pa.concat_arrays(
            [
                _count_batch_tokens(batch_slice, tokenizer, byte_lengths, rule)
                for batch_slice in slices
            ]
        )

    non_null_parts = F.coalesce(
        F.transform(parts, lambda part: F.coalesce(part, F.lit(""))), F.array()
    )
    return F.arrow_udf(count, _TOKEN_COUNTS_TYPE).asNondeterministic()(non_null_parts)


def count_tokens(
    documents: DataFrame,
    tokenizer: tiktoken.Encoding,
    parts: Column | None = None,
    rule: str = "largest",
) -> DataFrame:
    """Count each document's tokens and allocate them to its ``parts``, which default to ``split_sentences()``.

    ``parts`` is an array of strings that concatenate to the document text. Returns every row, including duplicates,
    with ``n_tokens``, ``n_crossing`` (tokens that span several parts) and ``sections``: each part's character range from
    ``start`` to ``end`` (exclusive) and its ``n_tokens``, which sum to the document total. These replace columns of the
    same name. A null or empty text has no tokens or sections, and a null or empty part has no tokens.
    """
    counts = _build_token_counts_column(
        split_sentences() if parts is None else parts, tokenizer, rule
    )
    with_counts = documents.withColumn("sections", counts)
    return with_counts.withColumns(
        {
            name: F.col("sections")[name]
            for name in ("n_tokens", "n_crossing", "sections")
        }
    )


def count_field_tokens(
    records: DataFrame,
    tokenizer: tiktoken.Encoding,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Run ``count_tokens`` on the concatenated ``fields``, adding a ``field_tokens`` map of field name to token count.

    Each separator counts towards the preceding field, and null fields are treated as empty strings.
    """
    texts = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    parts = F.array(
        *(F.concat(text, F.lit(separator)) for text in texts[:-1]), texts[-1]
    )
    with_counts = count_tokens(records, tokenizer, parts, rule)
    return with_counts.withColumn(
        "field_tokens", F.map_from_arrays(F.lit(list(fields)), "sections.n_tokens")
    )
