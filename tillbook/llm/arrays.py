"""NumPy and Arrow helpers for ragged arrays stored as a flat array of values plus row offsets.

Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to zero."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    return np.diff(lengths_to_offsets(values)[offsets])


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, along with the new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def lookup_sorted(
    sorted_hashes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up 64-bit hashes, returning the indices of the matching ``keys`` and their positions in ``sorted_hashes``."""
    prefilter = np.zeros(2**20, bool)
    prefilter[sorted_hashes.view(np.int64) & (len(prefilter) - 1)] = True
    candidate_indices = np.flatnonzero(
        prefilter[keys.view(np.int64) & (len(prefilter) - 1)]
    )
    positions = np.minimum(
        np.searchsorted(sorted_hashes, keys[candidate_indices]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == keys[candidate_indices]
    return candidate_indices[is_match], positions[is_match]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans of a flat array that overlap or are adjacent within the same row. The result is sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > running_max_end[:-1]) | (
        np.diff(np.searchsorted(offsets, starts, "right")) > 0
    )
    return starts[is_new_span], running_max_end[np.roll(is_new_span, -1)]


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert sorted spans of a flat array to a ``SPANS_TYPE`` column, with positions relative to each row's start."""
    span_offsets = np.searchsorted(starts, offsets)
    row_starts = offsets[offsets_to_row_indices(span_offsets)]
    return to_list_array(
        to_struct_array(start=starts - row_starts, end=ends - row_starts), span_offsets
    )


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into one binary value, which Spark transfers many times faster than an array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack(packed: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_rows`` back into values and offsets."""
    rows = packed.to_pylist()
    return (
        np.frombuffer(b"".join(rows), dtype),
        lengths_to_offsets([len(row) for row in rows]) // np.dtype(dtype).itemsize,
    )
