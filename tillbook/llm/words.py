"""Vectorised tokenization and word hashing for batches of UTF-8 encoded texts."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges

WHITESPACE = b" \t\n\v\f\r"

_SLICE_BYTES = 2**20
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def byte_class(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``predicate`` to 1 and all others to 0."""
    return bytes(predicate(bytes([code])) for code in range(256))


NON_WHITESPACE = byte_class(lambda byte: byte not in WHITESPACE)
ALPHANUMERIC = byte_class(lambda byte: byte.isalnum() or not byte.isascii())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, family: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of the ``width``-word window at each start. ``family`` selects the hash function."""
    multiplier = mix64(np.array([family + 1], np.uint64))[0] | 1
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset:][starts]
        hashes *= multiplier
        hashes ^= hashes >> 32
    return mix64(hashes)


class TokenizedTexts:
    """A batch of texts split into words, where a word is a maximal run of bytes in a ``byte_class``.

    ``data`` holds the concatenated texts, each surrounded by newlines, and ``text_starts`` their byte offsets. Word
    ``i`` is ``data[starts[i]:ends[i]]``. The words of text ``j`` have indices ``bounds[j]:bounds[j + 1]``.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        word_bytes: bytes = NON_WHITESPACE,
        lower: bool = False,
    ):
        joined = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = joined.lower() if lower else joined
        is_word_byte = self.flags(word_bytes)
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that belong to the given ``byte_class``."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def line_starts(self) -> np.ndarray:
        """Return the index of the first word on each line, skipping lines with no words."""
        next_word_indices = np.searchsorted(
            self.starts, np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        )
        return next_word_indices[np.diff(next_word_indices, append=len(self)) > 0]

    def stems(self, lengths: Sequence[int]) -> list[np.ndarray]:
        """Hash the prefix of every word, returning one array per prefix length (at most eight bytes)."""
        prefixes = self._leading(self.starts, self.ends - self.starts)
        return [
            mix64(prefixes & _LOW_BYTE_MASKS[length]) + np.uint64(length)
            for length in lengths
        ]

    def sketches(self, indices: np.ndarray) -> np.ndarray:
        """Return a cheap hash of each selected word, based on its length and first eight bytes."""
        starts = self.starts[indices]
        return self._piece_hashes(starts, self.ends[indices] - starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every whole word."""
        lengths = self.ends - self.starts
        hashes = self._piece_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            self._piece_hashes(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow binary array."""
        lengths = self.ends[indices] - self.starts[indices]
        content = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], lengths)
        ]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(content),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(indices), buffers)

    def _leading(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def _piece_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return mix64(
            self._leading(starts, remaining_bytes)
            + remaining_bytes.view(np.uint64) * _GOLDEN
        )


def iter_utf8_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield texts as UTF-8 bytes in batches of about 1 MB, which keeps intermediate arrays small.

    A text is never split across batches, and at least one batch is always yielded.
    """
    batch, batch_bytes = [], 0
    for text in texts:
        if batch_bytes >= _SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        batch_bytes += len(batch[-1]) + 1
    yield batch


def make_text_udf(
    batch_func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a list of texts to an Arrow array with one value per text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_func(batch) for batch in iter_utf8_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimiser does not copy it into a filter and evaluate it twice.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()
