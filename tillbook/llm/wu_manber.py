"""Wu-Manber multi-pattern search (1994), applied to words instead of characters.

A window as wide as the patterns slides over the text. Its last block of words is looked up in a shift table, which
gives the distance the window can advance without missing a match. Only when the shift is zero are the patterns with
that suffix read from their hash bucket, filtered by their first word, and compared with the text byte for byte.
The search is vectorised: texts are split into lanes with one window each, and every step advances all the windows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow.compute as pc

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges
from tillbook.llm.words import ALPHANUMERIC, TokenizedTexts, mix64

_LANE_WORDS = 64
_SLOTS_PER_BLOCK = 16
_WORDS_PER_BATCH = 2**18


def tokenize_words(texts: Sequence[bytes]) -> TokenizedTexts:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    return TokenizedTexts(texts, ALPHANUMERIC, lower=True)


class _PatternTables:
    """Shift table and hash buckets for the patterns of one width.

    Each width has separate tables because a single short pattern would otherwise limit every shift.
    """

    def __init__(
        self,
        words: TokenizedTexts,
        word_ids: np.ndarray,
        starts: np.ndarray,
        width: int,
    ):
        self.width = width
        self.block = min(3, (width + 2) // 3)

        # Assign an ID to each distinct pattern by extending prefix IDs one word at a time.
        pattern_ids = np.zeros(len(starts), np.int64)
        for offset in range(width):
            prefix_keys = pattern_ids << 32 | word_ids[starts + offset]
            _, first_indices, pattern_ids = np.unique(
                prefix_keys, return_index=True, return_inverse=True
            )
        source_indices = np.searchsorted(words.bounds, starts, "right") - 1
        pattern_source_pairs = np.unique(
            pattern_ids << 32 | source_indices, return_counts=True
        )[0]
        self.sources = pattern_source_pairs.astype(np.int32)
        self.source_bounds = lengths_to_offsets(np.bincount(pattern_source_pairs >> 32))
        self.starts = starts[first_indices]

        self.slot_bits = max(
            10,
            (
                _SLOTS_PER_BLOCK
                * (len(starts) + width * len(np.unique(source_indices)))
            ).bit_length()
            - 1,
        )
        max_shift = min(width - self.block + 1, 255)
        self.shifts = np.full(2**self.slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(words, self.starts + width - 1 - shift)] = shift
        keys = self._bucket_keys(words, self.starts)
        self.bucket_patterns = np.argsort(keys).astype(np.int32)
        self.bucket_keys = keys[self.bucket_patterns]

    def _slots(
        self, words: TokenizedTexts, last_word_indices: np.ndarray
    ) -> np.ndarray:
        hashes = words.sketches(last_word_indices)
        for offset in range(1, self.block):
            hashes = mix64(hashes) + words.sketches(last_word_indices - offset)
        return (hashes >> (64 - self.slot_bits)).view(np.int64)

    def _bucket_keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Return keys with the suffix slot (the bucket) in the high 32 bits and the first word's hash in the low 32."""
        return self._slots(words, starts + self.width - 1) << 32 | words.sketches(
            starts
        ).astype(np.uint32)

    def stops(self, words: TokenizedTexts) -> np.ndarray:
        """Scan the texts and return the start positions of the windows whose shift is zero."""
        lane_counts = -(
            -np.maximum(np.diff(words.bounds) - self.width + 1, 0) // _LANE_WORDS
        )
        cursors = (
            np.repeat(words.bounds[:-1], lane_counts)
            + self.width
            - 1
            + _LANE_WORDS * concat_ranges(0, lane_counts)
        )
        lane_ends = np.minimum(
            cursors + _LANE_WORDS, np.repeat(words.bounds[1:], lane_counts)
        )
        zero_shift_positions = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors)]
            zero_shift_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(zero_shift_positions) - self.width + 1

    def candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate matches as arrays of start positions and pattern IDs, in batches of bounded size."""
        starts = self.stops(words)
        keys = self._bucket_keys(words, starts)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        counts = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        batch_ids = lengths_to_offsets(counts)[:-1] * self.width // _WORDS_PER_BATCH
        for batch in np.split(
            np.arange(len(starts)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            yield np.repeat(starts[batch], counts[batch]), self.bucket_patterns[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]


class WuManberMatcher:
    """Matcher for every n-gram of ``window`` words in the source texts.

    A source shorter than ``window`` is a single pattern. Sources with no words are ignored.
    """

    def __init__(self, sources: Sequence[bytes], window: int):
        words = tokenize_words(sources)
        word_counts = np.diff(words.bounds)
        widths = np.minimum(word_counts, window)
        vocabulary: dict[bytes, int] = {}
        spans = zip(words.starts, words.ends)
        word_ids = (
            vocabulary.setdefault(words.data[start:end], len(vocabulary))
            for start, end in spans
        )
        self._word_ids = np.fromiter(word_ids, np.int32, len(words))
        self._vocabulary = words.spellings(
            np.unique(self._word_ids, return_index=True)[1]
        )
        self.tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            source_indices = np.flatnonzero(widths == width)
            starts = concat_ranges(
                words.bounds[source_indices], word_counts[source_indices] - width + 1
            )
            self.tables.append(_PatternTables(words, self._word_ids, starts, width))

    def _confirmed(
        self, tables: _PatternTables, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = []
        for starts, pattern_ids in tables.candidates(words):
            offsets = np.arange(tables.width)
            pattern_words = self._vocabulary.take(
                self._word_ids[(tables.starts[pattern_ids, None] + offsets).ravel()]
            )
            words_equal = pc.equal(
                words.spellings((starts[:, None] + offsets).ravel()), pattern_words
            )
            is_match = (
                words_equal.to_numpy(zero_copy_only=False)
                .reshape(-1, tables.width)
                .all(axis=1)
            )
            matches.append(np.stack((starts[is_match], pattern_ids[is_match])))
        return tuple(np.concatenate(matches, axis=1))

    def search(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the (start, end) word span of every match, and the matching (text, source) index pairs.

        Both arrays have two rows. The pairs may contain duplicates.
        """
        spans = [np.empty((2, 0), np.int64)]
        pairs = [np.empty((2, 0), np.int64)]
        for tables in self.tables:
            starts, pattern_ids = self._confirmed(tables, words)
            spans.append(np.stack((starts, starts + tables.width)))
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            text_indices, pattern_ids = np.divmod(
                np.unique(text_indices << 32 | pattern_ids), 2**32
            )
            source_offsets = tables.source_bounds[pattern_ids]
            source_counts = tables.source_bounds[pattern_ids + 1] - source_offsets
            pairs.append(
                np.stack(
                    (
                        np.repeat(text_indices, source_counts),
                        tables.sources[concat_ranges(source_offsets, source_counts)],
                    )
                )
            )
        return np.concatenate(spans, axis=1), np.concatenate(pairs, axis=1)
