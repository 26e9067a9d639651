"""Vectorized word splitting, word hashing and n-gram hashing for batches of texts.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. All of those are single bytes in UTF-8, so texts are never decoded.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwright.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    concat_ranges,
    unpack_binary,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


class Words:
    """Texts split into words: word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words.

    A null text has no words. Every word in ``data`` is followed by whitespace.
    """

    def __init__(self, texts: ArrowColumn):
        # Padding separates the texts and keeps an 8-byte read from any position in a word in bounds.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" " * 8
        )
        self.data, bounds = unpack_binary(padded)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_bounds[0::2]
        self.ends = word_bounds[1::2]
        self.offsets = self.starts.searchsorted(bounds)
        self.counts = np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        if len(self.starts) == 0:
            return np.empty(0, np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            salt = (remaining_bytes + (seed << 32)).astype(np.uint64) * _GOLDEN_RATIO_64
            return mix64(
                mix64(
                    uint64_view[starts]
                    & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
                )
                + salt
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = long_word_idx.repeat(n_tail_chunks)
        byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes

    def joined(self, keep_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join each text's words selected by ``keep_mask`` with single spaces, returning bytes and text offsets."""
        word_idx = np.flatnonzero(keep_mask)
        text_bounds = word_idx.searchsorted(self.offsets)
        has_separator = np.ones(len(word_idx), bool)
        has_separator[text_bounds[text_bounds > 0] - 1] = False
        lengths = self.ends[word_idx] - self.starts[word_idx] + has_separator
        content = self.data[concat_ranges(self.starts[word_idx], lengths)]
        offsets = lengths_to_offsets(lengths)
        content[offsets[1:][has_separator] - 1] = 0x20
        return content, offsets[text_bounds]


def compute_window_starts(
    word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every ``width``-word window that fits in one text, and the window count per text."""
    n_windows = np.maximum(word_counts - width + 1, 0)
    return concat_ranges(lengths_to_offsets(word_counts)[:-1], n_windows), n_windows


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words. Each step merges two windows into one up to twice as wide."""
    hashes, current_width = word_hashes, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes
