"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for one segment of token ids.

Each id is split into chunks of bits, least significant first. Level 0 stores the first chunk of every id,
level 1 the second chunk of ids that need one, and so on. A continuation bitmap flags the entries that
have another chunk, and an entry's rank (the number of set bits before it) is its index in the next level.
A rank directory answers rank queries in constant time, so any id can be read without decoding its neighbours.

Binary layout (little-endian, each section padded to a multiple of eight bytes)::

    "DAC1"   uint32 number of levels   per level: uint32 chunk width, uint32 number of entries
    per level: one bit plane for each bit of the chunk, least significant first
               except in the last level: the continuation bitmap, and the uint32 count of its set bits
               before every 512th entry
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAGIC = b"DAC1"
WORDS_PER_RANK = 8

# Overhead per entry in bits: the continuation bit plus the amortized cost of the rank directory.
_CONTINUATION_BITS = 1 + 32 / (64 * WORDS_PER_RANK)


def find_optimal_widths(ids: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size of ``ids``, using dynamic programming."""
    n_bits = max(1, int(ids.max(initial=0)).bit_length())
    best: dict[int, tuple[float, list[int]]] = {}
    for start in reversed(range(n_bits)):
        n_entries = np.count_nonzero(ids >= 2**start) if start else len(ids)
        candidates = [(n_entries * (n_bits - start), [n_bits - start])]
        for stop, (cost, widths) in best.items():
            candidates.append(
                (
                    n_entries * (stop - start + _CONTINUATION_BITS) + cost,
                    [stop - start, *widths],
                )
            )
        best[start] = min(candidates)
    return best[0][1]


def encode(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids as a directly addressable code. Requires fewer than 2**32 ids."""
    widths, remaining = find_optimal_widths(ids), ids.astype(np.uint32)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(remaining)]
        sections += [
            _pack_bitmap(remaining & np.uint32(1 << bit) != 0) for bit in range(width)
        ]
        if level < len(widths):
            remaining = remaining >> width
            continuation = _pack_bitmap(remaining != 0)
            popcounts = np.bitwise_count(continuation)
            ranks = (popcounts.cumsum(dtype="<u4") - popcounts)[::WORDS_PER_RANK]
            sections += [
                continuation,
                np.append(ranks, np.zeros(len(ranks) % 2, "<u4")),
            ]
            remaining = remaining.compress(remaining != 0)
    return b"".join(
        [
            MAGIC,
            np.array(header, "<u4").tobytes(),
            *(section.tobytes() for section in sections),
        ]
    )


class _Level(NamedTuple):
    shift: int
    n_entries: int
    planes: np.ndarray
    goes_on: np.ndarray | None
    ranks: np.ndarray | None


class AddressableCode:
    """Zero-copy reader for the output of :func:`encode`."""

    def __init__(self, code: bytes | memoryview):
        if bytes(code[:4]) != MAGIC:
            raise ValueError("these bytes are not a directly addressable code")
        self._levels = list(_read_levels(np.frombuffer(code, "<u8")))

    def __len__(self) -> int:
        return self._levels[0].n_entries

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``. The cost of each lookup is independent of the number of encoded ids."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError(f"positions must lie from 0 to {len(self) - 1}")
        ids = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        for level in self._levels:
            for bit, plane in enumerate(level.planes, level.shift):
                ids[pending] |= _get_bits(plane, positions).astype(np.uint32) << bit
            if level.goes_on is not None:
                has_next_chunk = _get_bits(level.goes_on, positions)
                pending = pending[has_next_chunk]
                positions = _rank(level, positions[has_next_chunk])
        return ids

    def decode(self) -> np.ndarray:
        """Decode all ids in order."""
        high_bits = None
        for level in reversed(self._levels):
            ids = np.zeros(level.n_entries, "<u4")
            for bit, plane in enumerate(level.planes, level.shift):
                ids |= _unpack_bitmap(plane, level.n_entries).astype(np.uint32) << bit
            if high_bits is not None:
                ids[
                    np.flatnonzero(_unpack_bitmap(level.goes_on, level.n_entries))
                ] |= high_bits
            high_bits = ids
        return high_bits


def _read_levels(words: np.ndarray) -> Iterator[_Level]:
    n_levels = int(words[0] >> 32)
    widths, sizes = words[1 : 1 + n_levels].view("<u4").reshape(-1, 2).T.tolist()
    remaining = words[1 + n_levels :]
    for level, (shift, width, n_entries) in enumerate(
        zip(itertools.accumulate([0, *widths]), widths, sizes), 1
    ):
        n_words = -(-n_entries // 64)
        continuation = None
        ranks = None
        planes, remaining = np.split(remaining, [width * n_words])
        if level < n_levels:
            continuation, rank_pairs, remaining = np.split(
                remaining, [n_words, n_words + -(-n_words // (2 * WORDS_PER_RANK))]
            )
            ranks = rank_pairs.view("<u4")
        yield _Level(
            shift, n_entries, planes.reshape(width, n_words), continuation, ranks
        )


def _pack_bitmap(bits: np.ndarray) -> np.ndarray:
    words = np.zeros(-(-len(bits) // 64), "<u8")
    words.view(np.uint8)[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
    return words


def _unpack_bitmap(bitmap: np.ndarray, n_bits: int) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), count=n_bits, bitorder="little").view(
        bool
    )


def _get_bits(bitmap: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bitmap[positions // 64] >> (positions % 64).astype(np.uint64)) & 1 == 1


def _rank(level: _Level, positions: np.ndarray) -> np.ndarray:
    """Count set continuation bits before each position, using one directory lookup and at most eight popcounts."""
    word_index = positions // 64
    low_mask = (np.uint64(1) << (positions % 64).astype(np.uint64)) - 1
    ranks = level.ranks[word_index // WORDS_PER_RANK].astype(
        np.int64
    ) + np.bitwise_count(level.goes_on[word_index] & low_mask)
    for offset in range(1, WORDS_PER_RANK):
        ranks += np.bitwise_count(
            level.goes_on.take(word_index - offset, mode="clip")
        ) * (word_index % WORDS_PER_RANK >= offset)
    return ranks
