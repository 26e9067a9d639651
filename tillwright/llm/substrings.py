"""Deduplicate passages across a corpus, using a count-min sketch as a prefilter.

1. The merged sketches of all blocks give an upper bound on the frequency of each word window.
2. Only windows estimated to repeat are grouped, by a 96-bit fingerprint, to find their first occurrence.
   Each block emits only its local first occurrence, so a passage in every document costs one entry per block.
3. The words of all other windows in a group are removed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwright.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    lengths_to_row_indices,
    pack_binary,
    unpack_binary,
)
from tillwright.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    process_shard_requests,
    build_shard_requests,
    assign_shards,
)
from tillwright.llm.count_min import (
    COUNTERS_PER_HASH,
    estimate_counts,
    get_frequency_levels,
)
from tillwright.llm.words import Words, hash_windows, compute_window_starts

_CANDIDATES_SCHEMA = "block bigint, shard bigint, hashes binary, checks binary, doc_ids binary, starts binary, repeats binary"


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 20,
    block_bytes: int = BLOCK_BYTES,
    counters_per_hash: float = COUNTERS_PER_HASH,
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that duplicates an earlier window.

    Windows are ordered by ``doc_id``, then by position within the document. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by single spaces.
    ``block_bytes`` and ``counters_per_hash`` affect performance only, never the result.

    A null text has no words, and a text with fewer than ``width`` words has no windows. Texts are never
    truncated. Rows that share an id are ordered by text, and the second of two identical rows counts as
    a duplicate of the first. Rows with a null id are excluded from deduplication: they keep all their
    words and cause no removals in other rows. Other columns are ignored, and empty input gives an
    empty result.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    blocks = DocumentBlocks(docs, block_bytes)
    n_shards = blocks.n_shards

    def build_candidates(block: pa.Table, estimates: pa.Table) -> pa.Table:
        return _build_first_occurrence_candidates(
            _Windows(block, width), estimates, n_shards
        )

    def remove_duplicates(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _remove_windows(
            _Windows(block, width), unpack_binary(duplicates["answer"], "<u4")[0]
        )

    estimates = estimate_counts(
        blocks, lambda block: _Windows(block, width).hashes(), counters_per_hash
    )
    duplicates = process_shard_requests(
        blocks.map_answered(estimates, build_candidates, _CANDIDATES_SCHEMA),
        _find_duplicate_windows,
    )
    return blocks.map_answered(
        duplicates,
        remove_duplicates,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


class _Windows:
    """A block's sliding word windows in corpus order, each identified by the index of its first word."""

    def __init__(self, block: pa.Table, width: int):
        self.block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.width = width
        self.words = Words(self.block["text"])
        # Null ids sort last, so dropping them keeps the remaining ids aligned with their rows.
        self.doc_ids = self.block["doc_id"].drop_null().to_numpy()
        self.starts, self.per_doc = compute_window_starts(
            self.words.counts[: len(self.doc_ids)], width
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_windows(self.words.hashes(seed), self.width)[self.starts]


def _build_first_occurrence_candidates(
    windows: _Windows, estimates: pa.Table, n_shards: int
) -> pa.Table:
    """Build shard requests with the block's first occurrence of each potentially duplicated window.

    The ``repeats`` column holds the start indices of later occurrences within the block.
    """
    hashes = windows.hashes()
    candidate_indices = np.flatnonzero(get_frequency_levels(hashes, estimates))
    hashes = hashes[candidate_indices]
    check_hashes = windows.hashes(seed=1)[candidate_indices].astype("<u4")
    doc_ids = windows.doc_ids.repeat(windows.per_doc)[candidate_indices]
    starts = windows.starts[candidate_indices].astype("<u4")
    is_first = _is_first_occurrence(
        np.lexsort((check_hashes, hashes)), hashes, check_hashes
    )

    shards = assign_shards(hashes, n_shards)
    shard_order = shards.argsort(kind="stable")
    first_indices = shard_order[is_first[shard_order]]
    repeat_indices = shard_order[~is_first[shard_order]]
    arrays = {
        "hashes": hashes,
        "checks": check_hashes,
        "doc_ids": doc_ids,
        "starts": starts,
    }
    requests = build_shard_requests(
        windows.block,
        shards[first_indices],
        **{name: values[first_indices] for name, values in arrays.items()}
    )
    repeat_offsets = np.append(
        shards[repeat_indices].searchsorted(requests["shard"].to_numpy()),
        len(repeat_indices),
    )
    return requests.append_column(
        "repeats", pack_binary(starts[repeat_indices], repeat_offsets)
    )


def _find_duplicate_windows(claims: pa.Table) -> pa.Array:
    """Return, for each block, the start indices of windows that duplicate an earlier one in the corpus.

    ``claims`` holds the first-occurrence candidates sent to a single shard, one row per block.
    """
    hashes, offsets = unpack_binary(claims["hashes"], np.uint64)
    check_hashes, starts = (
        unpack_binary(claims[name], "<u4")[0] for name in ("checks", "starts")
    )
    doc_ids = unpack_binary(claims["doc_ids"], np.int64)[0]
    is_duplicate = ~_is_first_occurrence(
        np.lexsort((doc_ids, check_hashes, hashes)), hashes, check_hashes
    )

    repeat_starts, repeat_offsets = unpack_binary(claims["repeats"], "<u4")
    request_indices = np.concatenate(
        [
            lengths_to_row_indices(np.diff(offsets))[is_duplicate],
            lengths_to_row_indices(np.diff(repeat_offsets)),
        ]
    )
    duplicate_starts = np.concatenate([starts[is_duplicate], repeat_starts])[
        request_indices.argsort(kind="stable")
    ]
    return pack_binary(
        duplicate_starts,
        lengths_to_offsets(np.bincount(request_indices, minlength=len(claims))),
    )


def _is_first_occurrence(
    sort_order: np.ndarray, hashes: np.ndarray, check_hashes: np.ndarray
) -> np.ndarray:
    is_first = np.empty(len(sort_order), bool)
    is_first[sort_order] = is_run_start(hashes[sort_order], check_hashes[sort_order])
    return is_first


def _remove_windows(windows: _Windows, starts: np.ndarray) -> pa.Table:
    words = windows.words
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + windows.width] -= 1
    is_removed = coverage_deltas[:-1].cumsum() > 0
    return pa.table(
        {
            "doc_id": windows.block["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(is_removed)[words.offsets]),
            "text": pack_binary(*words.joined(~is_removed)).view(pa.string()),
        }
    )
