"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) of all hashes in a corpus.

A fixed-size sketch saturates as the corpus grows, and one that grows cannot be broadcast, so this one
is sharded. Each block builds a sparse sketch of its own hashes: a 32-bit address, which determines
the hash's counter in every row, and an increment. Each shard sums these into dense rows of counters
and sends each block the minimum counter for each of its addresses. Collisions only increase counters,
so no count is ever underestimated.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwright.llm.arrays import is_run_start, pack_binary, unpack_binary
from tillwright.llm.blocks import (
    DocumentBlocks,
    process_shard_requests,
    build_shard_requests,
    assign_shards,
)
from tillwright.llm.words import mix64

# With these defaults, about 1% of hashes that occur once are estimated to occur more than once.
DEPTH = 3
COUNTERS_PER_HASH = 4.0

_UINT8_MAX = 255
_LEVELS_PER_DOUBLING = 8


def estimate_counts(
    blocks: DocumentBlocks,
    extract_hashes: Callable[[pa.Table], np.ndarray],
    counters_per_hash: float = COUNTERS_PER_HASH,
) -> DataFrame:
    """Sketch each block's ``extract_hashes`` output and return the responses for :func:`get_frequency_levels`."""
    n_shards = blocks.n_shards

    def sketch_block(block: pa.Table) -> pa.Table:
        hashes, counts = np.unique(extract_hashes(block), return_counts=True)
        increments = counts.clip(max=_UINT8_MAX).astype(np.uint8)
        return build_shard_requests(
            block,
            assign_shards(hashes, n_shards),
            addresses=hashes.astype("<u4"),
            amounts=increments,
        )

    def merge_sketches(sketches: pa.Table) -> pa.Array:
        addresses, offsets = unpack_binary(sketches["addresses"], "<u4")
        estimates = compute_count_min_estimates(
            addresses, unpack_binary(sketches["amounts"])[0], counters_per_hash
        )
        levels = np.ceil(
            _LEVELS_PER_DOUBLING * np.log2(estimates, dtype=np.float32)
        ).clip(max=_UINT8_MAX)
        return pack_binary(levels.astype(np.uint8), offsets)

    return process_shard_requests(
        blocks.map(
            sketch_block, "block bigint, shard bigint, addresses binary, amounts binary"
        ),
        merge_sketches,
    )


def compute_count_min_estimates(
    addresses: np.ndarray, increments: np.ndarray, counters_per_hash: float
) -> np.ndarray:
    """Add the increments to a single sketch and return the estimated total for each address."""
    width = max(1, int(counters_per_hash * len(addresses)))
    addresses = addresses.astype(np.uint64)
    increments = increments.astype(np.float32)
    estimates = np.full(len(addresses), np.inf, np.float32)
    for row in range(DEPTH):
        buckets = assign_shards(mix64(addresses + np.uint64(row << 32)), width)
        # Float counters saturate where integer counters would overflow.
        counters = np.zeros(width, np.float32)
        np.add.at(counters, buckets, increments)
        np.minimum(estimates, counters[buckets], out=estimates)
    # Float32 sums up to this cap are exact in any order, so task retries give the same results.
    return estimates.clip(max=2**24)


def get_frequency_levels(hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the estimated count of each hash that a block sketched, as a one-byte level on a log scale.

    Level 0 guarantees that the hash occurs once in the corpus. Equal hashes have equal levels in all blocks.
    """
    order = hashes.argsort()
    levels = np.empty(len(hashes), np.uint8)
    levels[order] = unpack_binary(responses["answer"])[0][
        is_run_start(hashes[order]).cumsum() - 1
    ]
    return levels
