"""Multi-pass corpus processing, in which blocks of documents send hash lookup requests to shards.

The texts are shuffled once, into blocks, and every pass reads that shuffle. The 64-bit hash space is
range-partitioned into shards. A block sends each shard one row of packed arrays and gets one row back,
so a hash costs a few bytes instead of a row of its own. The number of blocks and shards grows
with the corpus while their size stays constant; nothing is broadcast or collected.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import ROW_BYTES, pack_binary

BLOCK_BYTES = 2 * 2**20
BLOCKS_PER_SHARD = 3


class DocumentBlocks:
    """Documents hash-partitioned into blocks of about ``block_bytes``, by id or, if the id is null, by text."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        n_bytes = docs.agg(
            F.sum(F.zeroifnull(F.octet_length("text")).cast("long") + ROW_BYTES)
        ).first()[0]
        n_blocks = math.ceil((n_bytes or 1) / block_bytes)
        self.n_shards = math.ceil(n_blocks / BLOCKS_PER_SHARD)
        partition_hash = F.xxhash64(
            "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
        )
        self._docs = docs.withColumn("block", F.pmod(partition_hash, F.lit(n_blocks)))

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the ``doc_id``, ``text`` and ``block`` of each block. Row order is not guaranteed."""
        return self._docs.groupBy("block").applyInArrow(func, schema)

    def map_answered(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its responses, which are sorted by shard."""

        def apply_sorted(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return func(block, block_responses.sort_by("shard"))

        return (
            self._docs.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(apply_sorted, schema)
        )


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each hash, a non-decreasing function of its upper 32 bits only."""
    return (((hashes >> 32) * np.uint64(n_shards)) >> 32).astype(np.int64)


def build_shard_requests(
    block: pa.Table, shards: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Build one row per shard, with its slice of each array as a binary column. ``shards`` must be ascending."""
    shard_ids, starts = np.unique(shards, return_index=True)
    offsets = np.append(starts, len(shards))
    block_ids = pa.repeat(block["block"][0], len(shard_ids))
    return pa.table(
        {
            "block": block_ids,
            "shard": shard_ids,
            **{k: pack_binary(v, offsets) for k, v in arrays.items()},
        }
    )


def process_shard_requests(
    requests: DataFrame, handler: Callable[[pa.Table], pa.Array]
) -> DataFrame:
    """Call ``handler`` once per shard with all its requests. It must return one binary ``answer`` per request."""

    def process_shard(shard_requests: pa.Table) -> pa.Table:
        return shard_requests.select(["block", "shard"]).append_column(
            "answer", handler(shard_requests)
        )

    return requests.groupBy("shard").applyInArrow(
        process_shard, "block bigint, shard bigint, answer binary"
    )
