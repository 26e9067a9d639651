"""On-disk storage for a tokenized corpus, with random access to any token without decoding a block.

The corpus is a single stream of token ids ordered by ``doc_id``, split into segments at document boundaries::

    <path>/segments   per segment: its shard, offset within the shard, documents, and token ids
                      as a directly addressable code (see :mod:`tillwright.llm.addressable`)
    <path>/shards     per shard: its offset in the stream; written last, so it marks the corpus as complete

Both are uncompressed Parquet, so Spark's commit protocol covers them on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm import addressable
from tillwright.llm.arrays import (
    SMALL_ARROW_BATCH_CONF,
    slice_by_size,
    lengths_to_offsets,
    pack_binary,
    pack_lists,
    split_record_batches,
    unpack_lists,
)
from tillwright.llm.tokenizing import WorkerSingleton, TextEncoder
from tillwright.session import session_settings

SEGMENT_TOKENS = 2**16

_SEGMENTS_SCHEMA = "shard int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, code binary"
_SHARDS_SCHEMA = "shard int, shard_start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 * 2**20,
}


def append_end_ids(ids: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each list of token ids and return flat little-endian uint32 values and their offsets."""
    values, offsets = unpack_lists(ids)
    return np.insert(values.view("<u4"), offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )


class TokenFiles:
    """A tokenized corpus stored at ``path`` by :meth:`write`."""

    def __init__(self, spark: SparkSession, path: str):
        # Small enough to broadcast: one 12-byte row per writer task.
        shards = F.broadcast(
            spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
        )
        segments = (
            spark.read.schema(_SEGMENTS_SCHEMA)
            .parquet(f"{path}/segments")
            .join(shards, "shard")
        )
        self._segments = segments.withColumn(
            "start", F.col("shard_start") + F.col("start")
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_json: str,
        end_id: int,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> TokenFiles:
        """Tokenize texts with a ``tokenizers`` definition, append ``end_id`` to each and write to a new ``path``.

        A null or empty text yields only the end id. A long text gets its own segment and is never split.
        Every row is a document: null ids sort first, and rows with the same id are ordered by a hash of
        their text. Other columns are ignored, and empty input gives an empty corpus.
        """
        spark = docs.sparkSession
        encoder = WorkerSingleton(spark, TextEncoder, tokenizer_json)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = TaskContext.get().partitionId()
            n_written = 0
            for batch in split_record_batches(batches):
                ids, offsets = append_end_ids(encoder.get()(batch["text"]), end_id)
                yield _segments(
                    batch["doc_id"], ids, offsets, shard, n_written, segment_tokens
                )
                n_written += len(ids)

        keyed_docs = docs.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tiebreak")
        )
        sorted_docs = keyed_docs.repartitionByRange(
            "doc_id", "tiebreak"
        ).sortWithinPartitions("doc_id", "tiebreak")
        with session_settings(spark, SMALL_ARROW_BATCH_CONF):
            sorted_docs.mapInArrow(encode_partition, _SEGMENTS_SCHEMA).write.options(
                **_FILE_OPTIONS
            ).parquet(f"{path}/segments")

        segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
        shard_sizes = segments.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
            f"{path}/shards"
        )
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""

        def decode_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start, doc_ids, lengths, code in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                ids = pack_binary(
                    addressable.AddressableCode(code.as_buffer()).decode(), offsets
                )
                columns = [
                    doc_ids.values,
                    start.as_py() + offsets[:-1],
                    lengths.values,
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

        return self._segments.select("start", "doc_ids", "lengths", "code").mapInArrow(
            decode_segments, _DOCUMENTS_SCHEMA
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct stream ``position``, dropping null and out-of-range positions."""
        position = F.col("position")
        start = F.col("start")
        end = F.col("start") + F.col("n_tokens")
        shift = SEGMENT_TOKENS.bit_length() - 1
        range_bins = F.explode(
            F.sequence(F.shiftright(start, shift), F.shiftright(end - 1, shift))
        )
        positions_by_segment = (
            positions.select(position.cast("long"))
            .distinct()
            .withColumn("stretch", F.shiftright(position, shift))
            .join(
                self._segments.select("start", "n_tokens", range_bins.alias("stretch")),
                "stretch",
            )
            .filter((position >= start) & (position < end))
            .groupBy("start")
            .agg(F.collect_list(position).alias("positions"))
        )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment_start, requested, code in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                ids = addressable.AddressableCode(code.as_buffer()).take(
                    requested.values.to_numpy() - segment_start.as_py()
                )
                yield pa.record_batch(
                    {"position": requested.values, "token_id": ids.astype(np.int64)}
                )

        matched_segments = positions_by_segment.join(
            self._segments.select("start", "code"), "start"
        )
        return matched_segments.mapInArrow(
            read_tokens, "position bigint, token_id bigint"
        )


def _segments(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    shard: int,
    start: int,
    segment_tokens: int,
) -> pa.RecordBatch:
    lengths = np.diff(offsets)
    doc_bounds = np.array(
        [0, *(doc_slice.stop for doc_slice in slice_by_size(lengths, segment_tokens))]
    )
    token_bounds = offsets[doc_bounds]
    return pa.record_batch(
        {
            "shard": np.full(len(token_bounds) - 1, shard, np.int32),
            "start": start + token_bounds[:-1],
            "n_tokens": np.diff(token_bounds),
            "doc_ids": pack_lists(doc_ids, doc_bounds),
            "lengths": pack_lists(lengths, doc_bounds),
            "code": [
                addressable.encode(segment)
                for segment in np.split(ids, token_bounds[1:-1])
            ],
        }
    )
