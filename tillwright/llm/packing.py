"""Pack tokenized documents into training sequences with little padding.

Spark builds a histogram of piece lengths, :mod:`tillwright.llm.packing_plan` decides which lengths to
combine and how often, and Spark assigns the pieces to the slots in that plan.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.arrays import (
    SMALL_ARROW_BATCH_CONF,
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_binary,
    concat_ranges,
    split_record_batches,
)
from tillwright.llm.packing_plan import PackingPlan, plan_sequences
from tillwright.llm.token_files import append_end_ids
from tillwright.llm.tokenizing import WorkerSingleton, TextEncoder
from tillwright.session import session_settings
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import create_small_dataframe

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 * 2**20)}


@dataclass(frozen=True)
class PackingResult:
    """Materialized document ``pieces`` and the ``layout`` that maps each ``piece_id`` to its position.

    A piece has ``doc_id``, ``start`` within its document, ``length``, the document's ``doc_tokens``, and
    ``ids`` as little-endian unsigned 32-bit integers. Its position is a ``sequence_id`` and an ``offset``,
    both starting at 0 and leaving no gaps.
    """

    pieces: DataFrame
    layout: DataFrame
    window: int

    def placed(self, *columns: Column | str) -> DataFrame:
        """Return the given piece columns, then ``sequence_id`` and ``offset``. Other columns are not shuffled."""
        return (
            self.pieces.select("piece_id", *columns)
            .join(self.layout, "piece_id")
            .drop("piece_id")
        )

    def sequences(self, pad_id: int) -> DataFrame:
        """Return one row per ``sequence_id`` with ``n_tokens``, its pieces' ``doc_ids`` and ``offsets``, and ``ids``.

        The ids are padded to the window size, unless the token count is already a power of two.
        """
        grouped = self.placed("doc_id", "length", "ids").groupBy("sequence_id")
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        )
        n_tokens = F.col("n_tokens")
        n_pad_tokens = (
            F.when(F.bit_count(n_tokens) == 1, 0)
            .otherwise(self.window - n_tokens)
            .cast("int")
        )
        padding = F.unhex(
            F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_pad_tokens)
        )
        ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        )
        return grouped.agg(
            F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
        ).select(
            "sequence_id",
            n_tokens,
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.concat(ids, padding).alias("ids"),
        )


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, depth: int = 3
) -> PackingResult:
    """Encode the texts with a ``tokenizers`` definition, append ``end_id`` to each and pack them into windows.

    A document that fits in a window is not split; a longer one is split into full windows and a remainder.
    A null or empty text yields only the end id. Every row is a separate document, even if its id is null
    or duplicated. Other columns are ignored, and empty input gives no pieces.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    encoder = WorkerSingleton(docs.sparkSession, TextEncoder, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            ids, offsets = append_end_ids(encoder.get()(batch["text"]), end_id)
            doc_tokens = np.diff(offsets)
            n_pieces = -(-doc_tokens // window)
            doc_indices = lengths_to_row_indices(n_pieces)
            starts = window * concat_ranges(0, n_pieces)
            lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_tokens[doc_indices],
                pack_binary(ids, lengths_to_offsets(lengths)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )
    with session_settings(
        docs.sparkSession, SMALL_ARROW_BATCH_CONF | _SMALL_ROW_GROUP_OPTIONS
    ):
        pieces = materialize(
            pieces.withColumn("piece_id", F.monotonically_increasing_id())
        )
    return PackingResult(pieces, assign_to_sequences(pieces, window, depth), window)


def assign_to_sequences(pieces: DataFrame, window: int, depth: int = 3) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each unique ``piece_id``. Lengths must be from 1 to ``window``."""
    spark = pieces.sparkSession
    piece_lengths = pieces.select("piece_id", "length")
    counts = dict(piece_lengths.groupBy("length").count().collect())
    histogram = np.array([counts.get(length, 0) for length in range(window + 1)])
    if histogram[1:].sum() != sum(counts.values()):
        raise ValueError(f"every length must be from 1 to {window}")

    # Safe to broadcast: both tables are bounded by the window size, regardless of the number of pieces.
    stripe_counts = create_small_dataframe(
        spark,
        [(key, math.isqrt(n)) for key, n in counts.items()],
        "length long, n_stripes long",
    )
    placements = create_small_dataframe(
        spark,
        list(_iter_placements(plan_sequences(histogram, depth))),
        "length long, first_rank long, end_rank long, per_sequence long, first_sequence long",
    )
    rank = F.col("rank")
    assigned = (
        _rank_within_length(piece_lengths.join(F.broadcast(stripe_counts), "length"))
        .join(F.broadcast(placements), "length")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("length"), rank)
    )
    return assigned.select(
        "piece_id", "sequence_id", (cumulative_length - F.col("length")).alias("offset")
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Give the n pieces of each length a zero-based ``rank``, salting window partitions to about sqrt(n) rows."""
    salted = pieces.withColumn("stripe", F.pmod(F.xxhash64("piece_id"), "n_stripes"))
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - F.col("count")
    stripe_offsets = (
        salted.groupBy("length", "stripe")
        .count()
        .select("length", "stripe", n_preceding.alias("before"))
    )
    rank_in_stripe = (
        F.row_number().over(Window.partitionBy("length", "stripe").orderBy("piece_id"))
        - 1
    )
    return salted.join(stripe_offsets, ["length", "stripe"]).withColumn(
        "rank", F.col("before") + rank_in_stripe
    )


def _iter_placements(plan: PackingPlan) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield each length in each combination with its rank range, pieces per sequence and first sequence id."""
    n_sequences, n_assigned = 0, Counter()
    for combination, repeats in plan.items():
        for length, per_sequence in Counter(combination).items():
            yield length, n_assigned[length], n_assigned[
                length
            ] + repeats * per_sequence, per_sequence, n_sequences
            n_assigned[length] += repeats * per_sequence
        n_sequences += repeats
