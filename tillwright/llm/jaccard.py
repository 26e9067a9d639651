"""An exact Jaccard join on word shingles: size-banded tiles, bitmap bounds, sorted-array intersection.

Two sets can match only if their sizes lie in the same band or in adjacent ones. Within a tile of such
sets, each is hashed into a bitmap. Bits in which two bitmaps differ represent shingles that only one
set has, which gives an upper bound on their overlap (Sandes et al., 2020). Only pairs that pass this
bitmap filter have their sorted shingles intersected.

Tiling whole bands would be quadratic in the corpus size, so bands are tiled per neighbourhood. Matching
sets share one of their rarest shingles (prefix filtering; Chaudhuri et al., 2006), and a neighbourhood is
a connected component of sets sharing such shingles. No match can cross neighbourhoods. Shingles are
compared by 64-bit hashes.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    is_run_start,
    lengths_to_row_indices,
    pack_binary,
    pack_lists,
    concat_ranges,
    unpack_binary,
)
from tillwright.llm.blocks import BLOCK_BYTES, DocumentBlocks
from tillwright.llm.count_min import estimate_counts, get_frequency_levels
from tillwright.llm.tiles import compare_in_tiles
from tillwright.llm.words import Words, hash_windows, compute_window_starts
from tillwright.operators.graphs import connected_components
from tillwright.operators.joins import lookup_join
from tillwright.operators.ranking import top_k_per_group
from tillwright.sources.scratch import leaves_only_its_result, materialize

SLICE_SHINGLES = 2**20

# Fixed load added to each set's shingle count, which bounds the number of small sets in a slice.
_PER_SET_OVERHEAD = 512
_BITS_PER_SHINGLE = 8

_SHINGLE_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, band bigint, typicality double, shingles binary, rarest array<bigint>"


@leaves_only_its_result
def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its
    connected component. ASCII letters are lowercased first. The threshold is treated as an exact decimal
    and compared in integer arithmetic, so a pair exactly at the threshold matches. ``block_bytes`` and
    ``slice_shingles`` affect performance only, never the result.

    A text of fewer than ``width`` words is one shingle, and texts are never truncated. A null or blank
    text matches nothing. The same holds for a row with a null id, whose ``component_id`` is null. Rows
    that share an id are in one component. Other columns are ignored; empty input gives no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    blocks = DocumentBlocks(docs, block_bytes)

    def build_records(block: pa.Table, estimates: pa.Table) -> pa.Table:
        return _build_set_records(block, estimates, width, min_similarity)

    estimates = estimate_counts(
        blocks, lambda block: build_shingle_sets(block["text"], width)[0]
    )
    is_candidate = F.col("doc_id").isNotNull() & (F.size("rarest") > 0)
    set_records = blocks.map_answered(estimates, build_records, _SHINGLE_SETS_SCHEMA)
    sets = materialize(
        set_records.withColumn(
            "fingerprint", F.when(is_candidate, F.unhex(F.md5("shingles")))
        )
    )

    # Deduplicate identical sets so that each is compared once, under its lowest id.
    candidates = sets.filter(F.col("fingerprint").isNotNull())
    shared_columns = (F.first(name).alias(name) for name in set_records.columns[1:])
    distinct_sets = materialize(
        candidates.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), *shared_columns
        )
    )
    duplicate_edges = lookup_join(
        candidates.select("fingerprint", "doc_id"),
        distinct_sets.select("fingerprint", "id"),
        "fingerprint",
    )

    neighbourhood_sets = materialize(
        distinct_sets.drop("fingerprint", "rarest").join(
            _assign_neighbourhoods(distinct_sets), "id"
        )
    )
    components = _find_duplicate_components(
        neighbourhood_sets,
        duplicate_edges.drop("fingerprint"),
        min_similarity,
        slice_shingles,
    )

    labelled = lookup_join(
        sets.select("doc_id", "n_shingles"), components, "doc_id", "left"
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each group of :func:`jaccard_components`, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are all kept,
    as are documents without words.
    """
    components = jaccard_components(docs, width, threshold)
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row")).filter(
        F.col("doc_id").isNotNull()
    )
    deduplicated = top_k_per_group(
        keyed_docs, ["doc_id"], [F.asc_nulls_last("row.text")], 1
    ).join(canonical_ids, "doc_id", "left_semi")
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def build_shingle_sets(texts: ArrowColumn, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated into one array, and the size of each set."""
    words = Words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    starts, counts = compute_window_starts(words.counts + padding, width)
    shingles = hash_windows(
        np.insert(words.hashes(), words.offsets[1:].repeat(padding), 0), width
    )[starts]
    for doc_shingles in np.split(shingles, counts.cumsum()[:-1]):
        doc_shingles.sort()
    doc_indices = lengths_to_row_indices(counts)
    is_first = is_run_start(doc_indices, shingles)
    return shingles[is_first], np.bincount(doc_indices[is_first], minlength=len(counts))


def assign_size_bands(sizes: np.ndarray, min_similarity: Fraction) -> np.ndarray:
    """Assign size bands such that sets whose sizes allow ``min_similarity`` are at most one band apart."""
    bounds, max_size = [1], sizes.max(initial=0)
    while bounds[-1] <= max_size:
        bounds.append(
            max(
                math.ceil(bounds[-1] / min_similarity),
                bounds[-1] + bounds[-1] // 64 + 1,
            )
        )
    return np.searchsorted(bounds, sizes, "right")


def _build_set_records(
    block: pa.Table, estimates: pa.Table, width: int, min_similarity: Fraction
) -> pa.Table:
    """Return each document's set size, band and prefix shingles that may recur, plus its full set if any may."""
    shingles, sizes = build_shingle_sets(block["text"], width)
    levels = get_frequency_levels(shingles, estimates)
    doc_indices = lengths_to_row_indices(sizes)
    # A match lacks at most a fraction 1 - min_similarity of a set, so it must overlap any longer prefix.
    max_distance = 1 - min_similarity
    prefix_lengths = np.minimum(
        sizes * max_distance.numerator // max_distance.denominator + 1, sizes
    )
    rarity_order = (doc_indices * 256 + levels).argsort(kind="stable")
    prefix_indices = rarity_order[
        concat_ranges(lengths_to_offsets(sizes)[:-1], prefix_lengths)
    ]
    prefix_indices = prefix_indices[levels[prefix_indices] > 0]
    n_recurring = np.bincount(doc_indices[prefix_indices], minlength=len(sizes))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "band": assign_size_bands(sizes, min_similarity),
            "typicality": np.bincount(
                doc_indices[prefix_indices], levels[prefix_indices], len(sizes)
            )
            / np.maximum(prefix_lengths, 1),
            "shingles": pack_binary(
                shingles[n_recurring[doc_indices] > 0],
                lengths_to_offsets(sizes * (n_recurring > 0)),
            ),
            "rarest": pack_lists(
                shingles[prefix_indices].view(np.int64), lengths_to_offsets(n_recurring)
            ),
        }
    )


def _assign_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Return the ``neighbourhood`` of each ``id`` that shares a prefix shingle with another set."""
    postings = sets.select("id", F.explode("rarest").alias("shingle"))
    hubs = postings.groupBy("shingle").agg(
        F.min("id").alias("hub"), F.count("*").alias("n_holders")
    )
    edges = lookup_join(
        postings, hubs.filter(F.col("n_holders") > 1), "shingle"
    ).select("id", "hub")
    return connected_components(edges).toDF("id", "neighbourhood")


def _find_duplicate_components(
    sets: DataFrame,
    duplicate_edges: DataFrame,
    min_similarity: Fraction,
    slice_shingles: int,
) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` that has a near or exact duplicate.

    All sets are first compared with a pivot, their neighbourhood's most typical set. Those that match it are
    connected and need no pairwise comparison, so a cluster of near duplicates takes linear, not quadratic, work.
    """

    def compare_tile(left: pa.Table, right: pa.Table | None) -> pa.Table:
        return _find_tile_components(left, right, min_similarity)

    def find_edges(flagged_sets: DataFrame, slice_load: int) -> DataFrame:
        load = F.col("n_shingles") + _PER_SET_OVERHEAD
        return compare_in_tiles(
            flagged_sets,
            ["neighbourhood"],
            load,
            slice_load,
            compare_tile,
            "doc_id bigint, id bigint",
        )

    def flag_sets(ids: DataFrame, passive: bool) -> DataFrame:
        return sets.join(
            ids.withColumn("passive", F.lit(passive)), "id", "left"
        ).fillna(not passive, ["passive"])

    pivots = (
        sets.groupBy("neighbourhood")
        .agg(F.max_by("id", F.struct("typicality", "id")).alias("id"))
        .select("id")
    )
    # Only the pivot is replicated to every tile here, so the slices can be small.
    pivot_edges = materialize(
        find_edges(flag_sets(pivots, passive=False), math.ceil(slice_shingles / 16))
    )
    connected_ids = pivot_edges.select(
        F.explode(F.array("doc_id", "id")).alias("id")
    ).distinct()
    # Materialize before computing components, or every task would need two Python workers at once.
    remaining_edges = materialize(
        find_edges(flag_sets(connected_ids, passive=True), slice_shingles)
    )
    return connected_components(
        pivot_edges.union(remaining_edges).unionByName(duplicate_edges)
    ).toDF("doc_id", "component_id")


class BitmapSignatureSets:
    """Non-empty sorted sets of hashes, each with a bitmap in which every element sets one bit."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self.elements = elements
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        n_words = math.ceil(self.sizes.max() * _BITS_PER_SHINGLE / 64)
        word_indices = lengths_to_row_indices(self.sizes) * n_words + (
            (elements >> 6) % np.uint64(n_words)
        ).astype(np.int64)
        bitmaps = np.zeros(len(self.sizes) * n_words, np.uint64)
        np.bitwise_or.at(bitmaps, word_indices, np.uint64(1) << (elements & 63))
        self.bitmaps = bitmaps.reshape(-1, n_words)

    def overlap_bounds(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return upper bounds on :meth:`overlaps`, computed from the bitmaps without intersecting the sets."""
        hamming_distances = np.bitwise_count(
            self.bitmaps[candidates] ^ self.bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        min_sizes = np.minimum(self.sizes[probe], self.sizes[candidates])
        return np.minimum(
            (self.sizes[probe] + self.sizes[candidates] - hamming_distances) // 2,
            min_sizes,
        )

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``probe`` with each of the ``candidates``."""
        probe_elements = self.elements[self.offsets[probe] : self.offsets[probe + 1]]
        candidate_elements = self.elements[
            concat_ranges(self.offsets[candidates], self.sizes[candidates])
        ]
        is_shared = (
            probe_elements.take(
                probe_elements.searchsorted(candidate_elements), mode="clip"
            )
            == candidate_elements
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )


def _find_tile_components(
    left: pa.Table, right: pa.Table | None, min_similarity: Fraction
) -> pa.Table:
    """Return edges linking each set to the lowest id in its connected component within the tile.

    Sets that are already connected are not compared, so n near duplicates take about n intersections.
    """
    tile = left if right is None else pa.concat_tables([left, right])
    sets = BitmapSignatureSets(*unpack_binary(tile["shingles"], np.uint64))
    ids = tile["id"].to_numpy()
    labels = ids.copy()
    for probe in range(1 if right is None else len(left), len(tile)):
        unconnected = np.flatnonzero(labels[: min(probe, len(left))] != labels[probe])
        # overlap / (size + size - overlap) >= n / d holds if overlap * (n + d) >= (size + size) * n.
        required = (sets.sizes + sets.sizes[probe]) * min_similarity.numerator
        weight = sum(min_similarity.as_integer_ratio())
        margins = (
            sets.overlap_bounds(probe, unconnected) * weight - required[unconnected]
        )
        candidates = unconnected[margins >= 0][(-margins[margins >= 0]).argsort()]
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            matched_labels = labels[
                np.append(
                    batch[sets.overlaps(probe, batch) * weight >= required[batch]],
                    probe,
                )
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
            candidates = candidates[labels[candidates] != labels[probe]]
            batch_size = 4 * batch_size
    return pa.table({"doc_id": ids, "id": labels}).filter(ids != labels)
