"""Exact cosine similarity join of embeddings, using the pigeonhole principle on subspaces.

Unit vectors with a cosine similarity of at least t are within a squared distance of 2 - 2t. Their rotated
coordinates are split into blocks, and each block gets a share of that distance budget proportional to
its dimensions. A similar pair cannot exceed the budget in every block, so the union of one range join
per block contains all similar pairs. Each candidate is verified on the original vectors, only in the
first block that matches it, so pairs never have to be stored or deduplicated.

Each range join partitions its block into a grid, with more cells for larger groups. A vector is assigned to
one cell and replicated to the higher-numbered cells within range. Oversized cells are split into tiles. This
needs a copy of each vector per block, so a group's range joins share tiles instead when that needs fewer copies.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import (
    to_matrix,
    lengths_to_row_indices,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from tillwright.llm.embeddings import (
    normalize_vectors,
    rescale_vectors,
    rowwise_dot,
    select_valid_vectors,
)
from tillwright.llm.tiles import compare_in_tiles
from tillwright.operators.graphs import connected_components
from tillwright.operators.joins import lookup_join
from tillwright.operators.kernels import link_to_component_min, iter_row_blocks
from tillwright.sources.scratch import leaves_only_its_result, materialize

CELL_ROWS = 8192

# Rotated coordinates are quantized to integers at this scale. Their products are then exact even in single
# precision, so all tasks agree on which block matches a pair first.
_SCALE = 1024
_ROUTING_BATCH_ROWS = 16_384
_ALL_BLOCKS = -1


@leaves_only_its_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    block_dimensions: int = 8,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold`` (inclusive).

    If ``within`` is set, only rows with the same value in that column are compared. Returns one row per input
    row: ``vec_id``, ``n_links`` (links to other ids), ``component_id`` (the minimum id in the connected component)
    and ``kept`` (true for that id). ``block_dimensions`` and ``cell_rows`` affect performance only.

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or has a null
    in ``within``. Vectors of different dimensions are never linked. Rows with a duplicate id all get the result
    of their greatest valid vector. A row with a null id is kept and has a null ``component_id``. Other
    columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies from -1 to 1")
    labelled = embeddings.select(
        "vec_id", "embedding", (F.col(within) if within else F.lit(0)).alias("label")
    )
    # Use two 64-bit hashes as the vector's key, because arrays are slow to sort.
    hashes = {name: F.xxhash64(F.lit(name), "vector") for name in ("hash_1", "hash_2")}
    vectors = materialize(select_valid_vectors(labelled, "label").withColumns(hashes))
    dedup_keys = ["label", *hashes]

    # Deduplicate identical vectors before the join, keeping the minimum id.
    first_values = (F.first(name).alias(name) for name in ("vector", "dimensions"))
    distinct = vectors.groupBy(*dedup_keys).agg(
        F.min("id").alias("id"), F.count("*").alias("n_copies"), *first_values
    )
    distinct = materialize(distinct)
    matches = materialize(
        _run_range_joins(distinct, threshold, block_dimensions, cell_rows)
    )

    components = (
        distinct.join(
            matches.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(
            connected_components(matches.select("id", "lowest")).toDF(
                "id", "component_id"
            ),
            "id",
            "left",
        )
        .select(
            *dedup_keys,
            (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    members = lookup_join(
        vectors.select(F.col("id").alias("vec_id"), *dedup_keys), components, dedup_keys
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        embeddings.select(F.col("vec_id").cast("long")), members, "vec_id", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


class Subspaces:
    """A fixed rotation of a vector space, split into coordinate blocks that each have a squared-distance budget."""

    def __init__(self, dimensions: int, threshold: float, block_dimensions: int):
        self.dimensions = dimensions
        self.blocks = np.array_split(
            np.arange(dimensions), math.ceil(dimensions / block_dimensions)
        )
        # Quantization changes each coordinate difference by at most 1.
        axis_radius = _SCALE * math.sqrt((2 - 2 * threshold) / dimensions) + 1.001
        self.budgets = [math.floor(len(axes) * axis_radius**2) for axes in self.blocks]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize the vectors, rotate them to balance variance across blocks, and quantize them to integers."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=(self.dimensions, self.dimensions))
        )
        return np.rint(normalize_vectors(vectors) @ rotation * _SCALE).astype("<i2")

    def visits(
        self, codes: np.ndarray, block: int, n_splits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, cell, is_replica) arrays for each row's primary cell and all higher-numbered cells in range."""
        axes = self.blocks[block]
        distribution = NormalDist(0, _SCALE / math.sqrt(self.dimensions))
        rows = np.arange(len(codes))
        sq_dists = np.zeros(len(codes))
        primary_cells, cells = np.zeros((2, len(codes)), np.int64)
        for axis_index, axis in enumerate(axes[:n_splits]):
            n_bins = 2 ** len(range(axis_index, n_splits, len(axes)))
            edges = np.array(
                [
                    -np.inf,
                    *(
                        round(distribution.inv_cdf(i / n_bins))
                        for i in range(1, n_bins)
                    ),
                    np.inf,
                ]
            )
            primary_cells = (
                primary_cells * n_bins + edges.searchsorted(codes[:, axis], "right") - 1
            )
            coords, radius = codes[rows, axis], np.floor(
                np.sqrt(self.budgets[block] - sq_dists)
            )
            min_bin, max_bin = (
                edges.searchsorted(bound, "right") - 1
                for bound in (coords - radius, coords + radius)
            )
            source = lengths_to_row_indices(max_bin - min_bin + 1)
            bins = concat_ranges(min_bin, max_bin - min_bin + 1)
            sq_dists = (
                sq_dists[source]
                + (
                    coords[source]
                    - coords[source].clip(edges[bins], edges[bins + 1] - 1)
                )
                ** 2
            )
            rows = rows[source]
            cells = cells[source] * n_bins + bins
        keep = cells >= primary_cells[rows]
        return rows[keep], cells[keep], (cells != primary_cells[rows])[keep]


def _run_range_joins(
    distinct: DataFrame, threshold: float, block_dimensions: int, cell_rows: int
) -> DataFrame:
    """Return the link count and minimum connected id (``lowest``) per vector and tile in which it has links."""
    n_slices = F.count("*") / cell_rows
    n_blocks = F.ceil(F.col("dimensions") / block_dimensions)
    n_splits = (
        F.when(n_slices > n_blocks, F.floor(F.log2(n_slices)))
        .otherwise(0)
        .alias("n_halvings")
    )
    groups = distinct.groupBy("label", "dimensions").agg(
        F.min("id").alias("group"), n_splits
    )
    grouped = lookup_join(distinct, groups, ["label", "dimensions"])
    payload_cols = ["group", "id", "n_copies", "vector"]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grids = np.column_stack([batch["dimensions"], batch["n_halvings"]])
            for grid in np.unique(grids, axis=0):
                rows = batch.select(payload_cols).filter((grids == grid).all(axis=1))
                yield from _replicate_to_cells(
                    rows,
                    Subspaces(int(grid[0]), threshold, block_dimensions),
                    int(grid[1]),
                )

    def compare_tile(left: pa.Table, right: pa.Table | None) -> pa.Table:
        return _find_tile_components(
            left,
            right,
            Subspaces(len(left["vector"][0]), threshold, block_dimensions),
            threshold,
        )

    schema = f"{grouped.select(*payload_cols).schema.toDDL()}, code binary, block bigint, cell bigint, passive boolean"
    routed = grouped.select(*payload_cols, "dimensions", "n_halvings").mapInArrow(
        route_batches, schema
    )
    single_band = routed.withColumn("band", F.lit(0))
    output_schema = "id bigint, n_links bigint, lowest bigint"
    return compare_in_tiles(
        single_band,
        ["group", "block", "cell"],
        F.lit(1),
        cell_rows,
        compare_tile,
        output_schema,
    )


def _replicate_to_cells(
    batch: pa.RecordBatch, subspaces: Subspaces, n_splits: int
) -> Iterator[pa.RecordBatch]:
    """Replicate each row to its target cells in every block, marking copies outside its primary cell ``passive``.

    With no splits there is a single cell, and all blocks share one copy.
    """
    codes = subspaces.codes(to_matrix(batch["vector"]))
    batch = batch.append_column(
        "code",
        pack_binary(codes.ravel(), np.arange(len(codes) + 1) * subspaces.dimensions),
    )

    def add_routing_cols(
        rows: pa.RecordBatch, block: int, cells: np.ndarray, is_replica: np.ndarray
    ) -> pa.RecordBatch:
        columns = [*rows.columns, np.full(len(rows), block), cells, is_replica]
        return pa.record_batch(
            columns, [*rows.column_names, "block", "cell", "passive"]
        )

    if n_splits == 0:
        yield add_routing_cols(
            batch,
            _ALL_BLOCKS,
            np.zeros(len(codes), np.int64),
            np.zeros(len(codes), bool),
        )
        return
    for block in range(len(subspaces.blocks)):
        for row_slice in iter_row_blocks(len(codes), min(2**n_splits, len(codes))):
            assignments = np.column_stack(
                subspaces.visits(codes[row_slice], block, n_splits)
            )
            for chunk in np.array_split(
                assignments, math.ceil(len(assignments) / _ROUTING_BATCH_ROWS)
            ):
                yield add_routing_cols(
                    batch[row_slice].take(chunk[:, 0]),
                    block,
                    chunk[:, 1],
                    chunk[:, 2] == 1,
                )


def _find_tile_components(
    left: pa.Table, right: pa.Table | None, subspaces: Subspaces, threshold: float
) -> pa.Table:
    tile = left if right is None else pa.concat_tables([left, right])
    ids = tile["id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    vectors = rescale_vectors(to_matrix(tile["vector"]))
    sq_norms = rowwise_dot(vectors, vectors)

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for pairs in _candidates(tile, None if right is None else len(left), subspaces):
        for pair_slice in iter_row_blocks(len(pairs), 2 * subspaces.dimensions):
            i, j = pairs[pair_slice].T
            cosines = rowwise_dot(vectors[i], vectors[j]) / np.sqrt(
                sq_norms[i] * sq_norms[j]
            )
            if len(links := pairs[pair_slice][cosines >= threshold]):
                np.add.at(n_links, links.ravel(), n_copies[links[:, ::-1]].ravel())
                merged = link_to_component_min(roots[links])
                new_roots = np.arange(len(tile))
                new_roots[merged["node"].to_numpy()] = merged["parent"].to_numpy()
                roots = new_roots[roots]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.table({"id": ids, "n_links": n_links, "lowest": min_ids[roots]}).filter(
        n_links > 0
    )


def _candidates(
    tile: pa.Table, n_left: int | None, subspaces: Subspaces
) -> Iterator[np.ndarray]:
    """Yield candidate row pairs that are in range in one of the tile's blocks but not in any earlier block."""
    tile_block = tile["block"][0].as_py()
    codes = unpack_binary(tile["code"], "<i2")[0].reshape(len(tile), -1)
    points = [codes[:, axes].astype(np.float32, order="C") for axes in subspaces.blocks]
    for block in range(len(points)) if tile_block == _ALL_BLOCKS else [tile_block]:
        for pairs in _find_pairs_in_range(
            points[block], n_left, subspaces.budgets[block]
        ):
            for prev_points, budget in zip(
                points[:block], subspaces.budgets, strict=False
            ):
                pairs = pairs[
                    np.square(prev_points[pairs[:, 0]] - prev_points[pairs[:, 1]]).sum(
                        axis=1
                    )
                    > budget
                ]
            yield pairs


def _find_pairs_in_range(
    points: np.ndarray, n_left: int | None, budget: int
) -> Iterator[np.ndarray]:
    """Yield each pair within squared distance ``budget`` once, joining the first ``n_left`` points to the rest.

    If ``n_left`` is None, this is a self-join. Both sides are swept along the highest-variance axis, so each
    chunk of points is compared only with those in range on that axis.
    """
    coords = points[:, points.std(axis=0).argmax()]
    sq_norms = rowwise_dot(points, points)
    order = coords.argsort()
    left, right = (
        (order, order)
        if n_left is None
        else (order[order < n_left], order[order >= n_left])
    )
    radius = math.isqrt(budget)
    right_coords = coords[right]
    right_points = points[right]
    right_sq_norms = sq_norms[right]
    for start in range(0, len(left), 128):
        chunk = left[start : start + 128]
        window_start = (
            start
            if n_left is None
            else right_coords.searchsorted(coords[chunk[0]] - radius)
        )
        window = slice(
            window_start, right_coords.searchsorted(coords[chunk[-1]] + radius, "right")
        )
        scores = 2 * points[chunk] @ right_points[window].T - right_sq_norms[window]
        i, j = np.divmod(
            np.flatnonzero(scores >= (sq_norms[chunk] - budget)[:, None]),
            max(scores.shape[1], 1),
        )
        pairs = np.column_stack([chunk[i], right[window][j]])
        yield pairs[i < j] if n_left is None else pairs
