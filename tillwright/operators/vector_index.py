"""A persisted two-level inverted file (IVF) index for approximate cosine search, trained on all vectors.

Distributed k-means clusters n vectors into about cbrt(n) cells. Large cells are hash-partitioned into shards, and
the task that writes a shard of m vectors divides it into about sqrt(m) subcells. A query is sent once to each shard
of the cells it probes, where its subcells are selected. Results have the same format as in :mod:`.neighbors`.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.errors import JobError
from tillwright.operators.kernels import (
    search_subcells,
    find_nearest_centroids,
    to_normalized_matrix,
    with_subcells,
)
from tillwright.operators.kmeans import fit_kmeans
from tillwright.operators.neighbors import (
    MATCH_SCHEMA,
    TILE_ROWS,
    score_in_tiles,
    rank_matches,
)
from tillwright.operators.ranking import top_k_per_group
from tillwright.sources.scratch import discard, leaves_only_its_result, materialize
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import create_small_dataframe

# Cosine similarities within this tolerance are treated as equal.
_TOLERANCE = 1e-5


class VectorIndex:
    """An index persisted by :meth:`build`. The ``n_compared`` accumulator counts the pairs scored by its searches."""

    CELLS = Table(
        "index_cells", "cell int, centre array<double>, n_vectors bigint, n_columns int"
    )
    VECTORS = Table(
        "index_vectors", "cell int, subcell int, id bigint, vector array<float>"
    )

    def __init__(self, store: TableStore):
        snapshot = store.snapshot()
        if "max_k" not in snapshot.progress:
            raise JobError(f"there is no vector index at {store.root}")
        self.max_k = snapshot.progress["max_k"]
        self.cells = snapshot.read(self.CELLS)
        self.vectors = snapshot.read(self.VECTORS)
        cells = self.cells.toArrow().sort_by("cell")
        self._centres = np.array(cells["centre"].to_pylist())
        self._sizes = cells["n_vectors"].to_numpy()
        self._n_shards = cells["n_columns"].to_pylist()
        self.n_compared = store.spark.sparkContext.accumulator(0)

    @classmethod
    def build(
        cls,
        store: TableStore,
        items: DataFrame,
        max_k: int,
        shard_rows: int = TILE_ROWS,
    ) -> VectorIndex:
        """Index ``items`` for searches of up to ``max_k`` neighbors."""
        # Ties are broken by lowest id, so further duplicates of a vector can never appear in a result.
        items = materialize(_limit_duplicate_vectors(items, max_k + 1))
        with store.transaction() as tx:
            tx.clear(cls.CELLS)
            tx.clear(cls.VECTORS)
            if n_items := items.count():
                centroids, _, sizes, _ = fit_kmeans(
                    items, round(n_items ** (1 / 3)), unsettled=0.1
                )
                cells = [
                    (cell, centroids[cell].tolist(), n, math.ceil(n / shard_rows))
                    for cell, n in enumerate(sizes)
                ]
                tx.replace_with_rows(cls.CELLS, cells)
                assigned = items.withColumn(
                    "cell",
                    _nearest_cells(store.spark, centroids, np.array(sizes), 1, 1)[0],
                )
                sharded = assigned.join(
                    F.broadcast(tx.read(cls.CELLS).select("cell", "n_columns")), "cell"
                )
                shards = sharded.groupBy("cell", F.pmod(F.hash("id"), "n_columns"))
                tx.replace(
                    cls.VECTORS, shards.applyInArrow(with_subcells, cls.VECTORS.schema)
                )
            tx.progress["max_k"] = max_k
        discard(items)
        return cls(store)

    @leaves_only_its_result
    def search(self, queries: DataFrame, k: int, agreement: float) -> DataFrame:
        """Return ``k`` approximate nearest neighbors for each query, or all items if there are fewer.

        The required probe depth depends on both the queries and the items, so it is doubled iteratively.
        A query converges once the recall of one depth, measured against the next, reaches ``agreement``
        both for that query and across all pending queries. The search stops when a negligible number of
        queries are pending, or when the probe is exhaustive.
        """
        depth, n_queries = 2, queries.count()
        current = materialize(self.probe(queries, k, depth))
        converged = []
        n_pending = n_queries
        while n_pending > n_queries * (
            1 - agreement
        ) / 2 and not self.probes_everything(depth):
            depth *= 2
            previous = current
            current = materialize(self.probe(queries, k, depth))
            recalls = _recall_per_query(previous, current)
            is_pending = F.col("share") < agreement
            recall_sum, n_below_target = recalls.agg(
                F.sum("share"), F.count_if(is_pending)
            ).first()
            # Count three extra queries as misses, since a small sample can agree by chance.
            if (recall_sum or 0) >= agreement * (n_pending + 3):
                pending_ids = materialize(recalls.filter(is_pending).select("query_id"))
                n_pending = n_below_target
                converged.append(current.join(pending_ids, "query_id", "left_anti"))
                current = current.join(pending_ids, "query_id", "left_semi")
                queries = queries.join(pending_ids.toDF("id"), "id", "left_semi")
        return reduce(DataFrame.union, converged, current)

    def probes_everything(self, depth: int) -> bool:
        """Return whether a probe at ``depth`` is exhaustive, and therefore exact."""
        n_cells = len(self._sizes)
        return depth >= n_cells and depth**2 >= n_cells * math.isqrt(
            self._sizes.max(initial=0)
        )

    def probe(
        self, queries: DataFrame, k: int, depth: int, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Return the top ``k`` of each query's :meth:`matches`."""
        return rank_matches(
            self.matches(queries, k, depth, exclude_self=False, tile_rows=tile_rows), k
        )

    def matches(
        self,
        queries: DataFrame,
        k: int,
        depth: int,
        exclude_self: bool,
        beyond: int = 0,
        tile_rows: int = TILE_ROWS,
    ) -> DataFrame:
        """Search each query's ``depth`` nearest cells, probing the ``depth**2 / j`` nearest subcells of the j-th.

        Each shard returns its top ``k``, unranked. Subcells already covered by a search at depth ``beyond``
        are skipped. With ``exclude_self``, matches on the query's own id are dropped.
        """
        spark = queries.sparkSession
        n_neighbors = k + exclude_self
        n_compared = self.n_compared
        if k > self.max_k:
            raise ValueError(f"the index was built for at most {self.max_k} neighbours")
        if len(self._sizes) == 0:
            return create_small_dataframe(spark, [], MATCH_SCHEMA)

        def score_tile(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
            cell_ranks = query_batch["place"].to_numpy()
            n_skipped, n_subcells = (
                -(-(d**2) // (cell_ranks + 1)) * (cell_ranks < d)
                for d in (beyond, depth)
            )
            top_matches, n_pairs = search_subcells(
                query_batch, n_skipped, n_subcells, shard, n_neighbors
            )
            n_compared.add(n_pairs)
            return top_matches

        cells = _nearest_cells(spark, self._centres, self._sizes, depth, n_neighbors)
        probes = queries.select(
            "id", "vector", F.posexplode(cells).alias("place", "cell")
        )
        # Safe to collect: one row per cell, and there are only about cbrt(n) cells.
        query_counts = probes.groupBy("cell").count().collect()
        grid = [
            (cell, math.ceil(n_queries / tile_rows), self._n_shards[cell])
            for cell, n_queries in query_counts
        ]
        matches = score_in_tiles(probes, self.vectors, grid, score_tile)
        return (
            matches.filter(F.col("query_id") != F.col("id"))
            if exclude_self
            else matches
        )


def _nearest_cells(
    spark: SparkSession,
    centroids: np.ndarray,
    sizes: np.ndarray,
    n_cells: int,
    min_vectors: int,
) -> Column:
    """Return the ``n_cells`` cells nearest to ``vector``, plus any more needed to cover ``min_vectors`` vectors."""
    broadcast_cells = spark.sparkContext.broadcast((centroids, sizes))

    @F.arrow_udf("array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        cell_centroids, cell_sizes = broadcast_cells.value
        nearest = find_nearest_centroids(
            to_normalized_matrix(vectors), cell_centroids, max(n_cells, min_vectors)
        )
        n_preceding = cell_sizes[nearest].cumsum(axis=1) - cell_sizes[nearest]
        is_selected = (np.arange(nearest.shape[1]) < n_cells) | (
            n_preceding < min_vectors
        )
        return pa.ListArray.from_arrays(
            np.append(0, is_selected.sum(axis=1).cumsum()), nearest[is_selected]
        )

    return assign_cells("vector")


def _recall_per_query(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return per query the ``share`` of ``previous`` matches at least as similar as its worst ``current`` match."""
    min_similarity = current.groupBy("query_id").agg(
        F.min("similarity").alias("weakest")
    )
    is_hit = F.col("similarity") >= F.col("weakest") - _TOLERANCE
    return (
        previous.join(min_similarity, "query_id")
        .groupBy("query_id")
        .agg(F.avg(is_hit.cast("int")).alias("share"))
    )


def _limit_duplicate_vectors(items: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` lowest ids of each distinct vector.

    Vectors are grouped by two 64-bit hashes because arrays are slow to sort.
    """
    hashes = {f"hash_{seed}": F.xxhash64(F.lit(seed), "vector") for seed in (1, 2)}
    return top_k_per_group(
        items.withColumns(hashes), list(hashes), ["id"], max_copies
    ).select("id", "vector")
