"""A vantage-point tree (Yianilos, 1993) for maximum inner product search over one shard of vectors.

The inner product is not a metric, so the vectors are lifted onto a unit sphere: each is divided by the
largest norm in the shard and given an extra coordinate that brings its norm to 1 (Bachrach et al.,
2014). For a normalized query, a smaller distance on the sphere then means a larger inner product.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillwright.llm.embeddings import normalize_vectors, rowwise_dot

LEAF_ROWS = 256

# Upper bounds on the floating-point error in a cosine and in a distance derived from it.
_COSINE_ERROR = 1e-12
_DISTANCE_ERROR = 1e-6

_VANTAGE_TRIALS = 8


@dataclass(frozen=True)
class VantageTree:
    """Vectors stored in tree order. Node ``n`` splits its range in half between children ``2n + 1`` and ``2n + 2``.

    The first half is at most ``radii[n]`` from the vector at index ``vantages[n]``, and the second half
    is at least that far. Nodes past the end of these arrays are leaves.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> VantageTree:
        """Build a tree from at least one vector. The result is independent of input order."""
        points = _lift_to_unit_sphere(vectors)
        order = ids.argsort()
        n_nodes = 2 ** ((len(ids) - 1) // max(leaf_rows, 2)).bit_length() - 1
        vantages = np.zeros(n_nodes, np.int64)
        radii = np.zeros(n_nodes)
        spans = [(0, len(ids))]
        for node in range(n_nodes):
            start, end = spans[node]
            members = order[start:end]
            middle = (start + end) // 2
            # Pick the candidate with the highest distance variance, as it separates the points best.
            candidates = members[
                np.linspace(0, len(members) - 1, _VANTAGE_TRIALS).astype(int)
            ]
            distances = _cosine_to_euclidean(points[candidates] @ points[members].T)
            best = distances.var(axis=1).argmax()
            by_distance = distances[best].argsort(kind="stable")
            vantages[node], radii[node] = (
                candidates[best],
                distances[best, by_distance[middle - start]],
            )
            order[start:end] = members[by_distance]
            spans += [(start, middle), (middle, end)]
        return cls(ids[order], vectors[order], order.argsort()[vantages], radii)

    @cached_property
    def points(self) -> np.ndarray:
        return _lift_to_unit_sphere(self.vectors)


class TreeSearch:
    """Batched top-``k`` search in which all queries traverse the tree together.

    By the triangle inequality, a query's distance to a node's boundary is a lower bound for all points on the other
    side. That subtree is pruned if the bound times ``factor`` exceeds the distance to the query's k-th best match.
    """

    def __init__(
        self,
        tree: VantageTree,
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        k: int,
        factor: float,
    ):
        self._tree = tree
        self._queries = queries
        self._own_ids = excluded_ids
        self._k = k
        self._factor = factor
        self._directions = np.column_stack(
            [normalize_vectors(queries), np.zeros(len(queries))]
        )
        # Matches per query, best first. Unfilled slots have a cosine of -inf.
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.scores, self._cosines = np.full((2, len(queries), k), -np.inf)
        self.n_compared = 0
        # The first pass scans only the leaf each query falls in, giving it a search radius for pruning the rest.
        for first_pass in (True, False):
            query_idx = np.arange(len(queries))
            self._visit(
                0,
                0,
                len(tree.ids),
                query_idx,
                np.full(len(queries), -np.inf),
                first_pass,
            )

    @property
    def is_found(self) -> np.ndarray:
        return self._cosines > -np.inf

    def _visit(
        self,
        node: int,
        start: int,
        end: int,
        query_idx: np.ndarray,
        bounds: np.ndarray,
        first_pass: bool,
    ) -> None:
        """Search a subtree. ``bounds`` is each query's distance lower bound, or -inf if it falls in the subtree."""
        search_radii = _cosine_to_euclidean(self._cosines[query_idx, -1])
        should_visit = (
            bounds == -np.inf
            if first_pass
            else self._factor * (bounds - _DISTANCE_ERROR) <= search_radii
        )
        query_idx, bounds = query_idx[should_visit], bounds[should_visit]
        if len(query_idx) == 0:
            return
        if node >= len(self._tree.radii):
            self._scan(slice(start, end), query_idx[(bounds == -np.inf) == first_pass])
            return
        vantage = self._tree.points[self._tree.vantages[node]]
        middle = (start + end) // 2
        margins = (
            _cosine_to_euclidean(rowwise_dot(self._directions[query_idx], vantage))
            - self._tree.radii[node]
        )
        inner_bounds, outer_bounds = (
            np.where(is_far_side, np.maximum(bounds, abs(margins)), bounds)
            for is_far_side in (margins >= 0, margins < 0)
        )
        self._visit(2 * node + 1, start, middle, query_idx, inner_bounds, first_pass)
        self._visit(2 * node + 2, middle, end, query_idx, outer_bounds, first_pass)

    def _scan(self, leaf: slice, query_idx: np.ndarray) -> None:
        """Select candidates from a leaf with one matrix product, then rerank them by exact inner product."""
        ids = self._tree.ids[leaf]
        cosines = self._directions[query_idx] @ self._tree.points[leaf].T
        self.n_compared += cosines.size
        if self._own_ids is not None:
            cosines[self._own_ids[query_idx, None] == ids] = -np.inf
        thresholds = self._cosines[query_idx, -1]
        if len(ids) > self._k and (unfilled := thresholds == -np.inf).any():
            thresholds[unfilled] = np.partition(cosines[unfilled], -self._k, axis=1)[
                :, -self._k
            ]
        rows, columns = np.nonzero(cosines > thresholds[:, None] - _COSINE_ERROR)
        scores = np.empty(len(rows))
        for start in range(0, len(rows), 4096):
            batch = slice(start, start + 4096)
            scores[batch] = rowwise_dot(
                self._queries[query_idx[rows[batch]]],
                self._tree.vectors[leaf][columns[batch]],
            )
        self._keep_best(query_idx[rows], ids[columns], scores, cosines[rows, columns])

    def _keep_best(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        cosines: np.ndarray,
    ) -> None:
        updated_idx = np.unique(query_idx)
        buffers = self.ids, self.scores, self._cosines
        query_idx = np.append(updated_idx.repeat(self._k), query_idx)
        ids, scores, cosines = map(
            np.append,
            (buffer[updated_idx] for buffer in buffers),
            (ids, scores, cosines),
        )
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[
            query_idx[order].searchsorted(updated_idx)[:, None] + np.arange(self._k)
        ]
        for buffer, values in zip(buffers, (ids, scores, cosines), strict=True):
            buffer[updated_idx] = values[top_k_idx]


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    squared_norms = rowwise_dot(scaled, scaled)
    return np.column_stack(
        [scaled, np.sqrt(squared_norms.max() - squared_norms)]
    ) / np.sqrt(squared_norms.max())


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
