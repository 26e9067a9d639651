"""NumPy routines that tasks apply to one bounded batch of rows at a time."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# The routines travel with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# No matrix of scores is given more cells than this.
MAX_CELLS = 2_000_000

_NO_MATCH = np.iinfo(np.int64).max


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long vectors as a matrix whose rows have length 1."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Runs of rows that are small enough to be scored against ``n_columns`` others at once."""
    step = max(1, MAX_CELLS // max(1, n_columns))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def find_nearest_centroids(
    points: np.ndarray, centres: np.ndarray, n: int = 1
) -> np.ndarray:
    """For each point the positions of its ``n`` nearest centres, nearest first."""
    n = min(n, len(centres))
    half_norms = (centres**2).sum(axis=1) / 2
    nearest = np.empty((len(points), n), dtype=np.int32)
    for block in iter_row_blocks(len(points), len(centres)):
        distances = half_norms - points[block] @ centres.T
        if n == 1:
            nearest[block, 0] = distances.argmin(axis=1)
        else:
            chosen = np.argpartition(distances, n - 1, axis=1)[:, :n]
            order = np.take_along_axis(distances, chosen, axis=1).argsort(axis=1)
            nearest[block] = np.take_along_axis(chosen, order, axis=1)
    return nearest


def sum_by_group(
    points: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The groups that occur, with the number and the sum of their points."""
    order = np.argsort(groups, kind="stable")
    present, starts, sizes = np.unique(
        groups[order], return_index=True, return_counts=True
    )
    return present, sizes, np.add.reduceat(points[order], starts)


def fit_centroids(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` centres of weighted points: seeded by k-means++, then moved until they gain under a hundredth."""
    random = np.random.default_rng(0)
    squares = (points**2).sum(axis=1)
    seeds, distances = [], np.full(len(points), 4.0)
    while len(seeds) < k and (chances := weights * distances).any():
        seeds.append(random.choice(len(points), p=chances / chances.sum()))
        to_seed = squares - 2 * points @ points[seeds[-1]] + squares[seeds[-1]]
        distances = np.minimum(distances, np.where(to_seed > 1e-12, to_seed, 0))
    centres, cost = points[seeds], np.inf
    while True:
        homes = find_nearest_centroids(points, centres)[:, 0]
        cost, former_cost = weights @ ((points - centres[homes]) ** 2).sum(axis=1), cost
        if cost >= 0.99 * former_cost:
            return centres
        sums = sum_by_group(
            np.column_stack([points * weights[:, None], weights]), homes
        )[2]
        centres = sums[:, :-1] / sums[:, -1:]


def with_subcells(shard: pa.Table) -> pa.Table:
    """Divide the m vectors of a shard into about √m clusters, numbered as ``subcell``."""
    shard = shard.select(["cell", "id", "vector"]).sort_by("id")
    points = to_normalized_matrix(shard["vector"])
    centres = fit_centroids(points, np.ones(len(points)), math.isqrt(len(points)))
    return shard.add_column(
        1, "subcell", pa.array(find_nearest_centroids(points, centres)[:, 0])
    )


def top_k_cosine_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    item_ids: np.ndarray,
    items: np.ndarray,
    k: int,
) -> pa.Table:
    """Each query's ``k`` items of highest cosine, rounded half up to six decimals; ties go to the lower id."""
    by_id = np.argsort(item_ids)
    item_ids, items, n_items = item_ids[by_id], items[by_id], len(item_ids)
    k = min(k, n_items)
    best = np.empty((len(queries), k), dtype=np.int64)
    for block in iter_row_blocks(len(queries), n_items):
        packed = _pack_matches(queries[block] @ items.T, np.arange(n_items), n_items)
        packed.partition(k - 1, axis=1)
        best[block] = packed[:, :k]
    return _unpack_matches(query_ids, best, item_ids)


def search_subcells(
    asking: pa.Table,
    n_skipped: np.ndarray,
    n_subcells: np.ndarray,
    shard: pa.Table,
    k: int,
) -> tuple[pa.Table, int]:
    """Like :func:`best_matches`, in each query's ``n_subcells`` nearest subcells, or enough to hold ``k`` items.

    The ``n_skipped`` nearest of them are left out. Also returns the number of pairs compared.
    """
    shard = shard.sort_by("id")
    queries = to_normalized_matrix(asking["vector"])
    items = to_normalized_matrix(shard["vector"])
    homes = shard["subcell"].to_numpy()
    subcells, sizes, sums = sum_by_group(items, homes)
    nearest = find_nearest_centroids(queries, sums / sizes[:, None], len(subcells))
    found_before = sizes[nearest].cumsum(axis=1) - sizes[nearest]
    probed = np.empty(nearest.shape, bool)
    places = np.arange(len(subcells))
    in_reach = (places < n_subcells[:, None]) | (found_before < k)
    np.put_along_axis(
        probed, nearest, in_reach & (places >= n_skipped[:, None]), axis=1
    )

    best = np.full((len(queries), k), _NO_MATCH)
    for subcell, is_probed in zip(subcells, probed.T, strict=True):
        members, visitors = np.flatnonzero(homes == subcell), np.flatnonzero(is_probed)
        for rows in (
            visitors[block] for block in iter_row_blocks(len(visitors), len(members))
        ):
            packed = _pack_matches(
                queries[rows] @ items[members].T, members, len(items)
            )
            best[rows] = np.partition(np.hstack([best[rows], packed]), k - 1, axis=1)[
                :, :k
            ]
    return _unpack_matches(asking["id"].to_numpy(), best, shard["id"].to_numpy()), int(
        probed.sum(axis=0) @ sizes
    )


def _pack_matches(
    cosines: np.ndarray, positions: np.ndarray, n_items: int
) -> np.ndarray:
    """One integer that holds the rounded cosine and the item's position, and sorts best first."""
    cosines *= 1e6
    cosines += np.copysign(0.5, cosines)
    packed = cosines.astype(np.int64)
    packed *= -n_items
    packed += positions
    return packed


def _unpack_matches(
    query_ids: np.ndarray, best: np.ndarray, item_ids: np.ndarray
) -> pa.Table:
    rows, columns = np.nonzero(best != _NO_MATCH)
    millionths, positions = np.divmod(best[rows, columns], len(item_ids))
    return pa.table(
        {
            "query_id": query_ids[rows],
            "id": item_ids[positions],
            "similarity": -millionths / 1e6,
        }
    )


def link_to_component_min(edges: np.ndarray) -> pa.RecordBatch:
    """Replace a two-column array of edges by links from each node to the lowest node it is connected to."""
    nodes, ends = np.unique(edges, return_inverse=True)
    ends = ends.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while len(ends):
        np.minimum.at(parents, ends.max(axis=1), ends.min(axis=1))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        ends = parents[ends]
        ends = ends[ends[:, 0] != ends[:, 1]]
    linked = parents != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[linked], "parent": nodes[parents[linked]]})


def iter_cross_pairs(
    left: pa.Array, right: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each element of every left list with each of the right list in its row, a bounded number at a time."""
    left_values = left.flatten().to_numpy()
    right_values = right.flatten().to_numpy()
    n_left = left.value_lengths().to_numpy()
    n_right = right.value_lengths().to_numpy().astype(np.int64)
    firsts = (n_right.cumsum() - n_right).repeat(n_left)
    counts = n_right.repeat(n_left)
    for block in iter_row_blocks(len(left_values), n_right.max(initial=0)):
        n_pairs = counts[block]
        shifts = (firsts[block] - n_pairs.cumsum() + n_pairs).repeat(n_pairs)
        yield left_values[block].repeat(n_pairs), right_values[
            shifts + np.arange(len(shifts))
        ]


def first_occurrences(values: pa.Array) -> pa.Array:
    """Whether each value, null included, is the first of its kind in the batch."""
    # Codes are handed out in the order of first appearance.
    highest_code = np.maximum.accumulate(
        values.dictionary_encode("encode").indices.to_numpy()
    )
    return pa.array(np.diff(highest_code, prepend=-1) > 0)


def merge_counts(tallies: np.ndarray) -> np.ndarray:
    """Rows of a key, a time and a count, sorted and with the counts of each key and time added up."""
    tallies = tallies[np.lexsort((tallies[:, 1], tallies[:, 0]))]
    is_first = np.ones(len(tallies), bool)
    is_first[1:] = (tallies[1:, :2] != tallies[:-1, :2]).any(axis=1)
    return np.column_stack(
        [
            tallies[is_first, :2],
            np.add.reduceat(tallies[:, 2], np.flatnonzero(is_first)),
        ]
    )


def to_global_timeline(keys: np.ndarray, times: np.ndarray, reach: int) -> np.ndarray:
    """Rising positions for rows sorted by key and time. Gaps up to ``reach`` are kept; keys lie further apart."""
    gaps = np.zeros(len(times), np.int64)
    gaps[1:] = np.where(
        keys[1:] == keys[:-1], np.minimum(np.diff(times), reach + 1), reach + 1
    )
    return gaps.cumsum()


def rolling_sums(times: np.ndarray, values: np.ndarray, span: int) -> np.ndarray:
    """For rows at rising, distinct times, the sum of the values from ``span`` before each up to it."""
    totals = np.append(0, values.cumsum())
    return totals[1:] - totals[times.searchsorted(times - span)]


def throttle_rows(times: np.ndarray, pause: int, not_before: int) -> list[int]:
    """For rows sorted by time, the earliest that is allowed, and then always the next at least ``pause`` later."""
    chosen = []
    while (row := times.searchsorted(not_before)) < len(times):
        chosen.append(row)
        not_before = times[row] + pause
    return chosen
