"""Candidate generation for top-k product recommendations, for one block of users.

A category's products occupy consecutive ranks, in descending order of share. A product's score is its share
times the user's affinity for the category (``pull``): the sum, over the user's products, of the transition
probability from that product's category to this one.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tillwright.operators.kernels import iter_row_blocks

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RANK_RANGE_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "pull": pa.float64(),
        "first": pa.int64(),
        "last": pa.int64(),
    }
)

# Scores that are closer than this may tie after rounding.
_TIE_TOLERANCE = 1e-12


def find_candidate_rank_ranges(
    interactions: pa.Table, model: pa.Table, k: int
) -> pa.Table:
    """Return the rank ranges containing each user's top ``k`` unseen products.

    The result has ``user_id``, the category affinity ``pull``, and the ``first`` and ``last`` rank of each range.
    ``interactions`` has the ``count`` of products that a user has seen in a ``category``. Each row of ``model`` has
    either a ``category``'s transition ``targets`` and their probabilities (``chances``), or a target category's
    ``first`` and ``last`` rank and top product ``shares``.
    """
    transitions, rankings = (
        model.filter(model[name].is_valid()).sort_by("category")
        for name in ("targets", "shares")
    )
    sources, targets, probabilities = (
        transitions[name].to_numpy() for name in ("category", "targets", "chances")
    )
    categories, first_ranks, last_ranks, top_shares = (
        rankings[name].to_numpy() for name in ("category", "first", "last", "shares")
    )
    shares = np.zeros((len(top_shares), max(map(len, top_shares), default=0) + k))
    for row, category_shares in zip(shares, top_shares, strict=True):
        row[: len(category_shares)] = category_shares

    # Transitions are counted in both directions, so a category with no outgoing ones has no incoming ones either.
    interactions = interactions.filter(
        np.isin(interactions["category"].to_numpy(), sources)
    ).sort_by("user_id")
    user_ids, user_rows = np.unique(
        interactions["user_id"].to_numpy(), return_inverse=True
    )
    results = [_RANK_RANGE_SCHEMA.empty_table()]
    for block in iter_row_blocks(len(user_ids), max(len(categories), k * k)):
        start, end = user_rows.searchsorted([block.start, block.stop])
        rows = user_rows[start:end] - block.start
        seen_categories, counts = (
            interactions[name][start:end].to_numpy() for name in ("category", "count")
        )
        order = seen_categories.argsort()
        source_indices, group_starts = np.unique(
            sources.searchsorted(seen_categories[order]), return_index=True
        )
        reachable = np.union1d(seen_categories, np.concatenate(targets[source_indices]))
        affinities, n_seen = (
            np.zeros((rows[-1] + 1, len(reachable)), dtype)
            for dtype in (np.float64, np.int64)
        )
        n_seen[rows, reachable.searchsorted(seen_categories)] = counts
        for source_idx, group_indices in zip(
            source_indices, np.split(order, group_starts[1:]), strict=True
        ):
            target_probs = np.bincount(
                reachable.searchsorted(targets[source_idx]),
                probabilities[source_idx],
                len(reachable),
            )
            affinities[rows[group_indices]] += (
                counts[group_indices, None] * target_probs
            )
        has_affinity = affinities.any(axis=0)
        affinities = affinities[:, has_affinity]
        n_seen = n_seen[:, has_affinity]
        category_idx = categories.searchsorted(reachable[has_affinity])
        user_idx, col_idx, n_candidates = _prune_candidates(
            affinities, n_seen, shares[category_idx], k
        )
        first = first_ranks[category_idx[col_idx]]
        last = last_ranks[category_idx[col_idx]]
        rank_ranges = [
            user_ids[block][user_idx],
            affinities[user_idx, col_idx],
            first,
            np.minimum(first + n_candidates - 1, last),
        ]
        results.append(pa.table(rank_ranges, schema=_RANK_RANGE_SCHEMA))
    return pa.concat_tables(results)


def _prune_candidates(
    affinities: np.ndarray, n_seen: np.ndarray, shares: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row and column indices of ``affinities`` that can yield a top-``k`` product, with candidate counts.

    A user who has seen n products in a category has unseen ones scoring at least as high as those from position
    n + 1 on. This gives a lower bound on the ``k``-th best score, which every candidate must reach. ``shares`` is
    padded with ``k`` trailing zeros, so positions beyond the known shares do not raise the bound.
    """
    n_known = shares.shape[1] - k
    all_rows = np.arange(len(affinities))[:, None]
    offsets = np.minimum(n_seen, n_known)
    category_bounds = affinities * shares[np.arange(len(shares)), offsets]
    top_cols = np.argpartition(-category_bounds, min(k, len(shares)) - 1, axis=1)[:, :k]
    lower_bounds = (
        affinities[all_rows, top_cols, None]
        * shares[top_cols[..., None], offsets[all_rows, top_cols, None] + np.arange(k)]
    )
    thresholds = (
        np.partition(lower_bounds.reshape(len(affinities), -1), -k, axis=1)[:, -k]
        - _TIE_TOLERANCE
    )

    user_idx, col_idx = np.nonzero(
        (affinities > 0) & (affinities * shares[:, 0] >= thresholds[:, None])
    )
    affinity = affinities[user_idx, col_idx]
    threshold = thresholds[user_idx]
    max_candidates = n_seen[user_idx, col_idx] + k
    n_qualifying = sum(
        affinity * shares[col_idx, position] >= threshold for position in range(n_known)
    )
    return (
        user_idx,
        col_idx,
        np.where(
            n_qualifying < n_known,
            np.minimum(n_qualifying, max_candidates),
            max_candidates,
        ),
    )
