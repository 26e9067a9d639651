"""Histogram-based sequence packing: compute a repeat count for each combination of lengths (Krell et al., 2021).

Planning uses only the length histogram, so its cost and the plan size are independent of the corpus
size. ``histogram[n]`` is the number of pieces of length ``n``; the last index is the sequence capacity.
"""

from collections import Counter

import numpy as np

# The least squares fit rounds lengths up into this many buckets to bound the number of combinations.
LENGTH_BUCKETS = 256

PackingPlan = Counter[tuple[int, ...]]


def plan_sequences(
    histogram: np.ndarray, depth: int, n_buckets: int = LENGTH_BUCKETS
) -> PackingPlan:
    """Return length combinations and repeat counts that pack every piece exactly once.

    All combinations of up to ``depth`` length buckets that fill a sequence are fitted to the histogram by
    non-negative least squares. Their repeat counts are then rounded and capped by the available pieces. Pieces
    are selected by exact length, so bucketing adds no padding. Remaining pieces are packed greedily.
    """
    capacity = len(histogram) - 1
    n_buckets = min(n_buckets, capacity)
    bounds = np.arange(n_buckets + 1) * capacity // n_buckets
    combinations = enumerate_length_combinations(n_buckets, depth)
    repeats = np.rint(
        fit_repeat_counts(combinations, np.diff(histogram.cumsum()[bounds], prepend=0))
    ).astype(np.int64)
    plan = PackingPlan()
    remaining = histogram.astype(np.int64)
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        n_needed = int(repeats[index])
        buckets = np.trim_zeros(combinations[index])
        while n_needed and (
            lengths := _select_longest_pieces(
                remaining, bounds[buckets - 1] + 1, bounds[buckets]
            )
        ):
            n_needed -= _apply_combination(
                plan, remaining, _fill_remaining_capacity(remaining, lengths), n_needed
            )
    while remaining.any():
        _apply_combination(
            plan,
            remaining,
            _fill_remaining_capacity(remaining, []),
            int(remaining.max()),
        )
    return plan


def enumerate_length_combinations(capacity: int, depth: int) -> np.ndarray:
    """Return all combinations of up to ``depth`` lengths summing to ``capacity``, as zero-padded descending rows."""
    rows = [((), capacity, capacity)]
    for n_slots in range(depth, 0, -1):
        rows = [
            ((*prefix, length), free_space - length, length)
            for prefix, free_space, max_length in rows
            for length in range(
                -(-free_space // n_slots), min(free_space, max_length) + 1
            )
        ]
    return np.array([combination for combination, _, _ in rows])


def fit_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the squared error against the histogram.

    Uses the active-set method of Lawson and Hanson (1974). At most one combination per length is
    selected at a time, so the full length-by-combination matrix is never built.
    """
    target = histogram[1:].astype(np.float64)
    tolerance = 1e-8 * max(1.0, target.max())
    selected = np.empty(0, np.int64)
    basis = np.empty((0, len(target)))
    repeats = np.empty(0)
    residual, error = target, np.inf
    # In exact arithmetic every step reduces the error, so a step that does not has hit the floating-point limit.
    while residual @ residual < error:
        error = residual @ residual
        gains = np.append(0.0, residual)[combinations].sum(axis=1)
        if gains.max() <= tolerance:
            break
        selected = np.append(selected, gains.argmax())
        repeats = np.append(repeats, 0.0)
        basis = np.vstack(
            [
                basis,
                np.bincount(combinations[selected[-1]], minlength=len(histogram))[1:],
            ]
        )
        while (
            (solution := np.linalg.solve(basis @ basis.T, basis @ target)) < 0
        ).any():
            # Step towards the unconstrained solution until a count reaches 0, then drop that combination.
            negative = np.flatnonzero(solution < 0)
            steps = repeats[negative] / (repeats[negative] - solution[negative])
            keep = np.arange(len(selected)) != negative[steps.argmin()]
            selected = selected[keep]
            basis = basis[keep]
            repeats = (repeats + steps.min() * (solution - repeats))[keep].clip(0)
        repeats = solution
        residual = target - solution @ basis
    return np.bincount(selected, repeats, len(combinations))


def _select_longest_pieces(
    remaining: np.ndarray, min_lengths: np.ndarray, max_lengths: np.ndarray
) -> list[int]:
    """Select the longest available length per range, or [] if any has none. Only free space caps the last range."""
    lengths, available = [], remaining.copy()
    for low, high in zip(min_lengths, [*max_lengths[:-1], len(remaining)], strict=True):
        candidates = np.flatnonzero(
            available[low : min(high + 1, len(remaining) - sum(lengths))]
        )
        if len(candidates) == 0:
            return []
        lengths.append(int(low + candidates[-1]))
        available[lengths[-1]] -= 1
    return lengths


def _fill_remaining_capacity(remaining: np.ndarray, lengths: list[int]) -> list[int]:
    """Return ``lengths`` greedily extended with the longest remaining pieces that fit."""
    available = remaining.copy()
    free_space = len(remaining) - 1 - sum(lengths)
    np.subtract.at(available, lengths, 1)
    while len(candidates := np.flatnonzero(available[: free_space + 1])):
        length = int(candidates[-1])
        n_pieces = min(int(available[length]), free_space // length)
        lengths, free_space, available[length] = (
            lengths + [length] * n_pieces,
            free_space - length * n_pieces,
            0,
        )
    return lengths


def _apply_combination(
    plan: PackingPlan, remaining: np.ndarray, lengths: list[int], max_repeats: int
) -> int:
    """Add a combination to ``plan`` up to ``max_repeats`` times, consuming ``remaining``; return the count added."""
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // n for length, n in Counter(lengths).items()),
    )
    plan[tuple(lengths)] += repeats
    np.subtract.at(remaining, lengths, repeats)
    return repeats
