from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tests.llm.corpus import documents, generate_mixed_corpus, pack_token_ids
from tillwright.llm.packing import pack_documents
from tillwright.llm.packing_plan import (
    enumerate_length_combinations,
    fit_repeat_counts,
    plan_sequences,
)

histogram_strategy = strategies.lists(
    strategies.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=40
).map(lambda counts: np.array([0, *counts]))


def test_length_combinations_sum_to_window_size():
    expected = [[2, 2, 1], [3, 1, 1], [3, 2, 0], [4, 1, 0], [5, 0, 0]]
    assert sorted(enumerate_length_combinations(5, depth=3).tolist()) == expected


@settings(deadline=None, database=None)
@given(histogram_strategy)
def test_repeat_counts_minimize_squared_error(histogram):
    combinations = enumerate_length_combinations(len(histogram) - 1, depth=3)
    packing_matrix = np.array(
        [np.bincount(row, minlength=len(histogram))[1:] for row in combinations]
    )
    repeats = fit_repeat_counts(combinations, histogram)
    neg_gradient = packing_matrix @ (histogram[1:] - repeats @ packing_matrix)
    tolerance = 1e-6 * max(1, histogram.max())
    assert (
        (repeats >= 0).all()
        and (neg_gradient <= tolerance).all()
        and (neg_gradient[repeats > 0] >= -tolerance).all()
    )


@settings(deadline=None, database=None)
@given(
    histogram_strategy,
    strategies.integers(1, 4),
    strategies.sampled_from([1, 3, 8, 256]),
)
def test_plan_assigns_each_chunk_once_without_exceeding_window(
    histogram, depth, n_classes
):
    assigned_counts = np.zeros_like(histogram)
    for combination, repeats in plan_sequences(histogram, depth, n_classes).items():
        assert sum(combination) < len(histogram) and repeats > 0
        np.add.at(assigned_counts, list(combination), repeats)
    assert assigned_counts.tolist() == histogram.tolist()


def test_least_squares_finds_perfect_packing_missed_by_longest_first():
    assert plan_sequences(
        np.array([0, 0, 0, 2000, 1000, 0, 0, 0, 0, 0, 0]), depth=3
    ) == {(4, 3, 3): 1000}


@pytest.mark.parametrize("typical_length", [12, 300, 900])
def test_length_bucketing_adds_negligible_padding(typical_length):
    lengths = (
        np.random.default_rng(0).geometric(1 / typical_length, 200_000).clip(max=4096)
    )
    plan = plan_sequences(np.bincount(lengths, minlength=4097), depth=3)
    assert lengths.sum() > 0.998 * 4096 * plan.total()


@pytest.mark.parametrize("window", [512, 1000])
def test_each_token_is_in_one_chunk_and_sequences_are_contiguous(
    spark, definition, library_ids, window
):
    rows = [*generate_mixed_corpus(seed=4), (None, "no id"), (1, "twice"), (1, "twice")]
    packing = pack_documents(
        documents(spark, rows), definition, end_id=2, window=window
    )
    chunks = packing.placed("doc_id", "start", "length", "doc_tokens", "ids").collect()

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*library_ids(text), 2]
        chunks_by_start = {
            start: token_ids[start : start + window]
            for start in range(0, len(token_ids), window)
        }
        expected.update(
            (doc_id, start, len(chunk), len(token_ids), pack_token_ids(chunk))
            for start, chunk in chunks_by_start.items()
        )
    assert Counter(chunk[:5] for chunk in chunks) == expected

    bytes_by_sequence = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            4 * chunk.offset == len(bytes_by_sequence[chunk.sequence_id])
            and chunk.offset + chunk.length <= window
        )
        bytes_by_sequence[chunk.sequence_id] += chunk.ids
    assert sorted(bytes_by_sequence) == list(range(len(bytes_by_sequence)))
    assert sum(chunk.length for chunk in chunks) > 0.97 * window * len(
        bytes_by_sequence
    )

    for sequence in packing.sequences(pad_id=7).collect():
        n_pad_tokens = (
            0 if sequence.n_tokens.bit_count() == 1 else window - sequence.n_tokens
        )
        assert sequence.ids == bytes_by_sequence.pop(
            sequence.sequence_id
        ) + pack_token_ids([7] * n_pad_tokens)
    assert not bytes_by_sequence


def test_sequence_with_power_of_two_length_is_not_padded(
    spark, definition, library_ids
):
    (sequence,) = (
        pack_documents(documents(spark, [(1, "a b c")]), definition, end_id=2)
        .sequences(pad_id=0)
        .collect()
    )
    assert sequence.ids == pack_token_ids([*library_ids("a b c"), 2])


def test_empty_input_returns_no_sequences(spark, definition):
    assert (
        pack_documents(documents(spark, []), definition, end_id=2)
        .sequences(pad_id=0)
        .collect()
        == []
    )
