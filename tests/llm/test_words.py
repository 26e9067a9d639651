import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies

from tests.llm.corpus import edge_case_text_strategy, split_words
from tillwright.llm.count_min import COUNTERS_PER_HASH, compute_count_min_estimates
from tillwright.llm.words import Words, hash_windows


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.none() | edge_case_text_strategy, max_size=6))
def test_words_and_hashes_match_reference_split(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(actual, words.hashes(), strict=True)))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_word_hashes_are_sensitive_to_chunk_order_and_trailing_null_bytes():
    texts = [
        "aaaaaaaabbbbbbbb",
        "bbbbbbbbaaaaaaaa",
        "a",
        "a\0",
        "a" * 8,
        "a" * 8 + "\0",
        "a" * 9000,
        "a" * 9001,
    ]
    assert len(set(Words(pa.array(texts)).hashes())) == len(texts)


def test_window_hashes_match_only_for_identical_windows():
    letters = np.random.default_rng(0).choice(["a", "b"], 20_000).tolist()
    for width in (1, 2, 5, 13, 20):
        hashes = hash_windows(Words(pa.array([" ".join(letters)])).hashes(), width)
        windows = [
            "".join(letters[start : start + width])
            for start in range(len(letters) - width + 1)
        ]
        assert (
            len(set(zip(windows, hashes, strict=True)))
            == len(set(windows))
            == len(set(hashes))
        )


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(0).integers(200_000, size=50_000).astype(np.uint32)
    exact_counts = np.bincount(hashes)[hashes]
    ones = np.ones(len(hashes), np.uint8)
    assert (
        compute_count_min_estimates(hashes, ones, counters_per_hash=0.01)
        >= exact_counts
    ).all()
    estimates = compute_count_min_estimates(hashes, ones, COUNTERS_PER_HASH)
    assert (estimates >= exact_counts).all() and (
        estimates > exact_counts
    ).mean() < 0.02
