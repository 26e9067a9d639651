import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    apply_random_edits,
    reference_connected_components,
    generate_mixed_corpus,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows
from tillwright.llm.arrays import lengths_to_offsets
from tillwright.llm.jaccard import (
    BitmapSignatureSets,
    drop_near_duplicates,
    jaccard_components,
    build_shingle_sets,
    assign_size_bands,
)


def brute_force_jaccard_components(rows, width, threshold_percent):
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text or ""))
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
    edges = [
        (src, dst)
        for (src, a), (dst, b) in itertools.combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component)
        for doc_id, component in reference_connected_components(
            shingle_sets, edges
        ).items()
    ]


@pytest.mark.parametrize(
    "width, percent, sizes",
    [
        (4, 85, {}),
        (5, 80, {"block_bytes": 10_000, "slice_shingles": 2000}),
        (2, 100, {}),
    ],
)
def test_components_match_brute_force(spark, width, percent, sizes):
    rows = generate_mixed_corpus(seed=width)
    components_df = jaccard_components(
        documents(spark, rows), width, percent / 100, **sizes
    )
    assert_same_rows(
        components_df, brute_force_jaccard_components(rows, width, percent)
    )


def test_tiling_preserves_edges_among_many_near_duplicates_around_threshold(spark):
    rng = random.Random(1)
    texts = [generate_prose(rng, 150)]
    for _ in range(300):
        texts.append(
            apply_random_edits(
                rng, rng.choice([texts[0], *texts[-2:]]), rng.randint(1, 5)
            )
        )
    rows = list(enumerate(reversed(texts)))
    expected = brute_force_jaccard_components(rows, 4, 85)
    assert 10 < len({component for *_, component in expected}) < 250
    assert_same_rows(
        jaccard_components(documents(spark, rows), 4, 0.85, slice_shingles=15_000),
        expected,
    )


def test_components_use_inclusive_threshold_and_handle_null_and_duplicate_ids(spark):
    def make_numbered_words(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_numbered_words("a", 20)),
        (2, make_numbered_words("a", 17)),
        (3, make_numbered_words("b", 20)),
        (4, make_numbered_words("b", 16)),
    ]
    rows += [
        (None, "x"),
        (5, "x"),
        (6, "x"),
        (6, "x"),
        (6, "y"),
        (7, "y"),
        (8, ""),
        (9, ""),
    ]
    expected = [
        (1, 20, 1),
        (2, 17, 1),
        (3, 20, 3),
        (4, 16, 4),
        (None, 1, None),
        (5, 1, 5),
        *[(6, 1, 5)] * 3,
    ]
    assert_same_rows(
        jaccard_components(documents(spark, rows), 1, 0.85),
        [*expected, (7, 1, 5), (8, 0, 8), (9, 0, 9)],
    )


def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark, [(2, "A b"), (1, "a  b"), (1, "a  b"), (3, None), (None, "a b")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(1, "a  b", "extra"), (3, None, "extra"), (None, "a b", "extra")]
    assert_same_rows(deduped_df.select("doc_id", "text", "rank"), expected)


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_bitmaps_give_overlap_upper_bound_and_prune_unrelated_sets():
    rng = random.Random(2)
    text = generate_prose(rng, 100)
    texts = [
        text,
        *(apply_random_edits(rng, text, n) for n in range(20)),
        *(generate_prose(rng, 100) for _ in range(20)),
    ]
    shingles, sizes = build_shingle_sets(pa.array(texts), 4)
    shingle_sets = BitmapSignatureSets(shingles, lengths_to_offsets(sizes))
    candidates = np.arange(1, len(texts))
    assert (
        shingle_sets.overlap_bounds(0, candidates)
        >= shingle_sets.overlaps(0, candidates)
    ).all()
    assert (shingle_sets.overlap_bounds(0, candidates[20:]) < 0.3 * sizes[0]).all()


@pytest.mark.parametrize("similarity", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_candidate_pair_sizes_are_at_most_one_band_apart(similarity):
    sizes = np.arange(1, 5000)
    max_candidate_sizes = sizes * similarity.denominator // similarity.numerator
    assert (
        assign_size_bands(max_candidate_sizes, similarity)
        - assign_size_bands(sizes, similarity)
        <= 1
    ).all()
