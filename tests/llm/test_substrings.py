import pytest

from tests.llm.corpus import documents, generate_mixed_corpus, split_words
from tests.support import assert_same_rows
from tillwright.llm.substrings import remove_repeated_passages


def brute_force_substring_dedup(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize(
    "width, sizes",
    [
        (20, {}),
        (20, {"block_bytes": 8000}),
        (3, {"block_bytes": 20_000, "counters_per_hash": 0.001}),
        (1, {}),
    ],
)
def test_matches_brute_force_across_block_and_sketch_sizes(spark, width, sizes):
    rows = generate_mixed_corpus(seed=width)
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), width, **sizes),
        brute_force_substring_dedup(rows, width),
    )


def test_detects_duplicate_windows_against_original_text(spark):
    rows = [(1, "a b c"), (2, "x a b c y"), (3, "b c y z"), (4, "q q q q")]
    expected = [(1, 3, 0, "a b c"), (2, 5, 3, "x y"), (3, 4, 3, "z"), (4, 4, 3, "q")]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), width=3), expected
    )


def test_dedup_applies_across_duplicate_rows_and_skips_null_ids(spark):
    rows = [(None, "a  b"), (None, "a b"), (1, "a b"), (1, "a b"), (1, "c a b")]
    expected = [
        (None, 2, 0, "a b"),
        (None, 2, 0, "a b"),
        (1, 2, 0, "a b"),
        (1, 2, 2, ""),
        (1, 3, 2, "c"),
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), width=2), expected
    )


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, None)], [(1, 0, 0, "")])])
def test_handles_empty_table_and_null_text(spark, rows, expected):
    assert_same_rows(remove_repeated_passages(documents(spark, rows)), expected)
