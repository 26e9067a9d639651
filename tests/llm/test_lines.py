import random
from collections import defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents
from tests.support import assert_same_rows, stop_at_commit
from tillwright.errors import JobError
from tillwright.llm.lines import LineCountStore, drop_common_lines, hash_lines

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def generate_multiline_corpus():
    rng = random.Random(0)
    line_pool = [f"Line {n}" for n in range(60)] + [
        "",
        " ",
        "Élan",
        "élan",
        "ÉLAN",
        " line 1",
    ]
    formatters = [str, str.upper, "\t{} \r".format]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(line_pool, k=5))
        for _ in range(50)
    ]
    long_text = "\n".join(f"line {n % 20_000}" for n in range(60_000))
    return list(enumerate([*texts, *EDGE_CASE_TEXTS, "same\n" * 30, long_text]))


def brute_force_line_dedup(rows, min_docs):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or len(doc_ids_by_line[normalize(line)]) < min_docs
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("n_batches, fanout", [(1, 3), (5, 2)])
def test_line_dedup_matches_brute_force_regardless_of_batching(
    spark, n_batches, fanout
):
    rows = generate_multiline_corpus()
    deduped_df = drop_common_lines(documents(spark, rows), 4, n_batches, fanout)
    assert_same_rows(deduped_df.select(RESULT_COLUMNS), brute_force_line_dedup(rows, 4))


def test_store_compacts_runs_and_handles_interrupted_commit_and_batch_replay(
    spark, store
):
    rows = generate_multiline_corpus()[:-1]
    batches = [hash_lines(documents(spark, rows[start::3])) for start in range(3)]
    LineCountStore(store, min_docs=4, n_buckets=2, fanout=2).add("0", batches[0])
    with stop_at_commit(1):
        LineCountStore(store, min_docs=4, n_buckets=2, fanout=2).add("1", batches[1])
    count_store = LineCountStore(store, min_docs=4, n_buckets=2, fanout=2)
    for batch_id, batch in enumerate(batches):
        count_store.add(str(batch_id), batch)
    assert list(map(len, count_store.levels)) == [1, 1]
    compacted_df = spark.read.parquet(f"{store.root}/{count_store.levels[1][0]}")
    assert (
        compacted_df.count()
        == compacted_df.select("hash_1", "hash_2").distinct().count()
    )
    docs = documents(spark, rows)
    assert_same_rows(
        count_store.strip(docs, hash_lines(docs)).select(RESULT_COLUMNS),
        brute_force_line_dedup(rows, 4),
    )
    with pytest.raises(JobError):
        LineCountStore(store, min_docs=5, n_buckets=2)


def test_counts_duplicate_ids_as_one_document_and_preserves_extra_columns(spark):
    docs = documents(
        spark,
        [(1, "a\nb"), (1, "a\nb"), (1, "c\nb\na"), (None, "b\nd"), (None, "b\nd")],
    )
    deduped_df = drop_common_lines(docs, min_docs=2, n_batches=2)
    assert deduped_df.columns == [*docs.columns, "n_dropped"]
    expected = [
        (1, "a", 2, 1),
        (1, "a", 2, 1),
        (1, "c\na", 3, 1),
        (None, "d", 2, 1),
        (None, "d", 2, 1),
    ]
    assert_same_rows(
        deduped_df.select(*RESULT_COLUMNS, "row"), [(*row, "extra") for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
