"""Tests for keyword search against a brute-force BM25 reference implementation."""

import json
import math
import random
import unicodedata
from collections import Counter
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    time_at,
    make_event,
    run_sql,
    shuffled_rows,
    write_tables,
)
from tillwright.errors import JobError
from tillwright.operators.keywords import search_top_k, build_inverted_index
from tillwright.plans.search.keywords import (
    UNANSWERED,
    search_products_by_keyword,
    extract_search_queries,
)
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import read_table, create_small_dataframe


def words(text):
    cleaned_text = "".join(
        char if unicodedata.category(char)[0] in "LMN" else " " for char in text or ""
    )
    return [word.lower() for word in cleaned_text.split()]


def brute_force_keyword_search(titles, queries, k):
    term_freqs = {
        doc_id: Counter(words(title)) for doc_id, title in titles if words(title)
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    avg_doc_length = sum(map(Counter.total, term_freqs.values())) / len(term_freqs)

    def score_term(term, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * 2.2
            * tf[term]
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
        )

    for query in queries:
        query_terms = set(words(query))
        matching_ids = [
            doc_id for doc_id, tf in term_freqs.items() if query_terms & tf.keys()
        ]
        scores = [
            (
                -round(
                    sum(score_term(term, term_freqs[doc_id]) for term in query_terms), 6
                ),
                doc_id,
            )
            for doc_id in matching_ids
        ]
        yield from (
            (query, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("n_common", [0, 2, 100])
def test_rankings_match_brute_force_regardless_of_common_term_count(spark, n_common):
    rng = random.Random(0)
    vocabulary = (
        ["Mug"] * 20 + ["red"] * 10 + ["CAFÉ", "café", "x²", "漢字", *"abcdefg"]
    )
    titles = [
        *enumerate(
            "-".join(rng.choices(vocabulary, k=rng.randrange(5))) for _ in range(300)
        )
    ]
    titles.append((300, None))
    queries = {
        "",
        "nothing",
        *(" ".join(rng.choices(vocabulary, k=n % 4)).upper() for n in range(60)),
    }
    index_df = materialize(
        build_inverted_index(
            create_small_dataframe(spark, titles, "id bigint, text string")
        )
    )
    rankings_df = search_top_k(
        create_small_dataframe(spark, [(query,) for query in queries], "search string"),
        index_df,
        3,
        n_common,
    )
    assert_same_rows(rankings_df, brute_force_keyword_search(titles, queries, 3))


def test_rankings_match_brute_force_on_sample_data(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    payloads = run_sql(
        data_dir,
        "SELECT props FROM activity_log WHERE event_type = 'search' AND json_valid(props)",
    )
    json_objects = [
        value for (text,) in payloads if isinstance(value := json.loads(text), dict)
    ]
    queries = {value["q"] for value in json_objects if isinstance(value.get("q"), str)}
    expected = brute_force_keyword_search(
        run_sql(data_dir, "SELECT product_id, title FROM products"), queries, 10
    )
    assert_same_rows(search_products_by_keyword(spark, data_dir), expected)


def test_reuses_stored_index_and_records_unmatched_queries(spark, store, tmp_path):
    payloads = [
        '{"q":"tea","q":"\\u004dug"}',
        '{"q":"Mug"}',
        '{"q":"tea"}',
        '{"q":1}',
        '{"Q":"mug"}',
        '{"q":"mug"',
    ]
    events = [
        make_event(n, time_at(0), event_type="search", props=props)
        for n, props in enumerate([*payloads, None])
    ]
    queries_dir = write_tables(tmp_path / "later", activity_log=events)
    with pytest.raises(JobError, match="no word index"):
        search_products_by_keyword(
            spark, queries_dir, str(store.root), reuse_index=True
        )
    products_dir = write_tables(
        tmp_path / "first",
        activity_log=[],
        products=[{"product_id": 5, "title": "mug"}],
    )
    assert search_products_by_keyword(spark, products_dir, str(store.root)).isEmpty()
    rankings_df = search_products_by_keyword(
        spark, queries_dir, str(store.root), reuse_index=True
    )
    assert_same_rows(rankings_df, [("Mug", 1, 5, round(math.log(4 / 3), 6))])
    assert_same_rows(store.read(UNANSWERED), [("tea",)])


def test_empty_tables_produce_no_rankings(spark, data_dirs):
    assert search_products_by_keyword(spark, data_dirs["empty"]).isEmpty()


def run_keyword_search(spark, titles, queries, *search_args):
    index_df = materialize(
        build_inverted_index(
            create_small_dataframe(spark, titles, "id bigint, text string")
        )
    )
    queries_df = create_small_dataframe(
        spark, [(query,) for query in queries], "search string"
    )
    return materialize(search_top_k(queries_df, index_df, *search_args))


@pytest.mark.parametrize("n_common", [0, 5])
def test_rankings_match_brute_force_for_mixed_title_and_query_lengths(spark, n_common):
    rng = random.Random(1)

    def generate_text(*lengths):
        term_ids = rng.choices(
            range(90), [1 / (n + 1) for n in range(90)], k=rng.choice(lengths)
        )
        return " ".join(f"w{term_id}" for term_id in term_ids)

    titles = [
        *enumerate(
            [generate_text(1, 2, 5, 14, 20, 60) for _ in range(200)]
            + [generate_text(25)] * 6
        )
    ]
    queries = {generate_text(1, 2, 3, 4, 5, 6, 40) for _ in range(300)}
    assert_same_rows(
        run_keyword_search(spark, titles, queries, 3, n_common),
        brute_force_keyword_search(titles, queries, 3),
    )


def test_search_avoids_join_explosion_on_shared_terms(spark):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(30)]
    titles = [
        *enumerate(
            " ".join(rng.choices(vocabulary, k=3 if n % 10 else 99))
            for n in range(1000)
        )
    ]
    queries = [" ".join(pair) for pair in combinations(vocabulary, 2)]
    with shuffled_rows() as shuffle_sizes:
        rankings_df = run_keyword_search(spark, titles, queries, 3)
    assert_same_rows(rankings_df, brute_force_keyword_search(titles, queries, 3))
    assert max(shuffle_sizes) < 15 * (len(titles) + len(queries))


def test_json_payload_is_parsed_once(spark, tmp_path, capsys):
    extract_search_queries(
        read_table(spark, write_tables(tmp_path, activity_log=[]), "activity_log")
    ).explain()
    assert capsys.readouterr().out.count("from_json") == 1
