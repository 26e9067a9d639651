"""Validate production queries on the sample tables against reference SQL, tokenizer libraries and held-out labels."""

import hashlib
import itertools
import zlib

import numpy as np
import pytest

from tests.llm.corpus import documents, create_embeddings_df, pack_token_ids
from tests.llm.test_byte_bpe import make_tiktoken_encoder
from tests.llm.test_vectors import brute_force_neighbors
from tests.support import assert_matches_sql, assert_same_rows, run_sql
from tillwright.llm import queries
from tillwright.llm.tokenizing import read_vocabulary


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def sample(data_dirs):
    return data_dirs["sf0.01"]


@pytest.fixture(scope="module")
def texts(sample):
    return dict(run_sql(sample, "SELECT doc_id, text FROM documents ORDER BY doc_id"))


@pytest.mark.parametrize(
    "name",
    [
        "shingle_components",
        "embedding_duplicates",
        "common_line_removal",
        "repeated_passage_removal",
    ],
)
def test_query_matches_reference_sql(spark, sample, name):
    query = getattr(queries, name)
    assert_matches_sql(query(spark, sample), query, sample)


def test_quality_predictions_are_accurate_on_held_out_documents(spark, sample, texts):
    label_by_doc = dict(run_sql(sample, "SELECT doc_id, quality FROM labels"))
    scores_df = queries.quality_scores(spark, sample)
    assert_same_rows(
        scores_df.select("doc_id", "held_out"),
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in texts],
    )
    eval_rows = [
        row
        for row in scores_df.collect()
        if row.held_out and row.doc_id in label_by_doc
    ]
    assert (
        np.mean([row.predicted == label_by_doc[row.doc_id] for row in eval_rows])
        >= 0.95
    )


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    spark.read.parquet(f"{sample}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    labels_df.filter(~queries.is_held_out()).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, sample).collect(),
    )


def test_token_files_match_reference_tokenizer(spark, sample, texts, library_ids):
    encoded_docs = [[*library_ids(text), 1] for text in texts.values()]
    offsets = itertools.accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for doc_id, offset, token_ids in zip(texts, offsets, encoded_docs)
    ]
    assert_same_rows(queries.token_file_index(spark, sample), expected)


def test_packed_chunks_match_reference_tokenizer_with_minimal_padding(
    spark, sample, texts, library_ids
):
    tokens_by_doc = {doc_id: [*library_ids(text), 2] for doc_id, text in texts.items()}
    chunks = queries.packed_pieces(spark, sample).collect()
    for doc_id, start, length, checksum, doc_tokens, _, _ in chunks:
        assert (checksum, doc_tokens) == (
            zlib.crc32(pack_token_ids(tokens_by_doc[doc_id][start : start + length])),
            len(tokens_by_doc[doc_id]),
        )
    n_sequences = len({chunk.sequence_id for chunk in chunks})
    assert (
        sum(chunk.length for chunk in chunks)
        == sum(map(len, tokens_by_doc.values()))
        > 0.98 * 4096 * n_sequences
    )


def test_byte_bpe_digests_match_tiktoken(spark, sample, texts):
    encode = make_tiktoken_encoder(read_vocabulary(spark, queries.BYTE_RANKS))
    tokens_by_doc = {doc_id: encode(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(tokens_by_doc[doc_id]),
            sha256(" ".join(map(str, tokens_by_doc[doc_id]))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, sample), expected)


def test_secret_findings_distinguish_known_and_novel_patterns(spark, tmp_path):
    # These are fake credentials for testing.
    rows = [(1, f"é token={'a1' * 16} bearer q8Zr4LxT0vWm7KpB2yNd5HsJ"), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    known_findings = "assign:2:40,hex:8:40"
    expected = [
        (1, 1, 0, 1, sha256(known_findings), f"{known_findings},novel:48:72"),
        (2, 0, 0, 0, sha256(""), ""),
    ]
    assert_same_rows(queries.secret_findings(spark, str(tmp_path)), expected)


def test_neighbor_recall_is_at_least_90_percent(spark, data_dirs):
    vectors = np.array(
        run_sql(data_dirs["sf0.1"], "SELECT embedding FROM embeddings ORDER BY vec_id")
    )[:, 0]
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbors(
            vectors, range(0, len(vectors), 20), k=20
        )
    }
    actual = (
        queries.embedding_neighbors(spark, data_dirs["sf0.1"])
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "sigma, first_length",
    [(0, 2), (0.3, 1)],
    ids=["one long vector", "log-normal lengths"],
)
def test_neighbors_are_exact_when_vector_norms_differ(
    spark, tmp_path, sigma, first_length
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 64))
    vectors *= rng.lognormal(0, sigma, (4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors[0] *= first_length
    vectors = vectors.astype(np.float32).astype(np.float64)
    rows = zip(range(4000), vectors.tolist(), itertools.repeat(None))
    create_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    rankings = {
        query_id: np.argsort(-vectors @ vectors[query_id])
        for query_id in range(0, 4000, 20)
    }
    expected = {
        (query_id, vec_id)
        for query_id, ranking in rankings.items()
        for vec_id in ranking[ranking != query_id][:20].tolist()
    }
    actual = (
        queries.embedding_neighbors(spark, str(tmp_path))
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(expected.intersection(actual)) == len(actual) == len(expected)
