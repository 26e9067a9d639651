import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_mixed_corpus,
    pack_token_ids,
    edge_case_text_strategy,
)
from tests.support import assert_same_rows
from tillwright.llm import addressable
from tillwright.llm.token_files import TokenFiles
from tillwright.llm.tokenizing import (
    TOKEN_IDS_TYPE,
    TokenCache,
    TextEncoder,
    read_vocabulary,
)
from tillwright.session import session_settings
from tillwright.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def encoder(definition):
    return TextEncoder(definition)


@settings(deadline=None, database=None, max_examples=400)
@given(
    strategies.lists(
        strategies.none() | edge_case_text_strategy | strategies.text(), max_size=8
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    definition = read_vocabulary(spark, "byte_bpe_50k.json")
    expected = Tokenizer.from_str(definition).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS], add_special_tokens=False
    )
    assert TextEncoder(definition)(pa.array(EDGE_CASE_TEXTS)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_token_cache_returns_correct_ids_after_eviction():
    def encode(strings):
        return pa.array(map(list, strings.to_pylist()), TOKEN_IDS_TYPE)

    cache = TokenCache(max_bytes=200)
    for start in range(0, 100, 7):
        strings = [b"%d" % (n % 60) for n in range(start, start + 30)]
        assert cache.ids_of(pa.array(strings), encode).to_pylist() == list(
            map(list, strings)
        )


@settings(deadline=None, database=None)
@given(
    strategies.integers(0, 3000),
    strategies.integers(0, 32),
    strategies.integers(0, 100),
)
def test_addressable_code_supports_full_decode_and_random_access(n_ids, n_bits, seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(2 ** rng.integers(0, n_bits + 1, n_ids)).astype(np.uint32)
    code = addressable.AddressableCode(addressable.encode(ids))
    positions = rng.permutation(n_ids)
    assert (
        code.decode().tolist() == ids.tolist()
        and code.take(positions).tolist() == ids[positions].tolist()
    )


def test_addressable_code_compresses_small_ids_and_rejects_invalid_input():
    ids = np.array([3] * 9900 + [2**32 - 1] * 100, np.uint32)
    assert addressable.find_optimal_widths(ids) == [2, 30] and len(
        addressable.encode(ids)
    ) < 0.45 * len(ids)
    with pytest.raises(IndexError):
        addressable.AddressableCode(addressable.encode(ids)).take(np.array([len(ids)]))
    with pytest.raises(ValueError):
        addressable.AddressableCode(bytes(16))


def test_token_files_round_trip_and_support_random_access(
    spark, tmp_path, definition, library_ids
):
    rows = sorted(generate_mixed_corpus(seed=3))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        TokenFiles.write(
            documents(spark, rows[::-1]),
            str(tmp_path),
            definition,
            end_id=1,
            segment_tokens=1000,
        )
    files = TokenFiles(spark, str(tmp_path))
    ids_per_doc = [[*library_ids(text), 1] for _, text in rows]
    offsets = itertools.accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], offset, len(ids), pack_token_ids(ids))
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert_same_rows(files.documents(), expected)

    stream = list(itertools.chain(*ids_per_doc))
    valid_positions = [*range(0, len(stream) - 1, 37), len(stream) - 1]
    positions_df = create_small_dataframe(
        spark,
        [(pos,) for pos in [*valid_positions, 0, -1, None, len(stream)]],
        "position bigint",
    )
    assert_same_rows(
        files.tokens_at(positions_df), [(pos, stream[pos]) for pos in valid_positions]
    )


def test_token_files_sort_null_ids_first_and_keep_duplicate_rows(
    spark, tmp_path, definition
):
    files = TokenFiles.write(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]),
        str(tmp_path),
        definition,
        end_id=1,
    )
    assert_same_rows(
        files.documents().drop("ids"), [(None, 0, 1), (1, 1, 2), (1, 3, 2)]
    )


def test_empty_table_produces_empty_corpus(spark, tmp_path, definition):
    assert (
        TokenFiles.write(documents(spark, []), str(tmp_path), definition, end_id=1)
        .documents()
        .collect()
        == []
    )
