import base64
import random
import string

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_mixed_corpus,
    edge_case_text_strategy,
)
from tests.support import assert_same_rows
from tillwright.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpeCodec,
    decode_ids,
    encode_texts,
)
from tillwright.llm.queries import BYTE_RANKS
from tillwright.llm.tokenizing import TOKEN_IDS_TYPE, read_vocabulary


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    rank_by_token = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, ranks.splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=rank_by_token, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def ranks(spark):
    return read_vocabulary(spark, BYTE_RANKS)


@pytest.fixture(scope="module")
def codec(ranks):
    return ByteBpeCodec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoder(ranks)


@settings(deadline=None, database=None, max_examples=150)
@given(
    strategies.lists(
        strategies.none() | edge_case_text_strategy | strategies.text(), max_size=20
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(token_ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


def test_encodes_long_words_and_repeated_byte_pairs(codec, expected_ids):
    long_word = "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000))
    texts = [
        "aaaaa",
        " " + "a" * 20_001,
        long_word,
        "x" + "-" * 3001 + "=" * 1500,
        "ha" * 999,
    ]
    texts.append("\n" * 2500 + "漢字" * 900)
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_supports_custom_vocabulary_and_split_pattern(spark):
    ranks = read_vocabulary(spark, "byte_bpe_multi_50k.tiktoken")
    pattern = r"(\S+) ?|\s"
    expected = list(map(make_tiktoken_encoder(ranks, pattern), EDGE_CASE_TEXTS))
    assert (
        ByteBpeCodec(ranks, pattern).encode(pa.array(EDGE_CASE_TEXTS)).to_pylist()
        == expected
    )


@pytest.mark.parametrize("ids", [[50_256], [-1], [None]])
def test_decode_raises_on_unknown_token_id(codec, ids):
    with pytest.raises(ValueError):
        codec.decode(pa.array([ids], TOKEN_IDS_TYPE))


@pytest.mark.parametrize(
    "rows",
    [[*generate_mixed_corpus(seed=5), (None, "no id"), (1, "twice"), (1, "twice")], []],
)
def test_dataframe_encode_decode_round_trip(spark, ranks, expected_ids, rows):
    encoded_df = encode_texts(documents(spark, rows), ranks, round_trip=True)
    assert_same_rows(
        encoded_df,
        [(doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows],
    )
    assert_same_rows(
        decode_ids(encoded_df, ranks),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )
