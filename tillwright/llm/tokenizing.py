"""Text tokenization on the executors.

Most words in a corpus are repeats. When a tokenizer is guaranteed to encode the chunks of a text
independently, each worker encodes a distinct chunk once and assembles texts from the cached token ids.
"""

import json
import os
import re
import string
from collections.abc import Callable
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwright.errors import JobError
from tillwright.llm.arrays import (
    ArrowColumn,
    concat_lists,
    interleave_by_mask,
    pack_binary,
    pack_lists,
    iter_text_slices,
    unpack_binary,
    unpack_lists,
)
from tillwright.sources.files import Location

TOKEN_CACHE_BYTES = 32 * 2**20

# Encodings from the tokenizers library use about 100 bytes of memory per byte of text.
_TOKENIZER_SLICE_BYTES = 2**15
_WORDS_PER_CALL = 128

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The pipeline of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Exclude angle brackets and pipes because special tokens contain them.
_PUNCTUATION = set(string.punctuation) - set("<|>")
_SPECIAL_TOKEN_PATTERN = "<[|A-Za-z]+>"
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"

_IS_SPLIT_CANDIDATE = np.isin(np.arange(256), [*map(ord, _PUNCTUATION), *b" \n"])
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# UTF-8 lead bytes of whitespace characters. These also match some non-whitespace characters.
_IS_WHITE_SPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

T = TypeVar("T")


def read_vocabulary(
    spark: SparkSession, filename: str, directory: str | None = None
) -> str:
    """Read a tokenizer file from ``directory``, which defaults to the local path in TOKENIZER_DIR."""
    if directory is None and "TOKENIZER_DIR" not in os.environ:
        raise JobError(
            "pass the folder of the tokenizer files, or name it in TOKENIZER_DIR"
        )
    return (
        Location(
            spark, directory or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        )
        / filename
    ).read_text()


class WorkerSingleton(Generic[T]):
    """An object built lazily from a vocabulary, once per Python worker, and reused across its tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[str], T], vocabulary: str
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get(self) -> T:
        # A worker caches a broadcast value for as long as its tasks use it.
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["vocabulary"])
        return state["built"]


class TokenCache:
    """A cache of token ids keyed by byte string, limited to about ``max_bytes``."""

    def __init__(self, max_bytes: int = TOKEN_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._strings = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def ids_of(
        self, strings: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each string, passing only the distinct cache misses to ``encode``."""
        dict_encoded = strings.dictionary_encode()
        # Look up cached strings in the input rather than the reverse, which needs a larger hash table.
        dict_indices = (
            pc.index_in(self._strings, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._strings) + np.arange(len(misses))
            uncached = dict_encoded.dictionary.take(misses)
            self._ids = pa.concat_arrays([self._ids, encode(uncached)])
            self._strings = pa.concat_arrays([self._strings, uncached])
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        while (
            len(self._strings)
            and self._strings.nbytes + self._ids.nbytes > self._max_bytes
        ):
            # Evict the newer half, since frequent strings tend to be cached early.
            self._strings, self._ids = (
                column[: len(column) // 2] for column in (self._strings, self._ids)
            )
        return ids


def split_into_chunks(texts: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Split texts into byte chunks and return them with the offsets of each text's chunks.

    Splits before a space or around a newline that ends a whitespace run, and between a Latin letter and punctuation.
    """
    data, bounds = unpack_binary(texts)
    candidates = np.flatnonzero(_IS_SPLIT_CANDIDATE.take(data))
    prev2_byte, prev_byte, byte, next_byte = (
        data.take(candidates + offset, mode="clip") for offset in (-2, -1, 0, 1)
    )
    # Characters with lead byte 0xC3 are letters, except for the multiplication and division signs.
    follows_letter = _IS_ASCII_LETTER.take(prev_byte) | (
        (prev2_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
    )
    ends_whitespace = ~_IS_WHITE_SPACE_LEAD_BYTE.take(next_byte)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[bounds] = True
    ends_whitespace &= ~is_split[candidates + 1]
    is_split[candidates[np.where(byte <= 0x20, ends_whitespace, follows_letter)]] = True
    is_split[candidates[ends_whitespace & (byte == 0x0A)] + 1] = True
    split_offsets = np.flatnonzero(is_split)
    return pack_binary(data, split_offsets), split_offsets.searchsorted(bounds)


class TextEncoder:
    """Encodes full texts with a ``tokenizers`` definition, adding no special tokens. Nulls are treated as empty."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if _encodes_words_independently(json.loads(tokenizer_json)):
            self._memo = TokenCache()
            suffix = self._tokenizer.model.end_of_word_suffix
            vocab = self._tokenizer.get_vocab()
            self._word_ends = np.array(
                [vocab[token] for token in vocab if token.endswith(suffix)]
            )

    def __call__(self, texts: ArrowColumn) -> pa.Array:
        if self._memo is None:
            return self._by_library(texts)
        chunks, offsets = split_into_chunks(texts)
        words = pc.ascii_ltrim(chunks.view(pa.string()), " ")
        return concat_lists(
            self._memo.ids_of(words.view(pa.binary()), self._encode_chunks), offsets
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, batching plain words to reduce call overhead and splitting their ids at end-of-word tokens."""
        chunks = chunks.view(pa.string())
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = chunks.filter(is_plain)
        batches = pc.binary_join(
            pack_lists(words, [*range(0, len(words), _WORDS_PER_CALL), len(words)]), " "
        )
        ids, _ = unpack_lists(self._by_library(batches))
        plain_ids = pack_lists(
            ids, np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1)
        )
        return interleave_by_mask(
            is_plain, plain_ids, self._by_library(chunks.filter(~is_plain))
        )

    def _by_library(self, texts: ArrowColumn) -> pa.Array:
        parts = [pa.array([], TOKEN_IDS_TYPE)]
        for row_slice in iter_text_slices(texts, _TOKENIZER_SLICE_BYTES):
            strings = [text or "" for text in texts[row_slice].to_pylist()]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(parts)


def _encodes_words_independently(config: dict) -> bool:
    """Check that the tokenizer marks every word end and encodes chunks from :func:`split_into_chunks` independently."""
    model = config["model"]
    suffix = config["model"].get("end_of_word_suffix")
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and bool(suffix)
        and all(symbol + suffix in model["vocab"] for symbol in ByteLevel.alphabet())
        and not model.get("dropout")
        and all(
            re.fullmatch(_SPECIAL_TOKEN_PATTERN, token["content"])
            for token in config["added_tokens"]
        )
    )
