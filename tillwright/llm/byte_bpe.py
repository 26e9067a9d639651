"""Byte-level BPE as relational queries, which every worker runs in its own in-process DuckDB.

Texts are pre-tokenized into words by a regex. Each word not in the worker's cache becomes one row per byte.
A recursive query joins these rows to the merge table and merges each word's leftmost pair of lowest
rank until no pair is left. Decoding joins ids to the vocabulary and aggregates their bytes in order.
"""

import base64
import bisect
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import (
    ArrowColumn,
    slice_by_size,
    concat_lists,
    interleave_by_mask,
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_binary,
    pack_lists,
    split_record_batches,
    unpack_binary,
    unpack_lists,
)
from tillwright.llm.tokenizing import (
    TOKEN_IDS_TYPE,
    TokenCache,
    WorkerSingleton,
    split_into_chunks,
)

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of input token rows per query.
_QUERY_ROWS = 2**18

# Each row is a token spanning the bytes from `start` to `stop`; `following` holds the next token.
# Merging a pair drops its left row, extends its right row and updates `following` on the preceding row.
_MERGE_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS stop, token, following, false AS settled FROM word_bytes
    UNION ALL (
        WITH pairs AS (
            SELECT word, min((merged::BIGINT << 40) | (start::BIGINT << 20) | stop) AS best
            FROM tokens JOIN merges USING (token, following)
            GROUP BY word
        ), chosen AS (
            SELECT word, (best >> 40)::INT AS merged, ((best >> 20) & 1048575)::INT AS left_start,
                   (best & 1048575)::INT AS right_start
            FROM pairs
        )
        SELECT word, if(start = right_start, left_start, start), stop, if(start = right_start, merged, token),
               if(stop = left_start, merged, following), merged IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM left_start
    )
)
SELECT start, token FROM tokens WHERE settled ORDER BY start
"""

_DECODE_SQL = """
SELECT unhex(string_agg(digits, '' ORDER BY position)) AS content FROM token_ids JOIN vocabulary USING (token)
"""


def encode_texts(
    docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN, round_trip: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, without special tokens, given the contents of a rank file.

    With ``round_trip``, the same task also decodes the ids and adds their bytes as ``decoded``. A null or
    empty text yields no ids, and texts and words are never truncated. Rank ties go to the leftmost
    pair. Rows are encoded independently, so null and duplicate document ids pass through. Other columns
    are ignored, and empty input gives an empty result.
    """
    codec = WorkerSingleton(
        docs.sparkSession, lambda content: ByteBpeCodec(content, pattern), ranks
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            encoded = batch.select(["doc_id"]).append_column(
                "ids", codec.get().encode(batch["text"])
            )
            yield (
                encoded.append_column("decoded", codec.get().decode(encoded["ids"]))
                if round_trip
                else encoded
            )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Return each row's ``doc_id`` and its ``ids`` as ``decoded`` bytes. Null decodes as empty; unknown ids raise."""
    codec = WorkerSingleton(encoded.sparkSession, ByteBpeCodec, ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "decoded", codec.get().decode(batch["ids"])
            )

    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode, "doc_id bigint, decoded binary")


class ByteBpeCodec:
    """Per-worker DuckDB-backed codec for a rank file, whose lines each hold a Base64 token and its rank."""

    def __init__(self, ranks: str, pattern: str = SPLIT_PATTERN):
        fields = ranks.split()
        token_ranks = dict(
            zip(
                map(base64.b64decode, fields[0::2]), map(int, fields[1::2]), strict=True
            )
        )
        if any(bytes([byte]) not in token_ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._byte_tokens = np.array(
            [token_ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._token_lengths = np.full(max(token_ranks.values()) + 1, -1)
        self._token_lengths[list(token_ranks.values())] = [
            len(token) for token in token_ranks
        ]
        self._window = 4 * int(self._token_lengths.max())
        self._database = _load_tables(token_ranks)
        self._pattern = regex.compile(pattern)
        self._memo = TokenCache()

    def encode(self, texts: ArrowColumn) -> pa.Array:
        # Matches of the default pattern never cross a chunk boundary, so only uncached chunks need splitting.
        if self._pattern.pattern == SPLIT_PATTERN:
            chunks, offsets = split_into_chunks(texts)
            return concat_lists(
                self._memo.ids_of(chunks, self._split_and_merge), offsets
            )
        words, offsets = self._split(texts)
        return concat_lists(self._memo.ids_of(words, self._merge_words), offsets)

    def decode(self, ids: ArrowColumn) -> pa.Array:
        tokens, offsets = unpack_lists(ids)
        in_range = ((tokens >= 0) & (tokens < len(self._token_lengths))).all()
        if not in_range or ((lengths := self._token_lengths[tokens]) < 0).any():
            raise ValueError("some ids are null or not in the vocabulary")
        content = [np.empty(0, np.uint8)]
        for start in range(0, len(tokens), _QUERY_ROWS):
            batch = tokens[start : start + _QUERY_ROWS]
            table = pa.table(
                {"position": np.arange(len(batch), dtype=np.int32), "token": batch}
            )
            content.append(
                unpack_binary(self._query(_DECODE_SQL, "token_ids", table)["content"])[
                    0
                ]
            )
        return pack_binary(
            np.concatenate(content), lengths_to_offsets(lengths)[offsets]
        )

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        return self._database.register(view_name, table).sql(sql).to_arrow_table()

    def _split(self, texts: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
        strings = texts.cast(pa.string()).fill_null("").to_pylist()
        words = [
            [match[0] for match in self._pattern.finditer(string)] for string in strings
        ]
        return pa.array(words, pa.list_(pa.binary())).flatten(), lengths_to_offsets(
            [len(matches) for matches in words]
        )

    def _split_and_merge(self, texts: pa.Array) -> pa.Array:
        words, offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        return concat_lists(
            self._merge_words(dict_encoded.dictionary).take(dict_encoded.indices),
            offsets,
        )

    def _merge_words(self, words: pa.Array) -> pa.Array:
        is_long = np.diff(unpack_binary(words)[1]) > 2 * self._window
        long_word_ids = pa.array(
            [self._merge_long(word) for word in words.filter(is_long).to_pylist()],
            TOKEN_IDS_TYPE,
        )
        return interleave_by_mask(
            is_long, long_word_ids, self._merge(words.filter(~is_long))
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        merged = [pa.array([], TOKEN_IDS_TYPE)]
        for batch_slice in slice_by_size(np.diff(unpack_binary(words)[1]), _QUERY_ROWS):
            content, offsets = unpack_binary(words[batch_slice])
            word = lengths_to_row_indices(np.diff(offsets)).astype(np.int32)
            token = self._byte_tokens[content]
            next_token = np.where(np.diff(word, append=-1) == 0, np.roll(token, -1), -1)
            columns = {
                "word": word,
                "start": np.arange(len(word), dtype=np.int32),
                "token": token,
            }
            tokens = self._query(
                _MERGE_SQL, "word_bytes", pa.table({**columns, "following": next_token})
            )
            merged.append(
                pack_lists(
                    tokens["token"].to_numpy(),
                    tokens["start"].to_numpy().searchsorted(offsets),
                )
            )
        return pa.concat_arrays(merged)

    def _merge_long(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows, since merging one pair at a time is quadratic in its length.

        A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair.
        Two encodings with the same token at the same offset can therefore be spliced there.
        """
        # The start offset and id of each token in the encoding of word[:end].
        tokens: list[tuple[int, int]] = []
        end, width, n_windows = 0, self._window, 16
        while end < len(word):
            origin = (
                tokens[bisect.bisect(tokens, (end - width // 2,)) - 1][0]
                if end > width // 2
                else 0
            )
            starts = range(origin, len(word) - width // 2, width // 2)[:n_windows] or [
                origin
            ]
            windows = self._merge(
                pa.array([word[start : start + width] for start in starts])
            )
            n_windows *= 4
            for start, ids in zip(starts, windows.to_pylist(), strict=True):
                token_offsets = (
                    start + lengths_to_offsets(self._token_lengths[ids])[:-1]
                ).tolist()
                if not _splice_window_tokens(
                    tokens, list(zip(token_offsets, ids, strict=True))
                ):
                    # Windows can be misaligned within a run of one character. Retry from a known token boundary.
                    width, n_windows = 2 * width if start == origin else width, 16
                    break
                end = min(start + width, len(word))
        return [token for _, token in tokens]


def _splice_window_tokens(
    tokens: list[tuple[int, int]], window: list[tuple[int, int]]
) -> bool:
    """Splice ``window`` into ``tokens`` at the word start or the first shared token. Return whether it succeeded."""
    for index, token in enumerate(window):
        position = bisect.bisect_left(tokens, token[:1])
        if token[0] == 0 or tokens[position : position + 1] == [token]:
            tokens[position:] = window[index:]
            return True
    return False


def _load_tables(token_ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    # Use one thread, since the task has one core, and disable spilling to disk.
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    connection.execute("SET enable_progress_bar = false")
    tokens = pa.table(
        {
            "token": pa.array(token_ranks.values(), pa.int32()),
            "digits": [token.hex() for token in token_ranks],
        }
    )
    connection.from_arrow(tokens).create("vocabulary")
    connection.execute("""CREATE TABLE merges AS
        WITH cuts AS (SELECT token, digits, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary)
        SELECT head.token, tail.token AS following, cuts.token AS merged
        FROM cuts
        JOIN vocabulary head ON head.digits = cuts.digits[:cut]
        JOIN vocabulary tail ON tail.digits = cuts.digits[cut + 1:]""")
    return connection
