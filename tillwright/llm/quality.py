"""Document quality classifier that treats each document as a bag of passages (multiple-instance learning).

Labels apply to whole documents, but low-quality text often affects only part of one. Each passage is
encoded as byte and word features, and gated attention learns which passages determine the label.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.arrays import (
    ROW_BYTES,
    ArrowColumn,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    split_text_batches,
    iter_text_slices,
)
from tillwright.llm.attention import AttentionModel, Bags
from tillwright.llm.words import Words

PASSAGE_WORDS = 64

# Keep slices small: feature extraction allocates several integers per byte of text.
_SLICE_BYTES = 2**20

# Each group is counted as one byte class; every other byte has its own class.
_BYTE_GROUPS = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
)
_, _BYTE_CLASSES = np.unique(
    [
        next((group[0] for group in _BYTE_GROUPS if byte in group), byte)
        for byte in range(256)
    ],
    return_inverse=True,
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64


def encode_passages(texts: ArrowColumn) -> Bags:
    """Split each text into evenly sized passages of at most ``PASSAGE_WORDS`` words and extract their features.

    Features are the square roots of the relative frequencies of byte classes, word lengths and hashed words,
    the duplicate word and bigram ratios, and the passage length. A text with no words yields one all-zero passage.
    """
    words = Words(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets, n_doc_passages, n_doc_words = (
        v.repeat(words.counts)
        for v in (lengths_to_offsets(bag_sizes)[:-1], bag_sizes, words.counts)
    )
    passage_ids = (
        offsets + concat_ranges(0, words.counts) * n_doc_passages // n_doc_words
    )
    n_passages = int(bag_sizes.sum())
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = np.bincount(passage_ids, minlength=n_passages)

    def sqrt_frequencies(
        row_ids: np.ndarray, classes: np.ndarray, n_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * n_classes + classes, minlength=n_passages * n_classes
        ).reshape(-1, n_classes)
        return np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
        )

    def duplicate_ratio(row_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        keys = np.sort(row_ids << 32 | (values >> 32).astype(np.int64))
        return np.bincount(
            keys[~is_run_start(keys)] >> 32, minlength=n_passages
        ) / np.maximum(n_words, 1)

    # Include the single whitespace character that follows each word.
    byte_classes = _BYTE_CLASSES[words.data[concat_ranges(words.starts, lengths + 1)]]
    bigram_starts = np.flatnonzero(passage_ids[1:] == passage_ids[:-1])
    features = [
        sqrt_frequencies(
            passage_ids.repeat(lengths + 1), byte_classes, _BYTE_CLASSES.max() + 1
        ),
        sqrt_frequencies(
            passage_ids, np.minimum(lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        sqrt_frequencies(
            passage_ids, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        duplicate_ratio(passage_ids, hashes),
        duplicate_ratio(
            passage_ids[bigram_starts],
            3 * hashes[bigram_starts] + hashes[bigram_starts + 1],
        ),
        n_words / PASSAGE_WORDS,
    ]
    return Bags(
        np.column_stack([feature.astype(np.float32) for feature in features]), bag_sizes
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts from 0 to 1, where higher means label 1 is more likely. Scores depend only on the text."""

    model: AttentionModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 8000,
        max_bytes: int = 32 * 2**20,
    ) -> QualityClassifier:
        """Train on documents with a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

        Whole documents are sampled by id hash, up to ``max_documents`` documents and ``max_bytes`` of
        text. Null ids and other label values are skipped. Duplicate ids use their mean label and
        lexicographically greatest text. Other columns are ignored. If there is no training data,
        every text scores 0.5.
        """
        sample = (
            _sample_training_data(docs, labels, max_documents, max_bytes)
            .toArrow()
            .sort_by("doc_id")
        )
        texts = sample["text"]
        encoded_batches = [
            encode_passages(texts[rows])
            for rows in [slice(0), *iter_text_slices(texts, _SLICE_BYTES)]
        ]
        bags = Bags(*map(np.concatenate, zip(*encoded_batches, strict=True)))
        return cls(AttentionModel.fit(bags, sample["label"].to_numpy()))

    def score(self, text: Column | str) -> Column:
        """Score each text without truncation. Null and blank texts all get the same non-null score."""
        model = self.model

        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in split_text_batches(batches, _SLICE_BYTES):
                # Round off floating-point noise that depends on how the texts are batched.
                yield pa.array(model.forward(encode_passages(texts)).scores.round(10))

        return quality_score(text)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    texts = docs.select("doc_id", "text")
    sizes = texts.groupBy("doc_id").agg(
        (F.zeroifnull(F.max(F.octet_length("text"))) + ROW_BYTES).alias("size")
    )
    targets = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    sample = (
        sizes.filter(F.col("size") <= max_bytes)
        .join(targets, "doc_id")
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    sample = sample.withColumn(
        "total", F.sum("size").over(Window.orderBy(*sort_keys))
    ).filter(F.col("total") <= max_bytes)
    return (
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
