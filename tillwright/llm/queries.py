"""Queries that run each operator on a full table in a data directory, with production settings.

Results contain counts and digests instead of texts and token ids, so that runs are cheap to compare.
Queries that can be expressed in plain SQL have a ``.sql`` file of the same name in this directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.byte_bpe import encode_texts
from tillwright.llm.jaccard import jaccard_components
from tillwright.llm.lines import drop_common_lines
from tillwright.llm.packing import PackingResult, pack_documents
from tillwright.llm.pigeonhole import near_duplicate_vectors
from tillwright.llm.quality import QualityClassifier
from tillwright.llm.secrets import KNOWN_SECRET_KINDS, SecretScanner
from tillwright.llm.substrings import remove_repeated_passages
from tillwright.llm.token_files import TokenFiles
from tillwright.llm.tokenizing import read_vocabulary
from tillwright.llm.vantage_index import VantageIndex
from tillwright.sources.scratch import new_scratch_path
from tillwright.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
MIN_QUALITY_SCORE = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns that the operators need from ``<data_dir>/<name>.parquet``."""
    return read_table(spark, data_dir, name, SCHEMAS[name])


def is_held_out() -> Column:
    """Return true for the 20% of ids in the holdout set, which is never trained on; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a classifier on ``docs`` using the ``quality`` labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return QualityClassifier.fit(docs, labels.withColumnRenamed("quality", "label"))


def pack_for_training(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> PackingResult:
    """Pack documents into sequences of 4096 word-BPE tokens, ending each document with EOS id 2."""
    tokenizer = read_vocabulary(docs.sparkSession, WORD_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer, end_id=2, window=4096)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag the documents held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_quality_classifier(spark, docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files with EOS id 1, and read back each one's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = read_vocabulary(spark, WORD_TOKENIZER, tokenizer_dir)
    files = TokenFiles.write(
        docs, output_dir or new_scratch_path(spark, "tokens"), tokenizer, end_id=1
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-pattern secrets, plus all findings as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.withColumn("found", SecretScanner().spans("text")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*KNOWN_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with a cosine similarity of at least 0.93, and mark one per cluster as kept."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def embedding_neighbors(
    spark: SparkSession, data_dir: str, factor: float = 1.0
) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose id is divisible by 20.

    A ``factor`` of 1 is exact. Higher values prune more and can miss most neighbors if vector norms differ.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return VantageIndex.build(embeddings).search(
        queries, k=20, factor=factor, exclude_self=True
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece with its checksum and position."""
    packing = pack_for_training(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.placed(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of the token ids and decoded text."""
    ranks = read_vocabulary(spark, BYTE_RANKS, tokenizer_dir)
    return encode_texts(
        read_corpus_table(spark, data_dir, "documents"), ranks, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and return a digest of each document's remaining text."""
    cleaned = drop_common_lines(
        read_corpus_table(spark, data_dir, "documents"), min_docs=10
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word span that occurred earlier, and return a digest of each document's remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), width=20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
