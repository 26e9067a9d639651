"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages
except the last preserve the input columns and recompute ``n_chars`` for rows whose text changed.
Extra columns pass through regardless of name, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.arrays import SMALL_ARROW_BATCH_CONF
from tillwright.llm.jaccard import drop_near_duplicates
from tillwright.llm.lines import drop_common_lines
from tillwright.llm.queries import (
    MIN_QUALITY_SCORE,
    pack_for_training,
    train_quality_classifier,
)
from tillwright.llm.secrets import SecretScanner
from tillwright.session import session_settings
from tillwright.sources.scratch import IterationCheckpointer


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. The full text is scored, and null text is treated as empty."""
    _set_default_arrow_batch_size(spark)
    return docs.filter(
        train_quality_classifier(spark, docs, sf_dir).score("text") >= MIN_QUALITY_SCORE
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. All rows are kept, even if their text becomes blank.

    Null or blank input text is unchanged. Rows with the same ``doc_id`` count as one document.
    """
    deduped_df = drop_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row")), min_docs=10
    )
    return _replace_text(deduped_df, F.when(F.col("n_dropped") > 0, F.col("text")))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    One row is kept per retained ID. Rows with a null ID or no words never match another row, so they are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from the text. All rows are kept, and null text remains null."""
    _set_default_arrow_batch_size(spark)
    redacted_df = docs.select(
        F.struct("*").alias("row"), SecretScanner().redacted("text").alias("text")
    )
    return _replace_text(
        redacted_df, F.when(F.col("text") != F.col("row.text"), F.col("text"))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs and sequence position. Null text is treated as empty."""
    return pack_for_training(docs).placed(
        "doc_id", "start", "length", "doc_tokens", "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    checkpointer = IterationCheckpointer()
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        for _, stage in STAGES:
            docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size if not already configured. It must stay set because stages are evaluated lazily."""
    for key, value in SMALL_ARROW_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _replace_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``row`` struct, updating ``text`` and, if present, ``n_chars`` where ``new_text`` is not null."""
    row_schema = df.schema["row"].dataType
    row = F.col("row").withField("text", F.coalesce(new_text, "row.text"))
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars",
            F.coalesce(
                F.length(new_text).cast(row_schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return df.select(row.alias("row")).select("row.*")
