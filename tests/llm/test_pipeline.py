import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    pack_token_ids,
    generate_prose,
)
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a synthetic corpus that exercises every stage. Return its directory and the expected texts by doc_id."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = {n: generate_prose(rng, 150) for n in range(100)}
    texts = clean_texts | {
        n: generate_prose(rng, 100).upper().replace(" ", "!! ") for n in range(100, 140)
    }
    texts |= {n: f"{clean_texts[n]}\nsubscribe now" for n in range(10, 30)}
    texts |= {
        200: clean_texts[0],
        201: apply_random_edits(rng, clean_texts[1], 1),
        2: f"{clean_texts[2]} password=made-up-1234",
    }
    texts |= dict.fromkeys(range(300, 312), generate_prose(rng, 100))
    docs = documents(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 100)) for n in range(140)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir), clean_texts | {
        2: f"{clean_texts[2]} [SECRET]"
    } | dict.fromkeys(range(300, 312), "")


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, corpus, library_ids
):
    data_dir, expected = corpus
    chunks = corpus_pipeline.run(spark, data_dir).select("doc_id", "ids").collect()
    assert sorted(chunks) == [
        (doc_id, pack_token_ids([*library_ids(text), 2]))
        for doc_id, text in expected.items()
    ]


def test_documents_with_only_common_lines_are_kept_with_empty_text(spark):
    docs = documents(spark, [(n, "subscribe now") for n in range(10)]).withColumn(
        "n_chars", F.length("text")
    )
    result_df = corpus_pipeline.remove_common_lines(spark, docs, "").select(
        "doc_id", "text", "n_chars"
    )
    assert sorted(result_df.collect()) == [(n, "", 0) for n in range(10)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_and_handles_edge_cases_and_empty_input(
    spark, corpus, name, stage
):
    long_text = generate_prose(random.Random(1), 50_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 400),
        (None, None),
        (None, "no id"),
        (500, "twice"),
        (500, "twice"),
        (501, long_text),
    ]
    edge_case_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = edge_case_df.union(spark.read.parquet(f"{corpus[0]}/documents.parquet"))
    result_df = materialize(stage(spark, docs, corpus[0]))
    assert (
        result_df.dtypes == docs.dtypes
        and result_df.filter("doc_id = 501").first().text == long_text
    )
    assert result_df.filter(
        "NOT n_chars <=> length(text) OR NOT row <=> 'extra' OR NOT n_lines <=> 'extra'"
    ).isEmpty()
    if name != "quality_classifier":
        assert set(result_df.select("doc_id", "text").collect()) >= set(rows) - {
            (405, "ONE")
        }
    assert stage(spark, docs.limit(0), corpus[0]).collect() == []
