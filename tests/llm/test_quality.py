import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tillwright.llm.attention import AttentionModel, Bags
from tillwright.llm.quality import PASSAGE_WORDS, QualityClassifier, encode_passages
from tillwright.sources.tables import create_small_dataframe


def generate_text_with_spam(rng, n_passages, spam_index=None):
    """Generate prose, replacing the passage at ``spam_index`` (if given) with synthetic spam."""
    passages = [generate_prose(rng, PASSAGE_WORDS) for _ in range(n_passages)]
    if spam_index is not None:
        passages[spam_index] = passages[spam_index].upper().replace(" ", "!! ")
    return " ".join(passages)


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, label int")
    )


def scores(spark, classifier, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", classifier.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text_with_spam(rng, 8, None if n % 2 else rng.randrange(8)))
        for n in range(400)
    ]
    edge_case_rows = [rows[0], (None, "no id"), (500, None)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (500, 1), (3, 9)]
    labels_df = labels(spark, [*((n, n % 2) for n in range(400)), *edge_case_labels])
    return QualityClassifier.fit(documents(spark, rows + edge_case_rows), labels_df)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(9, 4)), np.array([1, 5, 3]))
    targets = np.array([1.0, 0.0, 0.5])
    model = AttentionModel.fit(bags, targets, n_steps=20)

    def compute_loss():
        predictions = model.forward(bags).scores
        return -np.mean(
            targets * np.log(predictions) + (1 - targets) * np.log(1 - predictions)
        )

    for name, gradient in model.gradients(bags, targets).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )


@pytest.mark.parametrize("seed", range(4))
def test_learns_minority_class_from_few_bags(seed):
    rng = np.random.default_rng(seed)
    targets = (np.arange(70) % 8 > 0).astype(float)
    bags = Bags(rng.normal(targets.repeat(3)[:, None], 0.2, (210, 40)), np.full(70, 3))
    assert AttentionModel.fit(bags, targets, seed=seed).forward(
        bags
    ).scores == pytest.approx(targets, abs=0.05)


def test_rejects_unseen_documents_with_one_spam_passage_and_attends_to_it(
    spark, classifier
):
    rng = random.Random(1)
    clean_texts = [generate_text_with_spam(rng, 12) for _ in range(12)]
    spam_texts = [
        generate_text_with_spam(rng, 12, spam_index) for spam_index in range(12)
    ]
    assert (
        min(scores(spark, classifier, clean_texts))
        > 0.5
        > max(scores(spark, classifier, spam_texts))
    )
    attention = classifier.model.forward(
        encode_passages(pa.array(spam_texts))
    ).attention.reshape(12, 12)
    assert attention.argmax(axis=1).tolist() == list(range(12))


def test_scores_edge_case_texts_and_does_not_truncate_long_documents(spark, classifier):
    clean_text, spam_text = (
        generate_text_with_spam(random.Random(2), 3000, spam_index)
        for spam_index in (None, 2999)
    )
    actual = scores(
        spark, classifier, [*EDGE_CASE_TEXTS, "x" * 100_000, clean_text, spam_text]
    )
    assert (
        all(0 <= score <= 1 for score in actual)
        and actual[0] == actual[1] == actual[2]
        and actual[-1] < actual[-2]
    )


def test_fit_respects_sample_limits_and_untrained_model_scores_one_half(spark):
    docs = documents(spark, [(1, "long " * 100)])
    labels_df = labels(spark, [(1, 1)])
    untrained_classifiers = [
        QualityClassifier.fit(docs, labels_df, max_bytes=100),
        QualityClassifier.fit(docs, labels_df, max_documents=0),
        QualityClassifier.fit(documents(spark, []), labels(spark, [])),
    ]
    assert [
        scores(spark, classifier, ["text"]) for classifier in untrained_classifiers
    ] == [[0.5]] * 3
    assert scores(spark, untrained_classifiers[0], []) == []
