"""Test the classifier on held-out documents and check its gradient against finite differences."""

import numpy as np
import pyarrow as pa
import pytest

from readflow.llm.classifier import (
    fit_classifier,
    filter_by_score,
    load_classifier,
    save_classifier,
    score_documents,
)
from readflow.llm.kernels import attention
from readflow.llm.kernels.attention import Network
from readflow.llm.kernels.passages import passage_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def make_spam_text(seed, n_passages, spam_index):
    """Generate text with one passage replaced by synthetic spam."""
    words = generate_words(seed, 64 * n_passages)
    words[64 * spam_index : 64 * (spam_index + 1)] = [
        f"{word.upper()}$$$" for word in generate_words(-seed, 64)
    ]
    return " ".join(words)


def make_corpus(seeds):
    return [
        (
            seed,
            (
                text(seed, 64 * (2 + seed % 9))
                if seed % 2
                else make_spam_text(seed, 2 + seed % 9, seed % 9)
            ),
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    docs = [
        *make_corpus(range(1, 200)),
        *make_corpus([1]),
        (None, "no id"),
        (300, None),
    ]
    labels = [
        *((seed, seed % 2) for seed in range(1, 200)),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    return fit_classifier(
        with_conflicting_columns(create_df(spark, docs)),
        create_df(spark, labels, LABELS_SCHEMA),
        steps=300,
    )


def test_single_spam_passage_determines_held_out_prediction_and_attention(
    spark, classifier
):
    for row in score_documents(
        create_df(spark, make_corpus(range(1000, 1060))), classifier
    ).collect():
        assert row.predicted == row.doc_id % 2
        assert row.predicted or np.argmax(row.attention) == row.doc_id % 9


def test_detects_spam_at_end_of_long_document(spark, classifier):
    docs_df = with_conflicting_columns(
        create_df(spark, [(1, text(5, 64 * 60)), (2, make_spam_text(5, 60, 59))])
    )
    assert (
        filter_by_score(docs_df, classifier).collect()
        == docs_df.where("doc_id = 1").collect()
    )


def test_edge_case_scores_match_after_save_and_load(spark, classifier, tmp_path):
    save_classifier(spark, classifier, str(tmp_path / "model"))
    docs = [
        (None, doc_text) for doc_text in [*EDGE_CASE_TEXTS, text("long", 100_000)] * 2
    ]
    scored = score_documents(
        with_conflicting_columns(create_df(spark, docs)), classifier
    ).collect()
    rescored = score_documents(
        create_df(spark, docs, partitions=1),
        load_classifier(spark, str(tmp_path / "model")),
    ).collect()
    assert len(scored) == len(docs)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert len({(row.text, row.score) for row in scored + rescored}) == len(docs) // 2


def test_features_are_independent_of_batching():
    texts = pa.array(
        [*EDGE_CASE_TEXTS, " " + text(1, 200) + "\n", None, "la la la la", "la la"]
    )
    per_doc_features = [
        passage_features(texts[i : i + 1], 64)[0] for i in range(len(texts))
    ]
    assert np.array_equal(passage_features(texts, 64)[0], np.vstack(per_doc_features))


def test_training_sample_respects_size_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        attention,
        "train",
        lambda features, offsets, labels, *_: sample_sizes.append(
            (len(labels), len(features))
        ),
    )
    docs_df = create_df(spark, ((doc_id, text(doc_id, 128)) for doc_id in range(50)))
    labels_df = create_df(spark, ((doc_id, 1) for doc_id in range(90)), LABELS_SCHEMA)
    fit_classifier(docs_df, labels_df, max_documents=20)
    fit_classifier(docs_df, labels_df, max_passages=25)
    assert sample_sizes == [(20, 40), (12, 24)]


def test_empty_documents_and_labels(spark):
    untrained = fit_classifier(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert score_documents(create_df(spark, []), untrained).collect() == []
    assert (
        score_documents(create_df(spark, [(1, "some words")]), untrained).first().score
        == 0.5
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.untrained(5, 0.5, rng)._replace(output=rng.normal(size=32))
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(model):
        probability = model.forward(features, offsets).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in network.gradient(features, offsets, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )
