"""The toxic terms in these tests are synthetic."""

import random

import pytest

from tests.llm.conftest import EDGE_CASE_DOCS, generate_text
from weirwatch.llm import toxicity

LABELS_SCHEMA = "doc_id long, insult int, threat int, severe int"
CATEGORIES = ["insult", "threat", "severe"]


def example(number):
    """Generate a document and its labels. It is severe if it has both an insult and a threat."""
    rng = random.Random(number)
    insult = int(rng.random() < 0.4)
    threat = int(rng.random() < 0.4)
    toxic_terms = [rng.choice(["Zorkwit!", "snurx", "QUZZY"])] * insult + [
        rng.choice(["vrax", "wuzz"])
    ] * threat
    return (number, " ".join([generate_text(number, 25, "abc"), *toxic_terms])), (
        number,
        insult,
        threat,
        insult & threat,
    )


def test_chain_classifies_unseen_texts(spark, corpus):
    docs, labels = zip(*map(example, range(500)))
    edge_case_labels = [
        (0, None, None, None),
        labels[1],
        (900, 0, None, 0),
        (5555, 1, 1, 1),
        (None, 1, 1, 1),
    ]
    docs_df = corpus(
        [*docs, *EDGE_CASE_DOCS, (777, "aa " * 30_000 + "snurx")],
        "terms",
        "is_severe",
        "labels",
    )
    chain = toxicity.train_chain(
        docs_df,
        spark.createDataFrame([*labels[:400], *edge_case_labels], LABELS_SCHEMA),
        CATEGORIES,
    )
    assert [list(model.earlier_weights) for model in chain] == [
        [],
        ["insult"],
        ["insult", "threat"],
    ]
    assert min(chain[2].earlier_weights.values()) > 2

    rows = toxicity.classify(docs_df, chain).collect()
    predictions = {
        row.doc_id: (row.doc_id, row.is_insult, row.is_threat, row.is_severe)
        for row in rows
    }
    assert len(rows) == docs_df.count()
    assert [predictions[doc_id] for doc_id in range(400, 500)] == list(labels[400:])
    assert predictions[777] == (777, True, False, False)
    assert not any(any(predictions[doc_id][1:]) for doc_id, _ in EDGE_CASE_DOCS)
    assert {row.severe_probability for row in rows if row.doc_id in (900, 901)} == {0.0}


def test_overfitted_label_does_not_leak_to_downstream_classifier(spark, corpus):
    """Both labels share one random value, so only in-fold probabilities would appear predictive."""
    rng = random.Random(0)
    random_labels = [(n, label := rng.randint(0, 1), label, None) for n in range(300)]
    docs = corpus(
        [
            (n, " ".join(rng.sample(generate_text(0, 3000).split(), 40)))
            for n in range(300)
        ]
    )
    insult_model, threat_model = toxicity.train_chain(
        docs, spark.createDataFrame(random_labels, LABELS_SCHEMA), CATEGORIES[:2]
    )
    train_predictions = {
        row.doc_id: row.is_insult
        for row in toxicity.classify(docs, [insult_model]).collect()
    }
    assert sum(train_predictions[n] == label for n, label, *_ in random_labels) > 270
    assert threat_model.earlier_weights["insult"] < 2


def test_training_respects_configured_limits(spark, corpus):
    docs, labels = zip(*map(example, range(200)))
    settings = toxicity.ChainSettings(max_examples=50, max_terms=3)
    (model,) = toxicity.train_chain(
        corpus(docs), spark.createDataFrame(labels, LABELS_SCHEMA), ["insult"], settings
    )
    assert 0 < len(model.term_weights) <= 3


def test_empty_tables(spark, corpus):
    chain = toxicity.train_chain(
        corpus([]), spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    assert not toxicity.classify(corpus([(1, "snurx")]), chain).first().is_severe
    assert toxicity.classify(corpus([]), chain).collect() == []


def test_held_out_precision_and_recall(spark, large_tables):
    docs, labels = (
        spark.read.parquet(f"{large_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    chain = toxicity.train_chain(
        docs, labels.filter("doc_id % 4 != 0"), ["quality", "toxic"]
    )
    held_out_df = labels.filter("doc_id % 4 = 0")
    predictions_df = toxicity.classify(docs.join(held_out_df, "doc_id"), chain).join(
        held_out_df, "doc_id"
    )
    true_positives, predicted_positives, actual_positives = predictions_df.selectExpr(
        "count_if(is_toxic AND toxic = 1)", "count_if(is_toxic)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives == pytest.approx(1, abs=0.05)
        and true_positives / actual_positives > 0.85
    )
