import random

import numpy as np
import pytest

from chronomart.llm import queries
from chronomart.llm.classifier_chain import TermFrequencies, fit_chain
from chronomart.llm.toxicity import remove_toxic, score_toxicity, train_toxicity_chain
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus,
    generate_random_text,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic documents and labels. Words like "jeer3" mark insults and "menace3" threats."""
    rng, docs, labels = random.Random(9), [], []
    for doc_id in range(800):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        stems = ["jeer"] * 3 * is_insult + ["menace"] * 3 * is_threat
        toxic_text = " ".join(f"{stem}{rng.randrange(5)}" for stem in stems)
        docs.append(
            (
                doc_id,
                f"{generate_random_text(rng, rng.randrange(5, 90), 400)} {toxic_text}",
            )
        )
        labels.append(
            (doc_id, int(is_insult), int(is_threat), int(is_insult or is_threat))
        )
    labels += [
        (900, 0, 0, 0),
        (905, None, None, 0),
        (905, 0, None, None),
        (None, 1, 1, 1),
    ]
    return create_corpus(spark, docs + EDGE_CASE_ROWS), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def chain(labelled):
    docs, labels = labelled
    return train_toxicity_chain(
        docs, labels.filter("doc_id >= 200 OR doc_id IS NULL"), CATEGORIES
    )


def test_predicts_all_categories_on_unseen_documents(labelled, chain):
    docs, labels = labelled
    scored_df = (
        score_toxicity(docs.filter("doc_id < 200"), chain)
        .drop("toxic")
        .join(labels, "doc_id")
    )
    for row in scored_df.collect():
        assert [row[f"p_{name}"] >= 0.5 for name in CATEGORIES] == [
            row[name] for name in CATEGORIES
        ]


def test_sparsely_labelled_category_is_learned_from_previous_classifier():
    rng = np.random.default_rng(15)
    true_labels = (rng.random(2000) < 0.3).astype(float)
    features = np.concatenate(
        [rng.choice(150, 3, replace=False) + 150 * int(x) for x in true_labels]
    )
    term_freqs = TermFrequencies(features, np.ones(len(features)), np.arange(2001) * 3)
    sparse_labels = np.where(np.arange(2000) < 60, true_labels, np.nan)
    baseline_probs = fit_chain(term_freqs, {"toxic": sparse_labels}, folds=4).predict(
        term_freqs
    )[-1]
    chained_probs = fit_chain(
        term_freqs, {"insult": true_labels, "toxic": sparse_labels}, folds=4
    ).predict(term_freqs)[-1]
    assert ((baseline_probs >= 0.5) == true_labels).mean() < 0.8 and (
        (chained_probs >= 0.5) == true_labels
    ).mean() > 0.99


def test_overfitted_classifier_does_not_leak_labels_downstream():
    rng = np.random.default_rng(10)
    features = np.concatenate([rng.choice(1500, 60, replace=False) for _ in range(200)])
    term_freqs = TermFrequencies(features, np.ones(len(features)), np.arange(201) * 60)
    random_labels = rng.integers(2, size=200).astype(float)
    chain = fit_chain(
        term_freqs, {"first": random_labels, "same": random_labels}, folds=4
    )
    assert ((chain.predict(term_freqs)[0] >= 0.5) == random_labels).mean() > 0.8
    assert (
        chain.held_out["first"].precision < 0.65
        and chain.held_out["same"].precision < 0.65
    )


def test_removes_only_toxic_rows_including_long_text_with_toxic_suffix(spark, chain):
    long_text = generate_random_text(random.Random(11), 60_000, 400)
    non_toxic_rows = [*EDGE_CASE_ROWS, (1, long_text)]
    filtered_df = remove_toxic(
        create_corpus(
            spark, [*non_toxic_rows, (2, f"{long_text} JEER1 jeer2, jeer3!")]
        ),
        chain,
    )
    assert filtered_df.columns == create_corpus(spark, non_toxic_rows).columns
    assert to_multiset(filtered_df) == to_multiset(create_corpus(spark, non_toxic_rows))


@pytest.mark.parametrize("bound", [{"max_examples": 0}, {"max_example_words": 0}])
def test_keeps_all_rows_without_training_examples(labelled, bound):
    docs, labels = labelled
    untrained_chain = train_toxicity_chain(docs, labels, CATEGORIES, **bound)
    assert remove_toxic(docs, untrained_chain).count() == docs.count()


def test_handles_empty_input(spark, labelled):
    docs = create_corpus(spark, [])
    assert (
        score_toxicity(
            docs, train_toxicity_chain(docs, labelled[1], CATEGORIES)
        ).count()
        == 0
    )


def test_held_out_precision_and_recall_on_stored_corpus(spark, data_root):
    metrics = queries.build_toxicity_chain(spark, str(data_root / "sf0.1")).held_out[
        "toxic"
    ]
    assert metrics.precision >= 0.97 and metrics.recall >= 0.9
