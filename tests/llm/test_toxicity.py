"""Tests for toxicity filtering. The abusive words are synthetic, so they can only be learned from the labels."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    create_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import read_table_rows
from tidegauge.llm import queries
from tidegauge.llm.classifier_chain import (
    PREFIX_BYTES,
    REPEATED_BIT,
    ClassifierChain,
    extract_features,
    extract_known_features,
)
from tidegauge.llm.logistic import SparseBinaryMatrix
from tidegauge.llm.toxicity import (
    SEED_WORDS,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_chain,
)
from tidegauge.queries.catalog import table

CATEGORIES = ("rude", "menacing", "toxic")
LABELS_SCHEMA = "doc_id long, rude int, menacing int, toxic int"


def make_labelled_example(rng):
    rude = rng.random() < 0.12
    menacing = rng.random() < 0.08
    toxic_words = [rng.choice(["Grobnak", "snorvel", "blarg"])] * rude + [
        f"zapify{rng.randrange(999)}"
    ] * menacing
    return (
        " ".join(
            [
                random_text(rng, rng.randrange(80), 3000),
                *toxic_words,
                random_text(rng, 5),
            ]
        ),
        int(rude),
        int(menacing),
    )


@pytest.fixture(scope="module")
def chain(spark):
    rng = random.Random(1)
    examples = [make_labelled_example(rng) for _ in range(2000)]
    labels = [
        (doc_id, rude, menacing, rude | menacing)
        for doc_id, (_, rude, menacing) in enumerate(examples)
    ]
    labels += [
        *labels[:50],
        (None, 1, 1, 1),
        (1, None, None, 1),
        (-5, 1, 1, 1),
        (2000, 0, 0, 0),
        (2006, 0, 0, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*(text for text, _, _ in examples), *EDGE_CASE_TEXTS])
    )
    return train_toxicity_chain(
        docs,
        create_df(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
        training=TrainingConfig(max_examples=1500),
    )


def test_per_category_accuracy_on_held_out_texts(spark, chain):
    rng = random.Random(2)
    examples = [make_labelled_example(rng) for _ in range(1000)]
    reloaded = ClassifierChain.from_json(chain.to_json())
    scored_df = score_toxicity(
        documents(spark, [text for text, _, _ in examples]), reloaded
    )
    predicted = np.array([row.toxicity for row in sorted(scored_df.collect())]) >= 0.5
    expected = np.array(
        [(rude, menacing, rude | menacing) for _, rude, menacing in examples], bool
    )
    assert (predicted == expected).mean(axis=0).min() >= 0.995
    assert (chain.models[-1].input_weights > 1).all()


def test_drops_long_text_with_single_insult_and_keeps_edge_case_rows(spark, chain):
    docs = with_conflicting_columns(
        documents(
            spark, [f"{EDGE_CASE_TEXTS[-1]} BLARG!", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
        )
    )
    filtered_df = drop_toxic(docs, chain)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(1, 1 + 2 * len(EDGE_CASE_TEXTS))
    )
    assert filtered_df.columns == docs.columns
    assert_columns_preserved(score_toxicity(docs, chain))
    assert drop_toxic(documents(spark, []), chain).collect() == []


def test_features_encode_stem_presence_and_repetition():
    rng = random.Random(4)
    texts = [
        "a",
        "a A a",
        "zapify1 zapify2",
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 40, 2000) for _ in range(30)),
    ]
    features, presence = extract_features(pa.array(texts))
    subset = extract_known_features(pa.array(texts), features[::3])
    assert (features[1:] > features[:-1]).all()
    for i, text in enumerate(texts):
        stems = Counter(
            stem
            for word in words(text)
            for stem in {word.encode()[:n] for n in (None, *PREFIX_BYTES)}
        )
        doc_features = features[presence.cues[presence.docs == i]]
        assert np.bincount(doc_features & REPEATED_BIT, minlength=2).tolist() == [
            len(stems),
            sum(n > 1 for n in stems.values()),
        ]
        assert set(features[::3][subset.cues[subset.docs == i]]) == set(
            doc_features
        ) & set(features[::3])


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    rng = random.Random(5)
    counts = [rng.choice([0, 0, 0, 1, 1, 1, 2, 3]) for _ in range(600)]
    docs = documents(
        spark, [random_text(rng, 30, 500) + " snorvel" * n for n in counts]
    )
    labels = create_df(
        spark,
        [(doc_id, int(n > 1)) for doc_id, n in enumerate(counts[:400])],
        "doc_id long, toxic int",
    )
    filtered_df = drop_toxic(
        docs.filter("doc_id >= 400"), train_toxicity_chain(docs, labels)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(400, 600) if counts[doc_id] < 2
    ]


def test_chain_uses_out_of_fold_predictions_to_avoid_label_leakage():
    labels = np.repeat(np.random.default_rng(3).random((400, 1)) < 0.5, 2, axis=1)
    identity_matrix = SparseBinaryMatrix(np.arange(400), np.arange(400), (400, 400))
    chain, out_of_fold = ClassifierChain.fit(
        ["first", "second"],
        np.arange(400),
        identity_matrix,
        labels,
        np.arange(400) % 4,
        np.ones((5, 400), bool),
    )
    in_sample = chain.models[0].probabilities(identity_matrix, np.empty((400, 0)))
    assert np.corrcoef(in_sample, labels[:, 0])[0, 1] > 0.95
    assert np.corrcoef(out_of_fold[:, 0], labels[:, 0])[0, 1] < 0.1
    assert chain.models[1].input_weights[0] < 1


@pytest.mark.parametrize("labels", [[], [(0, 0, 0, 0), (1, 0, 0, 0)]])
def test_keeps_all_rows_when_trained_without_positive_labels(spark, labels):
    docs = documents(spark, ["a", None, "blarg"])
    chain = train_toxicity_chain(
        docs, create_df(spark, labels, LABELS_SCHEMA), seed_words={"rude": ["blarg"]}
    )
    assert (
        chain.categories == ("rude", "toxic") and drop_toxic(docs, chain).count() == 3
    )


def test_predictions_match_labels_on_sample_data(spark, medium_tables):
    predictions = dict(
        queries.toxicity(spark, medium_tables).select("doc_id", "is_toxic").collect()
    )
    labels = read_table_rows(medium_tables, "labels")
    assert len(predictions) == len(read_table_rows(medium_tables, "documents"))
    assert (
        np.mean([predictions[row["doc_id"]] == row["toxic"] for row in labels]) > 0.95
    )


def test_recall_and_false_positive_rate_on_held_out_sample_data(spark, sample_data):
    docs, labels = (
        table(spark, str(sample_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = train_toxicity_chain(
        docs, labels.filter("doc_id % 5 != 0"), seed_words=SEED_WORDS
    )
    scored_df = score_toxicity(
        docs.join(labels.filter("doc_id % 5 = 0"), "doc_id"), chain
    )
    positive_rates = dict(
        scored_df.selectExpr("toxic", "int(toxicity.toxic >= 0.5) AS n")
        .groupBy("toxic")
        .avg("n")
        .collect()
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01
