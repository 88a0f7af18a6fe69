import math
import random
from collections import Counter, defaultdict
from itertools import combinations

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
from tidegauge.llm import near_duplicates, queries
from tidegauge.llm.components import connected_components
from tidegauge.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from tidegauge.llm.probminhash import Shingles


def weights(text):
    tokens = words(text)
    shingles = (
        [tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))]
        if tokens
        else [text or ""]
    )
    return {
        shingle: 1 + math.log(count) for shingle, count in Counter(shingles).items()
    }


def similarity(x, y):
    """Compute probability Jaccard similarity from its definition, grouping equal terms to avoid recomputing them."""
    pairs = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    shared = {pair: count for pair, count in pairs.items() if all(pair)}
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in pairs.items())
        for (a, b), n in shared.items()
    )


def expected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[labels[a]], labels[labels[b]])
    return labels


def expected_classes(texts):
    shingles = {doc_id: weights(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return expected_components(
        texts,
        [
            (a, b)
            for a, b in pairs
            if similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ],
    )


def apply_random_edits(rng, text, n_edits):
    tokens = text.split()
    for pos in rng.sample(range(len(tokens)), n_edits):
        tokens[pos] = random_text(rng, 1)
    return " ".join(tokens)


def test_exact_and_estimated_similarities_match_reference():
    rng = random.Random(1)
    base = random_text(rng, 3000)
    texts = [
        *(random_text(rng, rng.randrange(5, 120), 2) for _ in range(8)),
        base,
        apply_random_edits(rng, base, 90),
        *EDGE_CASE_TEXTS,
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = shingles.signatures(4096)
    for i, text in enumerate(texts):
        expected = np.array(
            [similarity(weights(text), weights(other)) for other in texts]
        )
        assert shingles.similarities(i, np.arange(len(texts))) == pytest.approx(
            expected
        )
        assert (signatures == signatures[i]).mean(axis=1) == pytest.approx(
            expected, abs=0.03
        )


def test_weights_affect_similarity_and_signatures_are_batch_independent():
    base_text = "a b c d e f g h"
    repetitive_text = "a b c d e f g h" + " h" * 500
    base_signatures = Shingles.of(pa.array([base_text]), 5).signatures(240)
    assert np.array_equal(
        base_signatures[0],
        Shingles.of(pa.array([repetitive_text, base_text, None]), 5).signatures(240)[1],
    )
    shingles = Shingles.of(pa.array([base_text + " h" * 4, repetitive_text]), 5)
    assert (
        np.array_equal(*np.split(shingles.hashes, 2))
        and shingles.similarities(0, np.array([1]))[0] < 0.7
    )


@pytest.mark.parametrize("links_per_task", [10**6, 5])
def test_connected_components_on_chains_stars_and_cycles(spark, links_per_task):
    rng = random.Random(2)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, node) for node in range(100, 200)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-2, -1),
    ]
    expected = expected_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_df(spark, edges, "a long, b long"), links_per_task
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_duplicate_classes_match_brute_force_with_many_tiles_per_bucket(
    spark, many_partitions
):
    rng = random.Random(3)
    base = random_text(rng, 150)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    threshold_text = random_text(rng, 54)
    texts = [
        *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(120)),
        *(f"{passage} {random_text(rng, rng.randint(3, 25))}" for _ in range(60)),
        *chain,
        *[chain[0].upper()] * 30,
        threshold_text,
        threshold_text.rsplit(" ", 10)[0],
        threshold_text.split(" ", 11)[-1],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    expected = expected_classes(dict(enumerate(texts)))
    assert 60 < len(set(expected.values())) < 200
    actual = duplicate_classes(
        with_conflicting_columns(documents(spark, texts)), block_shingles=4000
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, label, doc_id != label) for doc_id, label in expected.items()
    ]


def test_large_duplicate_group_and_shared_passage_avoid_pair_explosion(
    spark, monkeypatch
):
    rng = random.Random(5)
    base = random_text(rng, 200)
    passage = random_text(rng, 100)
    texts = [
        base,
        *(apply_random_edits(rng, base, 2) for _ in range(1499)),
        *(f"{passage} {random_text(rng, 30)}" for _ in range(3000)),
    ]
    texts.append(f"{texts[-1]} again")
    original_fn = near_duplicates._stray_tiles
    tile_dfs = []
    monkeypatch.setattr(
        near_duplicates,
        "_stray_tiles",
        lambda *args: tile_dfs.append(original_fn(*args)) or tile_dfs[0],
    )
    classes = dict(
        duplicate_classes(documents(spark, texts), block_shingles=50_000)
        .drop("is_duplicate")
        .collect()
    )
    assert classes == dict.fromkeys(range(1500), 0) | {
        doc_id: min(doc_id, 4499) for doc_id in range(1500, 4501)
    }
    assert tile_dfs[0].count() < len(texts)


def test_keeps_one_row_per_duplicate_class_including_identical_rows(spark):
    rng = random.Random(4)
    text = random_text(rng, 200)
    other = random_text(rng, 200)
    rows = [
        (7, text),
        (3, apply_random_edits(rng, text, 1)),
        (5, other),
        (5, other),
        (8, other),
        (None, text),
        (9, None),
        (10, ""),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))
    deduplicated_df = drop_near_duplicates(docs)
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(rows[i] for i in (1, 2, 5, 6))
    assert deduplicated_df.columns == docs.columns
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_classes(spark):
    assert duplicate_classes(documents(spark, [])).collect() == []


def test_sample_document_classes_match_brute_force(spark, medium_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(medium_tables, "documents")
    }
    assert dict(
        queries.near_duplicates(spark, medium_tables).drop("is_duplicate").collect()
    ) == expected_classes(texts)
