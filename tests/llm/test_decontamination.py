import random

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
from tests.odd_tables import write_part
from tests.support import assert_same_rows, sql_rows
from tidegauge.llm import postings, queries, queries_sql
from tidegauge.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    build_temp_index,
)
from tidegauge.llm.positional_index import PositionalIndex

BENCHMARK_SCHEMA = "item_id long, text string"
RNG = random.Random(5)
# A six-word vocabulary produces frequent, overlapping n-gram matches with repeated words.
TEXTS = [
    *EDGE_CASE_TEXTS[:-1],
    *(random_text(RNG, RNG.randrange(60), 6) for _ in range(80)),
    "w0 " * 50,
]
QUESTIONS = [
    None,
    "",
    "one",
    "w0 w0 w0 w0 w0",
    "w1 w2",
    "unknown w1",
    *(random_text(RNG, 7, 6) for _ in range(12)),
]


def passages(doc_words, item_words, window, slop):
    """Scan for the shortest match at each start position and return the merged (first, last, is_exact) spans."""
    spans = []
    for phrase in [
        item_words[start : start + window]
        for start in range(max(len(item_words) - window + 1, 1))
        if item_words
    ]:
        for first in (pos for pos, word in enumerate(doc_words) if word == phrase[0]):
            remaining = iter(
                range(first + 1, min(first + len(phrase) + slop, len(doc_words)))
            )
            positions = [
                first,
                *(
                    next((pos for pos in remaining if doc_words[pos] == word), None)
                    for word in phrase[1:]
                ),
            ]
            if None not in positions:
                spans.append(
                    (first, positions[-1], positions[-1] - first + 1 == len(phrase))
                )
    merged = []
    for first, last, is_exact in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (
                merged[-1][0],
                max(last, merged[-1][1]),
                is_exact or merged[-1][2],
            )
        else:
            merged.append((first, last, is_exact))
    return merged


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("index") / "postings"
    PositionalIndex.build(
        with_conflicting_columns(documents(spark, TEXTS)), path, segment_bytes=2000
    )
    return PositionalIndex.open(spark, path)


@pytest.mark.parametrize(
    ("window", "slop", "block_bytes"),
    [(4, 0, 10**6), (4, 2, 2000), (1, 0, 10**6), (10, 5, 10**6)],
)
def test_phrase_and_proximity_search_match_brute_force(
    spark, index, monkeypatch, window, slop, block_bytes
):
    monkeypatch.setattr(postings, "CANDIDATES_AT_ONCE", 100)
    matches_df = index.search(
        create_df(spark, enumerate(QUESTIONS), BENCHMARK_SCHEMA),
        window,
        slop,
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, str(item_id), *passage)
        for doc_id, text in enumerate(TEXTS)
        for item_id, item in enumerate(QUESTIONS)
        for passage in passages(words(text), words(item), window, slop)
    ]
    assert len(expected) > 50
    assert sorted(tuple(row)[2:] for row in matches_df.collect()) == sorted(expected)


def test_index_stores_all_words_and_splits_frequent_terms_across_segments(index):
    posting_lists = index.table.filter("term IS NOT NULL").collect()
    assert sum(len(row.positions) for row in posting_lists) == sum(
        len(words(text)) for text in TEXTS
    )
    assert sum(row.term == "w0" for row in posting_lists) > 10


def test_contamination_report_matches_sql(spark, small_tables, tmp_path):
    long_text = f"{EDGE_CASE_TEXTS[-1]} {QUESTIONS[-1].upper()}"
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate([*TEXTS, long_text])
    ]
    write_part(tmp_path, "documents", rows, "doc_id long, text string")
    items = [
        *enumerate([*QUESTIONS, TEXTS[20], TEXTS[20]]),
        (4, "w3 w3 w3"),
        (4, "w1 w2"),
        (None, "w5 w4 w5"),
    ]
    write_part(
        tmp_path,
        "benchmark",
        [{"item_id": item_id, "text": text} for item_id, text in items],
        BENCHMARK_SCHEMA,
    )
    for sf_dir in (str(tmp_path), small_tables):
        expected = sql_rows(sf_dir, queries_sql.CONTAMINATION)
        assert {row["contaminated"] for row in expected} == {True, False}
        assert_same_rows(queries.contamination(spark, sf_dir), expected)


def test_drops_only_rows_with_full_ngram_match(spark):
    question = "a b c d e f g h i j k"
    rows = [
        (1, f"So: {question.upper()}!"),
        (2, "a b c d e f g h i"),
        (3, "j k"),
        (3, "j k"),
        (None, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string", partitions=1)
    )
    clean_df = drop_contaminated(
        docs, create_df(spark, [(1, question)], BENCHMARK_SCHEMA)
    )
    assert sorted(repr((row.doc_id, row.text)) for row in clean_df.collect()) == sorted(
        map(repr, rows[1:])
    )
    assert clean_df.columns == docs.columns
    assert_columns_preserved(clean_df)


def test_empty_corpus_or_benchmark_has_no_contamination(spark, index):
    report = contamination_report(
        index, create_df(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert [(row.n_hit, row.item_ids, row.contaminated) for row in report] == [
        (0, [], False)
    ] * len(TEXTS)
    assert contamination_report(
        build_temp_index(documents(spark, [])),
        create_df(spark, [(1, "a")], BENCHMARK_SCHEMA),
    ).isEmpty()
