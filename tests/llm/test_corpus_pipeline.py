import json
import random
from collections import Counter
from pathlib import Path

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_token_store import expected_digests
from tests.odd_tables import write_part
from tests.support import assert_same_rows, collect_by_key
from tidegauge.llm.token_store import read_token_store

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(data_dir: Path, texts, toxic_ids, questions):
    rows = [
        {
            "doc_id": i,
            "text": text,
            "lang": ["en", "de", None][i % 3],
            "source": "ab"[i % 5 == 0],
            "n_chars": None,
        }
        for i, text in enumerate(texts)
    ]
    write_part(data_dir, "documents", rows, DOCUMENTS_SCHEMA)
    labels = [
        {"doc_id": i, "toxic": int(i in toxic_ids)} for i in range(0, len(texts), 2)
    ]
    write_part(data_dir, "labels", labels, "doc_id long, toxic int")
    items = [{"item_id": i, "text": text} for i, text in enumerate(questions)]
    write_part(data_dir, "benchmark", items, "item_id long, text string")
    return {row["doc_id"]: row for row in rows}


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    question = random_text(rng, 25)
    clean = [
        *(random_text(rng, 150, 2000) for _ in range(300)),
        None,
        *EDGE_CASE_TEXTS[2:-1],
    ]
    # "blarg" is a placeholder for a toxic term.
    toxic = [f"{random_text(rng, 80, 2000)} blarg" for _ in range(40)]
    duplicates = [*clean[:5], *(f"{text} and more" for text in clean[5:10])]
    contaminated = [f"{random_text(rng, 200, 2000)} {question}" for _ in range(5)]
    rows_by_id = write_tables(
        tmp_path, clean + contaminated + duplicates + toxic, range(320, 360), [question]
    )

    stage_inputs = []

    def spy_on(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(
            collect_by_key(docs, "doc_id")
        ) or stage(spark, docs, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    digests_df = corpus_pipeline.run(spark, str(tmp_path))
    assert [sorted(docs) for docs in stage_inputs[:4]] == [
        list(range(size)) for size in (360, 320, 310, 305)
    ]
    assert all(
        row == rows_by_id[doc_id]
        for docs in stage_inputs
        for doc_id, row in docs.items()
    )
    assert (
        stage_inputs[4].keys() < stage_inputs[3].keys()
        and 120 < len(stage_inputs[4]) < 185
    )
    assert_same_rows(digests_df, expected_digests(stage_inputs[4].values()))


def test_empty_tables_produce_empty_store(spark, tmp_path):
    write_tables(tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stages_handle_edge_cases_and_preserve_conflicting_columns(spark, tmp_path):
    rng = random.Random(2)
    question = random_text(rng, 12)
    text = random_text(rng, 80)
    # "blarg" is a placeholder for a toxic term.
    write_tables(
        tmp_path,
        [random_text(rng, 20, 100) + " blarg" * (i < 40) for i in range(200)],
        range(40),
        [question],
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(10, text), (10, text), (11, text), (None, text), (None, None)],
        *[(12, question), (12, "a clean twin"), (13, "blarg")],
    ]
    extra_columns = "copies sampling_rate n_tokens topic class_id toxicity start ids GONE Rate".split()
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", *(f"7 AS {name}" for name in extra_columns))
    stages = dict(corpus_pipeline.STAGES)

    def count_dropped_rows(stage_name):
        output_df = stages[stage_name](spark, docs, str(tmp_path))
        before = Counter(docs.collect())
        after = Counter(output_df.collect())
        assert output_df.dtypes == docs.dtypes and not after - before
        return Counter(row.doc_id for row in (before - after).elements())

    rows_per_id = Counter(doc_id for doc_id, _ in rows)
    assert count_dropped_rows("toxicity") == {13: 1}
    assert count_dropped_rows("near_dedup") == {1: 1, 10: 1, 11: 1, 12: 1}
    assert count_dropped_rows("decontamination") == {12: 2}
    assert count_dropped_rows("mixing").items() < rows_per_id.items()
    assert (
        Counter(
            row.doc_id
            for row in stages["token_ids"](spark, docs, str(tmp_path)).collect()
        )
        == rows_per_id
    )


def test_cli_writes_token_store_to_output_path(
    spark, small_tables, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main(["--data", small_tables, "--output", str(tmp_path / "store")])
    summary = json.loads(capsys.readouterr().out)
    stored_rows = read_token_store(spark, tmp_path / "store").collect()
    assert summary["n_docs"] == len(stored_rows) > 0
    assert summary["n_tokens"] == sum(len(row.ids) for row in stored_rows)
    assert summary["n_bytes"] == sum(
        file.stat().st_size for file in tmp_path.glob("store/shards/*.rans")
    )
