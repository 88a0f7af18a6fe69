import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    with_conflicting_columns,
)
from tidegauge.llm import queries
from tidegauge.llm.boilerplate import drop_boilerplate
from tidegauge.llm.html_text import extract_host, extract_visible_text
from tidegauge.operators import joins
from tidegauge.queries.catalog import table

SCHEMA = "page_id long, host string, text string"


def expected_pages(rows, max_ratio=0.01, min_pages=3):
    page_lines = [text.split("\n") if text else [] for _, _, text in rows]
    pages_per_host = Counter(host for _, host, _ in rows)
    counts = Counter(
        (row[1], line)
        for row, lines in zip(rows, page_lines)
        for line in {line.strip(" \t\r") for line in lines}
    )
    boilerplate = {
        key
        for key, n in counts.items()
        if all(key) and n >= min_pages and n / pages_per_host[key[0]] > max_ratio
    }
    for (page_id, host, text), lines in zip(rows, page_lines):
        content_lines = [
            line for line in lines if (host, line.strip(" \t\r")) not in boilerplate
        ]
        yield page_id, host, None if text is None else "\n".join(content_lines), len(
            lines
        ), len(lines) - len(content_lines)


@pytest.mark.parametrize("broadcast_limit", [10**6, 0], ids=["broadcast", "shuffle"])
def test_drops_boilerplate_lines_per_host(
    spark, many_partitions, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(1)

    def generate_page():
        lines = [rng.choice(["", f"{int(rng.expovariate(0.1))}"]) for _ in range(20)]
        return "\n".join(rng.choice(["", " ", "\t"]) + line for line in lines)

    long_text = "\n".join(map(str, range(20_000)))
    pages = [
        *(
            (rng.choices(["hot", "a", "b", None], [12, 3, 1, 2])[0], generate_page())
            for _ in range(300)
        ),
        *(
            (
                "edge",
                f"{'a fifth' * (i < 4)}\n{'more' * (i < 5)}\n" + "own\n" * 9 * (i == 0),
            )
            for i in range(20)
        ),
        *[("small", "twice")] * 2,
        *[("long", long_text)] * 3,
        *(("odd", text) for text in EDGE_CASE_TEXTS * 3),
    ]
    rows = [(i // 2, *page) for i, page in enumerate(pages)]
    cleaned_df = drop_boilerplate(
        with_conflicting_columns(create_df(spark, rows, SCHEMA)), max_ratio=0.2
    )
    actual = Counter(
        map(
            tuple,
            cleaned_df.select(
                "page_id", "host", "text", "n_lines", "n_dropped"
            ).collect(),
        )
    )
    assert actual == Counter(expected_pages(rows, max_ratio=0.2))
    edge_text = "".join(text for _, host, text, _, _ in actual if host == "edge")
    assert "a fifth" in edge_text and "own" in edge_text and "more" not in edge_text
    assert_columns_preserved(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(create_df(spark, [], SCHEMA)).collect() == []


def test_extracts_host_and_visible_text(spark):
    markup = '<SCRIPT>x="</p>"</script><!-- <p>no --><h1>A &amp; <b>B</b></h1>\n <p>1 < 2<br/>&lt;i&gt;<style>cut off'
    # The password is a dummy test value.
    cases = {
        ("HTTPS://me:secret@Blog.Example.org.:8080/a?b=//c", markup): (
            "blog.example.org",
            "A & B\n1 < 2\n<i>",
        ),
        ("http://[::1]/", "<" * 100_000): ("[::1]", "<" * 100_000),
        ("no address", ""): (None, ""),
        (None, None): (None, None),
    }
    pages = create_df(spark, cases, "url string, html string")
    actual = pages.select(
        "*", extract_host(F.col("url")), extract_visible_text(F.col("html"))
    ).collect()
    assert {tuple(row[:2]): tuple(row[2:]) for row in actual} == cases


def test_sample_pages_match_reference(spark, sample_data):
    # The smaller datasets have only about four pages per host, too few to detect boilerplate.
    sf_dir = str(sample_data / "sf0.1")
    pages = table(spark, sf_dir, "pages").select(
        "page_id", extract_host(F.col("url")), extract_visible_text(F.col("html"))
    )
    expected = sorted(expected_pages(pages.collect()))
    assert (
        sorted(map(tuple, queries.pages_without_boilerplate(spark, sf_dir).collect()))
        == expected
    )
    assert sum(row[-1] for row in expected) > len(expected)
