import random
import re

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, sql_rows
from tidegauge.llm import queries, queries_sql
from tidegauge.llm.license_templates import Automaton
from tidegauge.llm.licenses import scan_licenses
from tidegauge.llm.words import split_words

# The copyright holder is fictional.
ISC = """Permission to use, copy, modify, and distribute this software for any
 * purpose with or without fee is hereby granted, provided that the above
 * copyright notice and this permission notice appear in all copies.
 * THE SOFTWARE IS PROVIDED "AS IS" AND EXAMPLE WIDGETS LTD DISCLAIMS ALL WARRANTIES
 * WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""
EXPECTED_LABELS = {
    ISC: {"isc"},
    ISC.replace("and distribute", "and/or distribute"): {"isc"},
    ISC.replace("any\n", "any non-commercial\n"): set(),
    ISC.replace(" hereby", ""): set(),
    ISC.replace("EXAMPLE WIDGETS LTD", ""): set(),
    "Released under the MIT License.": {"mit"},
    "She studied at MIT. License plates bored her.": set(),
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "Licensed under the Apache License, Version 1.1.": set(),
    "Licensed under CC BY-NC-SA 4.0. ALL RIGHTS\nRESERVED": {
        "cc-by",
        "cc-by-nc-sa",
        "reserved",
    },
    "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": {
        "gpl",
        "lgpl-2.1",
    },
    f"{EDGE_CASE_TEXTS[-1]} GNU General Public License v3": {"gpl", "gpl-3.0"},
    "// SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl-2.1"},
    "# SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
    "# SPDX-License-Identifier: Apache-1.1": set(),
    "all rights": set(),
    "reserved": set(),
    **{text: set() for text in EDGE_CASE_TEXTS},
}


def random_markup(rng, depth=0):
    """Generate a random template over the words a, b and c, and an equivalent regex over those letters."""
    parts = []
    for _ in range(rng.randint(1, 3)):
        letter = rng.choice("abc")
        choices = [(letter, letter)] * 3
        choices += [
            ('<<var;name="x";match=".{0,2}">>', ".{0,2}"),
            ('<<var;name="y";match="a b|c|">>', "(ab|c|)"),
        ]
        if depth < 2:
            inner, pattern = random_markup(rng, depth + 1)
            choices.append(
                (f"<<beginOptional>>{inner}<<endOptional>>", f"({pattern})?")
            )
        parts.append(rng.choice(choices))
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def test_automaton_matches_equivalent_regex():
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcd", k=rng.randrange(12))) for _ in range(12)]
    tokenized = split_words(pa.array([" ".join(text) for text in texts]))
    codes = dict(zip("abc", tokenized.codes_of(pa.array(list("abc")))))
    for _ in range(300):
        (prefix, prefix_pattern), (suffix, suffix_pattern) = random_markup(
            rng
        ), random_markup(rng)
        pattern = re.compile(f"{prefix_pattern}a{suffix_pattern}")
        spans = [
            (offset + start, offset + end - 1)
            for text, offset in zip(texts, tokenized.offsets)
            for start in range(len(text))
            for end in range(start + 1, len(text) + 1)
            if pattern.fullmatch(text, start, end)
        ]
        maximal_spans = [
            (first, last)
            for first, last in spans
            if sum(a <= first and last <= b for a, b in spans) == 1
        ]
        assert (
            list(zip(*Automaton(f"{prefix} a {suffix}").find(tokenized, codes)))
            == maximal_spans
        )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        '<<var;name="x";match=".+">>',
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<other>>",
        'a <<var;name="x";match="[0-9]+">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton(markup)


def test_scan_requires_mandatory_text_and_allows_variable_text(spark):
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, [*EXPECTED_LABELS, ISC]))
    )
    rows = scanned_df.collect()
    assert len(rows) == len(EXPECTED_LABELS) + 1
    for row in rows:
        assert {match.label for match in row.licenses.matches} == EXPECTED_LABELS[
            row.text
        ], row.text
        assert row.licenses.n_words == len(words(row.text))
        assert (row.licenses.coverage > 0) == bool(EXPECTED_LABELS[row.text])
    assert {row.licenses.coverage for row in rows if row.text == ISC} == {1}
    assert_columns_preserved(scanned_df)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_sample_document_key_phrases_match_sql(spark, medium_tables):
    licenses_df = queries.licenses(spark, medium_tables)
    assert_same_rows(
        licenses_df.drop("labels", "score"),
        sql_rows(medium_tables, queries_sql.LICENSE_KEY_PHRASES),
    )
    label_pairs = {(row.base_labels, row.labels) for row in licenses_df.collect()}
    assert label_pairs >= {("", ""), ("", "mit"), ("gpl", "gpl,gpl-3.0")}
