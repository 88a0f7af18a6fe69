"""Scan full documents for license texts and notices."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import text
from tidegauge.llm.batches import rebatch_by_text_size, distinct, to_list_array, ranges
from tidegauge.llm.license_catalog import TEMPLATES
from tidegauge.llm.license_templates import Automaton, Template
from tidegauge.llm.words import split_words
from tidegauge.operators.reshape import ensure_min_partitions

_SCAN_SCHEMA = """n_words long, coverage double,
    matches array<struct<first_word: long, last_word: long, label: string, template: string>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text_column: str = "text",
    output: str = "licenses",
) -> DataFrame:
    """Add a struct column with each document's license template matches. The scan requires no shuffle.

    The struct contains ``n_words``; ``matches``, sorted by position, each with zero-based ``first_word`` and
    ``last_word``, ``label`` and ``template``; and ``coverage``, the fraction of words inside a match, which
    distinguishes a license file from a document that only includes a notice. Matches from different templates may
    overlap. Matches contained in a longer match of the same template are dropped.

    Rows are scanned independently. Null or empty text yields no words, no matches and a coverage of 0. An existing
    column with the name given by ``output`` is overwritten; all other columns pass through.
    """
    if not templates:
        raise ValueError("There are no templates to scan for")
    automata = [Automaton(template.markup) for template in templates]

    @F.arrow_udf(_SCAN_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch([texts], ["text"])])
        return pa.concat_arrays(
            [_scan_batch(batch["text"], templates, automata) for batch in batches]
        )

    return ensure_min_partitions(docs).withColumn(output, scan(text(text_column)))


def _scan_batch(
    texts: pa.Array, templates: Sequence[Template], automata: Sequence[Automaton]
) -> pa.StructArray:
    words = split_words(texts)
    offsets = words.offsets
    vocabulary = sorted(set().union(*(automaton.words for automaton in automata)))
    codes = dict(zip(vocabulary, words.codes_of(pa.array(vocabulary)).tolist()))

    first_by_template, last_by_template = zip(
        *(automaton.find(words, codes) for automaton in automata)
    )
    template_idx = np.repeat(
        np.arange(len(automata)), [len(first_pos) for first_pos in first_by_template]
    )
    first_pos, last_pos = np.concatenate(first_by_template), np.concatenate(
        last_by_template
    )
    order = np.lexsort((template_idx, last_pos, first_pos))
    template_idx, first_pos, last_pos = (
        template_idx[order],
        first_pos[order],
        last_pos[order],
    )

    doc_idx = np.searchsorted(offsets, first_pos, "right") - 1
    labels = pa.array([t.label for t in templates])
    names = pa.array([t.name for t in templates])
    matches = pa.StructArray.from_arrays(
        [
            first_pos - offsets[doc_idx],
            last_pos - offsets[doc_idx],
            labels.take(template_idx),
            names.take(template_idx),
        ],
        ["first_word", "last_word", "label", "template"],
    )
    n_covered = np.diff(
        np.searchsorted(distinct(ranges(first_pos, last_pos - first_pos + 1)), offsets)
    )
    return pa.StructArray.from_arrays(
        [
            words.counts,
            n_covered / np.maximum(words.counts, 1),
            to_list_array(np.bincount(doc_idx, minlength=len(texts)), matches),
        ],
        ["n_words", "coverage", "matches"],
    )
