"""Detect and remove training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.llm.frames import exclude_ids
from tidegauge.llm.positional_index import PositionalIndex
from tidegauge.workspace import scratch_dir

WINDOW = 10

# Counts the words covered by the passages without double-counting overlaps. Passages must be sorted by first word.
_WORDS_COVERED_SQL = """
    aggregate(
        passages,
        named_struct('words', 0L, 'reach', -1L),
        (so_far, passage) -> named_struct(
            'words', so_far.words + greatest(0L, passage.last_word - greatest(so_far.reach, passage.first_word - 1)),
            'reach', greatest(so_far.reach, passage.last_word)),
        so_far -> so_far.words)"""


def build_temp_index(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> PositionalIndex:
    """Build a positional index in the shared scratch directory, to be deleted when the application exits."""
    path = scratch_dir(docs.sparkSession, "index")
    index = PositionalIndex.build(docs, path, id_column, text_column)
    storage.delete_on_exit(docs.sparkSession, path)
    return index


def contamination_report(
    index: PositionalIndex, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Report each indexed row's overlap with the items in ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), ``item_ids`` (distinct, sorted as
    strings), ``contaminated`` and the ``passages`` found by ``PositionalIndex.search``. Null or empty text is never
    flagged, and an empty benchmark flags nothing. Items with a null id count toward ``n_hit`` but are omitted from
    ``item_ids``.
    """
    passage = F.struct("first_word", "last_word", "item_id", "is_exact")
    passages_by_doc = (
        index.search(benchmark, window, slop)
        .groupBy("segment", "ordinal")
        .agg(F.sort_array(F.collect_set(passage)).alias("passages"))
    )
    return (
        index.documents()
        .join(passages_by_doc, ["segment", "ordinal"], "left")
        .withColumn("passages", F.coalesce("passages", F.array()))
        .select(
            "doc_id",
            "n_words",
            F.expr(_WORDS_COVERED_SQL).alias("n_hit"),
            F.sort_array(F.array_distinct(F.array_compact("passages.item_id"))).alias(
                "item_ids"
            ),
            (F.size("passages") > 0).alias("contaminated"),
            "passages",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that contain a benchmark window, along with all rows that share their id (null ids compare equal)."""
    matches = build_temp_index(docs, id_column, text_column).search(
        benchmark, window, slop
    )
    return exclude_ids(docs, matches.select("doc_id").distinct(), id_column)
