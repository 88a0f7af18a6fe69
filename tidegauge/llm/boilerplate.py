"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and cookie notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import text
from tidegauge.llm.frames import KEY_BYTES, stored
from tidegauge.operators.joins import broadcast_if_small, lookup

# Rotating banners and per-section menus each appear on only a few percent of a large site's pages.
MAX_RATIO = 0.01
MIN_PAGES = 3
_WHITESPACE = " \t\r"


def boilerplate_lines(
    pages: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    host_column: str = "host",
    text_column: str = "text",
) -> DataFrame:
    """Find lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages``.
    Return one row per ``host`` and ``line_hash``, with the ``pages`` and ``host_pages`` counts and their ``ratio``.

    Only hashes are shuffled, and partial aggregation prevents skew from very large sites or very common lines.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must lie in (0, 1]")
    lines = F.filter(
        _split_lines(text(text_column)),
        lambda line: F.btrim(line, F.lit(_WHITESPACE)) != "",
    )
    # Append a null sentinel to each page's hashes so the same aggregation also counts pages per host.
    hashes = F.array_append(
        F.array_distinct(F.transform(lines, _line_hash)), F.lit(None)
    )
    counts = stored(
        pages.filter(text(host_column).isNotNull())
        .select(
            text(host_column).alias("host"), F.explode_outer(hashes).alias("line_hash")
        )
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    host_totals = counts.filter("line_hash IS NULL").selectExpr(
        "host", "pages AS host_pages"
    )
    line_counts = lookup(
        counts.filter("line_hash IS NOT NULL"), host_totals, ["host"], "inner"
    )
    return line_counts.withColumn("ratio", F.col("pages") / F.col("host_pages")).filter(
        F.col("ratio") > max_ratio
    )


def drop_boilerplate(
    pages: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    host_column: str = "host",
    text_column: str = "text",
) -> DataFrame:
    """Remove the host's ``boilerplate_lines`` from each row's text, and add ``n_lines`` and ``n_dropped``.

    Lines are trimmed for comparison. Blank lines are kept, and retained lines keep their content and order. Every row
    counts as a page, including duplicates and rows with null text. Null text stays null, and a page without a host
    keeps all its lines. Other columns pass through, but existing ``n_lines`` and ``n_dropped`` are overwritten.

    A host's hash list is bounded by its average lines per page divided by ``max_ratio``, regardless of page count. The
    lists are broadcast if their measured size allows, which avoids shuffling the text.
    """
    hashes_by_host = stored(
        boilerplate_lines(pages, max_ratio, min_pages, host_column, text_column)
        .groupBy(F.col("host").alias("site"))
        .agg(F.sort_array(F.collect_list("line_hash")).alias("hashes"))
    )
    size_bytes = (
        hashes_by_host.agg(
            F.sum(8 * F.size("hashes") + F.octet_length("site") + KEY_BYTES)
        ).first()[0]
        or 0
    )
    keyed = pages.select(
        F.struct("*").alias("page"),
        text(host_column).alias("site"),
        text(text_column).alias("text"),
    )
    cleaned = (
        keyed.join(broadcast_if_small(hashes_by_host, size_bytes), "site", "left")
        .withColumn("lines", _split_lines(F.col("text")))
        .withColumn(
            "kept",
            F.filter(
                "lines",
                lambda line: ~_sorted_array_contains(F.col("hashes"), _line_hash(line)),
            ),
        )
    )
    result_columns = {
        text_column: F.when(F.col("text").isNotNull(), F.array_join("kept", "\n")),
        "n_lines": F.size("lines"),
        "n_dropped": F.size("lines") - F.size("kept"),
    }
    columns = {name: F.col("page")[name] for name in pages.columns} | result_columns
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def _split_lines(texts: Column) -> Column:
    return F.when(texts != "", F.split(texts, "\n")).otherwise(F.array())


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_WHITESPACE)))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership by binary search, which avoids quadratic time for a long page with a long hash list."""

    def bisect(acc: Column, power: Column) -> Column:
        probe = acc["at"] + F.pow(2, power).cast("int")
        return acc.withField(
            "at",
            F.when(F.get(sorted_array, probe) <= acc["value"], probe).otherwise(
                acc["at"]
            ),
        )

    powers = F.sequence(F.ceil(F.log2(F.array_size(sorted_array))), F.lit(0))
    initial_state = F.struct(F.lit(0).alias("at"), value.alias("value"))
    found = F.aggregate(
        powers,
        initial_state,
        bisect,
        lambda acc: F.get(sorted_array, acc["at"]) == acc["value"],
    )
    return F.coalesce(found, F.lit(False))
