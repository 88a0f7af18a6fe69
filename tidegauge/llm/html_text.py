"""Extract the host and visible text of a web page."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML elements that start a new line.
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p"
    "|pre|section|table|td|th|title|tr|ul"
)
_INVISIBLE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|((?i:script|style|template))\b.*?(?:</(?i:\1)\s*>|\Z))",
    re.DOTALL,
)
_BLOCK_TAG = re.compile(rf"</?(?i:{_BLOCK_ELEMENTS})\b[^<>]*>")
_TAG = re.compile(r"<[/!?]?[A-Za-z][^<>]*>")
_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)"


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info, port or trailing dot, or null if it has no host."""
    return F.nullif(
        F.rtrim(F.regexp_extract(F.lower(F.trim(url)), _HOST, 1), F.lit(".")), F.lit("")
    )


def extract_visible_text(markup: Column) -> Column:
    """Extract text from HTML, one line per block element, dropping scripts, styles and comments. Preserves nulls."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_visible_text(page.as_py()) if page.is_valid else None
                for page in pages
            ],
            pa.string(),
        )

    return extract(markup)


def _extract_visible_text(markup: str) -> bytes:
    plain_text = html.unescape(
        _TAG.sub("", _BLOCK_TAG.sub("\n", _INVISIBLE.sub("", markup)))
    )
    return "\n".join(filter(None, map(str.strip, plain_text.split("\n")))).encode()
