"""Parse CSV documents and records stored in a string column.

``from_csv`` reads one record with a known schema. Each upload has its own header and may contain quoted line breaks,
so uploads are parsed with regular expressions instead. All quantifiers are possessive, so matching takes linear time
and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")
NO_HEADER_ERROR = "there is no header"
DECIMAL_NUMBER = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

# A quote is special only at the start of a field. Lines end in LF or CRLF.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_RECORD_END = r"\r?+(?:\n|\z)"


def parse_document(content: Column) -> Column:
    """The records of a document as arrays of unquoted fields; null if it is null or a quote is never closed.

    A byte order mark and empty lines are skipped.
    """
    body = F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )
    is_well_formed = ~content.contains('"') | body.rlike(
        rf"\A(?:{_RECORD}{_RECORD_END})*+\z"
    )
    records = F.array_remove(
        F.regexp_extract_all(body, F.lit(rf"\G({_RECORD}){_RECORD_END}"), 1), ""
    )
    return F.when(is_well_formed, F.transform(records, split_record))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field. A mid-field quote does not start one."""
    return line.contains('"') & ~line.rlike(rf"\A{_RECORD}{_RECORD_END}")


def csv_format_error(
    is_unclosed: Column, header_field_count: Column, max_field_count: Column
) -> Column:
    """Return the error message for a malformed CSV document, or null if it is well-formed."""
    return (
        F.when(is_unclosed, "a quote is never closed")
        .when(header_field_count.isNull(), NO_HEADER_ERROR)
        .when(max_field_count > header_field_count, "a row is longer than the header")
    )


def split_record(record: Column) -> Column:
    """Split a complete record, given without its line terminator, into unquoted fields."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, r'(?s)"((?:[^"]++|"")*+)"(.*+)', group)
            for group in (1, 2)
        )
        unescaped = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def has_value(cell: Column) -> Column:
    """Return false for a missing-value token, null for a null cell, and true otherwise."""
    return ~F.array_contains(F.lit(list(MISSING_TOKENS)), cell)


def cell_value(cell: Column) -> Column:
    """Return the cell unchanged, or null if its value is missing."""
    return F.when(has_value(cell), cell)


def cell_number(cell: Column) -> Column:
    """Cast a cell to double if it is a plain decimal number, with optional sign, exponent and surrounding spaces."""
    return F.when(cell.rlike(DECIMAL_NUMBER), cell.try_cast("double"))
