"""Parsing for stage CSV files: comma-delimited, optional double quotes escaped by doubling, LF or CRLF, one header line.

Records and fields are split with regular expressions. Spark's CSV reader treats the first non-blank line as the header
instead of the first line, silently drops space-only lines and rewrites line breaks inside quotes. Its parser also fails
the whole job on a very wide record and truncates a record at U+FFFF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that load as null, whether quoted or not.
NULL_MARKERS = ("", "NULL", "null")

_LINE = r"(?:[^\r\n]++|\r(?!\n))*+"
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD_AFTER_COMMA = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?+[^,]*+)'
_UNCLOSED_QUOTE = r'"[^"]*+(?:""[^"]*+)*+'


def split_records(body: str, multi_line: bool) -> Column:
    """Split a file into non-empty records, skipping the header. With `multi_line`, quoted fields may span lines."""
    record_pattern = f"{_FIELD}(?:,{_FIELD})*+" if multi_line else _LINE
    return F.array_remove(
        F.regexp_extract_all(body, F.lit(rf"\n({record_pattern})"), 1), ""
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return true if a record's first line ends inside a quoted field, so the record continues on the next line."""
    return line.rlike(rf'\A(?:(?:{_UNCLOSED_QUOTE}"?)?+[^,]*+,)*+{_UNCLOSED_QUOTE}\z')


def fields(record: str) -> Column:
    """Split a record into an array of string fields. An unclosed quote extends to the end of the record."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    parsed = F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
        ),
        unquote,
    )
    return F.when(F.col(record).contains('"'), parsed).otherwise(F.split(record, ","))


def null_if_marker(text: Column) -> Column:
    """Return the field value, or null if it is one of `NULL_MARKERS`."""
    return F.when(~text.isin(*NULL_MARKERS), text)
