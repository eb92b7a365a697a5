"""Validate and parse an entire RFC 4180 CSV file stored as a single string value.

Spark's CSV reader assumes one header for all files and tolerates misplaced quotes, so it cannot validate or read
deliveries that each have their own header. All patterns here use possessive quantifiers, so matching never
backtracks or recurses and runs in linear time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    substr,
    transform,
    when,
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
# Patterns for matching an entire file. The placeholder is the maximum number of delimiters per record.
_LINE_PATTERN = rf"(?>{_FIELD_PATTERN})(?:,{_FIELD_PATTERN}){{0,%1$d}}+"
_FILE_PATTERN = rf"\A{_LINE_PATTERN}(?:[\r\n]{_LINE_PATTERN})*+\z"
# Matches a non-empty record in a well-formed file, including any quoted line breaks.
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'


def strip_byte_order_mark(content: Column) -> Column:
    return when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )


def is_well_formed(content: Column, width: Column) -> Column:
    """Check that every quote encloses a field or is escaped within one, and no record exceeds ``width`` fields."""
    return rlike(content, format_string(_FILE_PATTERN, greatest(width - 1, lit(0))))


def records(content: Column) -> Column:
    """Split a well-formed file on unquoted LF, CRLF or CR, dropping empty lines."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record on unquoted commas, preserving each field's quotes."""
    return regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_header_names(content: Column) -> Column:
    """Return the lowercased column names from the first record."""
    return transform(
        split_fields(lower(regexp_extract(content, _RECORD_PATTERN, 0))), unquote
    )
