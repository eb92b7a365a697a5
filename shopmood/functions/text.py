"""String trimming and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    expr,
    octet_length,
    regexp_extract,
    when,
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tokens that spreadsheets and export tools write for missing CSV values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholder for missing strings after cleaning.
UNKNOWN = "unknown"


def quoted(name: str) -> str:
    """Return a column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Return a SQL expression for the exact double value, or a typed null for None."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def strip(column: str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    identifier = quoted(column)
    # Fast path: most values start and end with a visible ASCII character, and checking that is far cheaper than btrim.
    is_trimmed = f"{identifier} BETWEEN '!' AND '~' AND substr(binary({identifier}), -1) BETWEEN binary('!') AND binary('~')"
    return expr(f"if({is_trimmed}, {identifier}, btrim({identifier}, '{WHITESPACE}'))")


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and other `NULL_TOKENS` with null."""
    exceeds_token_length = octet_length(text) > max(map(len, NULL_TOKENS))
    return when(
        exceeds_token_length | ~array_contains(expr(f"array{NULL_TOKENS}"), text), text
    )


def parse_integer(column: str) -> Column:
    """Trim and parse digits with an optional minus sign. Return null on invalid input or overflow."""
    return regexp_extract(strip(column), r"\A-?[0-9]+\z", 0).try_cast("bigint")


def parse_decimal(column: str) -> Column:
    """Trim and parse a plain decimal such as ``-12.50``. Return null on invalid input or overflow."""
    number = regexp_extract(strip(column), r"\A-?[0-9]+(?:\.[0-9]+)?\z", 0).try_cast(
        "double"
    )
    return when(F.abs(number) < float("inf"), number)
