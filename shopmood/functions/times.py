"""Parsing, durations and date parts for timezone-naive timestamps. All are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    expr,
    lit,
    month,
    regexp_extract,
    substring,
    to_date,
    trunc,
)

from shopmood.functions.text import quoted, strip

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def parse_time(column: str) -> Column:
    """Trim and parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``. Return null for other formats or invalid timestamps."""
    return regexp_extract(strip(column), _TIMESTAMP_PATTERN, 0).try_cast(
        "timestamp_ntz"
    )


def timestamp_literal(timestamp: date | datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def elapsed_days(start: str, end: str) -> Column:
    """Count 24-hour days between two timestamp columns, rounded down: 23 hours is 0 and minus one hour is -1."""
    interval = f"({quoted(end)} - {quoted(start)})"
    whole_days = f"extract(DAY FROM {interval})"
    return expr(
        f"bigint({whole_days}) - int({interval} < make_dt_interval({whole_days}))"
    )


def elapsed_hours(start: str, end: str) -> Column:
    """Return the fractional hours between two timestamp columns."""
    return expr(
        f"double(cast({quoted(end)} - {quoted(start)} AS DECIMAL(18, 6))) / 3600"
    )


def format_day(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-dd``."""
    return to_date(timestamp).cast("string")


def format_month(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM``."""
    return substring(format_day(timestamp), 1, 7)


def semester(timestamp: Column | str) -> Column:
    """Return 1 for January to June and 2 for July to December."""
    return ceil(month(timestamp) / 6).cast("int")


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its ``month``, ``quarter``, ``semester`` or ``year``."""
    if period == "semester":
        return add_months(
            period_start(timestamp, "year"), (semester(timestamp) - 1) * 6
        )
    return trunc(to_date(timestamp), period)
