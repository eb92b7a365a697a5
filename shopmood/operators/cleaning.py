"""Raw table cleaning: deduplication, whitespace trimming, timestamp parsing and null imputation."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, month, quarter, year
from pyspark.sql.types import DoubleType, FloatType

from shopmood.functions.digests import row_digest
from shopmood.functions.text import UNKNOWN, double_literal, quoted, strip
from shopmood.functions.times import (
    format_day,
    format_month,
    parse_time,
    semester,
    timestamp_literal,
)
from shopmood.operators.columns import (
    columns_of_type,
    filter_names_by_keywords,
    numeric_columns,
    text_columns,
)
from shopmood.operators.quantiles import column_medians
from shopmood.sources.storage import Materializer, materialize

# A string column is parsed as a timestamp if its name contains one of these keywords.
TIMESTAMP_KEYWORDS = ("date", "timestamp", "approved_at")

# Fallback for missing or unparseable review dates.
DEFAULT_REVIEW_DATE = date(2018, 7, 15)


def nan_to_null(table: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    float_cols = columns_of_type(table, DoubleType, FloatType)
    return (
        table.withColumns(
            {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
        )
        if float_cols
        else table
    )


def deduplicate_rows(table: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Nulls and NaNs compare equal; whitespace is significant."""
    return nan_to_null(table).distinct()


def parse_timestamps(
    table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse string columns as timestamps, selecting them by name by default. Unparseable values become null."""
    columns = (
        filter_names_by_keywords(text_columns(table), TIMESTAMP_KEYWORDS)
        if columns is None
        else columns
    )
    return (
        table.withColumns({name: parse_time(name) for name in columns})
        if columns
        else table
    )


def strip_text(table: DataFrame) -> DataFrame:
    return table.withColumns({name: strip(name) for name in text_columns(table)})


def normalize_text(table: DataFrame) -> DataFrame:
    """Parse timestamp columns, then trim the remaining string columns and fill their nulls with ``unknown``."""
    return fill_missing_text(strip_text(parse_timestamps(table)))


def fill_missing_text(table: DataFrame, placeholder: str = UNKNOWN) -> DataFrame:
    return table.fillna(placeholder)


def fill_missing_numbers(
    table: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the given columns to double and fill their nulls. A fill value of None leaves nulls unchanged."""
    return table.withColumns(
        {
            name: expr(f"coalesce(double({quoted(name)}), {double_literal(value)})")
            for name, value in fill_values.items()
        }
    )


def fill_with_medians(
    table: DataFrame,
    columns: Sequence[str] | None = None,
    fitted_on: DataFrame | None = None,
) -> DataFrame:
    """Impute numeric nulls with exact column medians, computed from ``fitted_on`` if given, otherwise ``table``."""
    columns = numeric_columns(table) if columns is None else columns
    return fill_missing_numbers(
        table, column_medians(table if fitted_on is None else fitted_on, columns)
    )


def normalize_table(
    table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate rows, trim strings, parse timestamps and fill null strings with ``unknown``.

    Deduplication compares full raw rows, so rows that differ only in whitespace are all retained. If ``columns``
    is given, only those columns are returned.
    """
    deduplicated_df = deduplicate_rows(table)
    return normalize_text(
        deduplicated_df.selectExpr(*map(quoted, columns))
        if columns
        else deduplicated_df
    )


def normalize_with_digest(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize the selected columns and add a ``digest`` of the full raw row for deduplication in a later shuffle."""
    return normalize_text(
        nan_to_null(table).select(*columns, row_digest(table.columns))
    )


def clean_table(
    table: DataFrame,
    columns: Sequence[str] | None = None,
    keep: Materializer = materialize,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Apply `normalize_table`, then impute numeric columns not in ``exclude`` with their post-deduplication medians."""
    normalized_df = normalize_table(table, columns)
    numeric_cols = [
        name for name in numeric_columns(normalized_df) if name not in exclude
    ]
    return (
        fill_with_medians(keep(normalized_df), numeric_cols)
        if numeric_cols
        else normalized_df
    )


def repair_dates(
    table: DataFrame, column: str, default: date | None = DEFAULT_REVIEW_DATE
) -> DataFrame:
    """Add ``review_date`` from ``column``, filling missing or invalid dates with ``default`` and flagging ``was_repaired``."""
    timestamp = parse_time(column) if column in text_columns(table) else col(column)
    dated_df = table.withColumn("review_date", timestamp)
    if default is None:
        return dated_df.withColumn("was_repaired", lit(False))
    return dated_df.withColumns(
        {
            "was_repaired": isnull("review_date"),
            "review_date": coalesce("review_date", timestamp_literal(default)),
        }
    )


def with_review_calendar(table: DataFrame, column: str = "review_date") -> DataFrame:
    """Add day, month, year, quarter and semester columns derived from the review timestamp."""
    return table.withColumns(
        {
            "review_day": format_day(column),
            "review_year_month": format_month(column),
            "review_year": year(column),
            "review_month": month(column),
            "review_quarter": quarter(column),
            "review_semester": semester(column),
        }
    )
