"""Read and write RFC 4180 CSV files with a header row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, floor, lit, raise_error, when
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shopmood.functions.text import null_if_missing, quoted, strip
from shopmood.sources.csv_splits import read_header, read_records
from shopmood.sources.storage import Materializer, materialize

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Allow multiline fields, and validate every file's header against the schema.
_STRICT_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a folder of CSV files with headers. Null and NaN become empty fields."""
    templates_by_type = {
        DoubleType(): "nanvl({}, NULL)",
        TimestampNTZType(): "string({})",
    }
    select_exprs = [
        f"{templates_by_type.get(field.dataType, '{}').format(quoted(field.name))} AS {quoted(field.name)}"
        for field in df.schema
    ]
    df.selectExpr(*select_exprs).write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output, preserving values and types and distinguishing empty strings from null.

    Each file was written by a single task, so the files do not need to be splittable.
    """
    # The default null marker would also turn quoted empty fields into null, so use the noncharacter U+FFFF.
    return spark.read.options(**_STRICT_READ_OPTIONS).csv(
        path, schema, lineSep="\n", nullValue="\uffff"
    )


def read_export(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    keep: Materializer = materialize,
) -> DataFrame:
    """Parse an external CSV export, cast it to the declared column types and materialize it.

    ``path`` is a file, or a folder or list of files with the same header. Large files are split across tasks.
    The header may start with a byte-order mark, use any case and column order, and include extra columns, which
    pass through as strings. Missing-value markers and unparseable timestamps become null. Integers may be written
    like ``5.0``. Missing columns, wrong field counts, malformed numbers, invalid UTF-8 and unterminated quotes
    raise an error.
    """
    paths = [path] if isinstance(path, str) else path
    header = read_header(spark, paths)
    if header is None:
        raise ValueError(f"{path} has no header")
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    casts = {
        field.name: _cast_or_fail(field)
        for field in schema
        if field.dataType != StringType()
    }
    columns = [
        (casts[name] if name in casts else null_if_missing(col(quoted(name)))).alias(
            name
        )
        for name in header
    ]
    return read_records(spark, paths, header, columns, keep)


def _cast_or_fail(field: StructField) -> Column:
    text = null_if_missing(strip(field.name))
    value = text.try_cast(field.dataType)
    if field.dataType == TimestampNTZType():
        return value
    if field.dataType == LongType():
        decimal_value = text.try_cast("decimal(38, 19)")
        value = coalesce(
            value,
            when(
                decimal_value == floor(decimal_value), decimal_value.try_cast("bigint")
            ),
        )
    error_message = concat(
        lit(f"Column {field.name} needs a {field.dataType.simpleString()} but holds "),
        text,
    )
    return coalesce(value, when(text.isNotNull(), raise_error(error_message)))
