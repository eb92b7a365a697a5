"""Helpers for selecting and reshaping columns by type or name."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from shopmood.functions.text import quoted
from shopmood.sources.storage import create_small_df


def column_kind(data_type: DataType) -> str:
    """Classify a data type as ``numeric``, ``temporal`` or ``categorical``."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return (
        "temporal"
        if isinstance(data_type, DateType | TimestampNTZType | TimestampType)
        else "categorical"
    )


def columns_of_type(table: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in table.schema if isinstance(field.dataType, types)]


def numeric_columns(table: DataFrame) -> list[str]:
    return columns_of_type(table, NumericType)


def text_columns(table: DataFrame) -> list[str]:
    return columns_of_type(table, StringType)


def filter_names_by_keywords(
    names: Iterable[str], keywords: Sequence[str]
) -> list[str]:
    """Return the names whose lowercase form contains any of the keywords."""
    return [
        name for name in names if any(keyword in name.lower() for keyword in keywords)
    ]


def lowercase_columns(table: DataFrame) -> DataFrame:
    return table.toDF(*(name.lower() for name in table.columns))


def require_columns(
    table: DataFrame, names: Iterable[str], table_name: str = "table"
) -> None:
    missing_cols = [name for name in names if name not in table.columns]
    if missing_cols:
        raise ValueError(
            f"The {table_name} lacks required columns: {', '.join(missing_cols)}"
        )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def union_with_label(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union tables with compatible schemas, prepending a column that identifies each row's source table."""
    return union_by_name(
        table.select(lit(name).alias(label), "*") for name, table in tables.items()
    )


def reindex_by_columns(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ensure an aggregate of `melt` output has a row for every column, even if the source table is empty."""
    names_df = create_small_df(
        summary_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(summary_df, "column_name", "left")


def melt(
    table: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``column_name`` and a double ``value``, preserving nulls.

    The long format allows one small grouped aggregation instead of a very wide aggregation over the table.
    """
    cast_df = table.selectExpr(
        *map(quoted, keep),
        *(f"double({quoted(name)}) AS {quoted(name)}" for name in columns),
    )
    return cast_df.unpivot(
        [quoted(name) for name in keep], None, "column_name", "value"
    )


def melt_by_index(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like `melt`, but identify each column by its index (``place``), a cheaper grouping and join key than its name."""
    cast_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    return table.selectExpr(
        f"posexplode(CAST(array({cast_exprs}) AS array<double>)) AS (place, value)"
    )
