"""Clean and persist whole tables, and report what the cleaning changed."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from shopmood.functions.text import quoted
from shopmood.operators.cleaning import (
    deduplicate_rows,
    fill_missing_numbers,
    fill_missing_text,
    parse_timestamps,
    strip_text,
)
from shopmood.operators.columns import union_with_label, numeric_columns, text_columns
from shopmood.operators.quantiles import column_medians
from shopmood.session import write_with_counts, get_session_from_tables
from shopmood.sources.catalog import Catalog, for_each_table
from shopmood.sources.storage import scratch, create_small_df, store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanedTable:
    """A cleaned, persisted table. ``gaps`` holds each column's null count before imputation."""

    rows: DataFrame
    rows_in: int
    rows_out: int
    gaps: Mapping[str, int]
    medians: Mapping[str, float | None]


def clean_catalog(
    tables: Catalog, folder: str, row_counts: Mapping[str, int] | None = None
) -> dict[str, CleanedTable]:
    """Clean every table as `clean_table` does and write it to ``<name>.parquet``, overwriting existing output.

    No output is written until all tables have been fully read. Pass ``row_counts`` to avoid recounting the inputs.
    """
    spark = get_session_from_tables(tables)
    with scratch(spark) as materializer:

        def stage_table(name: str) -> CleanedTable:
            normalized_df = strip_text(parse_timestamps(deduplicate_rows(tables[name])))
            staged_df, rows_out, null_counts = write_with_counts(
                materializer,
                normalized_df,
                *(isnull(quoted(column)) for column in normalized_df.columns),
            )
            medians = column_medians(staged_df, numeric_columns(staged_df))
            rows_in = row_counts[name] if row_counts else tables[name].count()
            nulls_by_column = dict(zip(normalized_df.columns, null_counts, strict=True))
            return CleanedTable(
                fill_missing_numbers(fill_missing_text(staged_df), medians),
                rows_in,
                rows_out,
                nulls_by_column,
                medians,
            )

        def write_table(name: str) -> CleanedTable:
            table = replace(
                staged_tables[name],
                rows=store(staged_tables[name].rows, f"{folder}/{name}.parquet"),
            )
            log.info(
                "Cleaned %s: kept %d of %d rows", name, table.rows_out, table.rows_in
            )
            return table

        staged_tables = for_each_table(spark, tables, stage_table, "clean")
        return for_each_table(spark, tables, write_table, "store")


def build_cleaning_report(cleaned: Mapping[str, CleanedTable]) -> DataFrame:
    """Return per-column counts of input and output rows, imputed values, remaining nulls and distinct values."""
    tables = {name: table.rows for name, table in cleaned.items()}
    distinct_counts = _count_distinct_values(tables)
    rows = []
    for name, table in cleaned.items():
        for column, null_count in table.gaps.items():
            median = table.medians.get(column)
            filled_count = (
                null_count
                if median is not None or column in text_columns(table.rows)
                else 0
            )
            counts = (
                table.rows_in,
                table.rows_out,
                filled_count,
                null_count - filled_count,
                distinct_counts.get((name, column), 0),
            )
            rows.append((name, column, *counts, median))
    schema = (
        "table_name string, column_name string, rows_in bigint, rows_out bigint, filled bigint, nulls_left bigint, "
        "distinct_values bigint, fill_median double"
    )
    return create_small_df(get_session_from_tables(tables), rows, schema)


def _count_distinct_values(tables: Catalog) -> dict[tuple[str, str], int]:
    """Count the distinct values of all columns in one shuffle by unpivoting them into one field per data type."""
    dtypes = sorted({dtype for table in tables.values() for _, dtype in table.dtypes})

    def build_struct_expr(index: int, column: str, dtype: str) -> str:
        fields = (
            f"CAST({column if field_type == dtype else 'NULL'} AS {field_type}) AS v{n}"
            for n, field_type in enumerate(dtypes)
        )
        return f"struct({index} AS place, {column} IS NOT NULL AS present, {', '.join(fields)})"

    def unpivot_values(table: DataFrame) -> DataFrame:
        structs = (
            build_struct_expr(index, quoted(column), dtype)
            for index, (column, dtype) in enumerate(table.dtypes)
        )
        return (
            table.selectExpr(f"inline(array({', '.join(structs)}))")
            .filter("present")
            .drop("present")
        )

    distinct_df = union_with_label(
        {name: unpivot_values(table) for name, table in tables.items()}
    ).distinct()
    counts = distinct_df.groupBy("table_name", "place").count().collect()
    return {(name, tables[name].columns[index]): count for name, index, count in counts}
