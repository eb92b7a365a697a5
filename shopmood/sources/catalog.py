"""Load the marketplace tables as a catalog from a folder of Parquet tables or CSV exports."""

import hashlib
import json
import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import TypeVar

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shopmood.session import run_concurrently, get_session_from_tables
from shopmood.sources.csv_files import read_export, write_csv
from shopmood.sources.folders import FOLDER_READERS, open_drop_folder
from shopmood.sources.schemas import DELIVERIES, SCHEMAS, SOURCE_TABLES
from shopmood.sources.storage import (
    FileStatus,
    Materializer,
    exists,
    get_file_status,
    list_files_recursive,
    materialize,
)

log = logging.getLogger(__name__)

Catalog = Mapping[str, DataFrame]
Result = TypeVar("Result")


class TableProcessingError(RuntimeError):
    """Raised when an operation fails for a table in the catalog."""


def find_table(spark: SparkSession, folder: str, name: str) -> FileStatus:
    """Look for ``<name>.parquet``, then ``<name>.csv``, then a raw file folder ``<name>`` (deliveries and logs only)."""
    for candidate in (
        f"{name}.parquet",
        f"{name}.csv",
        *([name] if name in FOLDER_READERS else []),
    ):
        if status := get_file_status(spark, f"{folder}/{candidate}"):
            return status
    raise FileNotFoundError(
        f"{folder} holds no table {name}: neither {name}.parquet nor {name}.csv"
    )


def read_table(
    spark: SparkSession, folder: str, name: str, keep: Materializer = materialize
) -> DataFrame:
    """Read the table located by `find_table`. CSV exports are materialized as Parquet to avoid reparsing."""
    path = f"{folder}/{find_table(spark, folder, name).name}"
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    if not path.endswith(".csv"):
        return FOLDER_READERS[name](spark, path)
    try:
        return read_export(spark, path, SCHEMAS[name], keep)
    except PySparkException as error:
        raise ValueError(f"{path} is unreadable: {error}") from error


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read deliveries for validation and ingestion. Large raw files are referenced by location instead of loaded."""
    raw_folder = find_raw_file_folder(spark, folder, DELIVERIES)
    return (
        open_drop_folder(spark, raw_folder)
        if raw_folder
        else read_table(spark, folder, DELIVERIES)
    )


def find_raw_file_folder(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the raw file folder for deliveries or logs, or None if they are stored as a table."""
    return f"{folder}/{name}" if find_table(spark, folder, name).name == name else None


def table_files(spark: SparkSession, folder: str, name: str) -> list[FileStatus]:
    """List a table's files, with paths relative to ``folder``."""
    return list_files_recursive(spark, folder, find_table(spark, folder, name))


def fingerprint_table_files(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> str:
    """Hash the tables' file names, sizes and modification times. Call before reading so that no change is missed."""
    return hashlib.sha256(
        json.dumps([table_files(spark, folder, name) for name in names]).encode()
    ).hexdigest()


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return exists(spark, f"{folder}/{name}.parquet") or exists(
        spark, f"{folder}/{name}.csv"
    )


def read_catalog(
    spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read the given tables from a folder and return them keyed by name."""
    return for_each_table(spark, names, partial(read_table, spark, folder), "read")


def load_catalog(
    spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Return the tables and their row counts. Raise if any is missing, unreadable or fails schema validation."""
    tables = read_catalog(spark, folder, names)
    return tables, for_each_table(
        spark, tables, lambda name: validate_and_count(tables[name], name), "load"
    )


def validate_and_count(df: DataFrame, name: str) -> int:
    """Log and return a table's row count. Raise if a declared column is missing or has the wrong type."""
    row_count = df.selectExpr(*SCHEMAS[name].names).to(SCHEMAS[name]).count()
    log.info("Loaded %s: %d rows", name, row_count)
    return row_count


def export_catalog(tables: Catalog, folder: str) -> None:
    """Write every table as ``<name>.csv`` in a folder."""
    for_each_table(
        get_session_from_tables(tables),
        tables,
        lambda name: write_csv(tables[name], f"{folder}/{name}.csv"),
        "export",
    )


def for_each_table(
    spark: SparkSession,
    names: Iterable[str],
    operation: Callable[[str], Result],
    operation_name: str,
) -> dict[str, Result]:
    """Run an operation on each table concurrently, wrapping failures in a `TableProcessingError` naming the table."""

    def process_table(name: str) -> Result:
        try:
            return operation(name)
        except Exception as error:
            raise TableProcessingError(
                f"Cannot {operation_name} table {name}: {error}"
            ) from error

    return run_concurrently(
        spark, {name: partial(process_table, name) for name in names}
    )
