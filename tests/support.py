"""Shared test helpers."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shopmood.operators.joins import HOT_KEY_ROWS_SETTING
from shopmood.plans.statements import build_statement
from shopmood.sources.schemas import SCHEMAS
from shopmood.sources.snapshots import SnapshotStore

# Force small datasets through the large-scale code paths: key salting, shuffle joins and multiple range partitions.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named marketplace schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_spark_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def append_table_file(data_dir, table_name, file_stem, rows):
    """Write a Parquet file into a table's directory and return its path."""
    folder = Path(data_dir) / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), folder / f"{file_stem}.parquet")
    return folder / f"{file_stem}.parquet"


def fail_once_on_publish(monkeypatch, version, after, folder=None):
    """Simulate a single node failure just before or just after `version` is published in `folder`.

    If `folder` is omitted, match any store except a source file ledger, which is written before the first batch.
    """
    original_publish = SnapshotStore.publish

    def publish_with_failure(store, current_version):
        should_fail = current_version == version and (
            folder == store.folder if folder else "/sources/" not in store.folder
        )
        if after or not should_fail:
            original_publish(store, current_version)
        if should_fail:
            monkeypatch.setattr(SnapshotStore, "publish", original_publish)
            raise ConnectionError("made-up failure")

    monkeypatch.setattr(SnapshotStore, "publish", publish_with_failure)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def create_duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(folder) / f"{table_name}.parquet"
        if path.exists():
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{path}'")
    return connection


def run_reference_query(folder: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in `folder`."""
    return create_duckdb_views(folder).sql(build_statement(query_name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffles(df: DataFrame) -> list[str]:
    """Return the description of each shuffle Exchange in the physical plan, including columns and partitioning."""
    return [
        node for node in get_physical_plan(df).split("\n\n") if ") Exchange\n" in node
    ]


def capture_parquet_writes(monkeypatch) -> list[DataFrame]:
    """Return a list that records every DataFrame subsequently written as Parquet."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that DataFrames, Arrow tables or lists of dicts match in any row order, with floats within `tolerance`."""
    actual, expected = _as_dicts(actual), _as_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    sorted_tables = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables, strict=True):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert (
            not mismatches
        ), f"(actual, expected) differ in {mismatches} for {actual_row}"


def _as_dicts(table) -> list[dict]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def _sort_key(values: Iterable) -> list:
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in values
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
