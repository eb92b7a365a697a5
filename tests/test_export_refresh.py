"""Tests that refreshing from full exports matches a rebuild from the latest export."""

import csv
import hashlib
import os

import pyarrow.parquet as pq
import pytest
from shopmood.plans.inputs import master
from shopmood.sources.schemas import GEOLOCATION, ITEMS, SCHEMAS, TRANSLATIONS
from shopmood.streaming.export_refresh import ExportStore
from tests import marketplace
from tests.marketplace import make_row
from tests.support import (
    assert_same_rows,
    capture_parquet_writes,
    run_reference_query,
    write_tables,
)


def write_csv_export(folder, tables, line_terminator="\n"):
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        with (folder / f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, SCHEMAS[name].names, lineterminator=line_terminator
            )
            writer.writeheader()
            writer.writerows(rows)


def test_cleaned_table_is_written_once_with_zstd_and_imputed_on_read(
    spark, tmp_path, monkeypatch
):
    export_store = ExportStore(spark, f"{tmp_path}/output")
    written_dfs = capture_parquet_writes(monkeypatch)
    tables = marketplace.make_four_order_tables() | {GEOLOCATION: [], TRANSLATIONS: []}
    tables[ITEMS].append(make_row(ITEMS, "o3", 2, "p1", "s1", None, None, 1.0))
    export_dir = write_tables(tmp_path / "exports", tables)
    export_store.refresh(export_dir)
    assert (
        sum(df.columns[:2] == ["order_id", "order_item_id"] for df in written_dfs) == 1
    )
    file_metadata = [
        pq.read_metadata(path)
        for path in tmp_path.glob("output/version-0/*.parquet/part-*")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}
    assert_same_rows(
        export_store.facts(), run_reference_query(export_dir, "order_fact")
    )
