"""Test CSV I/O, catalogs, shared storage and snapshots."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from shopmood.sources import storage
from shopmood.sources.catalog import (
    TableProcessingError,
    export_catalog,
    load_catalog,
    read_catalog,
)
from shopmood.sources.csv_files import read_csv, read_export, write_csv
from shopmood.sources.schemas import PAYMENTS, REVIEWS, SCHEMAS, SELLERS
from shopmood.sources.snapshots import SnapshotStore, upsert
from shopmood.sources.storage import create_small_df
from tests.marketplace import csv_header
from tests.support import assert_same_rows, make_spark_df, collect_sorted_tuples

# Synthetic strings that CSV parsers often corrupt.
CSV_EDGE_CASES = [
    " x ",
    "a,b",
    '"',
    '""',
    'q"\\"',
    "\\",
    "a\rb",
    "a\r\nb",
    "\n",
    "#c",
    "\x00",
    "\U0001f600",
    "x" * 70_000,
]


def test_csv_round_trip_preserves_values_and_types(spark, tmp_path):
    timestamp = datetime(2017, 10, 15, 0, 30, 0, 5)
    rows = [
        (text, 0.1 + 0.2, 2**62 + 1, timestamp) for text in [*CSV_EDGE_CASES, "", "NA"]
    ] + [(None,) * 4]
    df = create_small_df(
        spark, rows, "text string, number double, count bigint, moment timestamp_ntz"
    )
    write_csv(df, str(tmp_path / "table"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "table"), df.schema), df, tolerance=0
    )


def test_catalog_round_trip_preserves_review_text(spark, tmp_path):
    rows = [
        {"review_id": text, "review_score": 4, "review_answer_timestamp": text}
        for text in CSV_EDGE_CASES
    ]
    reviews = make_spark_df(spark, REVIEWS, rows * 2 + [{}])
    export_catalog({REVIEWS: reviews}, str(tmp_path))
    tables, counts = load_catalog(spark, str(tmp_path), [REVIEWS])
    assert_same_rows(tables[REVIEWS], reviews)
    assert counts == {REVIEWS: 2 * len(CSV_EDGE_CASES) + 1}


def test_read_export_handles_bom_crlf_and_extra_column(spark, tmp_path):
    path = tmp_path / "payments.csv"
    lines = [
        '\ufeff"Payment_Value",note,ORDER_ID,payment_sequential,payment_type,payment_installments',
        '2.5,"a\r\nb", o1,1,"N/A",NULL',
        " nan ,,o2,2.0, NA,3e0",
    ]
    path.write_bytes("\r\n".join(lines).encode())
    df = read_export(spark, str(path), SCHEMAS[PAYMENTS])
    assert df.columns[:3] == ["payment_value", "note", "order_id"]
    assert collect_sorted_tuples(df) == [
        (2.5, "a\r\nb", " o1", 1, None, None),
        (None, None, "o2", 2, " NA", 3),
    ]


@pytest.mark.parametrize(
    "content",
    [None, "", "seller_id\ns1\n", f"{csv_header(SELLERS)}\ns1,1,a,b,too many\n"],
    ids=["absent", "empty", "missing column", "wide record"],
)
def test_invalid_table_fails_catalog_load_with_table_name(spark, tmp_path, content):
    (tmp_path / f"{PAYMENTS}.csv").write_text(
        f"{csv_header(PAYMENTS)}\no1,1,voucher,1,2\n"
    )
    if content is not None:
        (tmp_path / f"{SELLERS}.csv").write_text(content)
    with pytest.raises(TableProcessingError, match=f"table {SELLERS}"):
        load_catalog(spark, str(tmp_path), [PAYMENTS, SELLERS])
    assert read_catalog(spark, str(tmp_path), [PAYMENTS])[PAYMENTS].count() == 1


@pytest.mark.parametrize(
    ("record", "column"),
    [
        ('o1,1,voucher,1,"12,50"', "payment_value"),
        ("o1,1,voucher,1.5,2", "payment_installments"),
    ],
)
def test_malformed_number_fails_load_with_table_and_column_name(
    spark, tmp_path, record, column
):
    (tmp_path / f"{PAYMENTS}.csv").write_text(f"{csv_header(PAYMENTS)}\n{record}\n")
    with pytest.raises(
        TableProcessingError, match=f"(?s)table {PAYMENTS}.*Column {column}"
    ):
        load_catalog(spark, str(tmp_path), [PAYMENTS])


def test_column_type_mismatch_fails_load(spark, tmp_path):
    payments = make_spark_df(spark, PAYMENTS, [{"order_id": "o1"}])
    payments.withColumn("payment_value", payments["order_id"]).write.parquet(
        f"{tmp_path}/{PAYMENTS}.parquet"
    )
    with pytest.raises(TableProcessingError, match="payment_value"):
        load_catalog(spark, str(tmp_path), [PAYMENTS])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_removes_only_its_own_tables(spark):
    persistent_df = storage.materialize(spark.range(3))
    shared_dir = Path(storage.get_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    with storage.scratch(spark) as materialize_temp:
        assert materialize_temp(persistent_df).count() == 3
    assert set(shared_dir.iterdir()) == paths_before
    assert persistent_df.count() == 3


def test_snapshot_version_is_visible_only_after_publish(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    assert snapshots.read("totals") is None
    snapshots.write(
        0, {"totals": create_small_df(spark, [("a", 1), ("b", 2)], "key string, n int")}
    )
    snapshots.publish(0)

    changes_df = create_small_df(spark, [("b", 5), ("c", 6)], "key string, n int")
    for _attempt in range(2):
        snapshots.write(
            1, {"totals": upsert(snapshots.read("totals"), changes_df, "key")}
        )
        assert collect_sorted_tuples(snapshots.read("totals")) == [("a", 1), ("b", 2)]
    snapshots.publish(1)
    assert collect_sorted_tuples(snapshots.read("totals")) == [
        ("a", 1),
        ("b", 5),
        ("c", 6),
    ]
    with pytest.raises(ValueError, match="already published"):
        snapshots.write(1, {"totals": changes_df})
