"""Incrementally maintained tables match a full rebuild regardless of batching, failures and restarts."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopmood.cli import JOBS
from shopmood.models.settings import Boosting, Search
from shopmood.plans.inputs import master
from shopmood.reports.logs import run_health
from shopmood.sources.catalog import read_table
from shopmood.sources.schemas import (
    DELIVERIES,
    DIMENSIONS,
    FEEDS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    RUN_LOG,
)
from shopmood.sources.snapshots import SnapshotStore
from shopmood.streaming.arrivals import SourceChangedError, open_stream
from shopmood.streaming.master_refresh import MasterStore
from tests import marketplace, slow_ingest
from tests.marketplace import make_delivery, csv_header, make_row
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    fail_once_on_publish,
    append_table_file,
    read_rows,
    make_spark_df,
    run_reference_query,
    collect_sorted_tuples,
    write_tables,
)

TABLES = marketplace.make_edge_case_tables()
OLD_MTIME = datetime(2018, 1, 1).timestamp()
SINGLE_TREE_SEARCH = Search([Boosting(trees=1, depth=2, rate=0.1)], folds=2)


def run_in_two_parts(
    spark, monkeypatch, tmp_path, job_name, streamed_tables, fail_after
):
    """Stream the second half of the rows, inject a failure on the backdated first half, then restart the job."""
    static_tables = {
        table: rows for table, rows in TABLES.items() if table not in streamed_tables
    }
    data_dir = write_tables(tmp_path / "input", static_tables)
    output_dir = str(tmp_path / "output")
    for table in streamed_tables:
        append_table_file(
            data_dir, table, "first", TABLES[table][len(TABLES[table]) // 2 :]
        )
    JOBS[job_name](spark, data_dir, output_dir, batches=1)
    (job_dir,) = Path(output_dir).iterdir()
    for table in streamed_tables:
        os.utime(
            append_table_file(
                data_dir, table, "late", TABLES[table][: len(TABLES[table]) // 2]
            ),
            (OLD_MTIME, OLD_MTIME),
        )
    fail_once_on_publish(monkeypatch, 1, fail_after)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        JOBS[job_name](spark, data_dir, output_dir, batches=1)
    return JOBS[job_name](spark, data_dir, output_dir, batches=1), job_dir


@pytest.mark.parametrize(
    "fail_after", [False, True], ids=["lost before publishing", "lost after publishing"]
)
@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_log_severity", [RUN_LOG]),
        ("stream_monthly_satisfaction", [REVIEWS]),
        ("stream_seller_reviews", [ITEMS, REVIEWS]),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, monkeypatch, tmp_path, name, streamed, fail_after
):
    result, _ = run_in_two_parts(
        spark, monkeypatch, tmp_path, name, streamed, fail_after
    )
    assert_same_rows(result, run_reference_query(awkward_dir, name))


def test_streams_parquet_directory_without_copying(spark, awkward_dir, tmp_path):
    reviews = TABLES[REVIEWS]
    table_dir = tmp_path / "input" / f"{REVIEWS}.parquet"
    table_dir.mkdir(parents=True)
    for new_files in (
        {},
        {"a": reviews[:40], "b": reviews[30:80]},
        {"c": reviews[80:], "again": reviews[:1] * 500},
    ):
        for name, rows in new_files.items():
            pq.write_table(
                make_arrow_table(REVIEWS, rows), table_dir / f"{name}.parquet"
            )
        result = JOBS["stream_monthly_satisfaction"](
            spark, str(table_dir.parent), str(tmp_path / "output")
        )
    assert_same_rows(
        result, run_reference_query(awkward_dir, "stream_monthly_satisfaction")
    )
    assert not list((tmp_path / "output").rglob("arrivals")), "the table was copied"


def test_every_stream_starts_on_empty_directory(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input", {name: TABLES[name] for name in DIMENSIONS}
    )
    for table in (*FEEDS, DELIVERIES, RUN_LOG):
        (tmp_path / "input" / f"{table}.parquet").mkdir()
    assert [job(spark, data_dir) for name, job in JOBS.items() if "stream" in name] == [
        None
    ] * 5


def test_streams_csv_directory_in_size_limited_batches(spark, tmp_path):
    (tmp_path / f"{REVIEWS}.csv").mkdir()
    for scores in ([5], [1, 3]):
        for score in scores:
            csv_content = f"{csv_header(REVIEWS)}\nr,o,{score}.0,,,2018-01-05,\n"
            (tmp_path / f"{REVIEWS}.csv" / f"{score}.csv").write_text(csv_content)
        result = JOBS["stream_monthly_satisfaction"](
            spark, str(tmp_path), str(tmp_path), batch_bytes=1
        )
    assert result.first()[:3] == ("2018-01", 3, 3)
    assert SnapshotStore(spark, f"{tmp_path}/live_months").latest() == 2


def test_streams_new_and_appended_log_files(spark, tmp_path):
    (tmp_path / RUN_LOG).mkdir()
    # Synthetic log lines; one is only partially written when the second run starts.
    for appends in (
        {},
        {"a.log": "WARNING slow\nERR"},
        {"a.log": "OR disk\nINFO done\n", "b[1].log": "INFO\n"},
    ):
        for name, text in appends.items():
            with (tmp_path / RUN_LOG / name).open("a") as log_file:
                log_file.write(text)
        result = JOBS["stream_log_severity"](spark, str(tmp_path), str(tmp_path))
    assert_same_rows(result, run_health(read_table(spark, str(tmp_path), RUN_LOG)))
    assert collect_sorted_tuples(
        result.select("line_count", "errors", "last_error")
    ) == [(1, 0, None), (3, 1, "ERROR disk")]


def test_ingests_new_overwritten_and_empty_files_from_landing_directory(
    spark, tmp_path
):
    (tmp_path / DELIVERIES).mkdir()
    one_row_csv = f"{csv_header(PAYMENTS)}\no1,1"
    two_row_csv = f"{csv_header(PAYMENTS)}\no1,1\no2,1"
    for files in (
        {},
        {"a": one_row_csv},
        {"a": two_row_csv, "b": one_row_csv, "c": ""},
    ):
        for name, content in files.items():
            (tmp_path / DELIVERIES / f"{PAYMENTS} {name}.csv").write_text(content)
        result = JOBS["stream_file_ingest"](spark, str(tmp_path), str(tmp_path))
    assert [row[1:] for row in collect_sorted_tuples(result.drop("delivery_id"))] == [
        (2, "ok", 2),
        (1, "ok", 1),
        (1, "empty", 0),
    ]


def test_open_stream_raises_when_single_file_source_changes(spark, tmp_path):
    open_stream(
        spark,
        write_tables(tmp_path, {RUN_LOG: TABLES[RUN_LOG][:5]}),
        RUN_LOG,
        f"{tmp_path}/job",
    )
    with pytest.raises(SourceChangedError):
        open_stream(
            spark,
            write_tables(tmp_path, {RUN_LOG: TABLES[RUN_LOG]}),
            RUN_LOG,
            f"{tmp_path}/job",
        )


def test_late_arriving_older_delivery_does_not_overwrite_newer_records(
    spark, monkeypatch, tmp_path
):
    result, job_dir = run_in_two_parts(
        spark, monkeypatch, tmp_path, "stream_file_ingest", [DELIVERIES], False
    )
    assert_current_files(result, job_dir)


def test_newer_delivery_overwrites_older_records(spark, awkward_dir, tmp_path):
    result = JOBS["stream_file_ingest"](spark, awkward_dir, str(tmp_path), batches=3)
    assert_current_files(result, tmp_path / "live_files")


def test_incremental_run_rewrites_only_batch_with_superseded_file(spark, tmp_path):
    def list_output_files():
        return set((job_dir / "tables" / f"{PAYMENTS}.parquet").rglob("*.parquet"))

    data_dir = str(tmp_path / "input")
    job_dir = tmp_path / "live_files"
    for delivery_id in (1, 2):
        append_table_file(
            data_dir,
            DELIVERIES,
            delivery_id,
            [
                make_delivery(
                    delivery_id, f"{delivery_id}.csv", PAYMENTS, f"o{delivery_id},1"
                )
            ],
        )
    JOBS["stream_file_ingest"](spark, data_dir, str(tmp_path), batch_bytes=1)
    files_before = list_output_files()
    append_table_file(
        data_dir,
        DELIVERIES,
        "late",
        [make_delivery(3, "1.csv", PAYMENTS) | {"content": None}],
    )
    JOBS["stream_file_ingest"](spark, data_dir, str(tmp_path), batch_bytes=1)
    assert [
        payment["order_id"] for payment in read_rows(job_dir / "tables", PAYMENTS)
    ] == ["o2"]
    assert len({file.parent for file in files_before & list_output_files()}) == 1


def assert_current_files(result, folder):
    deliveries = TABLES[DELIVERIES]
    expected = [
        {
            "file_name": latest["file_name"],
            "deliveries": sum(
                delivery["file_name"] == latest["file_name"] for delivery in deliveries
            ),
            "delivery_id": latest["delivery_id"],
            "status": slow_ingest.validate_delivery(latest)[0],
            "stored": len(slow_ingest.get_stored_records([latest], latest["feed"])),
        }
        for latest in slow_ingest.get_latest_deliveries(deliveries)
    ]
    assert_same_rows(result, expected)
    for feed in FEEDS:
        stored_table = pq.read_table(f"{folder}/tables/{feed}.parquet").drop_columns(
            "batch"
        )
        assert_same_rows(stored_table, slow_ingest.get_stored_records(deliveries, feed))
    assert len(read_rows(f"{folder}/tables", "quarantined_files")) == sum(
        row["status"] != "ok" for row in expected
    )


def test_master_table_is_empty_until_orders_arrive(spark, tmp_path):
    master_store = MasterStore(spark, str(tmp_path), {})
    master_store.refresh(
        {
            feed: make_spark_df(spark, feed, [] if feed == ORDERS else TABLES[feed])
            for feed in FEEDS
        }
    )
    assert master_store.master().isEmpty()
    assert master_store.kpis() is None
