"""Test file validation and ingestion against a character-by-character reference parser."""

import hashlib
import os
import random
from datetime import datetime

import pytest

from shopmood.intake import ingest
from shopmood.plans.intake import jobs
from shopmood.sources.catalog import read_table
from shopmood.sources.schemas import (
    DELIVERIES,
    FEEDS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    RUN_LOG,
    SCHEMAS,
    TIME,
)
from tests import slow_ingest
from tests.marketplace import csv_header, make_row
from tests.support import (
    assert_same_rows,
    read_rows,
    session_settings,
    make_spark_df,
    collect_sorted_tuples,
)

BOTH_FOLDERS = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


def expected_report(files):
    latest_files = slow_ingest.get_latest_deliveries(files)
    for file in files:
        status, records = slow_ingest.validate_delivery(file)
        validation = {
            "status": status,
            "records": len(records) or None,
            "is_current": file in latest_files,
        }
        yield {
            "delivery_id": file["delivery_id"],
            "file_name": file["file_name"],
            **validation,
        }


def expected_records(files, feed):
    for file in slow_ingest.get_latest_deliveries(files):
        for record_no, record in enumerate(
            slow_ingest.validate_delivery(file)[1] if file["feed"] == feed else [],
            start=1,
        ):
            yield {"file_name": file["file_name"], "record_no": record_no, **record}


def make_deliveries(feed, contents):
    return [
        make_row(DELIVERIES, n, f"{n}.csv", feed, datetime(2018, 1, 1), content)
        for n, content in enumerate(contents)
    ]


@BOTH_FOLDERS
def test_validation_report(spark, folder):
    assert_same_rows(
        jobs.validate_landed_files(spark, folder),
        expected_report(read_rows(folder, DELIVERIES)),
    )


def test_invalid_files_get_expected_status(spark, awkward_dir):
    report = jobs.validate_landed_files(spark, awkward_dir).where(
        "is_current AND status != 'ok'"
    )
    assert dict(report.select("file_name", "status").collect()) == {
        "lost.csv": "unreadable",
        "other.CSV": "unknown_feed",
        "nameless.txt": "unknown_feed",
        "damaged.csv": "malformed",
        "stray.csv": "malformed",
        "trailing.csv": "malformed",
        "header.csv": "empty",
        "empty.csv": "empty",
        "padded.csv": "missing_column",
    }


@BOTH_FOLDERS
@pytest.mark.parametrize(
    ("job", "feed", "time_texts"),
    [
        (
            jobs.read_order_files,
            ORDERS,
            ("order_approved_at", "order_delivered_carrier_date"),
        ),
        (
            jobs.read_review_files,
            REVIEWS,
            ("review_creation_date", "review_answer_timestamp"),
        ),
    ],
)
def test_feed_records_match_reference_parser(spark, folder, job, feed, time_texts):
    expected = [
        record
        | {name: slow_ingest.parse_value(record[name], TIME) for name in time_texts}
        for record in expected_records(read_rows(folder, DELIVERIES), feed)
    ]
    assert expected
    assert_same_rows(job(spark, folder), expected)


def test_fuzzed_csv_validation_and_parsing_match_reference_parser(spark):
    # Fuzz the parser with random sequences of CSV special characters.
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r",
        "\r\n",
        "a",
        " ",
        "\\",
        ',"x,\n""y"",",',
        "NA",
    ]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(1500)]
    files = make_deliveries(
        REVIEWS, [f"{csv_header(REVIEWS)}\n{body}" for body in bodies] + bodies[:200]
    )
    deliveries_df = make_spark_df(spark, DELIVERIES, files).repartition(4)
    assert_same_rows(
        ingest.build_validation_report(deliveries_df), expected_report(files)
    )
    assert_same_rows(
        ingest.read_feed(deliveries_df, REVIEWS), expected_records(files, REVIEWS)
    )


def test_long_fields_and_files_are_not_truncated(spark):
    comment = '"a,\n' * 100_000
    escaped = comment.replace('"', '""')
    content = f'{csv_header(REVIEWS)}\nr,o,5,,"{escaped}"\n' + "r,o,4\n" * 50_000
    records = ingest.read_feed(
        make_spark_df(spark, DELIVERIES, make_deliveries(REVIEWS, [content])), REVIEWS
    )
    assert collect_sorted_tuples(
        records.selectExpr("count(*)", "max(review_comment_message)")
    ) == [(50_001, comment)]


def test_ingest_stores_and_quarantines_idempotently(spark, awkward_dir, tmp_path):
    files = read_rows(awkward_dir, DELIVERIES)
    jobs.ingest_landed_files(spark, awkward_dir, str(tmp_path))
    report = jobs.ingest_landed_files(spark, awkward_dir, str(tmp_path))

    output_dir, expected = f"{tmp_path}/ingested", []
    for feed in FEEDS:
        parsed, stored = list(
            expected_records(files, feed)
        ), slow_ingest.get_stored_records(files, feed)
        assert_same_rows(read_rows(output_dir, feed), stored)
        loaded_files = {record["file_name"] for record in parsed}
        counts = {
            "files": len(loaded_files),
            "stored": len(stored),
            "rejected": len(parsed) - len(stored),
        }
        expected += [
            {
                "feed": feed,
                "column_name": name,
                **counts,
                "null_count": sum(r[name] is None for r in stored),
            }
            for name in SCHEMAS[feed].names
        ]
    assert_same_rows(report, expected)

    statuses = {
        file["file_name"]: slow_ingest.validate_delivery(file)[0]
        for file in slow_ingest.get_latest_deliveries(files)
    }
    quarantined = {
        file["file_name"]: file["status"]
        for file in read_rows(output_dir, "quarantined_files")
    }
    assert quarantined == {
        name: status for name, status in statuses.items() if status != "ok"
    }
    rejected = [
        (record["file_name"], record["record"])
        for record in read_rows(output_dir, "quarantined_records")
    ]
    assert ("orders.csv", ",c1") in rejected


def test_landing_directory_files_are_read_as_deliveries(spark, tmp_path):
    content = f"\ufeff{csv_header(PAYMENTS)}\r\no1,1,voucher,1,2.5\r\n".encode()
    (tmp_path / DELIVERIES).mkdir()
    # Synthetic files: one valid, one with invalid UTF-8, and one that matches no feed.
    for name, data in (
        ("order_payments 1.csv", content),
        ("order_items_2.csv", b"\xff\xfe"),
        ("notes.csv", b"a\nb"),
    ):
        (tmp_path / DELIVERIES / name).write_bytes(data)
        os.utime(tmp_path / DELIVERIES / name, (1_514_764_800, 1_514_764_800))
    assert collect_sorted_tuples(
        jobs.validate_landed_files(spark, str(tmp_path)).select("file_name", "status")
    ) == [
        ("notes.csv", "unknown_feed"),
        ("order_items_2.csv", "unreadable"),
        ("order_payments 1.csv", "ok"),
    ]
    manifest = jobs.file_manifest(spark, str(tmp_path)).select(
        "file_name", "modified_at", "size_bytes", "md5"
    )
    assert collect_sorted_tuples(manifest)[-1][1:] == (
        datetime(2018, 1, 1),
        len(content),
        hashlib.md5(content).hexdigest(),
    )


def test_zero_byte_file_appears_in_all_reports(spark, tmp_path):
    (tmp_path / DELIVERIES).mkdir()
    (tmp_path / DELIVERIES / "order_items.csv").touch()
    assert jobs.validate_landed_files(spark, str(tmp_path)).first().status == "empty"
    assert jobs.file_manifest(spark, str(tmp_path)).first()[-2:] == (
        0,
        hashlib.md5().hexdigest(),
    )
    assert collect_sorted_tuples(jobs.file_line_counts(spark, str(tmp_path))) == [
        ("order_items.csv", -1)
    ]


def test_log_line_order_is_preserved_across_partitions(spark, tmp_path):
    # Synthetic log lines.
    logs = {
        "long.log": [
            f"INFO step {number}" if number % 7 else "" for number in range(500)
        ],
        "short.log": ["ERROR"],
    }
    (tmp_path / RUN_LOG).mkdir()
    for name, lines in logs.items():
        (tmp_path / RUN_LOG / name).write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        logs_pdf = (
            read_table(spark, str(tmp_path), RUN_LOG).toPandas().sort_values("line_id")
        )
    assert logs_pdf.groupby("log_name")["line"].agg(list).to_dict() == logs
