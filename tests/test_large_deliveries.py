"""Check that chunked reads of deliveries match whole-file reads. All files, including corrupt ones, are synthetic."""

import gzip
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from shopmood.intake import ingest
from shopmood.intake.large_files import LargeFiles
from shopmood.plans.intake import jobs
from shopmood.plans.live.jobs import stream_file_ingest
from shopmood.sources.catalog import read_deliveries, read_table
from shopmood.sources.folders import WHOLE_FILE_BYTES_SETTING
from shopmood.sources.schemas import DELIVERIES, FEEDS, REVIEWS
from tests import marketplace, slow_ingest
from tests.support import assert_same_rows, read_rows, session_settings

CHUNKED_READ_CONF = {
    WHOLE_FILE_BYTES_SETTING: "2",
    "spark.sql.files.maxPartitionBytes": "6000",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}

HEADER = marketplace.csv_header(REVIEWS)
COMMENTS = [
    "",
    "plain",
    '"a,b"',
    '""""',
    '"""\n"""',
    '"\n"',
    '"a\r\nb"',
    '"\n\n\n"',
    f'"\n{HEADER}\n"',
    "é😀",
    "\ufeff",
]


def generate_reviews_csv(count, seed, line_endings=("\n", "\r\n", "\r", "\n\n")):
    rng = random.Random(seed)
    return "".join(
        f"r{n},{rng.choice([f'o{n}'] * 9 + [''])},{n % 5 + 1},{rng.choice(COMMENTS)},{rng.choice(COMMENTS)}"
        + rng.choice(["", ",2018-01-02,2018-01-03 10:00:00"])
        + rng.choice(line_endings)
        for n in range(count)
    )


UNQUOTED_LINES = "r,o,5,no quote in sight\n" * 60
FILES = {
    "mixed +%20[1]": (
        "ok",
        f"\ufeff{HEADER.upper()}\r\n{generate_reviews_csv(400, 1)}",
    ),
    "late_header": ("ok", "\n" * 23 + f"{HEADER}\n{generate_reviews_csv(20, 2)}r,o,5"),
    "long_header": (
        "ok",
        f'{HEADER},"' + "extra\n" * 12 + f'"\n{generate_reviews_csv(20, 3)}',
    ),
    "long_field": (
        "ok",
        f'{HEADER}\nr,o,5,"{UNQUOTED_LINES}","{UNQUOTED_LINES}"\n{generate_reviews_csv(5, 4)}',
    ),
    "carriage_returns": ("ok", f"{HEADER}\r" + generate_reviews_csv(20, 5, ["\r"])),
    "stray": ("malformed", f'{HEADER}\nr,o,5,5" disk\n{UNQUOTED_LINES}'),
    "two_strays": (
        "malformed",
        f'{HEADER}\nr,o,5,5" disk\n{UNQUOTED_LINES}r,o,5,3" disk\n',
    ),
    "after_closing": ("malformed", f'{HEADER}\nr,o,5,"{UNQUOTED_LINES}"x\n'),
    "cut_off": ("malformed", f'{HEADER}\nr,o,5,"{UNQUOTED_LINES}'),
    "wide": ("malformed", f"{HEADER}\n{UNQUOTED_LINES}1,2,3,4,5,6,7,8\n"),
    "wide_across": ("malformed", f'{HEADER}\n1,2,3,4,"{UNQUOTED_LINES}",6,7,8\n'),
    "narrow": ("missing_column", f"review_id,order_id,a,b\n{UNQUOTED_LINES}"),
    "header": ("empty", HEADER + "\n" * 20),
    "blank": ("empty", "\r\n" * 20),
    "small": ("empty", "a\n"),
    "latin": ("unreadable", f"{HEADER}\n{UNQUOTED_LINES}é\n".encode("latin-1")),
}
CONTENTS = {f"{REVIEWS}_{name}.csv": case for name, case in FILES.items()} | {
    f"{REVIEWS}.csv.gz": (
        "unreadable",
        gzip.compress(f"{HEADER}\n{UNQUOTED_LINES}".encode()),
    ),
    "other.csv": ("unknown_feed", f"{HEADER}\n{UNQUOTED_LINES}"),
}


def drop(data_dir, contents):
    (data_dir / DELIVERIES).mkdir(exist_ok=True)
    for name, content in contents.items():
        (data_dir / DELIVERIES / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return drop(
        tmp_path_factory.mktemp("large"),
        {name: content for name, (_, content) in CONTENTS.items()},
    )


def test_chunked_validation_matches_whole_file_validation(spark, data_dir):
    with session_settings(spark, CHUNKED_READ_CONF):
        report = jobs.validate_landed_files(spark, data_dir)
    assert dict(report.select("file_name", "status").collect()) == {
        name: case[0] for name, case in CONTENTS.items()
    }
    assert_same_rows(report, jobs.validate_landed_files(spark, data_dir))


def test_chunked_records_and_numbering_match_reference_parser(spark, data_dir):
    files = (
        read_table(spark, data_dir, DELIVERIES)
        .filter(col("feed") == REVIEWS)
        .toArrow()
        .to_pylist()
    )
    expected = [
        {"file_name": file["file_name"], "record_no": record_no, **record}
        for file in files
        for record_no, record in enumerate(
            slow_ingest.validate_delivery(file)[1], start=1
        )
    ]
    with session_settings(spark, CHUNKED_READ_CONF):
        records = ingest.read_feed(read_deliveries(spark, data_dir), REVIEWS)
        assert jobs.read_order_files(spark, data_dir).isEmpty()
    assert len(expected) > 400
    assert_same_rows(records, expected)


def test_large_files_are_split_and_malformed_files_are_not_reassembled(spark, data_dir):
    with session_settings(spark, CHUNKED_READ_CONF):
        large_files = LargeFiles.among(read_deliveries(spark, data_dir))
    assert (
        large_files.pieces.filter("contains(file_name, 'mixed')")
        .select("start")
        .distinct()
        .count()
        > 2
    )
    max_part_lengths = dict(
        large_files.parts.groupBy("file_name").agg(F.max(length("body"))).collect()
    )
    assert max_part_lengths[f"{REVIEWS}_mixed +%20[1].csv"] < 1000
    assert (
        not {f"{REVIEWS}_{name}.csv" for name in ("stray", "two_strays", "cut_off")}
        & max_part_lengths.keys()
    )


def test_chunked_ingest_writes_same_tables_and_quarantines_invalid_files_in_chunks(
    spark, data_dir, tmp_path
):
    with session_settings(spark, CHUNKED_READ_CONF):
        report = jobs.ingest_landed_files(spark, data_dir, f"{tmp_path}/pieces")
    assert_same_rows(
        report, jobs.ingest_landed_files(spark, data_dir, f"{tmp_path}/whole")
    )
    chunked_dir = f"{tmp_path}/pieces/ingested"
    whole_file_dir = f"{tmp_path}/whole/ingested"
    for table in (*FEEDS, "files", "quarantined_records"):
        assert_same_rows(
            read_rows(chunked_dir, table), read_rows(whole_file_dir, table)
        )
    quarantined = sorted(
        read_rows(chunked_dir, "quarantined_files"), key=lambda chunk: chunk["piece_no"]
    )
    for file in read_rows(whole_file_dir, "quarantined_files"):
        contents = [
            chunk["content"]
            for chunk in quarantined
            if chunk["delivery_id"] == file["delivery_id"]
        ]
        assert (None if contents == [None] else "".join(contents)) == file["content"]


def test_file_deleted_after_listing_is_unreadable(spark, tmp_path):
    with session_settings(spark, CHUNKED_READ_CONF):
        deliveries = read_deliveries(
            spark, drop(tmp_path, {f"{REVIEWS}.csv": f"{HEADER}\n{UNQUOTED_LINES}"})
        )
    (tmp_path / DELIVERIES / f"{REVIEWS}.csv").unlink()
    assert [
        file.status for file in ingest.build_validation_report(deliveries).collect()
    ] == ["unreadable"]


def test_streaming_ingest_replaces_small_delivery_with_large_one(spark, tmp_path):
    for version, lines in enumerate(["r,o,5\n", UNQUOTED_LINES], start=1):
        data_dir = drop(tmp_path, {f"{REVIEWS}.csv": f"{HEADER}\n{lines}"})
        os.utime(tmp_path / DELIVERIES / f"{REVIEWS}.csv", (version, version))
        with session_settings(
            spark, CHUNKED_READ_CONF | {WHOLE_FILE_BYTES_SETTING: "500"}
        ):
            (file,) = stream_file_ingest(spark, data_dir, f"{tmp_path}/out").collect()
        assert (file.deliveries, file.status, file.stored) == (
            version,
            "ok",
            lines.count("\n"),
        )
        assert (
            len(read_rows(f"{tmp_path}/out/live_files/tables", REVIEWS)) == file.stored
        )
