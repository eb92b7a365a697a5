"""Tests for parallel parsing, parallel line counts and chunked checksums of large files. All files are synthetic."""

import csv
import hashlib
import io
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmood.intake import deliveries
from shopmood.plans.intake import jobs
from shopmood.sources import csv_splits, file_bytes
from shopmood.sources.catalog import TableProcessingError, load_catalog, read_table
from shopmood.sources.csv_files import read_export
from shopmood.sources.schemas import DELIVERIES, SCHEMAS, SELLERS
from shopmood.sources.storage import get_file_status, list_files_recursive
from tests.marketplace import csv_header
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "900",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

# Field values that resemble records, quoting or the header, plus one that spans several input splits.
FIELDS = [
    "plain",
    " x ",
    "a,b",
    '"',
    '""\n""',
    'q"\\"',
    "a\r\nb",
    "\n\n",
    "s,1,a,b\ns,2,a,b\n",
    csv_header(SELLERS),
    "é😀",
]
LONG_FIELD = "no quote in sight\n" * 200


def generate_seller_rows(count, seed=1):
    rng = random.Random(seed)
    rows = [[f"s{number}", *rng.choices(FIELDS, k=3)] for number in range(count)]
    rows[count // 2][2] = LONG_FIELD
    return [*rows, SCHEMAS[SELLERS].names, ["\ufeffs", "1", "a", "b"]]


def as_csv(rows, line_ending="\n", **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending, **dialect).writerows(
        [SCHEMAS[SELLERS].names, *rows]
    )
    return buffer.getvalue().encode()


def test_splits_inside_quoted_fields_match_single_task_read(spark, tmp_path):
    rows = generate_seller_rows(250)
    path = tmp_path / "sellers.csv"
    path.write_bytes(as_csv(rows).removesuffix(b"\n"))
    with session_settings(spark, SMALL_SPLITS_CONF):
        df = read_export(spark, str(path), SCHEMAS[SELLERS])
        (quote_transitions,) = csv_splits._find_turns(
            csv_splits._read_lines(spark, [str(path)])
        ).values()
    assert collect_sorted_tuples(df) == sorted(map(tuple, rows))
    assert len(df.inputFiles()) > 12 and len(quote_transitions) > 4
    single_task_df = spark.read.csv(
        str(path),
        SCHEMAS[SELLERS],
        header=True,
        multiLine=True,
        escape='"',
        lineSep="\n",
    )
    assert collect_sorted_tuples(df) == collect_sorted_tuples(single_task_df)


def test_split_boundaries_are_stable_when_executors_are_added_between_passes(
    spark, tmp_path, monkeypatch
):
    original_find = csv_splits._find_turns
    rows = generate_seller_rows(250)
    conf_key = "spark.sql.leafNodeDefaultParallelism"

    def find_and_increase_parallelism(lines):
        quote_transitions = original_find(lines)
        spark.conf.set(conf_key, "37")
        return quote_transitions

    monkeypatch.setattr(csv_splits, "_find_turns", find_and_increase_parallelism)
    (tmp_path / "sellers.csv").write_bytes(as_csv(rows))
    with session_settings(
        spark, {"spark.sql.files.openCostInBytes": "1", conf_key: "2"}
    ):
        assert collect_sorted_tuples(
            read_table(spark, str(tmp_path), SELLERS)
        ) == sorted(map(tuple, rows))
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_reads_directory_with_mixed_lf_and_crlf_files(spark, tmp_path):
    lf_rows = generate_seller_rows(30)
    crlf_rows = generate_seller_rows(30, seed=2)
    bare_quote_row = ["s", '5" disk', "two\nlines", 'x"']
    (tmp_path / "a [1].csv").write_bytes(
        as_csv(lf_rows) + b'\ns,5" disk,"two\nlines",x"\n' * 60
    )
    (tmp_path / "b.csv").write_bytes(
        "\ufeff".encode() + as_csv(crlf_rows, "\r\n", quoting=csv.QUOTE_ALL)
    )
    (tmp_path / "c.csv").write_bytes(as_csv([]))
    with session_settings(spark, SMALL_SPLITS_CONF):
        df = read_export(spark, str(tmp_path), SCHEMAS[SELLERS])
    assert collect_sorted_tuples(df) == sorted(
        map(tuple, [*lf_rows, *crlf_rows, *[bare_quote_row] * 60])
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text('",a', max_size=6), min_size=1, max_size=8))
def test_record_boundaries_match_sequential_parser(lines):
    quote_states = csv_splits.ends_in_quotes(
        pa.array(lines, pa.binary()), np.array([False, True])
    )
    for prefix, in_quotes in zip(("", '"'), quote_states, strict=True):
        reader = csv.reader(
            f"{line}\n" for line in [prefix + lines[0], *lines[1:], "beyond"]
        )
        expected_end_lines = [reader.line_num for _ in reader][:-1]
        assert (np.flatnonzero(~in_quotes) + 1).tolist() == expected_end_lines


@pytest.mark.parametrize(
    "damage",
    [
        as_csv([]) + b's,1,a,"cut off\n',
        as_csv([]) + b"s,1,a\n",
        as_csv([]) + b"s,1,a,\xff\n",
        b"other,header\n",
    ],
    ids=["open quote", "short record", "not UTF-8", "other header"],
)
def test_error_identifies_corrupt_file_among_valid_files(spark, tmp_path, damage):
    (tmp_path / "sellers.csv").mkdir()
    (tmp_path / "sellers.csv" / "sound.csv").write_bytes(
        as_csv(generate_seller_rows(5))
    )
    (tmp_path / "sellers.csv" / "damaged.csv").write_bytes(damage)
    with pytest.raises(TableProcessingError, match="damaged.csv"):
        load_catalog(spark, str(tmp_path), [SELLERS])


def test_sizes_checksums_and_line_counts_match_whole_file_reads(spark, tmp_path):
    rng = random.Random(5)
    contents = {
        "large.csv": "".join(
            rng.choices(["\n", "\r\n", "\r", "é", "text", '"'], k=6000)
        ).encode(),
        "a+b %20[1].csv": b"a\r\n\r\nb",
        "mark.csv": "\ufeff".encode(),
        "empty.csv": b"",
        "other.CSV": b"a\nb\n",
    }
    (tmp_path / DELIVERIES).mkdir()
    for name, content in contents.items():
        (tmp_path / DELIVERIES / name).write_bytes(content)
    whole_files_df = read_table(spark, str(tmp_path), DELIVERIES)
    with session_settings(spark, SMALL_SPLITS_CONF):
        line_counts = jobs.file_line_counts(spark, str(tmp_path))
        manifest = jobs.file_manifest(spark, str(tmp_path))
        expected = {
            name: len(content.splitlines()) - 1
            for name, content in contents.items()
            if name != "other.CSV"
        }
        assert (
            dict(line_counts.collect())
            == expected
            == dict(deliveries.count_file_lines(whole_files_df).collect())
        )
    assert "binaryFile" not in get_physical_plan(line_counts)
    assert_same_rows(manifest, deliveries.file_manifest(whole_files_df))
    assert {row.file_name: row.md5 for row in manifest.collect()} == {
        name: hashlib.md5(content).hexdigest() for name, content in contents.items()
    }


def test_streaming_checksum_uses_bounded_memory(tmp_path):
    size = 40 * file_bytes.CHUNK_BYTES
    with (tmp_path / "zeros").open("w+b") as file:
        file.truncate(size)
        tracemalloc.start()
        (checksum_batch,) = file_bytes.stream_digest(file)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert checksum_batch["md5"].to_pylist() == [hashlib.md5(bytes(size)).hexdigest()]
    assert peak < 3 * file_bytes.CHUNK_BYTES


def test_spark_reader_fallback_computes_same_checksums(spark, tmp_path, monkeypatch):
    base_dir = tmp_path / "a b"
    contents = {"table/x/one": b"1", "table/y/one": b"2", "table/none": b""}
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    monkeypatch.setattr(file_bytes, "_is_reachable", lambda _: False)
    files = list_files_recursive(
        spark, str(base_dir), get_file_status(spark, f"{base_dir}/table")
    )
    checksums = file_bytes.compute_file_checksums(spark, str(base_dir), files).select(
        "name", "md5"
    )
    assert dict(checksums.collect()) == {
        name: hashlib.md5(content).hexdigest() for name, content in contents.items()
    }
