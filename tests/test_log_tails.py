"""Check that tailing log files by byte offset matches a full read. All log lines are synthetic."""

import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmood.reports.logs import run_health
from shopmood.sources.folders import read_log_folder
from shopmood.sources.snapshots import SnapshotStore
from shopmood.streaming.log_tails import (
    FINGERPRINT_BYTES,
    find_position,
    tail_log_files,
    read_piece,
)
from tests.support import assert_same_rows, fail_once_on_publish


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size=-1):
        data = super().read(size)
        self.bytes_read += len(data)
        return data


@settings(deadline=None, max_examples=300)
@given(st.text("a\n\r", min_size=1, max_size=30).map(str.encode), st.integers(1, 9))
def test_each_line_is_read_exactly_once_for_any_chunk_size(content, chunk_size):
    size = len(content)
    offset = content.rfind(b"\n") + 1
    actual = {False: [], True: []}
    for start in range(0, size, chunk_size):
        # Bytes appended after the file was listed must be ignored.
        for batch in read_piece(
            io.BytesIO(content + b"later\n"),
            "log",
            size,
            offset,
            start,
            min(start + chunk_size, size),
        ):
            actual[batch["is_open"][0].as_py()] += batch["line"].to_pylist()
    assert actual == {
        False: content[:offset].splitlines(),
        True: content[offset:].splitlines(),
    }


def test_finding_resume_offset_does_not_rescan_log():
    content = b"INFO step\n" * 1_000_000
    (before,) = next(
        find_position(io.BytesIO(content), "log", len(content), 1, None, None, None)
    ).to_pylist()
    log_file = CountingFile(content + b"ERROR new\n")
    (after,) = find_position(
        log_file,
        "log",
        len(content) + 10,
        2,
        len(content),
        before["offset"],
        before["fingerprint"],
    )
    assert after["read_from"].to_pylist() == [len(content)]
    assert log_file.bytes_read < 5 * FINGERPRINT_BYTES


def test_tails_appended_rotated_truncated_and_compressed_logs(
    spark, tmp_path, monkeypatch
):
    log_dir = tmp_path / "logs"
    state_dir = f"{tmp_path}/live"

    def append(name, text):
        with (log_dir / name).open("ab") as log_file:
            log_file.write(text.encode())

    def tail_and_verify():
        """Tail the logs, assert the result matches a full read, and return each file's last read size in bytes."""
        result = tail_log_files(spark, str(log_dir), state_dir, piece_bytes=500)
        assert_same_rows(result, run_health(read_log_folder(spark, str(log_dir))))
        return dict(
            SnapshotStore(spark, state_dir)
            .read("positions")
            .selectExpr("name", "size - read_from")
            .collect()
        )

    log_dir.mkdir()
    assert tail_log_files(spark, str(log_dir), state_dir) is None
    append(
        "a.log",
        "\ufeff"
        + "".join(
            f"{('INFO', 'WARNING', 'ERROR')[n % 3]} é {n}\r\n" for n in range(200)
        )
        + "ERR",
    )
    append("b 1.log", "ERROR early\nINFO\n")
    append("cut.log", "WARNING one\nWARNING two\n")
    tail_and_verify()

    append("a.log", "OR disk\n\nINFO")
    (log_dir / "cut.log").write_text("INFO\n")
    fail_once_on_publish(monkeypatch, 1, after=False)
    with pytest.raises(ConnectionError):
        tail_log_files(spark, str(log_dir), state_dir)
    assert tail_and_verify() == {
        "a.log": len("ERROR disk\n\nINFO"),
        "b 1.log": 17,
        "cut.log": 5,
    }

    (log_dir / "b 1.log.gz").write_bytes(
        gzip.compress((log_dir / "b 1.log").read_bytes())
    )
    (log_dir / "b 1.log").write_text("INFO a new file that is already longer\n")
    append("a.log", " done\n")
    assert (
        tail_and_verify().items()
        >= {"a.log": len("INFO done\n"), "b 1.log": 39}.items()
    )
    tail_log_files(spark, str(log_dir), state_dir)
    assert SnapshotStore(spark, state_dir).latest() == 2
