"""Tail a directory of growing log files by byte offset, so that each run processes only newly appended data.

For each log, the ``offset`` after its last line feed is stored along with the totals up to that point. Any remaining
bytes form an incomplete line, which is counted provisionally and reread on the next run. A ``fingerprint`` of the bytes
at the start of the file and just before the offset detects rotated, truncated or rewritten files, which are then
reprocessed from the beginning.
"""

import hashlib
import io
import logging
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from shopmood.operators.columns import union_by_name
from shopmood.reports.logs import merge_run_health, run_health
from shopmood.sources.file_bytes import create_file_metadata_df, map_files
from shopmood.sources.folders import read_log_folder
from shopmood.sources.snapshots import SnapshotStore, upsert
from shopmood.sources.storage import FileStatus, list_files, scratch, create_small_df

log = logging.getLogger(__name__)

# New data is read in chunks of this size, with one task per chunk if there are enough tasks.
LOG_CHUNK_BYTES = 1 << 24
FINGERPRINT_BYTES = 4096

# Logs compressed after rotation. They never grow, and only Spark's reader decompresses them.
_COMPRESSED_SUFFIXES = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")
_OFFSETS_SCHEMA = "name string, size long, modified_ms long, read_from long, offset long, fingerprint binary"


def tail_log_files(
    spark: SparkSession, log_dir: str, folder: str, piece_bytes: int = LOG_CHUNK_BYTES
) -> DataFrame | None:
    """Update the `run_health` report in ``folder`` from ``log_dir`` and return it, or None if there is none yet.

    A line's ID is its line number within its file. Totals for deleted logs are retained. Offsets and totals are
    published atomically, so an interrupted run can safely be retried.
    """
    snapshots = SnapshotStore(spark, folder)
    files = list_files(spark, log_dir)
    version = snapshots.latest() + 1
    checkpoint_df = (
        snapshots.read("positions")
        if version
        else create_small_df(spark, [], _OFFSETS_SCHEMA)
    )
    seen_files = set(checkpoint_df.select("name", "size", "modified_ms").collect())
    changed_files = [file for file in files if file[:3] not in seen_files]
    if not changed_files:
        return snapshots.read("run_health")

    log.info("Reading on in %d of %d logs", len(changed_files), len(files))
    with scratch(spark) as keep:
        previous_offsets_df = checkpoint_df.selectExpr(
            "name", "size AS earlier_size", "offset", "fingerprint"
        )
        requests_df = create_file_metadata_df(spark, changed_files).join(
            previous_offsets_df, "name", "left"
        )
        offsets_df = keep(
            map_files(
                requests_df, log_dir, changed_files, find_position, _OFFSETS_SCHEMA
            )
        )
        summaries = _summarise_new_chunks(
            offsets_df, log_dir, changed_files, piece_bytes
        )
        if version:
            start_offsets_df = offsets_df.selectExpr("name AS log_name", "read_from")
            previous_totals_df = snapshots.read("totals").join(
                start_offsets_df, "log_name", "left"
            )
            retained_df = previous_totals_df.filter(
                "read_from IS NULL OR (read_from > 0 AND NOT is_open)"
            )
            summaries.append(retained_df.withColumn("start", lit(-1)))
        totals_df = snapshots.write_one(
            version,
            "totals",
            merge_run_health(union_by_name(summaries), "start", "is_open"),
        )
        offsets_df = upsert(checkpoint_df, offsets_df, "name")
        snapshots.write(
            version,
            {
                "positions": offsets_df,
                "run_health": merge_run_health(totals_df, "is_open"),
            },
        )
    snapshots.publish(version)
    return snapshots.read("run_health")


def find_position(
    file: io.BufferedReader,
    name: str,
    size: int,
    modified_ms: int,
    earlier_size: int | None,
    offset: int | None,
    fingerprint: bytes | None,
) -> Iterator[pa.RecordBatch]:
    """Yield this run's start offset (``read_from``) and the next run's resume offset for a log of ``size`` bytes."""
    has_grown = (
        earlier_size is not None
        and size > earlier_size
        and _compute_fingerprint(file, offset) == fingerprint
    )
    read_from = offset if has_grown else 0
    next_offset = (
        read_from
        if name.endswith(_COMPRESSED_SUFFIXES)
        else _find_last_line_end(file, read_from, size)
    )
    position = {
        "read_from": read_from,
        "offset": next_offset,
        "fingerprint": _compute_fingerprint(file, next_offset),
    }
    yield pa.RecordBatch.from_pylist(
        [{"name": name, "size": size, "modified_ms": modified_ms, **position}]
    )


def read_piece(
    file: io.BufferedReader, name: str, size: int, offset: int, start: int, end: int
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that begin in the byte range ``[start, end)``, numbered from 1 on each side of ``offset``."""
    file.seek(max(start - 1, 0))
    line_start = start - 1 + len(file.readline(end - start + 1)) if start else 0
    chunk = file.read(end - line_start)
    if chunk and not chunk.endswith(b"\n"):
        chunk += file.readline(size - end)
    split_at = max(offset - line_start, 0)
    for is_open, part_start, part in (
        (False, line_start, chunk[:split_at]),
        (True, line_start + split_at, chunk[split_at:]),
    ):
        if lines := (
            part if part_start else part.removeprefix(b"\xef\xbb\xbf")
        ).splitlines():
            metadata = {"log_name": name, "start": start, "is_open": is_open}
            line_columns = {
                "line_id": pa.array(range(1, len(lines) + 1)),
                "line": pa.array(lines, pa.binary()),
            }
            yield pa.record_batch(
                {
                    column: pa.repeat(value, len(lines))
                    for column, value in metadata.items()
                }
                | line_columns
            )


def _summarise_new_chunks(
    offsets_df: DataFrame, log_dir: str, files: Sequence[FileStatus], piece_bytes: int
) -> list[DataFrame]:
    """Compute `run_health` for each unread chunk, grouped by chunk ``start`` and ``is_open`` (incomplete line)."""
    compressed_files = [
        file for file in files if file.name.endswith(_COMPRESSED_SUFFIXES)
    ]
    unread_df = offsets_df.filter("read_from < size").join(
        create_file_metadata_df(offsets_df.sparkSession, compressed_files),
        "name",
        "left_anti",
    )
    start_expr = f"explode(sequence(read_from, size - 1, {piece_bytes})) AS start"
    end = least(col("start") + piece_bytes, "size")
    chunks_df = unread_df.selectExpr("name", "size", "offset", start_expr).withColumn(
        "end", end
    )
    schema = "log_name string, start long, is_open boolean, line_id long, line binary"
    line_dfs = [
        map_files(chunks_df, log_dir, files, read_piece, schema).withColumn(
            "line", col("line").cast("string")
        )
    ]
    if compressed_files:
        decompressed_df = read_log_folder(
            offsets_df.sparkSession, log_dir, compressed_files
        )
        line_dfs.append(
            decompressed_df.selectExpr("*", "0L AS start", "false AS is_open")
        )
    return [run_health(df, "start", "is_open") for df in line_dfs]


def _find_last_line_end(file: io.BufferedReader, min_offset: int, end: int) -> int:
    while end > min_offset:
        start = file.seek(max(end - io.DEFAULT_BUFFER_SIZE, min_offset))
        if (newline_index := file.read(end - start).rfind(b"\n")) >= 0:
            return start + newline_index + 1
        end = start
    return min_offset


def _compute_fingerprint(file: io.BufferedReader, offset: int) -> bytes:
    digest = hashlib.sha256()
    length = min(offset, FINGERPRINT_BYTES)
    for start in (0, offset - length):
        file.seek(start)
        digest.update(file.read(length))
    return digest.digest()
