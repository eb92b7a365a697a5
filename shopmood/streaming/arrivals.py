"""Open source tables as streams and process the available micro-batches."""

import logging
import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader

from shopmood.sources.catalog import find_table, read_table, table_files
from shopmood.sources.csv_files import read_export
from shopmood.sources.folders import open_drop_folder
from shopmood.sources.ledger import FileLedger
from shopmood.sources.schemas import DELIVERIES, SCHEMAS
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import (
    FileStatus,
    exists,
    list_files,
    list_names,
    escape_glob_paths,
    create_small_df,
    store,
    touch,
)

log = logging.getLogger(__name__)

# A foreachBatch callback: takes a micro-batch DataFrame and its batch ID.
ApplyBatch = Callable[[DataFrame, int], None]

# By default, Spark silently skips new files that are more than a week older than the newest file it has read.
_MAX_FILE_AGE = "36500d"

# Approximate maximum number of input bytes per table in each micro-batch.
BATCH_BYTES = 1 << 30


class SourceChangedError(RuntimeError):
    """Raised when a stream's source no longer matches its checkpoint."""


def open_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    min_batches: int = 1,
    batch_bytes: int = BATCH_BYTES,
    allow_changes: bool = False,
) -> DataFrame:
    """Open a source table as a stream for the job in ``folder``. The strategy depends only on the path type.

    A Parquet directory is streamed in place. For a CSV directory, only new files are parsed. For a plain directory of
    deliveries, both new and modified files are read. A single file cannot be read in micro-batches, so it is split
    once into at least ``min_batches`` staged files.

    A stream cannot retract rows, so a file that is rewritten or removed after being read raises an error naming it.
    Jobs that handle such changes themselves can set ``allow_changes`` to skip this check.
    """
    source = find_table(spark, data_dir, name)
    source_path = f"{data_dir}/{source.name}"
    staging_dir = f"{folder}/arrivals/{name}"
    path_type = "folder" if source.is_folder else "file"
    require_unchanged(
        spark, f"{folder}/sources/{name}/kind", f"{source.name}-{path_type}"
    )
    log.info("Following %s", source_path)
    rate_limit = (
        {"maxBytesPerTrigger": batch_bytes}
        if source.is_folder
        else {"maxFilesPerTrigger": 1}
    )
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFileAge=_MAX_FILE_AGE, **rate_limit
    )
    if source.name == DELIVERIES:
        read_files = partial(open_drop_folder, spark, source_path)
        return _stream_files(
            spark,
            list_files(spark, source_path),
            read_files,
            staging_dir,
            reader,
            again=True,
        )
    if source.name == name:
        raise ValueError(
            f"The files in {source_path} grow, so they are followed by byte offset and not as a stream"
        )

    files = check_files(spark, data_dir, name, folder, allow_changes)
    if not source.is_folder:
        if not exists(spark, f"{staging_dir}/_SUCCESS"):
            df = read_table(spark, data_dir, name)
            num_files = max(min_batches, math.ceil(source.size / batch_bytes))
            store(
                df,
                staging_dir,
                maxRecordsPerFile=str(math.ceil(df.count() / num_files)),
            )
        return reader.parquet(staging_dir)
    if source.name.endswith(".parquet"):
        return reader.parquet(source_path)
    return _stream_files(
        spark, files, partial(_read_exports, spark, data_dir, name), staging_dir, reader
    )


def open_file_ledger(spark: SparkSession, folder: str, name: str) -> FileLedger:
    """Open the ledger that tracks which files of a source table the job in ``folder`` has read."""
    return FileLedger(spark, f"{folder}/sources/{name}")


def check_files(
    spark: SparkSession, data_dir: str, name: str, folder: str, allow_changes: bool
) -> list[FileStatus]:
    """List a table's files and record new ones. Raise on modified or removed files unless ``allow_changes`` is set."""
    ledger = open_file_ledger(spark, folder, name)
    files = table_files(spark, data_dir, name)
    if not allow_changes and (changed := ledger.altered(files)):
        raise SourceChangedError(
            f"Rewritten or removed since read: {', '.join(changed)}; use a new output folder"
        )
    ledger.add_new(files)
    return files


def require_unchanged(spark: SparkSession, folder: str, source_id: str) -> None:
    """Record ``source_id`` as a marker file on the first run, and raise if it differs on a later run."""
    markers = list_names(spark, folder)
    if not markers:
        touch(spark, f"{folder}/{source_id}")
    elif source_id not in markers:
        raise SourceChangedError(
            f"{folder} began with {markers[0]} but now meets {source_id}; use a new output folder"
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires ``update`` output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines them map-side.
    There is no watermark, so late rows are never dropped and the state store retains every distinct row.
    """
    # In a streaming query, current_timestamp() is the batch timestamp. It is checkpointed, so restarts preserve it.
    df = stream_df.withColumn("_batch_time", current_timestamp())
    flagged_df = df.groupBy(*stream_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def process_available_batches(
    stream_df: DataFrame,
    folder: str,
    apply_batch: ApplyBatch,
    output_mode: str = "append",
) -> None:
    """Process all micro-batches available since the checkpoint in ``folder``. A restart may replay the last one."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    query = writer.foreachBatch(apply_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_idempotent_batch_writer(
    snapshots: SnapshotStore, write_version: ApplyBatch
) -> ApplyBatch:
    """Wrap ``write_version`` for exactly-once output, using the batch ID as the published snapshot version."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > snapshots.latest():
            write_version(batch_df, batch_id)
            snapshots.publish(batch_id)
        else:
            # Streaming state only advances when a batch is evaluated, so run published batches through a no-op sink.
            batch_df.write.format("noop").mode("append").save()

    return apply_batch


def _stream_files(
    spark: SparkSession,
    files: Sequence[FileStatus],
    read_files: Callable[[Sequence[FileStatus]], DataFrame],
    staging_dir: str,
    reader: DataStreamReader,
    again: bool = False,
) -> DataFrame:
    """Stage the rows of new files as Parquet and stream them. If ``again`` is set, also stage modified files.

    Spark's file source tracks files by name only, and cannot split a file that contains quoted line breaks.
    """
    staging = SnapshotStore(spark, staging_dir)
    seen = {file[0]: FileStatus(*file) for file in staging.read_note("files") or ()}
    version = staging.latest() + 1
    pending_files = [
        file
        for file in files
        if file.name not in seen or (again and file != seen[file.name])
    ]
    if pending_files or not version:
        staging.append(version, "rows", read_files(pending_files))
        staging.write_note(version, "files", files)
        staging.publish(version)
    return (
        reader.schema(staging.appended(version, "rows").schema)
        .parquet(f"{staging_dir}/rows")
        .drop("version")
    )


def _read_exports(
    spark: SparkSession, data_dir: str, name: str, files: Sequence[FileStatus]
) -> DataFrame:
    schema = SCHEMAS[name]
    paths = escape_glob_paths(data_dir, (file for file in files if file.size))
    return (
        read_export(spark, paths, schema).select(schema.names)
        if paths
        else create_small_df(spark, [], schema.toDDL())
    )
