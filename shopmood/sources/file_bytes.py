"""Read files on the executors by byte range or in chunks, which Spark's built-in readers do not support."""

import hashlib
import io
import logging
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shopmood.session import add_library_to_worker_path, get_shuffle_partitions
from shopmood.sources.storage import (
    FileStatus,
    get_qualified_uri,
    escape_glob_paths,
    create_small_df,
)

log = logging.getLogger(__name__)

CHUNK_BYTES = 1 << 22

# Called with an open file, plus the request's columns as keyword arguments.
FileProcessor = Callable[..., Iterator[pa.RecordBatch]]


def create_file_metadata_df(
    spark: SparkSession, files: Sequence[FileStatus]
) -> DataFrame:
    return create_small_df(
        spark, [file[:3] for file in files], "name string, size long, modified_ms long"
    )


def map_files(
    requests_df: DataFrame,
    folder: str,
    files: Sequence[FileStatus],
    processor: FileProcessor,
    columns: str,
) -> DataFrame:
    """Distribute requests across tasks and call ``processor`` on the file in ``folder`` given by each one's ``name``.

    Files on mounted storage, HDFS or an object store are opened with PyArrow. File systems that only Hadoop supports
    fall back to Spark loading each of ``files`` in full, which is limited to 2 GB per file.
    """
    spark = requests_df.sparkSession
    folder_uri = get_qualified_uri(requests_df.sparkSession, folder)
    add_library_to_worker_path(spark)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                if "content" in request:
                    stream = pa.BufferReader(request.pop("content") or b"")
                else:
                    filesystem, path = _resolve_filesystem(folder_uri)
                    stream = filesystem.open_input_file(f"{path}/{request['name']}")
                with io.BufferedReader(stream) as file:
                    yield from processor(file, **request)

    if _is_reachable(folder_uri):
        # Unlike hash partitioning, range partitioning gives a few large files one task each and avoids empty tasks.
        return requests_df.repartitionByRange(
            get_shuffle_partitions(requests_df), *requests_df.columns
        ).mapInArrow(process_batches, columns)
    log.warning("PyArrow cannot open %s, so its files are fetched whole", folder)
    contents_df = spark.read.format("binaryFile").load(escape_glob_paths(folder, files))
    # Make each path relative to the folder by stripping as many leading segments as the folder URI has.
    name_expr = f"regexp_replace(path, '^([^/]*/+){{{len(re.findall('/+', folder_uri + '/'))}}}', '') AS name"
    return requests_df.join(
        contents_df.selectExpr(name_expr, "content"), "name", "left"
    ).mapInArrow(process_batches, columns)


def compute_file_checksums(
    spark: SparkSession, folder: str, files: Sequence[FileStatus]
) -> DataFrame:
    """Return the ``name``, ``size``, ``modified_ms`` and ``md5`` of the given files in a folder.

    MD5 cannot be parallelized, so each file is streamed through a single task with one chunk in memory at a time.
    """
    schema = "name string, size long, modified_ms long, md5 string"
    return map_files(
        create_file_metadata_df(spark, files), folder, files, stream_digest, schema
    )


def stream_digest(
    file: io.BufferedReader, **described: str | int
) -> Iterator[pa.RecordBatch]:
    digest = hashlib.md5(usedforsecurity=False)
    while chunk := file.read(CHUNK_BYTES):
        digest.update(chunk)
    yield pa.RecordBatch.from_pylist([described | {"md5": digest.hexdigest()}])


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _is_reachable(uri: str) -> bool:
    try:
        filesystem, path = _resolve_filesystem(uri)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False
