"""Table and file utilities for shared storage.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. A materialized table truncates the
lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopmood.session import run_concurrently

# Computes a DataFrame once and returns it in a form that is cheap to read again.
Materializer = Callable[[DataFrame], DataFrame]

# Snappy only compresses repeated sequences, so it does not shrink IDs. Zstandard does, even at its fastest level.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Intermediate tables are mostly IDs and amounts, for which dictionary encoding takes a third of the write time.
# They are read only by the job that wrote them, so they need no _SUCCESS marker either.
_TEMP_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class FileStatus(NamedTuple):
    name: str
    size: int
    modified_ms: int
    is_folder: bool


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="shopmood-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def store(
    table: DataFrame, path: str, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write a table as Parquet, overwriting any existing data, and return the written rows.

    Pass ``spark`` to read them back in that session, which decouples a micro-batch from its stream's fixed config.
    """
    table.write.options(**COMPRESSION_OPTIONS | options).parquet(path, mode="overwrite")
    return (spark or table.sparkSession).read.schema(table.schema).parquet(path)


def store_all(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    partition: str = "",
) -> dict[str, DataFrame]:
    """Write tables concurrently with `store`, each to ``<folder>/<name>.parquet`` or its ``partition`` subfolder."""
    paths = {
        name: f"{folder}/{name}.parquet/{partition}".rstrip("/") for name in tables
    }
    return run_concurrently(
        spark,
        {
            name: partial(store, tables[name], path, spark)
            for name, path in paths.items()
        },
    )


def materialize(table: DataFrame) -> DataFrame:
    """Compute a table once and persist it on shared storage until the application exits."""
    folder = make_temp_path(table.sparkSession, "table")
    materialized_df = store(table, folder, **_TEMP_WRITE_OPTIONS)
    fs, path = _resolve_filesystem(table.sparkSession, folder)
    fs.deleteOnExit(path)
    return materialized_df


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the ``with`` block exits."""
    folder = make_temp_path(spark, "scratch")
    fs, path = _resolve_filesystem(spark, folder)
    fs.mkdirs(path)
    try:
        yield lambda table: store(
            table, f"{folder}/{uuid.uuid4().hex}", spark, **_TEMP_WRITE_OPTIONS
        )
    finally:
        fs.delete(path, True)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, such as one per column or per model, without Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_filesystem(spark, location)
    return fs.exists(path)


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a path's fully qualified URI, for libraries that are unaware of Spark's default file system."""
    fs, path = _resolve_filesystem(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, path = _resolve_filesystem(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def get_file_status(spark: SparkSession, location: str) -> FileStatus | None:
    """Return the status of a file or folder, or None if it does not exist."""
    fs, path = _resolve_filesystem(spark, location)
    return _to_file_status(fs.getFileStatus(path)) if fs.exists(path) else None


def list_files(spark: SparkSession, folder: str) -> list[FileStatus]:
    """List the files in a folder, including empty ones. As in Spark, names starting with _ or . are skipped."""
    fs, path = _resolve_filesystem(spark, folder)
    return [
        file
        for file in map(_to_file_status, fs.listStatus(path))
        if not file.is_folder and file.name[0] not in "_."
    ]


def list_files_recursive(
    spark: SparkSession, folder: str, entry: FileStatus
) -> list[FileStatus]:
    """List all files under ``entry``, or the entry itself if it is a file, with paths relative to ``folder``."""
    if not entry.is_folder:
        return [entry]
    fs, path = _resolve_filesystem(spark, f"{folder}/{entry.name}")
    children = sorted(
        child
        for child in map(_to_file_status, fs.listStatus(path))
        if child.name[0] not in "_."
    )
    prefixed_children = (
        child._replace(name=f"{entry.name}/{child.name}") for child in children
    )
    return [
        file
        for child in prefixed_children
        for file in list_files_recursive(spark, folder, child)
    ]


def escape_glob_paths(folder: str, files: Iterable[FileStatus]) -> list[str]:
    """Build paths with glob characters in the file names escaped, since Spark's readers treat paths as patterns."""
    return [
        f"{folder}/" + re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.name) for file in files
    ]


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write a small JSON value, such as job progress, without running a Spark job. Overwrites any existing file."""
    fs, path = _resolve_filesystem(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(json.dumps(value).encode())


def read_json(spark: SparkSession, location: str) -> Any:
    fs, path = _resolve_filesystem(spark, location)
    with closing(fs.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _resolve_filesystem(spark, location)
    fs.create(path, False).close()


def _to_file_status(status) -> FileStatus:
    return FileStatus(
        status.getPath().getName(),
        status.getLen(),
        status.getModificationTime(),
        status.isDirectory(),
    )


def _resolve_filesystem(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
