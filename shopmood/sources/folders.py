"""Read folders of raw files as the deliveries and run log tables."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    expr,
    is_valid_utf8,
    lit,
    regexp_substr,
    substring_index,
    timestamp_add,
    timestamp_millis,
    try_validate_utf8,
    unix_millis,
    xxhash64,
)

from shopmood.sources.csv_splits import read_chunks
from shopmood.sources.file_bytes import compute_file_checksums, create_file_metadata_df
from shopmood.sources.schemas import DELIVERIES, FEEDS, RUN_LOG
from shopmood.sources.storage import (
    FileStatus,
    list_files,
    escape_glob_paths,
    materialize,
    create_small_df,
)

# The folder containing a delivery's file, set only when its content was not loaded.
SOURCE_FOLDER_COLUMN = "left_in"

# Maximum size of a file read in full by one task. The session setting overrides it without affecting any records.
WHOLE_FILE_BYTES = 1 << 24
WHOLE_FILE_BYTES_SETTING = "spark.shopmood.wholeFileBytes"

# Spark returns URI-encoded file names, where a plus sign is literal and must not be decoded as a space.
_URL_DECODE_TEMPLATE = "url_decode(replace({}, '+', '%2B'))"
_FILE_NAME = _URL_DECODE_TEMPLATE.format("_metadata.file_name")


def read_drop_folder(
    spark: SparkSession, folder: str, only: Sequence[FileStatus] | None = None
) -> DataFrame:
    """Read a folder's current files, or the subset in ``only``, as deliveries. Each file is limited to 2 GB.

    The feed is inferred from the file name prefix. Content that is not valid UTF-8 is null, and timestamps are in
    UTC. The ID is a hash of the name, modification time and content, so rereading a file gives the same delivery.
    """
    non_empty_df = (
        spark.read.format("binaryFile")
        .load(_resolve_paths(folder, only))
        .select("path", "modificationTime", "content")
    )
    # Spark's readers skip zero-byte files, so add them from the folder listing.
    files = list_files(spark, folder) if only is None else only
    empty_files = [(file.name, file.modified_ms) for file in files if not file.size]
    empty_files_df = create_small_df(spark, empty_files, "path string, ms long")
    files_df = non_empty_df.union(
        empty_files_df.select("path", timestamp_millis("ms"), lit(b""))
    )
    file_name = substring_index("path", "/", -1)
    return files_df.select(
        *_build_delivery_columns(
            file_name, unix_millis("modificationTime"), F.md5("content")
        ),
        try_validate_utf8(col("content").cast("string")).alias("content"),
    )


def open_drop_folder(
    spark: SparkSession, folder: str, only: Sequence[FileStatus] | None = None
) -> DataFrame:
    """Read deliveries like `read_drop_folder`, with no file size limit.

    Large files have null content, with their source folder in ``left_in`` and their size in ``size_bytes``.
    """
    files = list_files(spark, folder) if only is None else only
    max_bytes = int(spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(WHOLE_FILE_BYTES)))
    small_files = [file for file in files if file.size <= max_bytes]
    large_files = [file for file in files if file.size > max_bytes]
    small_files_df = read_drop_folder(
        spark, folder, small_files if large_files else only
    )
    small_files_df = small_files_df.selectExpr(
        "*", f"string(NULL) AS {SOURCE_FOLDER_COLUMN}", "bigint(NULL) AS size_bytes"
    )
    if not large_files:
        return small_files_df
    delivery_columns = _build_delivery_columns(
        *map(col, ("name", "modified_ms", "md5"))
    )
    checksums_df = materialize(compute_file_checksums(spark, folder, large_files))
    return small_files_df.union(
        checksums_df.select(*delivery_columns, lit(None), lit(folder), "size")
    )


def read_file_chunks(
    spark: SparkSession, folder: str, names: Collection[str]
) -> DataFrame:
    """Run `read_chunks` on the named files that still exist in a folder, labelling each chunk with ``file_name``."""
    paths = escape_glob_paths(
        folder, (file for file in list_files(spark, folder) if file.name in names)
    )
    name_expr = _URL_DECODE_TEMPLATE.format("substring_index(file, '/', -1)")
    return read_chunks(spark, paths).selectExpr(
        f"{name_expr} AS file_name", "* EXCEPT (file)"
    )


def build_drop_folder_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest like `file_manifest` for a folder of files of any size or encoding."""
    checksums_df = compute_file_checksums(spark, folder, list_files(spark, folder))
    deliveries_df = checksums_df.select(
        *_build_delivery_columns(*map(col, ("name", "modified_ms", "md5"))),
        "size",
        "md5",
    )
    return deliveries_df.selectExpr(
        "file_name", "delivery_id", "modified_at", "size AS size_bytes", "md5"
    )


def count_drop_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines like `count_file_lines` for a folder, summing across splits. Non-UTF-8 files get a null count."""
    files = [file for file in list_files(spark, folder) if file.name.endswith(".csv")]
    lines_df = spark.read.text(escape_glob_paths(folder, files)).select(
        expr(f"{_FILE_NAME} AS name"), "value"
    )
    counts_df = lines_df.groupBy("name").agg(
        count("*").alias("lines"), every(is_valid_utf8("value")).alias("is_text")
    )
    # Spark returns no rows for a file containing only a byte-order mark.
    data_lines_expr = "if(is_text IS FALSE, NULL, coalesce(lines, bigint(size > 0)) - 1) AS data_lines"
    return (
        create_file_metadata_df(spark, files)
        .join(counts_df, "name", "left")
        .selectExpr("name AS file_name", data_lines_expr)
    )


def read_log_folder(
    spark: SparkSession, folder: str, only: Sequence[FileStatus] | None = None
) -> DataFrame:
    """Read log files, or the subset in ``only``, as lines. ``line_id`` increases within each log but may have gaps.

    Large logs are read in multiple blocks. Every line is at least one byte, so adding its row number within the block
    to the block's byte offset preserves line order without moving the whole log into one partition.
    """
    lines_df = spark.read.text(_resolve_paths(folder, only)).selectExpr(
        f"{_FILE_NAME} AS log_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line",
    )
    row_number = F.row_number().over(
        Window.partitionBy("log_name", "block_start").orderBy("read_order")
    )
    return lines_df.select(
        (col("block_start") + row_number).alias("line_id"), "log_name", "line"
    )


FOLDER_READERS = {DELIVERIES: read_drop_folder, RUN_LOG: read_log_folder}


def _build_delivery_columns(
    file_name: Column, modified_ms: Column, md5: Column
) -> list[Column]:
    return [
        xxhash64(file_name, modified_ms, md5).alias("delivery_id"),
        file_name.alias("file_name"),
        regexp_substr(file_name, lit(f"^(?:{'|'.join(FEEDS)})")).alias("feed"),
        timestamp_add(
            "MILLISECOND", modified_ms, expr("TIMESTAMP_NTZ '1970-01-01'")
        ).alias("modified_at"),
    ]


def _resolve_paths(folder: str, only: Sequence[FileStatus] | None) -> list[str]:
    return [folder] if only is None else escape_glob_paths(folder, only)
