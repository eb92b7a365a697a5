"""Validate delivered CSV files and load their records into typed feed tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    expr,
    get,
    isnull,
    lit,
    size,
    when,
)

from shopmood.functions import csv_text
from shopmood.functions.text import null_if_missing, parse_decimal, parse_integer
from shopmood.functions.times import parse_time
from shopmood.intake.deliveries import (
    DELIVERY_COLUMNS,
    OK,
    get_latest_deliveries,
    classify_delivery,
    summarize_latest_deliveries,
)
from shopmood.intake.large_files import LargeFiles
from shopmood.operators.columns import union_with_label, union_by_name
from shopmood.operators.profiles import profile_columns
from shopmood.sources.catalog import Catalog
from shopmood.sources.folders import SOURCE_FOLDER_COLUMN
from shopmood.sources.schemas import FEEDS, INTEGER, NUMBER, SCHEMAS, TIME
from shopmood.sources.storage import Materializer, materialize, scratch, store_all

_PARSERS = {INTEGER: parse_integer, NUMBER: parse_decimal, TIME: parse_time}


def validate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Add each delivery's ``status``, its ``header`` and, if it is ``ok``, the array of its data ``records``.

    The status is the first match among ``unreadable``, ``unknown_feed``, ``malformed`` (a misplaced or unclosed
    quote, or a record with more fields than the header), ``empty``, ``missing_column`` and ``ok``.
    """
    body = col("body")
    status = classify_delivery(
        body.isNotNull(), csv_text.is_well_formed(body, size("header")), size("lines")
    )
    return (
        deliveries_df.withColumn("body", csv_text.strip_byte_order_mark(col("content")))
        .withColumns(
            {
                "header": csv_text.parse_header_names(body),
                "lines": csv_text.records(body),
            }
        )
        .withColumn("status", status)
        .withColumn(
            "records", when(col("status") == OK, expr("slice(lines, 2, size(lines))"))
        )
        .drop("body", "lines")
    )


def build_validation_report(deliveries_df: DataFrame) -> DataFrame:
    """Return each delivery's status, its data record count if valid, and whether it is the latest for its file name."""
    validated_df = validate_deliveries(
        _filter_inline_deliveries(deliveries_df)
    ).selectExpr(
        "delivery_id", "file_name", "status", "bigint(array_size(records)) AS records"
    )
    if large_files := LargeFiles.among(deliveries_df):
        validated_df = validated_df.union(
            large_files.checked.select(validated_df.columns)
        )
    latest_df = summarize_latest_deliveries(deliveries_df).select(
        "delivery_id", lit(True).alias("is_current")
    )
    return validated_df.join(latest_df, "delivery_id", "left").fillna(
        {"is_current": False}
    )


def split_records(
    deliveries_df: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Explode valid deliveries into one row per data record, with its ``record_no``, ``header`` and raw ``fields``.

    An invalid delivery produces one row with its ``content`` and no record. An invalid large file produces several
    such rows, ordered by ``piece_no``. Intermediate results for large files are materialized with ``keep``.
    """
    validated_df = validate_deliveries(_filter_inline_deliveries(deliveries_df)).select(
        *DELIVERY_COLUMNS,
        "status",
        "header",
        when(col("status") != OK, col("content")).alias("content"),
        "records",
    )
    records_df = validated_df.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (position, record)"
    ).select(
        *DELIVERY_COLUMNS,
        "status",
        when(col("status") != OK, 1).alias("piece_no"),
        "content",
        expr("position + 1L AS record_no"),
        "header",
        csv_text.split_fields(col("record")).alias("fields"),
    )
    large_files = LargeFiles.among(deliveries_df, keep)
    return records_df.unionByName(large_files.records()) if large_files else records_df


def apply_feed_schema(
    records_df: DataFrame, feed: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply a feed's schema to its rows in `split_records` output, matching columns by header name."""
    schema = SCHEMAS[feed]
    valid_df = records_df.filter((col("feed") == feed) & col("record_no").isNotNull())
    raw_df = valid_df.select(
        *keep, *(_get_field(name).alias(name) for name in schema.names)
    )
    normalized_df = raw_df.withColumns(
        {name: null_if_missing(col(name)) for name in schema.names}
    )
    return normalized_df.withColumns(
        {
            field.name: _PARSERS[field.dataType](field.name)
            for field in schema
            if field.dataType in _PARSERS
        }
    )


def has_order_id() -> Column:
    """Check whether a `split_records` row is a record with an order id, which is required to load it."""
    return null_if_missing(_get_field("order_id")).isNotNull()


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the raw records from valid files whose order id is missing."""
    rejected_df = records_df.filter(col("record_no").isNotNull() & ~has_order_id())
    return rejected_df.select(
        *DELIVERY_COLUMNS,
        "record_no",
        "header",
        array_join("fields", ",").alias("record"),
    )


def get_invalid_files(records_df: DataFrame) -> DataFrame:
    return records_df.filter(col("status") != OK).select(
        *DELIVERY_COLUMNS, "status", "piece_no", "content"
    )


def read_feed(deliveries_df: DataFrame, feed: str) -> DataFrame:
    """Return all records from a feed's latest deliveries with ``file_name`` and ``record_no``, skipping invalid files."""
    records_df = split_records(
        get_latest_deliveries(deliveries_df).filter(col("feed") == feed)
    )
    return apply_feed_schema(records_df, feed, keep=["file_name", "record_no"])


@dataclass(frozen=True)
class IngestResult:
    """The output of `ingest`: one table per feed, the status of each current file, and the rejected records."""

    feeds: Catalog
    files: DataFrame
    rejected: DataFrame

    def report(self) -> DataFrame:
        """Return counts of loaded ``files``, ``stored`` and ``rejected`` records, and nulls, per feed and column."""
        event_dfs = [
            self.files.filter(col("status") == OK).selectExpr("feed", "1 AS files"),
            self.rejected.selectExpr("feed", "1 AS rejected"),
        ]
        counts_df = (
            union_by_name(event_dfs)
            .groupBy("feed")
            .agg(F.sum("files").alias("files"), F.sum("rejected").alias("rejected"))
        )
        profiles_df = union_with_label(
            {feed: profile_columns(df) for feed, df in self.feeds.items()}, "feed"
        )
        joined_df = profiles_df.join(counts_df, "feed", "left").fillna(
            0, ["files", "rejected"]
        )
        return joined_df.selectExpr(
            "feed",
            "column_name",
            "files",
            "row_count AS stored",
            "rejected",
            "null_count",
        )


def write_records(
    records_df: DataFrame, folder: str, partition: str = ""
) -> IngestResult:
    """Write `split_records` output as one table per feed, quarantining invalid files and rejected records."""
    tables = {
        **{
            feed: apply_feed_schema(records_df.filter(has_order_id()), feed)
            for feed in FEEDS
        },
        "files": records_df.filter("coalesce(record_no, piece_no) = 1").select(
            *DELIVERY_COLUMNS, "status"
        ),
        "quarantined_files": get_invalid_files(records_df),
        "quarantined_records": get_rejected_records(records_df),
    }
    stored_tables = store_all(records_df.sparkSession, tables, folder, partition)
    return IngestResult(
        {feed: stored_tables[feed] for feed in FEEDS},
        stored_tables["files"],
        stored_tables["quarantined_records"],
    )


def ingest(deliveries_df: DataFrame, folder: str) -> IngestResult:
    """Parse each delivery once and save it with `write_records`. Tables are overwritten, so reruns are idempotent."""
    with scratch(deliveries_df.sparkSession) as keep:
        return write_records(keep(split_records(deliveries_df, keep)), folder)


def _filter_inline_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return (
        deliveries_df.filter(isnull(SOURCE_FOLDER_COLUMN))
        if SOURCE_FOLDER_COLUMN in deliveries_df.columns
        else deliveries_df
    )


def _get_field(name: str) -> Column:
    """Return the unquoted field for the first matching header name, or null if the record has too few fields."""
    return csv_text.unquote(
        get("fields", (array_position("header", name) - 1).cast("int"))
    )
