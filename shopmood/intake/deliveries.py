"""Track the latest version, change history and size of files delivered to the drop folder.

A delivery is one row with ``delivery_id``, ``file_name``, ``feed``, ``modified_at`` and the full ``content``. The same
file name may be delivered multiple times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    lit,
    md5,
    octet_length,
    regexp_count,
    right,
    sha2,
    size,
    struct,
    when,
)

from shopmood.functions.scores import flag
from shopmood.operators.ordering import SortedRanges
from shopmood.sources.schemas import FEEDS, SCHEMAS

DELIVERY_COLUMNS = ("delivery_id", "file_name", "feed", "modified_at")
OK, UNREADABLE = "ok", "unreadable"

# Sort key for deliveries of the same file name; the highest value is the latest.
RECENCY_COLUMNS = ("modified_at", "delivery_id")


def classify_delivery(
    is_readable: Column, is_well_formed: Column, line_count: Column
) -> Column:
    """Return a delivery's status from its ``feed``, ``header`` and content checks. ``line_count`` includes the header."""
    required_columns = coalesce(
        *(when(col("feed") == name, lit(SCHEMAS[name].names)) for name in FEEDS)
    )
    return (
        when(~is_readable, UNREADABLE)
        .when(required_columns.isNull(), "unknown_feed")
        .when(~is_well_formed, "malformed")
        .when(line_count < 2, "empty")
        .when(size(array_except(required_columns, "header")) > 0, "missing_column")
        .otherwise(OK)
    )


def summarize_latest_deliveries(
    deliveries_df: DataFrame, **metrics: Column
) -> DataFrame:
    """Summarize the latest delivery for each file name. Metrics are computed first to avoid shuffling file content."""
    latest = F.max(
        struct(
            *RECENCY_COLUMNS, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    summary_df = (
        deliveries_df.groupBy("file_name")
        .agg(latest.alias("latest"))
        .select("file_name", "latest.*")
    )
    return summary_df.select("file_name", "delivery_id", "modified_at", *metrics)


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name."""
    return deliveries_df.join(
        summarize_latest_deliveries(deliveries_df).select("delivery_id"),
        "delivery_id",
        "left_semi",
    )


def file_manifest(deliveries_df: DataFrame) -> DataFrame:
    """Return the size in bytes, modification time and MD5 digest of each file's latest delivery."""
    return summarize_latest_deliveries(
        deliveries_df, size_bytes=_content_size_bytes(), md5=md5("content")
    )


def count_file_lines(deliveries_df: DataFrame) -> DataFrame:
    """Count physical lines in each ``.csv`` file's latest delivery, excluding the header. Quoted line breaks count too."""
    line_break_count = regexp_count("content", lit(r"\r\n?|\n")).cast("bigint")
    has_unterminated_line = flag(~right("content", lit(1)).isin("", "\r", "\n"))
    csv_files_df = deliveries_df.filter(col("file_name").endswith(".csv"))
    return summarize_latest_deliveries(
        csv_files_df, data_lines=line_break_count + has_unterminated_line - 1
    ).select("file_name", "data_lines")


def build_file_change_history(deliveries_df: DataFrame) -> DataFrame:
    """Label each delivery ``new``, ``changed`` or ``unchanged`` relative to the previous one with the same file name.

    Contents are compared by SHA-256 digest, so only a few bytes per delivery are sorted.
    """
    digests_df = deliveries_df.select(
        "file_name",
        *RECENCY_COLUMNS,
        sha2("content", 256).alias("digest"),
        _content_size_bytes().alias("size")
    )
    previous = col("previous")
    change_type = when(previous.isNull(), "new").when(
        previous.digest.eqNullSafe(col("digest")), "unchanged"
    )
    history = (
        SortedRanges.of(digests_df, RECENCY_COLUMNS, ["file_name"])
        .with_previous("digest", "size")
        .with_columns(change=change_type.otherwise("changed"), delivery=lit(1))
        .with_columns(version=flag(col("change") != "unchanged"))
        .with_running_totals("delivery", "version")
    )
    return history.rows().selectExpr(
        "delivery_id",
        "file_name",
        "delivery_before + 1 AS delivery_no",
        "change",
        "version_before + version AS content_version",
        "size - previous.size AS size_change",
    )


def _content_size_bytes() -> Column:
    return octet_length("content").cast("bigint")
