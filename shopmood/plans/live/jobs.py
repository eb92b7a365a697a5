"""Backfill streaming tables from historical data, or update them incrementally.

The first run streams each source table in micro-batches of about ``batch_bytes``; a single-file table is split into at
least ``batches`` micro-batches. Later runs with the same ``output_dir`` read only data added to a table's folder since
the previous run. The output table does not exist until the first file arrives, so the jobs return None until then.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shopmood.plans.inputs import LIVE_MASTER, resolve_output_folder
from shopmood.sources.catalog import (
    Catalog,
    fingerprint_table_files,
    for_each_table,
    find_raw_file_folder,
    read_catalog,
    table_files,
)
from shopmood.sources.schemas import (
    DELIVERIES,
    DIMENSIONS,
    FEEDS,
    ITEMS,
    REVIEWS,
    RUN_LOG,
    SCHEMAS,
)
from shopmood.streaming.arrivals import (
    BATCH_BYTES,
    check_files,
    open_file_ledger,
    open_stream,
)
from shopmood.streaming.file_ingest import stream_deliveries
from shopmood.streaming.log_tails import tail_log_files
from shopmood.streaming.master_refresh import MasterStore, stream_feeds
from shopmood.streaming.running_totals import (
    follow_monthly_satisfaction,
    stream_run_logs,
)
from shopmood.streaming.seller_reviews import follow_seller_reviews

log = logging.getLogger(__name__)

BACKFILL_BATCHES = 3


def refresh_master_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame | None:
    """Incrementally update the master table and its KPIs as orders, items, reviews and payments arrive.

    Rows from rewritten or deleted files are retracted. Dimension tables may change between runs.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/{LIVE_MASTER}"
    dimension_fingerprint = fingerprint_table_files(spark, data_dir, DIMENSIONS)
    master_store = MasterStore(
        spark, folder, read_catalog(spark, data_dir, DIMENSIONS), dimension_fingerprint
    )
    with _open_streams(
        spark, data_dir, FEEDS, folder, batches, batch_bytes, may_change=True
    ) as streams:
        stream_feeds(streams, master_store)
    _reconcile_changed_files(master_store, data_dir)
    return master_store.master()


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame | None:
    """Ingest CSV files as they land, replacing a file's records when a newer delivery of it arrives."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_files"
    with _open_streams(
        spark, data_dir, [DELIVERIES], folder, batches, batch_bytes
    ) as streams:
        return stream_deliveries(streams[DELIVERIES], folder)


def stream_monthly_satisfaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame | None:
    """Update monthly CSAT and NPS from the review stream, handling late and redelivered reviews."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_months"
    with _open_streams(
        spark, data_dir, [REVIEWS], folder, batches, batch_bytes
    ) as streams:
        return follow_monthly_satisfaction(streams[REVIEWS], folder)


def stream_seller_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame | None:
    """Update each seller's review features from the item and review streams, regardless of arrival order."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_sellers"
    with _open_streams(
        spark, data_dir, [ITEMS, REVIEWS], folder, batches, batch_bytes
    ) as streams:
        return follow_seller_reviews(streams[ITEMS], streams[REVIEWS], folder)


def stream_log_severity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame | None:
    """Tail the run logs, tracking each run's error and warning counts and its latest error line."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_logs"
    if log_folder := find_raw_file_folder(spark, data_dir, RUN_LOG):
        return tail_log_files(spark, log_folder, folder)
    with _open_streams(
        spark, data_dir, [RUN_LOG], folder, batches, batch_bytes
    ) as streams:
        return stream_run_logs(streams[RUN_LOG], folder)


@contextmanager
def _open_streams(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    folder: str,
    batches: int,
    batch_bytes: int,
    may_change: bool = False,
) -> Iterator[Catalog]:
    def open_table_stream(name: str) -> DataFrame:
        return open_stream(
            spark, data_dir, name, folder, batches, batch_bytes, may_change
        )

    yield for_each_table(spark, names, open_table_stream, "stream")
    # Spark lists a folder slightly after the ledger does, so it may have read files the ledger has not recorded yet.
    for name in names:
        if not find_raw_file_folder(spark, data_dir, name):
            check_files(spark, data_dir, name, folder, may_change)


def _reconcile_changed_files(master_store: MasterStore, data_dir: str) -> None:
    """Resync the stored history with the source tables if any processed file was rewritten or deleted."""
    spark = master_store.spark
    listings = [
        (
            open_file_ledger(spark, master_store.folder, feed),
            table_files(spark, data_dir, feed),
        )
        for feed in FEEDS
    ]
    if changed_files := [
        name for ledger, files in listings for name in ledger.altered(files)
    ]:
        log.warning(
            "Rewritten or removed after being read, and now read again: %s",
            ", ".join(changed_files),
        )
        feeds_with_files = [
            feed for feed, (_, files) in zip(FEEDS, listings, strict=True) if files
        ]
        empty_tables = {
            feed: spark.read.schema(SCHEMAS[feed]).parquet() for feed in FEEDS
        }
        master_store.mirror(
            empty_tables | read_catalog(spark, data_dir, feeds_with_files)
        )
        master_store.publish()
        for ledger, files in listings:
            ledger.accept(files)
