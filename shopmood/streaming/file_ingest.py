"""Incrementally ingest CSV files. A newer delivery of a file replaces the records of an older one."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from shopmood.intake.deliveries import RECENCY_COLUMNS, get_latest_deliveries
from shopmood.intake.ingest import has_order_id, split_records, write_records
from shopmood.operators.columns import union_by_name
from shopmood.session import run_concurrently
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import list_names, scratch, touch
from shopmood.streaming.arrivals import (
    process_available_batches,
    make_idempotent_batch_writer,
)


def stream_deliveries(deliveries_df: DataFrame, folder: str) -> DataFrame | None:
    """Ingest new deliveries and return each file's delivery count, latest delivery, status and stored record count.

    Each micro-batch is parsed once and its records are appended. The file manifest tracks the latest delivery of each
    file, regardless of arrival order. Once the stream has caught up, the active records are written to ``tables`` as
    the same feed and quarantine tables that a batch load produces, partitioned by ingestion ``batch``.
    """
    snapshots = SnapshotStore(deliveries_df.sparkSession, folder)

    def write_version(batch_df: DataFrame, version: int) -> None:
        with scratch(deliveries_df.sparkSession) as keep:
            records_df = snapshots.append(
                version, "records", split_records(get_latest_deliveries(batch_df), keep)
            )
        by_delivery = records_df.filter(f"version = {version}").groupBy(
            "file_name", *RECENCY_COLUMNS, "status", "version"
        )
        stats_df = by_delivery.agg(count_if(has_order_id()).alias("stored"))
        source_dfs = [
            stats_df,
            batch_df.selectExpr("file_name", "1L AS deliveries"),
            snapshots.read("files"),
        ]
        entries_df = union_by_name(df for df in source_dfs if df is not None)
        manifest_df = entries_df.groupBy("file_name").agg(
            F.sum("deliveries").alias("deliveries"),
            F.max(struct(*RECENCY_COLUMNS, "status", "stored", "version")).alias(
                "latest"
            ),
        )
        snapshots.write_one(
            version, "files", manifest_df.select("file_name", "deliveries", "latest.*")
        )

    process_available_batches(
        deliveries_df, folder, make_idempotent_batch_writer(snapshots, write_version)
    )
    manifest_df = snapshots.read("files")
    latest_version = snapshots.latest()
    if manifest_df is None:
        return None
    _update_tables(
        snapshots.appended(latest_version, "records"),
        manifest_df,
        latest_version,
        folder,
    )
    return manifest_df.drop("modified_at", "version")


def _update_tables(
    records_df: DataFrame, manifest_df: DataFrame, latest_version: int, folder: str
) -> None:
    """Write partitions for new batches, and rewrite only the existing partitions with newly superseded files.

    A batch's active file count can only decrease, so the count is enough to detect a stale partition.
    """
    spark = records_df.sparkSession
    file_counts = dict(manifest_df.groupBy("version").count().collect())
    markers = {
        batch_id: f"batch-{batch_id}-with-{file_counts.get(batch_id, 0)}-files"
        for batch_id in range(latest_version + 1)
    }
    written = set(list_names(spark, f"{folder}/written"))

    def write_partition(batch_id: int) -> None:
        in_batch = col("version") == batch_id
        active_df = records_df.filter(in_batch).join(
            manifest_df.filter(in_batch), "delivery_id", "left_semi"
        )
        write_records(active_df, f"{folder}/tables", f"batch={batch_id}")
        touch(spark, f"{folder}/written/{markers[batch_id]}")

    run_concurrently(
        spark,
        {
            batch_id: partial(write_partition, batch_id)
            for batch_id, marker in markers.items()
            if marker not in written
        },
    )
