"""Merge delivered files into the master table and retract records from superseded deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shopmood.functions.digests import DIGEST
from shopmood.intake.deliveries import summarize_latest_deliveries
from shopmood.intake.ingest import (
    has_order_id,
    split_records,
    write_records,
    apply_feed_schema,
)
from shopmood.sources.schemas import FEEDS
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import Materializer, scratch
from shopmood.streaming.buckets import BUCKET, BucketCountRegistry, in_buckets
from shopmood.streaming.history import DELIVERED_FILES, union_feeds
from shopmood.streaming.master_refresh import MasterStore


def merge_deliveries(deliveries: DataFrame, master_store: MasterStore) -> DataFrame:
    """Sync the master table with the current deliveries, regardless of what was merged before.

    A record is deleted once it is in neither a current file nor the source tables. Each delivery is parsed only once.
    The ``merges`` folder stores each merge's loaded and quarantined tables, the rows of every delivery, and a manifest
    of which deliveries are active (``in_force``) and since which ``merge``. The manifest is published before the table,
    so the next run completes an interrupted merge even if more files have arrived by then.
    """
    spark = master_store.spark
    folder = f"{master_store.folder}/merges"
    merge_store = SnapshotStore(spark, folder)
    checkpoint = SnapshotStore(spark, f"{folder}/applied")
    buckets = BucketCountRegistry(spark, folder)
    with scratch(spark) as materialize:
        merge_id = _register_deliveries(deliveries, merge_store, buckets, materialize)
        manifest = merge_store.read("deliveries")
        rows = merge_store.appended(merge_id, "rows")
        pending = manifest.filter(col("merge") > checkpoint.latest())
        load_versions = [
            version for (version,) in pending.select("loaded_by").distinct().collect()
        ]
        if load_versions:
            affected = materialize(
                rows.filter(col("version").isin(load_versions)).join(
                    pending, "delivery_id", "left_semi"
                )
            )
            matching_rows = buckets.holding(rows, affected, "order_id").join(
                affected, DIGEST, "left_semi"
            )
            with_status = matching_rows.join(
                manifest.select("delivery_id", "in_force"), "delivery_id"
            )
            by_record = with_status.groupBy(
                *rows.drop("delivery_id", "version", BUCKET).columns
            )
            master_store.take_in(
                by_record.agg(F.max("in_force").alias("held")), DELIVERED_FILES
            )
    master_store.publish()
    checkpoint.publish(merge_id)
    return master_store.master()


def _register_deliveries(
    deliveries: DataFrame,
    merge_store: SnapshotStore,
    buckets: BucketCountRegistry,
    keep: Materializer,
) -> int:
    """Load any current deliveries not yet loaded, update the manifest's active flags, and return the merge ID."""
    previous_manifest = merge_store.read("deliveries")
    merge_id = merge_store.latest() + 1
    current = keep(
        summarize_latest_deliveries(deliveries).selectExpr(
            "delivery_id", "true AS is_current"
        )
    )
    new_deliveries = (
        current
        if previous_manifest is None
        else current.join(previous_manifest, "delivery_id", "left_anti")
    )
    records = keep(
        split_records(deliveries.join(new_deliveries, "delivery_id", "left_semi"), keep)
    )
    files = write_records(records, f"{merge_store.folder}/loaded-{merge_id}").files
    feeds = {
        feed: apply_feed_schema(records.filter(has_order_id()), feed, ["delivery_id"])
        for feed in FEEDS
    }
    rows = union_feeds(feeds, "delivery_id").drop("held")
    merge_store.append(
        merge_id,
        "rows",
        in_buckets(rows, "order_id", buckets.count_for(records.count())),
        BUCKET,
    )

    manifest = files.selectExpr(
        "*", f"{merge_id} AS loaded_by", "true AS in_force", f"{merge_id} AS merge"
    )
    if previous_manifest is not None:
        with_status = previous_manifest.join(current, "delivery_id", "left").fillna(
            {"is_current": False}
        )
        last_changed_merge = expr(f"if(in_force = is_current, merge, {merge_id})")
        updated = with_status.withColumns(
            {"merge": last_changed_merge, "in_force": col("is_current")}
        )
        manifest = manifest.unionByName(updated.drop("is_current"))
    merge_store.write_one(merge_id, "deliveries", manifest)
    merge_store.publish(merge_id)
    return merge_id
