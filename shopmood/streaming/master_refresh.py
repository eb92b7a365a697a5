"""Incremental refresh of the master table and its KPIs on source inserts, source deletes and dimension changes."""

import logging
import time
from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopmood.features.customers import customer_features, get_feature_input_columns
from shopmood.features.keys import hot_join_keys
from shopmood.features.weighted_fact import MEASURES, WeightedFact
from shopmood.functions.aggregates import WEIGHT
from shopmood.operators.columns import union_by_name
from shopmood.operators.running_medians import RunningMedians
from shopmood.session import write_with_counts, run_concurrently
from shopmood.sources.catalog import Catalog
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import Materializer, scratch
from shopmood.streaming.arrivals import process_available_batches
from shopmood.streaming.dimensions import DimensionChanges
from shopmood.streaming.history import (
    SOURCES,
    ChangeLog,
    union_feeds,
    split_by_feed,
    in_force,
)
from shopmood.streaming.master_buckets import BucketedMaster

log = logging.getLogger(__name__)

# Once this fraction of all rows is new, a full rebuild is cheaper than finding the affected customers.
REBUILD_FRACTION = 0.05
# Approximate interval between publishes of the master table while processing a backlog.
BACKLOG_INTERVAL = timedelta(minutes=15)


class MasterStore:
    """An incrementally maintained master table that always matches a full rebuild from its rows and dimensions.

    `take_in` and `mirror` write to a change log. `publish` recomputes the affected customers and replaces the table
    and its KPIs together. An incremental refresh reads only those customers' change log buckets and rewrites only
    their table buckets. The full log is scanned for nulls in a measure only when that measure's median changes.

    ``dimension_files`` is any string that changes whenever the dimensions do. It avoids reading them on every refresh.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimensions: Catalog,
        dimension_files: str | None = None,
        rebuild_fraction: float = REBUILD_FRACTION,
    ):
        self.spark = spark
        self.folder = folder
        self._dimensions = dimensions
        self._dimension_files = dimension_files
        self._rebuild_share = rebuild_fraction
        self._history = ChangeLog(spark, f"{folder}/history")
        self._results = SnapshotStore(spark, folder)
        self._table = BucketedMaster(spark, self._results)

    def version(self) -> int:
        return self._results.latest()

    def master(self) -> DataFrame | None:
        return self._table.rows()

    def kpis(self) -> DataFrame | None:
        """Return the KPI summary row, or None if there are no customers yet."""
        return self._table.kpis()

    def refresh(self, feeds: Catalog) -> None:
        """Ingest raw rows from the four feeds and publish. Idempotent: previously seen rows have no effect."""
        self.take_in(union_feeds(feeds))
        self.publish()

    def take_in(self, feed_rows: DataFrame, origin: int = SOURCES) -> None:
        """Record `union_feeds` rows in the change log. ``held`` flags whether ``origin`` still contains each row."""
        self._history.record(feed_rows, origin)

    def mirror(self, feeds: Catalog) -> None:
        """Sync the change log with a full snapshot of the four source tables, recording inserts and deletes."""
        self._history.mirror(union_feeds(feeds), SOURCES)

    def publish(self) -> None:
        """Apply any pending change log entries and dimension changes to the master table and its KPIs."""
        if self._history.version() < 0:
            return
        version = self.version() + 1
        progress = self._results.read_note("progress") or {"history": -1, "entries": 0}
        with scratch(self.spark) as materialize:
            new_entries = self._history.entries().filter(
                col("version") > progress["history"]
            )
            diff_dimensions = partial(
                DimensionChanges.since,
                self._results,
                self._dimensions,
                self._dimension_files,
                materialize,
            )
            new_count, dimensions = run_concurrently(
                self.spark, {"size": new_entries.count, "dimensions": diff_dimensions}
            ).values()
            if version and not new_count and not dimensions.changed:
                return
            entry_count = progress["entries"] + new_count
            log.info("%d of %d changes to source rows are new", new_count, entry_count)
            try_incremental = (
                version > 0 and new_count < entry_count * self._rebuild_share
            )
            if not (
                try_incremental
                and self._update(
                    version, new_entries, entry_count, dimensions, materialize
                )
            ):
                self._rebuild(version, entry_count, dimensions, materialize)
            dimensions.save(self._results, version)
        self._results.write_note(
            version,
            "progress",
            {"history": self._history.version(), "entries": entry_count},
        )
        self._results.publish(version)

    def _rebuild(
        self,
        version: int,
        entry_count: int,
        dimensions: DimensionChanges,
        keep: Materializer,
    ) -> None:
        active_rows = in_force(self._history.entries(), keep)

        def compute_and_save_medians() -> Mapping[str, float | None]:
            median_state = RunningMedians.of_repeating(
                active_rows, list(MEASURES), entry_count, keep
            )
            median_state.save(self._results, version, "measures")
            return median_state.medians

        tasks = {
            "fact": partial(_build_weighted_fact, active_rows, dimensions, keep),
            "medians": compute_and_save_medians,
        }
        fact, medians = run_concurrently(self.spark, tasks).values()
        self._table.replace_all(version, customer_features(fact.filled(medians)), keep)

    def _update(
        self,
        version: int,
        new_entries: DataFrame,
        entry_count: int,
        dimensions: DimensionChanges,
        keep: Materializer,
    ) -> bool:
        """Recompute only the affected customers. Return False without updating if too many orders are affected."""
        change_log = self._history.entries()
        previous_state = RunningMedians.load(self._results, "measures")
        changes = new_entries.withColumnRenamed("change", WEIGHT)
        median_state = previous_state.updated(
            changes, partial(in_force, change_log, keep), entry_count, keep
        )
        changed_measures = [
            name
            for name in MEASURES
            if median_state.medians[name] != previous_state.medians[name]
        ]
        affected_dfs = [
            new_entries,
            *(
                change_log.filter(f"feed = '{MEASURES[name]}' AND {name} IS NULL")
                for name in changed_measures
            ),
            *map(self._history.orders_with, dimensions.changed.values()),
        ]
        orders, order_count, _ = write_with_counts(
            keep, union_by_name(df.select("order_id") for df in affected_dfs).distinct()
        )
        if order_count >= entry_count * self._rebuild_share:
            return False
        affected_customers, customer_entries = self._history.of_customers(orders, keep)
        fact = _build_weighted_fact(in_force(customer_entries, keep), dimensions, keep)
        self._table.replace_some(
            version,
            affected_customers,
            customer_features(fact.filled(median_state.medians)),
            keep,
        )
        median_state.save(self._results, version, "measures")
        return True


def stream_feeds(
    streams: Catalog,
    master_store: MasterStore,
    publish_interval: timedelta = BACKLOG_INTERVAL,
) -> DataFrame | None:
    """Refresh and return the master table, processing the four feed streams together in each micro-batch.

    A large batch affects most buckets, so during a backlog publishing is deferred until ``publish_interval`` elapses
    or the last batch completes.
    """
    last_published_at = time.monotonic()

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        nonlocal last_published_at
        master_store.take_in(batch)
        if time.monotonic() - last_published_at >= publish_interval.total_seconds():
            master_store.publish()
            last_published_at = time.monotonic()

    process_available_batches(union_feeds(streams), master_store.folder, apply_batch)
    master_store.publish()
    return master_store.master()


def _build_weighted_fact(
    rows: DataFrame, dimensions: DimensionChanges, keep: Materializer
) -> WeightedFact:
    feeds = split_by_feed(rows)
    return WeightedFact.of(
        feeds,
        dimensions.repeated,
        hot_join_keys(feeds, cleaned=False),
        get_feature_input_columns(),
        keep,
    )
