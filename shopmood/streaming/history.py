"""Append-only change log of the source rows for an incrementally maintained master table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, max_by

from shopmood.features.customers import CUSTOMER_KEY
from shopmood.features.keys import DIMENSION_JOINS
from shopmood.features.weighted_fact import REQUIRED_COLUMNS
from shopmood.functions.digests import DIGEST, row_digest
from shopmood.operators.cleaning import nan_to_null, normalize_text
from shopmood.operators.columns import union_by_name
from shopmood.session import write_with_counts, run_concurrently
from shopmood.sources.catalog import Catalog
from shopmood.sources.schemas import FEEDS, ORDERS, SCHEMAS
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import Materializer, scratch
from shopmood.streaming.buckets import (
    BUCKET,
    BucketCountRegistry,
    distinct_in_buckets,
    in_buckets,
)

# Origin flags for a row's ``state`` bitmask. A row is active while a source table or a current delivery contains it.
SOURCES, DELIVERED_FILES = 1, 2

# Maximum number of superseded entries to broadcast (about 10 MB of digests).
MOST_BROADCAST_ENTRIES = 500_000


class ChangeLog:
    """A change log of the rows produced by `union_feeds`, bucketed by order ID.

    An entry's ``change`` is 1 when its row becomes active and -1 when it is retracted. ``replaces`` is the version of
    the row's previous entry, if any. Three secondary indexes map customer, product and seller IDs to order IDs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._snapshots = SnapshotStore(spark, folder)
        self._buckets = BucketCountRegistry(spark, folder)

    def version(self) -> int:
        return self._snapshots.latest()

    def entries(self) -> DataFrame:
        return self._snapshots.appended(self.version(), "rows")

    def record(self, updates_df: DataFrame, origin_flag: int) -> None:
        """Append entries that set or clear ``origin_flag`` according to each row's ``held`` column. Idempotent."""
        version = self.version() + 1
        with scratch(self._spark) as keep:
            if version:
                rows, row_count, _ = write_with_counts(keep, updates_df.distinct())
                if not row_count:
                    return
                # Semi-join first so that a small batch can be broadcast and the history is scanned without a shuffle.
                matched_df = self._buckets.holding(
                    self.entries(), rows, "order_id"
                ).join(rows, DIGEST, "left_semi")
                latest_aggs = F.max("version").alias("replaces"), max_by(
                    "state", "version"
                ).alias("was")
                rows = rows.join(
                    matched_df.groupBy(DIGEST).agg(*latest_aggs), DIGEST, "left"
                ).fillna({"was": 0})
            else:
                rows, row_count = (
                    updates_df.selectExpr("*", "int(NULL) AS replaces", "0 AS was"),
                    updates_df.count(),
                )
            new_state = expr(f"if(held, was | {origin_flag}, was & ~{origin_flag})")
            changed_df = rows.withColumn("state", new_state).filter("state != was")
            entries = changed_df.withColumn(
                "change", expr("int(state > 0) - int(was > 0)")
            ).drop("was", "held")
            num_buckets = self._buckets.count_for(row_count)
            bucketed_df = (in_buckets if version else distinct_in_buckets)(
                entries, "order_id", num_buckets
            )
            appended_df = self._snapshots.append(
                version, "rows", bucketed_df, BUCKET
            ).filter(f"version = {version}")
        if not version or not appended_df.isEmpty():
            inserts = split_by_feed(appended_df.filter("change > 0"))
            index_writes = {
                key: partial(
                    self._append,
                    version,
                    f"orders_by_{key}",
                    inserts[feed][key, "order_id"],
                    key,
                    num_buckets,
                )
                for feed, key in DIMENSION_JOINS.values()
            }
            run_concurrently(self._spark, index_writes)
            self._snapshots.publish(version)

    def mirror(self, rows: DataFrame, origin_flag: int) -> None:
        """Sync the log with a full snapshot of one origin: record new rows and retract those missing from ``rows``."""
        with scratch(self._spark) as keep:
            if self.version() >= 0:
                existing_df = in_force(self.entries(), keep).filter(
                    f"(state & {origin_flag}) > 0"
                )
                combined_df = rows.union(
                    existing_df.withColumn("held", lit(False)).select(rows.columns)
                )
                flags = F.max("held").alias("held"), F.min("held").alias("is_new")
                rows = (
                    combined_df.groupBy(rows.drop("held").columns)
                    .agg(*flags)
                    .filter("is_new OR NOT held")
                    .drop("is_new")
                )
            self.record(rows, origin_flag)

    def orders_with(self, keys_df: DataFrame) -> DataFrame:
        """Return all orders that ever referenced a customer, product or seller ID in the materialized ``keys_df``."""
        (key,) = keys_df.columns
        return self._look_up(
            self._snapshots.appended(self.version(), f"orders_by_{key}"), keys_df
        ).select("order_id")

    def of_customers(
        self, orders: DataFrame, keep: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return the customers ever linked to the materialized order IDs, and the entries for all of their orders."""
        entries = self.entries()
        customers_df = keep(
            split_by_feed(self._look_up(entries, orders))[ORDERS]
            .select(CUSTOMER_KEY)
            .distinct()
        )
        return customers_df, keep(
            self._look_up(entries, keep(self.orders_with(customers_df).distinct()))
        )

    def _look_up(self, table: DataFrame, keys_df: DataFrame) -> DataFrame:
        # Materialized keys have a known size, so Spark broadcasts small sets and otherwise splits skewed partitions.
        return self._buckets.holding(table, keys_df, *keys_df.columns).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def _append(
        self, version: int, name: str, rows: DataFrame, key: str, num_buckets: int
    ) -> DataFrame:
        return self._snapshots.append(
            version, name, in_buckets(rows, key, num_buckets), BUCKET
        )


def in_force(entries: DataFrame, keep: Materializer) -> DataFrame:
    """Return each active row once, given all entries for a set of orders. Reading the result requires no shuffle."""
    replacements_df = entries.filter("replaces IS NOT NULL")
    superseded_df, row_count, _ = write_with_counts(
        keep, replacements_df.select(DIGEST, col("replaces").alias("version"))
    )
    candidates_df = entries.filter("state > 0")
    join_keys = [DIGEST, "version"]
    if row_count > MOST_BROADCAST_ENTRIES:
        return keep(candidates_df.join(superseded_df, join_keys, "left_anti"))
    return (
        candidates_df.join(broadcast(superseded_df), join_keys, "left_anti")
        if row_count
        else candidates_df
    )


def union_feeds(feeds: Catalog, *extra_columns: str) -> DataFrame:
    """Union the four batch or streaming feeds as ``held`` rows with their feed name, row digest and feature inputs."""

    def prepare_feed(feed: str) -> DataFrame:
        schema = SCHEMAS[feed]
        typed_df = nan_to_null(
            feeds[feed].select(
                *(col(field.name).cast(field.dataType) for field in schema),
                *extra_columns,
            )
        )
        rows = normalize_text(
            typed_df.select(
                *REQUIRED_COLUMNS[feed], row_digest(schema.names), *extra_columns
            )
        )
        return rows.withColumns({"feed": lit(feed), "held": lit(True)})

    return union_by_name(map(prepare_feed, FEEDS))


def split_by_feed(rows: DataFrame) -> dict[str, DataFrame]:
    return {
        feed: rows.filter(f"feed = '{feed}'").selectExpr(*REQUIRED_COLUMNS[feed])
        for feed in FEEDS
    }
