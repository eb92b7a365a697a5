"""A master table bucketed by customer, with missing values imputed on read.

Any customer can shift an imputation median, so storing imputed values would require a full rewrite on every change.
Instead, each version writes only the buckets with changed customers, plus small summaries for the medians and KPIs.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopmood.features.customers import CUSTOMER_KEY, get_imputable_columns
from shopmood.functions.aggregates import WEIGHT
from shopmood.operators.cleaning import fill_missing_numbers
from shopmood.operators.running_medians import RunningMedians
from shopmood.reports.kpi_moments import kpi_moments, merge_kpi_moments
from shopmood.session import write_with_counts, run_concurrently
from shopmood.sources.schemas import MASTER_SCHEMA
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import (
    COMPRESSION_OPTIONS,
    Materializer,
    list_names,
    create_small_df,
)
from shopmood.streaming.buckets import (
    BUCKET,
    compute_bucket_count,
    get_bucket_id,
    collect_bucket_ids,
    in_buckets,
)


class BucketedMaster:
    """A versioned, bucketed master table. Its ``layout`` metadata records which version last wrote each bucket."""

    def __init__(self, spark: SparkSession, snapshots: SnapshotStore):
        self._spark, self._snapshots = spark, snapshots

    def rows(self) -> DataFrame | None:
        """Return the latest published table with missing values imputed, or None if nothing has been published."""
        version = self._snapshots.latest()
        if version < 0:
            return None
        layout, median_state = (
            self._snapshots.read_note(name, version) for name in ("layout", "fills")
        )
        return fill_missing_numbers(
            self._features(dict(layout["written_by"])), median_state["medians"]
        )

    def kpis(self) -> DataFrame | None:
        """Return the KPI summary row, or None if there are no customers."""
        layout = self._snapshots.read_note("layout")
        return self._snapshots.read("kpis") if layout and layout["customers"] else None

    def replace_all(
        self, version: int, features_df: DataFrame, keep: Materializer
    ) -> None:
        """Write a full version from the unimputed features of all customers, sizing the bucket count to fit."""
        features_df, num_customers, _ = write_with_counts(keep, features_df)
        num_buckets = compute_bucket_count(self._spark, num_customers)
        tasks = {
            "buckets": partial(self._write_buckets, version, features_df, num_buckets),
            "fills": partial(
                RunningMedians.of,
                features_df,
                get_imputable_columns(features_df),
                num_customers,
            ),
        }
        bucket_versions, median_state = run_concurrently(self._spark, tasks).values()
        self._summarise(
            version,
            num_buckets,
            num_customers,
            bucket_versions,
            median_state,
            _compute_bucket_moments(features_df, num_buckets),
        )

    def replace_some(
        self,
        version: int,
        affected_df: DataFrame,
        features_df: DataFrame,
        keep: Materializer,
    ) -> None:
        """Write a version that upserts the customers in ``affected_df``, deleting those absent from ``features_df``."""
        layout = self._snapshots.read_note("layout")
        num_buckets, bucket_versions = layout["buckets"], dict(layout["written_by"])
        affected_buckets = collect_bucket_ids(affected_df, CUSTOMER_KEY, num_buckets)
        existing_df = self._features(
            {
                bucket: bucket_versions.pop(bucket)
                for bucket in affected_buckets & bucket_versions.keys()
            }
        )
        weighted_df = features_df.withColumn(WEIGHT, lit(1)).union(
            existing_df.withColumn(WEIGHT, lit(-1))
        )
        is_new = col(WEIGHT) > 0
        # Keep only affected customers: others may share an order ID with them and have incomplete features here.
        changes_df, num_changes, (num_added,) = write_with_counts(
            keep, weighted_df.join(affected_df, CUSTOMER_KEY, "left_semi"), is_new
        )
        num_customers = layout["customers"] + num_added - (num_changes - num_added)
        merged_df = existing_df.join(affected_df, CUSTOMER_KEY, "left_anti").union(
            changes_df.filter(is_new).drop(WEIGHT)
        )
        if compute_bucket_count(self._spark, num_customers) > 2 * num_buckets:
            # The table must double in size before it is rebucketed again, so the amortized cost per customer is low.
            self.replace_all(
                version, self._features(bucket_versions).union(merged_df), keep
            )
            return

        written_buckets = self._write_buckets(version, merged_df, num_buckets)
        bucket_versions |= written_buckets
        median_state = RunningMedians.load(self._snapshots, "fills")
        median_state = median_state.updated(
            changes_df, partial(self._features, bucket_versions), num_customers, keep
        )
        bucket_ids_df = create_small_df(
            self._spark, [(bucket,) for bucket in affected_buckets], f"{BUCKET} int"
        )
        unchanged_moments_df = self._snapshots.read("moments").join(
            bucket_ids_df, BUCKET, "left_anti"
        )
        moments_df = unchanged_moments_df.union(
            _compute_bucket_moments(self._features(written_buckets), num_buckets)
        )
        self._summarise(
            version,
            num_buckets,
            num_customers,
            bucket_versions,
            median_state,
            moments_df,
        )

    def _write_buckets(
        self, version: int, features_df: DataFrame, num_buckets: int
    ) -> dict[int, int]:
        folder = self._folder(version)
        writer = in_buckets(features_df, CUSTOMER_KEY, num_buckets).write.options(
            **COMPRESSION_OPTIONS
        )
        writer.parquet(folder, mode="overwrite", partitionBy=BUCKET)
        partition_specs = (
            name.partition("=") for name in list_names(self._spark, folder)
        )
        return {
            int(bucket): version
            for column, _, bucket in partition_specs
            if column == BUCKET
        }

    def _summarise(
        self,
        version: int,
        num_buckets: int,
        num_customers: int,
        bucket_versions: Mapping[int, int],
        median_state: RunningMedians,
        moments_df: DataFrame,
    ) -> None:
        def write_kpis() -> None:
            stored_moments_df = self._snapshots.write_one(
                version, "moments", moments_df
            )
            self._snapshots.write_one(
                version,
                "kpis",
                merge_kpi_moments(stored_moments_df, median_state.medians),
            )

        run_concurrently(
            self._spark,
            {
                "kpis": write_kpis,
                "fills": partial(median_state.save, self._snapshots, version, "fills"),
            },
        )
        layout = {
            "buckets": num_buckets,
            "customers": num_customers,
            "written_by": sorted(bucket_versions.items()),
        }
        self._snapshots.write_note(version, "layout", layout)

    def _features(self, bucket_versions: Mapping[int, int]) -> DataFrame:
        paths = [
            f"{self._folder(version)}/{BUCKET}={bucket}"
            for bucket, version in bucket_versions.items()
        ]
        return self._spark.read.schema(MASTER_SCHEMA).parquet(*paths)

    def _folder(self, version: int) -> str:
        return f"{self._snapshots.folder}/features/version={version}"


def _compute_bucket_moments(features_df: DataFrame, num_buckets: int) -> DataFrame:
    return kpi_moments(
        features_df.withColumn(BUCKET, get_bucket_id(CUSTOMER_KEY, num_buckets)), BUCKET
    )
