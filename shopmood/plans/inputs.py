"""Input loading and setup helpers shared across jobs."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopmood.features.behaviour import (
    BEHAVIOUR_INPUT_COLUMNS,
    DEFAULT_AS_OF,
    LABEL_INPUT_COLUMNS,
    behaviour_matrix,
    build_customer_labels,
)
from shopmood.features.customers import impute_features, stored_features
from shopmood.features.facts import clean_for_joins
from shopmood.features.order_totals import (
    TOTALS_INPUT_COLUMNS,
    compute_customer_totals,
    compute_order_totals,
)
from shopmood.features.weighted_fact import WeightedFact
from shopmood.operators.cleaning import clean_table
from shopmood.session import run_concurrently
from shopmood.sources.catalog import Catalog, has_table, read_catalog, read_table
from shopmood.sources.master_file import MASTER_FILE, read_master, write_master
from shopmood.sources.schemas import (
    CUSTOMERS,
    FACT_TABLES,
    FEEDS,
    ITEMS,
    MASTER_SCHEMA,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import get_file_status, make_temp_path, materialize
from shopmood.streaming.export_refresh import ExportStore
from shopmood.streaming.master_buckets import BucketedMaster

log = logging.getLogger(__name__)

# Raw input tables for the labels and the wider behaviour features. Duplicates in any of them cause join fan-out.
LABEL_TABLES = (ORDERS, REVIEWS, ITEMS, PRODUCTS)
BEHAVIOUR_TABLES = (*LABEL_TABLES, CUSTOMERS, PAYMENTS)

# Output subfolders for the master tables built from merged files, streams and exports.
MERGED_MASTER = "master_store"
LIVE_MASTER = "live_master"
EXPORTED_MASTER = "export_store"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    folder = output_dir or make_temp_path(spark, "output")
    log.info("Writing to %s", folder)
    return folder


def cleaned_fact(
    spark: SparkSession, data_dir: str, columns: Collection[str]
) -> WeightedFact:
    return WeightedFact.cleaned(read_catalog(spark, data_dir, FACT_TABLES), columns)


def load_cleaned_fact_with_lookups(
    spark: SparkSession,
    data_dir: str,
    columns: Collection[str],
    lookups: Mapping[str, Sequence[str] | None],
) -> tuple[WeightedFact, Catalog]:
    """Return `cleaned_fact` and the requested columns of each lookup table, cleaned concurrently."""

    def clean_lookup(name: str) -> DataFrame:
        return clean_table(read_table(spark, data_dir, name), lookups[name])

    tasks = {"fact": partial(cleaned_fact, spark, data_dir, columns)} | {
        name: partial(clean_lookup, name) for name in lookups
    }
    results = run_concurrently(spark, tasks)
    return results.pop("fact"), results


def load_raw_fact(
    spark: SparkSession,
    data_dir: str,
    columns: Collection[str],
    names: Sequence[str] = BEHAVIOUR_TABLES,
) -> WeightedFact:
    return WeightedFact.raw(read_catalog(spark, data_dir, names), columns)


def load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_customer_labels(
        load_raw_fact(spark, data_dir, LABEL_INPUT_COLUMNS, LABEL_TABLES)
    )


def load_customer_behaviour(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    return behaviour_matrix(
        load_raw_fact(spark, data_dir, BEHAVIOUR_INPUT_COLUMNS), as_of
    )


def load_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, hot_keys = clean_for_joins(
        read_catalog(spark, data_dir, FEEDS), TOTALS_INPUT_COLUMNS
    )
    return compute_customer_totals(compute_order_totals(cleaned, hot_keys))


def compute_unimputed_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Compute the requested customer features (all by default), without imputation."""
    return stored_features(
        read_catalog(spark, data_dir, FACT_TABLES), columns or MASTER_SCHEMA.names
    )


def master(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the requested master table columns (all by default).

    The columns are computed from the source tables in ``data_dir``. A folder with no orders table, such as an earlier
    job's output, must contain a batch-built or incrementally maintained master table instead. If it contains several,
    the latest is used.
    """
    if has_table(spark, data_dir, ORDERS):
        return impute_features(compute_unimputed_features(spark, data_dir, *columns))
    return _read_latest_master(spark, data_dir).select(
        *(columns or MASTER_SCHEMA.names)
    )


def load_or_build_master(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Return the full `master` table. If computed from source tables, it is written to ``folder`` and read back."""
    customers = master(spark, data_dir)
    return (
        write_master(customers, folder)
        if has_table(spark, data_dir, ORDERS)
        else customers
    )


def _read_latest_master(spark: SparkSession, folder: str) -> DataFrame:
    stores = [
        SnapshotStore(spark, f"{folder}/{name}")
        for name in (MERGED_MASTER, LIVE_MASTER, EXPORTED_MASTER)
    ]
    latest = max(stores, key=lambda store: store.published_at() or 0)
    path = f"{folder}/{MASTER_FILE}"
    file_status = get_file_status(spark, f"{path}/_SUCCESS") or get_file_status(
        spark, path
    )
    use_snapshot = (latest.published_at() or 0) > (
        file_status.modified_ms if file_status else 0
    )
    log.info(
        "There are no %s, so the master table in %s is used",
        ORDERS,
        latest.folder if use_snapshot else path,
    )
    if not use_snapshot:
        return materialize(read_master(spark, path))
    is_export_store = latest.folder.endswith(EXPORTED_MASTER)
    return (
        ExportStore(spark, latest.folder).master()
        if is_export_store
        else BucketedMaster(spark, latest).rows()
    )
