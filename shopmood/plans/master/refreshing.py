"""End-to-end scheduled refresh: merge delivered files and update the master table, KPIs, score model and forecast."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from shopmood.features.customers import CUSTOMER_KEY
from shopmood.models.score_models import train_forecast
from shopmood.models.settings import FORECAST_SEARCH, Search
from shopmood.plans.inputs import MERGED_MASTER
from shopmood.reports.satisfaction import kpi_scorecard, satisfaction_kpis
from shopmood.session import run_concurrently
from shopmood.sources.catalog import fingerprint_table_files, read_catalog
from shopmood.sources.schemas import DIMENSIONS, FEEDS
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import exists, create_small_df, store, store_all
from shopmood.streaming.master_refresh import MasterStore
from shopmood.streaming.merging import merge_deliveries

_INITIAL_CUSTOMERS_TABLE = "starting_customers.parquet"
_SUMMARY_SCHEMA = (
    "customers bigint, new_customers bigint, fact_rows bigint, total_spent double, total_paid double, csat double, "
    "nps double, train_rows bigint, test_rows bigint, future_rows bigint, forecast_actual_mean double, "
    "cv_mse double, test_mse double, test_r2 double"
)


def open_master_store(spark: SparkSession, data_dir: str, folder: str) -> MasterStore:
    """Open the master store that deliveries are merged into, initialising it from the source tables if needed.

    If any file of the four feeds has changed since the last run, the stored history is resynced with their rows. Feed
    and dimension changes take effect when the table is next published.
    """
    feed_fingerprint, dimension_fingerprint = (
        fingerprint_table_files(spark, data_dir, names) for names in (FEEDS, DIMENSIONS)
    )
    dimensions = read_catalog(spark, data_dir, DIMENSIONS)
    master_store = MasterStore(
        spark, f"{folder}/{MERGED_MASTER}", dimensions, dimension_fingerprint
    )
    sync_state = SnapshotStore(spark, f"{master_store.folder}/sources")
    if sync_state.read_note("files") != feed_fingerprint:
        # Clear the fingerprint first so an interrupted sync is retried, even if the previous files are restored.
        sync_state.publish_note("files", None)
        master_store.mirror(read_catalog(spark, data_dir, FEEDS))
        sync_state.publish_note("files", feed_fingerprint)
    initial_customers_path = f"{master_store.folder}/{_INITIAL_CUSTOMERS_TABLE}"
    if not exists(spark, f"{initial_customers_path}/_SUCCESS"):
        master_store.publish()
        store(master_store.master().select(CUSTOMER_KEY), initial_customers_path)
    return master_store


def refresh_and_retrain(
    data_dir: str,
    deliveries: DataFrame,
    folder: str,
    search_config: Search = FORECAST_SEARCH,
) -> DataFrame:
    """Sync the master table in ``folder`` with the source tables and deliveries, and rebuild all derived outputs.

    The result does not depend on earlier refreshes, so an interrupted run can safely be retried. A one-row summary is
    written last and returned; ``new_customers`` counts customers absent from the first run's source tables.
    """
    spark = deliveries.sparkSession
    master_store = open_master_store(spark, data_dir, folder)
    master = merge_deliveries(deliveries, master_store)
    kpis = satisfaction_kpis(master)
    initial_customers = spark.read.parquet(
        f"{master_store.folder}/{_INITIAL_CUSTOMERS_TABLE}"
    )
    tasks = {
        "reports": partial(
            store_all, spark, {"kpis": kpis, "scorecard": kpi_scorecard(kpis)}, folder
        ),
        "forecast": partial(train_forecast, master, folder, search_config),
        "new": master.join(initial_customers, CUSTOMER_KEY, "left_anti").count,
        "totals": master.agg(
            *map(F.sum, ("cust_total_orders", "cust_total_spent", "cust_payment_total"))
        ).first,
    }
    reports, forecast, new_customer_count, totals = run_concurrently(
        spark, tasks
    ).values()
    kpi_row = reports["kpis"].first()
    tuning_report = forecast.report
    summary_row = (
        kpi_row.customers,
        new_customer_count,
        *totals,
        kpi_row.csat,
        kpi_row.nps,
        *forecast.split_sizes.values(),
        forecast.rows.agg(avg("actual")).first()[0],
        tuning_report.cv_mse,
        tuning_report.test_mse,
        tuning_report.test_r2,
    )
    summary_df = create_small_df(spark, [summary_row], _SUMMARY_SCHEMA)
    store(summary_df, f"{folder}/refresh_summary.parquet")
    return summary_df
