"""Validate, list and ingest delivered CSV files, and summarise the run logs."""

from pyspark.sql import DataFrame, SparkSession

from shopmood.intake import deliveries, ingest
from shopmood.operators.cleaning import parse_timestamps
from shopmood.plans.inputs import resolve_output_folder
from shopmood.reports.logs import severity_counts
from shopmood.sources.catalog import find_raw_file_folder, read_deliveries, read_table
from shopmood.sources.folders import count_drop_folder_lines, build_drop_folder_manifest
from shopmood.sources.schemas import DELIVERIES, ORDERS, REVIEWS, RUN_LOG
from shopmood.sources.storage import store


def validate_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each delivery's readability, structure and columns before ingestion, and write the report."""
    report = ingest.build_validation_report(read_deliveries(spark, data_dir))
    return store(
        report, f"{resolve_output_folder(spark, output_dir)}/validation_report.parquet"
    )


def ingest_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each file's latest delivery into typed feed tables, quarantine invalid ones, and return load counts."""
    latest_deliveries = deliveries.get_latest_deliveries(
        read_deliveries(spark, data_dir)
    )
    return ingest.ingest(
        latest_deliveries, f"{resolve_output_folder(spark, output_dir)}/ingested"
    ).report()


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the current, valid order files, with all five timestamp columns parsed."""
    return parse_timestamps(ingest.read_feed(read_deliveries(spark, data_dir), ORDERS))


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the current, valid review files, preserving comments verbatim."""
    return parse_timestamps(ingest.read_feed(read_deliveries(spark, data_dir), REVIEWS))


def file_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON manifest with each file's current size, timestamp and MD5 digest."""
    if folder := find_raw_file_folder(spark, data_dir, DELIVERIES):
        manifest = build_drop_folder_manifest(spark, folder)
    else:
        manifest = deliveries.file_manifest(read_table(spark, data_dir, DELIVERIES))
    path = f"{resolve_output_folder(spark, output_dir)}/manifest.json"
    # The default format would drop microseconds.
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    manifest.write.options(**json_options).json(path, mode="overwrite")
    return spark.read.options(**json_options).json(path, manifest.schema)


def file_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish new and changed files from unchanged redeliveries, to decide whether a refresh is needed."""
    return deliveries.build_file_change_history(read_deliveries(spark, data_dir))


def file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the physical lines of each CSV file, excluding the header, as a quick size check."""
    if folder := find_raw_file_folder(spark, data_dir, DELIVERIES):
        return count_drop_folder_lines(spark, folder)
    return deliveries.count_file_lines(read_table(spark, data_dir, DELIVERIES))


def log_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's log lines by severity."""
    return severity_counts(read_table(spark, data_dir, RUN_LOG))
