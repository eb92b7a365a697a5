"""Load, validate, profile and clean the nine source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopmood.operators.clean_store import clean_catalog, build_cleaning_report
from shopmood.operators.cleaning import (
    DEFAULT_REVIEW_DATE,
    clean_table,
    deduplicate_rows,
    repair_dates,
    with_review_calendar,
)
from shopmood.operators.columns import union_with_label, lowercase_columns
from shopmood.operators.distributions import approx_describe
from shopmood.operators.profiles import profile_columns
from shopmood.plans.inputs import resolve_output_folder
from shopmood.reports import quality
from shopmood.sources.catalog import (
    export_catalog,
    for_each_table,
    load_catalog,
    read_catalog,
    read_table,
)
from shopmood.sources.schemas import GEOLOCATION, ITEMS, PAYMENTS, PRODUCTS, REVIEWS
from shopmood.sources.storage import store


def load_source_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the nine tables as CSV, reload them all-or-nothing, and return per-column load statistics."""
    folder = f"{resolve_output_folder(spark, output_dir)}/exports"
    export_catalog(read_catalog(spark, data_dir), folder)
    tables, _ = load_catalog(spark, folder)
    report = union_with_label(
        {name: profile_columns(table) for name, table in tables.items()}
    )
    return report.select(
        "table_name", "column_name", "row_count", "null_count", "total_chars"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each source table as a quick check for truncated or duplicated exports."""
    tables = read_catalog(spark, data_dir)
    return union_with_label(
        {
            name: table.selectExpr("count(*) AS row_count")
            for name, table in tables.items()
        }
    )


def validate_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw data for empty tables, missing columns, duplicate rows and rows without an order."""
    return quality.validate_tables(read_catalog(spark, data_dir))


def source_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profile of each raw table with its size, column types and null counts."""
    tables = read_catalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)

    def write_profile(name: str) -> DataFrame:
        summary = profile_columns(lowercase_columns(tables[name])).drop("total_chars")
        return store(summary, f"{folder}/profiles/{name}.parquet")

    return union_with_label(for_each_table(spark, tables, write_profile, "profile"))


def clean_source_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write all nine tables, and return a per-column report of the changes."""
    cleaned = clean_catalog(
        read_catalog(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/cleaned",
    )
    return build_cleaning_report(cleaned)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, trim comments, parse timestamps and impute missing scores."""
    return clean_table(read_table(spark, data_dir, REVIEWS))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products and impute missing weights and sizes with exact medians."""
    return clean_table(read_table(spark, data_dir, PRODUCTS))


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean the zip code geolocation records."""
    return clean_table(read_table(spark, data_dir, GEOLOCATION))


def repair_review_dates(
    spark: SparkSession, data_dir: str, default_date: date = DEFAULT_REVIEW_DATE
) -> DataFrame:
    """Parse review dates, replace unparseable ones with ``default_date``, and add calendar columns."""
    reviews = read_table(spark, data_dir, REVIEWS).select(
        "review_id", "order_id", "review_creation_date"
    )
    repaired = repair_dates(reviews, "review_creation_date", default_date)
    return with_review_calendar(repaired).drop("review_creation_date")


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation median of each numeric source column in one pass over the deduplicated rows."""
    tables = read_catalog(
        spark, data_dir, (ITEMS, PAYMENTS, REVIEWS, PRODUCTS, GEOLOCATION)
    )
    stats = union_with_label(
        {
            name: approx_describe(deduplicate_rows(table))
            for name, table in tables.items()
        }
    )
    return stats.selectExpr(
        "table_name",
        "column_name",
        "value_count",
        "null_count",
        "median AS approx_median",
    )
