"""Read and write the master table as CSV with a header, the format consumed by training jobs and other tools."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shopmood.session import write_with_counts
from shopmood.sources.csv_files import read_csv, write_csv
from shopmood.sources.schemas import MASTER_SCHEMA

log = logging.getLogger(__name__)

MASTER_FILE = "master_table.csv"


def write_master(master_df: DataFrame, folder: str) -> DataFrame:
    """Write the master table to a folder, overwriting any existing one, and return the written rows."""
    path = f"{folder}/{MASTER_FILE}"
    _, row_count, _ = write_with_counts(lambda df: write_csv(df, path), master_df)
    log.info(
        "Wrote the master table to %s: %d rows, %d columns",
        path,
        row_count,
        len(master_df.columns),
    )
    return read_master(master_df.sparkSession, path)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored master table. A missing path fails immediately; corrupt data fails when the rows are read."""
    return read_csv(spark, path, MASTER_SCHEMA)
