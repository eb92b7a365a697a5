"""Classify and aggregate run log lines by severity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from shopmood.operators.ordering import sum_preceding


def classify_severity(line_col: str = "line") -> Column:
    """Classify a line by its most severe log level. Names and case must match, so ``[WARN]`` and ``Error`` are ``other``."""
    text = col(line_col)
    return (
        when(text.contains("ERROR") | text.contains("CRITICAL"), "error")
        .when(text.contains("WARNING"), "warning")
        .when(text.contains("INFO"), "info")
        .otherwise("other")
    )


def severity_counts(lines: DataFrame) -> DataFrame:
    """Return the line count and first line ID per log and severity."""
    return lines.groupBy("log_name", classify_severity().alias("severity")).agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )


def run_health(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return each log's line, error and warning counts and its latest error. Supports streaming input."""
    is_error = classify_severity() == "error"
    totals = lines.groupBy("log_name", *group_cols).agg(
        count("*").alias("line_count"),
        count_if(is_error).alias("errors"),
        count_if(classify_severity() == "warning").alias("warnings"),
        F.max(when(is_error, struct("line_id", "line"))).alias("latest"),
    )
    return _with_last_error(totals)


def merge_run_health(
    chunk_stats: DataFrame, order_col: str, *group_cols: str
) -> DataFrame:
    """Merge the `run_health` results for consecutive chunks of each log. Line IDs restart at 1 in each chunk."""
    line_offset = sum_preceding(
        "line_count", Window.partitionBy("log_name", *group_cols).orderBy(order_col)
    )
    with_global_ids = chunk_stats.withColumns(
        {"line_id": line_offset + col("last_error_line_id"), "line": col("last_error")}
    )
    sums = (F.sum(name).alias(name) for name in ("line_count", "errors", "warnings"))
    latest_error = F.max(struct("line_id", "line")).alias("latest")
    return _with_last_error(
        with_global_ids.groupBy("log_name", *group_cols).agg(*sums, latest_error)
    )


def _with_last_error(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "* EXCEPT (latest)",
        "latest.line_id AS last_error_line_id",
        "latest.line AS last_error",
    )
