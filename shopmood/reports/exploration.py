"""Exploratory analysis report for the master table, with one output table per statistic or chart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shopmood.operators import correlations, distributions
from shopmood.operators.ordering import rank_top_n
from shopmood.operators.quantiles import QUARTILES
from shopmood.reports import satisfaction
from shopmood.reports.quality import union_with_label, rank_columns_by_nulls
from shopmood.sources.catalog import for_each_table
from shopmood.sources.schemas import SCORE
from shopmood.sources.storage import scratch, store

DELIVERY_MEASURES = ("cust_avg_delivery", "cust_late_ratio")


def preview(master: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first rows ordered by ``customer_id``, with the row number in ``position``."""
    return rank_top_n(master, ["customer_id"], num_rows, "position").selectExpr(
        "position", *master.columns
    )


def delivery_box_stats_by_score(master: DataFrame) -> DataFrame:
    """Return box plot statistics per delivery ``measure`` and unrounded ``score``."""
    box_stats = distributions.box_stats_by(master, SCORE, DELIVERY_MEASURES)
    return box_stats.withColumnsRenamed({"column_name": "measure", SCORE: "score"})


def customer_histograms(master: DataFrame, bins: int = 30) -> DataFrame:
    return distributions.histograms(master, bins).withColumnRenamed("rows", "customers")


def write_report(
    master: DataFrame, unimputed_features: DataFrame, folder: str
) -> DataFrame:
    """Write one table per section, overwriting the previous report, and return each section's row count.

    ``unimputed_features`` holds the master rows before imputation. All sections read the same columnar snapshot of
    the master table, so they stay consistent even if the table is overwritten during the run.
    """
    spark = master.sparkSession
    with scratch(spark) as snapshot:
        master = snapshot(master)
        summary_stats = distributions.describe(master)
        quartiles = summary_stats.select("column_name", *QUARTILES)
        sections = {
            "master_preview": lambda: preview(master),
            "master_null_ranking": lambda: rank_columns_by_nulls(
                unimputed_features, master
            ),
            "describe_master": lambda: summary_stats,
            "score_distribution": lambda: satisfaction.score_distribution(master),
            "box_stats": lambda: distributions.box_stats(master, quartiles),
            "target_correlations": lambda: correlations.target_correlations(
                master, SCORE
            ),
            "top_correlation_matrix": lambda: correlations.top_correlation_matrix(
                master, SCORE
            ),
            "period_satisfaction_counts": lambda: satisfaction.period_satisfaction_counts(
                master
            ),
            "monthly_score_pivot": lambda: satisfaction.monthly_score_pivot(master),
            "box_stats_by_score": lambda: delivery_box_stats_by_score(master),
            "delivery_score_density": lambda: satisfaction.delivery_score_density(
                master
            ),
            "master_histograms": lambda: customer_histograms(master),
        }

        def write_section(name: str) -> DataFrame:
            return store(sections[name](), f"{folder}/{name}.parquet").selectExpr(
                "count(*) AS row_count"
            )

        row_counts = for_each_table(spark, sections, write_section, "write")
        master_shape = {
            "master_rows": lit(master.count()).cast("bigint"),
            "master_columns": lit(len(master.columns)),
        }
    return union_with_label(row_counts, "section").withColumns(master_shape)
