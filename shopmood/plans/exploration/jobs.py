"""Exploratory analysis of the master table. Jobs return chart data rather than rendering plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopmood.features.customers import impute_features
from shopmood.operators import correlations, distributions
from shopmood.operators.columns import filter_names_by_keywords
from shopmood.plans.inputs import (
    master,
    resolve_output_folder,
    compute_unimputed_features,
)
from shopmood.reports import exploration
from shopmood.reports.quality import rank_columns_by_nulls
from shopmood.sources.master_file import write_master
from shopmood.sources.schemas import MASTER_SCHEMA, SCORE


def master_eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master table and all twelve EDA report sections, and return the size of each section."""
    folder = resolve_output_folder(spark, output_dir)
    features = compute_unimputed_features(spark, data_dir)
    return exploration.write_report(
        write_master(impute_features(features), folder),
        features,
        f"{folder}/exploration",
    )


def master_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the first rows of the master table in key order."""
    return exploration.preview(master(spark, data_dir), rows)


def master_null_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the master columns by null count, before and after imputation."""
    features = compute_unimputed_features(spark, data_dir)
    return rank_columns_by_nulls(features, impute_features(features))


def describe_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric master column."""
    return distributions.describe(master(spark, data_dir))


def approx_describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all unimputed customer features in one pass, with approximate quartiles."""
    return distributions.approx_describe(
        compute_unimputed_features(spark, data_dir)
    ).drop("null_count")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box-plot statistics and outlier counts for each numeric master column."""
    return distributions.box_stats(master(spark, data_dir))


def box_stats_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box-plot statistics of delivery time and late ratio, grouped by customer score level."""
    return exploration.delivery_box_stats_by_score(
        master(spark, data_dir, SCORE, *exploration.DELIVERY_MEASURES)
    )


def master_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Return an equal-width histogram of each numeric master column."""
    return exploration.customer_histograms(master(spark, data_dir), bins)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise Pearson correlations of the numeric master columns."""
    return correlations.correlation_matrix(master(spark, data_dir))


def keyword_correlations(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = correlations.SATISFACTION_KEYWORDS,
) -> DataFrame:
    """Return the correlation matrix of the master columns whose names contain a keyword."""
    columns = dict.fromkeys(
        ["customer_id", *filter_names_by_keywords(MASTER_SCHEMA.names, keywords)]
    )
    return correlations.correlation_matrix(master(spark, data_dir, *columns))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every numeric master column by its signed correlation with the customer score."""
    return correlations.target_correlations(master(spark, data_dir), SCORE)


def top_correlation_matrix(
    spark: SparkSession, data_dir: str, top: int = 15
) -> DataFrame:
    """Return the correlation matrix of the master columns most correlated with the customer score."""
    return correlations.top_correlation_matrix(master(spark, data_dir), SCORE, top)
