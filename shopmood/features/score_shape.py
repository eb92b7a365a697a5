"""Review score distribution statistics per customer, product or seller."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from shopmood.functions.aggregates import WEIGHT, weighted
from shopmood.operators.ordering import sum_over_partition, sum_preceding
from shopmood.operators.quantiles import ranked_quantile

# Sample standard deviation, bias-corrected skewness and bias-corrected excess kurtosis. Each maps to its minimum
# sample size and its formula in terms of the count n and the central moments.
_MOMENT_STATS = {
    "review_std": (2, "sqrt(m2 * n / (n - 1))"),
    "review_skew": (3, "m3 / (m2 * sqrt(m2)) * sqrt(n * (n - 1)) / (n - 2)"),
    "review_kurt": (
        4,
        "((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))",
    ),
}


def compute_score_stats(df: DataFrame, key: str) -> DataFrame:
    """Compute weighted ``review_score`` statistics for each key.

    The output columns are count, mean, min, max, median, std, skew and kurt, each prefixed with ``review_``. The last
    three are 0 when the score is constant.

    Rows are pre-aggregated by key and score, so each window partition has one row per distinct score regardless of
    how many reviews the key has. Central moments are computed about the exact mean.
    """
    score_counts_df = df.groupBy(key, expr("double(review_score) AS value")).agg(
        weighted.count("review_score").alias(WEIGHT)
    )
    score_window = Window.partitionBy(key).orderBy("value")
    ranked_df = score_counts_df.withColumns(
        {
            "weight_before": sum_preceding(WEIGHT, score_window),
            "weight_total": sum_over_partition(WEIGHT, score_window),
            "value_total": sum_over_partition(expr("weight * value"), score_window),
        }
    ).withColumn("d", expr("value - try_divide(value_total, weight_total)"))
    moments_df = ranked_df.groupBy(key).agg(
        expr("sum(weight) AS review_count"),
        expr("try_divide(sum(weight * value), sum(weight)) AS review_mean"),
        expr("min(value) AS review_min"),
        expr("max(value) AS review_max"),
        ranked_quantile(0.5).alias("review_median"),
        expr("double(sum(weight)) AS n"),
        expr("try_divide(sum(weight * d * d), sum(weight)) AS m2"),
        expr("try_divide(sum(weight * d * d * d), sum(weight)) AS m3"),
        expr("try_divide(sum(weight * d * d * d * d), sum(weight)) AS m4"),
    )
    return moments_df.withColumns(
        {
            name: expr(
                f"CASE WHEN n < {min_count} THEN NULL WHEN review_min = review_max THEN 0 ELSE {formula} END"
            )
            for name, (min_count, formula) in _MOMENT_STATS.items()
        }
    ).drop("n", "m2", "m3", "m4")
