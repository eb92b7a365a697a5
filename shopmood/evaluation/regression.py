"""Regression metrics that compare the ``predicted`` and ``actual`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sqrt, to_date, try_divide

from shopmood.functions.aggregates import WeightedAggregator
from shopmood.sources.storage import store

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def compute_regression_metrics(
    predictions: DataFrame, weight: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scored_rows``, ``mse`` and ``r2`` over rows with both values. R2 is null if ``actual`` is constant."""
    aggregator = WeightedAggregator(weight)
    valid_rows = predictions.dropna(subset=["actual", "predicted"])
    errors = valid_rows.withColumn(
        "squared_error", expr("(actual - predicted) * (actual - predicted)")
    )
    mse = aggregator.mean("squared_error")
    return errors.groupBy(*by).agg(
        aggregator.rows().alias("scored_rows"),
        mse.alias("mse"),
        (1 - try_divide(mse, aggregator.population_variance("actual"))).alias("r2"),
    )


def compare_daily_forecast(forecast: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute actual and predicted means per ``review_day`` with 95% confidence intervals (null for a single row)."""
    aggregator = WeightedAggregator(weight)
    aggregates = {"scored_rows": aggregator.rows()}
    for name in ("actual", "predicted"):
        mean = aggregator.mean(name)
        margin = try_divide(
            aggregator.std(name) * CONFIDENCE_Z_SCORE, sqrt(aggregator.count(name))
        )
        aggregates |= {
            f"{name}_mean": mean,
            f"{name}_low": mean - margin,
            f"{name}_high": mean + margin,
        }
    dated_rows = forecast.withColumn("review_day", to_date("review_day")).filter(
        "review_day IS NOT NULL"
    )
    return dated_rows.groupBy("review_day").agg(
        *(column.alias(name) for name, column in aggregates.items())
    )


def write_and_compare_forecast(
    forecast: DataFrame, path: str, weight: str | None = None
) -> DataFrame:
    """Write a forecast, read it back and return the result of `compare_daily_forecast`."""
    return compare_daily_forecast(store(forecast, path), weight)
