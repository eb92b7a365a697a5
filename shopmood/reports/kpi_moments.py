"""Compute the KPI summary from partial aggregates of the customer features, which can be refreshed per partition.

The aggregates are computed before imputation, grouping customers by null pattern and satisfaction class. Within a
group, all nulls in a column get the same fill value, so the imputed moments can be derived at merge time and a change
in the median does not invalidate any aggregate.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    isnull,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from shopmood.functions.aggregates import (
    WeightedAggregator,
    unweighted,
    clamp_correlation,
)
from shopmood.functions.scores import detractor, net_promoter, neutral, satisfied
from shopmood.operators.cleaning import fill_missing_numbers
from shopmood.reports.satisfaction import SCORE_FACTORS
from shopmood.sources.schemas import SCORE

_COLUMNS = (SCORE, *SCORE_FACTORS.values())

_weighted_by_customers = WeightedAggregator("customers")


def kpi_moments(features: DataFrame, partition_col: str) -> DataFrame:
    """Aggregate each partition into a few rows with a ``customers`` count and each column's range, mean and central moments."""
    group_key = struct(
        satisfied(SCORE), detractor(SCORE), *map(isnull, _COLUMNS)
    ).alias("cell")
    moments = [count("*").alias("customers")]
    for name in _COLUMNS:
        moments += [
            F.min(name).alias(f"{name}_low"),
            F.max(name).alias(f"{name}_high"),
            unweighted.mean(name).alias(f"{name}_mean"),
            zeroifnull(var_pop(name) * count("*")).alias(f"{name}_squares"),
            zeroifnull(covar_pop(name, SCORE) * count("*")).alias(f"{name}_products"),
        ]
    return features.groupBy(partition_col, group_key).agg(*moments).drop("cell")


def merge_kpi_moments(
    moments: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Merge partial aggregates into the same result as `satisfaction_kpis`, imputing nulls with ``fill_values``."""

    def total_co_moment(name: str, other_name: str, within_group_suffix: str) -> Column:
        return F.sum(
            f"{name}_{within_group_suffix}"
        ) + _weighted_by_customers.co_moment(f"{name}_mean", f"{other_name}_mean")

    def sum_of_squares(name: str) -> Column:
        is_constant = F.min(f"{name}_low") == F.max(f"{name}_high")
        return when(is_constant, 0.0).otherwise(
            F.abs(total_co_moment(name, name, "squares"))
        )

    def score_correlation(name: str) -> Column:
        return clamp_correlation(
            try_divide(
                total_co_moment(name, SCORE, "products"),
                sqrt(sum_of_squares(name) * sum_of_squares(SCORE)),
            )
        )

    stat_fill_values = {
        f"{name}_{stat}": fill_values.get(name)
        for name in _COLUMNS
        for stat in ("low", "high", "mean")
    }
    representative_score = f"{SCORE}_low"
    return fill_missing_numbers(moments, stat_fill_values).agg(
        _weighted_by_customers.rows().alias("customers"),
        _weighted_by_customers.mean(f"{SCORE}_mean").alias("score_mean"),
        sqrt(
            try_divide(sum_of_squares(SCORE), _weighted_by_customers.rows() - 1)
        ).alias("score_std"),
        _weighted_by_customers.share(satisfied(representative_score)).alias("csat"),
        _weighted_by_customers.share(net_promoter(representative_score)).alias("nps"),
        _weighted_by_customers.share(detractor(representative_score)).alias(
            "share_negative"
        ),
        _weighted_by_customers.share(neutral(representative_score)).alias(
            "share_neutral"
        ),
        _weighted_by_customers.share(satisfied(representative_score)).alias(
            "share_positive"
        ),
        *(
            score_correlation(factor).alias(name)
            for name, factor in SCORE_FACTORS.items()
        ),
    )
