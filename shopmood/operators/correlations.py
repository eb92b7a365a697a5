"""Pearson correlations across many columns, using pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from shopmood.functions.aggregates import (
    WeightedAggregator,
    correlation,
    clamp_correlation,
)
from shopmood.functions.text import quoted
from shopmood.operators.columns import reindex_by_columns, melt, numeric_columns
from shopmood.operators.ordering import rank_top_n
from shopmood.sources.storage import create_small_df

# English and Spanish substrings that identify satisfaction-related column names.
SATISFACTION_KEYWORDS = (
    "satisfaction",
    "satisfecho",
    "insatisfecho",
    "review",
    "score",
    "sentiment",
    "espera",
    "wait",
    "delay",
    "delivery",
)

# Correlations that agree to this many decimal places are ranked as ties.
RANK_DECIMALS = 9

_BATCH_MOMENTS_SCHEMA = (
    "part int, column_a string, column_b string, n bigint, products double, "
    "mean_a double, squares_a double, low_a double, high_a double, "
    "mean_b double, squares_b double, low_b double, high_b double"
)


def co_moments(
    df: DataFrame, columns: Sequence[str], group_col: str | None = None
) -> DataFrame:
    """Compute co-moments in one pass for every ordered column pair with at least one complete observation.

    The result has the pair's row count (``n``) and sum of cross-products of deviations (``products``), plus each
    column's ``mean``, sum of squared deviations (``squares``), minimum (``low``) and maximum (``high``).
    ``group_col`` names a low-cardinality integer column, such as a fold ID, whose groups are aggregated separately.

    Each Arrow batch is reduced with a few matrix products, which is far cheaper than hundreds of SQL aggregates.
    Spark then merges the per-batch moments.
    """
    column_names = list(columns)

    # Nested and self-contained so that executors do not need to import this package.
    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids, *arrays = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            matrix = np.column_stack(arrays)
            for group_id in np.unique(group_ids):
                values = matrix[group_ids == group_id]
                is_valid = ~np.isnan(values)
                indicators = is_valid.astype(float)
                means = np.nansum(values, axis=0) / np.maximum(
                    indicators.sum(axis=0), 1
                )
                centered = np.where(is_valid, values - means, 0.0)
                # Entry [a, b] aggregates column a over the rows where b is also non-null.
                n = indicators.T @ indicators
                sums = centered.T @ indicators
                offset = sums / np.maximum(n, 1)
                stats = {
                    "mean": means[:, None] + offset,
                    "squares": (centered**2).T @ indicators - offset * sums,
                }
                for name, ufunc in (("low", np.fmin), ("high", np.fmax)):
                    extrema = ufunc.reduce(values)
                    stats[name] = np.column_stack(
                        [
                            (
                                extrema
                                if mask.all()
                                else ufunc.reduce(values[mask], initial=np.nan)
                            )
                            for mask in is_valid.T
                        ]
                    )
                a, b = np.nonzero(n)
                yield pa.record_batch(
                    {
                        "part": np.full(len(a), group_id, dtype=np.int32),
                        "column_a": pa.array(column_names).take(a),
                        "column_b": pa.array(column_names).take(b),
                        "n": n[a, b].astype(np.int64),
                        "products": (centered.T @ centered - offset * sums.T)[a, b],
                        **{f"{name}_a": stat[a, b] for name, stat in stats.items()},
                        **{f"{name}_b": stat[b, a] for name, stat in stats.items()},
                    }
                )

    numeric_df = df.selectExpr(
        f"int({quoted(group_col) if group_col else 0})",
        *(f"double({quoted(name)})" for name in column_names),
    )
    moments_df = numeric_df.toDF(
        *(f"c{index}" for index in range(len(column_names) + 1))
    ).mapInArrow(compute_batch_moments, _BATCH_MOMENTS_SCHEMA)
    aggregator = WeightedAggregator("n")
    agg_exprs = [
        aggregator.rows().alias("n"),
        (F.sum("products") + aggregator.co_moment("mean_a", "mean_b")).alias(
            "products"
        ),
    ]
    for side in "ab":
        mean_col, squares_col, min_col, max_col = (
            f"{name}_{side}" for name in ("mean", "squares", "low", "high")
        )
        agg_exprs += [
            aggregator.mean(mean_col).alias(mean_col),
            (F.sum(squares_col) + aggregator.co_moment(mean_col, mean_col)).alias(
                squares_col
            ),
            F.min(min_col).alias(min_col),
            F.max(max_col).alias(max_col),
        ]
    return moments_df.groupBy("part", "column_a", "column_b").agg(*agg_exprs)


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``r`` for every ordered pair of columns (default: all numeric), or null if either is constant."""
    columns = numeric_columns(df) if columns is None else columns
    pairs = [(column_a, column_b) for column_a in columns for column_b in columns]
    pairs_df = create_small_df(
        df.sparkSession, pairs, "column_a string, column_b string"
    )
    if not columns:
        return pairs_df.withColumn("r", lit(None).cast("double"))
    r = expr(
        "if(low_a < high_a AND low_b < high_b, try_divide(products, sqrt(squares_a * squares_b)), NULL)"
    )
    moments_df = pairs_df.join(
        co_moments(df, columns), ["column_a", "column_b"], "left"
    )
    return moments_df.select("column_a", "column_b", clamp_correlation(r).alias("r"))


def target_correlations(df: DataFrame, target_col: str) -> DataFrame:
    """Rank all numeric columns, including the target, by their signed correlation ``r`` with the target."""
    order_by = [F.round("r", RANK_DECIMALS).desc_nulls_last(), "column_name"]
    return rank_top_n(
        _correlate_with_target(df, target_col), order_by, len(df.columns), "corr_rank"
    )


def top_correlation_matrix(
    df: DataFrame, target_col: str, top_n: int = 15
) -> DataFrame:
    """Return the `correlation_matrix` and ranks of the ``top_n`` columns by absolute correlation with the target."""
    order_by = [F.round(F.abs("r"), RANK_DECIMALS).desc_nulls_last(), "column_name"]
    top_cols = [
        row.column_name
        for row in _correlate_with_target(df, target_col).orderBy(*order_by).take(top_n)
    ]
    ranks = {
        f"rank_{side}": array_position(lit(top_cols), col(f"column_{side}")).cast("int")
        for side in "ab"
    }
    return (
        correlation_matrix(df, top_cols)
        .withColumns(ranks)
        .select("column_a", "column_b", *ranks, "r")
    )


def _correlate_with_target(df: DataFrame, target_col: str) -> DataFrame:
    columns = numeric_columns(df)
    melted_df = melt(
        df.withColumn("_target", col(target_col)), columns, keep=["_target"]
    )
    return reindex_by_columns(
        melted_df.groupBy("column_name").agg(
            correlation("value", "_target").alias("r")
        ),
        columns,
    )
