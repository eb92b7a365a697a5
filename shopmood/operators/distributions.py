"""Per-column statistics for summary tables, box plots and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    when,
)

from shopmood.functions.aggregates import WeightedAggregator, unweighted, weighted
from shopmood.functions.scores import flag
from shopmood.operators.columns import (
    reindex_by_columns,
    melt,
    melt_by_index,
    numeric_columns,
)
from shopmood.operators.joins import join_group_stats
from shopmood.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    column_summaries,
    group_quantiles,
    value_counts,
)
from shopmood.sources.storage import create_small_df

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5
# Absorbs floating-point error: a value this close to an outlier fence, or this many bin widths below a bin edge,
# is treated as lying on that boundary.
TOLERANCE = 1e-9
# The relative rank error of approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000


def quartile_table(df: DataFrame) -> DataFrame:
    """Return the exact ``q1``, ``median`` and ``q3`` of every numeric column, one row per ``column_name``."""
    quartiles = column_quantiles(df, numeric_columns(df), list(QUARTILES.values()))
    rows = [(name, *values) for name, values in quartiles.items()]
    return create_small_df(
        df.sparkSession, rows, "column_name string, q1 double, median double, q3 double"
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles using only the quartile scans."""
    summaries = column_summaries(df, numeric_columns(df), list(QUARTILES.values()))
    rows = [
        (
            name,
            summary.size,
            summary.mean,
            summary.std,
            summary.smallest,
            *summary.quantiles,
            summary.largest,
        )
        for name, summary in summaries.items()
    ]
    stats_schema = ", ".join(
        f"{name} double"
        for name in ("mean", "std", "min_value", *QUARTILES, "max_value")
    )
    return create_small_df(
        df.sparkSession, rows, f"column_name string, value_count bigint, {stats_schema}"
    )


def approx_describe(df: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Compute exact counts, mean, min and max, plus approximate quartiles, in a single pass."""
    columns = numeric_columns(df)
    summary_df = (
        melt(df, columns)
        .groupBy("column_name")
        .agg(
            count("value").alias("value_count"),
            unweighted.mean("value").alias("mean"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count_if(isnull("value")).alias("null_count"),
            percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
        )
    )
    quartiles = [
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    stats_df = reindex_by_columns(summary_df, columns).fillna(
        0, ["value_count", "null_count"]
    )
    return stats_df.select(
        "column_name",
        "value_count",
        "null_count",
        "mean",
        "min_value",
        *quartiles,
        "max_value",
    )


def box_stats(df: DataFrame, quartiles_df: DataFrame | None = None) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for every numeric column."""
    quartiles_df = quartile_table(df) if quartiles_df is None else quartiles_df
    columns = numeric_columns(df)
    column_names = lit(columns).cast("array<string>")
    # The quartile table has one row per column, so it is safe to broadcast.
    indexed_df = quartiles_df.withColumn(
        "place", array_position(column_names, col("column_name")).cast("int") - 1
    )
    joined_df = melt_by_index(df, columns).join(broadcast(indexed_df), "place")
    whiskers_df = joined_df.groupBy("place").agg(*_whisker_aggregates(unweighted))
    stats_df = _join_summary(
        quartiles_df,
        whiskers_df.withColumn("column_name", get(column_names, "place")).drop("place"),
    )
    return _select_box_columns(stats_df.fillna(0, ["outliers"]), ["column_name"])


def box_stats_by(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute `box_stats` of the given columns per non-null value of ``group_col``, for groups of any size."""
    keys = ["column_name", group_col]
    counts_df = value_counts(
        melt(df.dropna(subset=[group_col]), columns, keep=[group_col]), keys, "value"
    )
    joined_df = join_group_stats(
        counts_df, group_quantiles(counts_df, keys, QUARTILES), keys
    )
    return _select_box_columns(
        joined_df.groupBy(*keys, *QUARTILES).agg(*_whisker_aggregates(weighted)), keys
    )


def histograms(df: DataFrame, num_bins: int = 30) -> DataFrame:
    """Count each numeric column's ``rows`` in equal-width bins numbered from 1, including empty bins.

    The last bin includes the maximum. A constant column's range is widened by 0.5 on each side.
    """
    melted_df = melt(df, numeric_columns(df)).filter("value IS NOT NULL")
    extrema = (
        melted_df.groupBy("column_name").agg(F.min("value"), F.max("value")).collect()
    )
    bounds = [
        (name, low, high) if low < high else (name, low - 0.5, high + 0.5)
        for name, low, high in extrema
    ]
    bounds_df = create_small_df(
        df.sparkSession, bounds, "column_name string, low double, high double"
    )
    bounds_df = bounds_df.withColumn("width", expr(f"(high - low) / {num_bins}"))
    bin_number = expr(
        f"int(least(floor((value - low) / width + {TOLERANCE}) + 1, {num_bins})) AS bin"
    )
    # The bounds table has one row per column, so it is safe to broadcast.
    counts_df = (
        melted_df.join(broadcast(bounds_df), "column_name")
        .groupBy("column_name", bin_number)
        .count()
    )
    all_bins_df = bounds_df.withColumn("bin", expr(f"explode(sequence(1, {num_bins}))"))
    return all_bins_df.join(counts_df, ["column_name", "bin"], "left").selectExpr(
        "column_name",
        "bin",
        "low + (bin - 1) * width AS bin_low",
        f"if(bin = {num_bins}, high, low + bin * width) AS bin_high",
        "coalesce(count, 0) AS rows",
    )


def _join_summary(quartiles_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    return quartiles_df.join(summary_df, "column_name", "left").fillna(
        0, ["value_count"]
    )


def _whisker_aggregates(aggregator: WeightedAggregator) -> list[Column]:
    fence_offset = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER + TOLERANCE
    is_inlier = col("value").between(col("q1") - fence_offset, col("q3") + fence_offset)
    inlier_value = when(is_inlier, col("value"))
    return [
        aggregator.count("value").alias("value_count"),
        F.min(least(inlier_value, "q1")).alias("whisker_low"),
        F.max(greatest(inlier_value, "q3")).alias("whisker_high"),
        aggregator.count_flagged(flag(~is_inlier)).alias("outliers"),
    ]


def _select_box_columns(stats_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return stats_df.select(
        *keys, "value_count", *QUARTILES, "whisker_low", "whisker_high", "outliers"
    )
