"""Exact distributed quantiles that never collect an entire column or group on one node.

Spark's ``median`` and ``percentile`` hold every distinct value of a group in one in-memory buffer. This module uses
the same definition: the quantile at p is the value at position p * (n - 1) of the sorted values, interpolated linearly.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt, try_divide, when

from shopmood.functions.aggregates import WEIGHT, WeightedAggregator
from shopmood.functions.text import double_literal, quoted
from shopmood.operators.ordering import SortedRanges, sum_over_partition, sum_preceding
from shopmood.sources.storage import Materializer, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Number of sub-buckets per bucket in a refinement scan. The first scan aggregates every row, so it uses only
# sqrt(RESOLUTION) buckets per power of two. A task then shuffles a few thousand counts per column at any input size.
RESOLUTION = 65_536

_ROWS = "_rows"


class ColumnSummary(NamedTuple):
    """Summary statistics for a column.

    ``size`` is the value count. ``std`` is the sample standard deviation, or None for fewer than two values.
    """

    quantiles: list[float | None]
    size: int = 0
    mean: float | None = None
    std: float | None = None
    smallest: float | None = None
    largest: float | None = None


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values in ``[low, high]``, starting at rank ``before`` of a column's ``total``."""

    column_name: str
    low: float
    high: float
    size: int
    before: int
    total: int

    def value_at(self, position: int) -> float | None:
        """Return the value at a position in this bucket, or None if the bucket's bounds do not determine it."""
        if self.low == self.high or position == self.before:
            return self.low
        return self.high if position == self.before + self.size - 1 else None


def column_quantiles(
    table: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    resolution: int = RESOLUTION,
    weight: str | None = None,
) -> dict[str, list[float | None]]:
    """Compute exact quantiles per column, ignoring null and NaN. Quantiles are None for a column with no values.

    Each scan builds a fine-grained histogram and keeps the few buckets that contain a target position. Unresolved
    buckets are subdivided by another scan. Only bucket counts are shuffled and sorted. At the default resolution,
    two scans resolve amounts in cents and four cover the 52-bit mantissa of a double. ``weight`` optionally names
    a column of frequency weights.
    """
    table = table.withColumn(_ROWS, col(weight) if weight else lit(1))
    bucket_rows = (
        _collect_target_buckets(
            _build_initial_buckets(table, columns, resolution), probabilities
        )
        if columns
        else []
    )
    return _refine_quantiles(
        table,
        columns,
        _rows_to_buckets(bucket_rows, columns),
        probabilities,
        resolution,
    )


def column_summaries(
    table: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    resolution: int = RESOLUTION,
) -> dict[str, ColumnSummary]:
    """Compute `column_quantiles` plus each column's count, mean, standard deviation, min and max, with no extra scan.

    The first scan also computes each bucket's mean and variance, which are merged into the column statistics.
    For a constant column, the mean is exactly its value and the standard deviation is 0.
    """
    if not columns:
        return {}
    table = table.withColumn(_ROWS, lit(1))
    column_window = Window.partitionBy("source")
    buckets_df = _build_initial_buckets(
        table, columns, resolution, "avg(value) AS centre", "var_pop(value) AS variance"
    )
    buckets_df = buckets_df.withColumns(
        {
            "smallest": F.min("low").over(column_window),
            "largest": F.max("high").over(column_window),
            "mean": expr("sum(size / total * centre)").over(column_window),
        }
    )
    has_variance = col("smallest") < col("largest")
    sum_of_squares = when(
        has_variance,
        expr("sum(size * (variance + pow(centre - mean, 2)))").over(column_window),
    ).otherwise(0)
    buckets_df = buckets_df.withColumns(
        {
            "std": sqrt(try_divide(sum_of_squares, col("total") - 1)),
            "mean": when(has_variance, col("mean")).otherwise(col("smallest")),
        }
    )
    bucket_rows = _collect_target_buckets(buckets_df, probabilities)
    stats = {
        columns[row.source]: (row.total, row.mean, row.std, row.smallest, row.largest)
        for row in bucket_rows
    }
    quantiles = _refine_quantiles(
        table,
        columns,
        _rows_to_buckets(bucket_rows, columns),
        probabilities,
        resolution,
    )
    return {
        name: ColumnSummary(quantiles[name], *stats.get(name, ())) for name in columns
    }


def column_medians(
    table: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float | None]:
    return {
        name: median
        for name, (median,) in column_quantiles(
            table, columns, [0.5], weight=weight
        ).items()
    }


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Count occurrences of each distinct non-null value per group, returning ``value`` and ``weight`` columns."""
    non_null_df = df.filter(col(value_col).isNotNull())
    return non_null_df.groupBy(
        *group_cols, col(value_col).cast("double").alias("value")
    ).agg(WeightedAggregator(weight).rows().alias(WEIGHT))


def group_quantiles(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
    keep: Materializer = materialize,
) -> DataFrame:
    """Compute exact, named quantiles from `value_counts`, for any number of groups of any size."""
    ranked_df = (
        SortedRanges.of(counts_df, ["value"], group_cols, keep)
        .with_running_totals(WEIGHT)
        .rows()
    )
    return ranked_df.groupBy(*group_cols).agg(
        *(ranked_quantile(p).alias(name) for name, p in probabilities.items())
    )


def ranked_quantile(probability: float) -> Column:
    """Build a quantile aggregate over value counts that have ``weight_before`` and ``weight_total`` columns."""
    position = f"({probability!r}D * (weight_total - 1))"
    low, high = (
        f"max(if(weight_before <= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"max({position} % 1)"
    return expr(
        f"if({low} = {high}, {low}, {low} * (1 - {fraction}) + {high} * {fraction})"
    )


def _refine_quantiles(
    table: DataFrame,
    columns: Sequence[str],
    buckets: Sequence[_Bucket],
    probabilities: Sequence[float],
    resolution: int,
) -> dict[str, list[float | None]]:
    """Subdivide the initial target buckets until every target position is resolved, then interpolate the quantiles."""
    values: dict[tuple[str, int], float] = {}
    totals: dict[str, int] = {}
    while buckets:
        unresolved = set()
        for bucket in buckets:
            totals[bucket.column_name] = bucket.total
            for position in _positions_in_bucket(bucket, probabilities):
                value = bucket.value_at(position)
                if value is None:
                    unresolved.add(bucket)
                else:
                    values[bucket.column_name, position] = value
        buckets = (
            _split_buckets(table, sorted(unresolved), probabilities, resolution)
            if unresolved
            else []
        )

    def interpolate_quantile(name: str, probability: float) -> float | None:
        if name not in totals:
            return None
        position = probability * (totals[name] - 1)
        low = values[name, math.floor(position)]
        high = values[name, math.ceil(position)]
        return low if low == high else low * (1 - position % 1) + high * (position % 1)

    return {
        name: [interpolate_quantile(name, probability) for probability in probabilities]
        for name in columns
    }


def _positions_in_bucket(bucket: _Bucket, probabilities: Sequence[float]) -> set[int]:
    target_positions = {
        round_fn(p * (bucket.total - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    }
    return {
        position
        for position in target_positions
        if bucket.before <= position < bucket.before + bucket.size
    }


def _build_initial_buckets(
    table: DataFrame, columns: Sequence[str], resolution: int, *extra_aggs: str
) -> DataFrame:
    melted_df = _melt_with_source_index(table, columns).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    # Log-scale buckets need no prior scan for the column's range and are robust to outliers.
    bucket_keys = [
        "value > 0",
        f"rint(ln(abs(value)) * {math.isqrt(resolution) / math.log(2)}D)",
    ]
    buckets_df = _aggregate_buckets(melted_df, bucket_keys, extra_aggs)
    window = Window.partitionBy("source").orderBy("low")
    return buckets_df.withColumns(
        {
            "before": sum_preceding("size", window),
            "total": sum_over_partition("size", window),
        }
    )


def _split_buckets(
    table: DataFrame,
    parents: Sequence[_Bucket],
    probabilities: Sequence[float],
    resolution: int,
) -> list[_Bucket]:
    def build_parent_lookup(field: str) -> str:
        return f"array({', '.join(double_literal(getattr(parent, field)) for parent in parents)})[source]"

    columns = [parent.column_name for parent in parents]
    low, high, parent_offset, total = map(
        build_parent_lookup, ("low", "high", "before", "total")
    )
    in_range_df = _melt_with_source_index(table, columns).filter(
        f"value BETWEEN {low} AND {high}"
    )
    buckets_df = _aggregate_buckets(
        in_range_df, [f"floor((value - {low}) / ({high} - {low}) * {resolution})"]
    )
    offset = expr(f"bigint({parent_offset})") + sum_preceding(
        "size", Window.partitionBy("source").orderBy("low")
    )
    ranked_df = buckets_df.withColumns(
        {"before": offset, "total": expr(f"bigint({total})")}
    )
    return _rows_to_buckets(_collect_target_buckets(ranked_df, probabilities), columns)


def _melt_with_source_index(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``value`` and ``source``, the column's index in ``columns``."""
    cast_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    return table.selectExpr(
        f"posexplode(array({cast_exprs})) AS (source, value)", _ROWS
    )


def _aggregate_buckets(
    melted_df: DataFrame, bucket_keys: Sequence[str], extra_aggs: Sequence[str] = ()
) -> DataFrame:
    base_aggs = "min(value) AS low", "max(value) AS high", f"sum({_ROWS}) AS size"
    return melted_df.groupBy("source", *map(expr, bucket_keys)).agg(
        *map(expr, (*base_aggs, *extra_aggs))
    )


def _collect_target_buckets(
    ranked_df: DataFrame, probabilities: Sequence[float]
) -> list[Row]:
    """Collect the one or two buckets that contain the floor and ceiling of each quantile position."""
    positions = [f"{probability!r}D * (total - 1)" for probability in probabilities]
    predicate = " OR ".join(
        f"(before <= ceil({pos}) AND floor({pos}) < before + size)" for pos in positions
    )
    return ranked_df.filter(predicate).collect()


def _rows_to_buckets(rows: Sequence[Row], columns: Sequence[str]) -> list[_Bucket]:
    return [
        _Bucket(columns[row.source], row.low, row.high, row.size, row.before, row.total)
        for row in rows
    ]
