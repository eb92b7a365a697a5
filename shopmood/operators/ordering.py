"""Running totals, row numbers and lagged values over groups too large for one task.

A window function processes each group in a single task, or the entire table if the window is unpartitioned. This
module range-partitions hot groups, or the entire table, instead. The window is evaluated per range, and a small
broadcast table carries state across range boundaries. All other groups use a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shopmood.operators.joins import find_hot_keys, is_hot_key
from shopmood.session import get_shuffle_partitions
from shopmood.sources.storage import Materializer, materialize

# Zero-based range partition ID. Groups that are not range-partitioned are hashed to negative IDs instead.
_RANGE = "_range"
_GROUP = "_group"


@dataclass(frozen=True)
class SortedRanges:
    """Rows range-partitioned by ``(*group_cols, *order_by)``. The sort key must be unique within a group."""

    ranged: DataFrame
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        group_cols: Sequence[str] = (),
        keep: Materializer = materialize,
    ) -> "SortedRanges":
        def partition_by_range(input_df: DataFrame) -> DataFrame:
            # Range bounds are resampled on every execution of a plan, so materialize the assignment to keep it stable.
            return keep(
                input_df.repartitionByRange(*group_cols, *order_by).withColumn(
                    _RANGE, spark_partition_id()
                )
            )

        if not group_cols:
            return cls(partition_by_range(df).withColumn(_GROUP, lit(0)), order_by)
        hashed_df = keep(df).withColumn(_GROUP, xxhash64(*group_cols))
        hot_keys = find_hot_keys({_GROUP: hashed_df.select(_GROUP)})[_GROUP]
        ranged_df = hashed_df.withColumn(
            _RANGE, expr(f"int(-1 - pmod({_GROUP}, {get_shuffle_partitions(df)}))")
        )
        if hot_keys:
            is_hot = is_hot_key(_GROUP, hot_keys)
            ranged_df = ranged_df.filter(~is_hot).unionByName(
                partition_by_range(ranged_df.filter(is_hot))
            )
        return cls(ranged_df.withColumn(_GROUP, struct(*group_cols)), order_by)

    def rows(self) -> DataFrame:
        return self.ranged.drop(_RANGE, _GROUP)

    def with_columns(self, **columns: Column) -> "SortedRanges":
        return replace(self, ranged=self.ranged.withColumns(columns))

    def with_running_totals(self, *columns: str) -> "SortedRanges":
        """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``, the group total."""
        range_sums_df = self._by_range().agg(
            *(F.sum(name).alias(name) for name in columns)
        )
        group_window = Window.partitionBy(_GROUP).orderBy(_RANGE)
        range_window = self._within_range()
        carry_fields, total_exprs = [], {}
        for name in columns:
            before_col = f"{name}_before"
            total_col = f"{name}_total"
            carry_fields += [
                sum_preceding(name, group_window).alias(before_col),
                (sum_over_partition(name, group_window) - col(name)).alias(total_col),
            ]
            total_exprs[before_col] = sum_preceding(name, range_window) + zeroifnull(
                col("_carry")[before_col]
            )
            total_exprs[total_col] = sum_over_partition(
                name, range_window
            ) + zeroifnull(col("_carry")[total_col])
        is_split = count("*").over(Window.partitionBy(_GROUP)) > 1
        return self._carry_over(
            range_sums_df, when(is_split, struct(*carry_fields)), total_exprs
        )

    def with_previous(self, *columns: str) -> "SortedRanges":
        """Add a ``previous`` struct with the given columns from the preceding row; null for a group's first row."""
        values = struct(*columns)
        last_values_df = self._by_range().agg(
            max_by(values, struct(*self.order)).alias("last")
        )
        carry_expr = lag("last").over(Window.partitionBy(_GROUP).orderBy(_RANGE))
        previous = coalesce(lag(values).over(self._within_range()), "_carry")
        return self._carry_over(last_values_df, carry_expr, {"previous": previous})

    def _by_range(self) -> GroupedData:
        return self.ranged.filter(f"{_RANGE} >= 0").groupBy(_GROUP, _RANGE)

    def _within_range(self) -> WindowSpec:
        return Window.partitionBy(_RANGE, _GROUP).orderBy(*self.order)

    def _carry_over(
        self, range_stats_df: DataFrame, carry_expr: Column, columns: dict[str, Column]
    ) -> "SortedRanges":
        # Only a range's first and last groups can span other ranges, so this has at most two rows per range.
        carry_df = range_stats_df.select(
            _GROUP, _RANGE, carry_expr.alias("_carry")
        ).filter(col("_carry").isNotNull())
        joined_df = self.ranged.join(broadcast(carry_df), [_GROUP, _RANGE], "left")
        # Partition directly by range ID; hash partitioning would give some tasks several ranges and others none.
        repartitioned_df = joined_df.repartitionById(
            get_shuffle_partitions(joined_df), _RANGE
        )
        return replace(
            self, ranged=repartitioned_df.withColumns(columns).drop("_carry")
        )


def with_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, the 1-based row number by a unique sort key, and ``row_total``, the total row count."""
    counted_df = (
        SortedRanges.of(df, order_by)
        .with_columns(row=lit(1))
        .with_running_totals("row")
        .rows()
    )
    return counted_df.withColumn("position", col("row_before") + 1).drop(
        "row", "row_before"
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows in sort order, ranked from 1. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def sum_preceding(column: Column | str, window: WindowSpec) -> Column:
    """Sum over the preceding rows of an ordered window, returning 0 for the first row."""
    return zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def sum_over_partition(column: Column | str, window: WindowSpec) -> Column:
    """Sum over the entire partition of an ordered window, in the same pass as `sum_preceding`."""
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
