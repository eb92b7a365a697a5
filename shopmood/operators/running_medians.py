"""Exact medians maintained incrementally from a table's changes.

Each column has a bracket, an interval around its median. Values inside it are counted per distinct value, and the rest
go into an underflow or overflow bucket. Inserts and deletes update these counts, which determine the exact median as
long as the middle rank stays inside the bracket. A column is rescanned only if its median leaves the bracket or the
bracket holds too many distinct values.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shopmood.functions.aggregates import WEIGHT, weighted
from shopmood.functions.text import double_literal, quoted
from shopmood.operators.columns import melt
from shopmood.operators.ordering import sum_over_partition, sum_preceding
from shopmood.operators.quantiles import column_quantiles, ranked_quantile
from shopmood.session import run_concurrently
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import Materializer

# n random changes shift the median by about sqrt(n) / 2 ranks. On each side, a bracket covers four times the shift
# expected from changing every row, capped at this many ranks.
MAX_RANKS = 50_000

Brackets = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class RunningMedians:
    """Incremental state: each column's median (None if it has no values), bracket bounds and value ``counts``."""

    medians: Mapping[str, float | None]
    brackets: Brackets
    counts: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], row_count: int
    ) -> "RunningMedians":
        """Initialize the state by scanning a DataFrame of approximately ``row_count`` rows."""
        return cls._of_weighted(df.withColumn(WEIGHT, lit(1)), columns, row_count)

    @classmethod
    def of_repeating(
        cls, df: DataFrame, columns: Sequence[str], row_count: int, keep: Materializer
    ) -> "RunningMedians":
        """Initialize the state from value counts built in one scan. Faster than `of` when values repeat, as prices do."""
        melted_df = melt(df.withColumn(WEIGHT, lit(1)), columns, [WEIGHT]).filter(
            "value IS NOT NULL"
        )
        pivot_exprs = (
            when(col("column_name") == name, col("value")).alias(name)
            for name in columns
        )
        return cls._of_weighted(
            keep(_sum_weights(melted_df)).select(WEIGHT, *pivot_exprs),
            columns,
            row_count,
        )

    @classmethod
    def _of_weighted(
        cls, df: DataFrame, columns: Sequence[str], row_count: int
    ) -> "RunningMedians":
        rank_margin = min(2 * math.sqrt(row_count), MAX_RANKS)
        half_width = min(0.5, rank_margin / max(row_count, 1))
        actions = {
            "quantiles": partial(
                column_quantiles,
                df,
                columns,
                [0.5, 0.5 - half_width, 0.5 + half_width],
                weight=WEIGHT,
            ),
            "sizes": df.agg(
                *(weighted.count(name).alias(name) for name in columns)
            ).first,
        }
        quantiles, non_null_counts = run_concurrently(df.sparkSession, actions).values()
        # A single change could move the median of a nearly empty column out of any bracket, so track all its values.
        brackets = {
            name: (
                quantiles[name][1:]
                if non_null_counts[name] > 2 * rank_margin
                else [-math.inf, math.inf]
            )
            for name in columns
        }
        counts_df = _sum_weights(_melt_with_brackets(df, brackets))
        return cls(
            {name: median for name, (median, *_) in quantiles.items()},
            brackets,
            counts_df,
        )

    @classmethod
    def load(cls, store: SnapshotStore, name: str) -> "RunningMedians":
        return cls(**store.read_note(name), counts=store.read(name))

    def save(self, store: SnapshotStore, version: int, name: str) -> None:
        store.write_one(version, name, self.counts)
        store.write_note(
            version, name, {"medians": self.medians, "brackets": self.brackets}
        )

    def updated(
        self,
        changes_df: DataFrame,
        load_table: Callable[[], DataFrame],
        row_count: int,
        keep: Materializer,
    ) -> "RunningMedians":
        """Return the state after applying changes, where ``weight`` is 1 for an insert and -1 for a delete.

        ``load_table`` returns the full table after the changes. It is called only if a median leaves its bracket or
        a bracket holds too many distinct values.
        """
        counts_df = keep(
            _sum_weights(
                self.counts.unionByName(_melt_with_brackets(changes_df, self.brackets))
            )
        )
        window = Window.partitionBy("column_name").orderBy("value")
        rank_exprs = {
            "weight_before": sum_preceding(WEIGHT, window),
            "weight_total": sum_over_partition(WEIGHT, window),
        }
        median_rows = (
            counts_df.withColumns(rank_exprs)
            .groupBy("column_name")
            .agg(ranked_quantile(0.5), count("*"))
            .collect()
        )
        medians = dict.fromkeys(self.medians) | {
            name: median for name, median, _ in median_rows
        }
        rescan_cols = [
            name
            for name, median, distinct_count in median_rows
            if not math.isfinite(median) or distinct_count > 4 * MAX_RANKS
        ]
        if not rescan_cols:
            return RunningMedians(medians, self.brackets, counts_df)
        recomputed = RunningMedians.of(load_table(), rescan_cols, row_count)
        counts_df = counts_df.filter(~col("column_name").isin(rescan_cols)).unionByName(
            recomputed.counts
        )
        return RunningMedians(
            {**medians, **recomputed.medians},
            {**self.brackets, **recomputed.brackets},
            counts_df,
        )


def _melt_with_brackets(df: DataFrame, brackets: Brackets) -> DataFrame:
    """Unpivot weighted rows, replacing values below or above their column's bracket with -inf or +inf."""

    def build_bracket_expr(name: str) -> str:
        value, (low, high) = f"nanvl(double({quoted(name)}), NULL)", map(
            double_literal, brackets[name]
        )
        when_clauses = f"WHEN {value} < {low} THEN double('-inf') WHEN {value} <= {high} THEN {value}"
        return f"CASE {when_clauses} WHEN {value} IS NOT NULL THEN double('inf') END AS {quoted(name)}"

    return melt(
        df.selectExpr(WEIGHT, *map(build_bracket_expr, brackets)),
        list(brackets),
        [WEIGHT],
    ).filter("value IS NOT NULL")


def _sum_weights(melted_df: DataFrame) -> DataFrame:
    return (
        melted_df.groupBy("column_name", "value")
        .agg(F.sum(WEIGHT).alias(WEIGHT))
        .filter(f"{WEIGHT} > 0")
    )
