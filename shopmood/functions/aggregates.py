"""Weighted aggregates, and statistics that are exact for constant columns.

All support map-side partial aggregation with a fixed-size buffer, so groups can be of any size. Constant columns are
detected with ``min = max`` because the floating-point variance of a repeated value such as 0.7 is not always 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, signum, try_divide, when

from shopmood.functions.text import quoted

WEIGHT = "weight"


class WeightedAggregator:
    """Builds aggregates using ``weight`` as a frequency weight column; None weights each row as 1. Nulls are skipped."""

    def __init__(self, weight: str | None = WEIGHT):
        self._weight = quoted(weight) if weight else "1L"

    def rows(self) -> Column:
        return expr(f"coalesce(sum({self._weight}), 0)")

    def count(self, column: str) -> Column:
        return expr(f"coalesce({self._count(column)}, 0)")

    def count_flagged(self, flag: Column) -> Column:
        """Return the weighted count of rows whose 0/1 flag is set."""
        return coalesce(F.sum(flag * expr(self._weight)), lit(0))

    def share(self, flag: Column) -> Column:
        """Return the weighted mean of a non-null integer expression, such as a 0/1 flag."""
        return try_divide(self.count_flagged(flag), self.rows())

    def total(self, column: str) -> Column:
        """Return the weighted sum of a column, or 0 if it has no values."""
        return expr(f"coalesce({self._total(column)}, 0)")

    def mean(self, column: str) -> Column:
        """Return the weighted mean of a column. The result is exact for a constant column."""
        return expr(
            f"if({_is_constant(column)}, double(min({quoted(column)})), {self._mean(column)})"
        )

    def whole_mean(self, column: str) -> Column:
        """Return the weighted mean of multiples of 0.5. Their sums are exact, so this needs half the buffer of `mean`."""
        return expr(self._mean(column))

    def co_moment(self, x_column: str, y_column: str) -> Column:
        """Sum the weighted products of two columns' deviations from their means. Both must be null in the same rows."""
        return expr(self._co_moment(x_column, y_column))

    def std(self, column: str) -> Column:
        """Return the sample standard deviation: null for fewer than two values and exactly 0 for a constant column."""
        return expr(
            f"sqrt(try_divide({self._squares(column)}, {self._count(column)} - 1))"
        )

    def population_variance(self, column: str) -> Column:
        return expr(f"try_divide({self._squares(column)}, {self._count(column)})")

    def _count(self, column: str) -> str:
        return f"sum(if({quoted(column)} IS NULL, NULL, {self._weight}))"

    def _total(self, column: str) -> str:
        return f"sum(double({quoted(column)}) * {self._weight})"

    def _mean(self, column: str) -> str:
        return f"try_divide({self._total(column)}, {self._count(column)})"

    def _squares(self, column: str) -> str:
        return f"if({_is_constant(column)}, 0, abs({self._co_moment(column, column)}))"

    def _co_moment(self, x_column: str, y_column: str) -> str:
        # sum(w (x - mean x) (y - c)) is independent of c. With c as the unweighted mean of y, it splits into two unweighted
        # covariances, which are numerically stable in Spark. Raw sums of squares would risk catastrophic cancellation.
        x = f"double({quoted(x_column)})"
        y = quoted(y_column)
        w = self._weight
        return f"count({y}) * (covar_pop({x} * {w}, {y}) - {self._mean(x_column)} * covar_pop({w}, {y}))"


weighted = WeightedAggregator()
unweighted = WeightedAggregator(None)


def correlation(x_column: str, y_column: str) -> Column:
    """Return Pearson's r over rows where both columns are non-null, or null if either is constant in those rows."""
    x, y = quoted(x_column), quoted(y_column)
    both_vary = " AND ".join(
        f"min(nvl2({other}, {column}, NULL)) < max(nvl2({other}, {column}, NULL))"
        for column, other in ((x, y), (y, x))
    )
    r = f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    return when(expr(both_vary), clamp_correlation(expr(r)))


def clamp_correlation(r: Column) -> Column:
    """Clamp a correlation to [-1, 1] to correct for floating-point rounding."""
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def _is_constant(column: str) -> str:
    return f"min({quoted(column)}) = max({quoted(column)})"
