"""Ordinary least squares in a single distributed pass over the rows.

Master table columns can be perfectly collinear, in which case MLlib falls back to an iterative solver with no unique
solution. Here Spark aggregates the rows into co-moments, whose size depends only on the number of columns, and the
pseudo-inverse gives the minimum-norm solution. Per-fold moments are sufficient for a full cross-validation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from shopmood.functions.text import double_literal, quoted
from shopmood.operators.correlations import co_moments

# Relative cutoff for the pseudo-inverse: smaller singular values are treated as floating-point noise.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model that predicts ``offset + sum(slopes * (predictors - centres))``."""

    offset: float
    centres: np.ndarray
    slopes: np.ndarray

    def transformer(self, predictors: Sequence[str]) -> SQLTransformer:
        """Return a persistable stage that adds ``predicted``, imputing null predictors with their training mean."""
        terms = [
            f"{double_literal(slope)} * coalesce({quoted(name)} - {double_literal(centre)}, 0)"
            for name, centre, slope in zip(
                predictors, self.centres, self.slopes, strict=True
            )
            if slope
        ]
        return _build_prediction_stage(
            " + ".join([double_literal(self.offset), *terms])
        )


@dataclass(frozen=True)
class Moments:
    """Row count, means, minima, maxima and centred cross-products of the predictors followed by the target.

    A column with missing values has a NaN minimum and maximum, so it is treated as constant and excluded from all fits.
    """

    rows: int
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    products: np.ndarray

    @classmethod
    def merge(cls, groups: Sequence["Moments"]) -> "Moments":
        row_count = sum(group.rows for group in groups)
        means = sum(group.means * group.rows for group in groups) / row_count
        products = sum(
            group.products
            + group.rows * np.outer(group.means - means, group.means - means)
            for group in groups
        )
        minima = np.min([group.lows for group in groups], axis=0)
        maxima = np.max([group.highs for group in groups], axis=0)
        return cls(row_count, means, minima, maxima, products)

    def solve(self, fit_intercept: bool = True) -> LinearFit:
        """Fit on standardised predictors. Without an intercept, the model predicts 0 at the predictor means."""
        non_constant = np.flatnonzero(
            (self.lows < self.highs)[:-1] & (np.diag(self.products)[:-1] > 0)
        )
        scales = np.sqrt(self.products[non_constant, non_constant])
        correlations = self.products[np.ix_(non_constant, non_constant)] / np.outer(
            scales, scales
        )
        slopes = np.zeros(len(self.means) - 1)
        if non_constant.size:
            inverse = np.linalg.pinv(correlations, _NOISE_TOLERANCE, hermitian=True)
            slopes[non_constant] = (
                inverse @ (self.products[non_constant, -1] / scales) / scales
            )
        return LinearFit(
            self.means[-1] if fit_intercept else 0.0, self.means[:-1], slopes
        )

    def squared_error(self, fit: LinearFit) -> float:
        """Return a fit's mean squared error on these rows, computed as residual variance plus squared bias."""
        residual_weights = np.append(-fit.slopes, 1.0)
        bias = (
            self.means[-1] - fit.offset - fit.slopes @ (self.means[:-1] - fit.centres)
        )
        return float(
            max(residual_weights @ self.products @ residual_weights, 0.0) / self.rows
            + bias**2
        )


def collect_moments_by_group(
    df: DataFrame,
    predictors: Sequence[str],
    target: str,
    group_column: str | None = None,
) -> dict[int, Moments]:
    """Collect `Moments` for rows with a non-null target, keyed by ``group_column``, or by 0 if it is omitted."""
    columns = [*predictors, target]
    pairs = (
        co_moments(df.dropna(subset=[target]), columns, group_column)
        .toArrow()
        .to_pandas()
    )
    moments = {}
    for group_id, group_pairs in pairs.groupby("part"):
        row_count = group_pairs["n"].max()
        complete_pairs = group_pairs[group_pairs["n"] == row_count]
        diagonal = (
            complete_pairs[complete_pairs["column_a"] == complete_pairs["column_b"]]
            .set_index("column_a")
            .reindex(columns)
        )
        products = complete_pairs.pivot(
            index="column_a", columns="column_b", values="products"
        )
        moments[int(group_id)] = Moments(
            int(row_count),
            diagonal["mean_a"].fillna(0.0).to_numpy(),
            diagonal["low_a"].to_numpy(),
            diagonal["high_a"].to_numpy(),
            products.reindex(index=columns, columns=columns, fill_value=0.0).to_numpy(),
        )
    return moments


def fit_least_squares(
    train: DataFrame, predictors: Sequence[str], target: str, fit_intercept: bool = True
) -> SQLTransformer:
    """Fit a stage that adds ``predicted``, which is null if no training row has a target value."""
    moments = collect_moments_by_group(train, predictors, target)
    return (
        moments[0].solve(fit_intercept).transformer(predictors)
        if moments
        else _build_prediction_stage(double_literal(None))
    )


def _build_prediction_stage(expression: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS predicted FROM __THIS__"
    )
