"""Regression model training and cross-validated hyperparameter tuning for all model families."""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from statistics import fmean

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmood.evaluation.regression import compute_regression_metrics
from shopmood.functions.aggregates import unweighted
from shopmood.functions.text import double_literal
from shopmood.models.least_squares import (
    Moments,
    fit_least_squares,
    collect_moments_by_group,
)
from shopmood.models.preprocessing import (
    fit_preprocessing,
    tasks_per_fold,
    materialize_training_vectors,
)
from shopmood.models.settings import (
    SEED,
    Boosting,
    ForestParams,
    LeastSquaresParams,
    Search,
    ModelParams,
)
from shopmood.models.splits import random_fold
from shopmood.session import run_concurrently
from shopmood.sources.schemas import SCORE

log = logging.getLogger(__name__)

_MLLIB_MAX_DEPTH = 30
# Boosting iterations between checkpoints, which write every row's prediction to shared storage to truncate lineage.
_CHECKPOINT_INTERVAL = 10

# Maps (params, fold) to (validation MSE, training MSE). The training MSE is None if it was not computed.
_FoldMetrics = dict[tuple[ModelParams, int], tuple[float, float | None]]


@dataclass(frozen=True)
class Trial:
    """Metrics for one parameter set, each an unweighted mean over the folds where it is defined."""

    setting: ModelParams
    mse: float | None
    r2: float | None
    fit_mse: float | None = None


def select_best_trial(trials: Iterable[Trial]) -> Trial:
    """Return the trial with the lowest MSE, breaking ties by input order."""
    return min(trials, key=lambda trial: math.inf if trial.mse is None else trial.mse)


def group_by_shared_fit(
    param_grid: Iterable[Boosting | ForestParams],
) -> list[list[Boosting | ForestParams]]:
    """Group parameter sets that can be evaluated from one fit, as a shorter boosting run is a prefix of a longer one."""
    groups = defaultdict(list)
    for params in param_grid:
        groups[
            replace(params, trees=0) if isinstance(params, Boosting) else params
        ].append(params)
    return list(groups.values())


def get_gbt_kwargs(params: Boosting) -> dict:
    """Return the keyword arguments shared by MLlib's GBTRegressor and GBTClassifier."""
    return {
        "maxIter": params.trees,
        "maxDepth": params.depth,
        "subsamplingRate": params.row_share,
        "featureSubsetStrategy": (
            "all" if params.column_share == 1 else str(params.column_share)
        ),
        "seed": SEED,
        # Disable checkpointing for short runs, where the write costs more than truncating the lineage saves.
        "checkpointInterval": (
            _CHECKPOINT_INTERVAL if params.trees >= 2 * _CHECKPOINT_INTERVAL else -1
        ),
    }


class TrainingSet:
    """Training rows with a non-null target. `cross_validate` also requires an integer ``fold`` column."""

    def __init__(self, rows: DataFrame, predictors: Sequence[str], target: str = SCORE):
        self.rows = rows.dropna(subset=[target])
        self.predictors = predictors
        self.target = target

    @cached_property
    def preprocessing(self) -> PipelineModel:
        """The preprocessing pipeline, fitted once for all folds because tree splits are invariant to feature scaling."""
        return fit_preprocessing(self.rows, self.predictors)

    @cached_property
    def vectors(self) -> DataFrame:
        """Materialized feature vectors, reused by every tree model fit."""
        passthrough_cols = [
            name for name in (self.target, "fold") if name in self.rows.columns
        ]
        return materialize_training_vectors(
            self.preprocessing, self.rows, passthrough_cols
        )

    def fit(self, params: ModelParams) -> PipelineModel:
        """Fit on all rows. The returned pipeline includes preprocessing and adds a ``predicted`` column."""
        if isinstance(params, LeastSquaresParams):
            return PipelineModel(
                [
                    fit_least_squares(
                        self.rows, self.predictors, self.target, params.fit_intercept
                    )
                ]
            )
        stages = [*self.preprocessing.stages, self._fit_trees(params, self.vectors)]
        return PipelineModel(
            [*stages, self._within_target_range()]
            if isinstance(params, ForestParams)
            else stages
        )

    def cross_validate(
        self, param_grid: Sequence[ModelParams], measure_fit: bool = False
    ) -> list[Trial]:
        """Evaluate every parameter set on the same folds. Metrics are None if there are fewer than two folds.

        If ``measure_fit`` is set, also compute the training MSE of boosted models.
        """
        variances = dict(
            self.rows.groupBy("fold")
            .agg(unweighted.population_variance(self.target))
            .collect()
        )
        folds = sorted(variances) if len(variances) > 1 else []
        errors = self._fold_errors(param_grid, folds, measure_fit) if folds else {}
        return [
            Trial(
                params,
                mean_ignoring_none(errors[params, fold][0] for fold in folds),
                mean_ignoring_none(
                    1 - errors[params, fold][0] / variances[fold]
                    for fold in folds
                    if variances[fold]
                ),
                mean_ignoring_none(errors[params, fold][1] for fold in folds),
            )
            for params in param_grid
        ]

    def cross_validate_and_refit(
        self, param_grid: Sequence[Boosting], num_folds: int
    ) -> tuple[list[Trial], PipelineModel]:
        """Return the `cross_validate` trials, including training MSE, and the best model refitted on all rows.

        A long boosting run consists of thousands of short sequential jobs. If cross-validation leaves enough cores
        idle, the longest runs are speculatively fitted on all rows in parallel, avoiding a refit if one is selected.
        """
        spark = self.rows.sparkSession
        num_partitions = self.vectors.rdd.getNumPartitions()
        longest_runs = [
            max(group, key=lambda params: params.trees)
            for group in group_by_shared_fit(param_grid)
        ]
        speculative_runs = (
            longest_runs
            if len(longest_runs) * (num_folds + 1) * num_partitions
            <= spark.sparkContext.defaultParallelism
            else []
        )
        steps = {params: partial(self.fit, params) for params in speculative_runs}
        results = run_concurrently(
            spark,
            {
                "trials": partial(self.cross_validate, param_grid, measure_fit=True),
                **steps,
            },
        )
        best_params = select_best_trial(results["trials"]).setting
        return results["trials"], (
            results[best_params] if best_params in results else self.fit(best_params)
        )

    def _fold_errors(
        self, param_grid: Sequence[ModelParams], folds: Sequence[int], measure_fit: bool
    ) -> _FoldMetrics:
        """Run all fits concurrently and return the errors for each parameter set and fold."""
        linear_grid = [
            params for params in param_grid if isinstance(params, LeastSquaresParams)
        ]
        actions = [partial(self._linear_errors, linear_grid)] if linear_grid else []
        if groups := group_by_shared_fit(
            params for params in param_grid if params not in linear_grid
        ):
            vectors = self.vectors.coalesce(
                tasks_per_fold(self.rows.sparkSession, self.vectors.count(), len(folds))
            )
            for group in groups:
                actions += [
                    partial(self.tree_errors, group, vectors, fold, measure_fit)
                    for fold in folds
                ]
        results = run_concurrently(self.rows.sparkSession, dict(enumerate(actions)))
        return {
            key: error for errors in results.values() for key, error in errors.items()
        }

    def _linear_errors(self, param_grid: Sequence[LeastSquaresParams]) -> _FoldMetrics:
        moments_by_fold = collect_moments_by_group(
            self.rows, self.predictors, self.target, "fold"
        )
        errors = {}
        for fold, validation_moments in moments_by_fold.items():
            train_moments = Moments.merge(
                [
                    moments
                    for other_fold, moments in moments_by_fold.items()
                    if other_fold != fold
                ]
            )
            for params in param_grid:
                errors[params, fold] = (
                    validation_moments.squared_error(
                        train_moments.solve(params.fit_intercept)
                    ),
                    None,
                )
        return errors

    def tree_errors(
        self,
        group: Sequence[Boosting | ForestParams],
        vectors: DataFrame,
        fold: int,
        measure_fit: bool = False,
    ) -> _FoldMetrics:
        """Evaluate one group from `group_by_shared_fit` on ``fold``, training on the remaining folds."""
        longest_run = max(group, key=lambda params: params.trees)
        train_df = vectors.filter(f"fold != {fold}")
        validation_df = vectors.filter(f"fold = {fold}")
        model = self._fit_trees(longest_run, train_df)
        if isinstance(longest_run, ForestParams):
            return {
                (longest_run, fold): (
                    compute_regression_metrics(
                        predict(model, validation_df, self.target)
                    )
                    .first()
                    .mse,
                    None,
                )
            }
        validation_errors = model.evaluateEachIteration(validation_df, "squared")
        train_errors = (
            model.evaluateEachIteration(train_df, "squared")
            if measure_fit
            else [None] * longest_run.trees
        )
        return {
            (params, fold): (
                validation_errors[params.trees - 1],
                train_errors[params.trees - 1],
            )
            for params in group
        }

    def _fit_trees(
        self, params: Boosting | ForestParams, vectors: DataFrame
    ) -> Transformer:
        if isinstance(params, Boosting):
            # Halve the learning rate because MLlib fits each tree to twice the residuals.
            estimator = GBTRegressor(**get_gbt_kwargs(params), stepSize=params.rate / 2)
        else:
            estimator = RandomForestRegressor(
                numTrees=params.trees,
                maxDepth=_MLLIB_MAX_DEPTH if params.depth is None else params.depth,
                featureSubsetStrategy="all",
                seed=SEED,
            )
        return (
            estimator.setLabelCol(self.target)
            .setPredictionCol("predicted")
            .fit(vectors)
        )

    def _within_target_range(self) -> SQLTransformer:
        # A forest averages training targets, but floating-point error can push predictions just outside their range.
        lower_bound, upper_bound = map(
            double_literal,
            self.vectors.agg(F.min(self.target), F.max(self.target)).first(),
        )
        clip_expr = (
            f"least(greatest(predicted, {lower_bound}), {upper_bound}) AS predicted"
        )
        return SQLTransformer(
            statement=f"SELECT * EXCEPT (predicted), {clip_expr} FROM __THIS__"
        )


def tune(
    train: DataFrame, predictors: Sequence[str], search: Search
) -> tuple[PipelineModel, Trial]:
    """Run a cross-validated grid search for the customer score and refit the best model on the full training set."""
    training_set = TrainingSet(
        train.withColumn("fold", random_fold(search.folds)), predictors
    )
    best_trial = select_best_trial(training_set.cross_validate(search.settings))
    log.info(
        "Best setting: %s, with cross-validated MSE %s and R2 %s",
        best_trial.setting,
        best_trial.mse,
        best_trial.r2,
    )
    return training_set.fit(best_trial.setting), best_trial


def predict(model: Transformer, table: DataFrame, target: str = SCORE) -> DataFrame:
    """Return the input rows with the target added as ``actual`` and the prediction as ``predicted``."""
    return model.transform(table).selectExpr(
        *table.columns, f"{target} AS actual", "predicted"
    )


def save_model(model: PipelineModel, folder: str) -> str:
    """Save a model and its preprocessing to ``<folder>/model``, overwriting any existing model."""
    path = f"{folder}/model"
    model.write().overwrite().save(path)
    log.info("Saved the model to %s", path)
    return path


def mean_ignoring_none(values: Iterable[float | None]) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return fmean(non_null_values) if non_null_values else None
