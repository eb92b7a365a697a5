"""Training workflows for the customer score. Each reads the master table and writes its outputs to a folder."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from shopmood.evaluation.regression import compute_regression_metrics
from shopmood.features.customers import impute_features
from shopmood.functions.times import format_day
from shopmood.models import settings, splits
from shopmood.models.preprocessing import get_leak_free_predictors, get_score_predictors
from shopmood.models.settings import Boosting, LeastSquaresParams, Search, ModelParams
from shopmood.models.splits import (
    FUTURE,
    HOLDOUT,
    TEST,
    TRAIN,
    Periods,
    filter_by_split,
)
from shopmood.models.training import (
    TrainingSet,
    Trial,
    select_best_trial,
    predict,
    save_model,
    tune,
)
from shopmood.session import run_concurrently
from shopmood.sources.csv_files import write_csv
from shopmood.sources.schemas import SCORE
from shopmood.sources.storage import materialize, create_small_df, store

log = logging.getLogger(__name__)

FORECAST_TABLE = "forecast.parquet"


@dataclass(frozen=True)
class TuningReport:
    best_params: str
    cv_mse: float | None
    cv_r2: float | None
    test_mse: float | None
    test_r2: float | None


@dataclass(frozen=True)
class Forecast:
    rows: DataFrame
    split_sizes: Mapping[str, int]
    report: TuningReport


def train_forecast(
    master: DataFrame,
    folder: str,
    search: Search = settings.FORECAST_SEARCH,
    periods: Periods = splits.FORECAST_PERIODS,
) -> Forecast:
    """Tune on the train period, evaluate on the test period, and write predictions for the future period.

    Each period is a filter on ``master``, which is scanned several times and should be stored in a columnar format.
    """
    customers = splits.forecast_split(master, periods)
    training_steps = {
        "sizes": partial(splits.split_sizes, customers, periods),
        "tuned": partial(
            tune,
            filter_by_split(customers, TRAIN),
            get_score_predictors(master),
            search,
        ),
    }
    sizes, (model, trial) = run_concurrently(
        master.sparkSession, training_steps
    ).values()
    future_df = predict(model, filter_by_split(customers, FUTURE))
    forecast_df = future_df.select(
        "customer_id",
        format_day("review_date").alias("review_day"),
        "actual",
        "predicted",
    )
    output_steps = {
        "report": partial(_report_and_save, model, trial, customers, folder),
        "forecast": partial(store, forecast_df, f"{folder}/{FORECAST_TABLE}"),
    }
    report, stored_df = run_concurrently(master.sparkSession, output_steps).values()
    log.info("Wrote the forecast: %d rows", sizes[FUTURE])
    return Forecast(stored_df, sizes, report)


def compare_boosting_settings(
    master: DataFrame, folder: str, search: Search = settings.FORECAST_SEARCH
) -> DataFrame:
    """Cross-validate a boosting grid on contiguous training folds, then refit, save and evaluate the best model.

    Ties are broken by the lowest ``column_share``, then ``rate``, ``depth``, ``trees`` and ``row_share``.
    """
    customers = splits.forecast_split(master)
    train_df = splits.with_contiguous_folds(
        filter_by_split(customers, TRAIN), search.folds
    )
    training_set = TrainingSet(train_df, get_score_predictors(master))
    train_count = train_df.count()
    param_grid = settings.sort_for_tie_breaking(search.settings)
    log.info(
        "Comparing on %d folds of %d customers: %s",
        search.folds,
        train_count,
        param_grid,
    )
    trials, model = training_set.cross_validate_and_refit(param_grid, search.folds)
    best_trial = select_best_trial(trials)
    log.info(
        "Best setting: %s, with cross-validated MSE %s and R2 %s",
        best_trial.setting,
        best_trial.mse,
        best_trial.r2,
    )
    test_mse, _ = _evaluate_and_save(model, customers, folder)
    rows = [
        (
            *astuple(trial.setting),
            search.folds,
            train_count,
            trial.fit_mse,
            trial.mse,
            trial.r2,
        )
        + ((True, test_mse) if trial is best_trial else (False, None))
        for trial in trials
    ]
    schema = (
        "trees int, depth int, rate double, row_share double, column_share double, folds int, train_rows bigint, "
        "fit_mse double, cv_mse double, cv_r2 double, is_best boolean, test_mse double"
    )
    return store(
        create_small_df(master.sparkSession, rows, schema).coalesce(1),
        f"{folder}/trials.parquet",
    )


def train_with_holdout(
    master: DataFrame,
    folder: str,
    search: Search,
    periods: Periods = splits.HOLDOUT_PERIODS,
) -> DataFrame:
    """Tune and evaluate on all numeric columns, export the unscored holdout set, and return test and holdout rows."""
    customers = materialize(splits.holdout_split(master, periods))
    model, trial = tune(
        filter_by_split(customers, TRAIN), get_score_predictors(master, drop=()), search
    )
    _report_and_save(model, trial, customers, folder)
    holdout_df = filter_by_split(customers, HOLDOUT)
    write_csv(holdout_df.drop("split"), f"{folder}/holdout.csv")
    predictions_df = predict(model, filter_by_split(customers, TEST)).select(
        "customer_id", "split", "actual", "predicted"
    )
    return predictions_df.union(
        holdout_df.selectExpr("customer_id", "split", SCORE, "double(NULL)")
    )


def compare_model_families(
    master: DataFrame,
    folder: str,
    families: Mapping[str, Sequence[ModelParams]] = settings.LEADERBOARD,
    num_folds: int = settings.LEADERBOARD_FOLDS,
) -> DataFrame:
    """Tune several model families on the same folds of a random split, then evaluate and save only the best model."""
    customers = splits.random_split(splits.filter_dated_customers(master))
    train_df = filter_by_split(customers, TRAIN).withColumn(
        "fold", splits.random_fold(num_folds)
    )
    training_set = TrainingSet(train_df, get_score_predictors(customers))
    trials = training_set.cross_validate(
        [params for grid in families.values() for params in grid]
    )
    best_by_family = {
        name: select_best_trial(t for t in trials if t.setting in grid)
        for name, grid in families.items()
    }
    best_trial = select_best_trial(best_by_family.values())
    best_family = next(
        name for name, trial in best_by_family.items() if trial is best_trial
    )
    test_metrics = _evaluate_and_save(
        training_set.fit(best_trial.setting), customers, folder
    )
    customer_count = customers.count()
    rows = [
        (
            name,
            customer_count,
            settings.as_json(trial.setting),
            trial.mse,
            trial.r2,
            name == best_family,
        )
        + (test_metrics if name == best_family else (None, None))
        for name, trial in best_by_family.items()
    ]
    schema = (
        "family string, customers bigint, best_params string, cv_mse double, cv_r2 double, is_best boolean, "
        "test_mse double, test_r2 double"
    )
    return store(
        create_small_df(master.sparkSession, rows, schema).coalesce(1),
        f"{folder}/leaderboard.parquet",
    )


def impute_with_training_medians(
    features: DataFrame, periods: Periods = splits.FORECAST_PERIODS
) -> DataFrame:
    """Split unimputed customer features by period and fill nulls with training medians, excluding the score column."""
    customers = splits.forecast_split(features, periods).selectExpr(
        "customer_id", "split", *features.columns[1:]
    )
    return impute_features(
        customers, fitted_on=filter_by_split(customers, TRAIN), exclude=[SCORE]
    )


def evaluate_without_leakage(
    features: DataFrame, folder: str, params: Boosting = settings.SCORE_MODEL_PARAMS
) -> DataFrame:
    """Score reviewed test customers without target or temporal leakage, using the training mean as a baseline."""
    customers = impute_with_training_medians(features).dropna(subset=[SCORE])
    train_df = filter_by_split(customers, TRAIN)
    model = TrainingSet(train_df, get_leak_free_predictors(features)).fit(params)
    baseline = lit(_mean_score(train_df)).alias("baseline")
    predictions_df = predict(model, filter_by_split(customers, TEST)).select(
        "customer_id", "actual", baseline, "predicted"
    )
    long_df = predictions_df.selectExpr(
        "actual", "predicted AS model", "baseline"
    ).unpivot("actual", None, "guess", "predicted")
    metrics_df = store(
        compute_regression_metrics(long_df, by=["guess"]),
        f"{folder}/test_metrics.parquet",
    )
    for row in metrics_df.collect():
        log.info("Test MSE of the %s: %s, R2 %s", row.guess, row.mse, row.r2)
    return predictions_df


def score_with_model(master: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and score the unscaled master table."""
    return predict(PipelineModel.load(model_path), master)


def linear_baseline(master: DataFrame) -> DataFrame:
    """Fit least squares without review predictors and return predictions for the train and test sets."""
    customers = splits.forecast_split(master)
    model = TrainingSet(
        filter_by_split(customers, TRAIN), get_leak_free_predictors(master)
    ).fit(LeastSquaresParams())
    return predict(model, filter_by_split(customers, TRAIN, TEST)).select(
        "customer_id", "split", "actual", "predicted"
    )


def tune_linear_baseline(
    master: DataFrame, folder: str, num_folds: int = 5
) -> DataFrame:
    """Cross-validate `linear_baseline` with and without an intercept on contiguous folds, and save the best model."""
    train_df = splits.with_contiguous_folds(
        filter_by_split(splits.forecast_split(master), TRAIN), num_folds
    )
    rows = []
    if train_df.count() >= num_folds:
        training_set = TrainingSet(train_df, get_leak_free_predictors(master))
        trials = training_set.cross_validate(settings.LINEAR_PARAM_GRID)
        best_trial = select_best_trial(trials)
        save_model(training_set.fit(best_trial.setting), folder)
        rows = [
            (trial.setting.fit_intercept, trial.mse, trial.r2, trial is best_trial)
            for trial in trials
        ]
    return create_small_df(
        master.sparkSession,
        rows,
        "fit_intercept boolean, cv_mse double, cv_r2 double, is_best boolean",
    )


def learning_curve(
    master: DataFrame, params: Boosting = settings.LEARNING_CURVE_PARAMS
) -> DataFrame:
    """Fit one boosted model and return its train and test MSE per iteration, along with a training-mean baseline."""
    customers = splits.forecast_split(master).dropna(subset=[SCORE])
    train_df = filter_by_split(customers, TRAIN)
    test_df = filter_by_split(customers, TEST)
    training_set = TrainingSet(train_df, get_score_predictors(master))
    booster = training_set.fit(params).stages[-1]
    train_errors = booster.evaluateEachIteration(training_set.vectors, "squared")
    baseline_df = test_df.select(
        col(SCORE).alias("actual"), lit(_mean_score(train_df)).alias("predicted")
    )
    baseline_metrics = compute_regression_metrics(baseline_df).first()
    test_errors, best_index = [None] * params.trees, 0
    if baseline_metrics.scored_rows:
        test_errors = list(
            booster.evaluateEachIteration(
                training_set.preprocessing.transform(test_df), "squared"
            )
        )
        best_index = test_errors.index(min(test_errors))
    rows = [
        (i + 1, train_errors[i], test_errors[i], baseline_metrics.mse, i == best_index)
        for i in range(params.trees)
    ]
    schema = "trees int, train_mse double, test_mse double, baseline_mse double, is_best boolean"
    return create_small_df(master.sparkSession, rows, schema)


def _report_and_save(
    model: PipelineModel, trial: Trial, customers: DataFrame, folder: str
) -> TuningReport:
    test_metrics = _evaluate_and_save(model, customers, folder)
    report = TuningReport(
        settings.as_json(trial.setting), trial.mse, trial.r2, *test_metrics
    )
    schema = "best_params string, cv_mse double, cv_r2 double, test_mse double, test_r2 double"
    store(
        create_small_df(customers.sparkSession, [astuple(report)], schema),
        f"{folder}/tuning_report.parquet",
    )
    return report


def _evaluate_and_save(
    model: PipelineModel, customers: DataFrame, folder: str
) -> tuple[float | None, float | None]:
    """Save a model and return its MSE and R2 on the test set."""
    metrics_df = compute_regression_metrics(
        predict(model, filter_by_split(customers, TEST))
    )
    steps = {"test": metrics_df.first, "save": partial(save_model, model, folder)}
    test_metrics = run_concurrently(customers.sparkSession, steps)["test"]
    log.info(
        "On %d test customers: MSE %s, R2 %s",
        test_metrics.scored_rows,
        test_metrics.mse,
        test_metrics.r2,
    )
    return test_metrics.mse, test_metrics.r2


def _mean_score(customers: DataFrame) -> float:
    return customers.agg(avg(SCORE)).first()[0]
