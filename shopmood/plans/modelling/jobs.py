"""Jobs that train, compare and apply the customer score, dissatisfaction and churn models.

The jobs default to full-size models, which can take hours; `QUICK` holds the arguments for a small initial
run. The score models can also run standalone from a stored master table: pass its folder as ``data_dir``.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopmood.evaluation.regression import compare_daily_forecast
from shopmood.models import classifiers, resumable, risk, score_models, settings
from shopmood.models.preprocessing import get_score_predictors
from shopmood.models.settings import Boosting, Search, ModelParams
from shopmood.models.splits import TRAIN, forecast_split, filter_by_split
from shopmood.models.training import TrainingSet, predict, save_model
from shopmood.plans.inputs import (
    load_customer_behaviour,
    load_labelled_customers,
    master,
    resolve_output_folder,
    load_or_build_master,
    compute_unimputed_features,
)
from shopmood.session import run_concurrently
from shopmood.sources.storage import exists, materialize, store

QUICK = {
    "satisfaction_run": {"search": settings.QUICK_BOOSTING_SEARCH},
    "scheduled_refresh": {"search": settings.QUICK_BOOSTING_SEARCH},
    "train_score_forecast": {"search": settings.QUICK_BOOSTING_SEARCH},
    "forecast_by_day": {"search": settings.QUICK_BOOSTING_SEARCH},
    "tune_score_model": {"search": settings.NARROW_FORECAST_SEARCH},
    "search_score_model": {"search": settings.QUICK_BOOSTING_SEARCH},
    "train_forest_with_holdout": {"search": settings.QUICK_FOREST_SEARCH},
    "train_boosted_with_holdout": {"search": settings.QUICK_BOOSTING_SEARCH},
    "model_leaderboard": {
        "families": settings.QUICK_LEADERBOARD,
        "folds": settings.QUICK_FOLDS,
    },
    "leak_free_score_model": {"setting": settings.QUICK_SCORE_MODEL_PARAMS},
    "score_with_saved_model": {"setting": settings.QUICK_SCORE_MODEL_PARAMS},
    "dissatisfaction_classifier": {"setting": settings.QUICK_CLASSIFIER_PARAMS},
    "churn_classifier": {"setting": settings.QUICK_CLASSIFIER_PARAMS},
    "train_risk_models": {"setting": settings.QUICK_CLASSIFIER_PARAMS},
    "flag_customers_at_risk": {"setting": settings.QUICK_CLASSIFIER_PARAMS},
    "dissatisfaction_feature_ranking": {"setting": settings.QUICK_CLASSIFIER_PARAMS},
    "churn_feature_ranking": {"setting": settings.QUICK_CLASSIFIER_PARAMS},
    "compare_feature_importances": {"setting": settings.QUICK_CLASSIFIER_PARAMS},
}


def train_score_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: Search = settings.FORECAST_SEARCH,
) -> DataFrame:
    """Tune and evaluate a gradient-boosted score model on historical customers, then forecast the latest two months."""
    folder = resolve_output_folder(spark, output_dir)
    return score_models.train_forecast(
        materialize(load_or_build_master(spark, data_dir, folder)), folder, search
    ).rows


def tune_score_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: Search = settings.FORECAST_SEARCH,
) -> DataFrame:
    """Return the boosted score model's errors per hyperparameter set, and refit, save and evaluate the best model."""
    folder = f"{resolve_output_folder(spark, output_dir)}/tuning"
    return score_models.compare_boosting_settings(
        master(spark, data_dir), folder, search
    )


def search_score_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: Search = settings.FORECAST_SEARCH,
    max_fits: int | None = None,
) -> DataFrame:
    """Start or resume the boosted score model's hyperparameter search, and return the error of each completed fit.

    Runs with the same ``output_dir`` skip completed fits unless the training data has changed. Each run performs at
    most ``max_fits`` fits. When the search is complete, the best model is refitted and saved.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/search"
    return resumable.resume_search(master(spark, data_dir), folder, search, max_fits)


def forecast_by_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: Search = settings.FORECAST_SEARCH,
) -> DataFrame:
    """Compare the forecast in ``output_dir`` with actual scores by day, training first if no forecast exists."""
    folder = resolve_output_folder(spark, output_dir)
    if not exists(spark, f"{folder}/{score_models.FORECAST_TABLE}/_SUCCESS"):
        train_score_forecast(spark, data_dir, folder, search)
    return compare_daily_forecast(
        spark.read.parquet(f"{folder}/{score_models.FORECAST_TABLE}")
    )


def train_forest_with_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: Search = settings.FOREST_SEARCH,
) -> DataFrame:
    """Tune, evaluate and save a random forest score model, keeping the last quarter as an unscored holdout."""
    folder = resolve_output_folder(spark, output_dir)
    customers = load_or_build_master(spark, data_dir, folder)
    return score_models.train_with_holdout(customers, f"{folder}/forest", search)


def train_boosted_with_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: Search = settings.BOOSTING_SEARCH,
) -> DataFrame:
    """Tune, evaluate and save a gradient-boosted score model, keeping the last quarter as an unscored holdout."""
    folder = resolve_output_folder(spark, output_dir)
    customers = load_or_build_master(spark, data_dir, folder)
    return score_models.train_with_holdout(customers, f"{folder}/boosted", search)


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Mapping[str, Sequence[ModelParams]] = settings.LEADERBOARD,
    folds: int = settings.LEADERBOARD_FOLDS,
) -> DataFrame:
    """Tune four model families for the score, select the best by cross-validation, then evaluate and save it."""
    folder = f"{resolve_output_folder(spark, output_dir)}/leaderboard"
    return score_models.compare_model_families(
        master(spark, data_dir), folder, families, folds
    )


def leak_free_score_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setting: Boosting = settings.SCORE_MODEL_PARAMS,
) -> DataFrame:
    """Evaluate the score model without target leakage by excluding all features derived from reviews."""
    folder = f"{resolve_output_folder(spark, output_dir)}/leak_free"
    return score_models.evaluate_without_leakage(
        compute_unimputed_features(spark, data_dir), folder, setting
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setting: Boosting = settings.SCORE_MODEL_PARAMS,
) -> DataFrame:
    """Fit, save and reload a score model, and write each customer's prediction from the original and reloaded models."""
    customers = master(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/scoring"
    model = TrainingSet(
        filter_by_split(forecast_split(customers), TRAIN),
        get_score_predictors(customers),
    ).fit(setting)
    original_predictions = (
        predict(model, customers)
        .drop("actual")
        .withColumnRenamed("predicted", "predicted_before_save")
    )
    reloaded_predictions = score_models.score_with_model(
        original_predictions, save_model(model, folder)
    )
    scores = reloaded_predictions.select(
        "customer_id", "actual", "predicted", "predicted_before_save"
    )
    return store(scores, f"{folder}/scores.parquet")


def linear_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares baseline for the score from spend, delivery, timing and payment features."""
    return score_models.linear_baseline(master(spark, data_dir))


def cross_validated_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the linear baseline with and without an intercept, then refit and save the better model."""
    return score_models.tune_linear_baseline(
        master(spark, data_dir), f"{resolve_output_folder(spark, output_dir)}/linear"
    )


def boosting_round_errors(
    spark: SparkSession,
    data_dir: str,
    setting: Boosting = settings.LEARNING_CURVE_PARAMS,
) -> DataFrame:
    """Return the train and test error of shallow boosted trees after each round, to help choose the number of trees."""
    return score_models.learning_curve(master(spark, data_dir), setting)


def dissatisfaction_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setting: Boosting = settings.CLASSIFIER_PARAMS,
) -> DataFrame:
    """Fit and evaluate a class-weighted classifier for customers with any order not scored 4 or 5."""
    return _run_classifier_job(spark, data_dir, output_dir, "dissatisfied", setting)


def churn_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setting: Boosting = settings.CLASSIFIER_PARAMS,
) -> DataFrame:
    """Fit and evaluate a class-weighted classifier for customers with any review score of 2 or less."""
    return _run_classifier_job(spark, data_dir, output_dir, "churn_flag", setting)


def train_risk_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setting: Boosting = settings.CLASSIFIER_PARAMS,
) -> DataFrame:
    """Fit and save the dissatisfaction and churn models, and return each model's threshold and test metrics."""
    splits = risk.split_by_target(materialize(load_labelled_customers(spark, data_dir)))
    return risk.train_risks(
        splits, f"{resolve_output_folder(spark, output_dir)}/risk", setting=setting
    )


def flag_customers_at_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setting: Boosting = settings.CLASSIFIER_PARAMS,
) -> DataFrame:
    """Flag current customers using the risk models saved in ``output_dir``, training first if any model is missing."""
    customers = materialize(load_labelled_customers(spark, data_dir))
    folder = f"{resolve_output_folder(spark, output_dir)}/risk"
    if not all(map(risk.RiskModels(spark, folder).was_trained, risk.RISKS)):
        risk.train_risks(risk.split_by_target(customers), folder, setting=setting)
    return risk.score_risks(
        dict.fromkeys(risk.RISKS, customers.drop(*risk.RISKS.values())), folder
    )


def dissatisfaction_feature_ranking(
    spark: SparkSession,
    data_dir: str,
    top: int = 100,
    setting: Boosting = settings.CLASSIFIER_PARAMS,
) -> DataFrame:
    """Rank purchase, payment and delivery features by their importance for predicting dissatisfaction."""
    return classifiers.rank_features(
        _materialize_behaviour(spark, data_dir), "dissatisfied", top, setting
    )


def churn_feature_ranking(
    spark: SparkSession,
    data_dir: str,
    top: int = 100,
    setting: Boosting = settings.CLASSIFIER_PARAMS,
) -> DataFrame:
    """Rank purchase, payment and delivery features by their importance for predicting churn."""
    return classifiers.rank_features(
        _materialize_behaviour(spark, data_dir), "churn_flag", top, setting
    )


def compare_feature_importances(
    spark: SparkSession,
    data_dir: str,
    top: int = 30,
    setting: Boosting = settings.CLASSIFIER_PARAMS,
) -> DataFrame:
    """Compare behavioural feature importances between the dissatisfaction and churn models."""
    behaviour = _materialize_behaviour(spark, data_dir)
    labels = {"dissatisfied": "dissatisfied", "churn": "churn_flag"}
    ranking_actions = {
        name: partial(classifiers.rank_features, behaviour, label, top, setting)
        for name, label in labels.items()
    }
    return classifiers.compare_rankings(run_concurrently(spark, ranking_actions))


def _materialize_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(load_customer_behaviour(spark, data_dir))


def _run_classifier_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    label: str,
    setting: Boosting,
) -> DataFrame:
    customers = materialize(load_labelled_customers(spark, data_dir))
    folder = f"{resolve_output_folder(spark, output_dir)}/{label}"
    return classifiers.train_classifier(customers, label, folder, setting=setting)
