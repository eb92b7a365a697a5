"""Test training jobs against reference fits, reloaded models and held-out accuracy."""

import json

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr, lit

from shopmood.evaluation.regression import compute_regression_metrics
from shopmood.models import score_models, splits
from shopmood.models.least_squares import fit_least_squares
from shopmood.models.preprocessing import get_leak_free_predictors
from shopmood.models.settings import (
    FORECAST_SEARCH,
    QUICK_BOOSTING_SEARCH,
    QUICK_SCORE_MODEL_PARAMS,
    Boosting,
    Search,
    build_param_grid,
)
from shopmood.models.training import TrainingSet, predict
from shopmood.plans.modelling import jobs
from shopmood.sources.master_file import MASTER_FILE, read_master, write_master
from shopmood.sources.schemas import ORDERS, SCORE
from shopmood.sources.storage import materialize
from tests.support import assert_same_rows, read_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("features_built_once")

TINY_BOOSTING = Boosting(trees=3, depth=2, rate=0.1)


def squared_error(actual, predicted):
    return np.mean((actual - predicted) ** 2)


def predict_min_norm_least_squares(train_pdf, eval_pdf, predictors, fit_intercept=True):
    varying_cols = [name for name in predictors if train_pdf[name].nunique() > 1]
    mean = train_pdf[varying_cols].mean()
    std = train_pdf[varying_cols].std(ddof=0)
    intercept = train_pdf[SCORE].mean() if fit_intercept else 0
    coefficients = np.linalg.lstsq(
        (train_pdf[varying_cols] - mean) / std, train_pdf[SCORE] - intercept, rcond=1e-9
    )[0]
    return ((eval_pdf[varying_cols] - mean) / std) @ coefficients + intercept


@pytest.fixture(scope="module")
def by_period(busy_master):
    return (
        splits.forecast_split(busy_master)
        .toArrow()
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def master_dir(busy_master, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("master"))
    write_master(busy_master, folder)
    return folder


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic customers where ``signal`` determines dissatisfaction and ``other`` the rarer churn label."""
    customers = spark.range(1500, numPartitions=2).selectExpr(
        "string(id) AS customer_id",
        "rand(1) AS signal",
        "rand(2) AS other",
        "if(id % 5 = 0, NULL, rand(3)) AS gappy",
    )
    return materialize(
        customers.selectExpr(
            "*",
            "1 AS flat",
            "int(signal > 0.5) AS dissatisfied",
            "int(other > 0.9) AS churn_flag",
        )
    )


def test_linear_baseline_matches_numpy(spark, busy_dir, busy_master, by_period):
    predictions = (
        jobs.linear_score_model(spark, busy_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    train_pdf = by_period.query("split == 'train'")
    eval_pdf = by_period.query("split != 'future'")
    expected = predict_min_norm_least_squares(
        train_pdf, eval_pdf, get_leak_free_predictors(busy_master)
    )
    np.testing.assert_allclose(predictions["predicted"], expected, atol=1e-7)


def test_collinear_predictors_yield_min_norm_solution(busy_master, by_period):
    predictors = get_leak_free_predictors(busy_master)
    sample = by_period.head(12)
    model = fit_least_squares(
        busy_master.where(col("customer_id").isin(list(sample.index))),
        predictors,
        SCORE,
    )
    predictions = dict(
        model.transform(busy_master).select("customer_id", "predicted").collect()
    )
    expected = predict_min_norm_least_squares(sample, by_period, predictors)
    np.testing.assert_allclose(
        [predictions[key] for key in expected.index], expected, atol=1e-6
    )


def test_linear_baseline_predicts_null_without_training_labels(busy_master):
    unlabeled_df = busy_master.withColumn(SCORE, lit(None).cast("double"))
    assert collect_sorted_tuples(
        score_models.linear_baseline(unlabeled_df).select("predicted").distinct()
    ) == [(None,)]


def test_linear_cross_validation_matches_per_fold_refit(
    spark, busy_dir, busy_master, by_period, tmp_path
):
    train_pdf = by_period.query("split == 'train'")
    predictors = get_leak_free_predictors(busy_master)
    folds = [
        train_pdf.iloc[indices]
        for indices in np.array_split(np.arange(len(train_pdf)), 5)
    ]
    expected = []
    for intercept in (True, False):
        predictions = [
            predict_min_norm_least_squares(
                train_pdf.drop(fold.index), fold, predictors, intercept
            )
            for fold in folds
        ]
        errors = np.array(
            [
                squared_error(fold[SCORE], values)
                for fold, values in zip(folds, predictions, strict=True)
            ]
        )
        r2 = 1 - errors / [fold[SCORE].var(ddof=0) for fold in folds]
        expected.append(
            {
                "fit_intercept": intercept,
                "cv_mse": errors.mean(),
                "cv_r2": r2.mean(),
                "is_best": intercept,
            }
        )
    assert_same_rows(
        jobs.cross_validated_grid_search(spark, busy_dir, str(tmp_path)),
        expected,
        tolerance=1e-7,
    )
    scored_df = score_models.score_with_model(
        splits.forecast_split(busy_master), f"{tmp_path}/linear/model"
    )
    mean_residual = (
        scored_df.where("split = 'train'")
        .selectExpr("avg(actual - predicted)")
        .first()[0]
    )
    assert mean_residual == pytest.approx(0, abs=1e-9)


def test_cross_validation_is_empty_with_too_few_customers(busy_master, tmp_path):
    assert score_models.tune_linear_baseline(
        busy_master.limit(4), str(tmp_path)
    ).isEmpty()


def test_shared_fit_metrics_match_independent_fit(planted):
    df = planted.withColumn("fold", splits.random_fold(2))
    predictors, (small_params, large_params) = ["signal", "other"], build_param_grid(
        Boosting, trees=(2, 4), depth=(2,), rate=(0.1,)
    )
    shared_metrics = TrainingSet(df, predictors, "churn_flag").cross_validate(
        [small_params, large_params]
    )[0]
    independent_metrics = []
    for fold in range(2):
        model = TrainingSet(df.where(f"fold != {fold}"), predictors, "churn_flag").fit(
            small_params
        )
        independent_metrics.append(
            compute_regression_metrics(
                predict(model, df.where(f"fold = {fold}"), "churn_flag")
            ).first()[1:]
        )
    assert (shared_metrics.mse, shared_metrics.r2) == pytest.approx(
        np.mean(independent_metrics, axis=0)
    )


def test_trees_after_the_first_are_scaled_by_learning_rate(spark):
    # The first stump fits the effect of a. Each later one removes 10% of b's residual, scaling the MSE by 0.81.
    df = (
        spark.range(400)
        .selectExpr("id % 2 AS a", "id DIV 2 % 2 AS b")
        .selectExpr("*", "double(10 * a + b) AS y")
    )
    training_set = TrainingSet(df, ["a", "b"], "y")
    booster = training_set.fit(Boosting(trees=4, depth=1, rate=0.1)).stages[-1]
    errors = booster.evaluateEachIteration(training_set.vectors, "squared")
    assert list(errors) == pytest.approx(0.25 * 0.81 ** np.arange(4))


def test_tuning_reports_all_candidates_and_evaluates_saved_best_model(
    spark, master_dir, busy_master, by_period, tmp_path
):
    search = Search(
        build_param_grid(Boosting, trees=(2, 4), depth=(3,), rate=(0.05, 0.1)), 2
    )
    report = (
        jobs.tune_score_model(spark, master_dir, str(tmp_path), search)
        .orderBy("rate", "trees")
        .toPandas()
    )
    assert len(report) == 4 and set(report["train_rows"]) == {
        len(by_period.query("split == 'train'"))
    }
    assert (report.groupby("rate")["fit_mse"].diff().dropna() < 0).all() and (
        report["cv_r2"] > 0.5
    ).all()
    assert (
        list(report.index[report["is_best"]])
        == list(report["test_mse"].dropna().index)
        == [report["cv_mse"].idxmin()]
    )
    test_df = splits.filter_by_split(splits.forecast_split(busy_master), "test")
    metrics = compute_regression_metrics(
        score_models.score_with_model(test_df, f"{tmp_path}/tuning/model")
    ).first()
    assert metrics.mse == pytest.approx(report["test_mse"].max())


def test_forecast_param_grid_has_all_combinations():
    assert len(set(FORECAST_SEARCH.settings)) == 48


def test_forecast_beats_mean_baseline_and_matches_saved_model(
    spark, master_dir, by_period, tmp_path
):
    forecast_df = jobs.train_score_forecast(
        spark, master_dir, str(tmp_path), QUICK_BOOSTING_SEARCH
    )
    predictions = forecast_df.toPandas().set_index("customer_id").sort_index()
    future_pdf = by_period.query("split == 'future'")
    assert (
        predictions["review_day"].to_dict()
        == future_pdf["review_date"].dt.strftime("%Y-%m-%d").to_dict()
    )
    reviewed = predictions[~future_pdf["was_repaired"]]
    train_mean = by_period.query("split == 'train'")[SCORE].mean()
    assert (
        squared_error(reviewed["actual"], reviewed["predicted"])
        < squared_error(reviewed["actual"], train_mean) / 2
    )

    scored_df = score_models.score_with_model(
        read_master(spark, f"{master_dir}/{MASTER_FILE}"), f"{tmp_path}/model"
    )
    assert (
        predictions["predicted"].to_dict().items()
        <= dict(scored_df.select("customer_id", "predicted").collect()).items()
    )
    daily_df = jobs.forecast_by_day(spark, "unused", str(tmp_path)).selectExpr(
        "string(review_day)", "predicted_mean"
    )
    assert dict(daily_df.collect()) == pytest.approx(
        predictions.groupby("review_day")["predicted"].mean().to_dict()
    )
    (report,) = read_rows(tmp_path, "tuning_report")
    assert json.loads(report["best_params"])["trees"] >= 10
    assert min(report["cv_r2"], report["test_r2"]) > 0.5


def test_forecast_fails_on_missing_or_invalid_master_table(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.train_score_forecast(spark, str(tmp_path), str(tmp_path))
    (tmp_path / MASTER_FILE).write_text("a,b\n1,2\n")
    with pytest.raises(Exception, match=MASTER_FILE):
        jobs.train_score_forecast(spark, str(tmp_path), str(tmp_path))
    assert not (tmp_path / "model").exists()


def test_labels_after_cutoff_do_not_leak_into_training(busy_master, tmp_path):
    search = Search(
        build_param_grid(
            Boosting,
            trees=(1, 2),
            depth=(2,),
            rate=(0.1,),
            row_share=(0.8,),
            column_share=(0.8,),
        ),
        2,
    )
    corrupted_df = busy_master.withColumn(
        SCORE, expr(f"if(last_review_date < '2018-02-01', {SCORE}, -99)")
    )
    original_forecast, corrupted_forecast = (
        score_models.train_forecast(
            master_df.coalesce(1), str(tmp_path / name), search
        ).rows.drop("actual")
        for name, master_df in (("plain", busy_master), ("scrambled", corrupted_df))
    )
    assert_same_rows(original_forecast, corrupted_forecast)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.train_forest_with_holdout, "forest"),
        (jobs.train_boosted_with_holdout, "boosted"),
    ],
)
def test_holdout_stays_unscored_and_is_exported(
    spark, busy_master, master_dir, tmp_path, job, name
):
    predictions = job(
        spark, master_dir, str(tmp_path), **jobs.QUICK[job.__name__]
    ).toPandas()
    customers = splits.holdout_split(busy_master)
    train_labels = customers.where("split = 'train'").select(SCORE).toPandas()[SCORE]
    test_pdf = predictions.query("split == 'test'")
    assert len(predictions) == customers.count() - len(train_labels)
    assert (
        predictions["predicted"].isna() == (predictions["split"] == "holdout")
    ).all()
    assert (
        squared_error(test_pdf["actual"], test_pdf["predicted"])
        < squared_error(test_pdf["actual"], train_labels.mean()) / 2
    )
    assert (
        name != "forest"
        or test_pdf["predicted"].between(train_labels.min(), train_labels.max()).all()
    )
    exported_df = read_master(spark, f"{tmp_path}/{name}/holdout.csv")
    assert_same_rows(exported_df, customers.where("split = 'holdout'").drop("split"))
    assert (
        "predicted"
        in PipelineModel.load(f"{tmp_path}/{name}/model").transform(exported_df).columns
    )


def test_leaderboard_tests_and_saves_only_best_model(
    spark, busy_dir, busy_master, tmp_path
):
    rows = jobs.model_leaderboard(
        spark, busy_dir, str(tmp_path), **jobs.QUICK["model_leaderboard"]
    ).collect()
    assert {row.family for row in rows} == {
        "linear",
        "forest",
        "shallow_boosting",
        "deep_boosting",
    }
    (best,) = [row for row in rows if row.is_best]
    assert best.cv_mse == min(row.cv_mse for row in rows)
    assert best.cv_r2 > 0.5
    assert all(row.test_mse is None for row in rows if not row.is_best)
    customers = splits.random_split(splits.filter_dated_customers(busy_master))
    scored_df = score_models.score_with_model(
        splits.filter_by_split(customers, "test"), f"{tmp_path}/leaderboard/model"
    )
    assert compute_regression_metrics(scored_df).first()[1:] == pytest.approx(
        (best.test_mse, best.test_r2)
    )
    assert best.customers == customers.count()


def test_saved_model_reproduces_predictions(spark, busy_dir, busy_master):
    predictions = jobs.score_with_saved_model(
        spark, busy_dir, setting=QUICK_SCORE_MODEL_PARAMS
    ).toPandas()
    assert len(predictions) == busy_master.count()
    assert (predictions["predicted"] == predictions["predicted_before_save"]).all()
    assert (
        squared_error(predictions["actual"], predictions["predicted"])
        < predictions["actual"].var() / 2
    )


def test_leak_free_model_is_evaluated_against_mean_baseline(spark, busy_dir, tmp_path):
    predictions = jobs.leak_free_score_model(
        spark, busy_dir, str(tmp_path), TINY_BOOSTING
    ).toPandas()
    reported_mse = {
        row["guess"]: row["mse"]
        for row in read_rows(f"{tmp_path}/leak_free", "test_metrics")
    }
    assert predictions["baseline"].nunique() == 1
    assert reported_mse["baseline"] == pytest.approx(
        squared_error(predictions["actual"], predictions["baseline"])
    )
    assert reported_mse["model"] == pytest.approx(
        squared_error(predictions["actual"], predictions["predicted"])
    )
    assert (
        reported_mse["model"] > reported_mse["baseline"] / 2
    ), "only a leak could predict the score this well"


def test_training_error_decreases_over_boosting_rounds(spark, busy_dir, by_period):
    curve = jobs.boosting_round_errors(
        spark, busy_dir, Boosting(trees=12, depth=3, rate=0.1)
    ).toPandas()
    train_labels, test_labels = (
        by_period.query(f"split == '{name}'")[SCORE] for name in ("train", "test")
    )
    assert list(curve["trees"]) == list(range(1, 13))
    assert curve["train_mse"].is_monotonic_decreasing
    assert curve["baseline_mse"].unique() == pytest.approx(
        [squared_error(test_labels, train_labels.mean())]
    )
    assert list(curve.index[curve["is_best"]]) == [curve["test_mse"].idxmin()]
    assert curve["test_mse"].min() < curve["baseline_mse"].min() / 2


@pytest.mark.parametrize(
    "job", [jobs.dissatisfaction_classifier, jobs.churn_classifier]
)
def test_classifier_jobs_score_all_customers_in_edge_case_data(spark, awkward_dir, job):
    predictions = job(spark, awkward_dir, setting=TINY_BOOSTING).toPandas()
    assert set(predictions["customer_id"]) == {
        order["customer_id"] for order in read_rows(awkward_dir, ORDERS)
    } - {None}
    assert predictions["probability"].between(0, 1).all()
    assert (predictions["predicted"] == (predictions["probability"] > 0.5)).all()


def test_importance_jobs_agree_and_cover_all_behaviour_features(spark, busy_dir):
    importances = (
        jobs.compare_feature_importances(spark, busy_dir, setting=TINY_BOOSTING)
        .toPandas()
        .set_index("feature")
    )
    assert list(importances.sum()) == pytest.approx([1, 1])
    for job, name in (
        (jobs.dissatisfaction_feature_ranking, "dissatisfied"),
        (jobs.churn_feature_ranking, "churn"),
    ):
        ranking = (
            job(spark, busy_dir, setting=TINY_BOOSTING).toPandas().set_index("feature")
        )
        assert list(ranking["importance_rank"]) == list(range(1, 19))
        assert importances[f"importance_{name}"].to_dict() == pytest.approx(
            ranking["importance"].to_dict()
        )
