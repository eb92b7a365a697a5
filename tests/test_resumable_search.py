"""Test that a resumed search skips completed fits and never reuses fits from different training data."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from shopmood.evaluation.regression import compute_regression_metrics
from shopmood.models import resumable, splits
from shopmood.models.preprocessing import get_score_predictors
from shopmood.models.resumable import FitSpec, resume_search
from shopmood.models.score_models import score_with_model
from shopmood.models.settings import Boosting, Search, build_param_grid
from shopmood.models.training import TrainingSet, predict
from shopmood.sources.schemas import SCORE
from shopmood.sources.storage import materialize
from tests.support import assert_same_rows, collect_sorted_tuples

SEARCH = Search(
    build_param_grid(
        Boosting, trees=(1, 2), depth=(2,), rate=(0.1,), row_share=(0.8, 1.0)
    ),
    folds=2,
)
SINGLE_CANDIDATE_SEARCH = Search([Boosting(trees=1, depth=2, rate=0.1)], folds=2)


@pytest.fixture(scope="module")
def customers(spark):
    """Synthetic customers whose score depends on ``signal``, with 75% in the training period."""
    df = spark.range(400, numPartitions=3).selectExpr(
        "string(id) AS customer_id",
        "double(id % 5) AS signal",
        "double(id % 7) AS other",
        f"1 + id % 5 + rand(1) AS {SCORE}",
        "if(id % 4 = 0, NULL, TIMESTAMP_NTZ '2017-05-01') AS last_review_date",
    )
    return materialize(df)


@pytest.fixture
def computed(monkeypatch):
    """Record every fit that is computed rather than reused."""
    fits = []
    original_tree_errors = TrainingSet.tree_errors

    def spy_tree_errors(training_set, group, vectors, fold):
        fits.extend(FitSpec(params, fold) for params in group)
        return original_tree_errors(training_set, group, vectors, fold)

    monkeypatch.setattr(TrainingSet, "tree_errors", spy_tree_errors)
    return fits


def test_resumed_search_skips_completed_fits_and_matches_uninterrupted_run(
    customers, computed, monkeypatch, tmp_path
):
    folder = f"{tmp_path}/stopped"
    original_touch = resumable.touch
    partial_df = resume_search(customers, folder, SEARCH, max_fits=3)
    assert (
        collect_sorted_tuples(partial_df.select("run_no", "is_best"))
        == [(1, False)] * 3
    )

    def touch_with_failure(spark, marker):
        if marker.endswith(failed_fit.name):
            raise ConnectionError(
                "made-up failure between a fit's outcome and its marker"
            )
        original_touch(spark, marker)

    failed_fit = FitSpec(Boosting(2, 2, 0.1), 1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(resumable, "touch", touch_with_failure)
        resume_search(customers, folder, SEARCH)
    assert not (tmp_path / "stopped" / "model").exists()

    resumed_df = resume_search(customers.repartition(5), folder, SEARCH)
    assert len(set(computed)) == 8 and computed[8:] == [failed_fit]
    assert collect_sorted_tuples(resumed_df.groupBy("run_no", "fitted_in").count()) == [
        (3, 1, 3),
        (3, 2, 4),
        (3, 3, 1),
    ]
    uninterrupted_df = resume_search(customers, f"{tmp_path}/unbroken", SEARCH)
    assert_same_rows(
        resumed_df.drop("run_no", "fitted_in"),
        uninterrupted_df.drop("run_no", "fitted_in"),
    )
    cv_results = (
        resumed_df.groupBy("trees", "row_share", "is_best")
        .agg(avg("mse").alias("mse"))
        .orderBy("mse")
        .collect()
    )
    assert [row.is_best for row in cv_results] == [True, False, False, False]
    assert (
        compute_regression_metrics(score_with_model(customers, f"{folder}/model"))
        .first()
        .r2
        > 0.8
    )


def test_fold_metrics_match_manual_fit(customers, tmp_path):
    train_df = splits.filter_by_split(splits.forecast_split(customers), "train")
    val_ids = np.array_split(
        sorted(key for (key,) in train_df.select("customer_id").collect()), 2
    )[1].tolist()
    fit_df = train_df.filter(~col("customer_id").isin(val_ids))
    val_df = train_df.filter(col("customer_id").isin(val_ids))
    model = TrainingSet(fit_df, get_score_predictors(customers)).fit(
        *SINGLE_CANDIDATE_SEARCH.settings
    )
    expected = (
        150,
        150,
        val_df.agg(avg(SCORE)).first()[0],
        *compute_regression_metrics(predict(model, val_df)).first()[1:],
    )
    result = resume_search(customers, str(tmp_path), SINGLE_CANDIDATE_SEARCH).filter(
        "fold = 1"
    )
    assert result.select(
        "fit_rows", "held_rows", "held_mean", "mse", "r2"
    ).first() == pytest.approx(expected)


def test_search_restarts_only_when_training_data_changes(customers, tmp_path):
    def resume_and_get_run_numbers(master_df, search=SINGLE_CANDIDATE_SEARCH):
        return [
            run
            for (run,) in collect_sorted_tuples(
                resume_search(master_df, str(tmp_path), search, max_fits=1).select(
                    "fitted_in"
                )
            )
        ]

    def replace_value(column, value, customer_id):
        return customers.withColumn(
            column,
            when(col("customer_id") == customer_id, value).otherwise(col(column)),
        )

    assert resume_and_get_run_numbers(customers, SEARCH) == [1]
    rebuilt_df = replace_value("other", 99.0, "4").withColumn(
        SCORE, col(SCORE) * (1 + 1e-15)
    )
    assert resume_and_get_run_numbers(rebuilt_df, SEARCH) == [
        1,
        2,
    ], "rounding and customers of other periods are no change"
    assert resume_and_get_run_numbers(replace_value("other", 5.000001, "5")) == [3]
    assert resume_and_get_run_numbers(replace_value("other", None, "5")) == [4]
    assert resume_and_get_run_numbers(
        replace_value("other", None, "5").replace("6", "new")
    ) == [5]
    assert resume_and_get_run_numbers(customers.filter("customer_id = '1'")) == []
