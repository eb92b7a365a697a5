"""Tree model training avoids unnecessary waiting, shuffles and checkpoints."""

from threading import Barrier

import pytest
from pyspark.ml.regression import GBTRegressor

from shopmood.models import preprocessing
from shopmood.models.resumable import resume_search
from shopmood.models.score_models import compare_boosting_settings
from shopmood.models.settings import Boosting, Search, build_param_grid
from shopmood.models.training import TrainingSet
from shopmood.sources.schemas import SCORE
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import materialize
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def customers(spark):
    """Return synthetic customers for the training and test periods, with scores derived from two features."""
    df = spark.range(400, numPartitions=8).selectExpr(
        "string(id) AS customer_id",
        "double(id % 5) AS signal",
        "double(id % 7) AS other",
        f"double(1 + id % 5 + id % 7 / 8) AS {SCORE}",
        "if(id % 4 = 0, TIMESTAMP_NTZ '2018-03-01', TIMESTAMP_NTZ '2017-05-01') AS last_review_date",
    )
    return materialize(df)


def mock_default_parallelism(monkeypatch, spark, num_cores):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)


def test_refit_concurrent_with_cross_validation_matches_sequential_result(
    spark, customers, monkeypatch, tmp_path
):
    search_config = Search(
        build_param_grid(Boosting, trees=(1, 3), depth=(1,), rate=(0.1,)), folds=2
    )
    mock_default_parallelism(monkeypatch, spark, 2)
    sequential_result = compare_boosting_settings(
        customers, f"{tmp_path}/in_turn", search_config
    )
    fit_barrier = Barrier(3, timeout=30)
    original_fit = GBTRegressor.fit

    def fit_after_barrier(estimator, features_df):
        fit_barrier.wait()
        return original_fit(estimator, features_df)

    mock_default_parallelism(monkeypatch, spark, 3)
    monkeypatch.setattr(GBTRegressor, "fit", fit_after_barrier)
    assert_same_rows(
        compare_boosting_settings(customers, f"{tmp_path}/at_once", search_config),
        sequential_result,
    )


def test_search_caches_features_across_fits_then_unpersists(
    customers, monkeypatch, tmp_path
):
    calls = []
    original_tree_errors = TrainingSet.tree_errors

    def spy_tree_errors(training_set, param_group, features_df, fold):
        calls.append(
            (features_df, get_physical_plan(features_df.filter(f"fold != {fold}")))
        )
        return original_tree_errors(training_set, param_group, features_df, fold)

    monkeypatch.setattr(TrainingSet, "tree_errors", spy_tree_errors)
    resume_search(
        customers, str(tmp_path), Search([Boosting(1, 1, 0.1)], folds=3), max_fits=2
    )
    assert ["InMemoryTableScan" in plan for _, plan in calls] == [True, True]
    assert not any(features_df.storageLevel.useMemory for features_df, _ in calls)


@pytest.mark.parametrize(("most_rows", "tasks"), [(1000, 2), (60, 5)])
def test_search_divides_cores_across_folds(
    spark, customers, monkeypatch, tmp_path, most_rows, tasks
):
    mock_default_parallelism(monkeypatch, spark, 6)
    monkeypatch.setattr(preprocessing, "MIN_ROWS_PER_TRAINING_TASK", 10)
    monkeypatch.setattr(preprocessing, "MAX_ROWS_PER_TRAINING_TASK", most_rows)
    resume_search(
        customers, str(tmp_path), Search([Boosting(1, 1, 0.1)], folds=3), max_fits=0
    )
    assert SnapshotStore(spark, str(tmp_path)).read_note("layout")["tasks"] == tasks


def test_short_cross_validation_divides_cores_and_disables_checkpointing(
    spark, customers, monkeypatch
):
    calls, original_fit = [], GBTRegressor.fit

    def spy_fit(estimator, features_df):
        calls.append(
            (features_df.rdd.getNumPartitions(), estimator.getCheckpointInterval())
        )
        return original_fit(estimator, features_df)

    mock_default_parallelism(monkeypatch, spark, 2)
    monkeypatch.setattr(preprocessing, "MIN_ROWS_PER_TRAINING_TASK", 10)
    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    training_set = TrainingSet(
        customers.selectExpr("*", "int(customer_id) % 2 AS fold"), ["signal", "other"]
    )
    training_set.cross_validate([Boosting(2, 1, 0.1)])
    assert calls == [(1, -1), (1, -1)]
    training_set.fit(Boosting(20, 1, 0.1))
    assert calls[-1][1] == 10, "a long run still cuts its lineage"
