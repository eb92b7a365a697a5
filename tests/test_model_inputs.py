"""Tests for train/test splits, cross-validation folds and feature preprocessing."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import desc, month, year

from shopmood.models import preprocessing, splits
from shopmood.models.preprocessing import Scaling
from shopmood.plans.modelling import datasets
from shopmood.sources.schemas import SCORE
from shopmood.sources.storage import create_small_df
from tests.support import collect_sorted_tuples


def make_labeled_customers(spark, count, positives=0):
    return spark.range(count).selectExpr(
        "concat('c', id) AS customer_id", f"int(id < {positives}) AS label"
    )


def test_split_period_includes_entire_end_date(spark):
    timestamps = [
        datetime(2016, 9, 30, 23),
        datetime(2018, 1, 31, 23, 59, 59),
        datetime(2018, 2, 1),
        None,
    ]
    master_df = create_small_df(
        spark, enumerate(timestamps), "customer_id int, last_review_date timestamp_ntz"
    )
    split_df = splits.forecast_split(master_df).select(
        "customer_id", "split", "was_repaired"
    )
    assert collect_sorted_tuples(split_df) == [
        (1, "train", False),
        (2, "test", False),
        (3, "future", True),
    ]
    assert splits.forecast_split(master_df, default_date=None).count() == 2
    sizes = splits.split_sizes(splits.holdout_split(master_df), splits.HOLDOUT_PERIODS)
    assert sizes == {"train": 2, "test": 0, "holdout": 0}


@pytest.mark.parametrize("split", [splits.random_split, splits.stratified_split])
def test_random_splits_depend_on_seed_but_not_row_order(spark, split):
    customers = make_labeled_customers(spark, 3000, 500)
    baseline = collect_sorted_tuples(split(customers))
    assert baseline == collect_sorted_tuples(
        split(customers.repartition(7).sortWithinPartitions(desc("customer_id")))
    )
    assert baseline != collect_sorted_tuples(split(customers, seed=1))
    assert abs(sum(row[-1] == "test" for row in baseline) - 600) <= 2 * 3000**0.5 + 1


@pytest.mark.parametrize(
    ("count", "positives"), [(1, 1), (19, 3), (40, 0), (20_016, 16)]
)
def test_stratified_split_holds_out_20_percent_per_class_with_balanced_weights(
    spark, count, positives
):
    rows = splits.with_class_weights(
        splits.stratified_split(make_labeled_customers(spark, count, positives))
    ).toPandas()
    for label, size in ((0, count - positives), (1, positives)):
        assert (
            abs(len(rows.query(f"label == {label} and split == 'test'")) - size / 5)
            <= 1
        )
    assert (rows["weight"].isna() == (rows["split"] == "test")).all()
    weight_totals = rows.groupby("label")["weight"].sum()
    assert weight_totals.min() == pytest.approx(weight_totals.max())


@pytest.mark.parametrize(
    ("count", "folds", "sizes"),
    [(13, 5, [3, 3, 3, 2, 2]), (6, 3, [2, 2, 2]), (2, 5, [1, 1])],
)
def test_contiguous_folds_assign_remainder_to_first_folds(spark, count, folds, sizes):
    numbered_df = spark.range(1, count + 1).selectExpr(
        "id AS position", f"{count} AS row_total"
    )
    fold_ids = [
        row[0] for row in numbered_df.select(splits.contiguous_fold(folds)).collect()
    ]
    assert fold_ids == [fold for fold, size in enumerate(sizes) for _ in range(size)]


def test_random_folds_are_evenly_sized_within_training_set(spark):
    train_df = splits.filter_by_split(
        splits.random_split(make_labeled_customers(spark, 10_000)), "train"
    )
    sizes = Counter(row[0] for row in train_df.select(splits.random_fold(5)).collect())
    assert [sizes[fold] for fold in range(5)] == pytest.approx([1600] * 5, rel=0.1)


@pytest.mark.usefixtures("features_built_once")
def test_random_split_job_drops_and_logs_customers_without_review_date(
    spark, busy_dir, busy_master, caplog
):
    with caplog.at_level("INFO", "shopmood"):
        split_df = datasets.random_split(spark, busy_dir)
    dated_df = busy_master.dropna(subset=["last_review_date"])
    expected = dated_df.select(
        "customer_id", year("last_review_date"), month("last_review_date"), SCORE
    )
    assert collect_sorted_tuples(split_df.drop("split")) == collect_sorted_tuples(
        expected
    )
    assert f"Dropped {busy_master.count() - dated_df.count()} customers" in caplog.text


def test_stratified_split_job_balances_churn(spark, busy_dir):
    rows = datasets.stratified_split_weights(spark, busy_dir).toPandas()
    assert rows["customer_id"].is_unique
    assert rows.query("label == 1")["weight"].sum() == pytest.approx(
        len(rows.query("label == 0 and split == 'train'"))
    )


def test_predictor_selection_requires_target_but_not_dropped_columns(busy_master):
    assert (
        len(preprocessing.get_score_predictors(busy_master.drop("cust_review_std")))
        == 33
    )
    assert len(preprocessing.get_score_predictors(busy_master, drop=())) == 36
    assert len(preprocessing.get_leak_free_predictors(busy_master)) == 24
    with pytest.raises(ValueError, match=SCORE):
        preprocessing.get_score_predictors(busy_master.drop(SCORE))


def test_scaling_uses_population_stddev_and_can_be_saved_and_loaded(spark, tmp_path):
    train_df = create_small_df(
        spark,
        [(x, 0.7, None) for x in (1, 2, 3, 10)],
        "x int, flat double, none double",
    )
    scaling = Scaling.fit(train_df, train_df.columns)
    assert scaling.moments == {
        "x": (4, pytest.approx(3.535534)),
        "flat": (0.7, 1),
        "none": (None, None),
    }
    scaling.save(spark, str(tmp_path / "scaling"))
    assert Scaling.load(spark, str(tmp_path / "scaling")) == scaling


def test_feature_vector_has_scaled_numerics_before_one_hot_categories(spark):
    schema = "n int, x double, method string"
    train_df = create_small_df(spark, [(0, 1.0, "b"), (1, 3.0, "a")], schema)
    model = preprocessing.fit_preprocessing(train_df, ["method", "x"])
    test_df = create_small_df(
        spark, [(0, 1.0, "a"), (1, 4.0, "b"), (2, None, "z"), (3, 2.0, None)], schema
    )
    vectors = [
        row.features.toArray().tolist()
        for row in model.transform(test_df).orderBy("n").collect()
    ]
    assert vectors == [[-1, 1, 0], [2, 0, 1], [0, 0, 0], [0, 0, 0]]


def test_one_hot_without_categories_is_empty(spark):
    payments = create_small_df(spark, [("a",)], "method string")
    categories = preprocessing.fit_categories(payments.limit(0), "method")
    assert preprocessing.with_one_hot(payments, categories).first().one_hot == []


def test_one_hot_supports_high_cardinality(spark):
    categories = preprocessing.fit_categories(
        spark.range(120_000).selectExpr("lpad(id, 6, '0') AS method"), "method"
    )
    payments = create_small_df(
        spark, [("110000",), ("unseen",), (None,)], "method string"
    )
    encoded_df = preprocessing.with_one_hot(payments, categories)
    actual = encoded_df.selectExpr(
        "method", "size(one_hot)", "array_position(one_hot, 1)"
    )
    assert collect_sorted_tuples(actual) == [
        ("110000", 120_000, 110_001),
        ("unseen", 120_000, 0),
        (None, 120_000, 0),
    ]
