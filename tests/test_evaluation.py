"""Tests for evaluation metrics against hand-computed values and MLlib's evaluators."""

import random
from datetime import date

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import expr, lit

from shopmood.evaluation import regression
from shopmood.sources.storage import create_small_df
from tests.support import collect_sorted_tuples


def make_predictions_df(spark, rows):
    df = create_small_df(spark, rows, "label int, probability double")
    return df.withColumn("predicted", expr("int(probability > 0.5)"))


def repeated(df):
    return df.withColumn("copy", expr("explode(sequence(1, w))"))


@pytest.fixture(scope="module")
def four(spark):
    return make_predictions_df(spark, [(0, 0.2), (0, 0.6), (1, 0.5), (1, 0.9)])


@pytest.fixture(scope="module")
def weighed(spark):
    """Return predictions with many tied scores and frequency weights from one to four."""
    rng = random.Random(2)
    probabilities = [round(rng.random(), 2) for _ in range(400)]
    rows = [
        (int(rng.random() < p), p, int(p > 0.5), rng.randint(1, 4))
        for p in probabilities
    ]
    return create_small_df(
        spark, rows, "label int, probability double, predicted int, w bigint"
    )


def test_regression_metrics_match_mllib_and_r2_is_null_for_constant_target(weighed):
    scored_df = weighed.selectExpr(
        "double(label) AS actual", "probability AS predicted", "w"
    )
    evaluator = RegressionEvaluator(labelCol="actual", predictionCol="predicted")
    # MLlib uses reliability weights rather than frequency weights, so pass it the expanded rows.
    expected = [
        evaluator.setMetricName(metric).evaluate(repeated(scored_df))
        for metric in ("mse", "r2")
    ]
    assert list(
        regression.compute_regression_metrics(scored_df, "w").first()[1:]
    ) == pytest.approx(expected)
    assert (
        regression.compute_regression_metrics(
            scored_df.withColumn("actual", lit(0.7)), "w"
        )
        .first()
        .r2
        is None
    )


def test_computes_daily_confidence_intervals_from_stored_forecast(spark, tmp_path):
    rows = [
        ("2018-07-01", 3.0, 4.0),
        ("2018-07-01", 5.0, 4.0),
        ("2018-07-02", 1.0, 2.0),
        (None, 1.0, 1.0),
    ]
    forecast_df = create_small_df(
        spark, rows, "review_day string, actual double, predicted double"
    )
    first_day, second_day = collect_sorted_tuples(
        regression.write_and_compare_forecast(forecast_df, str(tmp_path / "forecast"))
    )
    assert first_day[1:] == pytest.approx((2, 4, 2.04, 5.96, 4, 4, 4))
    assert second_day == (date(2018, 7, 2), 1, 1, None, None, 2, None, None)
