"""Risk models distinguish missing predictors from average values and flag customers using only saved artifacts."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from shopmood.models.settings import Boosting
from shopmood.plans.modelling import jobs
from shopmood.sources.schemas import ORDERS
from shopmood.sources.storage import materialize
from tests.support import read_rows, collect_sorted_tuples

TINY = Boosting(trees=3, depth=2, rate=0.1)
PREDICTORS = ["amount", "noise"]
SCORE_COLUMNS = ["probability", "probability_filled", "threshold", "flagged"]


def test_new_customers_are_flagged_without_refitting(
    spark, awkward_dir, sample_dir, tmp_path, monkeypatch
):
    thresholds_df = jobs.train_risk_models(
        spark, awkward_dir, str(tmp_path), TINY
    ).select("target", "threshold")
    monkeypatch.setattr(GBTClassifier, "fit", None)
    scored_df = jobs.flag_customers_at_risk(spark, sample_dir, str(tmp_path))
    customer_ids = {order["customer_id"] for order in read_rows(sample_dir, ORDERS)} - {
        None
    }
    assert scored_df.dropna(subset=SCORE_COLUMNS).count() == 2 * len(customer_ids)
    assert collect_sorted_tuples(
        scored_df.select("target", "threshold").distinct()
    ) == collect_sorted_tuples(thresholds_df)
