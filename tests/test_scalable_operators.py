"""Test that operators that distribute large groups across tasks match their single-task equivalents."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, percentile, spark_partition_id, struct

from shopmood.features.score_shape import compute_score_stats
from shopmood.operators.correlations import correlation_matrix
from shopmood.operators.joins import find_hot_keys, is_hot_key, salted_join
from shopmood.operators.ordering import SortedRanges, with_row_number
from shopmood.operators.quantiles import (
    QUARTILES,
    ColumnSummary,
    column_medians,
    column_quantiles,
    column_summaries,
    group_quantiles,
    value_counts,
)
from shopmood.sources.storage import create_small_df
from tests.support import assert_same_rows, session_settings, collect_sorted_tuples

PROBABILITIES = [0.0, 0.2, 0.25, 0.5, 0.75, 1.0]


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data with one hot key covering about half the rows, a null key and many small groups."""
    rng = random.Random(1)
    groups = [
        rng.choice(["hot", "hot", None, f"g{rng.randrange(40)}"]) for _ in range(900)
    ]
    rows = [
        (group, index, rng.choice([None, *range(-50, 200)]))
        for index, group in enumerate(groups)
    ]
    return create_small_df(spark, rng.sample(rows, len(rows)), "g string, n int, x int")


def test_median_interpolates_and_skips_missing_values(spark):
    df = create_small_df(
        spark,
        [(x, None) for x in (1.0, 2.0, 3.0, 10.0, None, float("nan"))],
        "`a.b` double, c int",
    )
    assert column_medians(df, ["a.b", "c"]) == {"a.b": 2.5, "c": None}
    assert column_medians(df.limit(0), ["c"]) == {"c": None}


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e300, 1e300) | st.sampled_from([0.0, -0.0, 0.7]),
        min_size=1,
        max_size=40,
    )
)
def test_quantiles_match_numpy(spark, values):
    df = create_small_df(spark, [(value,) for value in values], "x double")
    expected = np.quantile(values, PROBABILITIES)
    assert column_quantiles(df, ["x"], PROBABILITIES)["x"] == pytest.approx(
        expected, rel=1e-12, abs=1e-300
    )


@pytest.mark.parametrize("resolution", [4, 65_536])
def test_quantiles_are_exact_for_values_clustered_in_one_bucket(spark, resolution):
    rng = np.random.default_rng(0)
    clustered = 1 + rng.integers(0, 3000, 2001) * np.finfo(float).eps
    with_outliers = np.append(rng.normal(-22, 1e-6, 1999), [np.inf, -1e300])
    df = create_small_df(
        spark, zip(clustered, with_outliers, strict=True), "packed double, wild double"
    )
    expected = {
        name: [np.sort(x)[i] for i in (500, 1000, 1500)]
        for name, x in (("packed", clustered), ("wild", with_outliers))
    }
    assert column_quantiles(df, df.columns, [0.25, 0.5, 0.75], resolution) == expected


def test_summaries_merged_from_buckets_match_numpy(spark):
    rng = np.random.default_rng(0)
    columns = {
        "signed": rng.normal(3, 50, 2000),
        "far_from_zero": rng.normal(1e9, 1, 2000),
        "long_tailed": rng.lognormal(0, 4, 2000),
        "mostly_zero": rng.poisson(0.1, 2000).astype(float),
    }
    df = spark.createDataFrame(pd.DataFrame(columns))
    for name, (quantiles, *stats) in column_summaries(
        df, df.columns, PROBABILITIES
    ).items():
        values = columns[name]
        assert quantiles == pytest.approx(np.quantile(values, PROBABILITIES), rel=1e-12)
        assert stats == pytest.approx(
            [2000, values.mean(), values.std(ddof=1), values.min(), values.max()],
            rel=1e-7,
        )


def test_summaries_of_constant_single_and_missing_values(spark):
    rows = [(0.7, 5.0, None), *[(0.7, float("nan"), None)] * 999]
    df = create_small_df(spark, rows, "constant double, single double, absent int")
    assert column_summaries(df, df.columns, [0.5]) == {
        "constant": ColumnSummary([0.7], 1000, 0.7, 0.0, 0.7, 0.7),
        "single": ColumnSummary([5.0], 1, 5.0, None, 5.0, 5.0),
        "absent": ColumnSummary([None]),
    }
    assert column_summaries(df.limit(0), ["single"], [0.5]) == {
        "single": ColumnSummary([None])
    }
    assert column_summaries(df, [], [0.5]) == {}


@pytest.mark.usefixtures("as_if_large")
def test_group_quantiles_match_in_memory_percentiles(skewed):
    weighted_df = skewed.withColumn("w", col("n") % 3 + 1)
    percentiles = (
        percentile("x", p, col("w")).alias(name) for name, p in QUARTILES.items()
    )
    expected = weighted_df.dropna(subset=["x"]).groupBy("g").agg(*percentiles)
    assert_same_rows(
        group_quantiles(value_counts(weighted_df, ["g"], "x", "w"), ["g"], QUARTILES),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_sorted_ranges_match_window_functions_and_split_hot_key(skewed):
    df = skewed.fillna(0)
    ranges = SortedRanges.of(df, ["n"], ["g"])
    window = Window.partitionBy("g").orderBy("n")
    expected = df.withColumns(
        {
            "x_before": F.sum("x").over(window) - col("x"),
            "x_total": F.sum("x").over(Window.partitionBy("g")),
            "previous": lag(struct("n", "x")).over(window),
        }
    )
    totals = ranges.with_running_totals("x")
    assert_same_rows(totals.with_previous("n", "x").rows(), expected)
    assert (
        max_partition_fraction(totals.rows().where("g = 'hot' AND x_before != 0")) < 0.4
    )


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_numbered_across_ranges(skewed):
    numbered_df = with_row_number(skewed, ["n"]).select("n", "position", "row_total")
    assert collect_sorted_tuples(numbered_df) == [(n, n + 1, 900) for n in range(900)]
    assert max_partition_fraction(numbered_df.where("position > 0")) < 0.2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("hot_left", "hot_right"), [("134", ""), ("", "1234"), ("12", "134")]
)
def test_salted_join_matches_unsalted_join(spark, how, hot_left, hot_right):
    left = create_small_df(
        spark, enumerate([1] * 40 + [2, 2, 3, 5, None]), "a int, k int"
    )
    right = create_small_df(
        spark, enumerate([1] * 7 + [2] * 50 + [4, 5, None]), "b int, k int"
    )
    joined = salted_join(
        left, right, "k", how, dict.fromkeys(hot_left, 5), dict.fromkeys(hot_right, 16)
    )
    assert_same_rows(joined, left.join(right, "k", how))


def test_hot_key_is_detected_and_salted_across_partitions(spark):
    fact_df = spark.range(600_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS k")
    lookup_df = spark.range(600_000).selectExpr("id AS k")
    hot_keys = find_hot_keys({"facts": fact_df.select("k"), "lookup": lookup_df})
    assert hot_keys == {"facts": {"7": 32}, "lookup": {}}
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert max_partition_fraction(fact_df.join(lookup_df, "k")) > 0.4
        assert (
            max_partition_fraction(
                salted_join(fact_df, lookup_df, "k", hot_left=hot_keys["facts"])
            )
            < 0.2
        )
        assert (
            max_partition_fraction(
                salted_join(
                    lookup_df, fact_df, "k", "left", hot_right=hot_keys["facts"]
                )
            )
            < 0.2
        )


@pytest.mark.parametrize(
    "hot", [[], [None], ["hot"], ["hot", None, *(f"g{n}" for n in range(20))]]
)
def test_is_hot_key_classifies_every_row_including_null_keys(skewed, hot):
    flagged_keys = skewed.select("g", is_hot_key("g", hot)).distinct().collect()
    assert all(is_hot is (group in hot) for group, is_hot in flagged_keys)


def test_score_stats_match_pandas(spark):
    groups = {
        "mixed": {1: 1, 2: 2, 5: 2, 4: 1},
        "three": {1: 1, 2: 1, 5: 1},
        "two": {1: 1, 5: 1},
        "one": {4: 1, None: 3},
        "constant": {3: 4},
        "nearly constant": {5: 200_000, 4: 1},
        "none": {None: 2},
    }
    rows = [
        (key, score, weight)
        for key, counts in groups.items()
        for score, weight in counts.items()
    ]
    stats_df = compute_score_stats(
        create_small_df(spark, rows, "key string, review_score int, weight bigint"),
        "key",
    )
    for stats in stats_df.collect():
        scores = pd.Series(
            np.repeat(
                np.array(list(groups[stats.key]), float),
                list(groups[stats.key].values()),
            )
        )
        for name in ("count", "mean", "min", "max", "median", "std", "skew", "kurt"):
            expected = getattr(scores.dropna(), name)()
            assert stats[f"review_{name}"] == (
                None if pd.isna(expected) else pytest.approx(expected, rel=1e-9)
            )


def test_correlation_matrix_matches_pandas_across_batches_with_missing_values(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"a": rng.normal(1e6, 1, 500), "constant": 0.7, "empty": np.nan})
    pdf["b"] = pdf["a"] * -2 + rng.normal(size=500)
    pdf["gappy"] = pdf["b"].where(rng.random(500) < 0.3) ** 2
    pdf["flat where gappy"] = pdf["a"].where(pdf["gappy"].isna(), 0.1)
    expected = pdf.corr()
    for constant_col, other_cols in [
        ("constant", slice(None)),
        ("flat where gappy", "gappy"),
    ]:
        expected.loc[constant_col, other_cols] = expected.loc[
            other_cols, constant_col
        ] = np.nan
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        df = create_small_df(
            spark,
            pdf.itertuples(index=False),
            ", ".join(f"`{name}` double" for name in pdf),
        )
        matrix = (
            correlation_matrix(df)
            .toPandas()
            .pivot(index="column_a", columns="column_b", values="r")
        )
    np.testing.assert_allclose(
        matrix.loc[expected.index, expected.columns], expected, atol=1e-9
    )
