"""Tests for column expressions, focused on edge cases where they differ from the Spark built-ins."""

import statistics
import sys
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from shopmood.functions import scores, times
from shopmood.functions.aggregates import correlation, unweighted, weighted
from shopmood.functions.ratios import ratio_or_zero, smoothed_ratio
from shopmood.functions.text import (
    WHITESPACE,
    double_literal,
    parse_decimal,
    parse_integer,
    strip,
)
from shopmood.sources.storage import create_small_df


def apply(spark, column_fn, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(column_fn("x")).toArrow().column(0).to_pylist()


def test_whitespace_matches_unicode_property():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(WHITESPACE) == spaces - set(separators)


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    texts = [
        f"{WHITESPACE}a \n b{WHITESPACE}",
        WHITESPACE,
        "\u200ba\x1f",
        "\u00e0\u00c5",
        None,
    ]
    assert apply(spark, strip, texts) == [
        "a \n b",
        "",
        "\u200ba\x1f",
        "\u00e0\u00c5",
        None,
    ]


def test_numeric_parsers_accept_only_plain_notation(spark):
    texts = [
        " -7\t",
        "007",
        "1.5",
        "+1",
        "1e3",
        "12,50",
        "5.",
        "9223372036854775808",
        "Infinity",
        "",
    ]
    assert apply(spark, parse_integer, texts) == [-7, 7] + [None] * 8
    assert apply(spark, parse_decimal, texts) == [
        -7.0,
        7.0,
        1.5,
        None,
        None,
        None,
        None,
        2.0**63,
        None,
        None,
    ]


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(spark):
    valid_cases = {
        "2018-01-05": datetime(2018, 1, 5),
        "\u30002017-10-15 00:30:00\n": datetime(2017, 10, 15, 0, 30),
        "2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid = [
        "2018-02-30",
        "0000-01-01",
        "2018-01-05 24:00:00",
        "2018-01-05 23:59:60",
        "2018-1-5",
        "2018",
    ]
    invalid += [
        "2018-01-05T10:00:00",
        "2018-01-05 10:00",
        "2018-01-05 10:00:00.5",
        "unknown",
        "",
        None,
    ]
    assert apply(spark, times.parse_time, [*valid_cases, *invalid]) == [
        *valid_cases.values()
    ] + [None] * len(invalid)


def test_elapsed_time_floors_days_and_ignores_dst(spark):
    start = datetime(2017, 10, 14, 0, 30)
    deltas = [timedelta(hours=hours) for hours in (0, 23, 24, 49, -1, -24, -25)] + [
        timedelta(microseconds=-1)
    ]
    df = create_small_df(
        spark,
        [(start, start + delta) for delta in deltas],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(
        times.elapsed_days("a", "b"), times.elapsed_hours("a", "b")
    ).collect()
    assert [tuple(row) for row in rows] == [
        (delta.days, delta.total_seconds() / 3600) for delta in deltas
    ]


def test_semesters_start_in_january_and_july(spark):
    timestamps = [datetime(2018, 6, 30, 23), datetime(2018, 7, 1), None]
    starts = apply(
        spark,
        lambda name: times.period_start(name, "semester"),
        timestamps,
        "timestamp_ntz",
    )
    assert starts == [date(2018, 1, 1), date(2018, 7, 1), None]


def test_scores_round_half_to_even(spark):
    assert apply(spark, scores.rounded_score, [1.5, 2.5, 3.5, 4.5, None], "double") == [
        2,
        2,
        4,
        4,
        None,
    ]


@pytest.mark.parametrize(
    ("flag", "expected"),
    [
        (scores.satisfied, [0, 0, 1, 0]),
        (scores.neutral, [0, 1, 0, 0]),
        (scores.detractor, [1, 0, 0, 0]),
        (scores.dissatisfied, [1, 1, 0, 1]),
    ],
)
def test_score_flags_handle_boundaries_and_null(spark, flag, expected):
    assert apply(spark, flag, [2.0, 3.99, 4.0, None], "double") == expected


def test_ratios_handle_zero_denominator(spark):
    df = create_small_df(spark, [(3.0, 0.0), (3.0, -1.0)], "a double, b double")
    rows = df.select(smoothed_ratio("a", "b", 1), ratio_or_zero("a", "b")).collect()
    assert [tuple(row) for row in rows] == [(3.0, 0.0), (None, -3.0)]


def test_double_literals_are_exact(spark):
    values = [0.1 + 0.2, -1e-300, float("inf"), None]
    assert (
        list(spark.range(1).selectExpr(*map(double_literal, values)).first()) == values
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [(1.0, 3), (2.5, 1), (None, 9), (10.0, 4)],
        [(1e8 + 0.01, 700), (1e8 + 0.02, 1), (1e8 + 0.04, 30)],
    ],
    ids=["plain", "tiny spread on a large mean"],
)
def test_weighted_aggregates_match_aggregates_of_repeated_rows(spark, pairs):
    values = [
        value for value, weight in pairs if value is not None for _ in range(weight)
    ]
    df = create_small_df(spark, pairs, "x double, weight bigint")
    row = df.agg(
        weighted.count("x"), weighted.total("x"), weighted.mean("x"), weighted.std("x")
    ).first()
    assert row[:3] == pytest.approx(
        (len(values), sum(values), statistics.fmean(values)), rel=1e-12
    )
    assert row[3] == pytest.approx(statistics.stdev(values), abs=1e-7)


def test_constant_column_is_detected_despite_floating_point_error(spark):
    df = spark.range(1000, numPartitions=3).withColumn("x", lit(0.7))
    assert tuple(
        df.agg(
            unweighted.mean("x"), unweighted.std("x"), correlation("x", "id")
        ).first()
    ) == (0.7, 0, None)


def test_aggregates_handle_single_value_and_all_null_columns(spark):
    df = create_small_df(spark, [(5.0, None)], "one double, none double")
    aggregates = (
        unweighted.std("one"),
        unweighted.std("none"),
        unweighted.mean("none"),
        unweighted.total("none"),
    )
    assert tuple(df.agg(*aggregates).first()) == (None, None, None, 0)


def test_correlation_uses_pairwise_complete_rows(spark):
    df = create_small_df(
        spark, zip([1, 2, 7, None, 4], [2, 3, 5, 9, None], strict=True), "x int, y int"
    )
    assert df.agg(correlation("x", "y")).first()[0] == pytest.approx(0.984324, abs=1e-6)
