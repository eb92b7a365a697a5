"""Check that incremental master table maintenance avoids unnecessary scans and shuffles of its history."""

import pytest

from shopmood.operators.running_medians import RunningMedians
from shopmood.sources.schemas import FEEDS, ITEMS
from shopmood.sources.storage import materialize
from shopmood.streaming import history
from shopmood.streaming.history import SOURCES, ChangeLog, union_feeds, in_force
from tests.marketplace import make_row
from tests.support import (
    get_physical_plan,
    capture_parquet_writes,
    get_shuffles,
    make_spark_df,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("replaced", [0, 2, 5])
def test_active_rows_are_read_without_shuffle(
    spark, as_if_large, monkeypatch, replaced
):
    monkeypatch.setattr(history, "MOST_BROADCAST_ENTRIES", 3)
    initial_df = spark.range(10).selectExpr(
        "id AS digest", "0 AS version", "int(NULL) AS replaces", "1 AS state"
    )
    updates_df = spark.range(replaced).selectExpr("id", "1", "0", "int(id % 2 * 3)")
    active_df = in_force(materialize(initial_df.union(updates_df)), materialize).select(
        "digest", "version"
    )
    assert not get_shuffles(active_df)
    assert collect_sorted_tuples(active_df) == [
        (key, int(key < replaced)) for key in range(10) if key >= replaced or key % 2
    ]


@pytest.mark.parametrize("has_hot_order", [False, True])
def test_initial_load_deduplicates_and_buckets_in_one_shuffle(
    spark, request, monkeypatch, tmp_path, has_hot_order
):
    if has_hot_order:
        request.getfixturevalue("as_if_large")
    items = [make_row(ITEMS, "large", number) for number in range(9)] + [
        make_row(ITEMS, "small", 1),
        make_row(ITEMS, None, 1),
    ]
    batch_df = union_feeds(
        {
            name: make_spark_df(spark, name, items * 2 if name == ITEMS else [])
            for name in FEEDS
        }
    )
    change_log = ChangeLog(spark, str(tmp_path))
    writes = capture_parquet_writes(monkeypatch)
    change_log.record(batch_df, SOURCES)
    assert len(get_shuffles(writes[0])) == 1 + has_hot_order
    assert collect_sorted_tuples(change_log.entries().groupBy("order_id").count()) == [
        ("large", 9),
        ("small", 1),
        ("unknown", 1),
    ]


def test_low_cardinality_medians_use_single_scan(spark):
    df = spark.range(1000).selectExpr(
        "if(id % 9 = 0, NULL, id % 40 / 7) AS price", "int(id % 5) AS score"
    )
    df = df.selectExpr("*", "double(NULL) AS absent")
    materialized = []

    def materialize_spy(counts):
        materialized.append(materialize(counts))
        return materialized[-1]

    actual = RunningMedians.of_repeating(df, df.columns, 1000, materialize_spy)
    expected = RunningMedians.of(df, df.columns, 1000)
    assert (actual.medians, actual.brackets) == (expected.medians, expected.brackets)
    assert collect_sorted_tuples(actual.counts) == collect_sorted_tuples(
        expected.counts
    )
    assert [counts.count() for counts in materialized] == [
        45
    ] and ") Range" not in get_physical_plan(actual.counts)
