"""Incremental refreshes pick up rewritten files and changed dimensions, and need little I/O for small changes."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import median

from shopmood.cli import JOBS
from shopmood.operators.cleaning import fill_missing_numbers
from shopmood.operators.running_medians import RunningMedians
from shopmood.reports.kpi_moments import kpi_moments, merge_kpi_moments
from shopmood.reports.satisfaction import satisfaction_kpis
from shopmood.sources.catalog import TableProcessingError
from shopmood.sources.ledger import FileLedger
from shopmood.sources.schemas import (
    FEEDS,
    ITEMS,
    ORDERS,
    REVIEWS,
)
from shopmood.sources.storage import FileStatus, materialize, create_small_df
from tests.marketplace import csv_header, make_row
from tests.support import assert_same_rows, make_spark_df


def feeds(spark, tables):
    return {feed: make_spark_df(spark, feed, tables.get(feed, [])) for feed in FEEDS}


def add_customers(tables, customer_numbers):
    """Add customers with one reviewed order each."""
    rng = random.Random(1)
    return tables | {
        ORDERS: tables[ORDERS]
        + [make_row(ORDERS, f"x{n}", f"d{n}") for n in customer_numbers],
        ITEMS: tables[ITEMS]
        + [
            make_row(ITEMS, f"x{n}", 1, "p9", "s9", None, rng.uniform(1, 99), 5.0)
            for n in customer_numbers
        ],
        REVIEWS: tables[REVIEWS]
        + [make_row(REVIEWS, "r", f"x{n}", n % 5 + 1) for n in customer_numbers],
    }


def test_running_medians_are_exact_and_rescan_only_outside_tracked_range(spark):
    rng, scan_sizes = random.Random(3), []
    rows = [(rng.uniform(0, 1), float(rng.randint(1, 5)), None) for _ in range(2000)]

    def scan_table():
        scan_sizes.append(len(rows))
        return create_small_df(spark, rows, "a double, b double, c double")

    state = RunningMedians.of(scan_table(), ["a", "b", "c"], len(rows))
    batches = [
        ([(9.0, None, None)] * 7 + [(0.5, float("nan"), None)], 30),
        ([(9.0, 3.0, 4.0)] * 500, 0),
    ]
    for inserted_rows, delete_count in batches:
        changes = [(*values, 1) for values in inserted_rows] + [
            (*values, -1) for values in rows[:delete_count]
        ]
        rows = rows[delete_count:] + inserted_rows
        changes_df = create_small_df(
            spark, changes, "a double, b double, c double, weight int"
        )
        state = state.updated(changes_df, scan_table, len(rows), materialize)
        columns = [
            [value for value in column if not np.isnan(value)]
            for column in np.array(rows, float).T
        ]
        assert list(state.medians.values()) == [
            np.median(column) if column else None for column in columns
        ]
    assert scan_sizes == [2000, 2478] and state.counts.count() < 220


@pytest.mark.parametrize(
    ("score", "rows"),
    [
        ("if(id % 7 = 0, NULL, 1 + id % 9 / 2)", 500),
        ("0.7", 500),
        ("NULL", 9),
        ("2", 1),
    ],
)
def test_merged_moments_match_kpis_of_imputed_table(spark, score, rows):
    features = spark.range(rows).selectExpr(
        "id % 6 AS part",
        f"double({score}) AS cust_review_mean",
        "id % 4 / 3 AS cust_late_ratio",
        "if(id % 5 = 1, NULL, 1e6 + id % 13) AS cust_avg_price",
        "1L AS cust_total_orders",
    )
    fill_values = {
        name: features.agg(median(name)).first()[0]
        for name in ("cust_review_mean", "cust_avg_price")
    }
    merged_df = merge_kpi_moments(kpi_moments(features, "part"), fill_values)
    assert_same_rows(
        merged_df, satisfaction_kpis(fill_missing_numbers(features, fill_values))
    )


def test_streaming_aggregation_fails_with_file_name_when_ingested_file_grows(
    spark, tmp_path
):
    def write_and_ingest_reviews(review_count):
        records = "".join(
            f"r{index},o,5,,,2018-01-05,\n" for index in range(review_count)
        )
        (tmp_path / f"{REVIEWS}.csv" / "january.csv").write_text(
            f"{csv_header(REVIEWS)}\n{records}"
        )
        return JOBS["stream_monthly_satisfaction"](spark, str(tmp_path), str(tmp_path))

    (tmp_path / f"{REVIEWS}.csv").mkdir()
    assert write_and_ingest_reviews(5).first().review_count == 5
    with pytest.raises(TableProcessingError, match=f"{REVIEWS}.csv/january.csv"):
        write_and_ingest_reviews(9)


def test_ledger_detects_reused_file_name(spark, tmp_path):
    file_a = FileStatus("a", 1, 10, False)
    file_b = FileStatus("b", 2, 10, False)
    FileLedger(spark, str(tmp_path)).add_new([file_a, file_b])
    ledger = FileLedger(spark, str(tmp_path))
    ledger.add_new([file_a._replace(modified_ms=11)])
    assert ledger.altered([file_a._replace(modified_ms=11)]) == ["a", "b"]
    ledger.accept([file_a])
    assert (ledger.altered([file_a]), ledger.altered([file_a, file_b])) == ([], ["b"])
