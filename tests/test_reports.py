"""Test jobs that write multiple tables and jobs that compute approximate profiles."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from shopmood.cli import JOBS
from shopmood.models.settings import QUICK_BOOSTING_SEARCH
from shopmood.reports.quality import validate_tables
from shopmood.sources.catalog import read_catalog
from shopmood.sources.schemas import (
    INTEGER,
    ITEMS,
    NUMBER,
    ORDERS,
    SCHEMAS,
    SOURCE_TABLES,
)
from tests.support import (
    assert_same_rows,
    read_rows,
    run_reference_query,
    collect_sorted_tuples,
    write_tables,
)

CLEANED_TABLE_NAMES = dict(
    zip(
        SOURCE_TABLES,
        (
            "orders",
            "items",
            "reviews",
            "payments",
            "products",
            "sellers",
            "customers",
            "geolocation",
            "translations",
        ),
        strict=True,
    )
)


def distinct_values(folder, table, column):
    """Return a column's values after replacing NaN with None and deduplicating the table's rows."""
    rows = {
        tuple(value if value == value else None for value in row.values())
        for row in read_rows(folder, table)
    }
    return [row[SCHEMAS[table].names.index(column)] for row in rows]


def assert_near_quantile(estimate, values, probability):
    values = np.array([value for value in values if value is not None], float)
    assert (values < estimate - 1e-9).sum() <= (probability + 0.001) * len(values) + 1
    assert (values > estimate + 1e-9).sum() <= (1 - probability + 0.001) * len(
        values
    ) + 1


def test_cleaning_writes_all_tables_and_reports_all_columns(
    spark, awkward_dir, tmp_path
):
    report = JOBS["clean_source_tables"](spark, awkward_dir, str(tmp_path))
    expected = []
    for table, name in CLEANED_TABLE_NAMES.items():
        cleaned = run_reference_query(awkward_dir, f"clean_{name}")
        assert_same_rows(read_rows(f"{tmp_path}/cleaned", table), cleaned)
        for field in SCHEMAS[table]:
            before, after = (
                distinct_values(awkward_dir, table, field.name),
                cleaned[field.name],
            )
            non_null_values = [value for value in before if value is not None]
            stats = {
                "rows_in": len(read_rows(awkward_dir, table)),
                "rows_out": len(before),
                "filled": max(before.count(None) - after.null_count, 0),
                "nulls_left": after.null_count,
                "distinct_values": len(after.drop_null().unique()),
                "fill_median": (
                    float(np.median(non_null_values))
                    if field.dataType in (INTEGER, NUMBER)
                    else None
                ),
            }
            expected.append({"table_name": table, "column_name": field.name, **stats})
    assert_same_rows(report, expected)


def test_missing_column_is_reported_without_stopping_other_checks(spark, awkward_dir):
    tables = read_catalog(spark, awkward_dir, [ORDERS, ITEMS])
    tables[ITEMS] = tables[ITEMS].drop("price", "order_id")
    checks = dict(
        validate_tables(tables)
        .filter(f"table_name = '{ITEMS}'")
        .select("check_name", "violations")
        .collect()
    )
    assert (
        checks["not_empty"],
        checks["required_columns"],
        checks["order_exists"],
    ) == (0, 2, tables[ITEMS].count())


def test_approximate_medians_are_within_rank_error(spark, awkward_dir):
    rows = JOBS["approx_fill_medians"](spark, awkward_dir).collect()
    assert len(rows) == 14
    for row in rows:
        values = distinct_values(awkward_dir, row.table_name, row.column_name)
        assert (row.null_count, row.value_count + row.null_count) == (
            values.count(None),
            len(values),
        )
        assert_near_quantile(row.approx_median, values, 0.5)


@pytest.mark.usefixtures("features_built_once")
def test_approximate_profile_is_within_rank_error(spark, busy_dir):
    features = run_reference_query(busy_dir, "customer_features")
    rows = JOBS["approx_describe_features"](spark, busy_dir).collect()
    assert len(rows) == 37
    for row in rows:
        values = features[row.column_name].drop_null().to_pylist()
        exact_stats = (len(values), np.mean(values), min(values), max(values))
        assert (
            row.value_count,
            row.mean,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact_stats)
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(estimate, values, probability)


def test_cleaning_empty_tables_reports_zero_counts(spark, tmp_path):
    report = JOBS["clean_source_tables"](
        spark, write_tables(tmp_path, dict.fromkeys(SOURCE_TABLES, []))
    )
    assert collect_sorted_tuples(
        report.drop("table_name", "column_name").distinct()
    ) == [(0, 0, 0, 0, 0, None)]
