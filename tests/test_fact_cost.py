"""Tests that building the wide fact table avoids redundant shuffles and writes."""

import pytest

from shopmood.features.fact_tables import write_enriched_fact
from shopmood.sources.catalog import read_catalog
from shopmood.sources.schemas import FACT_TABLES
from tests import marketplace
from tests.support import (
    capture_parquet_writes,
    session_settings,
    get_shuffles,
    write_tables,
)


@pytest.fixture
def tables(spark, tmp_path):
    return read_catalog(
        spark,
        write_tables(tmp_path / "tables", marketplace.make_four_order_tables()),
        FACT_TABLES,
    )


def test_payment_features_are_written_once_with_payment_mix(
    tables, monkeypatch, tmp_path
):
    written_dfs = capture_parquet_writes(monkeypatch)
    write_enriched_fact(tables, f"{tmp_path}/fact", with_payment_mix=True)
    assert [
        "pay_ratios" in df.columns
        for df in written_dfs[:-1]
        if "pay_total" in df.columns
    ] == [True]


def test_items_are_shuffled_once_each_by_product_seller_and_order(
    spark, tables, monkeypatch, tmp_path
):
    written_dfs = capture_parquet_writes(monkeypatch)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        write_enriched_fact(tables, f"{tmp_path}/fact")
        assert (
            sum("order_item_id" in shuffle for shuffle in get_shuffles(written_dfs[-1]))
            == 3
        )
