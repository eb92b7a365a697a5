"""Tests for features and KPIs on a marketplace dataset small enough to verify by hand."""

import pytest
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    substring,
)

from shopmood.features import behaviour, customers, fact_tables, facts
from shopmood.features.assortment import estimate_seller_distinct_counts
from shopmood.features.keys import hot_join_keys
from shopmood.features.weighted_fact import WeightedFact
from shopmood.plans.features import jobs
from shopmood.plans.inputs import BEHAVIOUR_TABLES, LABEL_TABLES
from shopmood.reports.satisfaction import satisfaction_kpis
from shopmood.sources.catalog import read_catalog
from shopmood.sources.schemas import ITEMS, ORDERS, PAYMENTS, REVIEWS, SCORE
from tests import marketplace
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    make_spark_df,
    run_reference_query,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: make_spark_df(spark, name, rows)
        for name, rows in marketplace.make_four_order_tables().items()
    }


@pytest.fixture(scope="module")
def fact(tables):
    return WeightedFact.cleaned(tables)


@pytest.fixture(scope="module")
def master(tables):
    return customers.build_master_table(tables)


def test_features_count_every_combination_of_items_and_payments(fact):
    expected = {
        "cust_total_orders": [4, 1, 1, 1],
        "cust_total_spent": [300, 120, 40, 0],
        "cust_payment_total": [330, 132, 44, 0],
        "avg_spent_per_order": [60, 60, 20, 0],
        "cust_avg_delivery": [8, 9, 18, None],
        "cust_avg_delay": [-1, 0, 5, None],
        "cust_late_ratio": [0, 0, 1, 0],
        "cust_review_mean": [5, 3, 1, None],
        "cust_review_skew": [0, None, None, None],
        "cust_review_kurt": [0, None, None, None],
    }
    assert (
        customers.customer_features(fact)
        .orderBy("customer_id")
        .select(*expected)
        .toArrow()
        .to_pydict()
        == expected
    )


def test_unselected_features_are_pruned_from_plan(fact):
    plan = get_physical_plan(customers.customer_features(fact).select(SCORE))
    assert "review_score" in plan
    assert not any(
        column in plan for column in ("price", "payment_value", "delivery_time_days")
    )


def test_unreviewed_order_is_labelled_dissatisfied_but_not_churned(fact):
    labels_df = behaviour.build_customer_labels(fact).select(
        "customer_id", *behaviour.LABEL_COLUMNS
    )
    assert collect_sorted_tuples(labels_df) == [
        ("c1", 0, 0),
        ("c2", 1, 0),
        ("c3", 1, 1),
        ("c4", 1, 0),
    ]


def test_kpis_use_median_score_for_unreviewed_customer(master):
    kpis = satisfaction_kpis(master).first()
    assert kpis[:9] == pytest.approx(
        (4, 3, 1.632993, 0.25, 0, 0.25, 0.5, 0.25, -0.816497), abs=1e-6
    )


def test_kpis_reject_empty_table_or_missing_score_column(master):
    with pytest.raises(ValueError, match="empty"):
        satisfaction_kpis(master.limit(0))
    with pytest.raises(ValueError, match=SCORE):
        satisfaction_kpis(master.drop(SCORE))


def test_correlation_with_missing_column_is_null(master):
    kpis = satisfaction_kpis(master.drop("cust_avg_price")).first()
    assert kpis.corr_avg_price is None
    assert kpis.corr_order_count is not None


def test_supports_integer_join_keys(tables, master):
    def with_numeric_keys(df):
        keys = [
            name
            for name in ("order_id", "customer_id", "product_id", "seller_id")
            if name in df.columns
        ]
        return df.withColumns(
            {key: substring(key, 2, 9).cast("bigint") for key in keys}
        )

    result_df = customers.build_master_table(
        {name: with_numeric_keys(df) for name, df in tables.items()}
    )
    assert_same_rows(result_df, with_numeric_keys(master))


def test_features_avoid_join_fanout_for_order_with_billions_of_combinations(tables):
    def replicate_rows(name, id_col):
        order_df = tables[name].where("order_id = 'o2'")
        replicated_df = order_df.withColumn(
            "copy", explode(sequence(lit(1), lit(3000)))
        )
        return replicated_df.withColumn(
            id_col, col("copy").cast(order_df.schema[id_col].dataType)
        ).drop("copy")

    id_cols = {
        ITEMS: "order_item_id",
        REVIEWS: "review_id",
        PAYMENTS: "payment_sequential",
    }
    skewed_tables = {ORDERS: tables[ORDERS]} | {
        name: replicate_rows(name, id_col) for name, id_col in id_cols.items()
    }
    features = (
        customers.stored_features(skewed_tables).where("customer_id = 'c2'").first()
    )
    assert (features.cust_total_orders, features.cust_total_spent) == (
        3000**3,
        120 * 3000**3,
    )
    assert (features.cust_review_median, features.cust_price_std) == (3, 0)


@pytest.mark.parametrize(
    ("items", "payments", "broadcast_limit"), [(2000, 2000, "-1"), (300, 900, "10m")]
)
def test_skewed_order_join_is_balanced_across_partitions(
    spark, tables, items, payments, broadcast_limit
):
    rows = marketplace.make_four_order_tables()
    rows[ITEMS] += [
        marketplace.make_row(ITEMS, " o4", index, "p1", "s1") for index in range(items)
    ]
    rows[PAYMENTS] += [
        marketplace.make_row(PAYMENTS, "o4", index) for index in range(payments)
    ]
    skewed_tables = {
        name: make_spark_df(spark, name, rows[name]) for name in (ITEMS, PAYMENTS)
    }
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        fact_df = fact_tables.order_fact(tables | skewed_tables)
        pair_checksum = expr(
            f"sum(if(order_id = 'o4', order_item_id * {payments} + payment_sequential, 0))"
        )
        _, partition_sizes, checksums = zip(
            *fact_df.groupBy(spark_partition_id())
            .agg(count("*"), pair_checksum)
            .collect()
        )
    assert (sum(partition_sizes), sum(checksums)) == (
        items * payments + 6,
        sum(range(items * payments)),
    )
    assert max(partition_sizes) <= 2 * sum(partition_sizes) / 8


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("names", "name"),
    [(LABEL_TABLES, "review_item_rows"), (BEHAVIOUR_TABLES, "behaviour_rows")],
)
def test_any_subset_of_raw_tables_can_be_joined(spark, awkward_dir, names, name):
    raw_tables = read_catalog(spark, awkward_dir, names)
    columns = [
        "order_id",
        "customer_id",
        "review_id",
        "order_item_id",
        "product_category_name",
    ]
    joined_df = facts.join_fact_tables(
        raw_tables, hot_join_keys(raw_tables, cleaned=False)
    ).where("customer_id IS NOT NULL")
    expected = run_reference_query(awkward_dir, name).select(columns)
    assert_same_rows(joined_df.select(*columns), expected)


def test_distinct_counts_are_exact_for_small_sellers(spark, awkward_dir):
    items_pdf = (
        spark.read.parquet(f"{awkward_dir}/{ITEMS}.parquet")
        .toPandas()
        .dropna(subset="seller_id")
    )
    ids_pdf = items_pdf[["seller_id", "product_id", "order_id"]].apply(
        lambda column: column.str.strip()
    )
    expected = ids_pdf.groupby("seller_id").agg(
        units=("order_id", "size"),
        products=("product_id", "nunique"),
        orders=("order_id", "nunique"),
    )
    assert collect_sorted_tuples(
        jobs.approx_seller_distinct_counts(spark, awkward_dir)
    ) == list(expected.itertuples(name=None))


def test_large_seller_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    items_df = spark.range(200_000).selectExpr(
        "'s' AS seller_id", "id % 50000 AS product_id", "id AS order_id"
    )
    estimate = estimate_seller_distinct_counts(items_df.coalesce(1)).first()
    assert estimate[2:] == pytest.approx((50_000, 200_000), rel=0.03)
    assert (
        estimate_seller_distinct_counts(
            items_df.union(items_df).repartition(5)
        ).first()[2:]
        == estimate[2:]
    )
