"""Build the fact table and the product, seller and customer features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopmood.features import (
    assortment,
    behaviour,
    customers,
    fact_tables,
    facts,
    payments,
)
from shopmood.features.weighted_fact import FACT_COLUMNS
from shopmood.operators.cleaning import nan_to_null, parse_timestamps, strip_text
from shopmood.plans import inputs
from shopmood.plans.inputs import (
    cleaned_fact,
    load_cleaned_fact_with_lookups,
    resolve_output_folder,
    load_raw_fact,
)
from shopmood.reports import quality
from shopmood.sources.catalog import read_catalog, read_table
from shopmood.sources.schemas import FACT_TABLES, ITEMS, ORDERS, PRODUCTS

_PRODUCT_SIZES = {PRODUCTS: assortment.PRODUCT_SIZE_COLUMNS}


def order_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery time, lateness, approval and carrier delays, and purchase date parts."""
    columns = (
        "order_id",
        "order_approved_at",
        "order_delivered_carrier_date",
        *facts.DELIVERY_TIMESTAMP_COLUMNS,
    )
    orders = parse_timestamps(
        read_table(spark, data_dir, ORDERS).select(*columns).distinct()
    )
    return facts.with_handling_delays(facts.with_delivery_features(orders)).select(
        "order_id",
        "delivery_time_days",
        "delay_vs_estimated",
        "was_late",
        "approval_delay",
        "carrier_delay",
        "purchase_month",
        "purchase_day",
        "purchase_weekday",
        "purchase_hour",
    )


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the seven cleaned tables: one row per combination of an order's items, reviews and payments."""
    return fact_tables.order_fact(read_catalog(spark, data_dir, FACT_TABLES))


def enriched_order_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table with all product, seller and payment features, and return its main columns."""
    path = f"{resolve_output_folder(spark, output_dir)}/enriched_fact.parquet"
    return fact_tables.write_enriched_fact(
        read_catalog(spark, data_dir, FACT_TABLES), path
    ).select(
        "order_id",
        "customer_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "review_id",
        "payment_sequential",
        "price",
        "review_score",
        "prod_price_mean",
        "prod_volume_mean",
        "prod_review_mean",
        "prod_review_count",
        "seller_num_products",
        "seller_total_orders",
        "seller_review_mean",
        "seller_late_ratio",
        "pay_total",
        "pay_median",
        "pay_num_methods",
    )


def fact_payment_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    methods: Sequence[str] = behaviour.PAYMENT_METHODS,
) -> DataFrame:
    """Write the enriched fact table with all per-customer payment method ratios, and return those for ``methods``."""
    path = f"{resolve_output_folder(spark, output_dir)}/enriched_fact.parquet"
    enriched = fact_tables.write_enriched_fact(
        read_catalog(spark, data_dir, FACT_TABLES), path, with_payment_mix=True
    )
    id_columns = (
        "order_id",
        "customer_id",
        "order_item_id",
        "review_id",
        "payment_sequential",
        "payment_type",
    )
    return enriched.select(*id_columns, *payments.ratio_columns(methods))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 26 price, size and review features per sold product."""
    fact, lookups = load_cleaned_fact_with_lookups(
        spark, data_dir, assortment.PRODUCT_INPUT_COLUMNS, _PRODUCT_SIZES
    )
    return assortment.product_features(fact, lookups[PRODUCTS])


def seller_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 27 assortment, price, review, size and delivery features per seller."""
    fact, lookups = load_cleaned_fact_with_lookups(
        spark, data_dir, assortment.SELLER_INPUT_COLUMNS, _PRODUCT_SIZES
    )
    return assortment.seller_features(fact, lookups[PRODUCTS])


def seller_share_above_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each seller's sold units priced above that seller's mean price."""
    items = strip_text(
        nan_to_null(read_table(spark, data_dir, ITEMS).select("seller_id", "price"))
    )
    return assortment.compute_share_above_mean(
        items, "seller_id", "price"
    ).withColumnRenamed("mean", "mean_price")


def approx_seller_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and order counts per seller in one pass, at any cardinality."""
    items = read_table(spark, data_dir, ITEMS).select(
        "seller_id", "product_id", "order_id"
    )
    return assortment.estimate_seller_distinct_counts(strip_text(items))


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 11 payment value, instalment and method features per customer."""
    return payments.payment_features(
        cleaned_fact(spark, data_dir, payments.PAYMENT_INPUTS)
    )


def payment_method_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-customer ratios for every payment method present in the data."""
    return payments.payment_method_ratios(
        cleaned_fact(spark, data_dir, payments.PAYMENT_INPUTS)
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 38 spend, review, delivery, timing and payment features per customer, before imputation."""
    return customers.customer_features(
        cleaned_fact(spark, data_dir, customers.get_feature_input_columns())
    )


def customer_totals_natural_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order, spend and payment totals without join fan-out.

    The master table's spend, which is inflated by fan-out, is included for comparison.
    """
    return inputs.load_customer_totals(spark, data_dir)


def feature_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and completeness of each feature table."""
    fact, lookups = load_cleaned_fact_with_lookups(
        spark, data_dir, FACT_COLUMNS, _PRODUCT_SIZES
    )
    return quality.feature_census(
        assortment.product_features(fact, lookups[PRODUCTS]),
        assortment.seller_features(fact, lookups[PRODUCTS]),
        payments.payment_features(fact),
        payments.payment_method_ratios(fact),
        customers.customer_features(fact),
    )


def customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dissatisfaction and churn labels and four basic predictors from the raw tables."""
    return inputs.load_labelled_customers(spark, data_dir)


def customer_activity(
    spark: SparkSession, data_dir: str, as_of: date = behaviour.DEFAULT_AS_OF
) -> DataFrame:
    """Compute spend, variety, recency and lifetime per customer from the raw tables."""
    return behaviour.compute_customer_activity(
        load_raw_fact(spark, data_dir, behaviour.ACTIVITY_INPUT_COLUMNS), as_of
    )


def customer_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean delivery delay and count of very late rows from the raw tables."""
    return behaviour.compute_customer_delays(
        load_raw_fact(spark, data_dir, behaviour.DELAY_INPUT_COLUMNS)
    )


def payment_method_counts(
    spark: SparkSession,
    data_dir: str,
    methods: Sequence[str] = behaviour.PAYMENT_METHODS,
) -> DataFrame:
    """Compute zero-filled payment method counts per paying customer from the raw tables."""
    return behaviour.count_payment_methods(
        load_raw_fact(spark, data_dir, behaviour.METHOD_COUNT_INPUT_COLUMNS), methods
    )


def behaviour_matrix(
    spark: SparkSession, data_dir: str, as_of: date = behaviour.DEFAULT_AS_OF
) -> DataFrame:
    """Return the zero-filled behaviour matrix with both labels, used to train the feature importance models."""
    return inputs.load_customer_behaviour(spark, data_dir, as_of)
