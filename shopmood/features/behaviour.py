"""Customer behaviour features and the two classification labels. Orders without a customer are excluded."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from shopmood.features.customers import CUSTOMER_KEY, count_distinct_per_customer
from shopmood.features.weighing import is_from_table
from shopmood.features.weighted_fact import WeightedFact, per_order
from shopmood.functions.aggregates import weighted
from shopmood.functions.scores import detractor, dissatisfied, flag
from shopmood.functions.times import elapsed_days, timestamp_literal
from shopmood.operators.joins import join_aggregates
from shopmood.sources.schemas import REVIEWS

LABEL_COLUMNS = ("dissatisfied", "churn_flag")
BASIC_PREDICTORS = ("total_orders", "avg_order_value", "avg_freight", "num_products")

# Payment methods supported by the marketplace.
PAYMENT_METHODS = ("bank_slip", "credit_card", "debit_card", "voucher", "wallet")
# Reference date for recency features.
DEFAULT_AS_OF = date(2025, 11, 17)
# A delivery more than this many days past the estimated date is considered very late.
VERY_LATE_AFTER_DAYS = 3

# Fact columns required by each feature table.
_PURCHASE_COLUMNS = (CUSTOMER_KEY, "product_id", "price", "freight_value")
LABEL_INPUT_COLUMNS = (*_PURCHASE_COLUMNS, "review_score")
DELAY_INPUT_COLUMNS = (CUSTOMER_KEY, "delay_vs_estimated")
METHOD_COUNT_INPUT_COLUMNS = (CUSTOMER_KEY, "payment_type")
ACTIVITY_INPUT_COLUMNS = (
    *_PURCHASE_COLUMNS,
    "payment_type",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
)
BEHAVIOUR_INPUT_COLUMNS = (
    *ACTIVITY_INPUT_COLUMNS,
    "delay_vs_estimated",
    "review_score",
)

_VOLUME_FEATURES = (
    "total_orders",
    "total_spent",
    "total_freight",
    "num_products",
    "num_payment_types",
)
_RECENCY_FEATURES = (
    "days_since_last_order",
    "customer_lifetime",
    "avg_days_between_orders",
)


def build_customer_labels(fact: WeightedFact) -> DataFrame:
    """Build both labels and four basic predictors per customer.

    ``dissatisfied`` flags customers with any order not scored 4 or 5, including unreviewed orders. ``churn_flag``
    flags customers with any score of 2 or less.
    """
    purchase_stats = _aggregate_by_customer(
        fact,
        **_build_label_aggregates(),
        total_orders=per_order.rows(),
        avg_order_value=weighted.mean("price"),
        avg_freight=weighted.mean("freight_value"),
    )
    return join_aggregates(
        CUSTOMER_KEY,
        purchase_stats,
        count_distinct_per_customer(fact, num_products="product_id"),
    ).fillna(0, ["num_products"])


def compute_customer_delays(fact: WeightedFact) -> DataFrame:
    """Compute each customer's mean delay in days (0 if nothing was delivered) and count of very late fact rows."""
    return _aggregate_by_customer(fact, **_build_delay_aggregates()).fillna(0)


def count_payment_methods(
    fact: WeightedFact, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Pivot each paying customer's fact row counts into one zero-filled column per method, plus one for all others."""
    return _aggregate_by_customer(
        fact, "payment_type", **_build_method_count_aggregates(methods)
    )


def compute_customer_activity(
    fact: WeightedFact, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute spend, distinct counts, recency and lifetime (first purchase to last delivery) per customer."""
    return _aggregate_activity(fact, as_of).selectExpr(
        CUSTOMER_KEY,
        *_VOLUME_FEATURES,
        "first_order_date",
        "last_order_date",
        *_RECENCY_FEATURES,
    )


def behaviour_matrix(
    fact: WeightedFact,
    as_of: date = DEFAULT_AS_OF,
    methods: Sequence[str] = PAYMENT_METHODS,
) -> DataFrame:
    """Build purchase, payment and delivery features and both labels per customer, filling nulls with 0."""
    behaviour_aggregates = (
        _build_method_count_aggregates(methods) | _build_delay_aggregates()
    )
    matrix = _aggregate_activity(
        fact, as_of, **behaviour_aggregates, **_build_label_aggregates()
    ).select(
        CUSTOMER_KEY,
        *_VOLUME_FEATURES,
        *_RECENCY_FEATURES,
        *behaviour_aggregates,
        try_divide("total_spent", "num_products").alias("avg_price_per_product"),
        try_divide("total_freight", "num_products").alias("avg_freight_per_product"),
        *LABEL_COLUMNS,
    )
    return matrix.fillna(0)


def _aggregate_by_customer(
    fact: WeightedFact, *required: str, **aggregates: Column
) -> DataFrame:
    valid_rows = fact.matched.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (CUSTOMER_KEY, *required))
    )
    return valid_rows.groupBy(CUSTOMER_KEY).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def _build_label_aggregates() -> dict[str, Column]:
    is_unreviewed = flag(col("review_rows") == 0)
    return {
        "dissatisfied": F.max(
            when(is_from_table(REVIEWS), dissatisfied("review_score")).otherwise(
                is_unreviewed
            )
        ),
        "churn_flag": F.max(detractor("review_score")),
    }


def _build_delay_aggregates() -> dict[str, Column]:
    return {
        "avg_delivery_delay": per_order.whole_mean("delay_vs_estimated"),
        "late_delivery_count": per_order.count_flagged(
            flag(col("delay_vs_estimated") > VERY_LATE_AFTER_DAYS)
        ),
    }


def _build_method_count_aggregates(methods: Sequence[str]) -> dict[str, Column]:
    payment_type = col("payment_type")
    conditions = {name: payment_type == name for name in methods} | {
        "other": ~payment_type.isin(*methods)
    }
    return {
        f"payment_count_{name}": weighted.count_flagged(flag(condition))
        for name, condition in conditions.items()
    }


def _aggregate_activity(
    fact: WeightedFact, as_of: date, **extra_aggregates: Column
) -> DataFrame:
    totals = _aggregate_by_customer(
        fact,
        total_orders=per_order.rows(),
        total_spent=weighted.total("price"),
        total_freight=weighted.total("freight_value"),
        first_order_date=F.min("order_purchase_timestamp"),
        last_order_date=F.max("order_delivered_customer_date"),
        as_of=timestamp_literal(as_of),
        **extra_aggregates,
    )
    distinct_counts = count_distinct_per_customer(
        fact, num_products="product_id", num_payment_types="payment_type"
    )
    lifetime_days = elapsed_days("first_order_date", "last_order_date")
    return (
        join_aggregates(CUSTOMER_KEY, totals, distinct_counts)
        .fillna(0, distinct_counts.columns[1:])
        .withColumns(
            {
                "days_since_last_order": elapsed_days("last_order_date", "as_of"),
                "customer_lifetime": lifetime_days,
                "avg_days_between_orders": lifetime_days / col("total_orders"),
            }
        )
    )
