"""Per-customer features and the master table built from them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, try_subtract, zeroifnull
from pyspark.sql.types import DoubleType

from shopmood.features.score_shape import compute_score_stats
from shopmood.features.weighted_fact import WeightedFact, per_order
from shopmood.functions.aggregates import weighted
from shopmood.functions.ratios import smoothed_ratio
from shopmood.functions.scores import detractor, satisfied
from shopmood.operators.cleaning import fill_with_medians
from shopmood.operators.columns import columns_of_type
from shopmood.operators.joins import join_aggregates
from shopmood.sources.catalog import Catalog
from shopmood.sources.schemas import MASTER_SCHEMA, NUMBER, ORDERS, REVIEWS
from shopmood.sources.storage import materialize, scratch

CUSTOMER_KEY = "customer_id"
MASTER_COLUMNS = tuple(MASTER_SCHEMA.names)

# Single-aggregate features: name -> (aggregate function, *input fact columns).
_AGGREGATE_FEATURES = {
    "cust_total_orders": (per_order.rows,),
    "cust_total_spent": (weighted.total, "price"),
    "cust_avg_price": (weighted.mean, "price"),
    "cust_price_std": (weighted.std, "price"),
    "cust_price_max": (F.max, "price"),
    "cust_price_min": (F.min, "price"),
    "cust_avg_freight": (weighted.mean, "freight_value"),
    "cust_review_mean": (weighted.whole_mean, "review_score"),
    "cust_review_min": (F.min, "review_score"),
    "cust_review_max": (F.max, "review_score"),
    "cust_num_bad_reviews": (
        lambda score: weighted.count_flagged(detractor(score)),
        "review_score",
    ),
    "cust_num_good_reviews": (
        lambda score: weighted.count_flagged(satisfied(score)),
        "review_score",
    ),
    "review_count": (weighted.count, "review_score"),
    "cust_avg_delivery": (per_order.whole_mean, "delivery_time_days"),
    "cust_late_ratio": (per_order.whole_mean, "was_late"),
    "cust_avg_delay": (per_order.whole_mean, "delay_vs_estimated"),
    "cust_max_delay": (F.max, "delay_vs_estimated"),
    "cust_min_delay": (F.min, "delay_vs_estimated"),
    "cust_avg_month": (per_order.whole_mean, "purchase_month"),
    "cust_avg_weekday": (per_order.whole_mean, "purchase_weekday"),
    "cust_avg_hour": (per_order.whole_mean, "purchase_hour"),
    "cust_payment_total": (weighted.total, "payment_value"),
    "cust_installments_mean": (weighted.whole_mean, "payment_installments"),
    "cust_installments_max": (F.max, "payment_installments"),
    "last_review_date": (F.max, "review_creation_date"),
}
# Distinct-count features: name -> input fact column.
_DISTINCT_COUNT_FEATURES = {
    "cust_num_products": "product_id",
    "cust_payment_methods": "payment_type",
}
# Features that require a customer's full review score distribution.
_SCORE_DISTRIBUTION_FEATURES = (
    "cust_review_std",
    "cust_review_median",
    "cust_review_skew",
    "cust_review_kurt",
)

_ratio = partial(smoothed_ratio, smoothing=1)
# Features derived from other features: name -> (function, *input features).
_DERIVED_FEATURES = {
    "ratio_good_bad_reviews": (_ratio, "cust_num_good_reviews", "cust_num_bad_reviews"),
    "avg_spent_per_order": (_ratio, "cust_total_spent", "cust_total_orders"),
    "log_total_spent": (log1p, "cust_total_spent"),
    "log_avg_price": (log1p, "cust_avg_price"),
    "log_avg_delivery": (log1p, "cust_avg_delivery"),
    "review_range": (try_subtract, "cust_review_max", "cust_review_min"),
    "review_ratio_extremes": (
        lambda bad_count, good_count, review_count: _ratio(
            col(bad_count) + col(good_count), review_count
        ),
        "cust_num_bad_reviews",
        "cust_num_good_reviews",
        "review_count",
    ),
}
# Double-typed features that are never null. Integer features are counts, so they are never null either.
_NON_NULL_FEATURES = (
    "cust_total_spent",
    "cust_late_ratio",
    "cust_payment_total",
    "cust_payment_methods",
    "ratio_good_bad_reviews",
    "avg_spent_per_order",
    "review_ratio_extremes",
)


def customer_features(
    fact: WeightedFact, columns: Sequence[str] = MASTER_COLUMNS
) -> DataFrame:
    """Compute the requested master table columns for each customer with an order, without imputing nulls.

    As in the fact table, each value is counted once per combination of an order's items, reviews and payments.
    """
    required_features = _include_dependencies(columns)
    aggregates = [
        func(*inputs).alias(name)
        for name, (func, *inputs) in _AGGREGATE_FEATURES.items()
        if name in required_features
    ]
    feature_tables = [fact.matched.groupBy(CUSTOMER_KEY).agg(*aggregates)]
    distinct_columns = {
        name: column
        for name, column in _DISTINCT_COUNT_FEATURES.items()
        if name in required_features
    }
    if distinct_columns:
        feature_tables.append(count_distinct_per_customer(fact, **distinct_columns))
    if required_features.intersection(_SCORE_DISTRIBUTION_FEATURES):
        review_stats = compute_score_stats(fact.rows(REVIEWS), CUSTOMER_KEY)
        feature_tables.append(
            review_stats.selectExpr(
                CUSTOMER_KEY,
                *(
                    f"{name.removeprefix('cust_')} AS {name}"
                    for name in _SCORE_DISTRIBUTION_FEATURES
                ),
            )
        )
    derived_features = {
        name: func(*inputs)
        for name, (func, *inputs) in _DERIVED_FEATURES.items()
        if name in required_features
    }
    features = join_aggregates(CUSTOMER_KEY, *feature_tables).withColumns(
        derived_features | {name: zeroifnull(name) for name in distinct_columns}
    )
    double_casts = {
        name: f"double({name}) AS {name}"
        for name in columns
        if MASTER_SCHEMA[name].dataType == NUMBER
    }
    return features.selectExpr(*(double_casts.get(name, name) for name in columns))


def count_distinct_per_customer(fact: WeightedFact, **columns: str) -> DataFrame:
    """Count distinct values per customer in an item column, a payment column or one of each (``alias=column``)."""
    # No row is both an item and a payment, so deduplicating rows also deduplicates each column's values.
    distinct_values = (
        fact.matched.select(CUSTOMER_KEY, *columns.values())
        .dropna(how="all", subset=list(columns.values()))
        .distinct()
    )
    return distinct_values.groupBy(CUSTOMER_KEY).agg(
        *(count(column).alias(name) for name, column in columns.items())
    )


def get_feature_input_columns(columns: Sequence[str] = MASTER_COLUMNS) -> set[str]:
    """Return the fact columns that `customer_features` needs to compute the given features."""
    inputs_by_feature = (
        {name: inputs for name, (_, *inputs) in _AGGREGATE_FEATURES.items()}
        | {name: [column] for name, column in _DISTINCT_COUNT_FEATURES.items()}
        | {name: ["review_score"] for name in _SCORE_DISTRIBUTION_FEATURES}
    )
    return {CUSTOMER_KEY}.union(
        *(inputs_by_feature.get(name, ()) for name in _include_dependencies(columns))
    )


def stored_features(
    tables: Catalog, columns: Sequence[str] = MASTER_COLUMNS
) -> DataFrame:
    """Clean raw tables and materialize the requested customer features. Unused columns are never shuffled."""
    with scratch(tables[ORDERS].sparkSession) as keep:
        return materialize(
            customer_features(
                WeightedFact.cleaned(tables, get_feature_input_columns(columns), keep),
                columns,
            )
        )


def impute_features(
    features: DataFrame, fitted_on: DataFrame | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Impute missing numeric features with their column medians to produce master table rows."""
    return fill_with_medians(
        features,
        [name for name in get_imputable_columns(features) if name not in exclude],
        fitted_on,
    )


def get_imputable_columns(features: DataFrame) -> list[str]:
    """Return the names of the numeric customer features that can be null."""
    return [
        name
        for name in columns_of_type(features, DoubleType)
        if name not in _NON_NULL_FEATURES
    ]


def build_master_table(
    tables: Catalog, columns: Sequence[str] = MASTER_COLUMNS
) -> DataFrame:
    """Build the customer master table, or a subset of its columns, from raw tables."""
    return impute_features(stored_features(tables, columns))


def _include_dependencies(columns: Sequence[str]) -> set[str]:
    """Add the inputs of any derived features, plus the row count, which ensures that every customer has a row."""
    return {"cust_total_orders", *columns}.union(
        *(_DERIVED_FEATURES[name][1:] for name in columns if name in _DERIVED_FEATURES)
    )
