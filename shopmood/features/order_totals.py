"""Order and customer totals at the natural grain: each item, review and payment counts once per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from shopmood.features.customers import impute_features
from shopmood.features.facts import (
    DELIVERY_TIMESTAMP_COLUMNS,
    join_fact_tables,
    with_delivery_features,
)
from shopmood.features.keys import HotKeys
from shopmood.functions.scores import detractor, satisfied
from shopmood.sources.catalog import Catalog
from shopmood.sources.schemas import ITEMS, ORDERS, PAYMENTS, REVIEWS, SCORE
from shopmood.sources.storage import materialize

# Source columns required to compute the totals.
TOTALS_INPUT_COLUMNS = {
    ORDERS: ("order_id", "customer_id", *DELIVERY_TIMESTAMP_COLUMNS),
    ITEMS: ("order_id", "price", "freight_value"),
    REVIEWS: ("order_id", "review_score"),
    PAYMENTS: ("order_id", "payment_value"),
}


def compute_order_totals(tables: Catalog, hot_keys: HotKeys) -> DataFrame:
    """Return each cleaned order with its delivery features and the counts and sums of the available child tables."""
    aggregates = {
        ITEMS: {
            "item_count": count("*"),
            "total_spent": F.sum("price"),
            "total_freight": F.sum("freight_value"),
        },
        REVIEWS: {
            "review_count": count("*"),
            "scores": count("review_score"),
            "score_total": F.sum("review_score"),
            "good_scores": F.sum(satisfied("review_score")),
            "bad_scores": F.sum(detractor("review_score")),
        },
        PAYMENTS: {"payment_count": count("*"), "total_paid": F.sum("payment_value")},
    }
    child_totals = {
        table_name: tables[table_name]
        .groupBy("order_id")
        .agg(*(expr.alias(name) for name, expr in exprs.items()))
        for table_name, exprs in aggregates.items()
        if table_name in tables
    }
    joined_df = join_fact_tables(
        {ORDERS: with_delivery_features(tables[ORDERS]), **child_totals},
        hot_keys.only(ORDERS),
    )
    return joined_df.fillna(
        0, [name for table_name in child_totals for name in aggregates[table_name]]
    )


def compute_customer_totals(order_totals_df: DataFrame) -> DataFrame:
    """Aggregate `compute_order_totals` output by customer. ``multiplied_spent`` includes the fact table's join fan-out."""
    return order_totals_df.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        *(
            F.sum(name).alias(name)
            for name in ("item_count", "review_count", "payment_count")
        ),
        *(
            F.sum(name).alias(name)
            for name in ("total_spent", "total_freight", "total_paid")
        ),
        F.expr("try_divide(sum(score_total), sum(scores)) AS review_mean"),
        avg("was_late").alias("late_ratio"),
        F.expr(
            "sum(total_spent * greatest(review_count, 1) * greatest(payment_count, 1)) AS multiplied_spent"
        ),
    )


def build_natural_grain_master(customer_totals_df: DataFrame) -> DataFrame:
    """Build the headline record's master columns from `compute_customer_totals` output, imputing nulls with medians."""
    features_df = customer_totals_df.selectExpr(
        f"review_mean AS {SCORE}",
        "late_ratio AS cust_late_ratio",
        "try_divide(total_spent, item_count) AS cust_avg_price",
        "order_count AS cust_total_orders",
    )
    return impute_features(materialize(features_df))
