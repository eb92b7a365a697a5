"""The order fact table: one row per combination of an order's items, reviews and payments."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth, hour, month, weekday

from shopmood.features.keys import (
    DIMENSION_JOINS,
    ORDER_CHILD_TABLES,
    HotKeys,
    hot_join_keys,
)
from shopmood.functions.scores import flag
from shopmood.functions.times import elapsed_days, elapsed_hours
from shopmood.operators.cleaning import clean_table, normalize_text
from shopmood.operators.joins import (
    find_high_fanout_keys,
    salted_fanout_join,
    salted_join,
)
from shopmood.session import run_concurrently, get_session_from_tables
from shopmood.sources.catalog import Catalog
from shopmood.sources.schemas import ORDERS
from shopmood.sources.storage import Materializer, materialize

# Purchase, actual delivery and estimated delivery timestamps, and the fact columns derived from them.
DELIVERY_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
DELIVERY_FEATURES = (
    "delivery_time_days",
    "delay_vs_estimated",
    "was_late",
    "purchase_month",
    "purchase_weekday",
    "purchase_hour",
)

# Maps selected order ids to their row counts in each of `ORDER_CHILD_TABLES`.
OrderSizes = Mapping[str, Sequence[int]]

# Identifier columns. Even when numeric, they keep their type and are excluded from median imputation.
ID_COLUMNS = (
    "order_id",
    "product_id",
    "seller_id",
    "customer_id",
    "order_item_id",
    "payment_sequential",
)


def with_delivery_features(orders: DataFrame) -> DataFrame:
    """Add delivery time and delay in days, a late flag and the date parts of the purchase timestamp.

    An order is late if delivered at least 24 hours after the estimated time. Undelivered orders are not late.
    """
    purchased_col, delivered_col, estimated_col = DELIVERY_TIMESTAMP_COLUMNS
    delay_days = elapsed_days(estimated_col, delivered_col)
    return orders.withColumns(
        {
            "delivery_time_days": elapsed_days(purchased_col, delivered_col),
            "delay_vs_estimated": delay_days,
            "was_late": flag(delay_days > 0),
            "purchase_month": month(purchased_col),
            "purchase_day": dayofmonth(purchased_col),
            "purchase_weekday": weekday(purchased_col),
            "purchase_hour": hour(purchased_col),
        }
    )


def with_handling_delays(orders: DataFrame) -> DataFrame:
    """Add the hours from purchase to approval and from approval to carrier handoff. Requires parsed timestamps."""
    return orders.withColumns(
        {
            "approval_delay": elapsed_hours(
                "order_purchase_timestamp", "order_approved_at"
            ),
            "carrier_delay": elapsed_hours(
                "order_approved_at", "order_delivered_carrier_date"
            ),
        }
    )


def clean_for_joins(
    tables: Catalog,
    columns: Mapping[str, Sequence[str] | None],
    keep: Materializer = materialize,
) -> tuple[dict[str, DataFrame], HotKeys]:
    """Clean the given columns of raw tables (None selects all) and detect their hot keys concurrently."""
    tasks = {
        name: partial(clean_table, tables[name], table_columns, keep, ID_COLUMNS)
        for name, table_columns in columns.items()
    }
    cleaned = run_concurrently(
        get_session_from_tables(tables),
        {**tasks, "hot keys": partial(hot_join_keys, tables, cleaned=True)},
    )
    hot_keys = cleaned.pop("hot keys")
    return cleaned, hot_keys


def join_lookups(
    tables: Catalog, lookups: Catalog, hot_keys: HotKeys
) -> dict[str, DataFrame]:
    """Left-join lookup tables onto items or orders. Each lookup must use its dimension's name and join key."""
    enriched_tables = dict(tables)
    for dimension, lookup in lookups.items():
        referencing_table, join_key = DIMENSION_JOINS[dimension]
        enriched_tables[referencing_table] = salted_join(
            enriched_tables[referencing_table],
            lookup,
            join_key,
            "left",
            hot_left=hot_keys[referencing_table, join_key],
        )
    return enriched_tables


def largest_orders(tables: Catalog) -> OrderSizes:
    """Find the orders in the raw tables with the highest join fan-out across items, reviews and payments."""
    return find_high_fanout_keys(
        {name: tables[name].select("order_id") for name in ORDER_CHILD_TABLES},
        normalize_text,
    )


def join_fact_tables(
    tables: Catalog, hot_keys: HotKeys, order_sizes: OrderSizes | None = None
) -> DataFrame:
    """Left-join orders with whichever of the other six source tables are in the catalog.

    Dimensions are joined before the fan-out, so the joins on ``order_id`` share one partitioning. For aggregations,
    use `WeightedFact`, which avoids the fan-out. The orders in ``order_sizes`` (see `largest_orders`) are salted to
    spread their output rows across all tasks.
    """
    tables = join_lookups(
        tables,
        {name: tables[name] for name in DIMENSION_JOINS if name in tables},
        hot_keys,
    )
    fact, joined_tables = tables[ORDERS], [ORDERS]
    for index, name in enumerate(ORDER_CHILD_TABLES):
        if name in tables:
            join_sizes = {
                order_id: (math.prod(row_counts[:index]), row_counts[index])
                for order_id, row_counts in (order_sizes or {}).items()
            }
            fact = salted_fanout_join(
                fact,
                tables[name],
                "order_id",
                join_sizes,
                hot_keys.orders_in(*joined_tables),
                hot_keys.orders_in(name),
            )
            joined_tables.append(name)
    return fact
