"""Join items, reviews and payments to their orders, weighting each by the number of fact rows it represents.

A single shuffle on ``order_id`` covers deduplication, child row counts and the join. Hot orders, which are too large
for one task, are split off first and produce the same result through aggregation and a salted join.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from shopmood.features.facts import with_delivery_features
from shopmood.features.keys import DIMENSION_JOINS, ORDER_CHILD_TABLES, HotKeys
from shopmood.functions.aggregates import WEIGHT
from shopmood.functions.digests import DIGEST
from shopmood.operators.columns import union_by_name
from shopmood.operators.joins import is_hot_key, salted_join
from shopmood.operators.ordering import sum_over_partition
from shopmood.session import run_concurrently
from shopmood.sources.catalog import Catalog
from shopmood.sources.schemas import FEEDS, ITEMS, ORDERS, PAYMENTS, REVIEWS
from shopmood.sources.storage import Materializer

MULTIPLICITY = "copies"
ORDER_WEIGHT = "order_weight"

# Name of the per-order row count column for each child table.
_CHILD_COUNT_COLUMNS = {
    ITEMS: "item_rows",
    REVIEWS: "review_rows",
    PAYMENTS: "payment_rows",
}


def build_weighted_rows(
    feeds: Catalog,
    duplicate_keys: Catalog,
    hot_keys: HotKeys,
    columns: Collection[str],
    keep: Materializer,
) -> DataFrame:
    """Materialize a `WeightedFact` table with the requested columns. Rows with the same ``digest`` count once."""
    orders_df, children_df = _build_orders_and_children(
        _with_multiplicity(feeds, duplicate_keys, hot_keys), columns
    )
    value_columns = set(columns) - {"order_id"}
    is_requested = is_from_table(
        *(
            name
            for name in feeds
            if name != ORDERS and value_columns.intersection(feeds[name].columns)
        )
    )
    hot_order_ids = hot_keys.orders_in(*FEEDS)
    is_hot = is_hot_key("order_id", hot_order_ids)
    joined_dfs = [
        _join_in_one_shuffle(
            orders_df.filter(~is_hot), children_df.filter(~is_hot), is_requested
        )
    ]
    if hot_order_ids:
        joined_dfs.append(
            _join_hot_orders(
                orders_df.filter(is_hot),
                children_df.filter(is_hot),
                is_requested,
                hot_keys,
                keep,
            )
        )
    return keep(union_by_name(_assign_weights(df, columns) for df in joined_dfs))


def is_from_table(*names: str) -> Column:
    """Check whether a weighted fact row comes from one of the named source tables."""
    return col("part").isin([ORDER_CHILD_TABLES.index(name) for name in names])


def _with_multiplicity(
    feeds: Catalog, duplicate_keys: Catalog, hot_keys: HotKeys
) -> dict[str, DataFrame]:
    """Add ``copies``: the number of rows each row would fan out to when joined to the dimensions."""
    weighted_feeds = {
        name: df.selectExpr("*", f"1L AS {MULTIPLICITY}") for name, df in feeds.items()
    }
    for dimension, key_counts_df in duplicate_keys.items():
        feed, join_key = DIMENSION_JOINS[dimension]
        joined_df = salted_join(
            weighted_feeds[feed],
            key_counts_df,
            join_key,
            "left",
            hot_left=hot_keys[feed, join_key],
        )
        weighted_feeds[feed] = joined_df.withColumn(
            MULTIPLICITY, F.expr(f"{MULTIPLICITY} * coalesce(matches, 1)")
        ).drop("matches")
    return weighted_feeds


def _build_orders_and_children(
    feeds: Catalog, columns: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Prune unused columns and return the orders and the union of their child tables, tagged by ``part`` index."""
    selected_columns = {"order_id", DIGEST, MULTIPLICITY, *columns}

    def prune_columns(df: DataFrame, *extra_exprs: str) -> DataFrame:
        return df.selectExpr(
            *(name for name in df.columns if name in selected_columns), *extra_exprs
        )

    child_dfs = (
        prune_columns(feeds[name], f"{index} AS part")
        for index, name in enumerate(ORDER_CHILD_TABLES)
        if name in feeds
    )
    return prune_columns(with_delivery_features(feeds[ORDERS])), union_by_name(
        child_dfs
    )


def _join_in_one_shuffle(
    orders_df: DataFrame, children_df: DataFrame, is_requested: Column
) -> DataFrame:
    """Join the distinct requested child rows to the distinct orders, and count all child rows per order.

    ``first_part`` is false in all but one row per order, and ``first_order`` in all but one row per child row. The
    input must exclude hot orders, so that each window partition is a small fraction of a task's rows.
    """
    order_window = Window.partitionBy("order_id").orderBy("order_id")
    if DIGEST in orders_df.columns:
        orders_df = _deduplicate_within_order(orders_df, "first_order")
        children_df = _deduplicate_within_order(children_df, "first_part")
    else:
        # Collapse identical orders to avoid fanning out their child rows. Identical child rows cause no such fan-out.
        is_first = row_number().over(order_window) == 1
        orders_df = _collapse_identical_rows(
            orders_df.repartition("order_id")
        ).withColumn("first_order", is_first)
        children_df = children_df.withColumn("first_part", is_first)
    counted_df = children_df.withColumns(
        {
            name: sum_over_partition(expr, order_window)
            for name, expr in _build_child_count_exprs().items()
        }
    )
    orders_df = orders_df.withColumnRenamed(MULTIPLICITY, "order_copies")
    return counted_df.filter(is_requested | col("first_part")).join(
        orders_df.hint("merge"), "order_id", "full"
    )


def _deduplicate_within_order(df: DataFrame, flag_column: str) -> DataFrame:
    """Deduplicate by digest within each order, and mark each order's first row in ``flag_column``."""
    lagged_df = df.withColumn(
        "_previous", lag(DIGEST).over(Window.partitionBy("order_id").orderBy(DIGEST))
    )
    deduplicated_df = lagged_df.filter(f"_previous IS DISTINCT FROM {DIGEST}")
    return deduplicated_df.withColumn(flag_column, isnull("_previous")).drop(
        DIGEST, "_previous"
    )


def _collapse_identical_rows(df: DataFrame) -> DataFrame:
    """Collapse identical rows into one. With a digest, duplicates count once; otherwise multiplicities are summed."""
    multiplicity = F.max(MULTIPLICITY) if DIGEST in df.columns else F.sum(MULTIPLICITY)
    return df.groupBy(*df.drop(MULTIPLICITY).columns).agg(
        multiplicity.alias(MULTIPLICITY)
    )


def _join_hot_orders(
    orders_df: DataFrame,
    children_df: DataFrame,
    is_requested: Column,
    hot_keys: HotKeys,
    keep: Materializer,
) -> DataFrame:
    """Join and count hot orders' child rows, salting the join. Hot orders are bounded in number, so per-order tables are broadcast."""
    collapse_jobs = {
        "orders": partial(keep, _collapse_identical_rows(orders_df)),
        "parts": partial(keep, _collapse_identical_rows(children_df)),
    }
    orders_df, children_df = run_concurrently(
        orders_df.sparkSession, collapse_jobs
    ).values()
    row_struct = struct(*orders_df.columns)
    first_rows_df = orders_df.groupBy("order_id").agg(F.min(row_struct).alias("_first"))
    orders_df = (
        orders_df.join(broadcast(first_rows_df), "order_id", "left")
        .withColumn("first_order", row_struct == col("_first"))
        .withColumnRenamed(MULTIPLICITY, "order_copies")
        .drop("_first", DIGEST)
    )
    requested_df = (
        children_df.filter(is_requested)
        .drop(DIGEST)
        .withColumn("first_part", lit(False))
    )
    joined_df = salted_join(
        requested_df,
        orders_df,
        "order_id",
        "left",
        hot_keys.orders_in(*ORDER_CHILD_TABLES),
        hot_keys.orders_in(ORDERS),
    )
    counts_df = children_df.groupBy("order_id").agg(
        *(F.sum(expr).alias(name) for name, expr in _build_child_count_exprs().items())
    )
    return union_by_name([joined_df, orders_df]).join(
        broadcast(counts_df), "order_id", "left"
    )


def _build_child_count_exprs() -> dict[str, Column]:
    """Return expressions for a row's contribution to each of its order's child row counts."""
    return {
        count_column: when(is_from_table(name), col(MULTIPLICITY))
        for name, count_column in _CHILD_COUNT_COLUMNS.items()
    }


def _assign_weights(joined_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Compute each order's fact row count from its child counts, and split it evenly across each child table's rows."""
    fact_count_sql = " * ".join(
        [
            "order_copies",
            *(
                f"coalesce({count_column}, 1)"
                for count_column in _CHILD_COUNT_COLUMNS.values()
            ),
        ]
    )
    child_count_cases = " ".join(
        f"WHEN {ORDER_CHILD_TABLES.index(name)} THEN {count_column}"
        for name, count_column in _CHILD_COUNT_COLUMNS.items()
    )
    return joined_df.selectExpr(
        *(name for name in joined_df.columns if name in columns),
        "part",
        "coalesce(review_rows, 0) AS review_rows",
        f"{MULTIPLICITY} * ({fact_count_sql} DIV CASE part {child_count_cases} END) AS {WEIGHT}",
        f"if(first_part IS FALSE, NULL, {fact_count_sql}) AS {ORDER_WEIGHT}",
        f"if(first_order IS FALSE, NULL, {MULTIPLICITY}) AS {MULTIPLICITY}",
    )
