"""Join relationships between the fact table's sources, and detection of hot (skewed) and duplicate join keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from shopmood.functions.digests import DIGEST, row_digest
from shopmood.operators.cleaning import normalize_text, normalize_table
from shopmood.operators.columns import union_by_name
from shopmood.operators.joins import SaltCounts, find_hot_keys
from shopmood.session import run_concurrently, get_session_from_tables
from shopmood.sources.catalog import Catalog
from shopmood.sources.schemas import (
    CUSTOMERS,
    FEEDS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from shopmood.sources.storage import Materializer, materialize

# Tables that can have multiple rows per order.
ORDER_CHILD_TABLES = (ITEMS, REVIEWS, PAYMENTS)
# Dimension -> (referencing table, join key).
DIMENSION_JOINS = {
    PRODUCTS: (ITEMS, "product_id"),
    SELLERS: (ITEMS, "seller_id"),
    CUSTOMERS: (ORDERS, "customer_id"),
}


class HotKeys(dict[tuple[str, str], SaltCounts]):
    """Hot key values and their salt counts per ``(table, key column)``. Missing entries default to empty."""

    def __missing__(self, source: tuple[str, str]) -> SaltCounts:
        return {}

    def only(self, table: str) -> "HotKeys":
        return HotKeys(
            {
                source: salt_counts
                for source, salt_counts in self.items()
                if source[0] == table
            }
        )

    def orders_in(self, *tables: str) -> SaltCounts:
        """Return the order ids that are hot in any of the given tables, each with its maximum salt count."""
        entries = [
            entry for table in tables for entry in self[table, "order_id"].items()
        ]
        return dict(sorted(entries, key=lambda entry: entry[1]))


def profile_join_keys(
    tables: Catalog, cleaned: bool, keep: Materializer = materialize
) -> tuple[Catalog, HotKeys]:
    """Find duplicate dimension keys and hot join keys in raw tables, or in their cleaned form if ``cleaned`` is set."""
    tasks = {
        "repeats": partial(
            repeated_cleaned_keys if cleaned else repeated_keys, tables, keep
        ),
        "hot keys": partial(hot_join_keys, tables, cleaned),
    }
    duplicate_keys, hot_keys = run_concurrently(
        get_session_from_tables(tables), tasks
    ).values()
    return duplicate_keys, hot_keys


def hot_join_keys(tables: Catalog, cleaned: bool) -> HotKeys:
    """Find the hot keys of every fact join in raw tables, normalizing the key values if ``cleaned`` is set."""
    candidates = [(name, "order_id") for name in FEEDS] + list(DIMENSION_JOINS.values())
    key_tables = {
        (name, key): tables[name].select(key)
        for name, key in candidates
        if name in tables
    }
    return HotKeys(find_hot_keys(key_tables, normalize_text if cleaned else None))


def repeated_keys(
    tables: Catalog, keep: Materializer = materialize
) -> dict[str, DataFrame]:
    """Return the duplicate keys in each dimension, with their row counts in ``matches``.

    Only duplicate keys change the fact row count, so these small tables are joined instead of the full dimensions.
    """
    join_keys = _get_dimension_keys(tables)
    if not join_keys:
        return {}
    tagged_keys = union_by_name(
        tables[name].selectExpr(f"'{name}' AS dimension", key)
        for name, key in join_keys.items()
    )
    duplicate_keys = keep(
        tagged_keys.groupBy(*tagged_keys.columns)
        .agg(count("*").alias("matches"))
        .filter("matches > 1")
    )
    return {
        name: duplicate_keys.filter(f"dimension = '{name}'").select(key, "matches")
        for name, key in join_keys.items()
    }


def repeated_cleaned_keys(
    tables: Catalog, keep: Materializer = materialize
) -> dict[str, DataFrame]:
    """Return `repeated_keys` for the cleaned form of raw dimensions, omitting dimensions without duplicates.

    Keys are usually unique after cleaning. Comparing row digests per key verifies this without shuffling full rows.
    """
    join_keys = _get_dimension_keys(tables)
    if not join_keys:
        return {}

    def compute_row_digests(name: str) -> DataFrame:
        group_columns = (
            expr(f"'{name}' AS dimension"),
            expr(f"string({join_keys[name]}) AS key"),
        )
        return tables[name].select(*group_columns, row_digest(tables[name].columns))

    digests_by_key = normalize_text(
        union_by_name(map(compute_row_digests, join_keys))
    ).groupBy("dimension", "key")
    conflicting_keys = digests_by_key.agg(
        expr(f"min({DIGEST}.low) < max({DIGEST}.low) AS differs")
    ).filter("differs")
    affected_dimensions = [
        row.dimension
        for row in conflicting_keys.select("dimension").distinct().collect()
    ]
    return repeated_keys(
        {
            name: normalize_table(tables[name], [join_keys[name]])
            for name in affected_dimensions
        },
        keep,
    )


def _get_dimension_keys(tables: Catalog) -> dict[str, str]:
    return {name: key for name, (_, key) in DIMENSION_JOINS.items() if name in tables}
