"""The fully expanded fact table, optionally enriched with product, seller and customer features."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from shopmood.features.assortment import (
    PRODUCT_SIZE_COLUMNS,
    SELLER_INPUT_COLUMNS,
    count_product_seller_scores,
    product_features,
    seller_features,
)
from shopmood.features.facts import (
    DELIVERY_FEATURES,
    ID_COLUMNS,
    OrderSizes,
    clean_for_joins,
    join_fact_tables,
    largest_orders,
    with_delivery_features,
)
from shopmood.features.keys import (
    DIMENSION_JOINS,
    HotKeys,
    hot_join_keys,
    repeated_cleaned_keys,
)
from shopmood.features.payments import PAYMENT_INPUTS, payment_features, payment_mix
from shopmood.features.weighted_fact import REQUIRED_COLUMNS, WeightedFact
from shopmood.operators.cleaning import normalize_table
from shopmood.operators.columns import numeric_columns
from shopmood.operators.joins import join_aggregates
from shopmood.operators.quantiles import column_medians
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
from shopmood.sources.storage import Materializer, materialize, scratch, store

# Input columns for each table, with the join key first.
_INPUT_COLUMNS = {
    ORDERS: REQUIRED_COLUMNS[ORDERS],
    ITEMS: (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    ),
    REVIEWS: ("order_id", "review_id", "review_score", "review_creation_date"),
    PAYMENTS: (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    PRODUCTS: ("product_id", "product_category_name", *PRODUCT_SIZE_COLUMNS[1:]),
    SELLERS: ("seller_id", "seller_state"),
    CUSTOMERS: ("customer_id", "customer_unique_id", "customer_state"),
}


def order_fact(tables: Catalog) -> DataFrame:
    """Clean and join the seven raw source tables, keeping every order, with one row per combination of matches."""
    return _build_fact_rows(*_prepare_fact_inputs(tables, materialize))


def stage_fact_input(
    df: DataFrame, table_name: str, write: Materializer
) -> dict[str, float | None]:
    """Normalize and write the columns of one raw table that the fact table and features require.

    Returns the column medians so that `fill_missing_numbers` can impute nulls on read, which avoids a second write.
    """
    staged = write(normalize_table(df, _INPUT_COLUMNS[table_name]))
    return column_medians(
        staged,
        [column for column in numeric_columns(staged) if column not in ID_COLUMNS],
    )


def build_fact_from_cleaned(cleaned: Catalog) -> DataFrame:
    """Build the same table as `order_fact` from the seven `stage_fact_input` tables, already imputed."""
    tasks = {
        "hot": partial(hot_join_keys, cleaned, cleaned=False),
        "largest": partial(largest_orders, cleaned),
    }
    return _build_fact_rows(
        cleaned, *run_concurrently(get_session_from_tables(cleaned), tasks).values()
    )


def write_enriched_fact(
    tables: Catalog, path: str, with_payment_mix: bool = False
) -> DataFrame:
    """Write the order fact table with all product, seller and payment features, which are joined before the fan-out.

    If ``with_payment_mix`` is set, each row also gets its customer's ``pay_ratios`` map from `payment_mix`.
    """
    spark = get_session_from_tables(tables)
    with scratch(spark) as keep:
        cleaned, hot_keys, order_sizes = _prepare_fact_inputs(tables, keep)
        tasks = {
            "orders": partial(keep, cleaned[ORDERS]),
            "repeats": partial(repeated_cleaned_keys, tables, keep),
        }
        cleaned[ORDERS], duplicate_keys = run_concurrently(spark, tasks).values()
        feeds = {name: cleaned[name] for name in FEEDS}
        fact = WeightedFact.of(
            feeds,
            duplicate_keys,
            hot_keys,
            (*SELLER_INPUT_COLUMNS, *PAYMENT_INPUTS),
            keep,
        )
        tasks = {
            "scores": partial(keep, count_product_seller_scores(fact)),
            "payments": partial(payment_features, fact, keep),
        }
        score_counts, payment_stats = run_concurrently(spark, tasks).values()
        features = {
            PRODUCTS: product_features(fact, cleaned[PRODUCTS], score_counts),
            SELLERS: seller_features(fact, cleaned[PRODUCTS], score_counts),
            CUSTOMERS: (
                join_aggregates("customer_id", payment_stats, payment_mix(fact))
                if with_payment_mix
                else payment_stats
            ),
        }
        feature_columns = [
            name for table in features.values() for name in table.columns[1:]
        ]
        # The feature tables cover every fact key, so pre-join the dimensions to them and fetch both in one join.
        enriched_dimensions = {
            name: features[name].join(cleaned[name], key, "left")
            for name, (_, key) in DIMENSION_JOINS.items()
        }
        lookups = run_concurrently(
            spark,
            {name: partial(keep, table) for name, table in enriched_dimensions.items()},
        )
        return store(
            _build_fact_rows(feeds | lookups, hot_keys, order_sizes, feature_columns),
            path,
        )


def _prepare_fact_inputs(
    tables: Catalog, keep: Materializer
) -> tuple[dict[str, DataFrame], HotKeys, OrderSizes]:
    tasks = {
        "cleaned": partial(clean_for_joins, tables, _INPUT_COLUMNS, keep),
        "largest": partial(largest_orders, tables),
    }
    (cleaned, hot_keys), order_sizes = run_concurrently(
        get_session_from_tables(tables), tasks
    ).values()
    return cleaned, hot_keys, order_sizes


def _build_fact_rows(
    cleaned: Catalog,
    hot_keys: HotKeys,
    order_sizes: OrderSizes,
    feature_columns: Sequence[str] = (),
) -> DataFrame:
    joined = join_fact_tables(
        {**cleaned, ORDERS: with_delivery_features(cleaned[ORDERS])},
        hot_keys,
        order_sizes,
    )
    attribute_columns = [
        column
        for name, columns in _INPUT_COLUMNS.items()
        if name != ORDERS
        for column in columns[1:]
    ]
    return joined.selectExpr(
        "order_id",
        "customer_id",
        *attribute_columns,
        *DELIVERY_FEATURES,
        *feature_columns
    )
