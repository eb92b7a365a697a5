"""A weighted representation of the order fact table that avoids join fan-out.

An order with i items, r reviews and p payments has i * r * p fact rows. Each item appears in r * p of them,
each review in i * p and each payment in i * r. A statistic over the fact table is therefore a weighted
statistic over the source rows, which needs i + r + p rows rather than their product.

For example, three items, one review and two payments produce six fact rows, represented as:

    part     price  review_score  payment_value  weight  order_weight
    item      10.0                                    2             6
    item      20.0                                    2
    item      30.0                                    2
    review                     5                      6
    payment                                45.0       3
    payment                                15.0       3
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from shopmood.features.facts import DELIVERY_FEATURES, DELIVERY_TIMESTAMP_COLUMNS
from shopmood.features.keys import DIMENSION_JOINS, HotKeys, profile_join_keys
from shopmood.features.weighing import (
    MULTIPLICITY,
    ORDER_WEIGHT,
    is_from_table,
    build_weighted_rows,
)
from shopmood.functions.aggregates import WEIGHT, WeightedAggregator
from shopmood.functions.text import double_literal
from shopmood.operators.cleaning import normalize_with_digest, nan_to_null
from shopmood.operators.joins import salted_join
from shopmood.operators.quantiles import column_medians
from shopmood.sources.catalog import Catalog
from shopmood.sources.schemas import FEEDS, ITEMS, ORDERS, PAYMENTS, REVIEWS
from shopmood.sources.storage import Materializer, materialize

# Source columns required to compute features, and the numeric measures among them that are imputed during cleaning.
REQUIRED_COLUMNS = {
    ORDERS: ("order_id", "customer_id", *DELIVERY_TIMESTAMP_COLUMNS),
    ITEMS: ("order_id", "product_id", "seller_id", "price", "freight_value"),
    REVIEWS: ("order_id", "review_creation_date", "review_score"),
    PAYMENTS: ("order_id", "payment_type", "payment_installments", "payment_value"),
}
MEASURES = {
    "price": ITEMS,
    "freight_value": ITEMS,
    "review_score": REVIEWS,
    "payment_installments": PAYMENTS,
    "payment_value": PAYMENTS,
}
# All columns available in a weighted fact table. Requesting fewer reduces shuffle and storage costs.
FACT_COLUMNS = frozenset(DELIVERY_FEATURES).union(*REQUIRED_COLUMNS.values())

# Aggregates order-level columns, weighted by each order's fact row count.
per_order = WeightedAggregator(ORDER_WEIGHT)


@dataclass(frozen=True)
class WeightedFact:
    """The weighted join of up to seven source tables in a catalog. Requires orders and at least one child table.

    Each row of ``table`` is a child row (item, review or payment) joined to its order, or either side alone; columns
    from other child tables are null. A child table with no requested columns is only counted. Three count columns
    describe what a row represents, and each is null where it does not apply:

    - ``weight``: the number of fact rows containing this item, review or payment.
    - ``order_weight``: the number of fact rows for the order. Set on only one row per order.
    - ``copies``: the number of source rows times their dimension matches. When several orders share an id, it is
      set on only one occurrence of the source row.
    """

    table: DataFrame
    repeats: Catalog
    hot: HotKeys

    @classmethod
    def cleaned(
        cls,
        tables: Catalog,
        columns: Collection[str] = FACT_COLUMNS,
        keep: Materializer = materialize,
    ) -> "WeightedFact":
        """Build the weighted fact table from raw tables, with normalization, deduplication and median imputation."""
        feeds = {
            name: normalize_with_digest(tables[name], REQUIRED_COLUMNS[name])
            for name in FEEDS
            if name in tables
        }
        fact = cls.of(feeds, *profile_join_keys(tables, True, keep), columns, keep)
        return fact.filled(
            compute_measure_medians(fact.table.filter(f"{MULTIPLICITY} IS NOT NULL"))
        )

    @classmethod
    def raw(
        cls,
        tables: Catalog,
        columns: Collection[str] = FACT_COLUMNS,
        keep: Materializer = materialize,
    ) -> "WeightedFact":
        """Build the weighted fact table without cleaning: duplicates are counted and join keys must match exactly."""
        feeds = {
            name: nan_to_null(tables[name].select(*REQUIRED_COLUMNS[name]))
            for name in FEEDS
            if name in tables
        }
        return cls.of(feeds, *profile_join_keys(tables, False, keep), columns, keep)

    @classmethod
    def of(
        cls,
        feeds: Catalog,
        duplicate_keys: Catalog,
        hot_keys: HotKeys,
        columns: Collection[str] = FACT_COLUMNS,
        keep: Materializer = materialize,
    ) -> "WeightedFact":
        """Build the weighted fact table from feeds and `profile_join_keys` output. Rows with the same ``digest`` count once."""
        return cls(
            build_weighted_rows(feeds, duplicate_keys, hot_keys, columns, keep),
            duplicate_keys,
            hot_keys,
        )

    def filled(self, medians: Mapping[str, float | None]) -> "WeightedFact":
        """Impute nulls in `MEASURES` with the given medians, only in rows from each measure's source table."""
        imputed_columns = {
            name: when(
                is_from_table(MEASURES[name]),
                expr(f"coalesce(double({name}), {double_literal(median)})"),
            )
            for name, median in medians.items()
        }
        return replace(self, table=self.table.withColumns(imputed_columns))

    @property
    def matched(self) -> DataFrame:
        """The rows that contribute to the fact table, which excludes child rows with no matching order."""
        return self.table.filter(f"{WEIGHT} IS NOT NULL OR {ORDER_WEIGHT} IS NOT NULL")

    def rows(self, table_name: str) -> DataFrame:
        """Return the items, reviews or payments that match an order, with the order's columns and their own ``weight``."""
        return (
            self.table.filter(is_from_table(table_name))
            .filter(f"{WEIGHT} IS NOT NULL")
            .drop(ORDER_WEIGHT)
        )

    def reviewed_items(self) -> DataFrame:
        """Return one row per item and distinct score of its order, weighted by the number of fact rows containing both."""
        reviews_df = self.table.filter("review_score IS NOT NULL").filter(
            is_from_table(REVIEWS)
        )
        score_counts_df = reviews_df.groupBy("order_id", "review_score").agg(
            F.sum(MULTIPLICITY).alias("score_rows")
        )
        items_df = self.rows(ITEMS).drop("review_score")
        joined_df = salted_join(
            items_df,
            score_counts_df,
            "order_id",
            hot_left=self.hot.orders_in(ORDERS, ITEMS),
        )
        return joined_df.withColumn(
            WEIGHT, expr(f"score_rows * ({WEIGHT} DIV review_rows)")
        ).drop("score_rows")

    def with_dimension(
        self, df: DataFrame, dimension: str, dimension_df: DataFrame
    ) -> DataFrame:
        """Left join a dimension to weighted rows, splitting each row's weights evenly across its matches."""
        feed, join_key = DIMENSION_JOINS[dimension]
        if dimension not in self.repeats:
            return salted_join(
                df, dimension_df, join_key, "left", hot_left=self.hot[feed, join_key]
            )
        counted_df = dimension_df.join(self.repeats[dimension], join_key, "left")
        joined_df = salted_join(
            df, counted_df, join_key, "left", hot_left=self.hot[feed, join_key]
        )
        weight_columns = {WEIGHT, ORDER_WEIGHT}.intersection(df.columns)
        return joined_df.withColumns(
            {name: expr(f"{name} DIV nvl(matches, 1)") for name in weight_columns}
        ).drop("matches")


def compute_measure_medians(df: DataFrame) -> dict[str, float | None]:
    """Compute the exact medians of all `MEASURES` present in ``df`` in one batch."""
    return column_medians(df, [name for name in MEASURES if name in df.columns])
