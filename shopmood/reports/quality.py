"""Data quality reports: column profiles, feature completeness and raw table validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc, expr, inline, lit, struct

from shopmood.functions.text import quoted, strip
from shopmood.operators.cleaning import nan_to_null
from shopmood.operators.columns import union_with_label, union_by_name
from shopmood.operators.ordering import rank_top_n
from shopmood.operators.profiles import profile_columns
from shopmood.sources.catalog import Catalog
from shopmood.sources.schemas import FEEDS, ORDERS, SCHEMAS

# Column name prefixes for each customer feature group.
CUSTOMER_FEATURE_GROUPS = {
    "customer_totals": ("cust_total",),
    "customer_reviews": ("cust_review",),
    "customer_delivery": ("cust_avg_delivery", "cust_late", "cust_avg_month"),
    "customer_payments": ("cust_payment", "cust_installments"),
    "customer_logs": ("log_",),
    "target": ("cust_review_mean",),
}


def rank_columns_by_nulls(unimputed: DataFrame, imputed: DataFrame) -> DataFrame:
    """Rank columns by null count before imputation, and include the null count after imputation."""
    nulls_before = profile_columns(unimputed).selectExpr(
        "column_name", "kind", "null_count AS nulls_before"
    )
    nulls_after = profile_columns(imputed).selectExpr(
        "column_name", "null_count AS nulls_after"
    )
    null_counts = nulls_before.join(nulls_after, "column_name").withColumn(
        "has_nulls", col("nulls_before") > 0
    )
    return rank_top_n(
        null_counts,
        [desc("nulls_before"), "column_name"],
        len(unimputed.columns),
        "null_rank",
    )


def profile_feature_groups(
    features: DataFrame, feature_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the columns, rows and null values of each feature group in a single pass."""
    group_stats = [
        struct(
            lit(group).alias("family"),
            lit(len(columns)).cast("bigint").alias("feature_count"),
            count("*").alias("entity_rows"),
            expr(
                " + ".join(
                    ["0L", *(f"count_if({quoted(name)} IS NULL)" for name in columns)]
                )
            ).alias("null_cells"),
        )
        for group, columns in feature_groups.items()
    ]
    return features.agg(array(*group_stats).alias("families")).select(
        inline("families")
    )


def feature_census(
    products: DataFrame,
    sellers: DataFrame,
    payments: DataFrame,
    method_ratios: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Run `profile_feature_groups` on all feature tables. Each payment method's ratio counts as one payment feature."""
    customer_feature_groups = {
        group: [name for name in customers.columns if name.startswith(prefixes)]
        for group, prefixes in CUSTOMER_FEATURE_GROUPS.items()
    }
    entity_tables = {"product": products, "seller": sellers, "payment": payments}
    profiles = [
        profile_feature_groups(df, {group: df.columns[1:]})
        for group, df in entity_tables.items()
    ]
    ratio_counts = method_ratios.selectExpr(
        "'payment' AS family",
        "count(DISTINCT payment_type) AS methods",
        "count(pay_ratio) AS ratios",
    )
    return (
        union_by_name(
            [
                *profiles,
                profile_feature_groups(customers, customer_feature_groups),
                ratio_counts,
            ]
        )
        .fillna(0)
        .groupBy("family")
        .agg(
            expr("sum(feature_count) + sum(methods) AS feature_count"),
            expr("sum(entity_rows) AS entity_rows"),
            expr(
                "sum(null_cells) + sum(entity_rows) * sum(methods) - sum(ratios) AS null_cells"
            ),
        )
    )


def validate_tables(tables: Catalog) -> DataFrame:
    """Count the ``violations`` of each check on each raw source table. Failed checks are reported without raising."""
    checks = {}
    for name, df in tables.items():
        missing_column_count = len(set(SCHEMAS[name].names) - set(df.columns))
        row_frequencies = (
            nan_to_null(df)
            .groupBy(*map(quoted, df.columns))
            .agg(count("*").alias("_copies"))
        )
        checks[name] = row_frequencies.selectExpr(
            "bigint(count(*) = 0) AS not_empty",
            f"bigint({missing_column_count}) AS required_columns",
            "coalesce(sum(_copies - 1), 0) AS no_repeated_rows",
        ).unpivot([], None, "check_name", "violations")
        if name in FEEDS and name != ORDERS:
            checks[name] = checks[name].union(_count_orphan_rows(df, tables[ORDERS]))
    return union_with_label(checks).withColumn("passed", col("violations") == 0)


def _count_orphan_rows(child_table: DataFrame, orders: DataFrame) -> DataFrame:
    def count_rows_per_order(df: DataFrame) -> DataFrame:
        order_id = (
            strip("order_id") if "order_id" in df.columns else lit(None).cast("string")
        )
        return df.groupBy(order_id.alias("order_id")).count()

    orphans = count_rows_per_order(child_table).join(
        count_rows_per_order(orders), "order_id", "left_anti"
    )
    return orphans.selectExpr(
        "'order_exists' AS check_name", "coalesce(sum(count), 0) AS violations"
    )
