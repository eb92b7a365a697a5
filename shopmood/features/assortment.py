"""Product and seller features, with one row per product or seller."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    log1p,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from shopmood.features.score_shape import compute_score_stats
from shopmood.features.weighted_fact import WeightedFact
from shopmood.functions.aggregates import WEIGHT, unweighted, weighted
from shopmood.functions.ratios import smoothed_ratio
from shopmood.functions.scores import flag
from shopmood.operators.joins import join_group_stats, join_aggregates
from shopmood.sources.schemas import ITEMS, PRODUCTS

PRODUCT_SIZE_COLUMNS = (
    "product_id",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
# Fact columns required by each feature table.
PRODUCT_INPUT_COLUMNS = ("order_id", "product_id", "price", "review_score")
SELLER_INPUT_COLUMNS = (
    *PRODUCT_INPUT_COLUMNS,
    "seller_id",
    "delivery_time_days",
    "was_late",
)

# Added to denominators to avoid division by zero.
SMOOTHING = 1e-6

_PRODUCT_WEIGHT_COLUMN = "product_weight_g"
_VOLUME_EXPR = "product_length_cm * product_height_cm * product_width_cm AS volume"


def count_product_seller_scores(fact: WeightedFact) -> DataFrame:
    """Count fact rows by product, seller and review score, the only input to product and seller review features."""
    return (
        fact.reviewed_items()
        .groupBy("product_id", "seller_id", "review_score")
        .agg(weighted.rows().alias(WEIGHT))
    )


def product_features(
    fact: WeightedFact, products: DataFrame, score_counts: DataFrame | None = None
) -> DataFrame:
    """Aggregate fact rows into 26 price, size and review features per sold product. ``products`` must be cleaned.

    To join items and reviews only once, pass materialized `count_product_seller_scores` output as ``score_counts``
    here and to `seller_features`.
    """
    sales_stats = (
        fact.rows(ITEMS)
        .groupBy("product_id")
        .agg(
            weighted.rows().alias("rows"),
            weighted.mean("price").alias("prod_price_mean"),
            weighted.std("price").alias("prod_price_std"),
            F.max("price").alias("prod_price_max"),
            F.min("price").alias("prod_price_min"),
        )
    )
    review_stats = compute_score_stats(
        fact.reviewed_items() if score_counts is None else score_counts, "product_id"
    )
    features = join_aggregates(
        "product_id", sales_stats, _aggregate_product_sizes(products), review_stats
    ).selectExpr(
        "product_id",
        "prod_price_mean",
        "prod_price_std",
        "prod_price_max",
        "prod_price_min",
        "prod_weight_mean",
        "sqrt(try_divide(weight_variance * rows, rows - 1)) AS prod_weight_std",
        "prod_weight_max",
        "prod_weight_min",
        "prod_length_mean",
        "prod_height_mean",
        "prod_width_mean",
        "prod_volume_mean",
        "sqrt(try_divide(volume_variance * rows, rows - 1)) AS prod_volume_std",
        "coalesce(heavy_share, 0) AS prod_is_heavy",
        *_alias_review_features("prod"),
    )
    return features.withColumns(
        {
            "prod_price_per_weight": smoothed_ratio(
                "prod_price_mean", "prod_weight_mean", SMOOTHING
            ),
            "prod_volume_per_weight": smoothed_ratio(
                "prod_volume_mean", "prod_weight_mean", SMOOTHING
            ),
            "log_prod_price": log1p("prod_price_mean"),
            "log_prod_weight": log1p("prod_weight_mean"),
            "log_prod_volume": log1p("prod_volume_mean"),
        }
    )


def seller_features(
    fact: WeightedFact, products: DataFrame, score_counts: DataFrame | None = None
) -> DataFrame:
    """Aggregate fact rows into 27 assortment, price, review, size and delivery features per seller."""
    sales_stats = (
        fact.rows(ITEMS)
        .groupBy("seller_id")
        .agg(
            weighted.mean("price").alias("seller_avg_price"),
            weighted.std("price").alias("seller_price_std"),
            F.max("price").alias("seller_price_max"),
            F.min("price").alias("seller_price_min"),
            weighted.whole_mean("delivery_time_days").alias("seller_avg_delivery"),
            F.max("delivery_time_days").cast("double").alias("seller_max_delivery"),
            weighted.whole_mean("was_late").alias("seller_late_ratio"),
        )
    )
    # Pre-aggregate so that sizes are joined once per seller and product instead of once per sale.
    seller_products = (
        fact.rows(ITEMS)
        .groupBy("seller_id", "product_id")
        .agg(weighted.rows().alias(WEIGHT))
    )
    assortment_stats = seller_products.groupBy("seller_id").agg(
        count("product_id").alias("seller_num_products"),
        weighted.rows().alias("seller_total_orders"),
    )
    with_sizes = fact.with_dimension(
        seller_products,
        PRODUCTS,
        products.selectExpr("product_id", _PRODUCT_WEIGHT_COLUMN, _VOLUME_EXPR),
    )
    size_stats = with_sizes.groupBy("seller_id").agg(
        weighted.mean(_PRODUCT_WEIGHT_COLUMN).alias("seller_weight_mean"),
        weighted.std(_PRODUCT_WEIGHT_COLUMN).alias("seller_weight_std"),
        F.max(_PRODUCT_WEIGHT_COLUMN).alias("seller_weight_max"),
        F.min(_PRODUCT_WEIGHT_COLUMN).alias("seller_weight_min"),
        weighted.mean("volume").alias("seller_volume_mean"),
        weighted.std("volume").alias("seller_volume_std"),
    )
    review_stats = compute_score_stats(
        fact.reviewed_items() if score_counts is None else score_counts, "seller_id"
    )
    features = join_aggregates(
        "seller_id", sales_stats, assortment_stats, size_stats, review_stats
    ).selectExpr(
        "seller_id",
        "seller_num_products",
        "seller_total_orders",
        "seller_avg_price",
        "seller_price_std",
        "seller_price_max",
        "seller_price_min",
        *_alias_review_features("seller"),
        "seller_weight_mean",
        "seller_weight_std",
        "seller_weight_max",
        "seller_weight_min",
        "seller_avg_delivery",
        "seller_max_delivery",
        "seller_late_ratio",
        "seller_volume_mean",
        "seller_volume_std",
    )
    return features.withColumns(
        {
            "seller_price_per_product": smoothed_ratio(
                "seller_avg_price", "seller_num_products", SMOOTHING
            ),
            "seller_volume_per_weight": smoothed_ratio(
                "seller_volume_mean", "seller_weight_mean", SMOOTHING
            ),
            "log_seller_avg_price": log1p("seller_avg_price"),
            "log_seller_weight_mean": log1p("seller_weight_mean"),
            "log_seller_volume_mean": log1p("seller_volume_mean"),
        }
    )


def compute_share_above_mean(
    df: DataFrame, key: str, column: str, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the share of rows above the mean per non-null key: ``units``, ``mean``, ``units_above``, ``share_above``.

    Nulls count toward ``units`` but not ``units_above``. The tolerance absorbs floating-point error in the mean.
    """
    valid_rows = df.filter(col(key).isNotNull())
    value_counts = valid_rows.groupBy(key, col(column).alias("value")).agg(
        count("*").alias(WEIGHT)
    )
    means = value_counts.groupBy(key).agg(weighted.mean("value").alias("mean"))
    group_stats = (
        join_group_stats(value_counts, means, [key])
        .groupBy(key)
        .agg(
            weighted.rows().alias("units"),
            F.max("mean").alias("mean"),
            weighted.count_flagged(flag(col("value") - col("mean") > tolerance)).alias(
                "units_above"
            ),
        )
    )
    return group_stats.withColumn("share_above", col("units_above") / col("units"))


def estimate_seller_distinct_counts(
    items: DataFrame, lg_nom_entries: int = 14
) -> DataFrame:
    """Count units per seller and estimate distinct products and orders using bounded-size sketches.

    A theta sketch is exact up to ``2 ** lg_nom_entries`` values, with about 1% error beyond that. It keeps the smallest
    hashes, so row order and duplicates do not affect it. Unlike HyperLogLog, it stays small at low cardinality.
    """
    estimates = [
        theta_sketch_estimate(
            theta_sketch_agg(when(isnotnull(key), xxhash64(key)), lg_nom_entries)
        ).alias(name)
        for name, key in (
            ("approx_products", "product_id"),
            ("approx_orders", "order_id"),
        )
    ]
    return (
        items.filter("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(count("*").alias("units"), *estimates)
    )


def _aggregate_product_sizes(products: DataFrame) -> DataFrame:
    """Compute weight and size statistics from the product dimension, which usually has one row per product.

    Every sale joins to all of its product's dimension rows, so the means and variances equal those over the fact rows.
    """
    product_window = Window.partitionBy("product_id")
    mean_weight_g = greatest(
        avg(_PRODUCT_WEIGHT_COLUMN).over(product_window),
        F.min(_PRODUCT_WEIGHT_COLUMN).over(product_window),
    )
    sizes = products.select(
        *PRODUCT_SIZE_COLUMNS,
        F.expr(_VOLUME_EXPR),
        flag(col(_PRODUCT_WEIGHT_COLUMN) > mean_weight_g).alias("is_heavy"),
    )
    return sizes.groupBy("product_id").agg(
        unweighted.mean(_PRODUCT_WEIGHT_COLUMN).alias("prod_weight_mean"),
        unweighted.population_variance(_PRODUCT_WEIGHT_COLUMN).alias("weight_variance"),
        F.max(_PRODUCT_WEIGHT_COLUMN).alias("prod_weight_max"),
        F.min(_PRODUCT_WEIGHT_COLUMN).alias("prod_weight_min"),
        *(
            avg(f"product_{axis}_cm").alias(f"prod_{axis}_mean")
            for axis in ("length", "height", "width")
        ),
        unweighted.mean("volume").alias("prod_volume_mean"),
        unweighted.population_variance("volume").alias("volume_variance"),
        avg("is_heavy").alias("heavy_share"),
    )


def _alias_review_features(prefix: str) -> list[str]:
    """Build SQL expressions that add ``prefix`` to the left-joined `compute_score_stats` columns."""
    stat_exprs = {
        name: f"review_{name}"
        for name in ("mean", "std", "min", "max", "count", "skew", "kurt")
    }
    stat_exprs["count"] = "coalesce(review_count, 0)"
    return [f"{expr} AS {prefix}_review_{name}" for name, expr in stat_exprs.items()]
