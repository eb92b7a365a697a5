"""Seller review features from the item and review streams, independent of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shopmood.functions.aggregates import WEIGHT, weighted
from shopmood.operators.cleaning import normalize_with_digest
from shopmood.operators.columns import union_by_name
from shopmood.operators.joins import find_hot_keys, salted_join
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import scratch
from shopmood.streaming.arrivals import (
    process_available_batches,
    deduplicate_stream,
    make_idempotent_batch_writer,
)
from shopmood.streaming.buckets import BUCKET, BucketCountRegistry, in_buckets
from shopmood.streaming.score_counts import upsert_score_counts


def follow_seller_reviews(
    items: DataFrame, reviews: DataFrame, folder: str
) -> DataFrame | None:
    """Incrementally update the count, mean, standard deviation, min and max of review scores for each seller's items.

    A stream-stream join would emit all item-review pairs of an order in a single task. Instead, each micro-batch
    is pre-aggregated to counts per order and stored. Only the pairs it adds are counted, reading just the buckets
    that contain its orders.
    """
    spark = items.sparkSession
    snapshots = SnapshotStore(spark, folder)
    buckets = BucketCountRegistry(spark, folder)
    seller_items = normalize_with_digest(
        items.filter("seller_id IS NOT NULL"), ["order_id", "seller_id"]
    )
    scored_reviews = normalize_with_digest(
        reviews.filter("review_score IS NOT NULL"), ["order_id", "review_score"]
    )
    features = {
        "seller_review_count": weighted.rows(),
        "seller_review_mean": weighted.mean("review_score"),
        "seller_review_std": weighted.std("review_score"),
        "seller_review_min": F.min("review_score"),
        "seller_review_max": F.max("review_score"),
    }

    def write_version(batch: DataFrame, version: int) -> None:
        with scratch(spark) as materialize:
            counts = materialize(
                batch.groupBy("order_id", "seller_id", "review_score").count()
            )
            bucketed_counts = in_buckets(
                counts, "order_id", buckets.count_for(counts.count())
            )
            history = snapshots.append(version, "history", bucketed_counts, BUCKET)
        pruned_history = buckets.holding(
            history, history.filter(f"version = {version}"), "order_id"
        )
        upsert_score_counts(
            snapshots,
            version,
            _get_new_item_review_pairs(pruned_history, version),
            "seller_reviews",
            "seller_id",
            **features,
        )

    process_available_batches(
        deduplicate_stream(union_by_name([seller_items, scored_reviews])),
        folder,
        make_idempotent_batch_writer(snapshots, write_version),
        "update",
    )
    return snapshots.read("seller_reviews")


def _get_new_item_review_pairs(history: DataFrame, version: int) -> DataFrame:
    """Join new items to all reviews and existing items to new reviews, weighting each row by its pair count."""
    items = history.filter("seller_id IS NOT NULL").selectExpr(
        "order_id", "seller_id", "count AS items", "version"
    )
    scores = history.filter("seller_id IS NULL").selectExpr(
        "order_id", "review_score", "count AS reviews", "version"
    )
    hot_keys = find_hot_keys({"orders": items.select("order_id")})["orders"]
    is_new = col("version") == version
    join_inputs = [
        (items.filter(is_new), scores),
        (items.filter(~is_new), scores.filter(is_new)),
    ]
    pairs = union_by_name(
        salted_join(left.drop("version"), right, "order_id", hot_left=hot_keys)
        for left, right in join_inputs
    )
    return pairs.withColumn(WEIGHT, expr("items * reviews"))
