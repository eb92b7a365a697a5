"""Answer-level skipping across tiles: sets close to the same centroid are all linked without pairwise comparison.

A family's tile count grows quadratically with its size, but a large family is mostly minor variants of one text. Each
of its sets is therefore compared once with a centroid C. If A and B are missing a and b shingles of C and add a' and
b', their intersection is at least |C| - a - b and their union at most |C| + a' + b'. So all sets with
a + t a' <= (1 - t) |C| / 2 have a pairwise similarity of at least the threshold t. They form the family's core, a
clique whose link counts can be derived from a single sum.
"""

from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, lit, size, xxhash64

from shopmood.llm.jaccard.shingles import Shingler
from shopmood.llm.ragged import Ragged
from shopmood.llm.tasks import Batches, map_arrow_batches
from shopmood.sources.storage import Materializer

Counts = TypeVar("Counts", Column, np.ndarray)

# Sets sampled per family; the centroid contains the shingles found in a majority of them.
# The choice of centroid affects only the size of the core, not the resulting links.
CENTROID_SAMPLE_SIZE = 15


def find_cores(
    crowded_sets: DataFrame, shingler: Shingler, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Given sets with their ``size`` and ``text``, return the ``set_id`` and ``family`` of those in a core."""
    with_centroids = crowded_sets.join(
        keep(_compute_centroids(crowded_sets, shingler)), "family"
    )
    # Filtering on size first prunes most non-core sets and avoids serializing a large centroid with a short text.
    centroid_size = size("centre").cast("long")
    candidates = with_centroids.filter(
        _is_near_centroid(
            lit(0), F.abs(col("size") - centroid_size), centroid_size, threshold
        )
    )
    compare = partial(_compare_to_centroids, shingler=shingler, threshold=threshold)
    return map_arrow_batches(candidates, compare, "set_id long, family long")


def compute_core_links(
    cores: DataFrame, sets: DataFrame, keep: Materializer
) -> DataFrame:
    """Return each set's linked row count within its core (``links``) and the core's minimum set id (``root``)."""
    members = keep(cores.join(sets.select("set_id", "copies"), "set_id"))
    totals = keep(
        members.groupBy("family").agg(
            F.min("set_id").alias("root"), F.sum("copies").alias("rows")
        )
    )
    return members.join(totals, "family").select(
        "set_id", "root", (col("rows") - col("copies")).alias("links")
    )


def _compute_centroids(crowded_sets: DataFrame, shingler: Shingler) -> DataFrame:
    family_window = Window.partitionBy("family")
    # Spark also applies this limit before the shuffle, so no task receives a whole family.
    row_number = F.row_number().over(family_window.orderBy(xxhash64("set_id", "text")))
    sample = crowded_sets.withColumn("place", row_number).filter(
        col("place") <= CENTROID_SAMPLE_SIZE
    )
    shingled = shingler.with_shingles(
        sample.select("family", count("*").over(family_window).alias("voters"), "text")
    )
    shingle_counts = (
        shingled.withColumn("shingle", explode("shingles"))
        .groupBy("family", "voters", "shingle")
        .count()
    )
    return (
        shingle_counts.filter("2 * count > voters")
        .groupBy("family")
        .agg(collect_list("shingle").alias("centre"))
    )


def _compare_to_centroids(
    batches: Batches, shingler: Shingler, threshold: Fraction
) -> Batches:
    for batch in batches:
        sets, centroids = shingler.sets(batch["text"]), Ragged.from_lists(
            batch["centre"]
        )
        intersections = (
            np.intersect1d(sets[row], centroids[row].view(np.uint64), True)
            for row in range(len(sets))
        )
        overlaps = np.fromiter(map(len, intersections), np.int64, len(sets))
        in_core = _is_near_centroid(
            centroids.lengths - overlaps,
            sets.lengths - overlaps,
            centroids.lengths,
            threshold,
        )
        yield pa.record_batch(
            {"set_id": batch["set_id"], "family": batch["family"]}
        ).filter(in_core)


def _is_near_centroid(
    n_missing: Counts, n_added: Counts, centroid_size: Counts, threshold: Fraction
) -> Counts:
    numerator = threshold.numerator
    denominator = threshold.denominator
    return 2 * (n_missing * denominator + n_added * numerator) <= centroid_size * (
        denominator - numerator
    )
