"""Blocking for the similarity join: decide which sets to compare without enumerating pairs of sets.

Two similar sets share several shingles early in their prefixes. Sets with the same longest posting list form a family,
and each family is hash-partitioned into blocks of bounded size. A set then probes its posting lists block by block: one
summary row shows whether any set in a block can pass the size and positional filters, and if not the block is skipped.
A tile is a pair of blocks, and receives only the sets whose probes matched the other block. Any two sets are compared
in at most one tile, so nothing is double-counted. Sets already known to be connected form a core, whose blocks are
never compared with each other.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from shopmood.sources.storage import Materializer

# Prefixes are extended so that similar sets share this many prefix shingles, which prunes single chance matches.
MIN_PREFIX_OVERLAP = 4

# Minimum weight of a set, in shingles, when sizing blocks. This also bounds the number of sets per block.
MIN_LOAD = 256

# A ring only needs to connect a family, which is much cheaper with small blocks.
RING_BLOCKS_PER_BLOCK = 4


def compute_prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.minimum(sizes, sizes - min_overlap + MIN_PREFIX_OVERLAP)


def find_shared_postings(sets: DataFrame, keep: Materializer) -> DataFrame:
    """Given ``set_id``, ``size`` and ``prefix``, return the entries of all posting lists with ``length`` > 1."""
    postings = sets.select(
        "set_id", "size", posexplode("prefix").alias("position", "shingle")
    )
    # Both sides of each join here are materialized, so Spark can split the skewed partition of a very frequent shingle.
    list_lengths = keep(
        postings.groupBy("shingle").agg(count("*").alias("length")).filter("length > 1")
    )
    return keep(postings.join(list_lengths, "shingle"))


def find_families(
    postings: DataFrame, threshold: Fraction, block_shingles: int, keep: Materializer
) -> DataFrame:
    """Assign a ``family`` to each set that could have a match.

    A set is flagged as ``crowded`` if one of its posting lists exceeds the block size.
    """
    longest_list = F.max(struct("length", "shingle")).alias("longest")
    set_stats = postings.groupBy("set_id", "size").agg(
        longest_list, count("*").alias("shared")
    )
    members = keep(
        set_stats.filter(_build_overlap_predicate(threshold)).select(
            "set_id", "size", "longest.*"
        )
    )
    is_crowded = col("length") * _load() > block_shingles
    # A variant missing from its family's longest posting list takes the most common family in its own longest list.
    initial_families = members.filter(is_crowded).select(
        "set_id", col("shingle").alias("family")
    )
    family_counts = (
        postings.filter(is_crowded)
        .join(initial_families, "set_id")
        .groupBy("shingle", "family")
        .count()
    )
    top_families = keep(
        family_counts.groupBy("shingle").agg(
            F.max(struct("count", "family"))["family"].alias("family")
        )
    )
    family = coalesce("family", "shingle").alias("family")
    return members.join(top_families, "shingle", "left").select(
        "set_id", "size", family, is_crowded.alias("crowded")
    )


def plan_rings(
    crowded_sets: DataFrame, block_shingles: int, keep: Materializer
) -> DataFrame:
    """Partition each family into a ring of small blocks and pair each set with its two adjacent blocks (``other``)."""
    n_blocks = ceil(F.sum(_load()) * RING_BLOCKS_PER_BLOCK / block_shingles).alias(
        "blocks"
    )
    ring_members = crowded_sets.join(
        keep(crowded_sets.groupBy("family").agg(n_blocks).filter("blocks > 1")),
        "family",
    )
    set_hash = F.hash("set_id").cast("long")
    prev_block, block, next_block = (
        xxhash64("family", pmod(set_hash + offset, "blocks")) for offset in (-1, 0, 1)
    )
    return ring_members.select(
        "set_id",
        block.alias("block"),
        explode(array(prev_block, next_block)).alias("other"),
    )


def filter_large_cores(
    core_members: DataFrame, block_shingles: int, keep: Materializer
) -> DataFrame:
    """Keep the sets whose core is large enough to justify dedicated blocks.

    Expects materialized input with each set's ``size`` and ``core``.
    """
    core_loads = core_members.groupBy("core").agg(F.sum(_load()).alias("load"))
    return core_members.join(
        keep(core_loads.filter(2 * col("load") >= block_shingles)), "core"
    ).select("set_id", "core")


def assign_blocks(
    members: DataFrame, cores: DataFrame, block_shingles: int, keep: Materializer
) -> DataFrame:
    """Assign each set its ``core``, if any, and a ``block`` of sets with the same family and core."""
    keyed_members = keep(
        members.join(cores, "set_id", "left").withColumn(
            "part", xxhash64("family", "core")
        )
    )
    block_counts = keep(
        keyed_members.groupBy("part").agg(
            ceil(F.sum(_load()) / block_shingles).alias("blocks")
        )
    )
    block = xxhash64("part", pmod(xxhash64("set_id"), "blocks"))
    return keyed_members.join(block_counts, "part").select(
        "set_id", "core", block.alias("block")
    )


def plan_tiles(
    postings: DataFrame, blocks: DataFrame, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Return each set with its ``block`` and every block (``other``) that it must be compared with."""
    # The maximum size of a matching set, given the shingles remaining at this position.
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_match_size = f"(least(size, size - position + {MIN_PREFIX_OVERLAP - 1}) * {numerator + denominator} - size * {numerator}) div {numerator}"
    probes = postings.join(blocks, "set_id").selectExpr(
        "shingle", "set_id", "core", "block", "size", f"{max_match_size} AS reach"
    )
    probes = keep(probes)
    summaries = keep(
        probes.groupBy(
            "shingle", col("core").alias("other_core"), col("block").alias("other")
        ).agg(
            count("*").alias("sets"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
    )
    # Wrap the join key in a struct to make it null-safe, since core is null for sets outside any core.
    hits = probes.withColumn("core", struct("core")).join(
        _route_summaries_to_cores(summaries), ["shingle", "core"]
    )
    hits = hits.filter(
        "size <= most_reach AND least_size <= reach AND (other != block OR sets > 1)"
    )
    hit_counts = hits.groupBy("set_id", "size", "block", "other").agg(
        count("*").alias("shared")
    )
    return hit_counts.filter(_build_overlap_predicate(threshold)).select(
        "set_id", "block", "other"
    )


def _route_summaries_to_cores(summaries: DataFrame) -> DataFrame:
    """Replicate each summary for every other ``core`` with that shingle, so a core never reads its own summaries."""
    target_cores = (
        summaries.select("shingle", col("other_core").alias("core")).dropna().distinct()
    )
    replicated = summaries.join(target_cores, "shingle").filter(
        "core IS DISTINCT FROM other_core"
    )
    return summaries.unionByName(replicated, allowMissingColumns=True).withColumn(
        "core", struct("core")
    )


def _load() -> Column:
    return greatest("size", lit(MIN_LOAD))


def _build_overlap_predicate(threshold: Fraction) -> str:
    # A very small set can reach the threshold with fewer than MIN_PREFIX_OVERLAP shared shingles.
    return f"shared >= {MIN_PREFIX_OVERLAP} OR shared * {threshold.denominator} >= size * {threshold.numerator}"
