"""Near-duplicate clustering: deduplicate shingle sets, run a tiled similarity join, and find connected components."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    zeroifnull,
)

from shopmood.llm.components import connected_components
from shopmood.llm.jaccard.cores import compute_core_links, find_cores
from shopmood.llm.jaccard.shingles import Shingler, to_signed_lists
from shopmood.llm.jaccard.skipping import find_similar_sets
from shopmood.llm.jaccard.tiles import (
    assign_blocks,
    find_families,
    filter_large_cores,
    plan_rings,
    plan_tiles,
    compute_prefix_lengths,
    find_shared_postings,
)
from shopmood.llm.ragged import Ragged
from shopmood.llm.tables import (
    deduplicate_by_keys,
    select_keyed_texts,
    stored_steps,
    join_texts,
)
from shopmood.llm.tasks import Batches, map_arrow_batches
from shopmood.operators.columns import union_by_name
from shopmood.session import get_shuffle_partitions
from shopmood.sources.storage import Materializer, materialize

BLOCK_SHINGLES, CELL_BITS = 1 << 18, 20

_TILES_PER_BATCH = 256


def find_near_copies(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
    cell_bits: int = CELL_BITS,
    count_links: bool = False,
) -> DataFrame:
    """Link all documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text with fewer
    than ``words`` words is a single shingle. A null or blank text has no shingles and no links. Repeated rows count as
    ordinary duplicates, null ids sort last, and different texts with the same id are separate documents. Each task
    holds two blocks of about ``block_shingles`` shingles at a time, and ``cell_bits`` sizes the shingle frequency
    table; neither affects the result. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the row's connected component,
    including its own) for each row. ``count_links`` adds ``n_links``, the number of other rows it links to directly.
    This requires comparing sets that are already connected, which can take time quadratic in the size of a family of
    near-duplicates.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    clustered = _cluster_texts(
        texts, words, threshold, block_shingles, cell_bits, count_links
    )
    components = clustered.select(
        "key.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        "n_links",
    )
    return components if count_links else components.drop("n_links")


def drop_near_copies(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per `find_near_copies` component: the document with the smallest id, with all its columns.

    Ties between texts with the same id are broken by the lowest hash.
    """
    clustered = _cluster_texts(
        select_keyed_texts(docs, id_column, text_column),
        words,
        threshold,
        BLOCK_SHINGLES,
        CELL_BITS,
        False,
    )
    return deduplicate_by_keys(
        docs, clustered, clustered.filter("key = leader"), id_column, text_column
    )


def _cluster_texts(
    texts: DataFrame,
    words: int,
    threshold: float,
    block_shingles: int,
    cell_bits: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, observed ``n_links`` and its component's minimum key (``leader``)."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    with stored_steps(texts.sparkSession) as keep:
        shingler = Shingler.fit(texts, words, cell_bits)
        compute_metadata = partial(
            _compute_set_metadata, shingler=shingler, threshold=min_similarity
        )
        schema = f"key {dict(texts.dtypes)['key']}, size long, digest binary, prefix array<long>"
        set_metadata = keep(map_arrow_batches(texts, compute_metadata, schema))
        by_digest = set_metadata.filter("size > 0").groupBy("digest", "size")
        sets = by_digest.agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            first("prefix").alias("prefix"),
        )
        # Materialize these nondeterministic ids before use so that a task retry cannot change them.
        sets = keep(sets.withColumn("set_id", monotonically_increasing_id()))
        edges = keep(
            _link_sets(
                texts, sets, shingler, min_similarity, block_shingles, count_links, keep
            )
        )

        link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
        set_results = sets.join(link_counts, "set_id", "left").join(
            _find_representatives(sets, edges, keep), "set_id", "left"
        )
        set_results = set_results.select(
            "digest", "copies", "links", coalesce("leader", "key").alias("leader")
        )
        return materialize(
            set_metadata.join(set_results, "digest", "left").select(
                "key",
                col("size").alias("n_shingles"),
                coalesce("leader", "key").alias("leader"),
                (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
            )
        )


def _find_representatives(
    sets: DataFrame, edges: DataFrame, keep: Materializer
) -> DataFrame:
    """Return each linked set with the minimum key in its connected component as ``leader``."""
    components = connected_components(
        edges.selectExpr("set_id AS a", "root AS b"), keep
    )
    members = keep(
        components.withColumnRenamed("node", "set_id").join(
            sets.select("set_id", "key"), "set_id"
        )
    )
    representatives = keep(
        members.groupBy("component").agg(F.min("key").alias("leader"))
    )
    return members.join(representatives, "component").select("set_id", "leader")


def _compute_set_metadata(
    batches: Batches, shingler: Shingler, threshold: Fraction
) -> Batches:
    for batch in batches:
        sets = shingler.sets(batch["text"])
        prefixes = sets.filter(
            sets.positions()
            < np.repeat(compute_prefix_lengths(sets.lengths, threshold), sets.lengths)
        )
        digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "size": sets.lengths,
                "digest": digests,
                "prefix": to_signed_lists(prefixes),
            }
        )


def _link_sets(
    texts: DataFrame,
    sets: DataFrame,
    shingler: Shingler,
    threshold: Fraction,
    block_shingles: int,
    count_links: bool,
    keep: Materializer,
) -> DataFrame:
    """Return the links within the cores of crowded families, plus all remaining links from the tile join."""
    postings = find_shared_postings(sets, keep)
    members = keep(find_families(postings, threshold, block_shingles, keep))
    join_tiles = partial(
        _join_tiles, texts, sets, shingler=shingler, threshold=threshold, keep=keep
    )
    crowded_sets = members.filter("crowded").select("set_id", "size", "family")
    if crowded_sets.isEmpty():
        cores = crowded_sets.selectExpr("set_id", "family AS core")
        core_edges = []
    elif count_links:
        crowded_sets = keep(
            join_texts(
                crowded_sets.join(sets.select("set_id", "key"), "set_id"), texts, keep
            )
        )
        cliques = keep(find_cores(crowded_sets, shingler, threshold, keep))
        cores = cliques.withColumnRenamed("family", "core")
        core_edges = [compute_core_links(cliques, sets, keep)]
    else:
        # Two tiles per set usually connect a whole family. Any sets they miss are still compared with all the rest.
        ring_edges = join_tiles(plan_rings(crowded_sets, block_shingles, keep))
        components = connected_components(
            ring_edges.selectExpr("set_id AS a", "root AS b"), keep
        ).toDF("set_id", "core")
        core_members = keep(components.join(crowded_sets, "set_id"))
        cores = filter_large_cores(core_members, block_shingles, keep)
        core_edges = [core_members.selectExpr("set_id", "core AS root", "0L AS links")]
    tile_assignments = keep(
        plan_tiles(
            postings,
            assign_blocks(members, cores, block_shingles, keep),
            threshold,
            keep,
        )
    )
    return union_by_name([*core_edges, join_tiles(tile_assignments)])


def _join_tiles(
    texts: DataFrame,
    sets: DataFrame,
    visits: DataFrame,
    shingler: Shingler,
    threshold: Fraction,
    keep: Materializer,
) -> DataFrame:
    """Per tile, return each matched set's linked row count (``links``) and minimum reachable set id (``root``)."""
    # Full shingle sets are larger than their texts, so recompute them only for sets that have a candidate.
    target_blocks = visits.groupBy("set_id", "block").agg(
        collect_set("other").alias("others")
    )
    candidate_texts = join_texts(
        target_blocks.join(sets.select("set_id", "key", "copies"), "set_id"),
        texts,
        keep,
    )
    shingled = shingler.with_shingles(candidate_texts)
    tile_key = concat_ws(":", least("block", "other"), greatest("block", "other"))
    # 0 when a block is joined with itself; otherwise -1 for the lower block and 1 for the higher.
    side = (col("block") > col("other")).cast("int") - (
        col("block") < col("other")
    ).cast("int")
    members = shingled.withColumn("other", explode("others")).select(
        tile_key.alias("tile"), side.alias("side"), "set_id", "copies", "shingles"
    )
    # Most tiles contain only two sets, too few to justify the per-group overhead of applyInArrow.
    partitioned = members.repartition(
        get_shuffle_partitions(members), "tile"
    ).sortWithinPartitions("tile", "set_id")

    def link_tiles(batches: Batches) -> Batches:
        results = (_link_tile(tile, threshold) for tile in _rebatch_by_tile(batches))
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(
                list(np.hstack(chunk)), names=["set_id", "root", "links"]
            )

    return map_arrow_batches(
        partitioned, link_tiles, "set_id long, root long, links long"
    )


def _link_tile(tile: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    ids, sides, copies = (
        tile[name].to_numpy() for name in ("set_id", "side", "copies")
    )
    sets = Ragged.from_lists(tile["shingles"])
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    if len(ids) > 1 and sides.min() <= 0 <= sides.max():
        for set_idx, matches in find_similar_sets(
            Ragged(sets.values.view(np.uint64), sets.offsets), threshold
        ):
            matches = matches[sides[matches] == -sides[set_idx]]
            link_counts[set_idx] = copies[matches].sum()
            if (roots[matches] != roots[set_idx]).any():
                roots_to_merge = np.append(roots[matches], roots[set_idx])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.stack([ids, ids[roots], link_counts])[:, link_counts > 0]


def _rebatch_by_tile(batches: Batches) -> Batches:
    def iter_tile_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            tile_keys = batch["tile"].to_numpy(zero_copy_only=False)
            for start, end in pairwise(
                [
                    0,
                    *(np.flatnonzero(tile_keys[1:] != tile_keys[:-1]) + 1),
                    len(tile_keys),
                ]
            ):
                yield tile_keys[start], batch.slice(start, end - start)

    for _, tile_slices in groupby(iter_tile_slices(), itemgetter(0)):
        yield pa.concat_batches([tile_slice for _, tile_slice in tile_slices])
