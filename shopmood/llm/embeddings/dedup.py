"""Match same-label vectors whose cosine similarity meets a threshold, and cluster them into connected components.

1. Identical vectors are deduplicated into one node with a row count, and each node is quantized to an int8 code.
2. Each label's nodes are hashed into bounded blocks. Each block pair is a tile, so a hot label spans many tasks.
3. Tiles multiply only the quantized codes, and emit the nodes whose error bounds do not rule out a match.
4. Only those candidates are joined to their full vectors. Tiles are split again if needed, and pairs are verified.
5. Tiles emit match counts and a spanning forest instead of pairs, and Spark merges the forests.

No match is missed. The trade-off is that step 3 is quadratic in the number of distinct vectors per label.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shopmood.functions.digests import DIGEST, row_digest
from shopmood.llm.components import connected_components
from shopmood.llm.embeddings import tiles
from shopmood.llm.tables import stored_steps
from shopmood.llm.tasks import map_arrow_batches
from shopmood.session import get_shuffle_partitions
from shopmood.sources.storage import Materializer, materialize

COSINE_THRESHOLD = 0.98

# Memory limit per block, and per-row overhead on top of the code and vector.
BLOCK_BYTES, _OTHER_BYTES = 1 << 25, 64
# Blocks shrink until every task has a few tiles, so each row is replicated about sqrt(number of tasks) times.
_TILES_PER_TASK, _SMALLEST_BLOCK = 2, 128

_TILE = ("group", "low", "high")
_CODED = ("node", "code", "scale", "error")


def find_near_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    threshold: float = COSINE_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match and cluster same-label rows whose double-precision cosine similarity is at least ``threshold``.

    Without a ``label_column``, all rows are compared. A row has no matches if its label is null, or its vector is null,
    empty, zero or has a null or non-finite component. Vectors may have any dimension, but only those of equal dimension
    are compared. Duplicate rows match each other and get the same result. Null ids sort last, and different vectors
    that share an id are separate rows. Other columns are ignored, and empty input returns no rows.

    Returns for each row ``vec_id``, ``n_links`` (the number of other rows it matches directly), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is the row's own).
    """
    prepared = _prepare_embeddings(embeddings, id_column, vector_column, label_column)
    clustered = prepared.join(
        _cluster_similar_vectors(prepared, threshold, block_bytes), DIGEST, "left"
    )
    return clustered.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        _component_id(),
        _is_kept().alias("kept"),
    )


def drop_near_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    threshold: float = COSINE_THRESHOLD,
) -> DataFrame:
    """Return the rows that `find_near_vectors` marks as kept, with all their columns."""
    prepared = _prepare_embeddings(embeddings, id_column, vector_column, label_column)
    clustered = prepared.join(
        _cluster_similar_vectors(prepared, threshold, BLOCK_BYTES), DIGEST, "left"
    )
    return clustered.filter(_is_kept()).select("row.*")


def _prepare_embeddings(
    embeddings: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """Return each input ``row`` as a struct, with its id, vector, blocking key (``family``) and digest."""
    label = col(label_column) if label_column else lit(0)
    df = embeddings.select(
        struct("*").alias("row"),
        col(id_column).cast("long").alias("vec_id"),
        col(vector_column).cast("array<double>").alias("vector"),
        struct(label.alias("label"), size(vector_column).alias("length")).alias(
            "family"
        ),
    )
    # Spark orders NaN above infinity. array_min and array_max skip null elements.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = size(array_compact("vector")) == col("family.length")
    is_valid = (
        col("family.label").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    return df.select("*", row_digest(["family", "vector"])).withColumn(
        DIGEST, when(is_valid, col(DIGEST))
    )


def _cluster_similar_vectors(
    df: DataFrame, threshold: float, block_bytes: int
) -> DataFrame:
    """Materialize the digest, ``n_links`` and component's ``smallest_id`` for every vector that has a match."""
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    with stored_steps(df.sparkSession) as keep:
        by_vector = df.filter(col(DIGEST).isNotNull()).groupBy(
            DIGEST, "family", "vector"
        )
        distinct_vectors = by_vector.agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        )
        schema = (
            f"{distinct_vectors.schema.toDDL()}, code binary, scale float, error float"
        )
        encoded = map_arrow_batches(distinct_vectors, tiles.encode, schema)
        # Materialize the node ids before use so that a task retry cannot change them.
        nodes = keep(encoded.withColumn("node", monotonically_increasing_id()))
        matches = keep(_compare_tiles(nodes, threshold, block_bytes, keep))

        components = connected_components(
            matches.selectExpr("node AS a", "anchor AS b"), keep
        )
        match_counts = (
            matches.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components, "node")
        )
        members = nodes.join(match_counts, "node", "left").select(
            DIGEST,
            "vec_id",
            coalesce("component", "node").alias("component"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        matched = keep(members.filter("n_links > 0"))
        min_ids = keep(
            matched.groupBy("component").agg(F.min("vec_id").alias("smallest_id"))
        )
        return materialize(
            matched.join(min_ids, "component").select(DIGEST, "n_links", "smallest_id")
        )


def _compare_tiles(
    nodes: DataFrame, threshold: float, block_bytes: int, keep: Materializer
) -> DataFrame:
    """Screen all pairs in each ``family`` by their quantized codes, then run `tiles.verify_candidates` on the rest."""
    initial_tiles = nodes.selectExpr(
        "family AS group", "0L AS low", "0L AS high", "0L AS block", *_CODED
    )
    screened = _split_tiles(initial_tiles, block_bytes, keep).applyInArrow(
        lambda tile: tiles.screen_candidates(tile, threshold),
        "group long, low long, high long, block long, node long",
    )
    candidates = keep(screened).join(nodes.select(*_CODED, "vector", "copies"), "node")
    return _split_tiles(candidates, block_bytes, keep).applyInArrow(
        lambda tile: tiles.verify_candidates(tile, threshold),
        "node long, anchor long, links long",
    )


def _split_tiles(df: DataFrame, block_bytes: int, keep: Materializer) -> GroupedData:
    """Split tiles just enough to fit in memory and use all tasks, covering each pair exactly once."""
    num_tasks = get_shuffle_partitions(df)
    bytes_per_dim = 1 + 8 * ("vector" in df.columns)
    max_rows = ceil(
        block_bytes / (F.max(octet_length("code")) * bytes_per_dim + _OTHER_BYTES)
    ).alias("fitting")
    sizes = (
        df.groupBy(*_TILE).agg(count("*").alias("size"), max_rows).filter("size > 1")
    )
    sizes = keep(sizes.withColumn("number", monotonically_increasing_id()))
    num_pairs = sizes.agg(F.sum(F.pow("size", 2) / 2)).first()[0] or 0
    target_rows = max(
        math.sqrt(num_pairs / (_TILES_PER_TASK * num_tasks)), _SMALLEST_BLOCK
    )

    num_splits = ceil(col("size") / least("fitting", lit(target_rows)))
    block = col("block") * num_splits + pmod(xxhash64("node", "group"), num_splits)
    other = (col("low") + col("high") - col("block")) * num_splits + col("part")
    replicated = df.join(sizes, list(_TILE)).withColumn(
        "part", explode(sequence(lit(0), num_splits - 1))
    )
    keys = {
        "group": col("number"),
        "low": least(block, other),
        "high": greatest(block, other),
        "block": block,
    }
    # Tiles are small but compute-heavy, so repartition explicitly to stop Spark coalescing them by size.
    return (
        replicated.withColumns(keys)
        .select(df.columns)
        .repartition(num_tasks, *_TILE)
        .groupBy(*_TILE)
    )


def _component_id() -> Column:
    return coalesce("smallest_id", "vec_id").alias("component_id")


def _is_kept() -> Column:
    return col("vec_id").eqNullSafe(_component_id())
