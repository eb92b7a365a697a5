"""Exact top-k search by integer inner product, using MaxScore.

Each dimension is a term, and its postings are the candidates' weights in that dimension. Candidates are
hash-partitioned into shards and queries into blocks, so a task holds one of each and nothing is broadcast. A shard is
scanned in segments in ascending id order. For each query and segment, terms whose score bounds cannot add up to the
current k-th best score are non-essential. Only essential postings are traversed; the rest are probed in descending
bound order while the candidate can still enter the top k. Spark then merges the per-shard results.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from shopmood.llm.ragged import Ragged
from shopmood.session import add_library_to_worker_path

# Query chunk and candidate segment sizes, which limit how many partial scores are in memory at once.
QUERY_CHUNK = 512
FIRST_SEGMENT = 32
LAST_SEGMENT = 2048

# Maximum sum of non-essential bounds, as a fraction of the threshold. Any value up to 1 is exact, but a probe costs far
# more than traversing a posting, and at 1 about half of the candidates would need probing for dense vectors.
NON_ESSENTIAL_SHARE = 0.5

_SENTINEL_SCORE = -(2**62)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Returns null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_same_id: bool = True,
    block_rows: int = 32_768,
) -> DataFrame:
    """Find the ``k`` candidates with the highest inner product for each query, or all of them if there are fewer.

    Both inputs need an id column and an integer array column. Ties go to the smaller id, and shorter vectors are
    zero-padded. Rows with a null id, vector or component are dropped. Duplicate candidates are all ranked, while
    queries are deduplicated by id, keeping the smallest vector. Vectors may have any length, but are rejected if
    their scores could reach 2**61. Other columns are ignored, and an empty input produces no rows. Each task holds
    about ``block_rows`` rows from each input.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    add_library_to_worker_path(spark)
    candidates = _select_valid_vectors(candidates, id_column, vector_column)
    queries = (
        _select_valid_vectors(queries, id_column, vector_column)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(
        math.ceil(candidates.count() / block_rows),
        math.ceil(spark.sparkContext.defaultParallelism / num_blocks),
    )

    def bucket_and_replicate(
        rows: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        bucket = pmod(xxhash64("id", "vector"), lit(num_buckets))
        bucketed_df = rows.withColumns(
            {bucket_column: bucket, "is_query": lit(bucket_column == "block")}
        )
        return bucketed_df.withColumn(
            replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    cells_df = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).unionByName(
        bucket_and_replicate(
            _limit_duplicates(candidates, k), "shard", num_shards, "block", num_blocks
        )
    )
    shard_top_k_df = cells_df.groupBy("block", "shard").applyInArrow(
        lambda cell: _search_cell(cell, k, skip_same_id),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def max_score_search(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run MaxScore on one segment and return the query index, candidate index and score of pairs above the threshold.

    ``weights`` has one row per query, ``postings`` one row per term, and ``thresholds`` one value per query.
    """
    bounds = np.maximum(
        weights * postings.max(axis=1, initial=0),
        weights * postings.min(axis=1, initial=0),
    )
    terms_by_bound = np.argsort(bounds, axis=1)
    # Upper bound on the score contribution of each query's 0, 1, 2, ... lowest-bound terms.
    cumulative_bounds = np.pad(
        np.take_along_axis(bounds, terms_by_bound, axis=1).cumsum(axis=1),
        ((0, 0), (1, 0)),
    )
    num_non_essential = (
        cumulative_bounds[:, 1:] <= NON_ESSENTIAL_SHARE * thresholds[:, None]
    ).sum(axis=1)
    is_essential = np.argsort(terms_by_bound, axis=1) >= num_non_essential[:, None]

    partial_scores = _traverse(weights * is_essential, postings)
    partial_thresholds = (
        thresholds - cumulative_bounds[np.arange(len(weights)), num_non_essential]
    )
    query_idx, candidate_idx = np.nonzero(partial_scores > partial_thresholds[:, None])
    scores = partial_scores[query_idx, candidate_idx]
    num_unprobed = num_non_essential[query_idx]
    active = np.flatnonzero(num_unprobed)
    while len(active):
        num_unprobed[active] -= 1
        active_queries = query_idx[active]
        remaining = num_unprobed[active]
        terms = terms_by_bound[active_queries, remaining]
        scores[active] += (
            weights[active_queries, terms] * postings[terms, candidate_idx[active]]
        )
        active = active[
            (remaining > 0)
            & (
                scores[active] + cumulative_bounds[active_queries, remaining]
                > thresholds[active_queries]
            )
        ]
    above_threshold = scores > thresholds[query_idx]
    return (
        query_idx[above_threshold],
        candidate_idx[above_threshold],
        scores[above_threshold],
    )


def _traverse(weights: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Score each query against the posting lists of its nonzero terms, using floating point when it is exact."""
    dtype = np.float64 if _score_upper_bound(weights, postings) < 2**52 else np.int64
    postings, scores = postings.astype(dtype), np.empty(
        (len(weights), postings.shape[1]), np.int64
    )
    for query_idx, query_weights in enumerate(weights.astype(dtype)):
        (terms,) = query_weights.nonzero()
        scores[query_idx] = _accumulate(query_weights[terms], postings[terms])
    return scores


def _accumulate(weights: np.ndarray, lists: np.ndarray) -> np.ndarray:
    return weights @ lists


def _search_cell(cell: pa.Table, k: int, skip_same_id: bool) -> pa.Table:
    num_terms = pc.max(pc.list_value_length(cell["vector"])).as_py()
    query_ids, weights = _as_matrix(cell.filter(cell["is_query"]), num_terms)
    ids, vectors = _as_matrix(
        cell.filter(pc.invert(cell["is_query"])).sort_by("id"), num_terms
    )
    postings = np.ascontiguousarray(vectors.T)
    if _score_upper_bound(weights, postings) >= 2**61:
        raise OverflowError(
            "These vectors' inner products may not fit a 64-bit integer"
        )
    search = partial(
        _search_shard, ids=ids, postings=postings, k=k, skip_same_id=skip_same_id
    )
    chunks = [
        slice(start, start + QUERY_CHUNK)
        for start in range(0, max(len(query_ids), 1), QUERY_CHUNK)
    ]
    return pa.concat_tables(
        search(query_ids[chunk], weights[chunk]) for chunk in chunks
    )


def _search_shard(
    query_ids: np.ndarray,
    weights: np.ndarray,
    ids: np.ndarray,
    postings: np.ndarray,
    k: int,
    skip_same_id: bool,
) -> pa.Table:
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(weights), _SENTINEL_SCORE)
    start = 0
    while start < len(ids):
        # Segments start small and double in size to set a threshold early. Ids are ascending, so later ties always lose.
        end = start + min(max(start, FIRST_SEGMENT), LAST_SEGMENT)
        query_idx, candidate_idx, scores = max_score_search(
            weights, postings[:, start:end], thresholds
        )
        hits = np.stack([query_idx, ids[start + candidate_idx], scores])
        top_k = np.hstack(
            [top_k, hits[:, query_ids[query_idx] != hits[1]] if skip_same_id else hits]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, rank == k]] = top_k[2, rank == k]
        top_k, start = top_k[:, rank <= k], end
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    id_ = col(id_column).cast("long")
    vector = col(vector_column).cast("array<long>")
    is_valid = col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return rows.select(id_.alias("id"), vector.alias("vector")).filter(is_valid)


def _limit_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each row to avoid shard skew, since a top-k result cannot contain more."""
    counts_df = candidates.groupBy("id", "vector").agg(
        least(count("*"), lit(k)).cast("int").alias("copies")
    )
    return counts_df.select(
        "id", explode(array_repeat("vector", col("copies"))).alias("vector")
    )


def _as_matrix(rows: pa.Table, terms: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = Ragged.from_lists(rows["vector"].combine_chunks())
    matrix = np.zeros((len(vectors), terms), np.int64)
    matrix[np.arange(terms) < vectors.lengths[:, None]] = vectors.values
    return rows["id"].to_numpy(), matrix


def _score_upper_bound(weights: np.ndarray, postings: np.ndarray) -> float:
    max_abs_postings = np.abs(postings, dtype=float).max(axis=1, initial=0)
    return (np.abs(weights, dtype=float) @ max_abs_postings).max(initial=0)
