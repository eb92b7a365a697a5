import math

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from shopmood.llm import queries
from shopmood.llm.embeddings import drop_near_vectors, find_near_vectors, tiles
from shopmood.llm.embeddings.codes import Codes, rescale_vectors
from shopmood.llm.embeddings.dedup import BLOCK_BYTES, _split_tiles
from shopmood.llm.statements import COSINE_COMPONENTS_SQL
from shopmood.sources.storage import materialize, create_small_df
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, run_reference_sql
from tests.support import assert_same_rows, collect_sorted_tuples


def table(spark, rows):
    vectors = create_small_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)
    return vectors.withColumns(
        dict.fromkeys(
            [*CONFLICTING_COLUMN_NAMES, "vector", "family", "node", "n_links"],
            lit("extra"),
        )
    )


def compute_cosine_matrix(vectors):
    squared_norms = (vectors**2).sum(axis=1)
    return vectors @ vectors.T / np.sqrt(np.outer(squared_norms, squared_norms))


def brute_force_clusters(rows, threshold=0.98):
    """Find connected components from all-pairs cosine similarity within each label and vector dimension."""
    adjacency = np.eye(len(rows), dtype=bool)
    groups = {}
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            groups.setdefault((label, len(vector)), []).append(index)
    for indices in groups.values():
        adjacency[np.ix_(indices, indices)] = (
            compute_cosine_matrix(np.array([rows[index][1] for index in indices]))
            >= threshold
        )
    reachable = adjacency
    for _ in range(len(rows).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable.astype(np.float32) > 0
    results = []
    for index, (vec_id, _, _) in enumerate(rows):
        member_ids = {rows[other][0] for other in np.flatnonzero(reachable[index])} - {
            None
        }
        component_id = min(member_ids, default=None)
        degree = int(adjacency[index].sum()) - 1
        results.append(
            {
                "vec_id": vec_id,
                "n_links": degree,
                "component_id": component_id,
                "kept": vec_id == component_id,
            }
        )
    return results


def make_synthetic_rows():
    """Generate a cluster with similarities around the threshold, a long chain, duplicates, singletons and invalid vectors."""
    rng = np.random.default_rng(3)
    centroid = rng.normal(size=24)
    cluster = centroid + rng.normal(size=(330, 24)) * np.linalg.norm(centroid) * 0.033
    chain = [[math.cos(step * 0.15), math.sin(step * 0.15)] for step in range(30)]
    vectors = [
        *cluster.tolist(),
        *chain,
        *[cluster[0].tolist()] * 120,
        *rng.normal(size=(150, 24)).tolist(),
    ]
    rows = [
        (vec_id, vectors[index], 1)
        for vec_id, index in enumerate(rng.permutation(len(vectors)))
    ]
    rows += [
        (1000 + index, vector, (2, 3, None)[index % 3])
        for index, vector in enumerate(cluster[:30].tolist() * 2)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [None, 1.0],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows += [
        (2000 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)
    ]
    return [
        *rows,
        rows[5],
        (None, chain[3], 1),
        (None, [1.0], 1),
        (None, None, None),
        (7, [-1.0], 1),
        (-4, [-3.0], 1),
    ]


def test_link_counts_and_components_match_brute_force(spark):
    rows = make_synthetic_rows()
    expected = brute_force_clusters(rows)
    assert_same_rows(find_near_vectors(table(spark, rows)), expected)
    assert len({row["n_links"] for row in expected}) > 100


def test_small_blocks_and_shuffle_joins_match_brute_force(spark, as_if_large):
    rows = make_synthetic_rows()
    assert_same_rows(
        find_near_vectors(table(spark, rows), block_bytes=6000),
        brute_force_clusters(rows),
    )


def test_threshold_is_inclusive_at_any_magnitude_and_dimension(spark):
    # The first two vectors have dot product 49 and squared norms 50, so their cosine similarity is exactly 0.98.
    base = [5.0, 4.0, 3.0]
    at_threshold = [5.0, 3.0, 4.0]
    below_threshold = [5.0, 3.0, 4.000000001]
    huge = [x * 2.0**900 for x in base]
    tiny = [x * 2.0**-1000 for x in at_threshold]
    high_dim = np.random.default_rng(1).normal(size=50_000)
    pairs = [
        (base, at_threshold),
        (base, below_threshold),
        (huge, tiny),
        (high_dim.tolist(), (high_dim + 0.1).tolist()),
    ]
    rows = [
        (2 * label + side, vector, label)
        for label, pair in enumerate(pairs)
        for side, vector in enumerate(pair)
    ]
    assert [
        row[1] for row in collect_sorted_tuples(find_near_vectors(table(spark, rows)))
    ] == [1, 1, 0, 0, 1, 1, 1, 1]


def test_skewed_label_is_split_across_tiles_with_bounded_replication(spark):
    def get_tile_sizes(row_count):
        label_df = spark.range(row_count).selectExpr(
            "0 AS group", "0L AS low", "0L AS high", "0L AS block", "id AS node"
        )
        by_tile = _split_tiles(
            label_df.withColumn("code", lit(b"c" * 64)), BLOCK_BYTES, materialize
        )
        return [tile["count"] for tile in by_tile.count().collect()]

    small = get_tile_sizes(10_000)
    large = get_tile_sizes(40_000)
    assert sum(large) == 4 * sum(small) == 6 * 40_000
    assert len(large) == 21 and max(large) < 0.35 * 40_000


def test_dedup_preserves_columns_and_can_ignore_labels(spark):
    vectors = table(
        spark,
        [(3, [1.0, 0.0], 1), (2, [1.0, 0.01], 2), (1, [0.0, 1.0], None), (0, None, 1)],
    )
    assert_same_rows(
        drop_near_vectors(vectors, label_column=None), vectors.filter("vec_id < 3")
    )


def test_empty_table_returns_no_rows(spark):
    assert find_near_vectors(table(spark, [])).collect() == []


@given(
    arrays(
        float,
        st.tuples(st.just(6), st.sampled_from([1, 2, 7, 64, 1100])),
        elements=st.floats(-1e300, 1e300),
    )
)
def test_cosine_similarity_never_exceeds_upper_bound(vectors):
    vectors = vectors[vectors.any(axis=1)]
    codes = Codes.of(vectors)
    assert codes.integers.dtype == np.int8
    assert (
        compute_cosine_matrix(rescale_vectors(vectors)) <= codes.cosine_ceilings(codes)
    ).all()


def encode_single_tile(vectors):
    columns = {"node": range(len(vectors)), "vector": vectors.tolist()}
    constants = {"block": 0, "copies": 1, "low": 0, "high": 0}
    batch = pa.record_batch(
        columns | {name: [value] * len(vectors) for name, value in constants.items()}
    )
    return pa.Table.from_batches(tiles.encode([batch]))


def test_quantized_screening_keeps_only_near_duplicates():
    vectors = np.random.default_rng(2).normal(size=(3000, 64))
    vectors[2990:] = vectors[:10] + 0.05
    assert tiles.screen_candidates(encode_single_tile(vectors), 0.98)[
        "node"
    ].to_pylist() == [*range(10), *range(2990, 3000)]


def test_near_duplicate_tile_emits_one_row_per_vector_not_per_pair():
    result = tiles.verify_candidates(
        encode_single_tile(1 + np.random.default_rng(2).normal(size=(2500, 16)) / 100),
        0.98,
    )
    assert result.to_pydict() == {
        "node": list(range(2500)),
        "anchor": [0] * 2500,
        "links": [2499] * 2500,
    }


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.embedding_dedup(spark, sample_dir),
        run_reference_sql(sample_dir, COSINE_COMPONENTS_SQL),
    )
