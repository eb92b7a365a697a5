import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shopmood.llm import queries, statements, top_k
from shopmood.llm.top_k import max_score_search, quantize, top_k_search
from shopmood.sources.storage import create_small_df
from tests.llm.corpus import run_reference_sql
from tests.support import assert_same_rows, collect_sorted_tuples


def vectors(spark, rows):
    return create_small_df(spark, rows, "vec_id long, vector array<long>").selectExpr(
        "*", "1 AS id", "2 AS shard"
    )


def integers(shape, max_abs):
    return arrays(np.int64, shape, elements=st.integers(-max_abs, max_abs))


def brute_force_top_k(query_rows, rows, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in rows
            if id_ != query_id
        )
        yield from (
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], 1)
        )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.top_k_neighbours(spark, sample_dir),
        run_reference_sql(sample_dir, statements.TOP_K_NEIGHBOURS_SQL),
    )


@settings(deadline=None)
@given(integers((4, 6), 9), integers((6, 9), 9), integers(4, 99))
def test_pruning_keeps_every_pair_above_threshold(weights, postings, thresholds):
    scores = weights @ postings
    expected = [
        (*pair, scores[pair]) for pair in zip(*np.nonzero(scores > thresholds[:, None]))
    ]
    assert list(zip(*max_score_search(weights, postings, thresholds))) == expected


def test_non_essential_terms_are_probed_instead_of_traversed(monkeypatch):
    traversed, original_traverse = [], top_k._traverse
    monkeypatch.setattr(
        top_k,
        "_traverse",
        lambda *args: traversed.append(args[0].tolist()) or original_traverse(*args),
    )
    result = max_score_search(
        np.array([[10, 1, 1]]),
        np.array([[9, 9, 1], [2, -2, 2], [1, 0, 1]]),
        np.array([90]),
    )
    assert traversed == [[[10, 0, 0]]]
    assert list(zip(*result)) == [(0, 0, 93)]


def test_each_query_in_large_batch_multiplies_only_its_essential_postings(monkeypatch):
    product_counts = []
    original_accumulate = top_k._accumulate
    monkeypatch.setattr(
        top_k,
        "_accumulate",
        lambda query_weights, posting_lists: product_counts.append(posting_lists.size)
        or original_accumulate(query_weights, posting_lists),
    )
    rng = np.random.default_rng(0)
    # Every term is essential for some query, but each query has only two high-weight terms.
    weights = rng.choice([-1, 1], (300, 40))
    postings = rng.integers(-9, 10, (40, 500))
    weights[np.arange(300)[:, None], (np.arange(300)[:, None] + [0, 7]) % 40] = 100
    scores = weights @ postings
    thresholds = np.sort(scores, axis=1)[:, -6]
    expected = [
        (*pair, scores[pair]) for pair in zip(*np.nonzero(scores > thresholds[:, None]))
    ]
    assert list(zip(*max_score_search(weights, postings, thresholds))) == expected
    assert sum(product_counts) == 300 * 2 * 500


def test_high_dimensional_vectors(spark):
    rows = list(
        enumerate(np.random.default_rng(1).integers(-200, 200, (8, 40_000)).tolist())
    )
    result_df = top_k_search(vectors(spark, rows[:2]), vectors(spark, rows))
    assert collect_sorted_tuples(result_df) == sorted(
        brute_force_top_k(rows[:2], rows, 5)
    )


def test_sharded_search_handles_ties_duplicates_and_unequal_lengths(spark):
    rng = random.Random(1)
    rows = [
        (id_, [rng.randint(-2, 2) for _ in range(rng.randint(0, 7))])
        for id_ in range(-50, 700)
    ]
    rows += [(id_, [2, 2, -2, 1]) for id_ in range(700, 1100)] + rows[:20]
    query_rows = rows[:1150:7]
    result_df = top_k_search(
        vectors(spark, query_rows + query_rows[:3]),
        vectors(spark, rows),
        k=4,
        block_rows=120,
    )
    assert collect_sorted_tuples(result_df) == sorted(
        brute_force_top_k(query_rows, rows, 4)
    )


def test_skewed_ids_and_duplicate_rows_do_not_overload_a_task(spark, monkeypatch):
    original_search_cell = top_k._search_cell

    def search_with_row_limit(cell, *args):
        if len(cell) > 150:
            raise MemoryError(f"A task received {len(cell)} rows")
        return original_search_cell(cell, *args)

    monkeypatch.setattr(top_k, "_search_cell", search_with_row_limit)
    rows = (
        [(id_, [id_ % 7, -1]) for id_ in range(400)]
        + [(1, [n % 20, -n]) for n in range(400)]
        + [(2, [9, 9])] * 400
    )
    query_rows = [(-1, [1, 1]), (-2, [1, 0]), (1, [0, -1]), (2, [1, 1])]
    result_df = top_k_search(
        vectors(spark, query_rows), vectors(spark, rows), block_rows=100
    )
    assert collect_sorted_tuples(result_df) == sorted(
        brute_force_top_k(query_rows, rows, 5)
    )


def test_handles_few_candidates_nulls_and_scores_beyond_double_precision(spark):
    rows = [(1, [2**29 + 1, 1]), (2, [2**29 + 1, -3]), (3, [-1, 0])]
    df = vectors(spark, [*rows, (4, None), (5, [1, None]), (None, [9, 9])])
    assert collect_sorted_tuples(top_k_search(df, df)) == sorted(
        brute_force_top_k(rows, rows, 5)
    )


def test_raises_on_score_overflow(spark):
    df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="may not fit"):
        top_k_search(df, df).collect()


def test_empty_tables(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1])])
    assert (
        top_k_search(empty_df, single_row_df).collect()
        == top_k_search(single_row_df, empty_df).collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_small_df(
        spark, [(vector,) for vector in embeddings], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize("embedding")).collect()] == [
        [128, -1, 0],
        [],
        *[None] * 4,
    ]
