"""Per-task pairwise comparison of the vectors within one block or between two blocks.

Each row identifies its tile's two blocks in ``low`` and ``high``, and its own in ``block``. A tile emits at most one
row per vector, regardless of how many pairs match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopmood.llm.embeddings.codes import Codes, rescale_vectors
from shopmood.llm.ragged import Ragged
from shopmood.llm.tasks import Batches

# Shape of the similarity submatrix held in memory at one time (2 MB).
_PATCH_ROWS, _PATCH_COLUMNS = 256, 2048


def encode(batches: Batches) -> Batches:
    """Quantize each ``vector`` and append the ``code``, ``scale`` and ``error`` columns."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique():
            group = batch.filter(pc.equal(lengths, length))
            codes = Codes.of(_to_matrix(group["vector"]))
            packed = Ragged.from_lengths(
                codes.integers.ravel(), np.full(len(group), length.as_py())
            ).to_binary()
            new_columns = {
                "code": packed,
                "scale": pa.array(codes.scales),
                "error": pa.array(codes.errors),
            }
            yield pa.record_batch(
                [*group.columns, *new_columns.values()],
                [*group.schema.names, *new_columns],
            )


def screen_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes that may have a match in the tile, based only on their quantized codes."""
    tile = tile.sort_by("block")
    is_candidate = np.zeros(len(tile), bool)
    for node, candidates in _iter_candidate_pairs(tile, threshold):
        is_candidate[node] = is_candidate[candidates] = True
    return tile.drop_columns(["code", "scale", "error"]).filter(is_candidate)


def verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify each candidate pair by computing its cosine similarity in double precision.

    Returns each matched ``node``, its matching row count (``links``) and its union-find root in this tile (``anchor``).
    """
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    vectors = rescale_vectors(_to_matrix(tile["vector"].combine_chunks()))
    row_counts = tile["copies"].to_numpy()
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    match_counts = np.zeros(len(tile), np.int64)
    parents = np.arange(len(tile))
    for node, candidates in _iter_candidate_pairs(tile, threshold):
        cosines = np.einsum("ij,j->i", vectors[candidates], vectors[node]) / np.sqrt(
            sq_norms[candidates] * sq_norms[node]
        )
        matches = candidates[cosines >= threshold]
        match_counts[node] += row_counts[matches].sum()
        match_counts[matches] += row_counts[node]
        members = np.append(matches, node)
        roots = _find_roots(parents, members)
        parents[roots] = parents[members] = roots.min()
    nodes = tile["node"].to_numpy()
    matched = np.flatnonzero(match_counts)
    return pa.table(
        {
            "node": nodes[matched],
            "anchor": nodes[_find_roots(parents, matched)],
            "links": match_counts[matched],
        }
    )


def _iter_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices with the later rows that may match them. The tile must be sorted by block."""
    quantized = (
        Ragged.from_strings(tile["code"].combine_chunks())
        .values.view(np.int8)
        .reshape(len(tile), -1)
    )
    codes = Codes(quantized, tile["scale"].to_numpy(), tile["error"].to_numpy())
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    low_block_size = np.count_nonzero(tile["block"].to_numpy() == low)
    for row_start in range(0, low_block_size, _PATCH_ROWS):
        row_codes = codes[row_start : min(row_start + _PATCH_ROWS, low_block_size)]
        for col_start in range(
            row_start if low == high else low_block_size, len(tile), _PATCH_COLUMNS
        ):
            is_candidate = (
                row_codes.cosine_ceilings(codes[col_start : col_start + _PATCH_COLUMNS])
                >= threshold
            )
            if col_start == row_start:
                is_candidate = np.triu(is_candidate, 1)
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                yield row_start + row, col_start + np.flatnonzero(is_candidate[row])


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(parents[nodes], nodes):
        # Path halving: point each node at its grandparent to speed up later lookups.
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
