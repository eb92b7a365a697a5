"""Sample SentencePiece segmentations by forward filtering and backward sampling, and decode them losslessly.

Each segmentation of a text into vocabulary pieces is a path through a lattice. The forward pass sums the weights
of all paths up to each position. The backward pass then samples the last piece in proportion to that sum, then the
one before it, and so on, which samples whole paths exactly (Kudo, "Subword Regularization", 2018).

The lattice splits at byte boundaries that no piece can span, so the forward pass runs once per distinct chunk in a
batch. Each random draw is a hash of the seed, row key and position, so batching and partitioning do not affect results.
"""

import math
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from shopmood.llm.ragged import Ragged, compute_prefix_sums, concat_ranges, splitmix64
from shopmood.llm.tables import text_or_empty
from shopmood.llm.tasks import apply_arrow_udf
from shopmood.llm.tokenizing import broadcast_file

# A lattice takes about a hundred times the memory of its text.
_SLICE_BYTES = 1 << 20

# Vectorize across chunks for up to this many bytes. Few chunks in a slice can be longer, so it stops paying off there.
_SHARED_STEPS = 1 << 12

_SPACE, _SPACE_MARK = ord(" "), "▁"
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def sample_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample a segmentation of each text, weighted by its probability raised to the power ``alpha``.

    At 0 all segmentations are equally likely, and a large ``alpha`` approaches the Viterbi segmentation. Sampling is
    deterministic for a given seed, id and text, so duplicate rows get the same pieces. A null id is a valid key, and a
    new seed gives a new epoch. Null or empty text yields no pieces. The model must have byte fallback pieces.
    Texts are neither normalised nor truncated, other columns are ignored, and an empty input yields no rows.

    Returns ``doc_id``, ``piece_ids`` and ``lossless`` (whether the pieces decode to the original text) for each row.
    """
    if not 0 <= alpha < np.inf:
        raise ValueError("alpha must be finite and not negative")
    model = broadcast_file(docs.sparkSession, model_path)

    def sample_batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
        vocab = vocabulary(model.value)
        ids = vocab.sample(texts, keys.to_numpy().view(np.uint64), alpha)
        lossless = pc.equal(vocab.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays(
            [ids.to_lists(), lossless], ["piece_ids", "lossless"]
        )

    inputs = text_or_empty(text_column), xxhash64(
        lit(str(seed)), col(id_column).cast("string")
    )
    sampled = apply_arrow_udf(
        sample_batch,
        "struct<piece_ids:array<int>,lossless:boolean>",
        *inputs,
        slice_bytes=_SLICE_BYTES,
    )
    return docs.select(col(id_column).alias("doc_id"), sampled.alias("found")).select(
        "doc_id", "found.*"
    )


def decode_pieces(piece_ids: Column | str, model_path: str) -> Column:
    """Decode piece ids to text. Nulls, control ids and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    model = broadcast_file(SparkSession.active(), model_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded = vocabulary(model.value).decode(Ragged.from_lists(id_lists))
        return pa.array(
            [data.decode(errors="replace") for data in decoded.to_pylist()], pa.string()
        )

    non_null_ids = coalesce(array_compact(piece_ids), F.array()).cast("array<long>")
    return apply_arrow_udf(
        decode_batch, "string", non_null_ids, slice_bytes=_SLICE_BYTES
    )


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> "Vocabulary":
    return Vocabulary(model)


class Lattice(NamedTuple):
    """Edges grouped by their last byte, longest first. ``first_edge`` maps a byte position to its group's start."""

    first_edge: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    chance: np.ndarray


class Vocabulary:
    """A model's pieces as UTF-8 bytes with plain spaces, so that a literal U+2581 is not mistaken for a space."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(processor.is_byte, self._byte_ids.tolist())):
            raise ValueError("Without byte pieces, a model cannot spell every text")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            id_ for id_ in ids if not any(check(id_) for check in special_checks)
        ]
        self.spellings = {
            id_: processor.id_to_piece(id_).replace(_SPACE_MARK, " ").encode()
            for id_ in normal_ids
        }
        self.log_probabilities = _to_log_probabilities(
            np.array([processor.get_score(id_) for id_ in ids]), normal_ids
        )

        bytes_by_id = self.spellings | {
            id_: bytes([byte]) for byte, id_ in enumerate(self._byte_ids.tolist())
        }
        self._bytes = Ragged.from_strings(
            pa.array([bytes_by_id.get(id_, b"") for id_ in ids])
        )
        self._is_character = np.array(
            [len(self.spellings.get(id_, b"").decode()) == 1 for id_ in ids]
        )
        self._joined = np.zeros((256, 256), bool)
        # Build a trie: transition n, keyed by state and byte, leads to state n + 1.
        transitions, id_by_state = {}, {}
        for id_, piece_bytes in self.spellings.items():
            self._joined[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
            state = 0
            for byte in piece_bytes:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            id_by_state[state] = id_
        self._steps = pa.array(transitions, pa.int32())
        self._piece_at = np.array(
            [id_by_state.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )

    def sample(self, texts: pa.Array, keys: np.ndarray, alpha: float) -> Ragged:
        raw = Ragged.from_strings(texts)
        # Prepend a space, as SentencePiece does, so that the first word is tokenized like any other.
        non_empty = raw.lengths > 0
        data = Ragged.from_lengths(
            np.insert(raw.values, raw.offsets[:-1][non_empty], _SPACE),
            raw.lengths + non_empty,
        )
        chunk_ids, distinct_chunks = data.chunks(
            ~self._joined[data.values[:-1], data.values[1:]]
        )
        chunks = Ragged.from_strings(distinct_chunks)
        lattice = self._filter_forward(chunks, alpha)

        # Backward sampling: traverse each chunk of each text from its last byte to its first.
        remaining, node = (
            chunks.lengths[chunk_ids.values],
            chunks.offsets[chunk_ids.values + 1] - 1,
        )
        position = np.cumsum(remaining) - 1
        stream = (keys - data.offsets[:-1].astype(np.uint64) * _SPLITMIX_GAMMA)[
            chunk_ids.owners()
        ]
        piece_by_end = np.full(len(data.values), -1, np.int32)
        is_long = remaining > _SHARED_STEPS
        for i in np.flatnonzero(is_long):
            # Draws depend only on position, so a long chunk can sample an edge at every byte before tracing the path.
            from_end = np.arange(remaining[i])
            edge = _choose(
                lattice,
                node[i] - from_end,
                _draw_uniform(stream[i], position[i] - from_end),
            )
            path = _trace_path(lattice.length[edge].tolist())
            piece_by_end[position[i] - path] = lattice.piece[edge[path]]
        remaining, node, position, stream = (
            array[~is_long] for array in (remaining, node, position, stream)
        )
        while len(node):
            edge = _choose(lattice, node, _draw_uniform(stream, position))
            piece_by_end[position], length = lattice.piece[edge], lattice.length[edge]
            active = np.flatnonzero(remaining > length)
            length, stream = length[active], stream[active]
            remaining, node, position = (
                remaining[active] - length,
                node[active] - length,
                position[active] - length,
            )
        return Ragged(piece_by_end, data.offsets).filter(piece_by_end >= 0)

    def decode(self, ids: Ragged) -> pa.Array:
        data = (
            ids.filter((ids.values >= 0) & (ids.values < len(self._bytes)))
            .expand(self._bytes)
            .to_binary()
        )
        return pc.if_else(
            pc.starts_with(data, " "), pc.binary_replace_slice(data, 0, 1, b""), data
        )

    def _find_edges(self, chunks: Ragged) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return all piece matches as (length, start positions, piece ids) groups, longest first."""
        data = chunks.values
        bytes_left = np.repeat(chunks.lengths, chunks.lengths) - chunks.positions()
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        groups, covered = [], np.zeros(len(data), bool)
        while len(starts):
            length = len(groups) + 1
            states = (
                pc.index_in(states << 8 | data[starts + length - 1], self._steps)
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            matches = np.flatnonzero(self._piece_at[states] >= 0)
            match_starts = starts[matches]
            pieces = self._piece_at[states[matches]]
            groups.append((length, match_starts, pieces))
            char_starts = match_starts[self._is_character[pieces]]
            covered[concat_ranges(char_starts, np.full(len(char_starts), length))] = (
                True
            )
            active = np.flatnonzero((states > 0) & (bytes_left[starts] > length))
            starts, states = starts[active], states[active]
        # Use byte fallback only for characters that have no piece of their own.
        return [
            *reversed(groups),
            (1, np.flatnonzero(~covered), self._byte_ids[data[~covered]]),
        ]

    def _filter_forward(self, chunks: Ragged, alpha: float) -> Lattice:
        groups = self._find_edges(chunks)
        depth = chunks.positions()
        in_degree = np.zeros(len(depth), np.int64)
        for length, starts, _ in groups:
            in_degree[starts + length - 1] += 1
        # Sort nodes by position within their chunk, so that each step of the recurrence is one slice across all chunks.
        nodes = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        nodes = nodes[in_degree[nodes] > 0]
        bounds = compute_prefix_sums(in_degree[nodes])
        first_edge = np.zeros(len(depth), np.int64)
        first_edge[nodes] = bounds[:-1]
        lattice = Lattice(
            first_edge,
            *(np.empty(bounds[-1], dtype) for dtype in (np.int32, np.int32, float)),
        )
        next_slot = first_edge.copy()
        for length, starts, pieces in groups:
            slots = next_slot[starts + length - 1]
            (
                lattice.piece[slots],
                lattice.length[slots],
                next_slot[starts + length - 1],
            ) = (pieces, length, slots + 1)

        log_weights = alpha * self.log_probabilities
        log_sums = np.zeros(len(depth))
        level_bounds = compute_prefix_sums(
            np.bincount(depth[nodes])[:_SHARED_STEPS]
        ).tolist()
        tail_bounds = [*range(level_bounds[-1], len(nodes), _SHARED_STEPS), len(nodes)][
            1:
        ]
        for level, (low, high) in enumerate(pairwise(level_bounds + tail_bounds)):
            edges = slice(bounds[low], bounds[high])
            counts = in_degree[nodes[low:high]]
            group_starts = bounds[low:high] - bounds[low]
            lengths = lattice.length[edges]
            if level >= _SHARED_STEPS:
                _accumulate_forward_sums(
                    log_sums,
                    nodes[low:high],
                    counts,
                    lengths,
                    log_weights[lattice.piece[edges]],
                )
            prev_log_sums = np.where(
                lengths > level,
                0,
                log_sums[np.repeat(nodes[low:high], counts) - lengths],
            )
            log_scores = prev_log_sums + log_weights[lattice.piece[edges]]
            maxima = np.maximum.reduceat(log_scores, group_starts)
            weights = np.exp(log_scores - np.repeat(maxima, counts))
            sums = np.add.reduceat(weights, group_starts)
            lattice.chance[edges], log_sums[nodes[low:high]] = weights / np.repeat(
                sums, counts
            ), maxima + np.log(sums)
        # The last edge of each group absorbs any floating-point rounding error.
        lattice.chance[bounds[1:] - 1] = np.inf
        return lattice


def _accumulate_forward_sums(
    log_sums: np.ndarray,
    nodes: np.ndarray,
    counts: np.ndarray,
    lengths: np.ndarray,
    log_weights: np.ndarray,
) -> None:
    """Update ``log_sums`` in place for nodes that depend on one another. ``counts`` holds each node's in-degree."""
    sums = memoryview(log_sums)
    edges = list(zip(lengths.tolist(), log_weights.tolist(), strict=True))
    for node, (start, end) in zip(
        nodes.tolist(), pairwise(compute_prefix_sums(counts).tolist()), strict=True
    ):
        log_scores = [
            sums[node - length] + weight for length, weight in edges[start:end]
        ]
        max_score = max(log_scores)
        sums[node] = max_score + math.log(
            sum([math.exp(score - max_score) for score in log_scores])
        )


def _draw_uniform(streams: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (
        splitmix64(streams + positions.astype(np.uint64) * _SPLITMIX_GAMMA)
        >> np.uint64(11)
    ) / 2.0**53


def _trace_path(strides: list[int]) -> np.ndarray:
    """Return the positions visited by starting at 0 and advancing by the stride at each position."""
    path, position = [], 0
    while position < len(strides):
        path.append(position)
        position += strides[position]
    return np.array(path)


def _choose(lattice: Lattice, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    edges = lattice.first_edge[nodes]
    pending = np.arange(len(nodes))
    residual = draws - lattice.chance[edges]
    while len(active := np.flatnonzero(residual >= 0)):
        pending = pending[active]
        edges[pending] += 1
        residual = residual[active] - lattice.chance[edges[pending]]
    return edges


def _to_log_probabilities(scores: np.ndarray, normal_ids: list[int]) -> np.ndarray:
    """Use unigram scores as log probabilities. BPE scores are integer merge ranks, so approximate with Zipf's law."""
    normal_scores = scores[normal_ids]
    if np.array_equal(normal_scores, np.round(normal_scores)):
        ranks = np.arange(1, len(normal_scores) + 1)
        normal_scores = -np.log(ranks * np.sum(1 / ranks))
    log_probs = np.full(len(scores), normal_scores.min())
    log_probs[normal_ids] = normal_scores
    return log_probs
