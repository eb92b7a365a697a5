"""Convert documents to sorted sets of 64-bit shingle hashes, with rare shingles first."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shopmood.llm.ragged import Ragged, splitmix64, split_words
from shopmood.llm.tasks import Batches, map_arrow_batches

# Counts are shuffled in dense chunks (slabs) of this many cells, since each task has a count for nearly every cell.
SLAB_CELLS = 256
_SLAB_SCHEMA = "slab long, counts binary"


@dataclass(frozen=True)
class Shingler:
    """Builds shingle sets whose numeric order is a corpus-wide ordering by ascending frequency.

    Frequencies are counted per cell (a bucket keyed by the leading hash bits), so the table has a fixed size.
    Replacing those bits with the cell's rank is lossless. The ordering affects only the number of candidates, not
    the resulting links.
    """

    words: int
    cell_bits: int
    cell_ranks: Broadcast

    @classmethod
    def fit(cls, texts: DataFrame, words: int, cell_bits: int) -> "Shingler":
        """Count the shingles of all texts. At most ``2 ** cell_bits`` counts are collected and broadcast."""
        partial_counts = map_arrow_batches(
            texts.select("text"),
            partial(_count, words=words, bits=cell_bits),
            _SLAB_SCHEMA,
        )
        totals = map_arrow_batches(
            partial_counts.repartition("slab"),
            partial(_merge_count_batches, bits=cell_bits),
            _SLAB_SCHEMA,
        ).toArrow()
        counts = _sum_counts(totals.to_batches(), cell_bits).ravel()
        ranks = np.argsort(np.argsort(counts, kind="stable")).astype(np.uint32)
        return cls(words, cell_bits, texts.sparkSession.sparkContext.broadcast(ranks))

    def sets(self, texts: pa.Array) -> Ragged:
        hashes = hash_shingles(texts, self.words)
        shift = np.uint64(64 - self.cell_bits)
        cells = hashes.values >> shift
        ranked = Ragged(
            hashes.values ^ ((cells ^ self.cell_ranks.value[cells]) << shift),
            hashes.offsets,
        )
        for row in range(len(ranked)):
            ranked[row].sort()
        return ranked.filter(
            (ranked.positions() == 0) | (ranked.values != np.roll(ranked.values, 1))
        )

    def with_shingles(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``shingles`` column containing its shingle set."""

        def shingle_batches(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.drop_columns("text").append_column(
                    "shingles", to_signed_lists(self.sets(batch["text"]))
                )

        passthrough_schema = "".join(
            f"{name} {dtype}, " for name, dtype in df.drop("text").dtypes
        )
        return map_arrow_batches(
            df, shingle_batches, f"{passthrough_schema}shingles array<long>"
        )


def to_signed_lists(sets: Ragged) -> pa.Array:
    """Reinterpret the sets as lists of int64, since Spark has no unsigned integer types."""
    return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()


def hash_shingles(texts: pa.Array, words: int) -> Ragged:
    """Hash each ``words``-word n-gram, with A-Z lowercased. Shorter texts yield one shingle; blank texts yield none."""
    token_ids, vocabulary = split_words(pc.ascii_lower(texts))
    vocabulary_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
        np.uint64,
        len(vocabulary_bytes),
    )[token_ids.values]
    positions = token_ids.positions()
    remaining = np.repeat(token_ids.lengths, token_ids.lengths) - positions
    hashes = word_hashes
    for step in range(1, words):
        hashes = splitmix64(hashes) + np.roll(word_hashes, -step) * (remaining > step)
    return Ragged(hashes, token_ids.offsets).filter(
        (remaining >= words) | (positions == 0)
    )


def _count(batches: Batches, words: int, bits: int) -> Batches:
    counts = _sum_counts([], bits)
    for batch in batches:
        cells = hash_shingles(batch["text"], words).values >> np.uint64(64 - bits)
        np.add.at(counts.ravel(), cells.astype(np.intp), np.uint64(1))
    yield _pack_counts(counts)


def _merge_count_batches(batches: Batches, bits: int) -> Batches:
    yield _pack_counts(_sum_counts(batches, bits))


def _pack_counts(counts: np.ndarray) -> pa.RecordBatch:
    """Serialize each slab that has a nonzero count, using the smallest integer dtype that fits its values."""
    slab_ids = np.flatnonzero(counts.any(axis=1))
    packed = [
        slab.astype(np.min_scalar_type(slab.max())).tobytes()
        for slab in counts[slab_ids]
    ]
    return pa.record_batch({"slab": slab_ids, "counts": pa.array(packed, pa.binary())})


def _sum_counts(batches: Iterable[pa.RecordBatch], bits: int) -> np.ndarray:
    width = min(SLAB_CELLS, 1 << bits)
    totals = np.zeros(1 << bits, np.uint64).reshape(-1, width)
    for batch in batches:
        for slab_id, counts in zip(
            batch["slab"].to_pylist(), batch["counts"].to_pylist(), strict=True
        ):
            totals[slab_id] += np.frombuffer(counts, f"u{len(counts) // width}")
    return totals
