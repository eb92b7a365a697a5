"""Harmonic bin packing of tokenized documents into training sequences.

A piece belongs to size class k if its length lies in (capacity / (k + 1), capacity / k], and a sequence of class k
holds exactly k such pieces. Keeping one open sequence per class avoids searching for a sequence with enough space, so
every task packs its own partition in a single pass without a shuffle.

Two extensions reduce padding. A piece that would underfill its slot is split to fill a slot of the next class exactly.
The shortest pieces, along with those still in open sequences at the end of a task, are stream-packed: concatenated and
split at sequence boundaries, so that each task leaves at most one underfilled sequence.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from shopmood.llm.tables import select_texts
from shopmood.llm.tasks import Batches, map_arrow_batches
from shopmood.llm.tokenizing import TOKEN_ID_DTYPE, broadcast_file, encoder

# The size class of sequences that are filled by token count instead of piece count.
STREAM_PACKED_CLASS = 0

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        # Copy the slice so that a buffered piece does not keep its whole batch's token ids in memory.
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length].copy())
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


class PackedSequence(NamedTuple):
    size_class: int
    pieces: list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    num_classes: int = 32,
    min_fill: float = 0.95,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the tokens into sequences of at most ``capacity`` tokens.

    Every token appears in exactly one sequence. All but one sequence per task are filled to ``min_fill``, within one
    token per piece; at 0, no piece is split to fit a size class. A null or empty text yields only ``end_id``, and a
    long text spans several sequences. Duplicates and rows with a null id are packed like any other row. The output is
    deterministic for a given partitioning. Other columns are ignored, and empty input returns no rows.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, ``sequence_id``
    (unique, not consecutive), ``offset`` within the sequence, ``size_class`` and ``ids``, packed as uint32.
    """
    if capacity < 1 or num_classes < 1 or not 0 <= min_fill <= 1:
        raise ValueError(
            "capacity and classes must be positive, and min_fill between 0 and 1"
        )
    pack = partial(
        _pack_partition,
        definition=broadcast_file(docs.sparkSession, tokenizer_path),
        end_id=end_id,
        new_packer=partial(HarmonicPacker, capacity, num_classes, min_fill),
    )
    # Sort for determinism: a retried task may receive shuffled rows in a different order.
    texts_df = select_texts(docs, id_column, text_column).sortWithinPartitions(
        "doc_id", "text"
    )
    return map_arrow_batches(
        texts_df,
        pack,
        ", ".join(f"{name} long" for name in _INTEGER_COLUMNS) + ", ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``boundaries`` (piece offsets) and packed ``ids``.

    Sequences are padded to ``capacity``, except those whose length is a power of two.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = rpad(
        ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("boundaries"),
        padded.alias("ids"),
    )


class HarmonicPacker:
    """Buffer the open sequences of one task and yield each sequence once it is complete."""

    def __init__(self, capacity: int, num_classes: int, min_fill: float):
        self._capacity = capacity
        self._classes = num_classes
        self._min_fill = min_fill
        self._open: dict[int, list[Piece]] = defaultdict(list)
        self._room = capacity

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[PackedSequence]:
        remainder = Piece(doc_id, len(ids), 0, ids)
        while len(remainder.ids):
            piece, remainder = remainder.cut(self._next_length(len(remainder.ids)))
            size_class = self._capacity // len(piece.ids)
            if size_class > self._classes:
                yield from self._pour(piece)
                continue
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield PackedSequence(size_class, self._open.pop(size_class))

    def finish(self) -> Iterator[PackedSequence]:
        for size_class in sorted(self._open.keys() - {STREAM_PACKED_CLASS}):
            for piece in self._open.pop(size_class):
                yield from self._pour(piece)
        if self._open:
            yield PackedSequence(
                STREAM_PACKED_CLASS, self._open.pop(STREAM_PACKED_CLASS)
            )

    def _next_length(self, remaining: int) -> int:
        length = min(remaining, self._capacity)
        size_class = self._capacity // length
        if size_class > self._classes or length >= self._min_fill * (
            self._capacity // size_class
        ):
            return length
        return self._capacity // (size_class + 1)

    def _pour(self, remainder: Piece) -> Iterator[PackedSequence]:
        while len(remainder.ids):
            piece, remainder = remainder.cut(self._room)
            self._open[STREAM_PACKED_CLASS].append(piece)
            self._room -= len(piece.ids)
            if not self._room:
                self._room = self._capacity
                yield PackedSequence(
                    STREAM_PACKED_CLASS, self._open.pop(STREAM_PACKED_CLASS)
                )


def _pack_partition(
    batches: Batches, definition: Broadcast, end_id: int, new_packer: partial
) -> Batches:
    packer = new_packer()
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        ids = encoder(definition.value).encode(batch["text"], end_id)
        completed = (
            packer.add(doc_id, ids[row])
            for row, doc_id in enumerate(batch["doc_id"].to_pylist())
        )
        yield _to_record_batch(chain.from_iterable(completed), sequence_ids)
    yield _to_record_batch(packer.finish(), sequence_ids)


def _to_record_batch(
    sequences: Iterable[PackedSequence], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = [
        (
            piece.doc_id,
            piece.start,
            len(piece.ids),
            piece.doc_tokens,
            sequence_id,
            offset,
            size_class,
            piece.ids.tobytes(),
        )
        for (size_class, pieces), sequence_id in zip(sequences, sequence_ids)
        for piece, offset in zip(
            pieces, accumulate((len(piece.ids) for piece in pieces), initial=0)
        )
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_SCHEMA)))
