import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmood.llm import queries
from shopmood.llm.packing import (
    STREAM_PACKED_CLASS,
    HarmonicPacker,
    assemble_sequences,
    pack_documents,
)
from shopmood.sources.storage import create_small_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    get_vocabulary_path,
)
from tests.support import read_rows, collect_sorted_tuples


def pack_lengths(lengths, *packer_args):
    packer = HarmonicPacker(*packer_args)
    completed = [
        sequence
        for doc_id, length in enumerate(lengths)
        for sequence in packer.add(doc_id, np.arange(length))
    ]
    return [*completed, *packer.finish()]


def get_sequence_lengths(sequences):
    return [
        (size_class, [len(piece.ids) for piece in pieces])
        for size_class, pieces in sequences
    ]


def test_basic_harmonic_packing_matches_hand_computed_classes():
    sequences = pack_lengths([7, 5, 4, 6, 4, 4, 13], 12, 3, 0.0)
    assert get_sequence_lengths(sequences) == [
        (1, [7]),
        (2, [5, 6]),
        (3, [4, 4, 4]),
        (1, [12]),
        (STREAM_PACKED_CLASS, [1]),
    ]


def test_piece_below_min_fill_is_split_for_next_size_class():
    assert get_sequence_lengths(pack_lengths([7, 10], 12, 3, 0.9)) == [
        (2, [6, 6]),
        (STREAM_PACKED_CLASS, [1, 4]),
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 300), max_size=60),
    st.integers(1, 128),
    st.integers(1, 12),
    st.floats(0, 1),
)
def test_every_token_is_packed_once_and_sequences_meet_min_fill(
    lengths, capacity, num_classes, min_fill
):
    sequences = pack_lengths(lengths, capacity, num_classes, min_fill)
    packed = sorted(
        (piece.doc_id, id_)
        for _, pieces in sequences
        for piece in pieces
        for id_ in piece.ids
    )
    assert packed == [
        (doc_id, id_) for doc_id, length in enumerate(lengths) for id_ in range(length)
    ]
    for i, (size_class, sizes) in enumerate(get_sequence_lengths(sequences), 1):
        assert sum(sizes) <= capacity and (
            i == len(sequences) or sum(sizes) + len(sizes) >= min_fill * capacity
        )
        assert (
            size_class == STREAM_PACKED_CLASS
            or [capacity // size for size in sizes] == [size_class] * size_class
        )


def test_query_covers_documents_and_sequences_without_gaps(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    ids_by_doc = dict(
        zip(
            texts,
            reference_token_ids(
                get_vocabulary_path("word_bpe_49k.json"), texts.values(), 1
            ),
            strict=True,
        )
    )
    pieces = queries.packing(spark, sample_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.97 * 2048 * len(sequence_lengths)


def test_packs_edge_case_rows_across_partitions(spark):
    path = get_vocabulary_path("word_bpe_49k.json")
    rows = make_edge_case_rows()
    pieces = pack_documents(documents(spark, rows), path, 1, capacity=64).collect()
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in pieces:
        actual[piece.doc_id].update(
            enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        )
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(path, [text for _, text in rows], 1), strict=True
    ):
        expected[doc_id].update(enumerate(ids))
    assert actual == expected
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert pack_documents(documents(spark, []), path, 1).collect() == []


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    def to_bytes(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [
        (1, 2, 1, to_bytes(7)),
        (1, 0, 2, to_bytes(5, 6)),
        (2, 0, 4, to_bytes(1, 2, 3, 4)),
    ]
    pieces_df = create_small_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences_df = assemble_sequences(pieces_df, pad_id=9, capacity=6)
    assert collect_sorted_tuples(sequences_df) == [
        (1, 3, [0, 2], to_bytes(5, 6, 7, 9, 9, 9)),
        (2, 4, [0], to_bytes(1, 2, 3, 4)),
    ]
