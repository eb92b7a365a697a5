import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shopmood.llm import queries
from shopmood.llm.pieces import Vocabulary, decode_pieces, sample_pieces
from shopmood.sources.storage import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_vocabulary_path,
)
from tests.support import read_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def model():
    return get_vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(model):
    return Vocabulary(Path(model).read_bytes())


@pytest.fixture(scope="module")
def processor(model):
    return SentencePieceProcessor(model_file=model)


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_samples_follow_the_enumerated_distribution(pieces, alpha):
    piece_to_id = {piece: id_ for id_, piece in pieces.spellings.items()}
    num_samples = 60_000

    def enumerate_segmentations(data):
        prefixes = [
            data[:length]
            for length in range(1, len(data) + 1)
            if data[:length] in piece_to_id
        ]
        return (
            [
                (piece_to_id[prefix], *tail)
                for prefix in prefixes
                for tail in enumerate_segmentations(data[len(prefix) :])
            ]
            if data
            else [()]
        )

    weights = {
        path: math.exp(alpha * pieces.log_probabilities[list(path)].sum())
        for path in enumerate_segmentations(" thé in".encode())
    }
    sampled = pieces.sample(
        pa.array(["thé in"] * num_samples),
        np.arange(num_samples, dtype=np.uint64),
        alpha,
    )
    observed = Counter(map(tuple, sampled.to_lists().to_pylist()))
    assert len(weights) > 10 and observed.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) < 5 * math.sqrt(expected) + 2


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:-1]), min_size=1, max_size=4)
)
def test_sampling_round_trips_and_is_independent_of_batch(pieces, processor, texts):
    keys = np.arange(len(texts), dtype=np.uint64)
    ids = pieces.sample(pa.array(texts), keys, 0.1)
    assert [data.decode() for data in pieces.decode(ids).to_pylist()] == texts
    assert [processor.decode(ids[row].tolist()) for row in range(len(texts))] == texts
    assert (
        pieces.sample(pa.array(texts[-1:]), keys[-1:], 0.1).values.tolist()
        == ids[len(texts) - 1].tolist()
    )


@pytest.mark.parametrize("alpha", [0.0, 0.5])
def test_long_word_segmentation_is_independent_of_shared_step_limit(
    pieces, monkeypatch, alpha
):
    rng = random.Random(3)
    long_words = [
        "a" * 9000,
        "".join(rng.choices("aeinrst", k=6000)),
        "".join(rng.choices("аеност", k=5000)),
        "a" * 4096,
    ]
    texts = pa.array(
        [
            *long_words,
            "a short one",
            f"{long_words[1]} between {long_words[1]}",
            "a" * 4095,
        ]
    )
    keys = np.arange(len(texts), dtype=np.uint64)
    ids = pieces.sample(texts, keys, alpha)
    assert pieces.decode(ids) == texts.cast(pa.binary())
    monkeypatch.setattr("shopmood.llm.pieces._SHARED_STEPS", 10**6)
    assert ids.to_lists() == pieces.sample(texts, keys, alpha).to_lists()


def test_rows_are_seeded_by_key_not_by_partition(spark, model):
    def collect_samples(num_partitions, seed):
        return collect_sorted_tuples(
            sample_pieces(
                documents(spark, make_edge_case_rows(), num_partitions),
                model,
                seed=seed,
            )
        )

    baseline = collect_samples(1, 0)
    assert baseline == collect_samples(4, 0) != collect_samples(1, 1)
    assert len(baseline) == len(make_edge_case_rows()) and all(
        lossless for _, _, lossless in baseline
    )
    assert [ids for doc_id, ids, _ in baseline if doc_id in (0, 1)] == [[], []]
    assert sample_pieces(documents(spark, []), model).collect() == []


def test_query_output_decodes_to_original_documents(spark, sample_dir, model):
    decoded_df = queries.sampled_pieces(spark, sample_dir).select(
        "doc_id", decode_pieces("piece_ids", model)
    )
    assert dict(decoded_df.collect()) == {
        row["doc_id"]: row["text"] or "" for row in read_rows(sample_dir, "documents")
    }


def test_decode_handles_sentencepiece_output_and_invalid_ids(spark, model, processor):
    ids = processor.encode("Hello  world")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    id_lists = [[processor.bos_id(), *ids, None, -1, 10**6], None, [], [lead_byte_id]]
    decoded_df = create_small_df(
        spark, [(id_list,) for id_list in id_lists], "ids array<int>"
    ).select(decode_pieces("ids", model))
    assert [text for (text,) in decoded_df.collect()] == [
        "Hello  world",
        "",
        "",
        "\ufffd",
    ]
