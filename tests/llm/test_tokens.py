import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from shopmood.llm import queries, tokenizing
from shopmood.llm.token_files import open_shard, read_token_files, write_token_files
from shopmood.llm.tokenizing import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    get_vocabulary_path,
)
from tests.support import read_rows, collect_sorted_tuples

FRAGMENTS = [
    *"ab Z9'.,!\n\t\r\x1c\x85\xa0\xad\u3000\u0301ÉßÿİΣ×漢😀",
    "  ",
    "'s",
    " the",
    "</w>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(request.param))
    return Encoder(tokenizer.to_str().encode()), tokenizer


def assert_matches_reference_tokenizer(encoder, tokenizer, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encoder.encode(pa.array(texts), 7).to_lists().to_pylist() == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both, texts):
    assert both[0].by_word
    assert_matches_reference_tokenizer(*both, texts)


@pytest.mark.parametrize(
    "marker", ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
)
def test_special_tokens_match_reference_tokenizer_in_any_position(both, marker):
    templates = [
        "{}",
        "a {} b",
        "a{}b",
        "{}{}",
        "it{}'s",
        "a  {}  b",
        "\n{}\n",
        "word. {}. {} {},",
        "é{}\u0301",
        "<{}>",
    ]
    assert_matches_reference_tokenizer(
        *both, [template.replace("{}", marker) for template in templates * 2]
    )


@pytest.mark.parametrize(
    "token", [AddedToken("two words"), AddedToken("<mask>", rstrip=True)]
)
def test_added_tokens_spanning_word_boundaries(token):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.add_tokens([token])
    assert_matches_reference_tokenizer(
        Encoder(tokenizer.to_str().encode()), tokenizer, [f"say {token.content} again"]
    )


def test_word_cache_eviction_does_not_change_encoding(both, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    for seed in range(3):
        assert_matches_reference_tokenizer(*both, [generate_text(seed, 500)])


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str().encode())
    assert not encoder.by_word
    assert_matches_reference_tokenizer(encoder, tokenizer, EDGE_CASE_TEXTS[1:])


def test_query_reads_back_every_document(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    encoded = reference_token_ids(
        get_vocabulary_path("byte_bpe_50k.json"), [row["text"] for row in docs], 0
    )
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, start in zip(
            docs, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert collect_sorted_tuples(queries.token_files(spark, sample_dir)) == expected


@pytest.mark.parametrize(("end_id", "width"), [(0, 2), (70_000, 4)])
def test_token_files_are_flat_integer_arrays_sorted_by_doc_id(
    spark, tmp_path, end_id, width
):
    path = get_vocabulary_path("byte_bpe_50k.json")
    output_dir = tmp_path / "token files"
    manifest = write_token_files(
        documents(spark, make_edge_case_rows()), str(output_dir), path, end_id, shards=4
    ).collect()
    rows = sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is None, row[0], row[1] or "")
    )
    encoded = reference_token_ids(path, [text for _, text in rows], end_id)
    flat_ids = np.concatenate(
        [
            np.memmap(file, f"<u{width}", "r")
            for file in sorted(output_dir.glob("*.tokens"))
        ]
    )
    assert len(manifest) > 1 and flat_ids.tolist() == [
        id_ for ids in encoded for id_ in ids
    ]

    doc_ids, tokens = open_shard(str(output_dir), 0, width)
    assert (doc_ids[0], tokens[0].tolist()) == (rows[0][0], encoded[0])
    assert np.fromfile(output_dir / "shard-000000.offsets", "<u8")[:2].tolist() == [
        0,
        len(encoded[0]),
    ]
    loaded_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in loaded_rows] == [doc_id for doc_id, _ in rows]
    assert [
        flat_ids[row.start : row.start + row.n_tokens].tolist() for row in loaded_rows
    ] == encoded
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in loaded_rows] == encoded


@pytest.mark.parametrize("doc_id", [7, None])
def test_skewed_doc_id_is_distributed_across_shards_in_text_order(
    spark, tmp_path, doc_id
):
    path = get_vocabulary_path("byte_bpe_50k.json")
    texts = [generate_text(seed, 20) for seed in range(200)]
    docs = documents(spark, [(doc_id, text) for text in texts])
    manifest = write_token_files(docs, str(tmp_path), path, 0, shards=4).collect()
    assert max(shard.documents for shard in manifest) < 80
    loaded_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert {row.doc_id for row in loaded_rows} == {doc_id}
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in loaded_rows
    ] == reference_token_ids(path, sorted(texts), 0)


def test_empty_table_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    args = (
        documents(spark, []),
        tmp_path.as_uri(),
        get_vocabulary_path("byte_bpe_50k.json"),
        0,
    )
    write_token_files(*args)
    assert read_token_files(spark, tmp_path.as_uri()).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_detects_truncated_shard(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "some text")]),
        str(tmp_path),
        get_vocabulary_path("byte_bpe_50k.json"),
        0,
    )
    (shard,) = tmp_path.glob("*.tokens")
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(Exception, match="does not match the manifest"):
        read_token_files(spark, str(tmp_path)).collect()
