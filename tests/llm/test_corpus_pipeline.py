"""The corpus here, with its insults and its address, is made up for the test."""

import numpy as np
from pyspark.sql.functions import length

import corpus_pipeline
from shopmood.llm.tables import read_table
from shopmood.sources.storage import create_small_df
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    generate_text,
    get_vocabulary_path,
)


def write_corpus(spark, folder, rows):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    base_text = generate_text(1, 300)
    long_text = generate_text(2, 30_000)
    rows = [
        *[
            (1, base_text),
            (2, f"{base_text}  "),
            (3, f"{base_text} and one more"),
            (4, "I will hurt you, you utter moron"),
        ],
        *[
            (5, "Write to someone@example.com today"),
            (6, long_text),
            (6, long_text),
            (7, None),
            (8, ""),
            (None, "nameless"),
        ],
    ]
    docs = write_corpus(spark, tmp_path, rows)
    segments = (
        corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/out")
        .orderBy("start")
        .collect()
    )

    stage_dfs = [
        read_table(spark, f"{tmp_path}/out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    rows_by_stage = [df.orderBy("doc_id").collect() for df in stage_dfs]
    expected_ids = [
        [None, 1, 2, 3, 5, 6, 6, 7, 8],
        [None, 2, 3, 5, 6, 7],
        [None, 2, 5, 6, 7],
        [None, 2, 5, 6, 7],
    ]
    assert [
        [row.doc_id for row in stage_rows] for stage_rows in rows_by_stage
    ] == expected_ids
    expected_texts = [
        "nameless",
        f"{base_text}  ",
        "Write to [EMAIL] today",
        long_text,
        None,
    ]
    assert [(row.text, row.n_chars) for row in rows_by_stage[-1]] == [
        (text, text and len(text)) for text in expected_texts
    ]
    packed = [
        b"".join(segment.ids for segment in segments if segment.doc_id == doc_id)
        for doc_id in expected_ids[-1]
    ]
    expected_tokens = reference_token_ids(
        get_vocabulary_path("word_bpe_49k.json"), expected_texts, 1
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == expected_tokens


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
