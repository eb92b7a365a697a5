import hashlib
import re
from collections import Counter

import pytest

from shopmood.llm import queries, statements
from shopmood.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from shopmood.sources.storage import materialize, create_small_df
from tests.llm.corpus import documents, make_edge_case_rows, run_reference_sql
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_dedup(spark, sample_dir),
        run_reference_sql(sample_dir, statements.EXACT_DEDUP_SQL),
    )


@pytest.mark.parametrize("fan_in", [2, 8])
def test_keeps_longest_text_then_smallest_id_for_any_fan_in(spark, fan_in):
    hot_key_rows = [(100 + i, "hot text") for i in range(60)]
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\tb"),
        (4, "AB"),
        (5, "a\xa0b"),
        (6, None),
        (7, " \n"),
        (8, ""),
        *hot_key_rows,
    ]
    rows_by_id = {
        row.doc_id: row
        for row in find_exact_duplicates(
            documents(spark, rows, 7), fan_in=fan_in
        ).collect()
    }
    expected = {
        1: (2, 3),
        2: (2, 3),
        3: (2, 3),
        4: (4, 1),
        5: (5, 1),
        6: (7, 3),
        7: (7, 3),
        8: (7, 3),
    }
    expected |= {doc_id: (100, 60) for doc_id, _ in hot_key_rows}
    assert {
        doc_id: (row.keep_id, row.group_size) for doc_id, row in rows_by_id.items()
    } == expected
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept} == {
        2,
        4,
        5,
        7,
        100,
    }
    assert rows_by_id[3].digest == hashlib.sha256(b"ab").digest()


def test_sort_based_merge_shuffles_once_per_round_and_handles_hash_collisions(spark):
    rows = [(run, b"same", 4, run % 2, (0, run, run)) for run in range(8)]
    schema = "run int, digest binary, bytes int, witness long, claim struct<shortness:int,doc_id:long,row:long>"
    merged = merge_runs(create_small_df(spark, rows, schema), fan_in=2)
    plan = get_physical_plan(merged)
    assert (
        plan.count("Arguments: hashpartitioning") == 3 and "HashAggregate" not in plan
    )
    assert collect_sorted_tuples(merged.select("best.doc_id", "group_size")) == [
        (0, 4),
        (1, 4),
    ]


def test_dedup_preserves_columns_and_removes_duplicate_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated) == collect_sorted_tuples(
        documents(spark, set(make_edge_case_rows()[2:]))
    )


def test_keeps_one_row_per_text_with_null_and_duplicate_ids(spark):
    expected_rows = [
        (1, "a"),
        *((2, f"own {i}") for i in range(5)),
        (None, "alone"),
        (None, "l o n g e r"),
    ]
    duplicate_rows = [(2, "a"), (None, "a"), (None, "alone"), (3, "longer")]
    docs = documents(spark, expected_rows + duplicate_rows)
    assert collect_sorted_tuples(drop_exact_duplicates(docs)) == collect_sorted_tuples(
        documents(spark, expected_rows)
    )
    dropped = (
        find_exact_duplicates(docs)
        .filter("NOT kept")
        .select("doc_id", "keep_id", "group_size")
    )
    assert collect_sorted_tuples(dropped) == [
        (2, 1, 3),
        (3, None, 2),
        (None, 1, 3),
        (None, None, 2),
    ]


def test_empty_table(spark):
    assert (
        drop_exact_duplicates(documents(spark, [])).collect()
        == find_exact_duplicates(documents(spark, [])).collect()
        == []
    )


def test_duplicate_groups_match_python_reference(spark):
    texts = [text for _, text in make_edge_case_rows()]
    rows = list(
        enumerate(
            [*texts, *(f"\t{text}".replace(" ", "\r\n") for text in texts), *texts]
        )
    )
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(b"".join((text or "").encode().split()), []).append(
            (-len(text or ""), doc_id)
        )
    expected = [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(normalized_text).digest(),
        )
        for normalized_text, group in groups.items()
        for _, doc_id in group
    ]
    assert Counter(
        collect_sorted_tuples(find_exact_duplicates(documents(spark, rows)))
    ) == Counter(expected)


def test_dedup_shuffles_each_text_at_most_once(spark):
    def count_text_shuffles():
        exchange_inputs = re.findall(
            r"\) Exchange\nInput .*", get_physical_plan(deduplicated.select("*"))
        )
        return sum(
            bool(re.search(r"(\brow|text)#", columns)) for columns in exchange_inputs
        )

    deduplicated = drop_exact_duplicates(
        materialize(documents(spark, [(i, f"text {i % 30}") for i in range(40)]))
    )
    assert count_text_shuffles() == 0
    with session_settings(spark, LARGE_SCALE_CONF):
        assert count_text_shuffles() == 1 and deduplicated.count() == 30
