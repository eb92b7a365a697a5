import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lit, xxhash64

from shopmood.llm import queries
from shopmood.llm.audit import REPEATED, audit_orders, count_masks, flag_documents
from shopmood.llm.audit.repeats import (
    first_ids,
    find_duplicate_candidates,
    source_file_id,
)
from shopmood.llm.statements import FILTER_AUDIT_SQL
from shopmood.sources.storage import materialize, create_small_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples


def numbered_words(num_distinct, num_words):
    return " ".join(f"w{i % num_distinct}" for i in range(num_words))


# Synthetic texts on both sides of each filter's threshold, plus duplicates within and across languages.
BOUNDARY_TEXTS = [
    *(numbered_words(*sizes) for sizes in ((99, 99), (100, 100), (80, 100), (79, 100))),
    *("A" + "😀" * length for length in (8, 9)),
    *("É" * 9, "a A", "a\xa0a a\x0ba\x1ca", *"#$%&*|@"),
]
TEXTS = [
    *make_edge_case_rows(),
    *((100 + i, text) for i, text in enumerate(BOUNDARY_TEXTS)),
    *(
        (200 + i, generate_text(i % 25, 90 + i % 25) + "&" * (i % 7 == 0))
        for i in range(60)
    ),
    *((400 - i, "A HOT TEXT") for i in range(70)),
    (None, "said twice"),
    (None, "nameless"),
    (50, "one"),
]
ROWS = [
    (doc_id, text, ("en", "de", None, "", "en")[i % 5])
    for i, (doc_id, text) in enumerate(TEXTS)
]
LABELS = [
    (doc_id, (1, 0, None)[doc_id % 3], (0, 1)[doc_id % 4 == 0])
    for doc_id in range(0, 500, 2)
]
LABELS += [(202, 1, 1), (202, 1, 0), (None, 1, 1)]


def table(spark, rows):
    docs = create_small_df(
        spark, rows, "doc_id long, text string, lang string"
    ).repartition(4)
    return docs.withColumns(
        dict.fromkeys(
            [*CONFLICTING_COLUMN_NAMES, "mask", "hash", "file", "part", "toxic"],
            lit("extra"),
        )
    )


def run_audit(spark, rows, **options):
    labels_df = create_small_df(
        spark, LABELS, "doc_id long, quality int, toxic int"
    ).withColumn("mask", lit("extra"))
    audit_df = audit_orders(
        count_masks(flag_documents(table(spark, rows), **options), labels_df), "ABCDE"
    )
    return audit_df.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def get_failed_filters(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in ROWS
        if (other_text or "") == text and other_id is not None
    ]
    failures = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search("[#$%&*|]", text),
        any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
    )
    return {
        filter_name
        for filter_name, failed in zip("ABCDE", failures, strict=True)
        if failed
    }


def reference_audit():
    """Compute the expected audit by applying the filters sequentially in every possible order."""
    good_ids, toxic_ids = (
        {row[0] for row in LABELS if row[i] == 1} - {None} for i in (1, 2)
    )
    flagged = [
        (lang or "", doc_id, get_failed_filters(doc_id, text))
        for doc_id, text, lang in ROWS
    ]
    steps = []
    for part in {lang for lang, _, _ in flagged}:
        part_docs = [
            (doc_id, failed) for lang, doc_id, failed in flagged if lang == part
        ]
        for order in permutations("ABCDE"):
            remaining = part_docs
            for step, filter_name in enumerate(order, start=1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_name in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_name not in failed
                ]
                counts = {
                    "kept": len(remaining),
                    "removed": len(removed_ids),
                    "redundant": sum(filter_name in failed for _, failed in part_docs)
                    - len(removed_ids),
                    "unique_fails": sum(
                        failed == {filter_name} for _, failed in part_docs
                    ),
                    "good_lost": sum(doc_id in good_ids for doc_id in removed_ids),
                    "toxic_lost": sum(doc_id in toxic_ids for doc_id in removed_ids),
                }
                steps.append(
                    (
                        filter_name,
                        {
                            "part": part,
                            "filter_order": "".join(order),
                            "step": step,
                            **counts,
                        },
                    )
                )
    shapley = Counter()
    for filter_name, step in steps:
        shapley[step["part"], filter_name] += step["removed"]
    return [
        step | {"shapley": shapley[step["part"], filter_name]}
        for filter_name, step in steps
    ]


def test_audit_matches_sequential_filtering_in_every_order(spark):
    assert_same_rows(run_audit(spark, ROWS), reference_audit())


def test_audit_matches_reference_with_saturated_sketch_and_shuffle_joins(
    spark, as_if_large
):
    assert_same_rows(
        run_audit(spark, ROWS, counters_per_text=0.01, wave_hashes=5), reference_audit()
    )


def test_sketch_has_few_false_positives_and_no_false_negatives(spark):
    hashed_df = spark.range(21_000).selectExpr(
        "id % 20000 AS text", "xxhash64(id % 20000) AS hash"
    )
    candidate_counts = Counter(
        row.text
        for row in find_duplicate_candidates(hashed_df, 21_000, materialize).collect()
    )
    assert all(candidate_counts[text] == 2 for text in range(1000))
    assert len(candidate_counts) - 1000 < 100


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [(5, "x"), (3, "x"), (4, "y"), (9, "y")]
    texts_df = create_small_df(spark, rows, "doc_id long, text string").selectExpr(
        "*", "0L AS file", "1L AS hash"
    )
    assert sorted(first_ids(texts_df, texts_df, materialize).first().first_ids) == [
        3,
        4,
    ]


def test_large_candidate_set_is_batched_and_scans_each_file_once(
    spark, tmp_path, as_if_large
):
    spark.range(600, numPartitions=60).selectExpr(
        "id AS doc_id", "string(id % 250) AS text"
    ).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    batches = []
    texts_df = docs.select(
        "*", source_file_id(docs).alias("file"), xxhash64("text").alias("hash")
    )

    def record_and_materialize(df):
        batches.extend([df] * ("text" in df.columns))
        return materialize(df)

    def count_scanned_files(batch):
        scan = batch._jdf.queryExecution().sparkPlan().collectLeaves().head()
        return scan.selectedPartitions().totalNumberOfFiles()

    first_ids_df = first_ids(
        texts_df, texts_df, record_and_materialize, wave_hashes=400
    )
    assert sorted(row.first_ids for row in first_ids_df.collect()) == [
        [doc_id] for doc_id in range(250)
    ]
    assert len(batches) == 3 and sum(map(count_scanned_files, batches)) == 60
    assert not any(") Exchange" in get_physical_plan(batch) for batch in batches)


def test_custom_filters_and_orders_on_unioned_counts(spark):
    filters = {
        "copy": REPEATED,
        "short": lambda text: F.length(text) < 3,
        "unsure": lambda _: lit(None),
    }
    flags_df = flag_documents(
        table(spark, [(1, "ab", "en"), (2, "ab", "en"), (3, "long", "en")]), filters
    )
    counts_df = count_masks(
        flags_df, create_small_df(spark, [], "doc_id long, quality int, toxic int")
    )
    audit_df = audit_orders(
        counts_df.union(counts_df), list(filters), [["short", "copy"]]
    )
    assert collect_sorted_tuples(
        audit_df.select("step", "filter", "kept", "removed", "redundant", "shapley")
    ) == [
        (1, "short", 2, 4, 0, 2 * (6 + 3)),
        (2, "copy", 2, 0, 2, 2 * 3),
    ]
    with pytest.raises(ValueError, match="repeats a filter"):
        audit_orders(counts_df, list(filters), [["short", "short"]])


def test_empty_table_returns_no_rows(spark):
    assert run_audit(spark, []).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.filter_audit(spark, sample_dir),
        run_reference_sql(sample_dir, FILTER_AUDIT_SQL),
    )
