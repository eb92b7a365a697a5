"""Exact deduplication by a tree merge of sorted digest runs, using only the DataFrame API.

Each input partition produces a sorted run of digests, each with its best document so far and a count. The runs form a
binomial tree. Each round drops the lowest digit of the run numbers, then shuffles and merges runs with the same number,
until one remains. Merged runs are partitioned by digest across all tasks, so the root has the same parallelism as the
leaves, and a text with a billion duplicates takes only one row per run.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from shopmood.llm.tables import deduplicate_by_keys, select_keyed_texts
from shopmood.sources.storage import materialize

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
FAN_IN = 8

# Guard against digest collisions: the byte length and an independent second hash must also match.
_FINGERPRINT_COLUMNS = ["digest", "bytes", "witness"]


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace, and select one per group.

    The longest original text is kept, with ties broken by smallest id; among identical rows, only one is kept. Null,
    empty and blank texts are all equal. Null ids sort last, and different texts that share an id are separate
    documents. Texts are never truncated, other columns are ignored, and empty input returns no rows. ``fan_in`` is the
    number of runs merged at a time.

    Returns for each row ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``, the SHA-256 of the text
    without whitespace.
    """
    fingerprints = materialize(
        _compute_fingerprints(select_keyed_texts(docs, id_column, text_column))
    )
    # Materializing the root gives the join its own exchange, which lets Spark split partitions skewed by a hot digest.
    root = materialize(merge_runs(fingerprints, fan_in))
    return fingerprints.join(root, _FINGERPRINT_COLUMNS).select(
        "claim.key.doc_id",
        col("best.key.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.row") == col("best.row")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept, with all their columns."""
    fingerprints = materialize(
        _compute_fingerprints(select_keyed_texts(docs, id_column, text_column))
    )
    retained_keys = merge_runs(fingerprints, FAN_IN).select("best.key")
    return deduplicate_by_keys(
        docs, fingerprints.select("claim.key"), retained_keys, id_column, text_column
    )


def merge_runs(fingerprints: DataFrame, fan_in: int) -> DataFrame:
    """Tree-merge numbered runs into one row per text, with its top-ranked document (``best``) and ``group_size``."""
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs")
    max_run = fingerprints.agg(F.max("run")).first()[0] or 0
    runs = fingerprints.select(
        "run",
        *_FINGERPRINT_COLUMNS,
        col("claim").alias("best"),
        lit(1).alias("group_size"),
    )
    while True:
        # min over a struct uses a sort aggregate: each map task emits a sorted run, and the reducer merges them.
        parents = runs.groupBy(
            expr(f"run div {fan_in}").alias("run"), *_FINGERPRINT_COLUMNS
        )
        runs = parents.agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )
        max_run //= fan_in
        if not max_run:
            return runs.drop("run")


def _compute_fingerprints(texts: DataFrame) -> DataFrame:
    normalized = texts.select(
        "key", length("text").alias("length"), _remove_whitespace("text").alias("bare")
    )
    # The row with the smallest sort key is kept.
    sort_key = struct(
        (-col("length")).alias("shortness"),
        "key",
        monotonically_increasing_id().alias("row"),
    )
    return normalized.select(
        spark_partition_id().alias("run"),
        unhex(sha2("bare", 256)).alias("digest"),
        octet_length("bare").alias("bytes"),
        xxhash64("bare").alias("witness"),
        sort_key.alias("claim"),
    )


def _remove_whitespace(text_column: str) -> Column:
    # Literal replacement works directly on UTF-8 bytes, whereas a regex would have to decode them first.
    return reduce(
        lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, col(text_column)
    )
