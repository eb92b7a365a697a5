"""Evaluate every filter on every document, even if an earlier filter would have removed it."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    size,
    xxhash64,
    zeroifnull,
)

from shopmood.llm.audit.repeats import (
    COUNTERS_PER_TEXT,
    HASHES_PER_PASS,
    first_ids,
    find_duplicate_candidates,
    source_file_id,
)
from shopmood.llm.tables import stored_steps, text_or_empty
from shopmood.session import write_with_counts
from shopmood.sources.storage import materialize

# Sentinel for the duplicate filter: a document fails if one with a smaller id has identical text.
REPEATED = "repeated"

# A predicate that is true when a text (never null) fails the filter, or the `REPEATED` sentinel.
Filter = Callable[[Column], Column] | str


def has_few_words(text: Column, least: int = 100) -> Column:
    return size(_extract_words(text)) < least


def has_few_distinct_words(text: Column, least_percent: int = 80) -> Column:
    return 100 * size(array_distinct(_extract_words(text))).cast(
        "long"
    ) < least_percent * size(_extract_words(text)).cast("long")


def has_many_capitals(text: Column, most_percent: int = 10) -> Column:
    uppercase_count = octet_length(text) - octet_length(
        regexp_replace(text, "[A-Z]+", "")
    )
    return 100 * uppercase_count.cast("long") > most_percent * length(text).cast("long")


def has_markup_symbol(text: Column, symbols: str = "#$%&*|") -> Column:
    return reduce(lambda acc, symbol: acc | text.contains(symbol), symbols, lit(False))


QUALITY_FILTERS: Mapping[str, Filter] = {
    "A": has_few_words,
    "B": has_few_distinct_words,
    "C": has_many_capitals,
    "D": has_markup_symbol,
    "E": REPEATED,
}


def flag_documents(
    docs: DataFrame,
    filters: Mapping[str, Filter] = QUALITY_FILTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "lang",
    counters_per_text: float = COUNTERS_PER_TEXT,
    wave_hashes: int = HASHES_PER_PASS,
) -> DataFrame:
    """Compute a ``mask`` for each document, with bit i set if it fails the i-th filter.

    A null text or part is treated as empty, and a null filter result counts as a pass. Duplicates are detected across
    all parts. Null ids sort last, and all rows tied for a text's smallest id pass. Texts are never truncated. Other
    columns are ignored, and empty input returns no rows. ``counters_per_text`` and ``wave_hashes`` only affect how many
    texts are shuffled, not the result.

    Returns ``doc_id``, ``part`` and ``mask`` for each row.
    """
    if not 0 < len(filters) < 64:
        raise ValueError("A mask has room for 1 to 63 filters")
    text = text_or_empty(text_column)
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(col(part_column).cast("string")).alias("part"),
        source_file_id(docs).alias("file"),
        xxhash64(text).alias("hash"),
        text.alias("text"),
    )
    row_mask = _build_failure_bitmask(
        [
            lit(False) if rule == REPEATED else rule(col("text"))
            for rule in filters.values()
        ]
    )
    if REPEATED not in filters.values():
        return texts.select("doc_id", "part", row_mask.alias("mask"))

    with stored_steps(docs.sparkSession) as keep:
        flagged, row_count, _ = write_with_counts(
            materialize, texts.withColumn("mask", row_mask).drop("text")
        )
        candidates = find_duplicate_candidates(
            flagged, row_count, keep, counters_per_text
        )
        min_ids = materialize(first_ids(texts, candidates, keep, wave_hashes))
    is_duplicate = expr(
        "size(first_ids) > 0 AND array_contains(first_ids, doc_id) IS NOT TRUE"
    )
    duplicate_mask = _build_failure_bitmask(
        [is_duplicate if rule == REPEATED else lit(False) for rule in filters.values()]
    )
    # Both sides are materialized, so Spark can split partitions skewed by a heavily duplicated text.
    return flagged.join(min_ids, "hash", "left").select(
        "doc_id", "part", (col("mask") + duplicate_mask).alias("mask")
    )


def _build_failure_bitmask(failures: list[Column]) -> Column:
    return reduce(
        add,
        (
            shiftleft(zeroifnull(failed.cast("long")), bit)
            for bit, failed in enumerate(failures)
        ),
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
