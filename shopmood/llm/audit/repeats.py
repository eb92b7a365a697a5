"""Find the first document in each group of identical texts, shuffling only the texts of duplicate candidates.

A counting Bloom filter is built from each text's ``hash``. Each text increments a few counters within one block of 64.
Tasks build partial sketches and Spark sums them by counter, so the sketch scales with the corpus and stays distributed.
A text with any counter below two is guaranteed to be unique. Only the remaining texts are reread and compared in full,
which also eliminates the sketch's false positives.
"""

import math
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from shopmood.operators.columns import union_by_name
from shopmood.session import write_with_counts, run_concurrently
from shopmood.sources.storage import Materializer

# Gives a false positive rate of about 0.2%. Only non-zero counters are stored.
COUNTERS_PER_TEXT, PROBES = 32, 3

# Maximum number of hashes per broadcast (32 MB).
HASHES_PER_PASS = 4_000_000

_BLOCK_BITS = 6


def source_file_id(docs: DataFrame) -> Column:
    """Return a hash of each row's source file path, usable for file pruning, or 0 if the input is not file-based."""
    try:
        return xxhash64(docs.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return lit(0).cast("long")


def find_duplicate_candidates(
    hashed: DataFrame,
    row_count: int,
    keep: Materializer,
    counters_per_text: float = COUNTERS_PER_TEXT,
) -> DataFrame:
    """Return rows whose ``hash`` is not proven unique by a sketch of ``row_count * counters_per_text`` counters."""
    num_blocks = max(1, math.ceil(row_count * counters_per_text / 2**_BLOCK_BITS))
    slots = [
        f"int(shiftrightunsigned(hash, {probe * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1})"
        for probe in range(PROBES)
    ]
    with_block = hashed.withColumn(
        "block", shiftrightunsigned("hash", PROBES * _BLOCK_BITS) % num_blocks
    )
    hits = with_block.select(
        "block", explode(array_distinct(array(*map(expr, slots)))).alias("slot")
    )
    collisions = hits.groupBy("block", "slot").count().filter("count > 1")
    sketch = keep(
        collisions.groupBy("block").agg(expr("bit_or(shiftleft(1L, slot)) AS crowded"))
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (expr(f"shiftleft(1L, {slot})") for slot in slots),
    )
    return (
        with_block.join(sketch, "block")
        .filter(mask.bitwiseAND(col("crowded")) == mask)
        .select(*hashed.columns)
    )


def first_ids(
    texts: DataFrame,
    candidates: DataFrame,
    keep: Materializer,
    wave_hashes: int = HASHES_PER_PASS,
) -> DataFrame:
    """For each candidate ``hash``, collect the smallest ``doc_id`` of each distinct text into ``first_ids``.

    Both inputs hold each row's `source_file_id` in ``file``. Candidates are selected during the scan by a broadcast
    semi join on their hashes. If there are too many for one broadcast, files are split into batches that each broadcast
    only their own hashes, so every file is still read once. An oversized batch falls back to a shuffle join.
    """
    file_hashes, size, _ = write_with_counts(
        keep, candidates.select("file", "hash").distinct()
    )
    batch_key = pmod(
        "file", lit(1 if size <= wave_hashes else math.ceil(2 * size / wave_hashes))
    )
    batch_sizes = (
        {0: size}
        if size <= wave_hashes
        else dict(file_hashes.groupBy(batch_key).count().collect())
    )

    def select_batch(batch_id: int) -> DataFrame:
        hashes = file_hashes.filter(batch_key == batch_id).select("hash")
        lookup = broadcast(hashes) if batch_sizes[batch_id] <= wave_hashes else hashes
        return (
            texts.filter(batch_key == batch_id)
            .join(lookup, "hash", "left_semi")
            .select("hash", "text", "doc_id")
        )

    batches = {batch_id: select_batch(batch_id) for batch_id in batch_sizes}
    if len(batches) > 1:
        # Materializing a batch releases its broadcast.
        batches = run_concurrently(
            texts.sparkSession,
            {batch_id: partial(keep, df) for batch_id, df in batches.items()},
        )
    min_ids = (
        union_by_name(batches.values())
        .groupBy("hash", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return min_ids.groupBy("hash").agg(collect_list("doc_id").alias("first_ids"))
