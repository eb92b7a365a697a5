"""Compute sample weights for labelled examples so that near-duplicate texts are not overrepresented."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from shopmood.llm.jaccard.shingles import hash_shingles
from shopmood.llm.ragged import Ragged, splitmix64
from shopmood.llm.tasks import apply_arrow_udf

# MinHash LSH parameters. Two texts are linked if any band matches. The probability is 1 for identical shingles, 0.95
# at a Jaccard similarity of 0.8, and 0.001 at 0.3.
SHINGLE_WORDS, BANDS, HASHES_PER_BAND = 3, 16, 8

# Sample weights are multiples of this step, so their sums are exact regardless of Spark's aggregation order.
_SHARE_STEP = 2.0**-24


def with_duplicate_clusters(examples: DataFrame) -> DataFrame:
    """Add a near-duplicate cluster id (``family``) and a sample weight (``share``) without dropping any rows.

    ``examples`` must be materialized and have ``doc_id``, a distinct ``text`` and ``toxic``. A cluster is a connected
    component of near-duplicates with the same label, and its members have equal weights that sum to 1. Only the id,
    label and `BANDS` + 1 hashes of each example are collected to the driver.
    """
    hashed_df = examples.withColumn("text_hash", xxhash64("text"))
    join_keys = ["doc_id", "text_hash"]
    sketches = hashed_df.select(
        *join_keys,
        "toxic",
        apply_arrow_udf(_compute_lsh_bands, "array<long>", col("text")).alias("bands")
    ).toArrow()
    sketches = sketches.sort_by([(name, "ascending") for name in join_keys])
    bands = sketches["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    cluster_ids = _find_connected_components(
        bands ^ sketches["toxic"].to_numpy()[:, None]
    )
    sample_weights = (
        np.ceil(1 / np.bincount(cluster_ids)[cluster_ids] / _SHARE_STEP) * _SHARE_STEP
    )
    assignments = pa.table(
        {
            **{name: sketches[name] for name in join_keys},
            "family": cluster_ids,
            "share": sample_weights,
        }
    )
    return hashed_df.join(
        broadcast(examples.sparkSession.createDataFrame(assignments)), join_keys
    ).drop("text_hash")


def _compute_lsh_bands(texts: pa.Array) -> pa.Array:
    shingles = hash_shingles(texts, SHINGLE_WORDS)
    non_empty_rows = np.flatnonzero(shingles.lengths)
    multipliers = splitmix64(
        np.arange(1, BANDS * HASHES_PER_BAND + 1, dtype=np.uint64)
    ) | np.uint64(1)
    bands = np.zeros((len(texts), BANDS), np.uint64)
    for i, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(
            shingles.values * multiplier, shingles.offsets[non_empty_rows]
        )
        bands[non_empty_rows, i % BANDS] = splitmix64(
            bands[non_empty_rows, i % BANDS] ^ min_hashes
        )
    return Ragged.from_lengths(
        bands.view(np.int64).ravel(), np.full(len(texts), BANDS)
    ).to_lists()


def _find_connected_components(bands: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's component, using union-find to link rows that match in any band."""
    parents = list(range(len(bands)))

    def find_root(row: int) -> int:
        while parents[row] != row:
            parents[row] = parents[parents[row]]
            row = parents[row]
        return row

    for band in bands.T:
        _, first_rows, bucket_ids = np.unique(
            band, return_index=True, return_inverse=True
        )
        for row in np.flatnonzero(first_rows[bucket_ids] != np.arange(len(band))):
            lower_root, higher_root = sorted(
                (find_root(row), find_root(first_rows[bucket_ids[row]]))
            )
            parents[higher_root] = lower_root
    return np.array([find_root(row) for row in range(len(parents))], np.int64)
