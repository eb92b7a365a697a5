"""Hash-bucket a growing table by key so that selective lookups read only a few files.

Each write chooses a power-of-two bucket count based on its row count, and n buckets get the IDs n to 2n - 1. Writes of
any size can therefore share one table, and a key maps to exactly one bucket per bucket count.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from shopmood.operators.joins import find_hot_keys, is_hot_key
from shopmood.sources.storage import list_names, touch

BUCKET = "bucket"

# Target rows per bucket, overridable in the session config. It never affects results and may change between runs.
BUCKET_ROWS = 100_000
BUCKET_ROWS_SETTING = "spark.shopmood.bucketRows"
FEWEST_BUCKETS, MOST_BUCKETS = 8, 65_536


def compute_bucket_count(spark: SparkSession, rows: int) -> int:
    target_count = math.ceil(
        rows / int(spark.conf.get(BUCKET_ROWS_SETTING, str(BUCKET_ROWS)))
    )
    return min(1 << (max(target_count, FEWEST_BUCKETS) - 1).bit_length(), MOST_BUCKETS)


def get_bucket_id(key: str, count: int) -> Column:
    return (count + pmod(xxhash64(key), lit(count))).cast("int")


def in_buckets(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Add the ``bucket`` column and rebalance on it to write one file per bucket. Spark splits skewed buckets."""
    return rows.withColumn(BUCKET, get_bucket_id(key, count)).hint("rebalance", BUCKET)


def distinct_in_buckets(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Like `in_buckets`, but deduplicate in the same shuffle. Each task gets two buckets regardless of table size.

    Rows with a hot key are instead distributed across all tasks to avoid skew.
    """
    hot_keys = find_hot_keys({key: rows.select(key)})[key]
    rows = rows.withColumn(BUCKET, get_bucket_id(key, count))
    is_hot = is_hot_key(key, hot_keys)
    unskewed_df = rows.filter(~is_hot).repartitionById(count // 2, BUCKET).distinct()
    return (
        unskewed_df.union(rows.filter(is_hot).distinct()) if hot_keys else unskewed_df
    )


def collect_bucket_ids(keys_df: DataFrame, key: str, count: int) -> set[int]:
    return {
        bucket_id
        for (bucket_id,) in keys_df.select(get_bucket_id(key, count))
        .distinct()
        .collect()
    }


class BucketCountRegistry:
    """Tracks the bucket counts used by writes to the tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/buckets"

    def count_for(self, rows: int) -> int:
        """Compute and register the bucket count for a write of ``rows`` rows."""
        count = compute_bucket_count(self._spark, rows)
        if count not in self._counts():
            touch(self._spark, f"{self._folder}/{count}")
        return count

    def holding(self, df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
        """Prune a table bucketed by ``key`` to the buckets that may contain the keys in ``keys_df``."""
        counts = self._counts()
        bucket_ids = {
            count + bucket % count
            for bucket in collect_bucket_ids(keys_df, key, max(counts))
            for count in counts
        }
        return df.filter(
            f"{BUCKET} IN ({', '.join(map(str, bucket_ids))})"
            if bucket_ids
            else "false"
        )

    def _counts(self) -> list[int]:
        return list(map(int, list_names(self._spark, self._folder)))
