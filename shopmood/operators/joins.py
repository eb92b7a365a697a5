"""Equi-joins that handle data skew by salting hot keys."""

import math
import re
from collections.abc import Callable, Collection, Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from shopmood.functions.text import quoted
from shopmood.operators.columns import union_by_name
from shopmood.session import get_session_from_tables, get_shuffle_partitions

# Approximate minimum row count for a key to be worth salting. The session setting overrides the default.
HOT_KEY_ROWS = 25_000
HOT_KEY_ROWS_SETTING = "spark.shopmood.hotKeyRows"

# Maps each hot key value, cast to string, to its number of salt buckets. Null can also be a hot key.
SaltCounts = Mapping[str | None, int]

_SAMPLED_ROWS_PER_HOT_KEY = 50
# Salt budget multiplier for fan-out joins, where replicating rows is cheap relative to the output size.
_FANOUT_SAMPLING_FACTOR = 8
_LEFT_SLICE = "_left_slice"
_RIGHT_SLICE = "_right_slice"
_IS_MATCH = "_is_match"
# Salt value for all non-hot keys. Salts for hot keys start at 1.
_NO_SALT = 0


def find_hot_keys(
    key_dfs: Mapping[Hashable, DataFrame],
    normalize_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[Hashable, SaltCounts]:
    """Find the hot keys in each single-column DataFrame, after an optional ``normalize_keys`` step.

    A key is hot if it has at least `HOT_KEY_ROWS` rows and would fill a quarter of an average shuffle partition.
    A table therefore has at most four hot keys per partition, and its salt budget is split among them in proportion
    to their row counts. A small sample is enough because salting affects only load balancing, never query results.
    """
    threshold = _get_hot_key_threshold(get_session_from_tables(key_dfs))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sampled_df = union_by_name(
        df.sample(fraction, seed=0).selectExpr(
            f"{index} AS source", f"string({quoted(df.columns[0])}) AS key"
        )
        for index, df in enumerate(key_dfs.values())
    )
    if normalize_keys:
        sampled_df = normalize_keys(sampled_df)
    counts_df = sampled_df.groupingSets(
        [["source", "key"], ["source"]], "source", "key"
    ).agg(expr("grouping(key) = 1 AS is_total"), expr("count(*) AS rows"))
    salt_budget = _get_salt_budget(sampled_df)
    top_rows = (
        counts_df.filter(f"rows >= {threshold * fraction}")
        .orderBy(desc("rows"))
        .take(len(key_dfs) * (salt_budget + 1))
    )
    totals = {row.source: row.rows for row in top_rows if row.is_total}
    hot_key_rows = [
        row
        for row in top_rows
        if not row.is_total and row.rows * salt_budget >= totals.get(row.source, 0)
    ]
    return {
        name: _allocate_salts(
            {row.key: row.rows for row in hot_key_rows if row.source == index},
            salt_budget,
        )
        for index, name in enumerate(key_dfs)
    }


def find_high_fanout_keys(
    key_dfs: Mapping[Hashable, DataFrame],
    normalize_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[str, list[int]]:
    """Find the keys with the highest left-join fan-out across single-column DataFrames, with their row counts in each.

    A few hundred rows per table can fan out to millions, which sampling would miss, so all rows are counted. At most
    four keys per shuffle partition are returned; any other key produces less than a quarter of an average partition.
    """
    keys_df = union_by_name(
        df.selectExpr(f"{index} AS source", f"string({quoted(df.columns[0])}) AS key")
        for index, df in enumerate(key_dfs.values())
    )
    count_exprs = (
        expr(f"greatest(count_if(source = {index}), 1) AS rows{index}")
        for index in range(len(key_dfs))
    )
    counts_df = (
        (normalize_keys(keys_df) if normalize_keys else keys_df)
        .groupBy("key")
        .agg(*count_exprs)
    )
    fanout = expr(" * ".join(f"double({name})" for name in counts_df.columns[1:]))
    high_fanout_df = counts_df.filter(
        fanout >= _get_hot_key_threshold(counts_df.sparkSession)
    ).orderBy(fanout.desc())
    return {
        key: row_counts
        for key, *row_counts in high_fanout_df.take(_get_salt_budget(counts_df))
    }


def salted_fanout_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    row_counts: Mapping[str, tuple[int, int]],
    *hot_keys: SaltCounts,
) -> DataFrame:
    """Left-join using `salted_join`, additionally salting keys with high fan-out.

    ``row_counts`` holds each key's left and right row counts. A high fan-out key is salted on its larger side, in
    proportion to its output row count.
    """
    threshold = _get_hot_key_threshold(left_df.sparkSession)
    fanouts = {
        value: math.prod(counts)
        for value, counts in row_counts.items()
        if math.prod(counts) >= threshold
    }
    salt_counts = [
        {value: count for value, count in side.items() if value not in fanouts}
        for side in hot_keys
    ]
    for value, num_salts in _allocate_salts(
        fanouts, _FANOUT_SAMPLING_FACTOR * _get_salt_budget(left_df)
    ).items():
        max_rows = max(row_counts[value])
        salt_counts[row_counts[value].index(max_rows)][value] = min(
            num_salts, 2 ** (max_rows.bit_length() - 1)
        )
    return salted_join(
        left_df, right_df, join_key, "left", *salt_counts, pinned=bool(fanouts)
    )


def is_hot_key(key_col: str, hot_keys: Collection[str | None]) -> Column:
    """Return whether a row's key is in ``hot_keys``. The result is never null, so it is safe to negate."""
    key_str = col(quoted(key_col)).cast("string")
    is_match = key_str.isin(
        [value for value in hot_keys if value is not None]
    ).eqNullSafe(True)
    return is_match | key_str.isNull() if None in hot_keys else is_match


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    how: str = "inner",
    hot_left: SaltCounts | None = None,
    hot_right: SaltCounts | None = None,
    pinned: bool = False,
) -> DataFrame:
    """Run an inner or left join with salted hot keys, equivalent to ``left_df.join(right_df, join_key, how)``.

    Rows of a key that is hot on one side are split into salt buckets, and matching rows on the other side are
    replicated to every bucket. Salts are hash-based, so they are deterministic across task retries. Without hot keys
    this is a regular join. ``pinned`` repartitions explicitly so Spark does not coalesce small buckets into one task.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
    join_cols = [join_key]
    if hot_right:
        # Replicate only keys that have a match. The broadcast table has one row per salt, bounded by `find_hot_keys`.
        matched_keys_df = (
            right_df.filter(is_hot_key(join_key, hot_right)).select(join_key).distinct()
        )
        salts_df = matched_keys_df.withColumn(
            _RIGHT_SLICE, _explode_salts(join_key, hot_right)
        )
        left_df = left_df.join(broadcast(salts_df), join_key, "left").fillna(
            {_RIGHT_SLICE: _NO_SALT}
        )
        right_df = right_df.withColumns(
            {
                _RIGHT_SLICE: _assign_salt(right_df, join_key, hot_right),
                _IS_MATCH: lit(True),
            }
        )
        join_cols.append(_RIGHT_SLICE)
    if hot_left:
        left_df = left_df.withColumn(
            _LEFT_SLICE, _assign_salt(left_df, join_key, hot_left)
        )
        right_df = right_df.withColumn(_LEFT_SLICE, _explode_salts(join_key, hot_left))
        join_cols.append(_LEFT_SLICE)
    if pinned:
        left_df = left_df.repartition(get_shuffle_partitions(left_df), *join_cols)
    joined_df = left_df.join(right_df, join_cols, how)
    if hot_right:
        # Drop replicas whose salt bucket is empty on the right; the original row matches in another bucket.
        joined_df = joined_df.filter(f"{_IS_MATCH} OR {_RIGHT_SLICE} = {_NO_SALT}")
    return joined_df.drop(_LEFT_SLICE, _RIGHT_SLICE, _IS_MATCH)


def join_aggregates(join_key: str, df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Left-join aggregates that each have one row per key and therefore cannot be skewed.

    The inputs are already partitioned by the join key, so the sort-merge joins run in one stage with no extra shuffle.
    """
    for other_df in other_dfs:
        df = df.join(other_df.hint("merge"), join_key, "left")
    return df


def join_group_stats(
    counts_df: DataFrame,
    stats_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
) -> DataFrame:
    """Join each group's statistics to its distinct values, salting every group to distribute it across tasks."""
    salted_df = counts_df.withColumn(
        "_slice",
        expr(f"pmod(xxhash64({quoted(value_col)}), {_get_salt_budget(counts_df)})"),
    )
    salted_stats_df = (
        salted_df.select(*group_cols, "_slice")
        .distinct()
        .join(stats_df, list(group_cols))
    )
    return salted_df.join(salted_stats_df, [*group_cols, "_slice"]).drop("_slice")


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))


def _get_salt_budget(df: DataFrame) -> int:
    """Return the salt bucket budget: several per shuffle partition, so hashing fills partitions roughly evenly."""
    return 4 * get_shuffle_partitions(df)


def _allocate_salts(
    row_counts: Mapping[str | None, int], salt_budget: int
) -> SaltCounts:
    """Allocate salts in proportion to row counts, rounding up to powers of two to limit the distinct salt counts."""
    total = sum(row_counts.values())
    return {
        value: 2 ** math.ceil(math.log2(max(salt_budget * count / total, 1)))
        for value, count in row_counts.items()
    }


def _salt_count(key_col: str, salt_counts: SaltCounts) -> Column:
    """Return the salt count for a row's key, or null if it is not hot, using one set lookup per distinct count."""
    keys_by_count = {
        count: [value for value in salt_counts if salt_counts[value] == count]
        for count in set(salt_counts.values())
    }
    return coalesce(
        *(
            when(is_hot_key(key_col, values), count)
            for count, values in keys_by_count.items()
        )
    )


def _assign_salt(df: DataFrame, key_col: str, salt_counts: SaltCounts) -> Column:
    # Hashing the partition ID spreads even exact duplicates. Floating-point columns are excluded because a sum may
    # round differently on retry.
    hash_cols = (
        quoted(name)
        for name, dtype in df.dtypes
        if not re.search("float|double|map<", dtype)
    )
    salt = (
        pmod(
            F.hash(spark_partition_id(), *hash_cols), _salt_count(key_col, salt_counts)
        )
        + 1
    )
    return coalesce(salt, lit(_NO_SALT))


def _explode_salts(key_col: str, salt_counts: SaltCounts) -> Column:
    return explode(
        coalesce(sequence(lit(1), _salt_count(key_col, salt_counts)), lit([_NO_SALT]))
    )
