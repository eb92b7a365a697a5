"""Helpers for selecting documents and materializing the intermediate results of long-running jobs."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from shopmood.session import write_with_counts
from shopmood.sources.storage import Materializer, materialize, scratch

# A materialized step is never recomputed, so its shuffle files can be deleted as soon as it completes.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key from the id and text hash, as ids may be null or non-unique. Sorts by id, nulls last."""
    doc_id = col(id_column).cast("long")
    text_hash = xxhash64(text_or_empty(text_column))
    return struct(
        isnull(doc_id).alias("nameless"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``key`` (the `row_key`) and ``text``, replacing null text with an empty string."""
    return docs.select(
        row_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )


def deduplicate_by_keys(
    docs: DataFrame,
    keys: DataFrame,
    keep_keys: DataFrame,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Keep one row, with all its columns, for each key in ``keep_keys``, breaking ties by the lowest row hash.

    ``keys`` holds the `row_key` of every row, so dropped and duplicate keys are found without reading any text. Texts
    are not shuffled if Spark can broadcast those keys, and are shuffled once otherwise. Only duplicates are ranked.
    """
    key_flags = keys.selectExpr("key", "1 AS rows", "false AS stays").union(
        keep_keys.selectExpr("key", "0", "true")
    )
    key_stats = key_flags.groupBy("key").agg(
        F.sum("rows").alias("rows"), F.max("stays").alias("stays")
    )
    affected_keys, _, (num_duplicate_keys,) = write_with_counts(
        materialize, key_stats.filter("rows > 1 OR NOT stays"), col("stays")
    )
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("key"), struct("*").alias("row")
    )
    unique_docs = keyed_docs.join(affected_keys, "key", "left_anti").select("row.*")
    if not num_duplicate_keys:
        return unique_docs
    row_num = row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    ranked = keyed_docs.join(
        affected_keys.filter("stays"), "key", "left_semi"
    ).withColumn("place", row_num)
    return unique_docs.union(ranked.filter("place = 1").select("row.*"))


def join_texts(df: DataFrame, texts: DataFrame, keep: Materializer) -> DataFrame:
    """Replace each row's ``key`` with the matching ``text`` from the output of `select_keyed_texts`.

    The ids are materialized separately first. If they are few, Spark broadcasts them and shuffles only matching texts.
    """
    df = keep(df)
    join_key = zeroifnull("key.doc_id").alias("number")
    matched_texts = texts.select("*", join_key).join(
        keep(df.select(join_key).distinct()), "number", "left_semi"
    )
    return df.join(matched_texts.drop("number").dropDuplicates(["key"]), "key").drop(
        "key"
    )


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to shared storage for the duration of the ``with`` block."""
    with ExitStack() as stack:
        stack.callback(
            spark.conf.set, _SHUFFLE_CLEANUP_CONF, spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        yield stack.enter_context(scratch(spark))
