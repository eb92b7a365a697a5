"""Utilities for creating a Spark session and running independent actions concurrently."""

import os
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_steadying, _steady_blocks = Lock(), Counter()

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition is small enough at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Compute cost per shuffled byte is high here, so even small partitions justify a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The jobs share their initial stages, so cache generated code for reuse across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Late rows are never dropped, so streaming state grows with the data and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. Results do not depend on the settings, so any session can be used."""
    builder = SparkSession.builder.appName("shopmood").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file split boundaries stable within the context. Safe to enter from multiple threads concurrently.

    By default the split size depends on the number of cores, which changes when executors are added or removed.
    """
    with _steadying:
        owns_setting = (
            _steady_blocks[spark] > 0
            or spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None
        )
        if owns_setting and not _steady_blocks[spark]:
            spark.conf.set(
                _MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
            )
        _steady_blocks[spark] += owns_setting
    try:
        yield
    finally:
        with _steadying:
            _steady_blocks[spark] -= owns_setting
            if owns_setting and not _steady_blocks[spark]:
                spark.conf.unset(_MIN_PARTITIONS_SETTING)


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Append this library's location on the driver to the Python workers' ``PYTHONPATH`` so they can import it."""
    environment = spark.sparkContext.environment
    library_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if library_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, library_root])


def get_session_from_tables(tables: Mapping[Hashable, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_with_counts(
    write: Callable[[DataFrame], Result], df: DataFrame, *conditions: Column
) -> tuple[Result, int, list[int]]:
    """Write a DataFrame, counting total rows and rows matching each condition without an extra scan.

    The counts come from the write tasks, and Spark accepts only one attempt per task.
    """
    observation = Observation()
    count_exprs = {
        f"count{index}": count_if(condition)
        for index, condition in enumerate([lit(True), *conditions])
    }
    write_result = write(
        df.observe(
            observation, *(expr.alias(name) for name, expr in count_exprs.items())
        )
    )
    row_count, *condition_counts = map(observation.get.__getitem__, count_exprs)
    return write_result, row_count, condition_counts


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    inherit_thread_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(inherit_thread_context(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}
