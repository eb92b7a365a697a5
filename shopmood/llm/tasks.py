"""Helpers for running Python functions on Arrow batches in Spark tasks, in slices of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

from shopmood.llm.ragged import list_lengths
from shopmood.session import add_library_to_worker_path

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are dozens of times larger than the input text, so this determines Python worker memory usage.
SLICE_BYTES = 1 << 21

# Spark closes a batch one row past its limit. Leave headroom so that a batch usually fits in a single slice.
_BATCH_BYTES = SLICE_BYTES * 7 // 8
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, slicing batches that have a ``text`` column to about `SLICE_BYTES`."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(_slice_batches(batches, "text", SLICE_BYTES)), schema
    )


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str | pa.DataType,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. Batches are sliced by the size of the first input, a string or array column."""
    _configure_session(SparkSession.active())

    @arrow_udf(
        return_type if isinstance(return_type, str) else from_arrow_type(return_type)
    )
    def apply(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _slice_batches(
            map(pa.RecordBatch.from_struct_array, structs), "input0", slice_bytes
        ):
            yield func(*batch.columns)

    # Prevent Spark from inlining the UDF into each filter on its result, which would evaluate it twice.
    nondeterministic_udf = apply.asNondeterministic()
    return nondeterministic_udf(
        struct(*(column.alias(f"input{i}") for i, column in enumerate(inputs)))
    )


def _configure_session(spark: SparkSession) -> None:
    """Make this library importable on workers, and set a small Arrow batch size unless one is already configured.

    A batch sent to Python has several off-heap copies. The setting is not restored, because plans execute lazily.
    """
    add_library_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], sizing_column: str, target_size: int
) -> Batches:
    for batch in filter(len, batches):
        if sizing_column not in batch.schema.names:
            yield batch
            continue
        column = batch[sizing_column]
        sizes = (
            list_lengths(column)
            if pa.types.is_list(column.type)
            else pc.binary_length(column).to_numpy()
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks and would otherwise retain the largest buffers that any task allocated.
    pa.default_memory_pool().release_unused()
