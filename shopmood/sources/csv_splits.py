"""Parallel CSV parsing with support for line breaks in quoted fields.

Spark splits text files on line boundaries, but whether a split starts inside quotes depends on all preceding splits.

1. The first pass reduces each split to two flags: whether it ends inside quotes when starting outside, and when
   starting inside. For well-formed files this follows from the parity of the quote count. A quote in an unquoted
   field, as in ``5" disk``, is treated as a literal character.
2. A prefix scan over those flags determines the initial quote state of each split.
3. The second pass parses the complete records of each split without a shuffle. Only the partial records at the start
   and end of a split are shuffled, to be merged with those of adjacent splits.
"""

import csv
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_agg,
    array_join,
    array_sort,
    col,
    count_if,
    struct,
)

from shopmood.session import add_library_to_worker_path, steady_splits
from shopmood.sources.storage import Materializer, materialize

Batches = Iterator[pa.RecordBatch]

# Maps each file to the byte offsets of the splits that toggle the quote state.
QuoteToggleOffsets = Mapping[str, Sequence[int]]

_OPEN_FIELD = r'"(?:[^"]|"")*'
_ENDS_IN_QUOTES = rf'^(?:(?:{_OPEN_FIELD}")?(?:[^",][^,]*)?,)*{_OPEN_FIELD}$'

_PARTIAL_RECORD_TYPE = pa.struct(
    {"file": pa.string(), "start": pa.int64(), "opens": pa.bool_(), "text": pa.binary()}
)
_PARTIAL_RECORD_COLUMN = (
    "_loose_end struct<file: string, start: long, opens: boolean, text: binary>"
)
_CHUNK_SCHEMA = "file string, start long, number long, text binary, size long, quotes long, whole array<array<long>>"


def read_header(spark: SparkSession, paths: Sequence[str]) -> list[str] | None:
    """Return the lowercase column names from one file's first line, or None if all files are empty."""
    first_row = _read_lines(spark, paths).filter("start = 0").first()
    return first_row and _parse_header(first_row.line)


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    names: Sequence[str],
    columns: Sequence[Column],
    keep: Materializer = materialize,
) -> DataFrame:
    """Parse UTF-8 files with the header ``names`` into string fields, then select and materialize ``columns``.

    Lines may end in LF or CRLF, and empty lines are skipped. A header mismatch, a wrong field count or an unterminated
    quote raises an error that names the file.
    """
    add_library_to_worker_path(spark)
    lines = _read_lines(spark, paths)
    schema = ", ".join(f"field{i} string" for i in range(len(names)))
    with steady_splits(spark):
        toggle_offsets = _find_turns(lines)
        parsed_df = lines.mapInArrow(
            partial(_parse_splits, names=names, turns=toggle_offsets),
            f"{schema}, {_PARTIAL_RECORD_COLUMN}",
        )
        materialized_df = keep(
            parsed_df.toDF(*names, "_loose_end").select(*columns, "_loose_end")
        )
    if not toggle_offsets:
        return materialized_df.drop("_loose_end")
    merged_df = _merge_partial_records(
        materialized_df.filter("_loose_end IS NOT NULL").select("_loose_end.*")
    )
    cross_split_df = (
        merged_df.mapInArrow(partial(_parse_records, names=names), schema)
        .toDF(*names)
        .select(*columns)
    )
    return (
        materialized_df.filter("_loose_end IS NULL")
        .drop("_loose_end")
        .union(keep(cross_split_df))
    )


def read_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files as line-aligned ``text`` chunks, one per Arrow batch, whose order is ``start`` then ``number``.

    Assuming no literal quotes in unquoted fields, ``whole`` holds the byte range of a chunk's complete records for
    each initial state: outside quotes, then inside. Splits may differ between reads, so materialize the chunks first.
    """
    add_library_to_worker_path(spark)
    return _read_lines(spark, paths).mapInArrow(_split_into_chunks, _CHUNK_SCHEMA)


def ends_in_quotes(lines: pa.Array, initial_states: np.ndarray) -> np.ndarray:
    """Return whether each consecutive line ends inside a quoted field, with one row per initial quote state."""
    from_outside = np.zeros(len(lines), bool)
    from_inside = np.ones(len(lines), bool)
    has_quote = pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    quote_lines = lines.filter(has_quote)
    from_outside[has_quote] = pc.match_substring_regex(quote_lines, _ENDS_IN_QUOTES)
    from_inside[has_quote] = pc.match_substring_regex(
        pc.binary_replace_slice(quote_lines, 0, 0, '"'), _ENDS_IN_QUOTES
    )
    # Each line preserves, toggles or resets the quote state. It resets when both initial states give the same result.
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return parity ^ np.where(
        last_reset >= 0, (from_outside ^ parity)[last_reset], initial_states[:, None]
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "binary(value) AS line",
    )


def _find_turns(lines: DataFrame) -> QuoteToggleOffsets:
    """Find the splits that toggle the quote state. Collects one row to the driver per split containing a quote."""
    quote_lines_df = lines.filter(col("line").cast("string").contains('"'))
    transitions_df = quote_lines_df.mapInArrow(
        _summarise_splits, "file string, start long, ends_in_quotes array<boolean>"
    )
    toggle_offsets = defaultdict(list)
    for file, start, end_states in sorted(transitions_df.collect()):
        initial_state = len(toggle_offsets[file]) % 2
        if end_states[initial_state] != initial_state:
            toggle_offsets[file].append(start)
    if unterminated_files := [
        file for file, offsets in toggle_offsets.items() if len(offsets) % 2
    ]:
        raise ValueError(f"{', '.join(unterminated_files)} ends inside a quoted field")
    return {file: offsets for file, offsets in toggle_offsets.items() if offsets}


def _merge_partial_records(partial_records_df: DataFrame) -> DataFrame:
    """Concatenate each fragment that ``opens`` a record with its continuations in subsequent splits."""
    window = Window.partitionBy("file").orderBy("start", "opens")
    numbered_df = partial_records_df.withColumn(
        "record", count_if("opens").over(window)
    )
    fragments = array_sort(
        array_agg(struct("start", col("text").cast("string").alias("text")))
    )["text"]
    return numbered_df.groupBy("file", "record").agg(
        array_join(fragments, "\n").cast("binary").alias("line")
    )


def _summarise_splits(batches: Batches) -> Batches:
    for (file, start), chunks in _group_by_split(batches):
        state = np.array([False, True])
        for lines in chunks:
            state = ends_in_quotes(lines, state)[:, -1]
        yield pa.record_batch(
            {"file": [file], "start": [start], "ends_in_quotes": [state.tolist()]}
        )


def _split_into_chunks(batches: Batches) -> Batches:
    for (file, start), chunks in _group_by_split(batches):
        for chunk_index, lines in enumerate(chunks):
            cumulative_quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy())
            line_ends = np.cumsum(pc.binary_length(lines).to_numpy() + 1)
            size = int(line_ends[-1])
            is_odd = cumulative_quotes % 2 == 1
            record_ends = [0, *line_ends[~is_odd].tolist()], line_ends[
                is_odd
            ].tolist() or [size]
            row = {
                "file": file,
                "start": start,
                "number": chunk_index,
                "text": _joined(lines) + b"\n",
                "size": size,
            }
            complete_ranges = [[offsets[0], offsets[-1]] for offsets in record_ends]
            yield pa.RecordBatch.from_pylist(
                [row | {"quotes": int(cumulative_quotes[-1]), "whole": complete_ranges}]
            )


def _parse_splits(
    batches: Batches, names: Sequence[str], turns: QuoteToggleOffsets
) -> Batches:
    def build_partial_record(starts_record: bool, lines: pa.Array) -> pa.RecordBatch:
        nulls = pa.record_batch(
            {f"field{i}": pa.nulls(1, pa.string()) for i in range(len(names))}
        )
        return nulls.append_column(
            "_loose_end",
            pa.array(
                [(file, start, starts_record, _joined(lines))], _PARTIAL_RECORD_TYPE
            ),
        )

    for (file, start), chunks in _group_by_split(batches):
        is_continuation = bisect_left(turns.get(file, ()), start) % 2 == 1
        state = np.array([is_continuation])
        at_header = start == 0
        buffer = []
        for lines in chunks:
            (in_quotes,) = ends_in_quotes(lines, state)
            state = in_quotes[-1:]
            record_ends = np.flatnonzero(~in_quotes) + 1
            if not len(record_ends):
                buffer.append(lines)
                continue
            record_lines = pa.concat_arrays([*buffer, lines[: record_ends[-1]]])
            first_end = sum(map(len, buffer)) + record_ends[0]
            if is_continuation:
                yield build_partial_record(False, record_lines[:first_end])
            elif at_header and _parse_header(_joined(record_lines[:first_end])) != list(
                names
            ):
                raise ValueError(f"The header of {file} is not {', '.join(names)}")
            for batch in _parse_lines(
                file,
                (
                    record_lines[first_end:]
                    if is_continuation or at_header
                    else record_lines
                ),
                len(names),
            ):
                yield batch.append_column(
                    "_loose_end", pa.nulls(len(batch), _PARTIAL_RECORD_TYPE)
                )
            is_continuation = False
            at_header = False
            buffer = [lines[record_ends[-1] :]]
        if state[0]:
            yield build_partial_record(not is_continuation, pa.concat_arrays(buffer))


def _parse_records(batches: Batches, names: Sequence[str]) -> Batches:
    for batch in batches:
        for file in batch["file"].unique():
            yield from _parse_lines(
                file.as_py(),
                batch["line"].filter(pc.equal(batch["file"], file)),
                len(names),
            )


def _parse_lines(file: str, lines: pa.Array, width: int) -> list[pa.RecordBatch]:
    """Parse the lines of complete records into ``width`` string columns."""
    # Prepend an empty line so that a record's leading U+FEFF is not stripped as a byte-order mark.
    text = b"\n" + _joined(lines) + b"\n"
    field_names = [f"field{i}" for i in range(width)]
    try:
        return arrow_csv.read_csv(
            pa.py_buffer(text),
            arrow_csv.ReadOptions(
                column_names=field_names, block_size=len(text), use_threads=False
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(field_names, pa.string())
            ),
        ).to_batches()
    except pa.ArrowInvalid as error:
        raise ValueError(f"{file} is unreadable: {error}") from error


def _group_by_split(
    batches: Batches,
) -> Iterator[tuple[tuple[str, int], Iterator[pa.Array]]]:
    """Group a task's batches by input split, yielding each ``(file, start)`` key with its chunks of lines."""

    def iter_chunks() -> Iterator[tuple[tuple[str, int], pa.Array]]:
        for batch in filter(len, batches):
            files, starts = batch["file"], batch["start"]
            is_boundary = pc.or_(
                pc.not_equal(files[1:], files[:-1]),
                pc.not_equal(starts[1:], starts[:-1]),
            )
            for first, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
            ):
                yield (files[first].as_py(), starts[first].as_py()), batch["line"][
                    first:end
                ]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _joined(lines: pa.Array) -> bytes:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), b"\n")[
        0
    ].as_py()


def _parse_header(header: bytes) -> list[str]:
    return [
        name.lower()
        for name in next(csv.reader([header.decode("utf-8-sig", "replace")]), [])
    ]
