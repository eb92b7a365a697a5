"""Validate and parse delivered files too large for a single column value, with the same results as a whole-file read.

1. Tasks divide their input splits into line-aligned chunks. Quote parity determines if a chunk starts inside quotes.
2. Encoding and quoting are validated per chunk, so a stray quote never pulls the rest of its file into one task.
3. Complete records stay in their chunk. Only fragments of records that span chunk boundaries are reassembled.
4. Each part is validated against its file's header, and a prefix sum of record counts assigns record numbers.

Window functions process one small metadata row per chunk, never its text.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    expr,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    when,
    zeroifnull,
)

from shopmood.functions import csv_text
from shopmood.intake.deliveries import (
    DELIVERY_COLUMNS,
    OK,
    UNREADABLE,
    classify_delivery,
)
from shopmood.operators.columns import union_by_name
from shopmood.operators.ordering import sum_preceding
from shopmood.sources.folders import SOURCE_FOLDER_COLUMN, read_file_chunks
from shopmood.sources.storage import Materializer, materialize

_MAX_FIELD_COUNT = 2**31 - 1
_CHUNK_KEY = ["file_name", "start", "number"]


@dataclass(frozen=True)
class LargeFiles:
    """Per-file status, header and record count (``checked``), raw chunks (``pieces``) and record-aligned ``parts``."""

    checked: DataFrame
    pieces: DataFrame
    parts: DataFrame

    @classmethod
    def among(
        cls, deliveries: DataFrame, keep: Materializer = materialize
    ) -> "LargeFiles | None":
        """Read the deliveries ``left_in`` their drop folder in a single pass, or return None if there are none.

        A file that was deleted or changed size after it was listed is marked unreadable.
        """
        if SOURCE_FOLDER_COLUMN not in deliveries.columns:
            return None
        large_files = keep(
            deliveries.filter(col(SOURCE_FOLDER_COLUMN).isNotNull()).select(
                *DELIVERY_COLUMNS, SOURCE_FOLDER_COLUMN, "size_bytes"
            )
        )
        if not (
            folder_by_file := dict(
                large_files.select("file_name", SOURCE_FOLDER_COLUMN).collect()
            )
        ):
            return None
        (folder,) = set(folder_by_file.values())
        chunks = _find_record_boundaries(
            keep(
                read_file_chunks(deliveries.sparkSession, folder, folder_by_file.keys())
            ),
            keep,
        )
        file_checks = keep(_validate_large_files(large_files, chunks))
        parts = _reassemble_records(
            chunks.join(
                file_checks.filter("is_readable AND is_quoted"),
                "file_name",
                "left_semi",
            ),
            keep,
        )

        body = col("body")
        first_record = min_by(csv_text.parse_header_names(body), "place").alias(
            "header"
        )
        headers = keep(
            parts.filter(body.rlike(r"[^\r\n]")).groupBy("file_name").agg(first_record)
        )
        part_stats = parts.join(headers, "file_name").select(
            "file_name",
            "place",
            size(csv_text.records(body)).alias("lines"),
            csv_text.is_well_formed(body, size("header")).alias("fits"),
        )
        record_offset = sum_preceding(
            "lines", Window.partitionBy("file_name").orderBy("place")
        )
        part_stats = keep(part_stats.withColumn("before", record_offset))

        totals = part_stats.groupBy("file_name").agg(
            F.sum("lines").alias("lines"), every("fits").alias("fits")
        )
        status = classify_delivery(
            col("is_readable"),
            expr("is_quoted AND fits IS NOT FALSE"),
            zeroifnull("lines"),
        )
        files = file_checks.join(headers, "file_name", "left").join(
            totals, "file_name", "left"
        )
        record_count = when(status == OK, col("lines") - 1).alias("records")
        validated = keep(
            files.select(
                *DELIVERY_COLUMNS, status.alias("status"), "header", record_count
            )
        )
        return cls(
            validated,
            chunks,
            parts.join(part_stats.drop("lines", "fits"), ["file_name", "place"]),
        )

    def records(self) -> DataFrame:
        """Return rows in the `split_records` format. An invalid but readable file produces one row per chunk."""
        valid_parts = self.parts.join(
            self.checked.filter(col("status") == OK), "file_name"
        )
        lines = posexplode(csv_text.records(col("body"))).alias("position", "record")
        numbered = valid_parts.select(
            *DELIVERY_COLUMNS, "status", "header", "before", lines
        ).select(
            *DELIVERY_COLUMNS,
            "status",
            expr("before + position AS record_no"),
            "header",
            csv_text.split_fields(col("record")).alias("fields"),
        )
        texts = self.pieces.selectExpr(
            "file_name", "piece_no", "string(text) AS content"
        )
        invalid = self.checked.filter(col("status") != OK).select(
            *DELIVERY_COLUMNS, "status"
        )
        is_text = col("status") != UNREADABLE
        unreadable = invalid.filter(~is_text).withColumn("piece_no", lit(1))
        return union_by_name(
            [
                numbered.filter("record_no > 0"),
                texts.join(invalid.filter(is_text), "file_name"),
                unreadable,
            ]
        )


def _find_record_boundaries(chunks: DataFrame, keep: Materializer) -> DataFrame:
    """Number each file's chunks and find the byte range (``low`` to ``high``) of complete records in each chunk.

    ``begins`` is 1 if the chunk starts inside a quoted field, and ``opener`` is then the chunk that opened it.
    """
    file_window = Window.partitionBy("file_name").orderBy("start", "number")
    opening_chunk = when(col("high") < col("size"), col("piece_no"))
    boundaries = (
        chunks.drop("text")
        .withColumns(
            {
                "piece_no": row_number().over(file_window),
                "begins": sum_preceding("quotes", file_window) % 2,
            }
        )
        .selectExpr(
            "* EXCEPT (whole)",
            "whole[int(begins)][0] AS low",
            "whole[int(begins)][1] AS high",
        )
        .withColumn(
            "opener",
            F.max(opening_chunk).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    return chunks.select(*_CHUNK_KEY, "text").join(keep(boundaries), _CHUNK_KEY)


def _validate_large_files(large_files: DataFrame, chunks: DataFrame) -> DataFrame:
    """Check that each delivery is readable as UTF-8 (``is_readable``) and correctly quoted (``is_quoted``)."""
    balanced_text = expr(
        """concat(repeat('"', int(begins)), string(text), repeat('"', int((begins + quotes) % 2)))"""
    )
    # Chunks with no partial records are validated later, together with their field counts.
    is_quoted = expr(
        "low = 0 AND high = size AND begins = 0"
    ) | csv_text.is_well_formed(balanced_text, lit(_MAX_FIELD_COUNT))
    file_stats = chunks.groupBy("file_name").agg(
        expr("every(is_valid_utf8(string(text))) AS is_text"),
        (every(is_quoted) & (F.sum("quotes") % 2 == 0)).alias("is_quoted"),
        F.sum("size").alias("size"),
    )
    # Allow for a BOM dropped by Spark and an added final newline. Other mismatches mean a compressed or modified file.
    is_readable = "is_text IS NOT FALSE AND zeroifnull(size) - size_bytes BETWEEN -3 AND 1 AS is_readable"
    files = large_files.join(file_stats, "file_name", "left")
    return files.selectExpr(
        *DELIVERY_COLUMNS, is_readable, "is_quoted IS NOT FALSE AS is_quoted"
    )


def _reassemble_records(chunks: DataFrame, keep: Materializer) -> DataFrame:
    """Regroup correctly quoted chunks into one ``body`` of complete records per file position (``place``)."""
    complete = chunks.selectExpr(
        "file_name",
        "2L * piece_no AS place",
        "string(substr(text, low + 1, high - low)) body",
    )
    tails = chunks.filter("high < size").selectExpr(
        "file_name", "piece_no opener", "piece_no", "substr(text, high + 1)"
    )
    heads = chunks.filter("low > 0").selectExpr(
        "file_name", "opener", "piece_no", "substr(text, 1, low) AS text"
    )
    body = expr(
        "array_join(array_sort(array_agg(struct(piece_no, string(text) AS text))).text, '') AS body"
    )
    return complete.union(
        keep(
            heads.union(tails)
            .groupBy("file_name", expr("2L * opener + 1 AS place"))
            .agg(body)
        )
    )
