"""Read and write a tokenized corpus as flat binary files that can be memory-mapped for training.

The folder contains one shard per document id range. All integers are little-endian:

- ``shard-N.tokens``: token ids in document id order, as uint16 if the vocabulary fits and uint32 otherwise;
- ``shard-N.offsets``: the uint64 start offset of each document in the shard, followed by the shard's end offset;
- ``shard-N.docs``: the int64 id of each document, omitting the trailing documents with a null id;
- ``manifest.parquet``: each shard's sizes and base offsets, the prefix sums that locate it in the corpus.

Files are renamed into place only when complete, task retries write identical bytes, and the manifest is written last.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, substring

from shopmood.llm.ragged import Ragged
from shopmood.llm.tables import select_texts, stored_steps
from shopmood.llm.tasks import Batches, map_arrow_batches
from shopmood.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, broadcast_file, encoder
from shopmood.operators.ordering import sum_preceding
from shopmood.session import get_shuffle_partitions
from shopmood.sources.storage import get_qualified_uri, list_names

OFFSET, DOC_ID = np.dtype("<u8"), np.dtype("<i8")

_TOKENS_PER_BATCH = 1 << 20
_SHARD_STATS_SCHEMA = (
    "shard long, width long, documents long, nameless long, tokens long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and write the tokens in document id order. Returns the manifest.

    ``folder`` is a path or URI that PyArrow can write to from every executor, and must be empty. A null or empty
    text produces only ``end_id``. Rows with duplicate ids are all written, sorted by text, and null ids sort last.
    At most ``shards`` shards are written (default: the number of shuffle partitions), and none for empty input.
    Texts are never truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    definition = broadcast_file(spark, tokenizer_path)
    width = 2 if max(Encoder(definition.value).largest_id, end_id) < 2**16 else 4
    texts_df = select_texts(docs, id_column, text_column)
    id_order = asc_nulls_last("doc_id")
    # Include a text prefix in the partition key so that rows with a duplicate or null id can span several shards.
    partitioned_df = texts_df.repartitionByRange(
        shards or get_shuffle_partitions(docs), id_order, substring("text", 1, 64)
    )
    write_shard = partial(
        _write_shard,
        folder=get_qualified_uri(spark, folder),
        definition=definition,
        end_id=end_id,
        width=width,
    )
    with stored_steps(spark) as materialize:
        shard_stats_df = materialize(
            map_arrow_batches(
                partitioned_df.sortWithinPartitions(id_order, "text"),
                write_shard,
                _SHARD_STATS_SCHEMA,
            )
        )
        # An unpartitioned window is safe here because there is only one row per shard.
        shard_window = Window.orderBy("shard")
        base_offsets = {
            "document_base": sum_preceding("documents", shard_window),
            "token_base": sum_preceding("tokens", shard_window),
        }
        shard_stats_df.withColumns(base_offsets).write.parquet(
            f"{folder}/manifest.parquet"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its number, bytes per token id, document and token counts, and base offsets.

    ``nameless`` is the number of documents with a null id, which are stored at the end of the shard.
    """
    return spark.read.parquet(f"{folder}/manifest.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (packed uint32)."""
    manifest_df = read_manifest(spark, folder)
    partitioned_df = manifest_df.repartitionById(
        get_shuffle_partitions(manifest_df), manifest_df["shard"].cast("int")
    )
    read_shards = partial(_read_shards, folder=get_qualified_uri(spark, folder))
    return map_arrow_batches(
        partitioned_df,
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def open_shard(folder: str, shard: int, width: int) -> tuple[np.ndarray, Ragged]:
    """Return a shard's document ids and their tokens, without using Spark.

    Files on a mounted file system are memory-mapped. Other stores do not support this, so the shard is downloaded.
    """
    with _open_shard_file(folder, shard, "tokens") as token_file:
        tokens = np.frombuffer(token_file.read_buffer(), f"<u{width}")
    doc_ids, offsets = _read_index(folder, shard)
    return doc_ids, Ragged(tokens, offsets)


def _write_shard(
    batches: Batches, folder: str, definition: Broadcast, end_id: int, width: int
) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    files, stem = _resolve_shard_path(folder, shard)
    files.create_dir(os.path.dirname(stem))
    doc_count = null_id_count = token_count = 0
    with (
        _atomic_write(files, f"{stem}.tokens") as token_file,
        _atomic_write(files, f"{stem}.offsets") as offset_file,
        _atomic_write(files, f"{stem}.docs") as id_file,
    ):
        offset_file.write(np.zeros(1, OFFSET))
        for batch in chain([first_batch], batches):
            token_ids = encoder(definition.value).encode(batch["text"], end_id)
            token_file.write(token_ids.values.astype(f"<u{width}"))
            offset_file.write((token_count + token_ids.offsets[1:]).astype(OFFSET))
            id_file.write(batch["doc_id"].drop_null().to_numpy().astype(DOC_ID))
            null_id_count += batch["doc_id"].null_count
            doc_count, token_count = doc_count + len(token_ids), token_count + len(
                token_ids.values
            )
    stats = {
        "shard": shard,
        "width": width,
        "documents": doc_count,
        "nameless": null_id_count,
        "tokens": token_count,
    }
    yield pa.RecordBatch.from_pylist([stats])


def _read_shards(manifests: Batches, folder: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifests):
        with _open_shard_file(folder, entry["shard"], "tokens") as token_file:
            yield from _read_documents(token_file, folder, entry)


def _read_documents(
    token_file: pa.NativeFile, folder: str, entry: dict[str, int]
) -> Batches:
    """Read a shard's tokens in chunks to avoid fetching the whole file at once."""
    (non_null_ids, offsets), width = _read_index(folder, entry["shard"]), entry["width"]
    doc_ids = pa.concat_arrays(
        [pa.array(non_null_ids), pa.nulls(entry["nameless"], pa.int64())]
    )
    if (
        not len(doc_ids) == len(offsets) - 1 == entry["documents"]
        or token_file.size() != entry["tokens"] * width
    ):
        raise OSError(f"Shard {entry['shard']} of {folder} does not match the manifest")
    start = 0
    while start < len(doc_ids):
        end = min(
            np.searchsorted(offsets, offsets[start] + _TOKENS_PER_BATCH), len(doc_ids)
        )
        bounds = offsets[start : end + 1]
        tokens = np.frombuffer(
            token_file.read_buffer((bounds[-1] - bounds[0]) * width), f"<u{width}"
        )
        token_ids = Ragged(tokens.astype(TOKEN_ID_DTYPE), bounds - bounds[0])
        columns = {
            "doc_id": doc_ids[start:end],
            "start": entry["token_base"] + bounds[:-1],
            "n_tokens": token_ids.lengths,
        }
        yield pa.record_batch(columns | {"ids": token_ids.to_binary()})
        start = end


def _read_index(folder: str, shard: int) -> tuple[np.ndarray, np.ndarray]:
    with (
        _open_shard_file(folder, shard, "docs") as id_file,
        _open_shard_file(folder, shard, "offsets") as offset_file,
    ):
        return np.frombuffer(id_file.read_buffer(), DOC_ID), np.frombuffer(
            offset_file.read_buffer(), OFFSET
        ).view("<i8")


def _open_shard_file(folder: str, shard: int, suffix: str) -> pa.NativeFile:
    files, stem = _resolve_shard_path(folder, shard)
    opener = (
        pa.memory_map
        if isinstance(files, fs.LocalFileSystem)
        else files.open_input_file
    )
    return opener(f"{stem}.{suffix}")


@contextmanager
def _atomic_write(files: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with files.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    files.move(temp_path, path)


def _resolve_shard_path(folder: str, shard: int) -> tuple[fs.FileSystem, str]:
    files, path = fs.FileSystem.from_uri(
        folder if ":/" in folder else os.path.abspath(folder)
    )
    return files, f"{path.rstrip('/')}/shard-{shard:06d}"
