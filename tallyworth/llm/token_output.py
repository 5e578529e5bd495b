"""Write a corpus as bit-packed token files, and read those files as a DataFrame.

Executors write the files directly, so the folder must be on a shared file system that pyarrow can
open. See `token_format` for the layout.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworth.llm.batches import (
    RaggedArray,
    limit_arrow_batch_size,
    sanitize_utf8,
    release_memory,
    spans,
)
from tallyworth.llm.token_format import (
    MANIFEST,
    TokenFileReader,
    TokenFileWriter,
    TokenFolderReader,
    required_bit_width,
    resolve_filesystem,
)
from tallyworth.llm.tokenizing import TextEncoder
from tallyworth.sinks.small_files import SmallFileStore

# Batch sizes for encoding text and for reading token ids.
_ENCODE_BATCH_BYTES = 5_000_000
_READ_BATCH_TOKENS = 500_000


@dataclass(frozen=True)
class FileSizes:
    """The number of ids per block, and the id count at which a task rolls over to a new file."""

    block_ids: int = 1 << 16
    file_ids: int = 1 << 28

    def __post_init__(self) -> None:
        if min(self.block_ids, self.file_ids) < 1:
            raise ValueError("Blocks and files must hold at least one id.")


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    sizes: FileSizes = FileSizes(),
) -> None:
    """Tokenize each document in full, append `end_id`, and write them in ascending key order.

    Null text is treated as empty and produces only the end id. Null keys sort first. Duplicate rows
    are preserved, and rows with the same key are ordered by a hash of their text. Other columns are
    ignored. Empty input produces a manifest with no files.

    Each task attempt writes its own files. The manifest is published last and lists only files from
    successful attempts, so a lost executor can leave orphaned files, but they are never read.
    Raises `FileExistsError` if the folder already has a manifest.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError("The end id must be a non-negative 32-bit integer.")
    store = SmallFileStore(documents.sparkSession, folder)
    if store.exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds token files.")
    folder = store.uri()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = required_bit_width(max(TextEncoder(tokenizer_json).largest_id, end_id))
    # Each worker reuses its copy of a broadcast variable, so the word cache persists across tasks.
    word_cache = documents.sparkSession.sparkContext.broadcast([])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode(
            batches, TextEncoder(tokenizer_json, word_cache.value), end_id
        )
        for entry in _write_files(encoded, folder, bits, sizes):
            yield pa.RecordBatch.from_pylist([entry])

    # Break ties by input partition id, so heavily duplicated rows can be split across partitions.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    input_df = documents.select(
        F.col(key).cast("long").alias("doc_id"),
        sanitize_utf8(text).alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    limit_arrow_batch_size(documents.sparkSession)
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    entries = sorted_df.mapInArrow(
        write_partition, "name string, n_documents long, n_tokens long"
    ).collect()

    files, total_tokens = [], 0
    for entry in sorted(entries):
        files.append(entry.asDict() | {"start": total_tokens})
        total_tokens += entry.n_tokens
    manifest = {
        "bits": bits,
        "end_id": end_id,
        "n_tokens": total_tokens,
        "files": files,
    }
    store.publish(MANIFEST, json.dumps(manifest, indent=1))


def read_tokens(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` for every stored document.

    `start` is the document's token offset in the corpus. `ids` is an array or, with `as_bytes`, a
    binary value of little-endian unsigned 32-bit integers.
    """
    folder = SmallFileStore(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['name']}") as file:
                yield from _read_file(TokenFileReader(file), entry["start"], as_bytes)

    files = TokenFolderReader(folder).manifest["files"]
    listing = pa.Table.from_pylist(
        files, pa.schema({"name": pa.string(), "start": pa.int64()})
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return (
        spark.createDataFrame(listing)
        .repartition(max(len(files), 1))
        .mapInArrow(read_partition, schema)
    )


def _encode(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    for batch in batches:
        for start, stop in spans(
            pc.binary_length(batch["text"]).to_numpy(), _ENCODE_BATCH_BYTES
        ):
            values, bounds = encoder.encode(batch["text"][start:stop])
            tokens = RaggedArray(
                np.insert(values, bounds[1:], end_id), bounds + np.arange(len(bounds))
            )
            yield batch["doc_id"][start:stop], tokens
            release_memory()


def _write_files(
    encoded: Iterator[tuple[pa.Array, RaggedArray]],
    folder: str,
    bits: int,
    sizes: FileSizes,
) -> Iterator[dict]:
    """Write one partition to files whose names sort in document order."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    for file_index, first_batch in enumerate(encoded):
        name = f"{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex}.tokens"
        with filesystem.open_output_stream(f"{path}/{name}") as stream:
            writer = TokenFileWriter(stream, bits, sizes.block_ids)
            for doc_ids, tokens in chain([first_batch], encoded):
                writer.add(doc_ids, tokens)
                if writer.n_tokens >= sizes.file_ids:
                    break
            writer.finish()
        yield {
            "name": name,
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_tokens,
        }


def _read_file(
    reader: TokenFileReader, base_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for start, stop in spans(np.diff(reader.bounds), _READ_BATCH_TOKENS):
        tokens = reader.documents(start, stop)
        if as_bytes:
            ids = tokens.to_binary()
        else:
            ids = pa.ListArray.from_arrays(
                tokens.bounds, tokens.values.astype(np.int32)
            )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start:stop],
                "start": base_offset + reader.bounds[start:stop],
                "n_tokens": tokens.sizes,
                "ids": ids,
            }
        )
