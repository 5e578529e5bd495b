"""The bit-packed token format, which a training job can read with numpy and without Spark.

All ids use the minimum bit width for the vocabulary and are stored least significant bit first.
A folder contains `manifest.json`, which lists its files in order. File layout (little-endian):

    blocks      packed ids in byte-aligned blocks of `block_ids` ids; the last may be shorter
    offsets     uint64 byte offset of each block, followed by the end offset of the last block
    documents   per document: int64 id, uint8 validity flag (0 if null), uint64 end token offset
    footer      uint64 blocks, uint64 documents, uint32 block_ids, uint32 bits, 8 magic bytes
"""

from __future__ import annotations

import json
import os
import re
import struct
from bisect import bisect_right
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tallyworth.llm.batches import RaggedArray

MANIFEST = "manifest.json"

_MAGIC = b"PACKTOK1"
_FOOTER = "<QQII8s"
_FOOTER_SIZE = struct.calcsize(_FOOTER)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("end", "<u8")])


def required_bit_width(largest_id: int) -> int:
    """Return the minimum bit width that can represent every id from 0 to `largest_id`."""
    return max(largest_id.bit_length(), 1)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids at a width of `bits` (1 to 32), zero-padded to a byte boundary."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"Id {ids.max()} does not fit into {bits} bits.")
    bit_array = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little")
    return np.packbits(bit_array.reshape(-1, 32)[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack `count` ids with a vectorized shift and mask of the 64-bit word containing each."""
    positions = bit_offset + bits * np.arange(count)
    words = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=(1,))
    return ((words[positions >> 3] >> (positions & 7)) & ((1 << bits) - 1)).astype(
        "<u4"
    )


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or URI to a `(filesystem, path)` pair."""
    if not re.match(r"\w+:/", folder):
        return fs.LocalFileSystem(), os.path.abspath(folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


class TokenFileWriter:
    """Streams documents into one file, buffering only its index and one partial block."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int) -> None:
        self.n_tokens = self.n_documents = 0
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.empty(0, np.uint32)
        self._offsets = [0]
        self._index: list[bytes] = []

    def add(self, doc_ids: pa.Array, tokens: RaggedArray) -> None:
        """Append documents."""
        entries = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        entries["id"] = doc_ids.fill_null(0).to_numpy()
        entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        entries["end"] = self.n_tokens + tokens.bounds[1:]
        self._index.append(entries.tobytes())
        self.n_documents += len(entries)
        self.n_tokens += len(tokens.values)
        self._waiting = np.concatenate([self._waiting, tokens.values])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Write the last block, the index and the footer."""
        if len(self._waiting):
            self._write_block()
        counts = len(self._offsets) - 1, self.n_documents
        footer = struct.pack(_FOOTER, *counts, self._block_ids, self._bits, _MAGIC)
        offsets = np.array(self._offsets, "<u8").tobytes()
        self._stream.write(b"".join([offsets, *self._index, footer]))

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        packed = pack_ids(block, self._bits)
        self._stream.write(packed)
        self._offsets.append(self._offsets[-1] + len(packed))


class TokenFileReader:
    """Random access to one open file. Document `i` spans offsets `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER_SIZE
        footer = (
            file.read_at(_FOOTER_SIZE, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        n_blocks, n_documents, self._block_ids, self._bits, _ = struct.unpack(
            _FOOTER, footer
        )
        index_size = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_documents
        index = file.read_at(index_size, footer_offset - index_size)
        self._offsets = np.frombuffer(index, "<u8", n_blocks + 1).tolist()
        entries = np.frombuffer(index, _DOCUMENT_DTYPE, n_documents, 8 * (n_blocks + 1))
        self.doc_ids = pa.array(entries["id"].copy(), mask=~entries["has_id"])
        self.bounds = np.concatenate([[0], entries["end"].astype(np.int64)])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions `[start, stop)`, reading only the bytes that contain them."""
        chunks = [np.empty(0, "<u4")]
        while start < stop:
            block, offset_in_block = divmod(start, self._block_ids)
            count = min(stop - start, self._block_ids - offset_in_block)
            byte_offset, bit_offset = divmod(offset_in_block * self._bits, 8)
            n_bytes = (bit_offset + count * self._bits + 7) // 8
            data = self._file.read_at(n_bytes, self._offsets[block] + byte_offset)
            chunks.append(unpack_ids(data, self._bits, count, bit_offset))
            start += count
        return np.concatenate(chunks)

    def documents(self, start: int, stop: int) -> RaggedArray:
        """Return the token ids of the documents at indices `[start, stop)` in this file."""
        bounds = self.bounds[start : stop + 1]
        return RaggedArray(
            self.ids(int(bounds[0]), int(bounds[-1])), bounds - bounds[0]
        )


class TokenFolderReader:
    """Reads all token files in a folder as one sequence of ids."""

    def __init__(self, folder: str) -> None:
        self._system, self._path = resolve_filesystem(folder)
        with self._system.open_input_stream(f"{self._path}/{MANIFEST}") as stream:
            self.manifest = json.loads(stream.read())

    def __len__(self) -> int:
        return self.manifest["n_tokens"]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions `[start, stop)`, across document and file boundaries."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"{start} to {stop} is not within the {len(self)} stored ids."
            )
        files = self.manifest["files"]
        chunks = [np.empty(0, "<u4")]
        while start < stop:
            entry = files[bisect_right(files, start, key=lambda f: f["start"]) - 1]
            end = min(stop, entry["start"] + entry["n_tokens"])
            with self._system.open_input_file(f"{self._path}/{entry['name']}") as file:
                chunks.append(
                    TokenFileReader(file).ids(
                        start - entry["start"], end - entry["start"]
                    )
                )
            start = end
        return np.concatenate(chunks)
