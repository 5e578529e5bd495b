"""Utilities for applying vectorised functions to a text column in slices of about 1 MB."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyworth.functions.columns import ColumnOrName, column

# Intermediate arrays are many times larger than the text. This size keeps them CPU cache-friendly.
SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return a view of the row at `index`."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each row."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


def from_binary(values: pa.Array, dtype: type | str = np.uint8) -> RaggedArray:
    """View non-null string or binary values as a ragged array of `dtype` (bytes by default)."""
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return RaggedArray(flat_values, (offsets - offsets[0]) // flat_values.itemsize)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range `i` has `sizes[i]` values from `starts[i]`, `step` apart."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1] * step, sizes) + np.arange(
        0, offsets[-1] * step, step
    )


def spans(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return `(start, stop)` row ranges of about `target_size` each. Rows are never split."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about `slice_bytes` bytes each, without splitting any text."""
    for start, stop in spans(pc.binary_length(texts).to_numpy(), slice_bytes):
        yield texts[start:stop]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless a limit is already configured.

    The JVM and Python both retain several off-heap buffers as large as the largest batch so far.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Long-lived workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def sanitize_utf8(text_col: ColumnOrName) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column(text_col).cast("string"), F.lit("")))


def map_texts(
    text_col: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
) -> Column:
    """Apply `func` to slices of a text column in an Arrow UDF, treating nulls as empty strings.

    Only the text column is sent to Python. All other columns stay in the JVM.
    """

    def map_slices(texts: pa.Array) -> pa.Array:
        results = [
            func(text_slice).cast(return_type) for text_slice in iter_slices(texts)
        ]
        release_memory()
        return pa.concat_arrays(results) if results else pa.array([], return_type)

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    return F.arrow_udf(map_slices, from_arrow_type(return_type)).asNondeterministic()(
        sanitize_utf8(text_col)
    )
