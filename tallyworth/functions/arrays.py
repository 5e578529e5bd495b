"""Helpers for building dense arrays from sparse (index, value) entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworth.functions.columns import ColumnOrName, column


def collect_sparse_entries(index: ColumnOrName, value: ColumnOrName) -> Column:
    """Collect a group's (index, value) entries in order. Indices must be unique and zero-based."""
    entry = F.struct(
        column(index).cast("int").alias("slot"), column(value).alias("value")
    )
    return F.sort_array(F.collect_list(entry))


def to_dense_array(entries: str, length: ColumnOrName) -> Column:
    """Expand the result of `collect_sparse_entries` to `length` elements, filling gaps with null.

    Padding the gap before each value takes linear time; a map lookup for each index would be
    quadratic.
    """

    def null_padding(previous_position: Column, next_index: Column) -> Column:
        previous_index = F.coalesce(
            F.get(entries, previous_position)["slot"], F.lit(-1)
        )
        return F.array_repeat(F.lit(None), next_index - previous_index - 1)

    padded = F.transform(
        entries,
        lambda entry, i: F.concat(
            null_padding(i - 1, entry["slot"]), F.array(entry["value"])
        ),
    )
    return F.concat(
        F.flatten(padded), null_padding(F.size(entries) - 1, column(length))
    )
