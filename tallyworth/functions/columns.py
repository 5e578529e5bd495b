"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(operator.and_, (F.isnotnull(name) for name in names))


def case_when(selector: ColumnOrName, branches: Mapping[str, Column]) -> Column:
    """Return the branch whose key equals `selector`, or null. Other branches are not evaluated."""
    selector = column(selector)
    (key, value), *remaining = branches.items()
    case_expr = F.when(selector == key, value)
    for key, value in remaining:
        case_expr = case_expr.when(selector == key, value)
    return case_expr


def ordered_window(keys: Iterable[ColumnOrName], *order: ColumnOrName) -> WindowSpec:
    """Return an ordered window partitioned by `keys`, for `lag`, `lead` and ranking functions."""
    return Window.partitionBy(*keys).orderBy(*order)


def cumulative_window(keys: Iterable[ColumnOrName], *order: ColumnOrName) -> WindowSpec:
    """Return a window from the start of each partition through the current row."""
    return ordered_window(keys, *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
