"""Operations on time series with at most one row per portfolio and day.

The row count per portfolio is bounded by the number of days, regardless of ledger size, so these
operations can safely use standard windows partitioned by portfolio.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallyworth.functions.columns import cumulative_window
from tallyworth.functions.money import as_amount, zero_if_null
from tallyworth.schemas import PORTFOLIO_DAY_KEY


def to_date() -> WindowSpec:
    """Return a cumulative window per portfolio, ordered by date and including the current day."""
    return cumulative_window(["portfolio_id"], "date")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_series(
    *series: DataFrame, keys: Iterable[str] = PORTFOLIO_DAY_KEY
) -> DataFrame:
    """Return the full outer join of series with distinct measures and at most one row per key.

    Union and aggregation need one shuffle in total, whereas joins need one per series.
    """
    combined_df = union_by_name(*series)
    measures = [
        F.max(name).alias(name) for name in combined_df.columns if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*measures)


def zero_fill(series: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns."""
    return series.withColumns({name: zero_if_null(name) for name in columns})


def days_since_start(among: Column | None = None) -> Column:
    """Count days since the portfolio's first row. Rows failing `among` are ignored and get null."""
    day = F.col("date") if among is None else F.when(among, F.col("date"))
    return F.datediff(day, F.min(day).over(to_date()))


def rebase_to_first(col_name: str) -> Column:
    """Return a column's change since the portfolio's first row; null if the first value is null."""
    return as_amount(
        F.col(col_name) - F.first(col_name, ignorenulls=False).over(to_date())
    )
