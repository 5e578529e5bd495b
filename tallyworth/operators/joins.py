"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.functions.columns import cumulative_window
from tallyworth.workspace import get_shuffle_partitions

TILE_SIZE = 256


def lookup(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `rows`, which may be heavily skewed, to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle and no downstream operator relies on that partitioning. A table just aggregated
    by the same keys violates the first condition, and a later grouping violates the second. Adding
    a hash of the keys to the join condition restores both without changing the result. Spark still
    broadcasts the table if runtime statistics show it is small.
    """
    key_hash = F.xxhash64(*keys)
    hashed = rows.withColumn("_route", key_hash)
    return hashed.join(
        lookup_table.withColumn("_route", key_hash), ["_route", *keys], how
    ).drop("_route")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], side: int = TILE_SIZE
) -> DataFrame:
    """Run an inner equi-join, salting both inputs to balance skewed many-to-many keys.

    AQE sizes partitions by join input bytes, so it coalesces even those with a large output. This
    splits each key's row pairs into tiles of about `side` by `side` rows and distributes them over
    a fixed number of partitions. Each input is read twice, and its rows should be distinct.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("_left") / side).alias("_rows"),
        F.ceil(F.count_if(~F.col("_left")) / side).alias("_columns"),
    )
    # Force a sort-merge join: size estimates ignore `explode`, so Spark could broadcast a huge input.
    grid_sizes = grid_sizes.filter(F.least("_rows", "_columns") > 0).hint("merge")

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        return (
            lookup(df, grid_sizes, keys, "inner")
            .withColumn(
                salt_axis, F.pmod(F.xxhash64(*df.columns), F.col(f"{salt_axis}s"))
            )
            .withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)),
            )
            .drop("_rows", "_columns")
            .repartition(get_shuffle_partitions(df), *tile_keys)
        )

    tile_keys = [*keys, "_row", "_column"]
    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row").hint("merge"), tile_keys
    )
    return joined.drop("_row", "_column")


def asof_join(
    rows: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    on: str = "date",
    partitions: int | None = None,
) -> DataFrame:
    """Add the value columns of the latest `series` row with matching keys, at or before `on`.

    Unmatched rows get nulls. The inputs are unioned into one timeline per key, so the cost is
    linear where a range join would be quadratic. A single task processes each timeline: `series`
    must have one row per key and day, and `rows` only a few. Otherwise use `asof_lookup`.
    """
    value_columns = [name for name in series.columns if name not in (*keys, on)]
    observations = series.select(*keys, on, F.struct(*value_columns).alias("_observed"))
    timeline = rows.unionByName(observations, allowMissingColumns=True)
    if partitions:
        timeline = timeline.repartition(partitions, *keys)
    is_left_row = F.isnull("_observed")
    latest = F.last("_observed", ignorenulls=True).over(
        cumulative_window(keys, on, is_left_row)
    )
    return (
        timeline.withColumn("_latest", latest)
        .filter(is_left_row)
        .select(*rows.columns, "_latest.*")
    )


def asof_lookup(
    rows: DataFrame, series: DataFrame, keys: Sequence[str], on: str = "date"
) -> DataFrame:
    """Run an `asof_join` that supports any number of rows per key and day. Reads `rows` twice."""
    asof_values = asof_join(rows.select(*keys, on).distinct(), series, keys, on)
    return lookup(rows, asof_values, [*keys, on])
