"""Wide-format tables for charts: one row per day and one column per position or asset.

Columns differ between portfolios, so each matrix row stores two arrays: column keys and cell values.
Row width is bounded by the portfolio's position count, and no step collects a larger array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.functions.arrays import collect_sparse_entries, to_dense_array
from tallyworth.functions.columns import ordered_window
from tallyworth.functions.money import as_amount, sum_or_null
from tallyworth.operators.joins import lookup
from tallyworth.schemas import PORTFOLIO_DAY_KEY, POSITION_KEY
from tallyworth.workspace import materialize, get_shuffle_partitions

MAX_ASSET_COLUMNS = 500

_LABEL_COLUMNS = ("name", "account_class", "unit_type")
_KEYS_PER_BAND = 32
_MAX_BANDS = 128


def to_matrix(df: DataFrame, key: Column, value_column: str) -> DataFrame:
    """Pivot one value per portfolio, day and key into `(portfolio_id, date, keys, cells)`.

    `keys` lists all of the portfolio's keys, sorted. Missing cells are null. Reads `df` twice.
    Dates are hashed into salt buckets (`band`) before densifying; wider portfolios get more buckets.
    """
    headers = df.groupBy("portfolio_id").agg(
        F.sort_array(F.collect_set(key)).alias("keys")
    )
    num_bands = F.least(F.ceil(F.size("keys") / _KEYS_PER_BAND), F.lit(_MAX_BANDS))
    headers = headers.withColumn("bands", num_bands)
    key_indices = headers.select(
        "portfolio_id", "bands", F.posexplode_outer("keys").alias("slot", "key")
    )
    sparse_rows = (
        lookup(df.withColumn("key", key), key_indices, ["portfolio_id", "key"], "inner")
        .groupBy(
            *PORTFOLIO_DAY_KEY, F.pmod(F.xxhash64("date"), F.col("bands")).alias("band")
        )
        .agg(collect_sparse_entries("slot", value_column).alias("filled"))
    )
    replicated_headers = headers.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
    )
    join_keys = ["portfolio_id", "band"]
    num_partitions = get_shuffle_partitions(df)
    return (
        sparse_rows.repartition(num_partitions, *join_keys)
        .join(
            replicated_headers.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .select(
            *PORTFOLIO_DAY_KEY,
            "keys",
            to_dense_array("filled", F.size("keys")).alias("cells"),
        )
    )


def positions_wide(running_positions: DataFrame) -> DataFrame:
    """Pivot cumulative quantities by movement date and position, without forward filling."""
    return to_matrix(running_positions, F.struct(*_LABEL_COLUMNS), "qty_cum")


def label_positions(matrix: DataFrame) -> DataFrame:
    """Format `positions_wide` output as `labels` (`name|class|unit`) and `quantities`."""
    labels = F.transform(
        "keys", lambda key: F.concat_ws("|", *[key[field] for field in _LABEL_COLUMNS])
    )
    return matrix.select(
        *PORTFOLIO_DAY_KEY, labels.alias("labels"), F.col("cells").alias("quantities")
    )


def positions_long(matrix: DataFrame) -> DataFrame:
    """Unpivot `positions_wide` output to one row per non-null cell, valid until `next_date`."""
    indices = F.sequence(F.lit(0), F.size("cells") - 1)
    non_null_indices = F.filter(
        indices, lambda index: F.get("cells", index).isNotNull()
    )
    return (
        matrix.withColumn("slot", F.explode_outer(non_null_indices))
        .withColumns({"key": F.get("keys", "slot"), "qty_cum": F.get("cells", "slot")})
        .select("portfolio_id", "key.*", "date", "qty_cum")
        .withColumn(
            "next_date", F.lead("date").over(ordered_window(POSITION_KEY, "date"))
        )
    )


def mean_asset_values(valuations: DataFrame) -> DataFrame:
    """Return the mean (not the sum) of each asset's daily market values across its positions."""
    mean = as_amount(F.try_divide(sum_or_null("market_value"), F.count("market_value")))
    return valuations.groupBy(*PORTFOLIO_DAY_KEY, "name").agg(mean.alias("mean_value"))


def asset_value_matrix(valuations: DataFrame) -> DataFrame:
    """Pivot `mean_asset_values` into daily arrays of the portfolio's `names` and `mean_values`."""
    matrix = to_matrix(
        materialize(mean_asset_values(valuations)), F.col("name"), "mean_value"
    )
    return matrix.withColumnsRenamed({"keys": "names", "cells": "mean_values"})


def value_by_asset_wide(valuations: DataFrame) -> DataFrame:
    """Return a sparse `asset_value_matrix`, listing only the assets valued on each day."""
    cells = F.sort_array(F.collect_list(F.struct("name", "mean_value")))
    by_day = mean_asset_values(valuations).groupBy(*PORTFOLIO_DAY_KEY)
    return by_day.agg(
        cells["name"].alias("names"), cells["mean_value"].alias("mean_values")
    )


def pivot_asset_values(
    valuations: DataFrame,
    asset_names: Sequence[str] | None = None,
    max_columns: int = MAX_ASSET_COLUMNS,
) -> DataFrame:
    """Pivot `mean_asset_values` by day, with one top-level column per name in `asset_names`.

    Defaults to the `max_columns` most frequently valued names. Names are user-entered and their
    cardinality is unbounded, so the rest go into the `other_assets` map. Underscores are appended
    to a name that is empty or collides case-insensitively with another column.
    """
    means = mean_asset_values(valuations)
    if asset_names is None:
        means = materialize(means)
        name_counts = means.groupBy("name").count().orderBy(F.desc("count"), "name")
        asset_names = sorted(row.name for row in name_counts.take(max_columns))
    asset_index = (
        F.array_position(F.lit(list(asset_names)).cast("array<string>"), F.col("name"))
        - 1
    )
    pivot_entries = F.filter(
        collect_sparse_entries("slot", "mean_value"), lambda entry: entry["slot"] >= 0
    )
    other_entry = F.when(F.col("slot") < 0, F.struct("name", "mean_value"))
    by_day = (
        means.withColumn("slot", asset_index)
        .groupBy(*PORTFOLIO_DAY_KEY)
        .agg(
            pivot_entries.alias("filled"),
            F.map_from_entries(F.sort_array(F.collect_list(other_entry))).alias(
                "other_assets"
            ),
        )
        .withColumn("cells", to_dense_array("filled", F.lit(len(asset_names))))
    )
    used_names = {"", "other_assets", *PORTFOLIO_DAY_KEY}
    columns = []
    for index, name in enumerate(asset_names):
        while name.casefold() in used_names:
            name += "_"
        used_names.add(name.casefold())
        columns.append(F.get("cells", index).alias(name))
    return by_day.select(*PORTFOLIO_DAY_KEY, *columns, "other_assets")
