"""Approximate trading activity across all portfolios, using mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import BUY, DOLLARS, SELL
from tallyworth.operators.assets import asset_attribute
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import drop_incomplete
from tallyworth.schemas import ASSET_KEY

# 2^14 registers give a standard error below 1%.
_SKETCH_BITS = 14

# A frequent-items sketch of this size has a count error below 0.05% of all trades.
_MAX_TRACKED_NAMES = 6000
_MERGE_FAN_IN = 256


def build_monthly_trader_sketches(
    ledger: DataFrame, asset_info: DataFrame
) -> DataFrame:
    """Count `trades` and build a HyperLogLog `sketch` of portfolio ids per code and month."""
    monthly_trades = (
        _filter_asset_trades(ledger)
        .groupBy(*ASSET_KEY, F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("trades"))
    )
    return (
        lookup(monthly_trades, asset_attribute(asset_info, "code"), ASSET_KEY, "inner")
        .groupBy("code", "month")
        .agg(
            F.sum("trades").alias("trades"),
            F.hll_sketch_agg("portfolio_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_traders(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Merge monthly sketches into an estimate of distinct `traders` per code and period.

    Each expression in `periods` maps `month` to a period label. Defaults to month and year.
    """
    periods = periods or (
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
    )
    return (
        sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("code", "period")
        .agg(
            F.sum("trades").alias("trades"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("traders"),
        )
    )


def estimate_most_traded_assets(
    ledger: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return the asset names that account for at least `min_share` of a quarter's trades.

    Counts are approximate, so names just below the threshold may also appear. Fixed-size sketches
    avoid shuffling the long tail of rare spellings. They are merged in two stages so that no single
    task receives a sketch from every upstream task.
    """
    threshold = min_share - 4 / _MAX_TRACKED_NAMES
    if threshold <= 0:
        raise ValueError(
            f"A share of {min_share} is below what the sketch can resolve."
        )
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_NAMES})").alias(
        "sketch"
    )
    quarter_trades = F.sum("quarter_trades").alias("quarter_trades")
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / threshold)})")
    return (
        _filter_asset_trades(ledger)
        .withColumn("branch", F.spark_partition_id() % _MERGE_FAN_IN)
        .groupBy(F.trunc("date", "quarter").alias("quarter"), "branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(name, {_MAX_TRACKED_NAMES})").alias(
                "sketch"
            ),
            F.count("*").alias("quarter_trades"),
        )
        .groupBy("quarter")
        .agg(merged_sketch, quarter_trades)
        .select("quarter", F.inline(top_k).alias("name", "trades"), "quarter_trades")
        .filter(F.col("trades") >= F.col("quarter_trades") * threshold)
    )


def _filter_asset_trades(ledger: DataFrame) -> DataFrame:
    is_trade = F.col("transaction_type").isin(BUY, SELL) & (
        F.col("unit_type") != DOLLARS
    )
    return drop_incomplete(ledger, ["date", "name"]).filter(is_trade)
