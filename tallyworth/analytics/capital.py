"""Aggregates of owners' capital contributions and withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions.money import as_amount, zero_if_null, total
from tallyworth.operators.bundles import value_trade_groups
from tallyworth.operators.ledger import drop_incomplete

# Maps each rollup level to the grouping column it adds, from coarsest to finest.
_ROLLUP_LEVELS = {
    "all": "year",
    "portfolio": "portfolio_id",
    "class": "account_class",
    "asset": "name",
}


def compute_invested_amounts(
    ledger: DataFrame, prices: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Aggregate capital trades by year and asset, with subtotals per class, portfolio and year."""
    group_keys = list(_ROLLUP_LEVELS.values())
    trades = value_trade_groups(
        ledger, prices, "account_class", conventions=conventions
    )
    injection = F.col("injection")
    # Pre-aggregate by asset so the grouping sets replicate only the totals, not every trade.
    asset_totals = (
        drop_incomplete(trades, ["name", "account_class"])
        .withColumn("year", F.year("date"))
        .groupBy(*group_keys)
        .agg(
            F.sum("entries").alias("trades"),
            zero_if_null(F.sum(F.when(injection.isNull(), F.col("entries")))).alias(
                "unpriced_trades"
            ),
            total(F.when(injection > 0, injection)).alias("put_in"),
            total(F.when(injection < 0, -injection)).alias("taken_out"),
        )
    )
    level = F.element_at(
        F.lit(list(_ROLLUP_LEVELS)), len(group_keys) - F.bit_count(F.grouping_id())
    )
    count_cols = ("trades", "unpriced_trades")
    amount_cols = ("put_in", "taken_out")
    return (
        asset_totals.groupingSets(
            [group_keys[: depth + 1] for depth in range(len(group_keys))], *group_keys
        )
        .agg(
            level.alias("level"),
            *[F.sum(name).alias(name) for name in count_cols],
            *[total(name).alias(name) for name in amount_cols],
        )
        .select("year", "level", *group_keys[1:], *count_cols, *amount_cols)
        .withColumn("net_invested", as_amount(F.col("put_in") - F.col("taken_out")))
    )
