"""Pre-aggregate ledger entries for valuation, giving the same total as valuing them individually.

Each entry's value is rounded separately, so quantities cannot simply be summed before pricing.
However, whole units times a price need no rounding. Entries with the same asset, day, sign and
fractional quantity therefore round identically, and can be aggregated into one row before the price
lookup. This covers all whole-share trades and any number of duplicates of an entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions.money import as_amount, sum_or_null, market_value
from tallyworth.operators.ledger import capital_trades
from tallyworth.operators.series import union_by_name
from tallyworth.schemas import PRICE, PRICE_KEY


def aggregate_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Count `entries` and sum `qty` per asset, day, `group_cols`, sign and fractional quantity."""
    qty = F.col("qty")
    fraction = (qty - qty.cast("long")).cast("decimal(8,8)")
    rounding_keys = (F.signum(qty).alias("sign"), fraction.alias("fraction"))
    return entries.groupBy(*PRICE_KEY, *group_cols, *rounding_keys).agg(
        F.count("*").alias("entries"), sum_or_null(qty).alias("qty")
    )


def entry_group_value(price_col: str) -> Column:
    """Return the sum of the individually rounded values of a group's entries."""
    whole_units = F.col("qty") - F.col("fraction") * F.col("entries")
    fractional_value = market_value("fraction", price_col).cast(PRICE) * F.col(
        "entries"
    )
    return as_amount(market_value(whole_units, price_col) + as_amount(fractional_value))


def value_trade_groups(
    ledger: DataFrame,
    prices: DataFrame,
    *group_cols: str,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Aggregate dated capital trades and add `injection`, null if the price or quantity is missing.

    No shuffle is needed if `ledger` and `prices` are co-partitioned by portfolio and day. A join
    would require partitioning by name as well.
    """
    trades = capital_trades(ledger, conventions).filter(F.isnotnull("date"))
    priced = (
        union_by_name(aggregate_entries(trades, *group_cols), prices)
        .withColumn(
            "unit_price", F.max("unit_price").over(Window.partitionBy(*PRICE_KEY))
        )
        .filter(F.isnotnull("entries"))
    )
    return priced.withColumn("injection", entry_group_value("unit_price"))
