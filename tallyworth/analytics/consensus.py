"""Consensus prices for assets without feed quotes, derived from user-entered prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.operators.assets import asset_attribute
from tallyworth.operators.joins import lookup
from tallyworth.operators.sliced_window import SlicedWindow
from tallyworth.schemas import ASSET_KEY


def compute_consensus_prices(
    prices: DataFrame, asset_info: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Compute the minimum, median and maximum price for each unquoted code and month.

    Each portfolio contributes one vote: its latest positive price of the month. The median is
    exact, using the lower middle value for an even count, and is computed without collecting all
    of a code's prices in a single task.
    """
    quoted_codes = quotes.select("code").distinct()
    unquoted_assets = lookup(
        asset_attribute(asset_info, "code"), quoted_codes, ["code"], "left_anti"
    )
    latest_first = F.struct(-F.unix_date("date"), "name")
    price_counts = (
        lookup(
            prices.filter(F.col("unit_price") > 0), unquoted_assets, ASSET_KEY, "inner"
        )
        .groupBy("code", F.trunc("date", "month").alias("month"), "portfolio_id")
        .agg(F.min_by("unit_price", latest_first).alias("price"))
        .groupBy("code", "month", "price")
        .count()
    )
    price_window = SlicedWindow(keys=["code", "month"], order=["price"])
    at_or_above_median = 2 * F.col("votes") >= F.col("votes_overall")
    return (
        price_window.running_sums(
            price_window.slice(price_counts), votes=F.col("count")
        )
        .groupBy("code", "month")
        .agg(
            F.sum("count").alias("votes"),
            F.min("price").alias("low_price"),
            F.min(F.when(at_or_above_median, F.col("price"))).alias("consensus_price"),
            F.max("price").alias("high_price"),
        )
    )
