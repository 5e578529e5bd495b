"""Data quality checks for manually entered prices: duplicates, outliers, gaps, market mismatches."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import CASH, STANDARD, Conventions
from tallyworth.functions.columns import ordered_window
from tallyworth.functions.money import as_amount, market_value
from tallyworth.operators.holdings import drop_closed, net_positions
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import (
    capital_trades,
    drop_incomplete,
    split_units_cash,
)
from tallyworth.operators.prices import accepted_prices, last_prices, valuation_date
from tallyworth.operators.quotes import listings
from tallyworth.schemas import ASSET_KEY, LISTING_KEY, POSITION_KEY, PRICE_KEY

# Maximum number of days a close is forward-filled as the market price.
MAX_CLOSE_AGE_DAYS = 7


def price_conflicts(asset_values: DataFrame) -> DataFrame:
    """Find duplicate prices per asset and day, flagged as `rejected` if their values conflict."""
    return (
        drop_incomplete(asset_values, PRICE_KEY)
        .groupBy(*PRICE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("unit_price").alias("distinct_prices"),
            F.min("unit_price").alias("low_price"),
            F.max("unit_price").alias("high_price"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("rejected", F.col("distinct_prices") > 1)
    )


def find_price_spikes(prices: DataFrame, factor: int = 5) -> DataFrame:
    """Find accepted prices that look like data entry errors, such as a misplaced decimal point.

    `kind` is `not_positive` for a zero or negative price, or `high` or `low` for a price at least
    `factor` times above or below both the previous and the next positive price.
    """
    price = F.col("unit_price")
    previous_price = F.col("previous_price")
    next_price = F.col("next_price")
    positive_price = F.when(price > 0, price)
    # Sort non-positive prices first so that positive prices are adjacent for lag and lead.
    price_window = ordered_window(ASSET_KEY, price > 0, "date")
    kind = (
        F.when(price <= 0, "not_positive")
        .when(
            (price >= previous_price * factor) & (price >= next_price * factor), "high"
        )
        .when(
            (previous_price >= price * factor) & (next_price >= price * factor), "low"
        )
    )
    with_neighbours = prices.select(
        *ASSET_KEY,
        "date",
        "unit_price",
        F.lag(positive_price).over(price_window).alias("previous_price"),
        F.when(price > 0, F.lead(positive_price).over(price_window)).alias(
            "next_price"
        ),
    )
    return with_neighbours.withColumn("kind", kind).filter(F.isnotnull("kind"))


def find_unpriced_holdings(ledger: DataFrame, asset_values: DataFrame) -> DataFrame:
    """Find open positions the snapshot omits for lack of a current price, with their last price."""
    units, _ = split_units_cash(ledger)
    positions = drop_closed(net_positions(units))
    positions = lookup(positions, last_prices(accepted_prices(asset_values)), ASSET_KEY)
    positions = lookup(
        positions, valuation_date(asset_values, "valuation_date"), ["portfolio_id"]
    )
    days_stale = F.datediff("valuation_date", "last_price_date")
    return positions.filter(~days_stale.eqNullSafe(0)).select(
        *POSITION_KEY,
        "qty",
        "valuation_date",
        "last_price_date",
        "last_price",
        days_stale.alias("days_stale"),
        market_value("qty", "last_price").alias("stale_value"),
    )


def backfill_prices(
    ledger: DataFrame,
    prices: DataFrame,
    asset_info: DataFrame,
    home_closes: DataFrame,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Return trade days with no accepted price, filled from a recent market close if available."""
    trade_days = drop_incomplete(capital_trades(ledger, conventions).select(*PRICE_KEY))
    unpriced = (
        trade_days.filter(F.col("name") != CASH)
        .distinct()
        .join(prices, list(PRICE_KEY), "left")
        .filter(F.isnull("unit_price"))
    )
    with_listings = lookup(unpriced, listings(asset_info), ASSET_KEY)
    return lookup(
        with_listings, _forward_fill_closes(home_closes), [*LISTING_KEY, "date"]
    ).select(
        *PRICE_KEY,
        *LISTING_KEY,
        "close_date",
        F.col("market_price").alias("unit_price"),
    )


def reconcile_prices(
    prices: DataFrame,
    asset_info: DataFrame,
    home_closes: DataFrame,
    tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Find accepted prices whose relative difference from a recent close exceeds `tolerance`."""
    with_listings = lookup(prices, listings(asset_info), ASSET_KEY, "inner")
    return (
        lookup(
            with_listings,
            _forward_fill_closes(home_closes),
            [*LISTING_KEY, "date"],
            "inner",
        )
        .withColumn(
            "difference", as_amount(F.col("unit_price") - F.col("market_price"))
        )
        .filter(F.abs("difference") > F.col("market_price") * tolerance)
        .select(
            *PRICE_KEY,
            *LISTING_KEY,
            "close_date",
            "unit_price",
            "market_price",
            "difference",
        )
    )


def _forward_fill_closes(home_closes: DataFrame) -> DataFrame:
    """Forward-fill each close until the next one, for at most `MAX_CLOSE_AGE_DAYS` days.

    Exploding to one row per `date` turns the as-of lookup into an equi-join. Including the date in
    the join key also reduces skew from codes that many portfolios hold.
    """
    next_close_date = F.lead("close_date").over(
        ordered_window(LISTING_KEY, "close_date")
    )
    max_age = F.least(
        F.datediff(next_close_date, "close_date") - 1, F.lit(MAX_CLOSE_AGE_DAYS)
    )
    return (
        home_closes.filter(F.isnotnull("price_aud"))
        .withColumn("oldest", max_age)
        .withColumn("age", F.explode(F.sequence(F.lit(0), "oldest")))
        .select(
            *LISTING_KEY,
            F.date_add("close_date", "age").alias("date"),
            "close_date",
            F.col("price_aud").alias("market_price"),
        )
    )
