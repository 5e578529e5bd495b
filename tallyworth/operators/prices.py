"""Validate user-entered prices and deduplicate them to one per portfolio, day and asset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.functions.columns import all_not_null
from tallyworth.operators.joins import asof_join, lookup
from tallyworth.schemas import ASSET_KEY, PORTFOLIO_DAY_KEY, PRICE_KEY


def accepted_prices(asset_values: DataFrame) -> DataFrame:
    """Deduplicate to one `unit_price` per portfolio, date and name, dropping keys with conflicts."""
    consistent_prices = _price_ranges(asset_values).filter(
        F.col("low") == F.col("high")
    )
    return consistent_prices.select(*PRICE_KEY, F.col("low").alias("unit_price"))


def rejected_prices(asset_values: DataFrame) -> DataFrame:
    """Return the keys rejected for conflicting prices, with their `low` and `high` values."""
    return _price_ranges(asset_values).filter(F.col("low") != F.col("high"))


def unusable_price_rows(asset_values: DataFrame, rejected_keys: DataFrame) -> DataFrame:
    """Return invalid price rows with a rejection `reason`.

    The reason is `conflicting` for all rows matching `rejected_keys`, and otherwise `incomplete`
    for rows with a null key column or price.
    """
    flagged = lookup(
        asset_values,
        rejected_keys.select(*PRICE_KEY, F.lit("conflicting").alias("reason")),
        PRICE_KEY,
    )
    incomplete_reason = F.when(~all_not_null(*PRICE_KEY, "unit_price"), "incomplete")
    classified = flagged.select(
        *asset_values.columns, F.coalesce("reason", incomplete_reason).alias("reason")
    )
    return classified.filter(F.isnotnull("reason"))


def valuation_date(asset_values: DataFrame, output_column: str = "date") -> DataFrame:
    """Return each portfolio's latest price date as `output_column`, even if no price was accepted."""
    dated = asset_values.filter(all_not_null(*PORTFOLIO_DAY_KEY))
    return dated.groupBy("portfolio_id").agg(F.max("date").alias(output_column))


def at_valuation_date(df: DataFrame, valuation_dates: DataFrame) -> DataFrame:
    """Filter to rows dated exactly on their portfolio's valuation date."""
    return lookup(df, valuation_dates, PORTFOLIO_DAY_KEY, "left_semi")


def last_prices(prices: DataFrame) -> DataFrame:
    """Return each asset's latest accepted price as `last_price_date` and `last_price`."""
    return prices.groupBy(*ASSET_KEY).agg(
        F.max("date").alias("last_price_date"),
        F.max_by("unit_price", "date").alias("last_price"),
    )


def with_asof_price(position_days: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the asset's latest accepted `unit_price` as of each row's date, with no staleness limit."""
    return asof_join(position_days, prices, ASSET_KEY)


def _price_ranges(asset_values: DataFrame) -> DataFrame:
    """Compute the min and max price per key, to detect conflicts without a distinct count."""
    return (
        asset_values.filter(all_not_null(*PRICE_KEY, "unit_price"))
        .groupBy(*PRICE_KEY)
        .agg(F.min("unit_price").alias("low"), F.max("unit_price").alias("high"))
    )
