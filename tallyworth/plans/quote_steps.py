"""Pipeline steps that transform stored feed responses into a price list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworth.functions.dates import WORKBOOK_DATE_FORMAT
from tallyworth.operators import quotes
from tallyworth.plans.inputs import RUN_DATE, Inputs
from tallyworth.sources import feeds


def conform_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid quotes from all stored responses, conformed to a common schema."""
    return Inputs(spark, data_dir).quotes.select(*quotes.CLOSE_COLUMNS)


def fx_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes from the FX feed."""
    return conform_quotes(spark, data_dir).filter(F.col("feed") == feeds.FX)


def us_equity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes from the US equity feed, in USD."""
    return conform_quotes(spark, data_dir).filter(F.col("feed") == feeds.US)


def asx_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes from the Australian equity (ASX) feed."""
    return conform_quotes(spark, data_dir).filter(F.col("feed") == feeds.ASX)


def crypto_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes from the cryptocurrency listings feed."""
    return conform_quotes(spark, data_dir).filter(F.col("feed") == feeds.CRYPTO)


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each feed and code."""
    return quotes.latest_quote(Inputs(spark, data_dir).quotes)


def crypto_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest home-currency price of each cryptocurrency."""
    return latest_quote(spark, data_dir).filter(F.col("feed") == feeds.CRYPTO)


def union_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quotes from the three asset price feeds."""
    return quotes.asset_quotes(latest_quote(spark, data_dir))


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the latest asset quotes to the home currency at the latest exchange rate."""
    return quotes.convert_currency(latest_quote(spark, data_dir))


def owned_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join converted quotes to each portfolio's quote universe."""
    universe = quotes.quote_universe(Inputs(spark, data_dir).asset_info)
    return quotes.owned_quotes(convert_currency(spark, data_dir), universe)


def name_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map converted quotes to each portfolio's asset names."""
    return quotes.name_quotes(
        owned_quotes(spark, data_dir), Inputs(spark, data_dir).asset_info
    )


def add_cash_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cash to the named prices with a unit price of 1."""
    return quotes.add_cash_price(
        name_quotes(spark, data_dir), Inputs(spark, data_dir).asset_info
    )


def stamp_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final price list with the run date in the workbook date format."""
    price_list = quotes.stamp_run_date(add_cash_price(spark, data_dir), RUN_DATE)
    return price_list.withColumn("date", F.date_format("date", WORKBOOK_DATE_FORMAT))
