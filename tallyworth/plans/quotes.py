"""Price lists, daily closes and market statistics from the quote feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworth.analytics import consensus, feed_audit, market
from tallyworth.jobs import prices
from tallyworth.operators import quotes
from tallyworth.plans.inputs import RUN_DATE, Inputs
from tallyworth.sources.feeds import read_responses
from tallyworth.workspace import new_folder


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each portfolio's price list in the home currency."""
    return prices.publish_price_list(
        Inputs(spark, data_dir), new_folder(spark, "prices"), RUN_DATE
    )


def price_list_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the price list into the stored prices and return the outcome for each row."""
    return prices.upsert_price_list(
        Inputs(spark, data_dir), new_folder(spark, "prices"), RUN_DATE
    )


def repriced_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fresh quotes into the stored prices and publish the revalued holdings."""
    return prices.reprice_holdings(
        Inputs(spark, data_dir), new_folder(spark, "prices"), RUN_DATE
    )


def quote_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's required codes by feed, with the portfolio count per request."""
    return quotes.with_request_counts(
        quotes.quote_universe(Inputs(spark, data_dir).asset_info)
    )


def quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store closes deduplicated by feed, code and date, keeping the latest response."""
    return prices.publish_quote_history(
        Inputs(spark, data_dir), new_folder(spark, "quotes")
    )


def home_currency_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each close to the home currency using the exchange rate as of its date."""
    return Inputs(spark, data_dir).home_closes


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unusable responses per feed and day."""
    return feed_audit.compute_feed_health(
        read_responses(Inputs(spark, data_dir).quote_payloads)
    )


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that a provider revised in a later response."""
    return feed_audit.find_quote_revisions(Inputs(spark, data_dir).quotes)


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a code has no close."""
    return feed_audit.find_quote_gaps(Inputs(spark, data_dir).stored_closes)


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the quote universe whose listed price is missing or over a week old."""
    inputs = Inputs(spark, data_dir)
    return feed_audit.find_stale_quotes(
        inputs.quotes, quotes.quote_universe(inputs.asset_info), RUN_DATE
    )


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly OHLC bars from daily closes, with month-over-month growth."""
    return market.compute_monthly_price_bars(Inputs(spark, data_dir).closes)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's moving average and volatility over a rolling window of 20 closes."""
    return market.compute_rolling_volatility(Inputs(spark, data_dir).closes)


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations between assets that share a portfolio."""
    inputs = Inputs(spark, data_dir)
    return market.compute_return_correlations(
        inputs.home_closes, quotes.quote_universe(inputs.asset_info)
    )


def consensus_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly median of manually entered prices for codes that no feed covers."""
    inputs = Inputs(spark, data_dir)
    return consensus.compute_consensus_prices(
        inputs.prices, inputs.asset_info, inputs.quotes
    )
