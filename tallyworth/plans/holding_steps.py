"""Intermediate steps of the holdings snapshot, for tracing a value back to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworth.functions import money
from tallyworth.operators import holdings, ledger, prices
from tallyworth.operators.series import union_by_name
from tallyworth.plans.inputs import Inputs
from tallyworth.sinks import reports
from tallyworth.workspace import new_folder


def split_units_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each entry with a `side` of `units` or `cash`."""
    units, cash = ledger.split_units_cash(Inputs(spark, data_dir).ledger_entries)
    return _union_with_side_labels(units=units, cash=cash)


def split_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each entry with a `side` of `interest` or `rest`."""
    interest, non_interest = ledger.split_interest(
        Inputs(spark, data_dir).ledger_entries
    )
    return _union_with_side_labels(interest=interest, rest=non_interest)


def valuation_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's latest price date."""
    return Inputs(spark, data_dir).valuation_dates


def at_valuation_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted prices on the valuation date."""
    inputs = Inputs(spark, data_dir)
    return prices.accepted_prices(
        prices.at_valuation_date(inputs.asset_values, inputs.valuation_dates)
    )


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net quantity of each asset position over the whole ledger."""
    units, _ = ledger.split_units_cash(Inputs(spark, data_dir).ledger_entries)
    return holdings.net_positions(units)


def drop_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the open asset positions."""
    return holdings.drop_closed(net_positions(spark, data_dir))


def price_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join asset positions to their valuation-date prices, dropping unpriced positions."""
    latest_prices = at_valuation_date(spark, data_dir)
    return holdings.price_positions(net_positions(spark, data_dir), latest_prices)


def market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market value of each asset position with a price on the valuation date."""
    value = money.market_value("qty", "unit_price")
    return price_positions(spark, data_dir).withColumn("market_value", value)


def ledger_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net ledger cash for each account class."""
    return holdings.ledger_cash(Inputs(spark, data_dir).ledger_entries)


def stamp_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the valuation date to ledger cash."""
    inputs = Inputs(spark, data_dir)
    return holdings.stamp_snapshot_date(
        ledger_cash(spark, data_dir), inputs.valuation_dates
    )


def earmarked_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger cash held in each portfolio's main bank account."""
    return holdings.earmarked_cash(ledger_cash(spark, data_dir))


def bank_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank balances on the valuation date as holdings."""
    inputs = Inputs(spark, data_dir)
    balances = prices.at_valuation_date(inputs.cash_accounts, inputs.valuation_dates)
    return holdings.bank_holdings(balances)


def net_earmarked_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open bank balances on the valuation date, net of earmarked ledger cash."""
    balances = holdings.drop_closed(bank_holdings(spark, data_dir))
    return holdings.net_earmarked_cash(balances, earmarked_cash(spark, data_dir))


def union_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union assets, ledger cash and bank balances, before removing closed rows and earmarks."""
    inputs = Inputs(spark, data_dir)
    priced_holdings = holdings.ledger_holdings(
        inputs.ledger_entries, at_valuation_date(spark, data_dir)
    )
    ledger_holdings = holdings.stamp_snapshot_date(
        priced_holdings, inputs.valuation_dates
    )
    return holdings.union_holdings(ledger_holdings, bank_holdings(spark, data_dir))


def sort_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each portfolio's holdings from largest to smallest."""
    return holdings.sort_holdings(Inputs(spark, data_dir).holdings)


def write_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the holdings snapshot to CSV and read it back."""
    output_dir = new_folder(spark, "holdings")
    output_df = reports.write_holdings(Inputs(spark, data_dir).holdings, output_dir)
    return reports.read_csv(spark, f"{output_dir}/holdings", output_df.schema)


def _union_with_side_labels(**dfs_by_side: DataFrame) -> DataFrame:
    return union_by_name(
        *[df.withColumn("side", F.lit(side)) for side, df in dfs_by_side.items()]
    )
