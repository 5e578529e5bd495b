"""Streaming jobs, each run from scratch until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworth.sources.tables import StreamingTables
from tallyworth.streaming.base import StreamJob
from tallyworth.streaming.cash import BankBalances, WeeklyCashFlows
from tallyworth.streaming.exports import ExportIngest
from tallyworth.streaming.positions import NetPositions, PortfolioValues
from tallyworth.streaming.quotes import LatestQuotes, PriceAlerts
from tallyworth.streaming.trades import TradePricing
from tallyworth.workspace import new_folder


def stream_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each position's net quantity as ledger entries arrive."""
    return _run_stream_job(NetPositions, spark, data_dir)


def stream_portfolio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each account class's market value as trades and prices arrive."""
    return _run_stream_job(PortfolioValues, spark, data_dir)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each code's latest close as feed responses arrive."""
    return _run_stream_job(LatestQuotes, spark, data_dir)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for price moves of 10% or more between consecutive responses."""
    return _run_stream_job(PriceAlerts, spark, data_dir)


def stream_weekly_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly ledger cash inflows and outflows, separating heavily backdated entries."""
    return _run_stream_job(WeeklyCashFlows, spark, data_dir)


def stream_trade_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to its trade-date price, regardless of arrival order."""
    return _run_stream_job(TradePricing, spark, data_dir)


def stream_bank_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each bank account's latest balance and balance change, applying corrections."""
    return _run_stream_job(BankBalances, spark, data_dir)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports as they arrive and count the lines in each portfolio's latest export."""
    return _run_stream_job(ExportIngest, spark, data_dir)


def _run_stream_job(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job_class(spark, new_folder(spark, "stream")).catch_up(
        StreamingTables(spark, data_dir)
    )
