"""Jobs that publish the holdings and history reports from the stored sheet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.operators.history import (
    build_balance_history,
    build_unleveraged_history,
)
from tallyworth.operators.holdings import current_holdings
from tallyworth.operators.prices import (
    at_valuation_date,
    rejected_prices,
    unusable_price_rows,
    valuation_date,
)
from tallyworth.operators.report_days import report_days
from tallyworth.sinks.reports import write_history, write_holdings, write_table
from tallyworth.sources.tables import Tables
from tallyworth.workspace import run_concurrently


def publish_holdings(
    tables: Tables, output_dir: str, conventions: Conventions = STANDARD
) -> DataFrame:
    """Write the `holdings` CSV, and valuation-date price conflicts as `rejected_latest_prices`."""
    ledger = tables.ledger_entries
    prices = tables.asset_values
    bank = tables.cash_accounts
    rejected = rejected_prices(at_valuation_date(prices, valuation_date(prices)))
    holdings, _ = run_concurrently(
        tables.spark,
        lambda: write_holdings(
            current_holdings(ledger, prices, bank, conventions), output_dir
        ),
        lambda: write_table(rejected, output_dir, "rejected_latest_prices"),
    )
    return holdings


def publish_history(
    tables: Tables, output_dir: str, conventions: Conventions = STANDARD
) -> DataFrame:
    """Write the `history` CSV, and all price conflicts as `rejected_prices`."""
    *sheets, loans = tables.dated_sheets
    days = report_days(*sheets, conventions, loans)
    params = tables.portfolio_params
    history, _ = run_concurrently(
        tables.spark,
        lambda: write_history(
            build_balance_history(days, params, conventions), output_dir
        ),
        lambda: report_rejected_prices(tables.asset_values, output_dir),
    )
    return history


def publish_unleveraged_holdings(
    tables: Tables, output_dir: str, conventions: Conventions = STANDARD
) -> DataFrame:
    """Write the `unleveraged_holdings` CSV, treating interest as ordinary ledger cash."""
    holdings = current_holdings(
        tables.ledger_entries,
        tables.asset_values,
        tables.cash_accounts,
        conventions.without_loan(),
    )
    return write_holdings(holdings, output_dir, "unleveraged_holdings")


def publish_unleveraged_history(
    tables: Tables, output_dir: str, conventions: Conventions = STANDARD
) -> DataFrame:
    """Write the `unleveraged_history` CSV, which does not require the `liabilities` table."""
    days = report_days(
        tables.ledger_entries,
        tables.asset_values,
        tables.cash_accounts,
        conventions.without_loan(),
    )
    history = build_unleveraged_history(days, tables.portfolio_params)
    return write_history(history, output_dir, "unleveraged_history")


def report_rejected_prices(asset_values: DataFrame, output_dir: str) -> DataFrame:
    """Write `rejected_prices`: the assets and dates left unpriced because of a conflict."""
    return write_table(rejected_prices(asset_values), output_dir, "rejected_prices")


def quarantine_prices(
    asset_values: DataFrame, output_dir: str, rejected_keys: DataFrame | None = None
) -> DataFrame:
    """Write conflicting or incomplete rows to `quarantined_prices` with a rejection reason.

    If `rejected_keys` is not provided, the keys are computed and written first. This gives Spark
    size statistics for the small key table, so it can avoid shuffling the prices again.
    """
    if rejected_keys is None:
        rejected_keys = report_rejected_prices(asset_values, output_dir)
    invalid_rows = unusable_price_rows(asset_values, rejected_keys)
    return write_table(invalid_rows, output_dir, "quarantined_prices")
