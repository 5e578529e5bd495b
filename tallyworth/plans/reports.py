"""Dashboard reports for holdings, history, savings and loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworth.jobs import reports
from tallyworth.jobs.dashboard import refresh_dashboard
from tallyworth.jobs.history import refresh_history
from tallyworth.operators import history, savings, valuation
from tallyworth.plans.inputs import LAST_REFRESH, Inputs
from tallyworth.workspace import new_folder


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish holdings and history from each portfolio's latest export and return a summary."""
    return refresh_dashboard(Inputs(spark, data_dir), new_folder(spark, "dashboard"))


def current_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each portfolio's holdings and their market values as of its latest price date."""
    return reports.publish_holdings(
        Inputs(spark, data_dir), new_folder(spark, "holdings")
    )


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each portfolio's history of net worth, savings, capital gain and loan metrics."""
    return reports.publish_history(
        Inputs(spark, data_dir), new_folder(spark, "history")
    )


def unleveraged_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish holdings for owners without a loan, treating interest as ordinary cash."""
    output_dir = new_folder(spark, "holdings")
    return reports.publish_unleveraged_holdings(Inputs(spark, data_dir), output_dir)


def unleveraged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the unleveraged history. Totals are null when an input is missing."""
    output_dir = new_folder(spark, "history")
    return reports.publish_unleveraged_history(Inputs(spark, data_dir), output_dir)


def history_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill history to the last refresh, update it incrementally and return the changes."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_folder(spark, "history")
    refresh_history(inputs, output_dir, until=LAST_REFRESH)
    return refresh_history(inputs, output_dir)


def savings_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bank cash, contributed capital and earmarked cash against the savings target."""
    inputs = Inputs(spark, data_dir)
    return savings.savings_series(
        inputs.ledger_entries,
        inputs.asset_values,
        inputs.cash_accounts,
        inputs.portfolio_params,
    )


def loan_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan balance, borrowing cost and loan-funded assets against growth targets."""
    return history.loan_series(Inputs(spark, data_dir).history)


def class_value_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market values pivoted by account class, alongside compound interest curves."""
    inputs = Inputs(spark, data_dir)
    return valuation.class_value_curves(
        inputs.ledger_entries, inputs.asset_values, inputs.portfolio_params
    )
