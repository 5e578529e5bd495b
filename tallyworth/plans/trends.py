"""Trends in net worth, savings and loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworth.analytics import income, trends
from tallyworth.operators.history import balance_history
from tallyworth.plans.inputs import Inputs


def month_end_net_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end net worth, forward-filling prices, bank balances and the loan balance."""
    return Inputs(spark, data_dir).monthly_net_worth


def interpolated_net_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the irregular net worth time series to the first day of each month."""
    return trends.interpolate_net_worth(Inputs(spark, data_dir).history)


def growth_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's change in net worth into savings and capital gain."""
    return trends.compute_growth_breakdown(Inputs(spark, data_dir).history)


def savings_target_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each owner stayed ahead of or behind the savings target."""
    return trends.find_savings_target_streaks(Inputs(spark, data_dir).history)


def lvr_breach_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan-to-value ratio (LVR) breaches: periods when a loan exceeded 70% of gross assets."""
    return trends.find_lvr_breach_periods(
        balance_history(*Inputs(spark, data_dir).dated_sheets)
    )


def loan_effective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective annual interest rate paid by each borrower."""
    inputs = Inputs(spark, data_dir)
    return income.compute_effective_loan_rate(inputs.ledger_entries, inputs.liabilities)


def net_worth_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's maximum net worth drawdown and its recovery date."""
    return trends.compute_max_drawdown(Inputs(spark, data_dir).monthly_net_worth)


def net_worth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each portfolio's net worth one year ahead from its monthly trend."""
    return trends.forecast_net_worth(Inputs(spark, data_dir).monthly_net_worth)
