"""Savings calculations: bank cash plus the owner's capital contributions to investments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions.measures import savings_target
from tallyworth.functions.money import zero_if_null, running_total, total
from tallyworth.operators.ledger import drop_incomplete
from tallyworth.operators.report_days import report_days
from tallyworth.operators.series import days_since_start, to_date
from tallyworth.operators.settings import with_settings
from tallyworth.schemas import PORTFOLIO_DAY_KEY

SAVINGS_COLUMNS = ("bank_cash", "injected", "owed_cash", "savings_target")


def savings_series(
    ledger: DataFrame,
    asset_values: DataFrame,
    cash_accounts: DataFrame,
    params: DataFrame | None = None,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Return the savings columns for each day with a bank balance, capital trade or valued cash."""
    daily_df = report_days(
        ledger, asset_values, cash_accounts, conventions, only_cash=True
    )
    daily_df = attach_savings_detail(with_settings(daily_df, params, "monthly_target"))
    return daily_df.select(*PORTFOLIO_DAY_KEY, *SAVINGS_COLUMNS)


def attach_savings_detail(daily_df: DataFrame) -> DataFrame:
    """Add the remaining `SAVINGS_COLUMNS` to the output of `report_days`, leaving gaps null.

    Requires `monthly_target`. The target accrues from the first day with any savings data.
    """
    # Checking `traded` lets Spark skip pricing trades when no savings column is selected.
    elapsed_days = days_since_start(
        among=_is_recorded("traded") | F.isnotnull("owed_cash")
    )
    daily_df = daily_df.withColumn(
        "savings_target", savings_target(F.col("monthly_target"), elapsed_days)
    )
    return carry_savings(cumulative_injections(daily_df), "traded")


def bank_totals(cash_accounts: DataFrame) -> DataFrame:
    """Sum each day's balances into `bank_cash`, excluding accounts with no record that day."""
    dated_balances = drop_incomplete(cash_accounts, PORTFOLIO_DAY_KEY)
    return dated_balances.groupBy(*PORTFOLIO_DAY_KEY).agg(
        total("amount").alias("bank_cash")
    )


def daily_injections(trades: DataFrame) -> DataFrame:
    """Sum `injection` per day over valued trades or trade groups; 0 if none has a price."""
    by_day = drop_incomplete(trades, PORTFOLIO_DAY_KEY).groupBy(*PORTFOLIO_DAY_KEY)
    return by_day.agg(total("injection").alias("injection"))


def cumulative_injections(daily_df: DataFrame) -> DataFrame:
    """Add `injected`, the running total of capital injections including the current day."""
    return daily_df.withColumn("injected", running_total("injection", to_date()))


def carry_savings(
    daily_df: DataFrame, trade_indicator_col: str = "injection"
) -> DataFrame:
    """Forward-fill `bank_cash`, defaulting to 0, on days where `trade_indicator_col` is not null.

    On days with neither a bank balance nor a trade, `bank_cash` and `injected` are null.
    """
    last_balance = zero_if_null(F.last("bank_cash", ignorenulls=True).over(to_date()))
    is_recorded = _is_recorded(trade_indicator_col)
    measures = {"bank_cash": last_balance, "injected": F.col("injected")}
    return daily_df.withColumns(
        {name: F.when(is_recorded, value) for name, value in measures.items()}
    )


def _is_recorded(trade_indicator_col: str) -> Column:
    return F.isnotnull("bank_cash") | F.isnotnull(trade_indicator_col)
