"""Intermediate steps of the balance history, and each derived measure alongside its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworth.operators import ledger, loan, savings, series
from tallyworth.operators.report_days import report_days
from tallyworth.operators.settings import with_settings
from tallyworth.operators.valuation import CLASS_VALUE_COLUMNS
from tallyworth.plans.inputs import Inputs
from tallyworth.schemas import PORTFOLIO_DAY_KEY
from tallyworth.sinks import reports
from tallyworth.workspace import new_folder


def capital_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that contribute or withdraw the owner's own capital."""
    return ledger.capital_trades(Inputs(spark, data_dir).ledger_entries)


def value_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capital trades with all columns, plus the trade-date price and capital injection."""
    return Inputs(spark, data_dir).trades


def daily_injections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net capital injection for each trade date."""
    return savings.daily_injections(Inputs(spark, data_dir).trade_bundles)


def cumulative_injections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of capital injections for each trade date."""
    return savings.cumulative_injections(daily_injections(spark, data_dir))


def bank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bank balances recorded on each day."""
    return savings.bank_totals(Inputs(spark, data_dir).cash_accounts)


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of bank totals and injections on portfolio and date."""
    return series.align_series(
        bank_totals(spark, data_dir), daily_injections(spark, data_dir)
    )


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aligned bank totals and injections, with nulls replaced by 0."""
    return series.zero_fill(align_series(spark, data_dir), ["bank_cash", "injection"])


def carry_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill bank cash and cumulative injections across bank balance and trade dates."""
    return savings.carry_savings(
        savings.cumulative_injections(align_series(spark, data_dir))
    )


def attach_savings_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the savings columns for each report date, leaving gaps null."""
    data = Inputs(spark, data_dir)
    daily_df = with_settings(
        _report_days(data), data.portfolio_params, "monthly_target"
    )
    return savings.attach_savings_detail(daily_df).select(
        *PORTFOLIO_DAY_KEY, *savings.SAVINGS_COLUMNS
    )


def attach_liabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report date with the loan balance recorded that day."""
    data = Inputs(spark, data_dir)
    return loan.attach_liabilities(
        _report_days(data).select(*PORTFOLIO_DAY_KEY), data.liabilities
    )


def attach_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report date with the interest paid that day."""
    data = Inputs(spark, data_dir)
    return loan.attach_interest(
        _report_days(data).select(*PORTFOLIO_DAY_KEY), data.ledger_entries
    )


def cumulative_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative interest in whole dollars for each report date."""
    return loan.cumulative_interest(attach_interest(spark, data_dir))


def savings_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and target savings for each report date."""
    return _select_history_columns(spark, data_dir, "savings_change", "savings_target")


def net_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net worth and its components."""
    component_cols = ("bank_cash", "owed_cash", *CLASS_VALUE_COLUMNS, "liabilities")
    return _select_history_columns(spark, data_dir, *component_cols, "net_worth")


def loan_to_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of the loan balance to gross assets."""
    return _select_history_columns(spark, data_dir, "liabilities", "net_worth", "lvr")


def principal_repaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan principal repaid to date."""
    return _select_history_columns(spark, data_dir, "liabilities", "principal_repaid")


def leveraged_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of leveraged assets, net of interest paid."""
    return _select_history_columns(
        spark, data_dir, "leveraged_value", "interest_paid", "leveraged_net"
    )


def leveraged_base100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net value of leveraged assets, indexed so that the amount borrowed is 100."""
    return _select_history_columns(
        spark, data_dir, "leveraged_net", "leveraged_base100"
    )


def loan_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7% and 10% growth targets for leveraged assets."""
    return _select_history_columns(
        spark, data_dir, "leveraged_base100", *loan.loan_target_columns()
    )


def savings_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total savings and their components."""
    component_cols = (
        "bank_cash",
        "injected",
        "interest_paid",
        "principal_repaid",
        "owed_cash",
    )
    return _select_history_columns(
        spark, data_dir, *component_cols, "savings_total", "savings_change"
    )


def rebase_to_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net worth and its change since the first report date."""
    return _select_history_columns(spark, data_dir, "net_worth", "net_worth_change")


def capital_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in net worth that is not attributable to savings."""
    return _select_history_columns(
        spark, data_dir, "net_worth_change", "savings_change", "capital_gain"
    )


def write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the balance history to CSV and read it back."""
    output_dir = new_folder(spark, "history")
    output_df = reports.write_history(Inputs(spark, data_dir).history, output_dir)
    return reports.read_csv(spark, f"{output_dir}/history", output_df.schema)


def _report_days(data: Inputs) -> DataFrame:
    return report_days(data.ledger_entries, data.asset_values, data.cash_accounts)


def _select_history_columns(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return Inputs(spark, data_dir).history.select(*PORTFOLIO_DAY_KEY, *names)
