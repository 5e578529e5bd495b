"""Quantities and market values of positions over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworth.analytics import ledger_audit, month_end
from tallyworth.jobs import values
from tallyworth.operators import matrices, positions, valuation
from tallyworth.plans.inputs import RUN_DATE, Inputs
from tallyworth.workspace import new_folder


def daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily quantity of each position since it opened, ordered by date."""
    inputs = Inputs(spark, data_dir)
    return positions.daily_positions(inputs.ledger_entries, inputs.asset_values)


def valued_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mark-to-market value of each position on every date that has a price."""
    return values.publish_valued_positions(
        Inputs(spark, data_dir), new_folder(spark, "values")
    )


def valued_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each owner capital flow at its trade-date price."""
    inputs = Inputs(spark, data_dir)
    return valuation.valued_trades(inputs.ledger_entries, inputs.asset_values)


def positions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot running quantities into a matrix of transaction dates by positions."""
    running_positions = positions.running_position(Inputs(spark, data_dir).flows)
    return matrices.label_positions(matrices.positions_wide(running_positions))


def positions_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the position matrix into rows with validity periods."""
    running_positions = positions.running_position(Inputs(spark, data_dir).flows)
    return matrices.positions_long(matrices.positions_wide(running_positions))


def asset_value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean market values as a matrix of dates by asset names."""
    return matrices.asset_value_matrix(Inputs(spark, data_dir).valued)


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each position was held or oversold."""
    return ledger_audit.compute_holding_periods(Inputs(spark, data_dir).flows)


def month_end_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open positions at each month end, valued at the last known price."""
    inputs = Inputs(spark, data_dir)
    return month_end.compute_month_end_positions(
        inputs.ledger_entries, inputs.asset_values
    )


def pivot_asset_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily mean market values into a named column for each of the most common assets."""
    return matrices.pivot_asset_values(Inputs(spark, data_dir).valued)


def daily_market_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily portfolio values using the latest manually entered price or market close."""
    output_dir = new_folder(spark, "values")
    return values.publish_daily_values(Inputs(spark, data_dir), output_dir, RUN_DATE)


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a monthly roll-forward from opening to closing value for each asset."""
    return values.publish_monthly_statements(
        Inputs(spark, data_dir), new_folder(spark, "values")
    )
