"""Intermediate steps from ledger entries to daily market values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworth.functions import measures
from tallyworth.operators import ledger, matrices, positions, series, valuation
from tallyworth.operators.settings import with_settings
from tallyworth.plans.inputs import Inputs
from tallyworth.schemas import PORTFOLIO_DAY_KEY


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger entries with no missing values."""
    return ledger.drop_incomplete(Inputs(spark, data_dir).ledger_entries)


def daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net quantity change per position and day."""
    return Inputs(spark, data_dir).flows


def running_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily flows with each position's running quantity."""
    return positions.running_position(Inputs(spark, data_dir).flows)


def sort_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort running quantities by date, class, name and unit type."""
    running_positions = running_position(spark, data_dir)
    return positions.sort_positions(running_positions.select(*positions.DAILY_COLUMNS))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every date from the calendar start to each portfolio's valuation date."""
    return positions.calendar(Inputs(spark, data_dir).valuation_dates)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each portfolio's date spine from its calendar and any flow dates outside it."""
    return positions.date_spine(
        calendar(spark, data_dir), Inputs(spark, data_dir).flows
    )


def fill_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each position's quantity over the date spine, starting from its opening date."""
    return positions.fill_positions(
        Inputs(spark, data_dir).flows, date_spine(spark, data_dir)
    )


def mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value positions on every price date, including dates before the calendar start."""
    inputs = Inputs(spark, data_dir)
    return valuation.mark_to_market(inputs.flows, inputs.prices)


def value_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum market value per day and account class."""
    return valuation.value_by_class(Inputs(spark, data_dir).valued)


def value_by_class_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily market value into one column per account class."""
    return valuation.value_by_class_wide(Inputs(spark, data_dir).valued)


def value_by_asset_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day with the mean market value of each asset valued that day."""
    return matrices.value_by_asset_wide(Inputs(spark, data_dir).valued)


def owed_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the value of ledger cash per day across all account classes."""
    return valuation.owed_cash(Inputs(spark, data_dir).valued)


def days_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valued day with the days elapsed since the portfolio's first valued day."""
    daily_df = Inputs(spark, data_dir).valued.select(*PORTFOLIO_DAY_KEY).distinct()
    return daily_df.withColumn("days", series.days_since_start())


def compound_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound the owner's principal at 10% a year from the first valued day."""
    params = Inputs(spark, data_dir).portfolio_params
    daily_df = with_settings(
        days_since_start(spark, data_dir), params, "curve_principal"
    )
    curve = measures.compound_value(F.col("curve_principal"), 0.1, F.col("days"))
    return daily_df.withColumn("curve_10", curve)
