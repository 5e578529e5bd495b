"""Jobs that publish position valuations, daily market values and monthly statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.analytics.daily_values import daily_market_values
from tallyworth.analytics.statements import monthly_statements
from tallyworth.conventions import STANDARD, Conventions
from tallyworth.operators.quotes import home_currency_closes, quote_history
from tallyworth.operators.valuation import valued_positions
from tallyworth.sinks.reports import write_table
from tallyworth.sources.feeds import read_quotes
from tallyworth.sources.tables import Tables
from tallyworth.workspace import materialize


def publish_valued_positions(
    tables: Tables, output_dir: str, conventions: Conventions = STANDARD
) -> DataFrame:
    """Write and return `valued_positions`. Report numeric overflows in `position_overflows`."""
    positions_df = valued_positions(
        tables.ledger_entries, tables.asset_values, conventions
    )
    positions_df = write_table(positions_df, output_dir, "valued_positions")
    reason = F.when(F.isnull("qty_cum"), "quantity_too_large").otherwise(
        "value_too_large"
    )
    overflows_df = positions_df.filter(F.isnull("market_value")).withColumn(
        "reason", reason
    )
    write_table(overflows_df, output_dir, "position_overflows")
    return positions_df


def publish_daily_values(
    tables: Tables, output_dir: str, run_date: date, conventions: Conventions = STANDARD
) -> DataFrame:
    """Write and return `daily_market_values` through `run_date`.

    Numeric overflows are reported in `daily_value_overflows`.
    """
    closes_df = materialize(
        quote_history(read_quotes(tables.quote_payloads, conventions))
    )
    daily_df = daily_market_values(
        tables.ledger_entries,
        tables.asset_values,
        tables.asset_info,
        home_currency_closes(closes_df, conventions),
        run_date,
        conventions,
    )
    daily_df = write_table(daily_df, output_dir, "daily_market_values")
    write_table(
        daily_df.filter(F.isnull("market_value")), output_dir, "daily_value_overflows"
    )
    return daily_df


def publish_monthly_statements(
    tables: Tables, output_dir: str, conventions: Conventions = STANDARD
) -> DataFrame:
    """Write and return `monthly_statements`. Report null gains in `incomplete_statements`."""
    statements_df = monthly_statements(
        tables.ledger_entries, tables.asset_values, conventions
    )
    statements_df = materialize(statements_df)
    write_table(
        statements_df.filter(F.isnotnull("reason")), output_dir, "incomplete_statements"
    )
    return write_table(statements_df.drop("reason"), output_dir, "monthly_statements")
