"""Input tables from a data directory, plus intermediate results shared by many queries."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame

from tallyworth.analytics import month_end
from tallyworth.operators import (
    bundles,
    history,
    holdings,
    positions,
    prices,
    quotes,
    valuation,
)
from tallyworth.operators.ledger import capital_trades
from tallyworth.sources.feeds import read_quotes
from tallyworth.sources.tables import Tables
from tallyworth.workspace import materialize

# Fixed reference times for the predefined queries. The underlying jobs take these as arguments.
RUN_DATE = date(2020, 12, 31)
LAST_REFRESH = datetime(2020, 12, 1, tzinfo=timezone.utc)
TRAINING_CUTOFF = datetime(2020, 7, 1, tzinfo=timezone.utc)


class Inputs(Tables):
    """`Tables` plus results under the standard conventions. Only `stored_closes` materializes."""

    @cached_property
    def prices(self) -> DataFrame:
        """One accepted price per portfolio, day and asset."""
        return prices.accepted_prices(self.asset_values)

    @cached_property
    def valuation_dates(self) -> DataFrame:
        """Each portfolio's latest price date."""
        return prices.valuation_date(self.asset_values)

    @cached_property
    def flows(self) -> DataFrame:
        """The net quantity change per position and day."""
        return positions.daily_flows(self.ledger_entries)

    @cached_property
    def valued(self) -> DataFrame:
        """Positions marked to market."""
        return valuation.valued_positions(self.ledger_entries, self.asset_values)

    @cached_property
    def trades(self) -> DataFrame:
        """Capital trades with all columns, valued at the trade-date price."""
        return valuation.value_trades(capital_trades(self.ledger_entries), self.prices)

    @cached_property
    def trade_bundles(self) -> DataFrame:
        """Dated capital trades, pre-aggregated before pricing for queries that only need totals."""
        return bundles.value_trade_groups(self.ledger_entries, self.prices)

    @cached_property
    def holdings(self) -> DataFrame:
        """The holdings snapshot."""
        return holdings.current_holdings(
            self.ledger_entries, self.asset_values, self.cash_accounts
        )

    @cached_property
    def invested_holdings(self) -> DataFrame:
        """The holdings snapshot without bank accounts."""
        return holdings.current_holdings(self.ledger_entries, self.asset_values)

    @cached_property
    def history(self) -> DataFrame:
        """The full balance history."""
        return history.balance_history(*self.dated_sheets, self.portfolio_params)

    @cached_property
    def month_end_assets(self) -> DataFrame:
        """Open asset positions at each month end."""
        return month_end.compute_month_end_assets(
            self.ledger_entries, self.asset_values
        )

    @cached_property
    def monthly_net_worth(self) -> DataFrame:
        """Net worth at each month end."""
        return month_end.compute_month_end_net_worth(*self.dated_sheets)

    @cached_property
    def quotes(self) -> DataFrame:
        """All valid quotes parsed from the feed responses."""
        return read_quotes(self.quote_payloads)

    @cached_property
    def closes(self) -> DataFrame:
        """One closing price per feed, code and day."""
        return quotes.quote_history(self.quotes)

    @cached_property
    def stored_closes(self) -> DataFrame:
        """Materialized `closes`, so queries that reuse them parse the payloads only once."""
        return materialize(self.closes)

    @cached_property
    def home_closes(self) -> DataFrame:
        """`stored_closes` in the home currency."""
        return quotes.home_currency_closes(self.stored_closes)
