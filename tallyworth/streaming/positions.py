"""Streaming jobs that update positions and market values from ledger entries and prices."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworth.functions.money import market_value, total
from tallyworth.operators.holdings import drop_closed, net_positions
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import drop_incomplete, is_cash, filter_movements
from tallyworth.operators.prices import accepted_prices, last_prices
from tallyworth.operators.series import union_by_name
from tallyworth.schemas import ASSET_KEY, POSITION_KEY, PRICE_KEY
from tallyworth.sinks.keyed_table import KeyedTable
from tallyworth.sources.tables import StreamingTables
from tallyworth.streaming.base import StreamJob, upsert_changes
from tallyworth.workspace import materialize_as_parquet, run_concurrently

_POSITION_COLUMNS = (
    "portfolio_id BIGINT, name STRING, account_class STRING, unit_type STRING"
)


class NetPositions(StreamJob):
    """Track each position's net quantity, along with the count and date range of its movements."""

    @cached_property
    def positions(self) -> KeyedTable:
        """One row per position, including closed and negative positions."""
        measures = "qty DECIMAL(28,8), entries BIGINT, first_date DATE, last_date DATE"
        return self._table(
            "positions", f"{_POSITION_COLUMNS}, {measures}", POSITION_KEY
        )

    def result(self) -> DataFrame:
        return self.positions.read()

    def _writers(self, inputs: StreamingTables) -> dict[str, DataStreamWriter]:
        totals = (
            filter_movements(inputs.ledger_entries, self.conventions)
            .groupBy(*POSITION_KEY)
            .agg(
                total("qty").alias("qty"),
                F.count("*").alias("entries"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )
        )
        return {"positions": upsert_changes(totals, self.positions)}


class PortfolioValues(StreamJob):
    """Track the market value of each account class, using each open position's latest price.

    A late-arriving conflicting row invalidates a price and valuation falls back to an older one, so
    the full price history is retained. Each batch revalues only the portfolios that appear in it.
    """

    @cached_property
    def values(self) -> KeyedTable:
        """One row per account class with an open position, overwritten per portfolio."""
        schema = (
            "portfolio_id BIGINT, account_class STRING, positions BIGINT, "
            "unpriced_positions BIGINT, market_value DECIMAL(28,8)"
        )
        return self._table("values", schema, ["portfolio_id"])

    @cached_property
    def _quantities(self) -> KeyedTable:
        schema = f"{_POSITION_COLUMNS}, qty DECIMAL(28,8)"
        return self._table(
            "quantities", schema, POSITION_KEY, bucket_by=["portfolio_id"]
        )

    @cached_property
    def _prices(self) -> KeyedTable:
        schema = "portfolio_id BIGINT, date DATE, name STRING, unit_price DECIMAL(17,8)"
        return self._table("prices", schema, ["portfolio_id"])

    def result(self) -> DataFrame:
        return self.values.read()

    def _writers(self, inputs: StreamingTables) -> dict[str, DataStreamWriter]:
        trades = filter_movements(inputs.ledger_entries, self.conventions).filter(
            ~is_cash()
        )
        prices = drop_incomplete(inputs.asset_values.select(*PRICE_KEY, "unit_price"))
        events = union_by_name(trades.select(*POSITION_KEY, "qty"), prices)
        return {"values": events.writeStream.foreachBatch(self._apply)}

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        trades = events.filter(F.isnull("unit_price"))
        prices = events.filter(F.isnotnull("unit_price"))
        quantities = net_positions(
            union_by_name(self._quantities.read_keys(trades, batch_id - 1), trades)
        )
        affected_portfolios, *_ = run_concurrently(
            self.spark,
            lambda: materialize_as_parquet(events.select("portfolio_id").distinct()),
            lambda: self._quantities.replace(quantities, version=batch_id),
            lambda: self._prices.append(prices, version=batch_id),
        )
        open_positions = drop_closed(self._quantities.read_near(affected_portfolios))
        open_positions = lookup(
            open_positions, affected_portfolios, ["portfolio_id"], "left_semi"
        )
        values = (
            lookup(
                open_positions,
                last_prices(
                    accepted_prices(self._prices.read_keys(affected_portfolios))
                ),
                ASSET_KEY,
            )
            .groupBy("portfolio_id", "account_class")
            .agg(
                F.count("*").alias("positions"),
                F.count_if(F.isnull("last_price")).alias("unpriced_positions"),
                total(market_value("qty", "last_price")).alias("market_value"),
            )
        )
        self.values.replace(values, cleared=affected_portfolios, version=batch_id)
