"""Streaming job that joins trades to same-day prices, regardless of which is entered first."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworth.functions.money import market_value
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import capital_trades, drop_incomplete
from tallyworth.operators.series import union_by_name
from tallyworth.schemas import PRICE_KEY
from tallyworth.sinks.keyed_table import KeyedTable
from tallyworth.sources.tables import StreamingTables
from tallyworth.streaming.base import StreamJob
from tallyworth.workspace import run_concurrently

# A trade matches a price only if they were entered at most this many hours apart.
MATCH_WINDOW_HOURS = 168

_MATCH_WINDOW_MICROS = MATCH_WINDOW_HOURS * 3600 * 1_000_000
_PRICE_KEY_SCHEMA = "portfolio_id BIGINT, date DATE, name STRING"
_TRADE_SCHEMA = f"entry_id BIGINT, {_PRICE_KEY_SCHEMA}, qty DECIMAL(20,8)"


class TradePricing(StreamJob):
    """Join each capital trade to every distinct matching price for its asset and date.

    Either side may arrive at any time, so both are persisted in tables. A stream-stream join would
    need unbounded state and would send all rows for a hot key (asset and date) to a single task.
    """

    @cached_property
    def priced_trades(self) -> KeyedTable:
        """Append-only table with one row per trade and price."""
        schema = f"{_TRADE_SCHEMA}, unit_price DECIMAL(17,8), injection DECIMAL(28,8)"
        return self._table("priced_trades", schema, PRICE_KEY, by_month="date")

    @cached_property
    def _trades(self) -> KeyedTable:
        return self._table(
            "trades", f"{_TRADE_SCHEMA}, typed BIGINT", PRICE_KEY, by_month="date"
        )

    @cached_property
    def _offers(self) -> KeyedTable:
        schema = f"{_PRICE_KEY_SCHEMA}, unit_price DECIMAL(17,8), opens BIGINT, closes BIGINT"
        return self._table("offers", schema, PRICE_KEY, by_month="date")

    def result(self) -> DataFrame:
        return self.priced_trades.read()

    def _writers(self, inputs: StreamingTables) -> dict[str, DataStreamWriter]:
        entered_at_micros = F.unix_micros("entered_at").alias("typed")
        trades = capital_trades(inputs.ledger_entries, self.conventions)
        events = union_by_name(
            drop_incomplete(trades, PRICE_KEY).select(
                "entry_id", *PRICE_KEY, "qty", entered_at_micros
            ),
            drop_incomplete(
                inputs.asset_values.select(*PRICE_KEY, "unit_price", entered_at_micros)
            ),
        )
        return {"priced_trades": events.writeStream.foreachBatch(self._apply)}

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        is_price = F.isnotnull("unit_price")
        run_concurrently(
            self.spark,
            lambda: self._trades.append(events.filter(~is_price), batch_id),
            lambda: self._offers.append(_offers(events.filter(is_price)), batch_id),
        )
        new_intervals = self._offers.written_in(batch_id)
        output_table = self.priced_trades
        new_trades = self._trades.written_in(batch_id)
        new_trade_matches = _join_trades_to_prices(
            new_trades, self._offers.read_near(new_trades)
        )
        existing_trade_matches = _join_trades_to_prices(
            self._trades.read_near(new_intervals, batch_id - 1), new_intervals
        ).join(
            output_table.read_keys(new_intervals),
            ["entry_id", "unit_price"],
            "left_anti",
        )
        output_table.append(
            new_trade_matches.unionByName(existing_trade_matches), batch_id
        )


def _offers(prices: DataFrame) -> DataFrame:
    """Compute the intervals of trade entry times that each price matches.

    Duplicate prices entered close together have overlapping intervals, which are merged so that any
    number of duplicates collapses to a few rows.
    """
    return prices.groupBy(
        *PRICE_KEY, "unit_price", F.floor(F.col("typed") / _MATCH_WINDOW_MICROS)
    ).agg(
        (F.min("typed") - _MATCH_WINDOW_MICROS).alias("opens"),
        (F.max("typed") + _MATCH_WINDOW_MICROS).alias("closes"),
    )


def _join_trades_to_prices(trades: DataFrame, price_intervals: DataFrame) -> DataFrame:
    return (
        lookup(trades, price_intervals, PRICE_KEY, "inner")
        .filter(F.col("typed").between(F.col("opens"), F.col("closes")))
        .select("entry_id", *PRICE_KEY, "qty", "unit_price")
        .distinct()
        .withColumn("injection", market_value("qty", "unit_price"))
    )
