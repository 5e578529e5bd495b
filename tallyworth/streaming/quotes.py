"""Streaming jobs that update latest closing prices and price alerts from feed responses."""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworth.operators.joins import lookup
from tallyworth.operators.quotes import CLOSE_COLUMNS, select_latest_close
from tallyworth.operators.series import union_by_name
from tallyworth.operators.sliced_window import SlicedWindow
from tallyworth.schemas import LISTING_KEY, TABLE_SCHEMAS
from tallyworth.sinks.keyed_table import KeyedTable
from tallyworth.sources.feeds import (
    failed_responses,
    explode_quotes,
    read_quotes,
    read_responses,
)
from tallyworth.sources.tables import StreamingTables, repartition_documents
from tallyworth.streaming.base import StreamJob
from tallyworth.workspace import materialize, run_concurrently

# Minimum price change that triggers an alert, as a fraction of the previous price.
ALERT_CHANGE_THRESHOLD = Decimal("0.1")

_RESPONSE_SCHEMA = "feed STRING, code STRING, payload_id BIGINT, fetched_at TIMESTAMP"
_QUOTE_SCHEMA = (
    f"{_RESPONSE_SCHEMA}, close_date DATE, close_price DECIMAL(17,8), place INT"
)
_TICK_KEY = (*LISTING_KEY, "payload_id")


class LatestQuotes(StreamJob):
    """Track the latest close per listing. Late-arriving older closes never overwrite newer ones."""

    @cached_property
    def latest(self) -> KeyedTable:
        """One quote per feed and code."""
        return self._table("latest_quotes", _QUOTE_SCHEMA, LISTING_KEY)

    @cached_property
    def failed_responses(self) -> KeyedTable:
        """Deduplicated responses that contained no valid quotes."""
        return self._table(
            "failed_responses", TABLE_SCHEMAS["quote_payloads"], ["payload_id"]
        )

    def result(self) -> DataFrame:
        return self.latest.read().select(*CLOSE_COLUMNS)

    def _writers(self, inputs: StreamingTables) -> dict[str, DataStreamWriter]:
        return {
            "latest_quotes": inputs.quote_payloads.writeStream.foreachBatch(self._apply)
        }

    def _apply(self, payloads: DataFrame, batch_id: int) -> None:
        responses = materialize(
            read_responses(repartition_documents(payloads), self.conventions)
        )
        quotes = explode_quotes(responses)
        candidates = union_by_name(
            self.latest.read_keys(quotes, up_to=batch_id - 1), quotes
        )
        run_concurrently(
            self.spark,
            lambda: self.latest.replace(
                select_latest_close(candidates, *LISTING_KEY), version=batch_id
            ),
            lambda: self.failed_responses.replace(
                failed_responses(responses), version=batch_id
            ),
        )


class PriceAlerts(StreamJob):
    """Emit an alert for each large change in a listing's price between consecutive responses.

    A *tick* is a listing's latest close within one response. Ticks are ordered by fetch time, so a
    late-arriving response can retract or update the alert for the following tick.
    """

    @cached_property
    def alerts(self) -> KeyedTable:
        """One row per tick that triggers an alert."""
        schema = (
            f"{_RESPONSE_SCHEMA}, close_date DATE, previous_price DECIMAL(17,8), "
            "price DECIMAL(17,8), direction STRING"
        )
        return self._table("alerts", schema, _TICK_KEY, bucket_by=LISTING_KEY)

    @cached_property
    def _ticks(self) -> KeyedTable:
        return self._table("ticks", _QUOTE_SCHEMA, LISTING_KEY)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("fetched_at")

    def _writers(self, inputs: StreamingTables) -> dict[str, DataStreamWriter]:
        return {"alerts": inputs.quote_payloads.writeStream.foreachBatch(self._apply)}

    def _apply(self, payloads: DataFrame, batch_id: int) -> None:
        """Recompute alerts only from each listing's earliest new tick onward."""
        quotes = read_quotes(repartition_documents(payloads), self.conventions)
        self._ticks.append(select_latest_close(quotes, *_TICK_KEY), batch_id)
        new_ticks = self._ticks.written_in(batch_id)
        start_times = new_ticks.groupBy(*LISTING_KEY).agg(
            F.min("fetched_at").alias("start")
        )
        is_affected = F.col("fetched_at") >= F.col("start")

        ticks = lookup(
            self._ticks.read_near(new_ticks), start_times, LISTING_KEY, "inner"
        )
        existing_alerts = lookup(
            self.alerts.read_near(new_ticks), start_times, LISTING_KEY, "inner"
        )
        preceding_ticks = (
            ticks.filter(~is_affected)
            .groupBy(*LISTING_KEY)
            .agg(
                F.max(F.struct("fetched_at", "payload_id", "close_price")).alias("tick")
            )
            .select(*LISTING_KEY, "tick.*")
        )
        self.alerts.replace(
            price_alerts(
                union_by_name(ticks.filter(is_affected).distinct(), preceding_ticks)
            ),
            cleared=existing_alerts.filter(is_affected),
            version=batch_id,
        )


def price_alerts(
    ticks: DataFrame, threshold: Decimal = ALERT_CHANGE_THRESHOLD
) -> DataFrame:
    """Return ticks whose price rose or fell by at least `threshold` times the previous price."""
    window = SlicedWindow(keys=LISTING_KEY, order=["fetched_at", "payload_id"])
    change = F.col("price") - F.col("previous_price")
    return (
        window.lag(window.slice(ticks), "previous_price", "close_price")
        .withColumnRenamed("close_price", "price")
        .filter(F.abs(change) >= F.col("previous_price") * threshold)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )
