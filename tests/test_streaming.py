"""Tests that streaming results are independent of arrival order, batching, failures and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallyworth.cli import STREAMS
from tallyworth.sinks.small_files import SmallFileStore
from tallyworth.sources.tables import StreamingTables
from tallyworth.streaming.cash import WeeklyCashFlows
from tallyworth.streaming.exports import ExportIngest
from tallyworth.streaming.positions import PortfolioValues
from tallyworth.streaming.quotes import LatestQuotes, PriceAlerts
from tallyworth.streaming.trades import TradePricing
from tests.activity import SparkActivityTracker
from tests.comparison import assert_matches_sql
from tests.messy_tables import generate_messy_tables
from tests.rows import (
    asx_payload,
    collect_multiset,
    make_multiset,
    entry,
    export,
    payload,
    price,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends input rows, processes them with a new job and returns it."""

    def run_job(job_class, **rows_by_table):
        job = job_class(spark, tmp_path / "out")
        job.catch_up(
            StreamingTables(spark, write_tables(tmp_path / "in", **rows_by_table))
        )
        return job

    return run_job


def inject_commit_failures(
    patch: pytest.MonkeyPatch, after: bool, table: str = ""
) -> None:
    """Make the job fail just before, or just after, each commit to the matching tables."""
    original_publish = SmallFileStore.publish

    def publish_with_failure(store: SmallFileStore, name: str, text: str) -> None:
        should_fail = table in store.folder
        if after or not should_fail:
            original_publish(store, name, text)
        if should_fail:
            raise OSError("stopped for the test")

    patch.setattr(SmallFileStore, "publish", publish_with_failure)


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_after_restart(
    deliver, tmp_path, monkeypatch, name
):
    tables = generate_messy_tables(seed=2).items()
    batch_1, batch_2, batch_3 = (
        {table: rows[i::3] for table, rows in tables} for i in range(3)
    )
    deliver(STREAMS[name], **batch_1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_commit_failures(patch, after=True)
        deliver(STREAMS[name], **batch_2)
    job = deliver(STREAMS[name], **batch_3)
    assert_matches_sql(job.result(), f"stream_{name}", tmp_path / "in")


def test_late_response_retracts_alert(deliver):
    def make_tick(hour: int, close: int) -> dict:
        return asx_payload(
            "AAA", "2020-01-01", close, fetched_at=f"2020-01-01T{hour}:00"
        )

    job = deliver(
        PriceAlerts,
        quote_payloads=[make_tick(10, 200), make_tick(11, 100), make_tick(13, 110)],
    )
    assert collect_multiset(job.result(), "price", "direction") == make_multiset(
        (100, "down"), (110, "up")
    )
    job = deliver(PriceAlerts, quote_payloads=[make_tick(12, 105), make_tick(14, 99)])
    assert collect_multiset(job.result(), "previous_price", "price") == make_multiset(
        (200, 100), (110, 99)
    )


def test_retracts_conflicting_price_and_removes_closed_account_class(deliver):
    purchases = [
        entry("2020-01-01", "Fund", 2),
        entry("2020-01-01", "Fund", 1, "leveraged"),
    ]
    prices = [price("2020-01-01", "Fund", 10), price("2020-02-01", "Fund", 20)]
    job = deliver(PortfolioValues, ledger_entries=purchases, asset_values=prices)
    assert collect_multiset(job.result(), "market_value") == make_multiset((40,), (20,))
    job = deliver(
        PortfolioValues,
        ledger_entries=[entry("2020-03-01", "Fund", -1, "leveraged")],
        asset_values=[price("2020-02-01", "Fund", 2)],
    )
    assert collect_multiset(
        job.result(), "account_class", "market_value"
    ) == make_multiset(("index", 20))


def test_trade_joins_prices_entered_within_seven_days(deliver):
    def make_entered_at(**offset) -> dict:
        return {"entered_at": (datetime(2020, 1, 15) + timedelta(**offset)).isoformat()}

    price_events = [
        (1, make_entered_at(days=-7)),
        (2, make_entered_at(days=7)),
        (3, make_entered_at(days=7, microseconds=1)),
    ]
    price_events += [(4, make_entered_at(days=-8)), (4, make_entered_at(days=8))]
    prices = [
        price("2020-01-01", "Fund", unit_price, **overrides)
        for unit_price, overrides in price_events
    ]
    trade = entry("2020-01-01", "Fund", 1, **make_entered_at())
    deliver(TradePricing, ledger_entries=[trade], asset_values=prices[:1])
    job = deliver(TradePricing, asset_values=prices)
    assert collect_multiset(job.result(), "unit_price") == make_multiset((1,), (2,))


def test_small_batch_reads_only_affected_month(spark, deliver):
    join_keys = [(f"2020-{1 + i % 12:02}-01", f"Fund {i}") for i in range(6000)]
    trades, prices = (
        [make_row(*key, 1) for key in join_keys] for make_row in (entry, price)
    )
    deliver(TradePricing, ledger_entries=trades, asset_values=prices)
    activity = SparkActivityTracker(spark)
    job = deliver(TradePricing, asset_values=[price(*join_keys[0], 2)])
    assert 0 < activity.rows_read() < 3 * 6000 / 10
    assert job.result().count() == 6001


def test_late_entries_are_written_to_side_table(deliver):
    entries = [
        entry("2020-01-01", "cash", qty, unit_type="dollars", entered_at=entered_at)
        for qty, entered_at in ((1, "2020-01-08T23:59:59"), (2, "2020-01-09"))
    ]
    job = deliver(WeeklyCashFlows, ledger_entries=entries)
    assert collect_multiset(
        job.result(), "entries", "late_entries", "cash_in"
    ) == make_multiset((1, 1, 1))
    assert collect_multiset(job.late_entries.read(), "qty") == make_multiset((2,))


def test_failed_response_is_quarantined_once_and_preserves_existing_quotes(deliver):
    rate_limit_response = payload("asx", "AAA", {"Note": "slow down"})
    deliver(
        LatestQuotes,
        quote_payloads=[asx_payload("AAA", "2020-01-01", 5), rate_limit_response],
    )
    job = deliver(LatestQuotes, quote_payloads=[rate_limit_response])
    assert collect_multiset(job.result(), "close_price") == make_multiset((5,))
    assert collect_multiset(job.failed_responses.read(), "body") == make_multiset(
        (rate_limit_response["body"],)
    )


def test_export_ingest_is_atomic_on_mid_batch_failure(deliver, monkeypatch):
    old_export = export(
        "2020-01-01", export_id=1, liabilities=[",1", "x"], cash_accounts=[",bank,1"]
    )
    new_export = export(
        "2020-01-02", export_id=2, liabilities=[",2"], asset_values=["y"]
    )
    job = deliver(ExportIngest, workbook_exports=[old_export])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failures(patch, after=False, table="liabilities")
        deliver(ExportIngest, workbook_exports=[new_export])
    assert collect_multiset(job.workbooks().lines(), "export_id") == {(1,): 3}

    workbooks = deliver(ExportIngest).workbooks()
    assert collect_multiset(workbooks.lines(), "export_id") == {(2,): 2}
    assert collect_multiset(workbooks.bad_lines, "reason", "line") == make_multiset(
        ("bad_shape", "y")
    )
