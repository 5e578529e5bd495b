"""Test that decimal overflows are reported and do not block other portfolios."""

from __future__ import annotations

import pytest

from tallyworth import Tables
from tallyworth.jobs import models, prices, reports, values
from tests.examples import series_payload
from tests.rows import (
    collect_multiset,
    make_multiset,
    balance,
    day,
    entry,
    listing,
    payload,
    price,
)
from tests.test_jobs import stored

DAY = "2020-12-31"


@pytest.fixture
def tables(spark, example) -> Tables:
    """Build three portfolios: no overflow in 1, a sum overflow in 2 and a value overflow in 3."""
    holdings = [
        (1, "A", 2, 3),
        (2, "A", 9e11, 1e8),
        (2, "B", 9e11, 1e8),
        (3, "A", 9e11, 9e8),
    ]
    dataset = example(
        ledger_entries=[
            entry(DAY, name, qty, portfolio_id=portfolio_id)
            for portfolio_id, name, qty, _ in holdings
        ],
        asset_values=[
            price(DAY, name, unit_price, portfolio_id=portfolio_id)
            for portfolio_id, name, _, unit_price in holdings
        ],
        liabilities=[
            balance(DAY, 0, portfolio_id=portfolio_id) for portfolio_id in (1, 2, 3)
        ],
    )
    return Tables(spark, dataset.folder)


def test_history_reports_overflows(spark, tables, tmp_path):
    history_df = reports.publish_history(tables, str(tmp_path))
    assert collect_multiset(
        history_df, "portfolio_id", "index_value", "net_worth"
    ) == make_multiset((1, 6, 6), (2, None, None), (3, 0, 0))
    assert stored(
        spark, tmp_path, "history_overflows", "portfolio_id", "overflow"
    ) == make_multiset((2, "total_too_large"), (3, "value_too_large"))


def test_holdings_and_valued_positions_report_overflows(spark, tables, tmp_path):
    assert reports.publish_holdings(tables, str(tmp_path)).count() == 4
    assert values.publish_valued_positions(tables, str(tmp_path)).count() == 4
    for table_name in ("holdings_overflows", "position_overflows"):
        assert stored(spark, tmp_path, table_name, "portfolio_id") == make_multiset(
            (3,)
        )


def test_daily_values_and_statements_report_overflows(spark, tables, tmp_path):
    daily_df = values.publish_daily_values(tables, str(tmp_path), day(DAY))
    assert collect_multiset(daily_df, "portfolio_id", "market_value") == make_multiset(
        (1, 6), (2, None), (3, None)
    )
    assert stored(
        spark, tmp_path, "daily_value_overflows", "portfolio_id"
    ) == make_multiset((2,), (3,))
    assert values.publish_monthly_statements(tables, str(tmp_path)).count() == 4
    incomplete_rows = stored(
        spark, tmp_path, "incomplete_statements", "portfolio_id", "reason"
    )
    assert incomplete_rows == make_multiset((3, "overflow"))


def test_allocation_shares_are_computed_when_total_overflows(tables, tmp_path):
    segmented_df = models.segment_portfolios(tables, str(tmp_path))
    assert collect_multiset(
        segmented_df, "portfolio_id", "index_share"
    ) == make_multiset((1, 1), (2, 1))


def test_fx_conversion_uses_last_rate_in_payload_and_reports_overflow(
    spark, example, tmp_path
):
    fx_bars = ",".join(
        f'"{DAY}":{{"4. close":"{rate}"}}' for rate in ("0.25", "2", "0.5")
    )
    dataset = example(
        asset_info=[listing(code, code, "NYSE") for code in ("BIG", "SMALL")],
        quote_payloads=[
            payload("fx", "AUDUSD", f'{{"Time Series FX (Daily)":{{{fx_bars}}}}}'),
            series_payload("us", "BIG", {DAY: 500_000_000}),
            series_payload("us", "SMALL", {DAY: 4}),
        ],
    )
    price_list_df = prices.publish_price_list(
        Tables(spark, dataset.folder), str(tmp_path), day(DAY)
    )
    assert collect_multiset(price_list_df, "name", "unit_price") == make_multiset(
        ("BIG", None), ("SMALL", 8), ("cash", 1)
    )
    overflow_rows = stored(
        spark, tmp_path, "oversized_quotes", "code", "close_price", "rate"
    )
    assert overflow_rows == make_multiset(("BIG", 500_000_000, 0.5))
