"""Tests against hand-calculated reports for a small portfolio and variations of it."""

from __future__ import annotations

import random
from dataclasses import replace
from decimal import Decimal

import pytest

from tallyworth import STANDARD
from tallyworth.operators import matrices, positions, valuation
from tallyworth.operators.history import balance_history, unleveraged_history
from tallyworth.operators.holdings import current_holdings, sort_holdings
from tallyworth.operators.prices import valuation_date
from tallyworth.operators.quotes import current_prices
from tallyworth.sources.feeds import read_quotes
from tests.rows import (
    asx_payload,
    collect_multiset,
    make_multiset,
    balance,
    day,
    entry,
    make_dataframe,
    listing,
    payload,
    price,
)

LEDGER = [
    entry("2018-08-03", "AusFund", 100),
    entry("2018-08-03", "Coin", 2, "speculative"),
    entry("2019-01-15", "AusFund", 10),
    entry("2019-10-30", "UsFund", 1000, "leveraged", kind="loan drawdown"),
    entry("2019-10-30", "Coin", -2, "speculative", kind="sell"),
    entry("2019-10-30", "cash", 1600, "speculative", "dollars", "proceeds from sale"),
    entry("2019-11-15", "cash", -200, "leveraged", "dollars", "loan interest"),
    entry("2019-11-30", "cash", "-450.75", "leveraged", "dollars", "loan interest"),
    entry("2019-11-30", "cash", 120, "index", "dollars", "dividend"),
    entry("2019-12-31", "cash", "-440.90", "leveraged", "dollars", "loan interest"),
    entry("2019-12-31", "AusFund", 20, "speculative"),
    entry("2020-01-10", "AusFund", 5),
]
PRICES = [
    price(date, name, unit_price)
    for date, prices in {
        "2018-08-03": {"AusFund": 80, "Coin": 500, "cash": 1},
        "2019-10-30": {"AusFund": 85, "Coin": 800, "UsFund": "149.949", "cash": 1},
        "2019-11-30": {"AusFund": 86, "UsFund": 152, "cash": 1},
        "2019-12-31": {"AusFund": 90, "Coin": 700, "UsFund": 155, "cash": 1},
    }.items()
    for name, unit_price in prices.items()
]
BANK = [
    balance("2018-08-03", 4451),
    balance("2019-10-30", 20000),
    balance("2019-10-30", 1000, "other bank"),
    balance("2019-12-31", 22000),
    balance("2019-12-31", 1500, "other bank"),
]
LOAN = [
    balance("2018-08-03", 0),
    balance("2019-10-30", 149949),
    balance("2019-11-30", 149000),
    balance("2019-12-31", 148000),
]

# Excludes the closed Coin position and includes units bought after the valuation date. The main
# account balance is 22,000 minus 1,720 of earmarked cash.
EXPECTED_HOLDINGS = [
    ("UsFund", 1000, 155, "leveraged", "units", 155000),
    ("main bank", 20280, 1, "savings", "dollars", 20280),
    ("AusFund", 115, 90, "index", "units", 10350),
    ("AusFund", 20, 90, "speculative", "units", 1800),
    ("cash", 1600, 1, "speculative", "dollars", 1600),
    ("other bank", 1500, 1, "savings", "dollars", 1500),
    ("cash", 120, 1, "index", "dollars", 120),
]

# The second and last dates have a trade but no price or loan, and the fourth has no bank balance.
# The 2019-11-15 interest does not fall on a report date, and 891.65 is truncated to 891.
REPORT_DATES = [
    "2018-08-03",
    "2019-01-15",
    "2019-10-30",
    "2019-11-30",
    "2019-12-31",
    "2020-01-10",
]
EXPECTED_HISTORY = {
    "index_value": [8000, 0, 9350, 9580, 10020, 0],
    "speculative_value": [1000, 0, 1600, 1600, 3400, 0],
    "leveraged_value": [0, 0, 149949, 152000, 155000, 0],
    "liabilities": [0, None, 149949, 149000, 148000, None],
    "net_worth": [13451, None, 30350, 12460, 42200, None],
    "lvr": [0, None, 0.831669, 0.922829, 0.778128, None],
    "principal_repaid": [0, 0, 0, 949, 1949, 0],
    "interest_paid": [0, 0, 0, 450, 891, 891],
    "leveraged_net": [0, 0, 149949, 151550, 154109, -891],
    "savings_total": [13451, 13451, 28400, -321, 35420, 35191],
    "savings_change": [9000, 9000, 23949, -4772, 30969, 30740],
    "bank_cash": [4451, 4451, 21000, None, 23500, 23500],
    "injected": [9000, 9000, 9000, None, 10800, 10800],
    "owed_cash": [None, None, 1600, 1720, 1720, None],
    "savings_target": [0, 10849.3151, 29786.3014, 31824.6575, 33863.0137, 34520.5479],
    "net_worth_change": [0, None, 16899, -991, 28749, None],
    "capital_gain": [-9000, None, -7050, 3781, -2220, None],
    "leveraged_base100": [0, 0, 100, 101.0677, 102.7743, -0.5942],
    "loan_target_7": [0, 0, 100, 100.5763, 101.1559, 101.3436],
    "loan_target_10": [0, 0, 100, 100.8128, 101.6321, 101.8979],
}


def sheets(spark, ledger=LEDGER, prices=PRICES, bank=BANK, loan=LOAN):
    tables = ("ledger_entries", "asset_values", "cash_accounts", "liabilities")
    return [
        make_dataframe(spark, *table_and_rows)
        for table_and_rows in zip(tables, (ledger, prices, bank, loan))
    ]


def compute_holdings(spark, conventions=STANDARD, **overrides) -> list[tuple]:
    holdings = sort_holdings(
        current_holdings(*sheets(spark, **overrides)[:3], conventions)
    )
    holdings = holdings.filter("portfolio_id = 1").collect()
    assert {row.date for row in holdings} == {day("2019-12-31")}
    return [tuple(row)[2:] for row in holdings]


def collect_history_columns(history_df) -> dict[str, list]:
    rows = history_df.filter("portfolio_id = 1").orderBy("date").collect()
    metrics = {
        name: [None if row[name] is None else float(row[name]) for row in rows]
        for name in history_df.columns[2:]
    }
    return {"date": [str(row.date) for row in rows], **metrics}


def compute_history(spark, **overrides) -> dict[str, list]:
    return collect_history_columns(balance_history(*sheets(spark, **overrides)))


def assert_matches_expected_history(history: dict[str, list]) -> None:
    assert list(history) == ["date", *EXPECTED_HISTORY]
    assert history["date"] == REPORT_DATES
    for name, expected in EXPECTED_HISTORY.items():
        assert history[name] == pytest.approx(expected, abs=5e-5), name


def test_holdings(spark):
    assert compute_holdings(spark) == EXPECTED_HOLDINGS


def test_history(spark):
    assert_matches_expected_history(compute_history(spark))


def test_equivalent_inputs_produce_same_reports(spark):
    """Row order, null type or class, split or duplicate rows and other portfolios have no effect."""
    ledger = [
        *LEDGER[:7],
        {**LEDGER[7], "qty": -400},
        {**LEDGER[7], "qty": "-50.75"},
        {**LEDGER[8], "transaction_type": None},
        {**LEDGER[8], "account_class": None},
        *LEDGER[9:],
    ]
    loan = [*LOAN[:3], balance("2019-12-31", 100000), balance("2019-12-31", 48000)]
    overrides = {
        "ledger": ledger,
        "prices": PRICES * 2,
        "bank": list(BANK),
        "loan": loan,
    }
    for rows in overrides.values():
        rows += [{**row, "portfolio_id": 2} for row in rows[::2]]
        random.Random(0).shuffle(rows)
    assert compute_holdings(spark, **overrides) == EXPECTED_HOLDINGS
    assert_matches_expected_history(compute_history(spark, **overrides))


def test_holdings_require_unique_price_on_valuation_date(spark):
    stale_prices = [
        row for row in PRICES if (row["date"], row["name"]) != ("2019-12-31", "UsFund")
    ]
    assert compute_holdings(spark, prices=stale_prices) == EXPECTED_HOLDINGS[1:]
    assert (
        compute_holdings(spark, prices=[*PRICES, price("2019-12-31", "UsFund", 15)])
        == EXPECTED_HOLDINGS[1:]
    )


def test_offsetting_quantities_net_to_exactly_zero(spark):
    trades = [
        entry("2019-12-31", "Coin", qty, "speculative")
        for qty in ("0.1", "0.2", "-0.3")
    ]
    assert compute_holdings(spark, ledger=LEDGER + trades) == EXPECTED_HOLDINGS


def test_cash_only_holdings_have_valuation_date(spark):
    cash_entries = [row for row in LEDGER if row["unit_type"] == "dollars"]
    assert compute_holdings(spark, ledger=cash_entries) == [
        row for row in EXPECTED_HOLDINGS if row[4] == "dollars"
    ]


def test_leveraged_cash_is_owed_in_history_but_not_earmarked_in_holdings(spark):
    ledger = [
        *LEDGER,
        entry("2019-12-31", "cash", 50, "leveraged", "dollars", "dividend"),
    ]
    assert compute_history(spark, ledger=ledger)["owed_cash"][4] == 1770
    assert EXPECTED_HOLDINGS[1] in compute_holdings(spark, ledger=ledger)


def test_principal_repaid_is_zero_once_loan_is_paid_off(spark):
    history = compute_history(spark, loan=[*LOAN[:3], balance("2019-12-31", 0)])
    assert history["principal_repaid"] == [0, 0, 0, 949, 0, 0]


def test_empty_portfolio_has_null_lvr(spark):
    zero_balances = [balance("2020-01-01", 0)]
    history = compute_history(
        spark, ledger=[], prices=[], bank=zero_balances, loan=zero_balances
    )
    assert (history["index_value"], history["net_worth"], history["lvr"]) == (
        [0],
        [0],
        [None],
    )


def test_holdings_with_custom_conventions(spark):
    conventions = replace(
        STANDARD, host_account="other bank", earmarked_classes=("index",)
    )
    bank_balances = [
        row[:2] for row in compute_holdings(spark, conventions) if row[3] == "savings"
    ]
    assert bank_balances == [("main bank", 22000), ("other bank", 1380)]


def test_unleveraged_reports_treat_interest_as_cash_and_preserve_nulls(spark):
    interest = (
        "cash",
        Decimal("-1091.65"),
        1,
        "leveraged",
        "dollars",
        Decimal("-1091.65"),
    )
    assert compute_holdings(spark, STANDARD.without_loan()) == [
        *EXPECTED_HOLDINGS,
        interest,
    ]

    history = collect_history_columns(unleveraged_history(*sheets(spark)[:3]))
    assert history["owed_cash"] == [None, None, 1600, 1069.25, 628.35, None]
    assert history["net_worth"] == [None, None, 30350, None, 36291.65, None]
    assert history["savings_total"] == [None, None, 28400, None, 33671.65, None]
    assert history["net_worth_change"] == history["capital_gain"] == [None] * 6


def test_daily_positions_match_filled_and_sorted_date_spine(spark):
    ledger_df, prices_df, _, _ = sheets(spark)
    daily_df = positions.daily_positions(ledger_df, prices_df)
    assert collect_multiset(daily_df, "name", "account_class") == {
        ("AusFund", "index"): 517,
        ("Coin", "speculative"): 517,
        ("UsFund", "leveraged"): 64,
        ("cash", "speculative"): 64,
        ("cash", "index"): 33,
        ("AusFund", "speculative"): 2,
    }
    flows_df = positions.daily_flows(ledger_df)
    spine_df = positions.date_spine(
        positions.calendar(valuation_date(prices_df)), flows_df
    )
    filled_df = positions.sort_positions(positions.fill_positions(flows_df, spine_df))
    assert daily_df.collect() == filled_df.select(*daily_df.columns).collect()


def test_curves_start_on_first_valued_date(spark):
    curves = collect_history_columns(valuation.class_value_curves(*sheets(spark)[:2]))
    assert curves["curve_10"][::3] == pytest.approx([50000, 57197.02], abs=0.005)
    assert curves["curve_5"][::3] == pytest.approx([50000, 53563.29], abs=0.005)


def test_pivot_averages_asset_value_across_account_classes(spark):
    valued_df = valuation.valued_positions(*sheets(spark)[:2])
    pivoted_df = matrices.pivot_asset_values(valued_df, ["AusFund", "Coin", "Other"])
    values_by_asset = collect_history_columns(pivoted_df.drop("other_assets"))
    assert values_by_asset["AusFund"] == [8000, 9350, 9460, 5850]
    assert values_by_asset["Coin"] == [1000, 0, None, 0]
    assert values_by_asset["Other"] == [None] * 4


def price_list(spark, payloads):
    assets = [
        listing("AusFund", "AAA"),
        listing("UsFund", "UUU", "NYSE"),
        listing("Coin", "CCC", None, "crypto"),
    ]
    quotes_df = read_quotes(make_dataframe(spark, "quote_payloads", payloads))
    prices_df = current_prices(
        quotes_df, make_dataframe(spark, "asset_info", assets), day("2019-12-31")
    )
    return collect_multiset(prices_df, "name", "unit_price")


def make_time_series_body(series_key: str, closes: dict[str, str]) -> dict:
    return {series_key: {date: {"4. close": close} for date, close in closes.items()}}


def coins(*prices: tuple[str, float]) -> dict:
    return {
        "data": [
            {"symbol": code, "quote": {"AUD": {"price": value}}}
            for code, value in prices
        ]
    }


RATES = {"2019-12-30": "0.69", "2019-12-31": "0.70"}
PAYLOADS = [
    payload("fx", "AUDUSD", make_time_series_body("Time Series FX (Daily)", RATES)),
    payload(
        "us",
        "UUU",
        make_time_series_body(
            "Time Series (Daily)", {"2019-12-27": "107", "2019-12-30": "108.5"}
        ),
    ),
    payload("us", "BAD", {"Note": "limit"}),
    asx_payload("AAA", "2019-12-31", 90.0),
    payload("crypto", None, coins(("CCC", 700.0), ("ZZZ", 3.0))),
]


def test_price_list(spark):
    expected = make_multiset(
        ("AusFund", 90), ("UsFund", 155), ("Coin", 700), ("cash", 1)
    )
    assert price_list(spark, PAYLOADS * 2) == expected


def test_price_list_omits_foreign_prices_without_fx_rate_and_keeps_duplicate_symbols(
    spark,
):
    payloads = [
        *PAYLOADS[1:4],
        payload("crypto", None, coins(("CCC", 700.0), ("CCC", 7.0))),
    ]
    expected = make_multiset(("AusFund", 90), ("Coin", 700), ("Coin", 7), ("cash", 1))
    assert price_list(spark, payloads) == expected
