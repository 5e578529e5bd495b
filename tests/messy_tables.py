"""Random low-cardinality tables in which ties, duplicates and boundary cases are common.

All data is synthetic test data, including the deliberately malformed JSON and CSV text.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, time, timedelta, timezone

from tests.rows import SHEET_HEADERS, balance, day, entry, listing, payload, price

PORTFOLIOS = [1, 1, 1, 2, 2, 3, 4, 5]
NAMES = [
    "Fund",
    "Fund",
    "Coin",
    "cash",
    "cash",
    "fund ",
    'a|b, "c"',
    "Étoile 𝄞",
    "main bank",
    "",
]
CLASSES = ["index", "index", "speculative", "leveraged", "Index", "savings"]
TYPES = [
    "buy",
    "buy",
    "sell",
    "sell",
    "proceeds from sale",
    "loan interest",
    "dividend",
    "fee",
]
CODES = ["AAA", "AAA", "BBB", "CCC", "aaa", " DDD"]
QUANTITIES = [
    "1",
    "1",
    "-1",
    "2",
    "-2",
    "10",
    "-7.5",
    "0",
    "0.00000001",
    "1727.67",
    "-0.33333333",
]
PRICES = ["1", "1", "2", "10", "10.5", "0.48312244", "0.5", "0", "-3"]
AMOUNTS = ["0", "3", "7", "7", "-20.5", "100", "4451"]
DAYS = [
    day(text) + timedelta(days=offset)
    for text in (
        "2018-07-31",
        "2019-06-30",
        "2019-12-31",
        "2020-02-29",
        "2020-06-30",
        "2020-12-28",
    )
    for offset in (0, 1, 3)
]
DELAYS_SECONDS = [
    0,
    0,
    0,
    60,
    61,
    120,
    86399,
    7 * 86400,
    7 * 86400 + 1,
    8 * 86400,
    200 * 86400,
    -86400,
]
MALFORMED_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "<html></html>",
    '{"Note":"slow down"}',
    '{"data":[{"co',
]
MALFORMED_CELLS = [
    "#N/A",
    '"1,250"',
    "2019-02-30",
    "31-Dez-2020",
    'a"b',
    '"open',
    "1,2",
    " 1",
    "1e3",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "ledger_entries": [
            {**row, "entry_id": entry_id, "entered_at": generator.typed_at(row["date"])}
            for entry_id, row in enumerate(generator.rows(700, generator.entry))
        ],
        "asset_values": generator.rows(600, generator.price),
        "cash_accounts": generator.rows(150, generator.balance),
        "liabilities": generator.rows(100, generator.balance),
        "asset_info": [
            *generator.rows(70, generator.listing),
            listing(NAMES[7], "BBB", "NYSE"),
            listing(NAMES[7], "CCC", "NYSE", portfolio_id=2),
            *[
                listing(NAMES[8], "HOUSE", "unlisted", portfolio_id=portfolio_id)
                for portfolio_id in range(1, 5)
            ],
        ],
        "portfolio_params": [
            {
                "portfolio_id": 1,
                "loan_principal": 0,
                "monthly_target": "1.5",
                "opening_savings": 0,
            },
            {"portfolio_id": 2, "loan_start": "2019-12-31", "curve_principal": 10},
            {"portfolio_id": 9},
        ],
        "quote_payloads": generator.rows(150, generator.payload),
        "workbook_exports": [generator.export(export_id) for export_id in range(30)],
    }


class _RandomDataGenerator(random.Random):
    def rows(self, count: int, make_row) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        rows += self.choices(rows[: count // 10], k=count // 4)
        self.shuffle(rows)
        return rows

    def cell(self, values: list):
        return None if self.random() < 0.05 else self.choice(values)

    def typed_at(self, record_date: date | None) -> datetime:
        midnight = datetime.combine(record_date or DAYS[0], time(), timezone.utc)
        return midnight + timedelta(seconds=self.choice(DELAYS_SECONDS))

    def owned(self, record_date: date | None = None) -> dict:
        use_rare_portfolio = self.random() < 0.02
        portfolio_id = (
            self.randint(6, 12) if use_rare_portfolio else self.choice(PORTFOLIOS)
        )
        return {"portfolio_id": portfolio_id, "entered_at": self.typed_at(record_date)}

    def entry(self) -> dict:
        name = self.cell(NAMES)
        unit_types = (
            ["dollars"] * 9 + ["units"]
            if name == "cash"
            else ["units"] * 9 + ["dollars"]
        )
        labels = self.cell(CLASSES), self.cell(unit_types), self.cell(TYPES)
        return entry(
            self.cell(DAYS), name, self.cell(QUANTITIES), *labels, **self.owned()
        )

    def price(self) -> dict:
        record_date = self.cell(DAYS)
        return price(
            record_date,
            self.cell(sorted(set(NAMES))),
            self.cell(PRICES),
            **self.owned(record_date),
        )

    def balance(self) -> dict:
        record_date = self.cell(DAYS)
        name = self.cell(["main bank", "main bank", "other", "cash"])
        return balance(record_date, self.cell(AMOUNTS), name, **self.owned(record_date))

    def listing(self) -> dict:
        exchange_and_category = self.cell(["ASX", "NYSE", "asx"]), self.cell(
            ["shares", "crypto", "cash"]
        )
        return listing(
            self.cell(NAMES[1:7]),
            self.cell(CODES),
            *exchange_and_category,
            **self.owned(),
        )

    def payload(self) -> dict:
        feed = self.choice(["fx", "us", "us", "asx", "asx", "crypto", "bonds"])
        end_date = self.choice(DAYS)
        dates = [
            str(end_date - timedelta(days=offset))
            for offset in self.sample(range(20), 12)
        ]
        dates.append(self.choice([dates[0], "2020-02-30", "2020-1-1", "soon"]))

        def sample_price():
            return self.cell(
                ["10", "10", "11", "9", 10.5, "0.123456785", "0", "-1", "n/a", 1e9]
            )

        code = self.cell(["AUDUSD", "AUDUSD", "AUDEUR"] if feed == "fx" else CODES)
        if feed == "asx":
            records = [
                (self.cell(CODES), f"{close_date}T00:00:00+1100", sample_price())
                for close_date in dates * 2
            ]
            fields = ("code", "close_date", "close_price")
            body = {"data": [dict(zip(fields, record)) for record in records]}
        elif feed == "crypto":
            coins = [
                (self.cell(CODES), self.choice(["AUD", "AUD", "USD"])) for _ in range(5)
            ]
            body = {
                "data": [
                    {"symbol": s, "quote": {c: {"price": sample_price()}}}
                    for s, c in coins
                ]
            }
        else:
            series_key = (
                "Time Series FX (Daily)" if feed == "fx" else "Time Series (Daily)"
            )
            body = {
                series_key: {
                    close_date: {"4. close": sample_price()} for close_date in dates
                }
            }
        if self.random() < 0.15:
            body = self.choice(
                [*MALFORMED_BODIES, json.dumps(body)[:-1], json.dumps(body) + "x"]
            )
        return payload(feed, code, body, fetched_at=self.typed_at(end_date))

    def export(self, export_id: int) -> dict:
        dates = [str(d) for d in DAYS[-5:]] + [
            "31-Dec-2020",
            "30-JUN-2020",
            '"29-feb-2020"',
        ]
        names = ["Fund", "cash", "main bank", '"a, ""b"""', " Fund", '""']
        numbers = ["1", "1", "-2", "10.5", "0", "1234567890", "0.123456789", '"3"']
        layouts = {
            "asset_info": [names, ["AAA", "AAA", "AAA", "BBB"], ["ASX"], ["shares"]],
            "ledger_entries": [
                dates,
                names,
                CLASSES,
                ["units", "dollars"],
                TYPES,
                numbers,
            ],
            "asset_values": [dates, names, numbers],
            "cash_accounts": [dates, names, numbers],
            "liabilities": [dates, numbers],
        }
        file_names = [
            "Finances.xlsx",
            "Finances (2).xlsx",
            "Finances (10).xlsx",
            "finances.xlsx",
        ]
        return {
            "export_id": export_id,
            "portfolio_id": self.choice(PORTFOLIOS),
            "file_name": self.choice(file_names),
            "modified_at": str(self.choice(DAYS[:3])),
            **{
                f"{name}_csv": self.sheet(name, layout)
                for name, layout in layouts.items()
            },
        }

    def sheet(self, name: str, layout: list[list[str]]) -> str | None:
        def make_line() -> str:
            choices = [
                MALFORMED_CELLS if self.random() < 0.04 else values for values in layout
            ]
            return ",".join(self.cell(values) or "" for values in choices)

        lines = [
            self.cell([make_line()]) or "" for _ in range(self.choice([0, 8, 20, 20]))
        ]
        line_ending = self.choice(["\n", "\r\n"])
        text = line_ending.join([SHEET_HEADERS[name], *lines]) + self.choice(
            ["", line_ending]
        )
        return None if self.random() < 0.15 else text
