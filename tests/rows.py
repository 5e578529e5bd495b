"""Test helpers for building input rows and comparing results."""

from __future__ import annotations

import csv
import json
import uuid
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworth.schemas import TABLE_SCHEMAS

SHEET_HEADERS = {
    "asset_info": "Name,Code,Exchange,Category",
    "ledger_entries": "Date,Name,AccountClass,UnitType,TransactionType,Qty",
    "asset_values": "Date,Name,UnitPrice($AU)",
    "cash_accounts": "Date,Name,Amount($AU)",
    "liabilities": "Date,Amount($AU)",
}

_ids = count(1)
_DEFAULTS = {
    "portfolio_id": 1,
    "entered_at": "2020-01-01",
    "fetched_at": "2020-01-01",
    "modified_at": "2020-01-01",
}

day = date.fromisoformat


def entry(
    date, name, qty, account_class="index", unit_type="units", kind="buy", **others
) -> dict:
    """Build a `ledger_entries` row."""
    labels = {
        "account_class": account_class,
        "unit_type": unit_type,
        "transaction_type": kind,
    }
    return {
        "entry_id": next(_ids),
        "date": date,
        "name": name,
        "qty": qty,
        **labels,
        **others,
    }


def price(date, name, unit_price, **others) -> dict:
    """Build an `asset_values` row."""
    return {"date": date, "name": name, "unit_price": unit_price, **others}


def balance(date, amount, name="main bank", **others) -> dict:
    """Build a `cash_accounts` or `liabilities` row."""
    return {"date": date, "name": name, "amount": amount, **others}


def listing(name, code, exchange="ASX", category="shares", **others) -> dict:
    """Build an `asset_info` row."""
    return {
        "name": name,
        "code": code,
        "exchange": exchange,
        "category": category,
        **others,
    }


def payload(feed, code, body, **others) -> dict:
    """Build a `quote_payloads` row, serializing `body` as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "payload_id": next(_ids),
        "feed": feed,
        "code": code,
        "body": text,
        **others,
    }


def asx_payload(code, close_date, close_price, **others) -> dict:
    """Build a `quote_payloads` row for an ASX feed response with a single closing price."""
    record = {
        "code": code,
        "close_date": f"{close_date}T00:00:00+1100",
        "close_price": close_price,
    }
    return payload("asx", code, {"data": [record]}, **others)


def export(modified_at="2020-01-01", file_name="Finances.xlsx", **others) -> dict:
    """Build a `workbook_exports` row. Pass each sheet as a list of CSV lines without the header."""
    sheets = {
        f"{sheet}_csv": "\n".join([header, *others.pop(sheet)])
        for sheet, header in SHEET_HEADERS.items()
        if sheet in others
    }
    metadata = {
        "export_id": next(_ids),
        "file_name": file_name,
        "modified_at": modified_at,
    }
    return {**metadata, **sheets, **others}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Dates, timestamps and decimals may be strings."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    columns = {
        field.name: [
            _cast_value({**_DEFAULTS, **row}.get(field.name), field.type)
            for row in rows
        ]
        for field in schema
    }
    return pa.table(columns, schema=schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the table's declared schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def columns(spark: SparkSession, **values: list) -> DataFrame:
    """Create a DataFrame with one column per keyword argument."""
    return spark.createDataFrame(pa.table(values))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each of the named tables in `data_dir`."""
    for table_name, rows in tables.items():
        path = data_dir / f"{table_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            path / f"part-{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def collect_multiset(df: DataFrame, *cols: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*cols) if cols else df).collect()))


def make_multiset(*rows: tuple) -> Counter:
    """Build a multiset of expected rows to compare with `collect_multiset`."""
    return Counter(rows)


def read_csv_records(csv_dir: Path) -> list[dict[str, str]]:
    """Read all CSV files in a directory with the standard parser, as an external consumer would."""
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def _cast_value(value, kind: pa.DataType):
    if value is not None and pa.types.is_decimal(kind):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(kind):
        return day(value)
    if isinstance(value, str) and pa.types.is_timestamp(kind):
        return datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
    return value
