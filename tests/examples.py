"""Helpers for running catalog queries on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from tallyworth.plans import catalog
from tallyworth.schemas import TABLE_SCHEMAS
from tests.rows import payload, write_tables


class Example:
    """A test dataset built from the given rows. Unspecified tables are empty."""

    def __init__(
        self, spark: SparkSession, data_dir: Path, **tables: list[dict]
    ) -> None:
        self.spark = spark
        self.folder = write_tables(
            data_dir, **dict.fromkeys(TABLE_SCHEMAS, []) | tables
        )

    def answer(self, query_name: str, columns: str) -> list[tuple]:
        """Run a query and return the space-separated `columns` as sorted tuples.

        Dates are converted to strings, and decimals and floats are rounded to six places.
        """
        result_df = catalog.all_queries()[query_name](self.spark, self.folder).select(
            columns.split()
        )
        rows = [tuple(map(_serialize_date, row)) for row in result_df.collect()]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )


def series_payload(feed: str, code: str, close_prices: dict, **kwargs) -> dict:
    """Build an `fx` or `us` feed response with a closing price for each given date."""
    series_key = "Time Series FX (Daily)" if feed == "fx" else "Time Series (Daily)"
    bars = {str(day): {"4. close": str(close)} for day, close in close_prices.items()}
    return payload(feed, code, {series_key: bars}, **kwargs)


def _serialize_date(value):
    if isinstance(value, list):
        return [_serialize_date(element) for element in value]
    if isinstance(value, Decimal | float):
        return round(float(value), 6)
    return str(value) if isinstance(value, date) else value
