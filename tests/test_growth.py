"""Test that broadcast size, shuffle volume and rows per task stay bounded as tables grow."""

from __future__ import annotations

import re
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from tallyworth.analytics.repair import repair_entries
from tallyworth.analytics.trends import compute_max_drawdown
from tallyworth.operators import positions
from tallyworth.operators.sliced_window import SlicedWindow
from tallyworth.plans import catalog
from tallyworth.sources.tables import Tables
from tests.activity import SparkActivityTracker
from tests.examples import Example
from tests.rows import balance, entry, listing, price
from tests.test_plans import get_final_plan


def count_rows_per_partition(dataset: Example, query_name: str) -> list[int]:
    df = catalog.all_queries()[query_name](dataset.spark, dataset.folder)
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def make_long_held_position_tables(portfolio_count: int) -> dict[str, list[dict]]:
    """Build portfolios that each hold one position, reported on all 882 days of the calendar."""
    ids = range(portfolio_count)
    return {
        "ledger_entries": [
            entry("2018-08-03", "Fund", 1, portfolio_id=portfolio_id)
            for portfolio_id in ids
        ],
        "asset_values": [
            price("2020-12-31", "Fund", 1, portfolio_id=portfolio_id)
            for portfolio_id in ids
        ],
    }


def make_monthly_trade_tables(
    portfolio_count: int, asset_names: str = "ABCDEFGHIJ"
) -> dict[str, list[dict]]:
    """Build portfolios that buy one unit of each asset at price 2 on each month start in 2020."""
    months = [f"2020-{month:02}-01" for month in range(1, 13)]
    keys = list(product(months, asset_names, range(portfolio_count)))
    return {
        "ledger_entries": [
            entry(month, name, 1, portfolio_id=portfolio_id)
            for month, name, portfolio_id in keys
        ],
        "asset_values": [
            price(month, name, 2, portfolio_id=portfolio_id)
            for month, name, portfolio_id in keys
        ],
    }


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_a_few_misspellings_are_repaired_without_shuffling_the_ledger(
    spark, example, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    ledger_rows = [entry(None, "Fund 1", 1) for _ in range(20_000)] + [
        entry(None, " fund 1", 1)
    ]
    price_rows = [price(None, f"Fund {number}", 1) for number in range(3000)]
    tables = Tables(
        spark, example(ledger_entries=ledger_rows, asset_values=price_rows).folder
    )
    tracker = SparkActivityTracker(spark)
    repaired_rows = repair_entries(tables.ledger_entries, tables.asset_values).collect()
    assert {row.name for row in repaired_rows} == {"Fund 1"} and len(
        repaired_rows
    ) == len(ledger_rows)
    assert [change for row in repaired_rows for change in row.changes] == [
        ("name", " fund 1", "Fund 1")
    ]
    assert tracker.rows_shuffled() < len(ledger_rows) / 2


def make_sparse_price_tables(portfolio_count: int) -> dict[str, list[dict]]:
    """Build portfolios with two prices spanning all 2020 month ends and cash equal to their ID."""
    ids = range(portfolio_count)
    boundary_dates = ("2020-01-01", "2020-12-31")
    return {
        "asset_values": [
            price(price_date, "A", 1, portfolio_id=portfolio_id)
            for price_date in boundary_dates
            for portfolio_id in ids
        ],
        "cash_accounts": [
            balance(boundary_dates[0], portfolio_id, portfolio_id=portfolio_id)
            for portfolio_id in ids
        ],
    }


def test_max_drawdown_finds_peaks_and_recoveries_with_one_sort(spark):
    net_worths = {1: [8, 8, 2, None, 5, 8, 9, 6], 2: [4, 3, 4, 1, 2]}
    month_ends = [date(2020, month, 1) - timedelta(days=1) for month in range(2, 10)]
    monthly_df = spark.createDataFrame(
        [
            (portfolio_id, *point)
            for portfolio_id, series in net_worths.items()
            for point in zip(month_ends, series)
        ],
        "portfolio_id long, month_end date, net_worth long",
    )
    drawdowns_df = compute_max_drawdown(monthly_df)
    assert sorted(drawdowns_df.collect()) == [
        (1, month_ends[0], 8, month_ends[2], 2, 0.75, month_ends[5]),
        (2, month_ends[0], 4, month_ends[3], 1, 0.75, None),
    ]
    assert len(re.findall(r"Sort \[.*month_end", get_final_plan(drawdowns_df))) == 1


def test_sliced_window_preserves_parallelism_in_every_step(spark):
    window = SlicedWindow(["key"], ["id"], partitions=40)
    tracker = SparkActivityTracker(spark)
    df = window.slice(spark.range(4000).withColumn("key", F.col("id") % 2))
    df = window.lag(window.running_sums(df, seen=F.lit(1)), "before", "id")
    assert sorted(df.select("id", "seen", "seen_overall", "before").collect()) == [
        (i, i // 2 + 1, 2000, i - 2 if i > 1 else None) for i in range(4000)
    ]
    assert tracker.most_rows_received() < 800
