"""Test that sketches meet their error bounds on inputs large enough to force approximation."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyworth.analytics import activity, peers
from tallyworth.plans import population
from tests.comparison import run_sql
from tests.rows import columns, day


def test_percentile_estimates_are_input_values_within_rank_error(spark):
    rng = random.Random(0)
    amounts = [Decimal(rng.randint(-(10**19), 10**21)).scaleb(-8) for _ in range(20000)]
    net_worths = {
        day("2020-01-31"): sorted(amounts + [Decimal(0)] * 10000),
        day("2020-02-29"): amounts[:1],
    }
    monthly_df = columns(
        spark,
        month_end=[month for month, values in net_worths.items() for _ in values],
        net_worth=[value for values in net_worths.values() for value in values],
    )
    actual = peers.estimate_net_worth_percentiles(monthly_df.repartition(5)).collect()
    assert len(actual) == 2
    for month, portfolio_count, *estimates in actual:
        values = net_worths[month]
        assert portfolio_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            rank_error = min(abs(rank - quantile * portfolio_count) for rank in ranks)
            assert rank_error <= 0.005 * portfolio_count + 1


def trades(spark, count: int, **column_exprs):
    defaults = {"transaction_type": F.lit("buy"), "unit_type": F.lit("units")}
    return spark.range(0, count, numPartitions=6).withColumns(defaults | column_exprs)


def test_yearly_distinct_traders_estimate_union_of_months(spark):
    month_offset = F.floor(F.col("id") / 40000).cast("int")
    ledger_df = trades(
        spark,
        120000,
        portfolio_id=F.col("id") % 40000 + month_offset * 10000,
        date=F.add_months(F.lit(day("2020-01-15")), month_offset),
        name=F.lit("Fund"),
    )
    assets_df = ledger_df.select("portfolio_id", "name", F.lit("AAA").alias("code"))
    actual = activity.estimate_distinct_traders(
        activity.build_monthly_trader_sketches(ledger_df, assets_df)
    ).collect()
    monthly_counts = {"2020-01": 40000, "2020-02": 40000, "2020-03": 40000}
    assert {row.period: row.trades for row in actual} == {
        **monthly_counts,
        "2020": 120000,
    }
    trader_counts = {row.period: row.traders for row in actual}
    assert trader_counts == pytest.approx({**monthly_counts, "2020": 60000}, rel=0.05)


def test_most_traded_assets_finds_heavy_hitters_in_long_tailed_data(spark):
    bucket = F.col("id") % 1000
    name = (
        F.when(bucket < 333, "a third")
        .when(bucket < 343, "just enough")
        .when(bucket < 350, "too rare")
        .otherwise(F.col("id").cast("string"))
    )
    ledger_df = trades(spark, 200000, name=name, date=F.lit(day("2020-05-05")))
    actual = activity.estimate_most_traded_assets(ledger_df).collect()
    assert {(row.quarter, row.quarter_trades) for row in actual} == {
        (day("2020-04-01"), 200000)
    }
    expected = {"a third": 66600, "just enough": 2000}
    assert {row.name: row.trades for row in actual} == pytest.approx(
        expected, abs=0.002 * 200000
    )


ASSET_TRADES_SQL = """
    SELECT * FROM ledger_entries
    WHERE transaction_type IN ('buy', 'sell') AND unit_type <> 'dollars'
      AND date IS NOT NULL AND name IS NOT NULL
"""


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def test_estimates_are_exact_on_small_messy_tables(spark, messy_dir):
    traders_sql = f"""
        SELECT code, period, count(*), count(DISTINCT portfolio_id)
        FROM (SELECT *, unnest([strftime(date, '%Y'), strftime(date, '%Y-%m')]) AS period
              FROM ({ASSET_TRADES_SQL}))
        JOIN (SELECT portfolio_id, name, min(code) AS code FROM asset_info GROUP BY ALL)
          USING (portfolio_id, name)
        WHERE code IS NOT NULL GROUP BY ALL
    """
    most_traded_sql = f"""
        SELECT date_trunc('quarter', date)::DATE AS quarter, name, count(*) AS trades,
               sum(trades) OVER (PARTITION BY quarter) AS quarter_trades
        FROM ({ASSET_TRADES_SQL}) GROUP BY quarter, name QUALIFY trades * 100 >= quarter_trades
    """
    actual = population.approx_distinct_traders(spark, messy_dir).collect()
    assert sorted(actual) == query_exact_rows(traders_sql, messy_dir)
    actual = population.approx_most_traded(spark, messy_dir).collect()
    assert sorted(actual) == query_exact_rows(most_traded_sql, messy_dir)
