"""Tests for monthly metrics, trends and pivots against hand-calculated results."""

from __future__ import annotations

from tallyworth.operators.matrices import pivot_asset_values
from tests.rows import balance, entry, price


def test_pivot_preserves_all_assets_regardless_of_name(spark):
    names = ["", "Date", "Fund", "a.b`c", "fund", "rare"]
    valued_df = spark.createDataFrame(
        [(1, "2020-01-01", name, i) for i, name in enumerate(names)],
        "portfolio_id BIGINT, date STRING, name STRING, market_value BIGINT",
    )
    pivoted_df = pivot_asset_values(valued_df, max_columns=5)
    assert pivoted_df.columns[2:] == [
        "_",
        "Date_",
        "Fund",
        "a.b`c",
        "fund_",
        "other_assets",
    ]
    assert pivoted_df.first()[2:] == (0, 1, 2, 3, 4, {"rare": 5})
    assert pivot_asset_values(valued_df.limit(0)).count() == 0
