"""Completeness checks for missing prices, bank balances and loan balances in the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions.columns import ordered_window
from tallyworth.functions.money import zero_if_null
from tallyworth.operators.bundles import value_trade_groups
from tallyworth.operators.ledger import drop_incomplete
from tallyworth.operators.positions import daily_flows, running_position
from tallyworth.operators.prices import accepted_prices
from tallyworth.operators.series import union_by_name, to_date
from tallyworth.operators.valuation import valued_positions
from tallyworth.schemas import ASSET_KEY, PORTFOLIO_DAY_KEY, PRICE_KEY


def check_history_completeness(
    ledger: DataFrame,
    asset_values: DataFrame,
    cash_accounts: DataFrame,
    liabilities: DataFrame,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Count the missing records for each report date and flag whether the date is `complete`.

    An account can only count as unrecorded between its first and last balance. Open positions and
    accounts are counted with running sums of open and close events, which avoids expanding them
    to daily rows.
    """
    qty_after, one = F.col("qty_cum"), F.lit(1)
    is_open = (qty_after != 0).cast("int")
    was_open = (qty_after != F.col("qty")).cast("int")
    trades = value_trade_groups(
        ledger, accepted_prices(asset_values), conventions=conventions
    )
    balance_dates = (
        drop_incomplete(cash_accounts, [*PRICE_KEY, "amount"])
        .select(*PRICE_KEY)
        .distinct()
    )
    has_previous, has_next = (
        offset_fn("date")
        .over(ordered_window(ASSET_KEY, "date"))
        .isNotNull()
        .cast("int")
        for offset_fn in (F.lag, F.lead)
    )
    events = union_by_name(
        _select_counts(
            running_position(daily_flows(ledger, conventions)),
            opened=is_open - was_open,
        ),
        _select_counts(
            valued_positions(ledger, asset_values, conventions),
            reported=one,
            valued=is_open,
        ),
        _select_counts(
            trades,
            reported=one,
            unpriced=F.when(F.isnull("unit_price"), F.col("entries")),
        ),
        _select_counts(cash_accounts, reported=one),
        _select_counts(
            balance_dates, accounts=has_next - has_previous, recorded=has_next
        ),
        _select_counts(drop_incomplete(liabilities, ["amount"]), loans=one),
    )
    sum_exprs = [
        zero_if_null(F.sum(name)).alias(name)
        for name in events.columns
        if name not in PORTFOLIO_DAY_KEY
    ]
    open_positions, open_accounts = (
        F.sum(name).over(to_date()) for name in ("opened", "accounts")
    )
    daily_counts = (
        events.groupBy(*PORTFOLIO_DAY_KEY)
        .agg(*sum_exprs)
        .select(
            *PORTFOLIO_DAY_KEY,
            open_positions.alias("open_positions"),
            (open_positions - F.col("valued")).alias("unvalued_positions"),
            F.col("unpriced").alias("unpriced_trades"),
            (open_accounts - F.col("recorded")).alias("unrecorded_accounts"),
            (F.col("loans") == 0).alias("loan_missing"),
            "reported",
        )
    )
    missing_count = (
        F.col("unvalued_positions")
        + F.col("unpriced_trades")
        + F.col("unrecorded_accounts")
    )
    report_days = daily_counts.filter(F.col("reported") > 0).drop("reported")
    return report_days.withColumn(
        "complete", (missing_count == 0) & ~F.col("loan_missing")
    )


def _select_counts(df: DataFrame, **counts: Column) -> DataFrame:
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return drop_incomplete(df, PORTFOLIO_DAY_KEY).select(
        *PORTFOLIO_DAY_KEY, *count_cols
    )
