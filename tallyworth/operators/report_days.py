"""Aggregates per report date: any day with a bank balance, a trade or a valued position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import CASH, INVESTMENT_CLASSES, STANDARD, Conventions
from tallyworth.functions.columns import all_not_null
from tallyworth.functions.money import as_amount, sum_or_null, zero_if_null, total
from tallyworth.operators.bundles import value_trade_groups
from tallyworth.operators.ledger import drop_incomplete, is_interest
from tallyworth.operators.positions import daily_flows
from tallyworth.operators.prices import accepted_prices
from tallyworth.operators.series import union_by_name
from tallyworth.operators.valuation import CLASS_VALUE_COLUMNS, mark_to_market
from tallyworth.schemas import PORTFOLIO_DAY_KEY, POSITION_KEY
from tallyworth.workspace import estimate_num_partitions

# At or above this threshold, sums and differences of daily totals may overflow their column types.
_MAX_SAFE_TOTAL = 1e19


def report_days(
    ledger: DataFrame,
    asset_values: DataFrame,
    cash_accounts: DataFrame,
    conventions: Conventions = STANDARD,
    liabilities: DataFrame | None = None,
    only_cash: bool = False,
) -> DataFrame:
    """Aggregate all inputs to one row per report date, pricing trades in the same stage.

    The measures are the `CLASS_VALUE_COLUMNS` at full precision, `owed_cash`, `bank_cash`,
    `injection`, `interest` and, if provided, `liabilities`. Each is null if it has no source records.
    `traded` flags days with trades, and `overflow` gives the reason if values may overflow.
    If `only_cash` is set, only ledger cash positions are valued.
    """
    num_partitions = estimate_num_partitions(ledger, asset_values, cash_accounts)

    def repartition_by_day(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *PORTFOLIO_DAY_KEY)

    prices = accepted_prices(repartition_by_day(asset_values))
    is_pre_calendar = F.col("date") < conventions.calendar_start
    has_cash_name = F.col("name") == CASH
    asset_filter = has_cash_name if only_cash else F.lit(True)
    flows = daily_flows(ledger, conventions)
    valuations = mark_to_market(
        flows.filter(asset_filter), prices.filter(asset_filter), num_partitions
    )
    trades = value_trade_groups(
        repartition_by_day(ledger), prices, conventions=conventions
    )
    is_interest_entry = is_interest(conventions)
    value = F.col("market_value")
    is_pre_calendar_movement = (
        is_pre_calendar & ~is_interest_entry & all_not_null(*POSITION_KEY)
    )
    class_values = {
        name: F.when(F.col("account_class") == account_class, value)
        for name, account_class in zip(CLASS_VALUE_COLUMNS, INVESTMENT_CLASSES)
    }
    trade_overflow = all_not_null("qty", "unit_price") & F.isnull("injection")
    trade_measures = _select_dated_measures(
        trades,
        injection=F.col("injection"),
        traded=F.lit(True),
        lost_trade=trade_overflow,
    )
    measure_dfs = [
        _select_dated_measures(
            valuations,
            **class_values,
            owed_cash=F.when(has_cash_name, value),
            lost_value=value.isNull(),
        ),
        _select_dated_measures(cash_accounts, bank_cash=zero_if_null("amount")),
        _select_dated_measures(
            ledger.filter(is_interest_entry | is_pre_calendar_movement),
            interest=F.when(is_interest_entry, -zero_if_null("qty")),
            moved_early=is_pre_calendar_movement,
        ),
    ]
    sum_columns = ["bank_cash", "interest"]
    if liabilities is not None:
        measure_dfs.append(
            _select_dated_measures(liabilities, liabilities=F.col("amount"))
        )
        sum_columns.append("liabilities")

    # Before the calendar start, include positions only on days when the portfolio has a movement.
    is_on_spine = ~is_pre_calendar | F.max("moved_early")
    class_totals = {
        name: F.when(is_on_spine, F.sum(name)) for name in CLASS_VALUE_COLUMNS
    }
    max_abs_total = F.greatest(
        *map(F.abs, [*class_totals.values(), F.sum("injection")])
    )
    overflow_reason = F.when(
        (is_on_spine & F.max("lost_value")) | F.max("lost_trade"), "value_too_large"
    )
    daily_totals = (
        union_by_name(repartition_by_day(union_by_name(*measure_dfs)), trade_measures)
        .groupBy(*PORTFOLIO_DAY_KEY)
        .agg(
            *[expr.alias(name) for name, expr in class_totals.items()],
            *[sum_or_null(name).alias(name) for name in sum_columns],
            F.when(is_on_spine, as_amount(F.sum("owed_cash"))).alias("owed_cash"),
            F.when(F.max("traded"), total("injection")).alias("injection"),
            F.max("traded").alias("traded"),
            overflow_reason.when(
                max_abs_total >= _MAX_SAFE_TOTAL, "total_too_large"
            ).alias("overflow"),
            (is_on_spine & F.max("lost_value").isNotNull()).alias("valued"),
        )
    )
    return daily_totals.filter(
        F.col("valued") | F.col("traded") | F.isnotnull("bank_cash")
    ).drop("valued")


def _select_dated_measures(df: DataFrame, **measures: Column) -> DataFrame:
    measure_columns = [expr.alias(name) for name, expr in measures.items()]
    return drop_incomplete(df, PORTFOLIO_DAY_KEY).select(
        *PORTFOLIO_DAY_KEY, *measure_columns
    )
