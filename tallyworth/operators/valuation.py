"""Market values of positions and trades. Quantities are forward-filled, but prices are not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import CASH, INVESTMENT_CLASSES, STANDARD, Conventions
from tallyworth.functions.measures import compound_value
from tallyworth.functions.money import sum_or_null, market_value
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import capital_trades
from tallyworth.operators.positions import (
    DAILY_COLUMNS,
    daily_flows,
    fill_asset_positions,
    filter_to_spine,
)
from tallyworth.operators.prices import accepted_prices
from tallyworth.operators.series import days_since_start
from tallyworth.operators.settings import with_settings
from tallyworth.schemas import PORTFOLIO_DAY_KEY, PRICE_KEY

CLASS_VALUE_COLUMNS = tuple(f"{name}_value" for name in INVESTMENT_CLASSES)


def mark_to_market(
    flows: DataFrame, prices: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute each position's quantity and `market_value` on every day its asset has a price."""
    return fill_asset_positions(flows, prices, num_partitions).select(
        *DAILY_COLUMNS,
        "unit_price",
        market_value("qty_cum", "unit_price").alias("market_value"),
    )


def valued_positions(
    ledger: DataFrame, asset_values: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Apply `mark_to_market` on the date spine. Ledger cash needs a price like any other asset."""
    flows = daily_flows(ledger, conventions)
    prices = accepted_prices(asset_values)
    # Join only the few prices that predate the calendar, to avoid shuffling the rest.
    is_before_start = F.col("date") < conventions.calendar_start
    spine_prices = prices.filter(~is_before_start).unionByName(
        filter_to_spine(prices.filter(is_before_start), flows, conventions)
    )
    return mark_to_market(flows, spine_prices)


def value_trades(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the trade-date `unit_price` and capital `injection`; both are null without a price."""
    priced_trades = lookup(trades, prices, PRICE_KEY).select(
        *trades.columns, "unit_price"
    )
    return priced_trades.withColumn("injection", market_value("qty", "unit_price"))


def valued_trades(
    ledger: DataFrame, asset_values: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Return trades of the owner's own capital, valued at the trade-date price."""
    trades = capital_trades(ledger, conventions).select(
        "entry_id", "portfolio_id", "date", "name", "account_class", "qty"
    )
    return value_trades(trades, accepted_prices(asset_values))


def value_by_class(valuations: DataFrame) -> DataFrame:
    """Sum market value per portfolio, day and account class, including ledger cash."""
    return valuations.groupBy(*PORTFOLIO_DAY_KEY, "account_class").agg(
        sum_or_null("market_value").alias("market_value")
    )


def value_by_class_wide(valuations: DataFrame) -> DataFrame:
    """Pivot daily market value by account class, with unknown classes summed in `other_value`.

    Accepts valued positions or `value_by_class` output. A class with no valued position is null.
    """
    return valuations.groupBy(*PORTFOLIO_DAY_KEY).agg(*_class_totals())


def owed_cash(valuations: DataFrame) -> DataFrame:
    """Sum the daily value of positions named `cash`, which are held in the bank for all classes."""
    return (
        valuations.filter(F.col("name") == CASH)
        .groupBy(*PORTFOLIO_DAY_KEY)
        .agg(_cash_total())
    )


def daily_values(
    ledger: DataFrame, asset_values: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Compute `value_by_class_wide` and `owed_cash` for the valued positions in a single pass."""
    flows = daily_flows(ledger, conventions)
    valuations = mark_to_market(flows, accepted_prices(asset_values))
    totals = valuations.groupBy(*PORTFOLIO_DAY_KEY).agg(*_class_totals(), _cash_total())
    return filter_to_spine(totals, flows, conventions)


def class_value_curves(
    ledger: DataFrame,
    asset_values: DataFrame,
    params: DataFrame | None = None,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Return daily values per class with compound interest curves from the first valued day."""
    values = daily_values(ledger, asset_values, conventions)
    curves = [
        compound_value(F.col("curve_principal"), percent / 100, F.col("days")).alias(
            f"curve_{percent}"
        )
        for percent in conventions.curve_percents
    ]
    return (
        with_settings(values, params, "curve_principal")
        .withColumn("days", days_since_start())
        .select(*PORTFOLIO_DAY_KEY, *CLASS_VALUE_COLUMNS, "other_value", *curves)
    )


def _sum_market_value_where(condition: Column, output_col: str) -> Column:
    return sum_or_null(F.when(condition, F.col("market_value"))).alias(output_col)


def _class_totals() -> list[Column]:
    account_class = F.col("account_class")
    known_class_totals = [
        _sum_market_value_where(account_class == name, f"{name}_value")
        for name in INVESTMENT_CLASSES
    ]
    return [
        *known_class_totals,
        _sum_market_value_where(
            ~account_class.isin(*INVESTMENT_CLASSES), "other_value"
        ),
    ]


def _cash_total() -> Column:
    return _sum_market_value_where(F.col("name") == CASH, "owed_cash")
