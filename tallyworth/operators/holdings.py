"""Holdings snapshot: each portfolio's positions and their market values on its valuation date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import CASH, DOLLARS, SAVINGS, STANDARD, Conventions
from tallyworth.functions.money import as_amount, market_value, zero_if_null, total
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import drop_incomplete, is_cash, is_interest
from tallyworth.operators.prices import (
    accepted_prices,
    at_valuation_date,
    valuation_date,
)
from tallyworth.operators.series import union_by_name
from tallyworth.schemas import ASSET_KEY, POSITION_KEY, PRICE

HOLDING_COLUMNS = (
    "portfolio_id",
    "date",
    "name",
    "qty",
    "unit_price",
    "account_class",
    "unit_type",
)


def current_holdings(
    ledger: DataFrame,
    asset_values: DataFrame,
    cash_accounts: DataFrame | None = None,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Return asset, ledger cash and bank account holdings on each portfolio's latest price date.

    All ledger entries are included, even those dated later. Assets without a price and bank
    accounts without a balance on that exact date are excluded. Ledger cash is held in the host
    account, so it is deducted from that balance to avoid double counting. If `cash_accounts` is
    omitted, only ledger holdings are returned.
    """
    valuation_dates = valuation_date(asset_values)
    priced = ledger_holdings(
        ledger, at_valuation_date(asset_values, valuation_dates), conventions
    )
    holding_dfs = [stamp_snapshot_date(priced, valuation_dates)]
    if cash_accounts is not None:
        holding_dfs.append(
            bank_holdings(at_valuation_date(cash_accounts, valuation_dates))
        )
    holdings = drop_closed(union_holdings(*holding_dfs))
    holdings = net_earmarked_cash(
        holdings, earmarked_cash(priced, conventions), conventions
    )
    return holdings.withColumn("amount", market_value("qty", "unit_price"))


def ledger_holdings(
    ledger: DataFrame, latest_values: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Return ledger cash and the assets priced in `latest_values`, using a single ledger scan."""
    positions = net_positions(normalize_cash_entries(ledger, conventions))
    return price_positions(positions, accepted_prices(latest_values))


def normalize_cash_entries(
    ledger: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Drop cash interest entries and set `name` to `cash` on the remaining dollar entries."""
    filtered = ledger.filter(~(is_cash() & is_interest(conventions)))
    return filtered.withColumn("name", F.when(is_cash(), CASH).otherwise(F.col("name")))


def net_positions(ledger: DataFrame) -> DataFrame:
    """Sum `qty` per position across all dates and entry types, skipping rows with null keys."""
    return (
        drop_incomplete(ledger, POSITION_KEY)
        .groupBy(*POSITION_KEY)
        .agg(total("qty").alias("qty"))
    )


def ledger_cash(ledger: DataFrame, conventions: Conventions = STANDARD) -> DataFrame:
    """Return net ledger cash per account class."""
    return net_positions(normalize_cash_entries(ledger.filter(is_cash()), conventions))


def price_positions(positions: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Add `unit_price`, which is 1 for dollars. Assets without a price are dropped."""
    priced = lookup(
        positions, latest_prices.select(*ASSET_KEY, "unit_price"), ASSET_KEY
    )
    unit_price = F.when(is_cash(), _cash_unit_price()).otherwise(F.col("unit_price"))
    return priced.withColumn("unit_price", unit_price).filter(F.isnotnull("unit_price"))


def stamp_snapshot_date(positions: DataFrame, valuation_dates: DataFrame) -> DataFrame:
    """Add the portfolio's valuation `date`. Portfolios without one are dropped."""
    return lookup(positions, valuation_dates, ["portfolio_id"], "inner")


def bank_holdings(cash_accounts: DataFrame) -> DataFrame:
    """Convert bank balances to dollar holdings in the savings account class."""
    return cash_accounts.select(
        "portfolio_id",
        "date",
        "name",
        as_amount("amount").alias("qty"),
        _cash_unit_price().alias("unit_price"),
        F.lit(SAVINGS).alias("account_class"),
        F.lit(DOLLARS).alias("unit_type"),
    )


def union_holdings(*dfs: DataFrame) -> DataFrame:
    """Union holdings DataFrames by column name, keeping duplicates."""
    return union_by_name(*dfs).select(*HOLDING_COLUMNS)


def drop_closed(holdings: DataFrame) -> DataFrame:
    """Drop rows whose quantity is exactly 0. Negative and null quantities are kept."""
    return holdings.filter(~F.col("qty").eqNullSafe(0))


def earmarked_cash(
    holdings: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Sum each portfolio's `cash` in the earmarked classes as `earmark`, defaulting to 0."""
    is_earmarked = F.col("account_class").isin(*conventions.earmarked_classes)
    # Conditional aggregation reuses the ledger scan; a pushed-down filter would cause a second one.
    earmark = total(F.when(is_earmarked & (F.col("name") == CASH), F.col("qty")))
    return holdings.groupBy("portfolio_id").agg(earmark.alias("earmark"))


def net_earmarked_cash(
    holdings: DataFrame, earmarks: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Subtract the portfolio's earmarked cash from each row whose name matches the host account."""
    deduction = F.when(F.col("name") == conventions.host_account, F.col("earmark"))
    return (
        lookup(holdings, earmarks, ["portfolio_id"])
        .withColumn("qty", as_amount(F.col("qty") - zero_if_null(deduction)))
        .drop("earmark")
    )


def holdings_sort_order() -> list[Column]:
    """Return the holdings sort expressions: amount descending, then label columns, nulls last."""
    label_columns = ("name", "account_class", "unit_type")
    return [F.desc_nulls_last("amount"), *map(F.asc_nulls_last, label_columns)]


def sort_holdings(holdings: DataFrame, *tie_breakers: str) -> DataFrame:
    """Sort holdings by portfolio, then `holdings_sort_order`, then `tie_breakers`."""
    return holdings.orderBy("portfolio_id", *holdings_sort_order(), *tie_breakers)


def _cash_unit_price() -> Column:
    return F.lit(1).cast(PRICE)
