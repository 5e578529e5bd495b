"""Month-end snapshots with forward-filled prices, bank balances and loan balances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions import dates
from tallyworth.functions.columns import ordered_window, cumulative_window
from tallyworth.functions.money import (
    as_amount,
    market_value,
    zero_if_null,
    running_total,
    total,
)
from tallyworth.operators.joins import asof_join, lookup
from tallyworth.operators.ledger import (
    drop_incomplete,
    is_cash,
    filter_movements,
    split_units_cash,
)
from tallyworth.operators.prices import accepted_prices, valuation_date
from tallyworth.operators.series import union_by_name
from tallyworth.schemas import ASSET_KEY, PORTFOLIO_DAY_KEY, POSITION_KEY, PRICE
from tallyworth.workspace import estimate_num_partitions


def compute_month_end_positions(
    ledger: DataFrame, asset_values: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Value open positions at each month end up to the valuation date, at the last known price.

    Ledger cash is always priced at 1. An asset that has never been priced has a null market value.
    """
    num_partitions = estimate_num_partitions(ledger, asset_values)
    monthly_flows = (
        filter_movements(ledger, conventions)
        .withColumn("month", dates.month_index("date"))
        .repartition(num_partitions, *ASSET_KEY, "month")
        .groupBy(*POSITION_KEY, "month")
        .agg(total("qty").alias("qty"))
    )
    changes = (
        lookup(
            monthly_flows,
            valuation_date(asset_values, "valued_on"),
            ["portfolio_id"],
            "inner",
        )
        .repartition(num_partitions, *ASSET_KEY)
        .withColumns(
            {
                "qty_cum": running_total(
                    "qty", cumulative_window(POSITION_KEY, "month")
                ),
                "next_month": F.lead("month").over(
                    ordered_window(POSITION_KEY, "month")
                ),
            }
        )
        .filter(F.col("qty_cum") != 0)
    )
    last_month = F.least(F.col("next_month") - 1, dates.last_closed_month("valued_on"))
    filled = changes.withColumn(
        "month", F.explode(dates.inclusive_range("month", last_month))
    )
    positions = filled.select(
        *POSITION_KEY, dates.month_end("month").alias("date"), "qty_cum"
    )
    prices = accepted_prices(asset_values.repartition(num_partitions, *ASSET_KEY))
    prices = prices.withColumn("price_date", F.col("date"))
    unit_price = F.when(is_cash(), F.lit(1).cast(PRICE)).otherwise(F.col("unit_price"))
    return asof_join(positions, prices, ASSET_KEY, partitions=num_partitions).select(
        *POSITION_KEY,
        F.col("date").alias("month_end"),
        "qty_cum",
        F.when(~is_cash(), F.col("price_date")).alias("price_date"),
        unit_price.alias("unit_price"),
        market_value("qty_cum", unit_price).alias("market_value"),
    )


def compute_month_end_assets(
    ledger: DataFrame, asset_values: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Return `compute_month_end_positions` excluding ledger cash."""
    units, _ = split_units_cash(ledger)
    return compute_month_end_positions(units, asset_values, conventions)


def compute_month_end_net_worth(
    ledger: DataFrame,
    asset_values: DataFrame,
    cash_accounts: DataFrame,
    liabilities: DataFrame,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Compute net worth at each month end between a portfolio's first and last price date.

    Bank and loan balances are forward-filled, so missing records do not cause false dips. Ledger
    cash is excluded from investments because it is already counted in the bank balances.
    """
    priced_months = dates.inclusive_range(
        dates.month_index(F.min("date")), dates.last_closed_month(F.max("date"))
    )
    month_spine = (
        drop_incomplete(asset_values, PORTFOLIO_DAY_KEY)
        .groupBy("portfolio_id")
        .agg(priced_months.alias("months"))
        .select(
            "portfolio_id",
            F.explode("months").alias("month"),
            F.lit(True).alias("reported"),
        )
    )
    investments = compute_month_end_assets(ledger, asset_values, conventions).select(
        "portfolio_id", dates.month_index("month_end").alias("month"), "market_value"
    )
    bank_deltas = _compute_balance_deltas(cash_accounts, ASSET_KEY, "bank_change")
    loan_deltas = _compute_balance_deltas(liabilities, ["portfolio_id"], "loan_change")

    # Include the month spine: two prices can span many months, so input size alone is not enough.
    num_partitions = estimate_num_partitions(
        month_spine, asset_values, cash_accounts, liabilities
    )
    running_window = cumulative_window(["portfolio_id"], "month")
    net_worth = F.col("investments") + F.col("bank_cash") - F.col("liabilities")
    return (
        union_by_name(month_spine, investments, bank_deltas, loan_deltas)
        .repartition(num_partitions, "portfolio_id", "month")
        .groupBy("portfolio_id", "month")
        .agg(
            F.bool_or("reported").alias("reported"),
            total("market_value").alias("investments"),
            total("bank_change").alias("bank_change"),
            total("loan_change").alias("loan_change"),
        )
        .repartition(num_partitions, "portfolio_id")
        .withColumns(
            {
                "bank_cash": running_total("bank_change", running_window),
                "liabilities": running_total("loan_change", running_window),
            }
        )
        .filter("reported")
        .select(
            "portfolio_id",
            dates.month_end("month").alias("month_end"),
            "investments",
            "bank_cash",
            "liabilities",
            as_amount(net_worth).alias("net_worth"),
        )
    )


def _compute_balance_deltas(
    df: DataFrame, account_key: Sequence[str], output_col: str
) -> DataFrame:
    """Return the change between each account's consecutive daily balances, with its `month`.

    A running sum of the deltas gives the total of the latest balances without needing a row per
    account and month. Accounts have few records per day, so a single shuffle by account serves both
    the aggregation and the window.
    """
    previous_balance = zero_if_null(
        F.lag("balance").over(ordered_window(account_key, "date"))
    )
    return (
        drop_incomplete(df, [*account_key, "date", "amount"])
        .repartition(estimate_num_partitions(df), *account_key)
        .groupBy(*account_key, "date")
        .agg(total("amount").alias("balance"))
        .select(
            "portfolio_id",
            dates.month_index("date").alias("month"),
            as_amount(F.col("balance") - previous_balance).alias(output_col),
        )
    )
