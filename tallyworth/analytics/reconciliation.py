"""Reconciliation checks across ledger entries, account balances and reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import PROCEEDS, SELL, STANDARD, Conventions
from tallyworth.functions.columns import cumulative_window
from tallyworth.functions.money import (
    as_amount,
    sum_or_null,
    zero_if_null,
    running_total,
    total,
)
from tallyworth.operators.bundles import value_trade_groups
from tallyworth.operators.history import recorded_gross_assets
from tallyworth.operators.holdings import current_holdings
from tallyworth.operators.ledger import drop_incomplete, is_cash, is_interest
from tallyworth.operators.loan import daily_interest
from tallyworth.operators.prices import at_valuation_date, valuation_date
from tallyworth.operators.report_days import report_days
from tallyworth.operators.savings import carry_savings, cumulative_injections
from tallyworth.operators.series import union_by_name, to_date
from tallyworth.schemas import PORTFOLIO_DAY_KEY
from tallyworth.workspace import estimate_num_partitions

_CLASS_KEYS = ("portfolio_id", "account_class")


def reconcile_sale_proceeds(
    ledger: DataFrame,
    prices: DataFrame,
    settlement_days: int = 3,
    tolerance: Decimal = Decimal("0.02"),
) -> DataFrame:
    """Reconcile daily sales per account class against the recorded cash proceeds.

    Proceeds are attributed to the latest sale date at most `settlement_days` earlier. `status` is
    `no_proceeds`, `unpriced`, `matched` or `differs`.
    """
    is_sale, is_proceeds = (
        F.col("transaction_type") == txn_type for txn_type in (SELL, PROCEEDS)
    )
    entries = drop_incomplete(ledger, ["account_class", "qty"]).filter(
        is_sale | is_proceeds
    )
    daily_totals = (
        value_trade_groups(entries, prices, "account_class", "transaction_type")
        .groupBy(*_CLASS_KEYS, "date")
        .agg(
            F.sum(F.when(is_sale, F.col("entries"))).alias("sells"),
            F.count_if(is_sale & F.isnull("injection")).alias("unpriced"),
            total(F.when(is_sale, -F.col("injection"))).alias("sold"),
            sum_or_null(F.when(is_proceeds, F.col("qty"))).alias("proceeds"),
        )
    )
    last_sale_date = F.max(F.when(F.col("sells") > 0, F.col("date"))).over(
        cumulative_window(_CLASS_KEYS, "date")
    )
    sales = (
        daily_totals.withColumn("sale_day", last_sale_date)
        .filter(F.datediff("date", "sale_day") <= settlement_days)
        .groupBy(*_CLASS_KEYS, F.col("sale_day").alias("date"))
        .agg(
            F.sum("sells").alias("sells"),
            F.when(F.sum("unpriced") == 0, total("sold")).alias("sale_value"),
            sum_or_null("proceeds").alias("proceeds"),
        )
    )
    abs_difference = F.abs(F.col("proceeds") - F.col("sale_value"))
    status = (
        F.when(F.isnull("proceeds"), "no_proceeds")
        .when(F.isnull("sale_value"), "unpriced")
        .when(abs_difference <= F.abs("sale_value") * tolerance, "matched")
        .otherwise("differs")
    )
    return sales.withColumn("status", status)


def find_earmark_shortfalls(
    ledger: DataFrame, cash_accounts: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Find days when the host account's balance is below the ledger cash earmarked in it."""
    in_earmarked_class = F.col("account_class").isin(*conventions.earmarked_classes)
    earmarked = ledger.filter(
        is_cash() & ~is_interest(conventions) & in_earmarked_class
    )
    host_balances = cash_accounts.filter(F.col("name") == conventions.host_account)
    balance = F.col("balance")
    earmark = F.col("earmark")
    return (
        union_by_name(
            earmarked.select(*PORTFOLIO_DAY_KEY, "qty"),
            host_balances.select(*PORTFOLIO_DAY_KEY, "amount"),
        )
        .filter(F.isnotnull("date"))
        .groupBy(*PORTFOLIO_DAY_KEY)
        .agg(total("qty").alias("qty"), sum_or_null("amount").alias("balance"))
        .withColumn("earmark", running_total("qty", to_date()))
        .filter((earmark > 0) & (earmark > balance))
        .select(
            *PORTFOLIO_DAY_KEY,
            balance,
            earmark,
            as_amount(earmark - balance).alias("shortfall"),
        )
    )


def find_unreported_interest(
    ledger: DataFrame,
    asset_values: DataFrame,
    cash_accounts: DataFrame,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Find loan interest omitted from the history because it does not fall on a report date.

    Returns the `interest` for each such day; undated payments are grouped under a null date.
    """
    report_dates = report_days(ledger, asset_values, cash_accounts, conventions)
    unreported = daily_interest(ledger, conventions).join(
        report_dates, list(PORTFOLIO_DAY_KEY), "left_anti"
    )
    return unreported.filter(F.col("interest") != 0)


def reconcile_reports(
    ledger: DataFrame,
    asset_values: DataFrame,
    cash_accounts: DataFrame,
    conventions: Conventions = STANDARD,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Check whether the snapshot and the history agree on gross assets at the valuation date.

    Differences are expected for undated entries, entries after the valuation date, unknown account
    classes, and ledger cash that is not earmarked.
    """
    snapshot = (
        current_holdings(ledger, asset_values, cash_accounts, conventions)
        .groupBy("portfolio_id")
        .agg(total("amount").alias("holdings_total"))
    )
    valuation_dates = valuation_date(asset_values)
    num_partitions = estimate_num_partitions(ledger, cash_accounts)
    # Repartition by portfolio and day so each task nets a bounded partition, not a whole file.
    entries = ledger.repartition(num_partitions, *PORTFOLIO_DAY_KEY)
    # Gross assets depend only on same-day prices, so filter prices to the valuation date.
    daily_totals = report_days(
        entries,
        at_valuation_date(asset_values, valuation_dates),
        cash_accounts,
        conventions,
    )
    daily_totals = daily_totals.repartition(num_partitions, "portfolio_id")
    history = carry_savings(cumulative_injections(daily_totals), "traded").select(
        *PORTFOLIO_DAY_KEY, recorded_gross_assets().alias("history_total")
    )
    difference = as_amount(zero_if_null("holdings_total") - F.col("history_total"))
    return (
        valuation_dates.join(snapshot, "portfolio_id", "left")
        .join(history, list(PORTFOLIO_DAY_KEY), "left")
        .select(
            *PORTFOLIO_DAY_KEY,
            zero_if_null("holdings_total").alias("holdings_total"),
            "history_total",
            difference.alias("difference"),
            F.coalesce(F.abs(difference) <= tolerance, F.lit(False)).alias("agrees"),
        )
    )
