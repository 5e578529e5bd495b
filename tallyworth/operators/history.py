"""The history of net worth, savings, capital gain and loan measures.

There is a row for every *report date*: a day with a bank balance, a capital trade or a valued
position. The inputs are first aggregated to one row per portfolio and day, so high-volume
portfolios do not skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructType

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions import measures
from tallyworth.functions.money import as_amount, zero_if_null
from tallyworth.operators import loan
from tallyworth.operators.report_days import report_days
from tallyworth.operators.savings import attach_savings_detail
from tallyworth.operators.series import rebase_to_first, zero_fill
from tallyworth.operators.settings import with_settings
from tallyworth.operators.valuation import CLASS_VALUE_COLUMNS
from tallyworth.schemas import AMOUNT, PORTFOLIO_DAY_KEY, schema_of


def history_schema(conventions: Conventions = STANDARD) -> StructType:
    """Return the output schema of `balance_history`."""
    return schema_of(
        portfolio_id=LongType(),
        date=DateType(),
        **dict.fromkeys(CLASS_VALUE_COLUMNS, AMOUNT),
        liabilities=AMOUNT,
        net_worth=AMOUNT,
        lvr=DoubleType(),
        principal_repaid=AMOUNT,
        interest_paid=LongType(),
        leveraged_net=AMOUNT,
        savings_total=AMOUNT,
        savings_change=AMOUNT,
        bank_cash=AMOUNT,
        injected=AMOUNT,
        owed_cash=AMOUNT,
        savings_target=DoubleType(),
        net_worth_change=AMOUNT,
        capital_gain=AMOUNT,
        leveraged_base100=DoubleType(),
        **dict.fromkeys(loan.loan_target_columns(conventions), DoubleType()),
    )


def balance_history(
    ledger: DataFrame,
    asset_values: DataFrame,
    cash_accounts: DataFrame,
    liabilities: DataFrame,
    params: DataFrame | None = None,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Return the full balance history shown on the dashboard.

    Values that were not recorded on a report date count as 0, so net worth dips on a day with
    prices but no bank balance. The loan is the exception: if it is missing, net worth is null. For
    a series that forward-fills every value, see `analytics.month_end`.
    """
    daily_df = report_days(
        ledger, asset_values, cash_accounts, conventions, liabilities
    )
    return build_balance_history(daily_df, params, conventions).drop("overflow")


def build_balance_history(
    daily_df: DataFrame,
    params: DataFrame | None = None,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Build `balance_history` from `report_days` output, keeping its `overflow` column."""
    daily_df = _cast_class_values(zero_fill(daily_df, CLASS_VALUE_COLUMNS))
    daily_df = loan.with_loan_measures(
        attach_savings_detail(with_settings(daily_df, params)), conventions
    )

    values = map(F.col, CLASS_VALUE_COLUMNS)
    assets = measures.gross_assets(
        zero_if_null("bank_cash"), zero_if_null("owed_cash"), values
    )
    net_worth = measures.net_worth(assets, F.col("liabilities"))
    savings_total = measures.savings_total(
        zero_if_null("bank_cash"),
        zero_if_null("injected"),
        zero_if_null("owed_cash"),
        loan_payments=F.col("interest_paid") + F.col("principal_repaid"),
    )
    return (
        _with_changes(daily_df, net_worth, savings_total)
        .withColumn(
            "lvr", measures.loan_to_value(F.col("liabilities"), F.col("net_worth"))
        )
        .select(*history_schema(conventions).names, "overflow")
    )


def unleveraged_history(
    ledger: DataFrame,
    asset_values: DataFrame,
    cash_accounts: DataFrame,
    params: DataFrame | None = None,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Return the history for owners without a loan. Null inputs propagate to the totals."""
    daily_df = report_days(
        ledger, asset_values, cash_accounts, conventions.without_loan()
    )
    return build_unleveraged_history(daily_df, params).drop("overflow")


def build_unleveraged_history(
    daily_df: DataFrame, params: DataFrame | None = None
) -> DataFrame:
    """Build `unleveraged_history` from `report_days` output, keeping its `overflow` column."""
    daily_df = with_settings(
        _cast_class_values(daily_df), params, "monthly_target", "opening_savings"
    )
    daily_df = attach_savings_detail(daily_df)

    value_cols = ("index_value", "speculative_value")
    net_worth = measures.gross_assets(
        F.col("bank_cash"), F.col("owed_cash"), map(F.col, value_cols)
    )
    savings_total = measures.savings_total(
        F.col("bank_cash"), F.col("injected"), F.col("owed_cash")
    )
    return _with_changes(daily_df, net_worth, savings_total).select(
        *PORTFOLIO_DAY_KEY,
        *value_cols,
        "net_worth",
        "bank_cash",
        "injected",
        "owed_cash",
        "savings_total",
        "savings_change",
        "savings_target",
        "net_worth_change",
        "capital_gain",
        "overflow",
    )


def loan_series(history: DataFrame, conventions: Conventions = STANDARD) -> DataFrame:
    """Select the loan columns of `balance_history`."""
    return history.select(
        *PORTFOLIO_DAY_KEY,
        "liabilities",
        "principal_repaid",
        "interest_paid",
        "leveraged_net",
        "leveraged_base100",
        *loan.loan_target_columns(conventions),
    )


def recorded_gross_assets() -> Column:
    """Return gross assets on a report date, treating missing values as 0."""
    values = [as_amount(zero_if_null(name)) for name in CLASS_VALUE_COLUMNS]
    return measures.gross_assets(
        zero_if_null("bank_cash"), zero_if_null("owed_cash"), values
    )


def diff_history(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return report dates that were inserted or deleted, or whose net worth or savings changed."""
    totals = F.struct("net_worth", "savings_total")
    joined = old.select(*PORTFOLIO_DAY_KEY, totals.alias("old")).join(
        new.select(*PORTFOLIO_DAY_KEY, totals.alias("new")),
        list(PORTFOLIO_DAY_KEY),
        "full",
    )
    change_type = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *PORTFOLIO_DAY_KEY,
        change_type.otherwise("updated").alias("change"),
        *[
            F.col(f"{side}.{measure}").alias(f"{side}_{measure}")
            for measure in ("net_worth", "savings_total")
            for side in ("old", "new")
        ],
    )


def _cast_class_values(daily_df: DataFrame) -> DataFrame:
    """Cast asset class values to amounts. Overflow nulls the value and all derived measures."""
    return daily_df.withColumns({name: as_amount(name) for name in CLASS_VALUE_COLUMNS})


def _with_changes(
    daily_df: DataFrame, net_worth: Column, savings_total: Column
) -> DataFrame:
    """Add both totals, their changes since the start, and the difference as `capital_gain`."""
    return (
        daily_df.withColumns({"net_worth": net_worth, "savings_total": savings_total})
        .withColumns(
            {
                "net_worth_change": rebase_to_first("net_worth"),
                "savings_change": as_amount(
                    F.col("savings_total") - F.col("opening_savings")
                ),
            }
        )
        .withColumn(
            "capital_gain",
            measures.capital_gain(F.col("net_worth_change"), F.col("savings_change")),
        )
    )
