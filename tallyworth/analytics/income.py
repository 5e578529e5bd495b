"""Annual dividend yields and effective loan interest rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import DIVIDEND, STANDARD, Conventions
from tallyworth.functions import dates
from tallyworth.functions.columns import ordered_window
from tallyworth.functions.money import zero_if_null, safe_divide, multiply_amount, total
from tallyworth.operators.ledger import drop_incomplete, is_cash, split_interest
from tallyworth.operators.series import zero_fill
from tallyworth.schemas import PORTFOLIO_DAY_KEY

_CLASS_KEYS = ("portfolio_id", "account_class")


def compute_trailing_dividend_yield(
    month_end_assets: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute the trailing 365-day cash dividend yield per portfolio, class and month end."""
    class_values = month_end_assets.groupBy(*_CLASS_KEYS, "month_end").agg(
        total("market_value").alias("market_value")
    )
    first_month = dates.month_index("date")
    last_month = dates.last_closed_month(F.date_add("date", dates.DAYS_PER_YEAR - 1))
    trailing_dividends = (
        drop_incomplete(ledger, [*_CLASS_KEYS, "date"])
        .filter(is_cash() & (F.col("transaction_type") == DIVIDEND))
        .groupBy(*_CLASS_KEYS, first_month.alias("first"), last_month.alias("last"))
        .agg(total("qty").alias("dividends"), F.count("*").alias("payments"))
        .withColumn("month", F.explode(F.sequence("first", "last")))
        .groupBy(*_CLASS_KEYS, dates.month_end("month").alias("month_end"))
        .agg(total("dividends").alias("dividends"), F.sum("payments").alias("payments"))
    )
    joined = class_values.join(trailing_dividends, [*_CLASS_KEYS, "month_end"], "left")
    dividend_yield = F.when(
        F.col("market_value") > 0, safe_divide("dividends", "market_value")
    )
    return zero_fill(joined, ["dividends", "payments"]).withColumn(
        "dividend_yield", dividend_yield
    )


def compute_effective_loan_rate(
    ledger: DataFrame, liabilities: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Compute the annualized interest rate on the average daily loan balance per calendar year.

    Each balance is carried forward to the next record. Only days with a positive balance count.
    """
    next_balance_date = F.lead("date").over(ordered_window(["portfolio_id"], "date"))
    first_day = F.greatest("date", F.make_date("year", F.lit(1), F.lit(1)))
    last_day = F.least("until", F.make_date("year", F.lit(12), F.lit(31)))
    yearly_balances = (
        drop_incomplete(liabilities, [*PORTFOLIO_DAY_KEY, "amount"])
        .groupBy(*PORTFOLIO_DAY_KEY)
        .agg(total("amount").alias("balance"))
        .withColumn("until", F.coalesce(F.date_sub(next_balance_date, 1), "date"))
        .filter(F.col("balance") > 0)
        .withColumn("year", F.explode(F.sequence(F.year("date"), F.year("until"))))
        .withColumn("days", F.datediff(last_day, first_day) + 1)
        .groupBy("portfolio_id", "year")
        .agg(
            F.sum("days").alias("loan_days"),
            total(multiply_amount("balance", "days")).alias("dollar_days"),
        )
    )
    interest_payments, _ = split_interest(ledger, conventions)
    yearly_interest = interest_payments.groupBy(
        "portfolio_id", F.year("date").alias("year")
    ).agg((-total("qty")).alias("interest"))
    return yearly_balances.join(
        yearly_interest, ["portfolio_id", "year"], "left"
    ).select(
        "portfolio_id",
        "year",
        "loan_days",
        safe_divide("dollar_days", "loan_days").alias("average_balance"),
        zero_if_null("interest").alias("interest"),
        safe_divide(
            zero_if_null("interest") * dates.DAYS_PER_YEAR, "dollar_days"
        ).alias("annual_rate"),
    )
