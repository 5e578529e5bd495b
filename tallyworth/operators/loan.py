"""Investment loan measures: balance, interest cost and leveraged asset performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions import measures
from tallyworth.functions.money import sum_or_null, zero_if_null, running_total, total
from tallyworth.operators.ledger import split_interest
from tallyworth.operators.series import to_date
from tallyworth.schemas import PORTFOLIO_DAY_KEY


def attach_liabilities(days: DataFrame, liabilities: DataFrame) -> DataFrame:
    """Add `liabilities`: the loan balance recorded on that exact date, or null if there is none."""
    balances = liabilities.groupBy(*PORTFOLIO_DAY_KEY).agg(
        sum_or_null("amount").alias("liabilities")
    )
    return days.join(balances, list(PORTFOLIO_DAY_KEY), "left")


def attach_interest(
    days: DataFrame, ledger: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Add the `interest` paid on that exact date, or null if there was no payment."""
    return days.join(
        daily_interest(ledger, conventions), list(PORTFOLIO_DAY_KEY), "left"
    )


def daily_interest(ledger: DataFrame, conventions: Conventions = STANDARD) -> DataFrame:
    """Sum the `interest` paid per portfolio and day, as a positive cost."""
    payments, _ = split_interest(ledger, conventions)
    return payments.groupBy(*PORTFOLIO_DAY_KEY).agg((-total("qty")).alias("interest"))


def cumulative_interest(days: DataFrame) -> DataFrame:
    """Add cumulative `interest_paid`, truncated to whole dollars after summing."""
    return days.withColumn(
        "interest_paid", running_total("interest", to_date()).cast("long")
    )


def loan_target_columns(conventions: Conventions = STANDARD) -> dict[str, float]:
    """Map each growth target's column name to its annual rate."""
    return {
        f"loan_target_{percent}": percent / 100
        for percent in conventions.loan_target_percents
    }


def with_loan_measures(
    days: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Add principal repaid, cumulative interest, net leveraged value and growth targets.

    `days` must contain `liabilities`, `interest`, `leveraged_value` and the loan settings columns.
    """
    principal = F.col("loan_principal")
    net_value = measures.leveraged_net(
        zero_if_null("leveraged_value"), F.col("interest_paid")
    )
    targets = {
        name: measures.loan_target(F.col("date"), F.col("loan_start"), rate)
        for name, rate in loan_target_columns(conventions).items()
    }
    return cumulative_interest(days).withColumns(
        {
            "principal_repaid": measures.principal_repaid(
                F.col("liabilities"), principal
            ),
            "leveraged_net": net_value,
            "leveraged_base100": measures.leveraged_base100(net_value, principal),
            **targets,
        }
    )
