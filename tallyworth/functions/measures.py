"""Formulas for the history report's measures. Nulls propagate unless stated otherwise."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworth.functions.dates import DAYS_PER_YEAR
from tallyworth.functions.money import as_amount, safe_divide


def compound_value(principal: Column, rate: float, days: Column) -> Column:
    """Compound `principal` over `days` at an annual `rate`, where 0.05 means 5%."""
    return principal.cast("double") * F.pow(1 + rate, days / DAYS_PER_YEAR)


def savings_target(monthly_target: Column, days: Column) -> Column:
    """Return the cumulative savings target after `days`."""
    return monthly_target.cast("double") * days * 12 / DAYS_PER_YEAR


def gross_assets(
    bank_cash: Column, earmarked_cash: Column, class_values: Iterable[Column]
) -> Column:
    """Sum bank cash and investments, subtracting earmarked ledger cash to avoid double counting."""
    return as_amount(sum(class_values, bank_cash - earmarked_cash))


def net_worth(assets: Column, liabilities: Column) -> Column:
    """Return gross assets minus liabilities."""
    return as_amount(assets - liabilities)


def loan_to_value(liabilities: Column, equity: Column) -> Column:
    """Return the ratio of liabilities to gross assets, or null if gross assets are 0."""
    return safe_divide(liabilities, equity + liabilities)


def principal_repaid(liabilities: Column, loan_principal: Column) -> Column:
    """Return the principal repaid on an outstanding loan, or 0 if paid off or not recorded."""
    return as_amount(F.when(liabilities > 0, loan_principal - liabilities).otherwise(0))


def leveraged_net(leveraged_value: Column, interest_paid: Column) -> Column:
    """Return the value of leveraged assets net of interest paid."""
    return as_amount(leveraged_value - interest_paid)


def leveraged_base100(net_value: Column, loan_principal: Column) -> Column:
    """Rebase the net leveraged value so the loan principal is 100; null if the principal is 0."""
    return safe_divide(net_value * 100, loan_principal)


def loan_target(day: Column, loan_start: Column, rate: float) -> Column:
    """Return a base-100 target compounded from `loan_start`, or 0 before that date."""
    days = F.datediff(day, loan_start)
    return F.when(days >= 0, compound_value(F.lit(100), rate, days)).otherwise(0.0)


def savings_total(
    bank_cash: Column,
    contributions: Column,
    earmarked_cash: Column,
    loan_payments: Column | int = 0,
) -> Column:
    """Sum bank cash, investment contributions and loan payments, less earmarked ledger cash."""
    return as_amount(bank_cash + contributions + loan_payments - earmarked_cash)


def capital_gain(net_worth_change: Column, savings_change: Column) -> Column:
    """Return the change in net worth minus the change in savings."""
    return as_amount(net_worth_change - savings_change)
