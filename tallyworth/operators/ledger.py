"""Predicates and filters for classifying ledger entries. Labels must match exactly."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import DOLLARS, STANDARD, Conventions
from tallyworth.functions.columns import all_not_null
from tallyworth.schemas import POSITION_KEY


def is_cash() -> Column:
    """Return a null-safe predicate for ledger cash. A null unit type counts as an asset."""
    return F.col("unit_type").eqNullSafe(DOLLARS)


def is_interest(conventions: Conventions = STANDARD) -> Column:
    """True for loan interest. Never null: an entry without a type is not interest."""
    if conventions.interest_type is None:
        return F.lit(False)
    return F.col("transaction_type").eqNullSafe(conventions.interest_type)


def split_units_cash(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into asset entries and cash entries."""
    return ledger.filter(~is_cash()), ledger.filter(is_cash())


def split_interest(
    ledger: DataFrame, conventions: Conventions = STANDARD
) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into loan interest entries and all other entries."""
    is_interest_entry = is_interest(conventions)
    return ledger.filter(is_interest_entry), ledger.filter(~is_interest_entry)


def capital_trades(ledger: DataFrame, conventions: Conventions = STANDARD) -> DataFrame:
    """Return the entries that move the owner's own capital."""
    return ledger.filter(F.col("transaction_type").isin(*conventions.trade_types))


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any `subset` column. Checks all columns by default."""
    return df.filter(all_not_null(*(subset or df.columns)))


def filter_movements(
    ledger: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """The entries that change a position: dated, fully labelled, and not loan interest."""
    _, non_interest = split_interest(ledger, conventions)
    return drop_incomplete(non_interest, (*POSITION_KEY, "date"))
