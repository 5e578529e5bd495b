"""Standard workbook labels and report settings."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

# Unit type and usual asset name for ledger cash.
DOLLARS = "dollars"
CASH = "cash"
UNIT_TYPES = (DOLLARS, "units", "coins")

# Account classes. The first three are entered in the ledger; bank balances are assigned the fourth.
INDEX = "index"
SPECULATIVE = "speculative"
LEVERAGED = "leveraged"
SAVINGS = "savings"
INVESTMENT_CLASSES = (INDEX, SPECULATIVE, LEVERAGED)

# Transaction types.
BUY = "buy"
SELL = "sell"
PROCEEDS = "proceeds from sale"
DIVIDEND = "dividend"
LOAN_INTEREST = "loan interest"
TRANSACTION_TYPES = (
    BUY,
    SELL,
    PROCEEDS,
    DIVIDEND,
    "dividend reinvestment",
    "loan drawdown",
    LOAN_INTEREST,
    "fee",
    "deposit",
    "withdrawal",
)

# Defaults used when a portfolio has no `portfolio_params` row or a setting is null.
DEFAULT_SETTINGS = {
    "curve_principal": 50000,
    "monthly_target": 2000,
    "opening_savings": 4451,
    "loan_principal": 149949,
    "loan_start": date(2019, 10, 30),
}


@dataclass(frozen=True)
class Conventions:
    """Settings shared by all portfolios in a run.

    Attributes:
        export_names: SQL LIKE pattern for export file names, such as "Finances (3).xlsx".
        calendar_start: First day of the reporting calendar. Earlier dates are reported only if the
            portfolio has activity on them.
        interest_type: Transaction type of loan interest, which is treated as a cost rather than a
            position. If None, no entries are treated as interest.
        trade_types: Transaction types that move the owner's own capital.
        host_account: Bank account that holds the ledger cash.
        earmarked_classes: Classes whose ledger cash is subtracted from the host account's balance.
        curve_percents: Annual rates for the compound interest curves.
        loan_target_percents: Annual growth targets for leveraged assets.
        home_currency: Currency of all reports.
        foreign_currency: Currency of the `us` feed.
    """

    export_names: str = "Finances%.xlsx"
    calendar_start: date = date(2018, 8, 3)
    interest_type: str | None = LOAN_INTEREST
    trade_types: tuple[str, ...] = (BUY, SELL, PROCEEDS)
    host_account: str = "main bank"
    earmarked_classes: tuple[str, ...] = (INDEX, SPECULATIVE)
    curve_percents: tuple[int, ...] = (10, 5)
    loan_target_percents: tuple[int, ...] = (7, 10)
    home_currency: str = "AUD"
    foreign_currency: str = "USD"

    @property
    def currency_pair(self) -> str:
        """The `fx` feed symbol, quoted as foreign currency per unit of home currency."""
        return self.home_currency + self.foreign_currency

    def without_loan(self) -> Conventions:
        """Return a copy for portfolios with no tracked loan, treating interest as ledger cash."""
        return replace(self, interest_type=None)


STANDARD = Conventions()
