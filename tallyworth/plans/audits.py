"""Data quality checks on manually entered data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworth.analytics import (
    completeness,
    ledger_audit,
    names,
    price_audit,
    reconciliation,
    unusual,
)
from tallyworth.jobs import reviews
from tallyworth.plans.inputs import Inputs
from tallyworth.workspace import new_folder


def ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag entries that reports would silently drop or miscount, and write them for review."""
    flagged = reviews.review_ledger(
        Inputs(spark, data_dir), new_folder(spark, "review")
    )
    return flagged.select("entry_id", "portfolio_id", "rule")


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate ledger entries."""
    return ledger_audit.find_duplicate_entries(Inputs(spark, data_dir).ledger_entries)


def backdated_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month-end quantities restated by backdated entries after the month closed."""
    return ledger_audit.find_backdated_restatements(
        Inputs(spark, data_dir).ledger_entries
    )


def misspelled_asset_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger names missing from the asset list and suggest the closest match for each."""
    inputs = Inputs(spark, data_dir)
    return names.find_misspelled_asset_names(inputs.ledger_entries, inputs.asset_info)


def unusual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each entry by how anomalous its size, asset and timing are for its owner."""
    inputs = Inputs(spark, data_dir)
    return unusual.score_entry_anomalies(inputs.ledger_entries, inputs.prices)


def price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write duplicate price records and quarantine the conflicting ones."""
    return reviews.review_prices(Inputs(spark, data_dir), new_folder(spark, "review"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price spikes that suggest data entry errors."""
    return price_audit.find_price_spikes(Inputs(spark, data_dir).prices)


def unpriced_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open positions excluded from the snapshot because they have no current price."""
    inputs = Inputs(spark, data_dir)
    return price_audit.find_unpriced_holdings(
        inputs.ledger_entries, inputs.asset_values
    )


def price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill market prices for trade dates with no manually entered price."""
    inputs = Inputs(spark, data_dir)
    return price_audit.backfill_prices(
        inputs.ledger_entries, inputs.prices, inputs.asset_info, inputs.home_closes
    )


def price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered prices that differ from the feeds' closing prices by more than 5%."""
    inputs = Inputs(spark, data_dir)
    return price_audit.reconcile_prices(
        inputs.prices, inputs.asset_info, inputs.home_closes
    )


def sale_proceeds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's sales against the subsequent cash proceeds."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_sale_proceeds(inputs.ledger_entries, inputs.prices)


def earmark_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when the main bank account's balance was below its earmarked cash."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.find_earmark_shortfalls(
        inputs.ledger_entries, inputs.cash_accounts
    )


def uncounted_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan interest omitted from the history because it does not fall on a report date."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.find_unreported_interest(
        inputs.ledger_entries, inputs.asset_values, inputs.cash_accounts
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each portfolio's gross assets between the snapshot and the history."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_reports(
        inputs.ledger_entries, inputs.asset_values, inputs.cash_accounts
    )


def ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an entry-level ledger with mistyped labels corrected and duplicates quarantined."""
    return reviews.repair_ledger(Inputs(spark, data_dir), new_folder(spark, "repair"))


def history_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing prices, bank balances and loan balances for each date in the history."""
    return completeness.check_history_completeness(
        *Inputs(spark, data_dir).dated_sheets
    )
