"""Workbook export ingestion and change tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworth.analytics import export_audit
from tallyworth.jobs import workbooks
from tallyworth.plans.inputs import Inputs
from tallyworth.sources import exports, sheets
from tallyworth.workspace import new_folder


def latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest export in each portfolio's folder."""
    return exports.latest_export(Inputs(spark, data_dir).workbook_exports)


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parseable ledger entries from each portfolio's latest export as a typed table."""
    export_files = Inputs(spark, data_dir).workbook_exports
    latest_exports = exports.load_selected_exports(
        exports.latest_export(export_files), export_files
    )
    return sheets.sheet_table(
        sheets.read_sheets(latest_exports, ["ledger_entries"]), "ledger_entries"
    )


def workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sheets of the latest exports into tables and return each line with its status."""
    output_dir = new_folder(spark, "workbooks")
    return workbooks.load_workbooks(Inputs(spark, data_dir), output_dir).lines()


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each portfolio's latest export into the stored ledger."""
    return workbooks.merge_ledger(Inputs(spark, data_dir), new_folder(spark, "ledger"))


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added or removed between consecutive exports."""
    return export_audit.diff_exports(Inputs(spark, data_dir).workbook_exports)


def asset_info_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each asset's code, exchange and category history with validity periods (SCD Type 2)."""
    return workbooks.publish_asset_versions(
        Inputs(spark, data_dir), new_folder(spark, "versions")
    )


def sheet_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each exported sheet has the expected columns in the expected order."""
    return export_audit.audit_sheet_headers(Inputs(spark, data_dir).workbook_exports)
