"""Jobs that load workbook exports into typed tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworth.analytics.export_audit import asset_info_versions
from tallyworth.conventions import STANDARD, Conventions
from tallyworth.jobs.progress import InputChanges
from tallyworth.operators.joins import lookup
from tallyworth.operators.series import union_by_name
from tallyworth.schemas import QUANTITY, SHEET_SCHEMAS
from tallyworth.sinks.keyed_table import KeyedTable
from tallyworth.sinks.reports import write_table
from tallyworth.sources import sheets
from tallyworth.sources.exports import (
    latest_export,
    read_export_folders,
    load_selected_exports,
)
from tallyworth.sources.tables import Tables
from tallyworth.workspace import materialize, materialize_as_parquet, run_concurrently


@dataclass(frozen=True)
class LoadedWorkbooks:
    """Output of `load_workbooks`: the selected exports, a table per sheet, and the bad lines."""

    exports: DataFrame
    sheets: dict[str, DataFrame]
    bad_lines: DataFrame

    def lines(self) -> DataFrame:
        """Return the lines of all sheets in a common schema, each with its status."""
        valid_dfs = [
            _to_sheet_lines(sheet_df, sheet) for sheet, sheet_df in self.sheets.items()
        ]
        lines_df = union_by_name(
            *valid_dfs, self.bad_lines.withColumnRenamed("reason", "status")
        )
        value = F.col("value").cast(QUANTITY)
        return lines_df.select(
            *sheets.LINE_KEY, "status", "date", *sheets.TEXT_CELLS, value
        )


def collect_exports(tables: Tables, output_dir: str) -> DataFrame:
    """Write `workbook_exports` from input files named `<portfolio_id>/<export>/<sheet>.csv`."""
    exports_df = read_export_folders(tables.spark, tables.folder)
    return write_table(exports_df, output_dir, "workbook_exports")


def load_workbooks(
    tables: Tables, output_dir: str, conventions: Conventions = STANDARD
) -> LoadedWorkbooks:
    """Load each portfolio's latest export into five typed tables and quarantine bad lines.

    The tables are written to the `workbooks` subdirectory, overwriting the previous load. That
    directory can be used as the input of any job that reads the sheet tables.
    """
    files_df = tables.workbook_exports
    target_dir = f"{output_dir}/workbooks"
    exports_df = write_table(
        latest_export(files_df, conventions), target_dir, "loaded_exports"
    )
    lines_df = materialize_as_parquet(
        sheets.read_sheets(load_selected_exports(exports_df, files_df)),
        "sheet",
        "status",
    )
    bad_lines_df, *sheet_dfs = run_concurrently(
        tables.spark,
        partial(write_table, sheets.bad_lines(lines_df), target_dir, "bad_lines"),
        *[
            partial(write_table, sheets.sheet_table(lines_df, sheet), target_dir, sheet)
            for sheet in sheets.SHEETS
        ],
    )
    return LoadedWorkbooks(
        exports_df, dict(zip(sheets.SHEETS, sheet_dfs)), bad_lines_df
    )


def get_ledger_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the merged ledger table. `export_id` and `line_no` are null for original entries."""
    schema = sheets.sheet_table_schema("ledger_entries")
    return KeyedTable(spark, f"{output_dir}/merged_ledger", schema, ["portfolio_id"])


def merge_ledger(
    tables: Tables, output_dir: str, conventions: Conventions = STANDARD
) -> DataFrame:
    """Overwrite each portfolio's entries in the merged ledger with its latest export.

    An export without a ledger sheet overwrites nothing, while one with an empty sheet clears the
    portfolio. All other portfolios fall back to `ledger_entries`. Only portfolios whose export or
    entries changed since the last run are rewritten, in one atomic commit, so an interrupted run
    leaves no partial updates. Returns the merged ledger.
    """
    ledger = get_ledger_table(tables.spark, output_dir)
    files_df = tables.workbook_exports
    entries_df = tables.ledger_entries
    exports_df = materialize_as_parquet(
        load_selected_exports(latest_export(files_df, conventions), files_df)
        .select("portfolio_id", "export_id", "ledger_entries_csv")
        .filter(F.isnotnull("ledger_entries_csv"))
    )
    changes, lines_df = run_concurrently(
        tables.spark,
        lambda: InputChanges(ledger, entries_df, exports_df),
        lambda: materialize(sheets.read_sheets(exports_df, ["ledger_entries"])),
    )
    write_table(sheets.bad_lines(lines_df), output_dir, "bad_ledger_lines")
    if changes.count:
        fallback_df = lookup(
            changes.rows_of(entries_df), exports_df, ["portfolio_id"], "left_anti"
        )
        changes.apply(
            union_by_name(
                fallback_df,
                changes.rows_of(sheets.sheet_table(lines_df, "ledger_entries")),
            )
        )
    return ledger.read().drop("line_no")


def publish_asset_versions(
    tables: Tables, output_dir: str, conventions: Conventions = STANDARD
) -> DataFrame:
    """Write and return the `asset_info_versions` table, built from all exports."""
    versions_df = asset_info_versions(tables.workbook_exports, conventions)
    return write_table(versions_df, output_dir, "asset_info_versions")


def _to_sheet_lines(sheet_df: DataFrame, sheet: str) -> DataFrame:
    column_mapping = {
        field.name: sheets.line_column(field) for field in SHEET_SCHEMAS[sheet]
    }
    metadata_cols = {"sheet": F.lit(sheet), "status": F.lit(sheets.OK)}
    return sheet_df.withColumnsRenamed(column_mapping).withColumns(metadata_cols)
