"""Header validation and change detection for workbook exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions.columns import case_when
from tallyworth.operators.sliced_window import SLICE_COLUMN, SlicedWindow
from tallyworth.schemas import ASSET_KEY
from tallyworth.sources import sheets
from tallyworth.sources.exports import EXPORT_ORDER, candidate_exports, latest_export

_DETAIL_COLUMNS = ("code", "exchange", "category")


def audit_sheet_headers(
    files: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Validate each sheet's header, returning its `status` and any missing or extra column names.

    Columns are loaded by position, so two swapped text columns would otherwise go unnoticed. The
    status is `no_sheet`, `unreadable`, `missing_columns`, `extra_columns`, `reordered` or `ok`.
    """
    actual_header = F.col("cells")
    expected_header = case_when(
        "sheet", {sheet: F.lit(names) for sheet, names in sheets.HEADERS.items()}
    )

    def is_extra(cell: Column, index: Column) -> Column:
        return ~F.array_contains(expected_header, cell) | (
            F.array_position(actual_header, cell) <= index
        )

    status = (
        F.when(F.col("absent"), "no_sheet")
        .when(actual_header.isNull(), "unreadable")
        .when(F.size("missing_names") > 0, "missing_columns")
        .when(F.size("extra_names") > 0, "extra_columns")
        .when(actual_header != expected_header, "reordered")
        .otherwise(sheets.OK)
    )
    mismatch_cols = {
        "missing_names": F.array_except(expected_header, actual_header),
        "extra_names": F.filter(actual_header, is_extra),
    }
    latest_exports = latest_export(files, conventions).select(
        "export_id", F.lit(True).alias("newest")
    )
    return (
        sheets.sheet_texts(candidate_exports(files, conventions))
        .withColumns(
            {"absent": F.isnull("text"), "cells": sheets.header_cells(F.col("text"))}
        )
        .withColumns(mismatch_cols)
        .join(latest_exports, "export_id", "left")
        .withColumns({"newest": F.isnotnull("newest"), "status": status})
        .select(
            "portfolio_id", "export_id", "sheet", "newest", "status", *mismatch_cols
        )
    )


def diff_exports(files: DataFrame, conventions: Conventions = STANDARD) -> DataFrame:
    """Return the raw lines whose occurrence count differs between consecutive exports.

    An edited line appears as one removal and one addition. Line order is ignored.
    """
    exports = candidate_exports(files, conventions)
    export_pairs = _pair_with_previous_export(exports).filter(
        F.isnotnull("previous_export_id")
    )
    return (
        sheets.split_lines(sheets.sheet_texts(export_pairs))
        .groupBy("portfolio_id", "export_id", "previous_export_id", "sheet", "line")
        .agg(F.sum(F.when(F.col("is_new"), 1).otherwise(-1)).alias("count_change"))
        .filter(F.col("count_change") != 0)
    )


def asset_info_versions(
    files: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Build an SCD Type 2 history of each asset's code, exchange and category across exports.

    A version is valid from the timestamp of its first export until that of the export that changes
    or removes the asset. Exports without the sheet are skipped. Duplicates within a sheet resolve
    to the last line.
    """
    exports = candidate_exports(files, conventions).filter(
        F.isnotnull("asset_info_csv")
    )
    export_pairs = _pair_with_previous_export(
        exports.select("portfolio_id", *EXPORT_ORDER, "asset_info_csv")
    )

    def get_last_details(is_new: bool):
        line_no = F.when(F.col("is_new") == is_new, F.col("line_no"))
        return F.max_by(F.struct(*_DETAIL_COLUMNS), line_no)

    changes = (
        sheets.read_sheets(export_pairs, ["asset_info"])
        .filter(F.isnotnull("name"))
        .groupBy(*ASSET_KEY, *EXPORT_ORDER)
        .agg(get_last_details(True).alias("new"), get_last_details(False).alias("old"))
        .filter(~F.col("new").eqNullSafe(F.col("old")))
    )
    asset_window = SlicedWindow(keys=ASSET_KEY, order=EXPORT_ORDER)
    starts_version = F.isnotnull("new")
    versioned_changes = asset_window.running_sums(
        asset_window.slice(changes), version=starts_version.cast("long")
    )
    return (
        asset_window.lead(versioned_changes, "valid_to", "modified_at")
        .filter(starts_version)
        .withColumnRenamed("modified_at", "valid_from")
        .select(*ASSET_KEY, "version", "new.*", "export_id", "valid_from", "valid_to")
    )


def _pair_with_previous_export(exports: DataFrame) -> DataFrame:
    """Emit one row with each export's sheets (`is_new`) and one with the previous export's, if any.

    Only file metadata is sorted. Both rows are colocated in one partition, so unchanged lines
    cancel out locally without being shuffled.
    """
    export_window = SlicedWindow(keys=["portfolio_id"], order=EXPORT_ORDER)
    export_metadata = export_window.slice(exports.select("portfolio_id", *EXPORT_ORDER))
    stacked_ids = F.stack(
        F.lit(2), F.lit(True), "export_id", F.lit(False), "previous_export_id"
    )
    export_contents = exports.drop("portfolio_id", "file_name", "modified_at")
    return (
        export_window.lag(export_metadata, "previous_export_id", "export_id")
        .select("*", stacked_ids.alias("is_new", "source_id"))
        .filter(F.isnotnull("source_id"))
        .join(
            export_contents.withColumnRenamed("export_id", "source_id"),
            "source_id",
            "left",
        )
        .drop("source_id", SLICE_COLUMN)
        .repartition("export_id")
    )
