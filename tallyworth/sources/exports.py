"""Discover workbook exports in the owners' download directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.schemas import SHEET_SCHEMAS, TABLE_SCHEMAS

# Sort key, oldest export first. Neither IDs nor the numbers in file names are chronological.
EXPORT_ORDER = ("modified_at", "file_name", "export_id")


def read_export_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read `root/<portfolio_id>/<export>/<sheet>.csv` files into the `workbook_exports` schema.

    Each export is a directory named after its workbook, with one UTF-8 file per sheet.
    `modified_at` is the latest modification time among its sheets, and `export_id` is a hash of
    `portfolio_id`, `file_name` and `modified_at`.
    """
    path_parts = F.split("path", "/")
    files = spark.read.load(
        f"{root}/*/*/{{{','.join(SHEET_SCHEMAS)}}}.csv", "binaryFile"
    ).select(
        F.element_at(path_parts, -3).try_cast("long").alias("portfolio_id"),
        F.element_at(path_parts, -2).alias("file_name"),
        F.element_at(path_parts, -1).alias("sheet_file"),
        "modificationTime",
        F.col("content").cast("string").alias("text"),
    )
    sheet_aggs = [
        F.max(F.when(F.col("sheet_file") == f"{sheet}.csv", F.col("text"))).alias(
            f"{sheet}_csv"
        )
        for sheet in SHEET_SCHEMAS
    ]
    return (
        files.filter(F.isnotnull("portfolio_id"))
        .groupBy("portfolio_id", "file_name")
        .agg(F.max("modificationTime").alias("modified_at"), *sheet_aggs)
        .withColumn("export_id", F.xxhash64("portfolio_id", "file_name", "modified_at"))
        .select(*TABLE_SCHEMAS["workbook_exports"].names)
    )


def candidate_exports(
    files: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Filter to files whose names match the export naming pattern."""
    return files.filter(F.col("file_name").like(conventions.export_names))


def latest_export(files: DataFrame, conventions: Conventions = STANDARD) -> DataFrame:
    """Return each portfolio's latest export and candidate count without reading sheet contents."""
    return (
        candidate_exports(files, conventions)
        .groupBy("portfolio_id")
        .agg(
            F.max(F.struct(*EXPORT_ORDER)).alias("last"),
            F.count("*").alias("candidates"),
        )
        .select(
            "portfolio_id",
            "last.export_id",
            "last.file_name",
            "last.modified_at",
            "candidates",
        )
    )


def load_selected_exports(selected_exports: DataFrame, files: DataFrame) -> DataFrame:
    """Return the full rows of `files`, including sheet contents, for the selected export IDs."""
    return files.join(selected_exports.select("export_id"), "export_id", "left_semi")
