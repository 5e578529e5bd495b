"""Batch and streaming readers that load the input tables with their declared schemas."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyworth.schemas import TABLE_SCHEMAS

log = logging.getLogger(__name__)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


class Tables:
    """Reader for a folder of tables, each a Parquet file or directory named `<table>.parquet`.

    Tables are loaded lazily, so the folder only needs to contain those that a job reads.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def check_schema(self, table: str) -> None:
        """Raise `SchemaMismatchError` unless the stored table has all declared columns and types.

        Reading with the declared schema would silently fill a missing column with nulls.
        """
        # Accept TIMESTAMP_NTZ: these values represent UTC and are read as UTC.
        dtypes = self.spark.read.parquet(self.path(table)).dtypes
        actual_types = {
            name: data_type.removesuffix("_ntz") for name, data_type in dtypes
        }
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} "
            f"but is {actual_types.get(field.name, 'missing')}"
            for field in TABLE_SCHEMAS[table]
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.path(table)}: {'; '.join(mismatches)}")

    @cached_property
    def ledger_entries(self) -> DataFrame:
        """Signed movements of assets and ledger cash."""
        return self.read("ledger_entries")

    @cached_property
    def asset_values(self) -> DataFrame:
        """Asset prices entered manually by owners."""
        return self.read("asset_values")

    @cached_property
    def cash_accounts(self) -> DataFrame:
        """Bank balances by account and day."""
        return self.read("cash_accounts")

    @cached_property
    def liabilities(self) -> DataFrame:
        """Loan balances by day."""
        return self.read("liabilities")

    @property
    def dated_sheets(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """The four dated tables, in the argument order that the reports expect."""
        return (
            self.ledger_entries,
            self.asset_values,
            self.cash_accounts,
            self.liabilities,
        )

    @cached_property
    def asset_info(self) -> DataFrame:
        """The assets that each portfolio lists, with their codes."""
        return self.read("asset_info")

    @cached_property
    def portfolio_params(self) -> DataFrame | None:
        """Per-portfolio settings, or None if the table is missing, in which case defaults apply."""
        try:
            return self.read("portfolio_params")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        log.warning(
            "%s has no portfolio_params; using the default settings.", self.folder
        )
        return None

    @cached_property
    def quote_payloads(self) -> DataFrame:
        """Raw responses from the quote feeds."""
        return repartition_documents(self.read("quote_payloads"))

    @cached_property
    def workbook_exports(self) -> DataFrame:
        """Files from the owners' download folders, with their sheets as CSV text."""
        return repartition_documents(self.read("workbook_exports"))


class StreamingTables(Tables):
    """Streaming variant of `Tables` that picks up Parquet files as they are added."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.files_per_batch = files_per_batch

    def read(self, table: str) -> DataFrame:
        """Read a table by name as a streaming DataFrame."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")


def repartition_documents(documents: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has too few partitions.

    JSON and CSV text compresses so well that a single file split can be slow to parse. Use only on
    plain scans and micro-batches: getting the partition count would trigger any upstream shuffle.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.isStreaming or documents.rdd.getNumPartitions() * 2 > parallelism:
        return documents
    return documents.repartition(parallelism)
