"""Streaming ingestion of workbook exports."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworth.jobs.workbooks import LoadedWorkbooks
from tallyworth.operators.series import union_by_name
from tallyworth.sinks.keyed_table import KeyedTable
from tallyworth.sources import sheets
from tallyworth.sources.exports import (
    EXPORT_ORDER,
    latest_export,
    load_selected_exports,
)
from tallyworth.sources.tables import StreamingTables, repartition_documents
from tallyworth.streaming.base import StreamJob
from tallyworth.workspace import materialize, materialize_as_parquet, run_concurrently

_PORTFOLIO_KEY = ["portfolio_id"]


class ExportIngest(StreamJob):
    """Ingest each portfolio's latest workbook into five typed tables.

    The `loaded_exports` table is committed last, and the others are read as of its version. Readers
    therefore never see a mix of sheets from two exports, even if the job stops mid-batch.
    """

    @cached_property
    def _exports(self) -> KeyedTable:
        schema = "portfolio_id BIGINT, export_id BIGINT, file_name STRING, modified_at TIMESTAMP"
        return self._table("loaded_exports", schema, _PORTFOLIO_KEY)

    @cached_property
    def _sheets(self) -> dict[str, KeyedTable]:
        return {
            sheet: self._table(sheet, sheets.sheet_table_schema(sheet), _PORTFOLIO_KEY)
            for sheet in sheets.SHEETS
        }

    @cached_property
    def _bad_lines(self) -> KeyedTable:
        schema = (
            "portfolio_id BIGINT, export_id BIGINT, sheet STRING, line_no BIGINT, "
            "reason STRING, line STRING"
        )
        return self._table("bad_lines", schema, _PORTFOLIO_KEY)

    def workbooks(self) -> LoadedWorkbooks:
        """Return a consistent snapshot of all tables as of the last completed batch."""
        commit = self._exports.last_commit()
        version = commit.version if commit else -1
        return LoadedWorkbooks(
            self._exports.read(version),
            {sheet: table.read(version) for sheet, table in self._sheets.items()},
            self._bad_lines.read(version),
        )

    def result(self) -> DataFrame:
        """Summarize each portfolio's sheets: export ID, valid and invalid line counts, last date."""
        snapshot = self.workbooks()
        expected_sheets = snapshot.exports.select(
            "portfolio_id",
            "export_id",
            F.explode(F.lit(list(sheets.SHEETS))).alias("sheet"),
        )
        return (
            union_by_name(expected_sheets, snapshot.lines())
            .groupBy("portfolio_id", "sheet", "export_id")
            .agg(
                F.count_if(F.col("status") == sheets.OK).alias("ok_rows"),
                F.count_if(F.col("status") != sheets.OK).alias("bad_rows"),
                F.max("date").alias("last_date"),
            )
        )

    def _writers(self, inputs: StreamingTables) -> dict[str, DataStreamWriter]:
        return {
            "exports": inputs.workbook_exports.writeStream.foreachBatch(self._apply)
        }

    def _apply(self, files: DataFrame, batch_id: int) -> None:
        sort_key = F.struct(*EXPORT_ORDER)
        existing_exports = self._exports.read_near(files, batch_id - 1)
        existing_sort_keys = existing_exports.select(
            "portfolio_id", sort_key.alias("loaded")
        )
        newer_exports = materialize_as_parquet(
            latest_export(files, self.conventions)
            .join(existing_sort_keys, "portfolio_id", "left")
            .filter(F.isnull("loaded") | (sort_key > F.col("loaded")))
        )
        lines = materialize(
            sheets.read_sheets(
                load_selected_exports(newer_exports, repartition_documents(files))
            )
        )
        changes = [
            (table, sheets.sheet_table(lines, name))
            for name, table in self._sheets.items()
        ]
        changes.append((self._bad_lines, sheets.bad_lines(lines)))
        run_concurrently(
            self.spark,
            *[
                partial(table.replace, df, newer_exports, version=batch_id)
                for table, df in changes
            ],
        )
        self._exports.replace(newer_exports, version=batch_id)
