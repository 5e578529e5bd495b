"""Incremental refresh of the history table, recomputing only changed portfolios."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.jobs.progress import InputChanges
from tallyworth.operators.history import balance_history, diff_history, history_schema
from tallyworth.sinks.keyed_table import KeyedTable
from tallyworth.sources.tables import Tables


def get_history_table(
    spark: SparkSession, output_dir: str, conventions: Conventions = STANDARD
) -> KeyedTable:
    """Return the history table, whose rows are replaced per portfolio."""
    path = f"{output_dir}/stored_history"
    return KeyedTable(
        spark, path, history_schema(conventions), ["portfolio_id"], buckets=1
    )


def refresh_history(
    tables: Tables,
    output_dir: str,
    until: datetime | None = None,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Incrementally refresh the history table and return the changed values.

    A backdated row can affect every later date, so a portfolio is fully recomputed if any of its
    rows or settings changed since the last refresh. Other portfolios are left unchanged.
    Late-arriving rows are handled regardless of delay. Rows entered at or after `until` are
    excluded.
    """
    table = get_history_table(tables.spark, output_dir, conventions)
    sheets, params = tables.dated_sheets, tables.portfolio_params
    if until:
        cutoff = until if until.tzinfo else until.replace(tzinfo=timezone.utc)
        sheets = [sheet.filter(F.col("entered_at") < cutoff) for sheet in sheets]
    inputs = sheets if params is None else [*sheets, params]
    changes = InputChanges(table, *inputs, rules=repr(conventions))
    previous = table.read()
    if not changes.count:
        return diff_history(previous, previous).limit(0)
    version = changes.apply(
        balance_history(*map(changes.rows_of, sheets), params, conventions)
    )
    return diff_history(changes.rows_of(previous), table.written_in(version))
