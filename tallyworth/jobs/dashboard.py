"""The main job, which builds dashboard files from workbook exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions.money import total
from tallyworth.jobs.reports import quarantine_prices
from tallyworth.jobs.workbooks import LoadedWorkbooks, load_workbooks
from tallyworth.operators.history import build_balance_history
from tallyworth.operators.holdings import current_holdings
from tallyworth.operators.prices import valuation_date
from tallyworth.operators.report_days import report_days
from tallyworth.operators.series import align_series, zero_fill
from tallyworth.sinks.reports import (
    truncate_table,
    write_history,
    write_holdings,
    write_table,
)
from tallyworth.sources.tables import Tables
from tallyworth.workspace import run_concurrently


def refresh_dashboard(
    tables: Tables, output_dir: str, conventions: Conventions = STANDARD
) -> DataFrame:
    """Publish `holdings` and `history` from each portfolio's latest export.

    Malformed lines and conflicting prices are quarantined without blocking other portfolios. Each
    directory is fully overwritten, so an interrupted job is safe to rerun. `refresh_summary` is
    truncated first and written last, so it has rows only when all outputs come from the same
    completed run. Returns that summary, with one row per portfolio.
    """
    truncate_table(tables.spark, output_dir, "refresh_summary")
    workbooks = load_workbooks(tables, output_dir, conventions)
    ledger, prices, bank, loans = (
        workbooks.sheets[sheet]
        for sheet in ("ledger_entries", "asset_values", "cash_accounts", "liabilities")
    )
    days = report_days(ledger, prices, bank, conventions, loans)
    params = tables.portfolio_params
    history, holdings, _ = run_concurrently(
        tables.spark,
        lambda: write_history(
            build_balance_history(days, params, conventions), output_dir
        ),
        lambda: write_holdings(
            current_holdings(ledger, prices, bank, conventions), output_dir
        ),
        lambda: quarantine_prices(prices, output_dir),
    )
    return write_table(
        _build_summary(workbooks, holdings, history), output_dir, "refresh_summary"
    )


def _build_summary(
    workbooks: LoadedWorkbooks, holdings: DataFrame, history: DataFrame
) -> DataFrame:
    """Summarize each portfolio's published outputs and latest non-null net worth."""
    net_worth_date = F.when(F.isnotnull("net_worth"), F.col("date"))
    summary = align_series(
        workbooks.exports.select("portfolio_id", "export_id"),
        valuation_date(workbooks.sheets["asset_values"], "valuation_date"),
        holdings.groupBy("portfolio_id").agg(
            F.count("*").alias("holdings_rows"),
            total("amount").alias("holdings_amount"),
        ),
        history.groupBy("portfolio_id").agg(
            F.count("*").alias("history_rows"),
            F.max(net_worth_date).alias("net_worth_date"),
            *[
                F.max_by(name, net_worth_date).alias(name)
                for name in ("net_worth", "savings_total")
            ],
        ),
        keys=["portfolio_id"],
    )
    return zero_fill(summary, ["holdings_rows", "holdings_amount", "history_rows"])
