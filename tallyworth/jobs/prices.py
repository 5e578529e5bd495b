"""Jobs that build price lists from stored feed responses, upsert prices and revalue holdings."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.jobs.reports import quarantine_prices
from tallyworth.operators.holdings import current_holdings
from tallyworth.operators.joins import lookup
from tallyworth.operators.prices import (
    accepted_prices,
    at_valuation_date,
    rejected_prices,
    unusable_price_rows,
    valuation_date,
)
from tallyworth.operators.quotes import (
    latest_quote,
    oversized_quotes,
    price_lists,
    quote_history,
)
from tallyworth.schemas import PRICE_KEY
from tallyworth.sinks.keyed_table import KeyedTable
from tallyworth.sinks.reports import write_holdings, write_price_list, write_table
from tallyworth.sources.feeds import (
    failed_responses,
    keep_latest_bars,
    explode_quotes,
    read_responses,
)
from tallyworth.sources.tables import Tables
from tallyworth.workspace import materialize, materialize_as_parquet, run_concurrently

log = logging.getLogger(__name__)


def publish_quote_history(
    tables: Tables, output_dir: str, conventions: Conventions = STANDARD
) -> DataFrame:
    """Write `quote_history` and `failed_responses`, and return the daily closing prices."""
    responses = materialize(read_responses(tables.quote_payloads, conventions))
    closes, _ = run_concurrently(
        tables.spark,
        lambda: write_table(
            quote_history(explode_quotes(responses)), output_dir, "quote_history"
        ),
        lambda: _quarantine_failed_responses(responses, output_dir),
    )
    return closes


def publish_price_list(
    tables: Tables, output_dir: str, run_date: date, conventions: Conventions = STANDARD
) -> DataFrame:
    """Write the `price_list` CSV for `run_date` and `failed_responses`, and return the price list.

    Quotes whose converted price overflows the price column are written to `oversized_quotes`.
    """
    responses = materialize(
        keep_latest_bars(read_responses(tables.quote_payloads, conventions))
    )
    latest, _ = run_concurrently(
        tables.spark,
        lambda: materialize(latest_quote(explode_quotes(responses))),
        lambda: _quarantine_failed_responses(responses, output_dir),
    )
    prices = price_lists(latest, tables.asset_info, run_date, conventions)
    price_list, _ = run_concurrently(
        tables.spark,
        lambda: write_price_list(prices, output_dir),
        lambda: write_table(
            oversized_quotes(latest, conventions), output_dir, "oversized_quotes"
        ),
    )
    return price_list


def get_price_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of manual (`typed`) and feed (`listed`) prices by portfolio, date and name.

    Either price may be null. Both are stored so the result does not depend on arrival order.
    """
    price_fields = "typed DECIMAL(17,8), listed DECIMAL(17,8)"
    schema = f"portfolio_id BIGINT, date DATE, name STRING, {price_fields}"
    return KeyedTable(
        spark, f"{output_dir}/merged_prices", schema, PRICE_KEY, by_month="date"
    )


def upsert_price_list(
    tables: Tables, output_dir: str, run_date: date, conventions: Conventions = STANDARD
) -> DataFrame:
    """Upsert the price list for `run_date` and the current manual prices into the price table.

    Feed prices take precedence over manual prices. Conflicting and incomplete rows are written to
    `quarantined_prices` (manual) or `quarantined_quotes` (feed). Returns the full table with an
    `action` column showing the price list's effect on each price: `inserted`, `updated` or `kept`.
    """
    table = get_price_table(tables.spark, output_dir)
    price_list, *_ = run_concurrently(
        tables.spark,
        lambda: publish_price_list(tables, output_dir, run_date, conventions),
        lambda: table.replace(
            _compute_price_upserts(table.read(), tables.asset_values, "typed")
        ),
        lambda: quarantine_prices(tables.asset_values, output_dir),
    )
    stored = table.read_near(price_list).filter(F.col("date") == run_date)
    price = F.coalesce("listed", "typed")
    upserts = materialize_as_parquet(
        _compute_price_upserts(stored.withColumn("old", price), price_list, "listed")
    )
    invalid_rows = unusable_price_rows(price_list, rejected_prices(price_list))
    run_concurrently(
        tables.spark,
        lambda: table.replace(upserts),
        lambda: write_table(invalid_rows, output_dir, "quarantined_quotes"),
    )
    action = F.when(F.isnull("old"), "inserted").when(F.col("old") != price, "updated")
    actions = upserts.select(*PRICE_KEY, action.alias("action"))
    return lookup(table.read().filter(price.isNotNull()), actions, PRICE_KEY).select(
        *PRICE_KEY,
        price.alias("unit_price"),
        F.coalesce("action", F.lit("kept")).alias("action"),
    )


def reprice_holdings(
    tables: Tables, output_dir: str, run_date: date, conventions: Conventions = STANDARD
) -> DataFrame:
    """Upsert the latest quotes into the price table, then publish the revalued `holdings`.

    The upsert is idempotent, so the job is safe to rerun if interrupted between the two steps.
    """
    upsert_price_list(tables, output_dir, run_date, conventions)
    stored = get_price_table(tables.spark, output_dir).read()
    price = F.coalesce("listed", "typed")
    prices = stored.filter(price.isNotNull()).select(
        *PRICE_KEY, price.alias("unit_price")
    )
    # The holdings snapshot scans prices several times and needs only the valuation date, so
    # materialize that subset.
    latest = materialize_as_parquet(at_valuation_date(prices, valuation_date(prices)))
    holdings = current_holdings(
        tables.ledger_entries, latest, tables.cash_accounts, conventions
    )
    return write_holdings(holdings, output_dir)


def _quarantine_failed_responses(responses: DataFrame, output_dir: str) -> None:
    failed = write_table(failed_responses(responses), output_dir, "failed_responses")
    log.info("%d responses yielded no quote.", failed.count())


def _compute_price_upserts(
    stored: DataFrame, price_rows: DataFrame, side: str
) -> DataFrame:
    """Return the upserts that sync the `side` column of `stored` with the accepted `price_rows`.

    Comparing every key detects late-arriving prices as well as prices invalidated by a new
    conflict.
    """
    accepted = accepted_prices(price_rows).withColumnRenamed("unit_price", side)
    joined = stored.withColumnRenamed(side, "stored").join(
        accepted, list(PRICE_KEY), "full"
    )
    return joined.filter(~F.col(side).eqNullSafe(F.col("stored")))
