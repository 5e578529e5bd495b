"""Ledger data quality checks: entries that reports would drop or miscount, and their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import (
    DOLLARS,
    INVESTMENT_CLASSES,
    PROCEEDS,
    SELL,
    STANDARD,
    Conventions,
)
from tallyworth.functions.columns import all_not_null, ordered_window, cumulative_window
from tallyworth.functions.dates import month_end, month_index, utc_day
from tallyworth.functions.money import as_amount, running_total, total
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import is_interest, filter_movements
from tallyworth.operators.positions import running_position
from tallyworth.operators.prices import valuation_date
from tallyworth.operators.runs import summarise_runs
from tallyworth.operators.sliced_window import SlicedWindow
from tallyworth.schemas import ASSET_KEY, POSITION_KEY

USER_INPUT_COLUMNS = (*POSITION_KEY, "date", "transaction_type", "qty")


def find_rule_violations(
    ledger: DataFrame,
    asset_info: DataFrame,
    asset_values: DataFrame,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Return one row per ledger entry and violated `rule`.

    The rules are `missing_field`, `unknown_class`, `wrong_sign`, `unlisted_asset` and
    `after_valuation`. A rule that evaluates to null does not count as a violation.
    """
    listed_assets = (
        asset_info.select(*ASSET_KEY).distinct().withColumn("listed", F.lit(True))
    )
    entries = lookup(ledger, listed_assets, ASSET_KEY)
    entries = lookup(
        entries, valuation_date(asset_values, "valued_on"), ["portfolio_id"]
    )

    transaction_type = F.col("transaction_type")
    qty = F.col("qty")
    is_named_asset = F.isnotnull("name") & (F.col("unit_type") != DOLLARS)
    is_outflow = (transaction_type == SELL) | is_interest(conventions)
    rules = {
        "missing_field": ~all_not_null(
            "date", "name", "account_class", "unit_type", "qty"
        ),
        "unknown_class": ~F.col("account_class").isin(*INVESTMENT_CLASSES),
        "wrong_sign": (is_outflow & (qty > 0))
        | ((transaction_type == PROCEEDS) & (qty < 0)),
        "unlisted_asset": is_named_asset & F.isnull("listed"),
        "after_valuation": F.col("date") > F.col("valued_on"),
    }
    violated_rules = F.array(
        *[F.when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    rule_results = entries.select(
        *ledger.columns, F.explode(violated_rules).alias("rule")
    )
    return rule_results.filter(F.isnotnull("rule"))


def find_duplicate_entries(ledger: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find entries recorded at most `within_seconds` after an entry with identical user input.

    Each duplicate has its `previous_entry_id` and the `first_entry_id` of its consecutive run.
    """
    # Duplicates are rare, so prefilter by counting 8-byte hashes to avoid sorting most entries.
    hashed_entries = ledger.withColumn("cells_hash", F.xxhash64(*USER_INPUT_COLUMNS))
    duplicate_hashes = (
        hashed_entries.groupBy("cells_hash").count().filter(F.col("count") > 1)
    )
    candidates = lookup(hashed_entries, duplicate_hashes, ["cells_hash"], "left_semi")

    duplicate_window = SlicedWindow(
        keys=["cells_hash", *USER_INPUT_COLUMNS], order=["entered_at", "entry_id"]
    )
    with_previous = duplicate_window.lag(
        duplicate_window.slice(candidates),
        "previous",
        F.struct("entry_id", "entered_at"),
    )
    gap_micros = F.unix_micros("entered_at") - F.unix_micros("previous.entered_at")
    is_duplicate = F.coalesce(gap_micros <= within_seconds * 1_000_000, F.lit(False))
    with_first_entry = duplicate_window.carry_forward(
        with_previous, first_entry_id=F.when(~is_duplicate, F.col("entry_id"))
    )
    return with_first_entry.filter(is_duplicate).select(
        "entry_id",
        "portfolio_id",
        F.col("previous.entry_id").alias("previous_entry_id"),
        "first_entry_id",
    )


def compute_holding_periods(flows: DataFrame) -> DataFrame:
    """Return the periods in which a position stayed positive (`held`) or negative (`oversold`)."""
    qty = F.col("qty_cum")
    periods = summarise_runs(
        running_position(flows),
        POSITION_KEY,
        F.when(qty > 0, "held").when(qty < 0, "oversold"),
        F.max_by(qty, F.abs(qty)).alias("peak_qty"),
        F.sum("entries").alias("entries"),
    )
    return periods.filter(F.isnotnull("state")).select(
        *POSITION_KEY,
        F.col("start_date").alias("opened_on"),
        F.col("next_date").alias("closed_on"),
        F.col("state").alias("side"),
        "peak_qty",
        "entries",
    )


def find_backdated_restatements(
    ledger: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Find month-end quantities restated by entries recorded after the month closed.

    An entry is late from its effective month until the month it was entered. To avoid replicating
    it for every month in between, it is added to a running total in the effective month and
    subtracted in the entry month.
    """
    effective_month = month_index("date")
    entry_month = month_index(utc_day("entered_at"))
    movement_totals = (
        filter_movements(ledger, conventions)
        .groupBy(
            *POSITION_KEY,
            effective_month.alias("dated"),
            F.greatest(effective_month, entry_month).alias("typed"),
        )
        .agg(total("qty").alias("qty"), F.count("*").alias("entries"))
    )
    qty = F.col("qty")
    entry_count = F.col("entries")
    zero = as_amount(F.lit(0))
    deltas = F.stack(
        F.lit(2), "dated", entry_count, zero, qty, "typed", -entry_count, qty, zero
    )
    monthly_deltas = (
        movement_totals.select(
            *POSITION_KEY, deltas.alias("month", "late", "reported", "restated")
        )
        .repartition(*POSITION_KEY)
        .groupBy(*POSITION_KEY, "month")
        .agg(*[F.sum(name).alias(name) for name in ("late", "reported", "restated")])
    )
    running_window = cumulative_window(POSITION_KEY, "month")
    running_totals = monthly_deltas.select(
        *POSITION_KEY,
        "month",
        F.lead("month").over(ordered_window(POSITION_KEY, "month")).alias("next_month"),
        F.sum("late").over(running_window).alias("late_entries"),
        running_total("reported", running_window).alias("qty_reported"),
        running_total("restated", running_window).alias("qty_restated"),
    )
    return (
        running_totals.filter(F.col("late_entries") > 0)
        .withColumn("month", F.explode(F.sequence("month", F.col("next_month") - 1)))
        .withColumn("month_end", month_end("month"))
        .select(
            *POSITION_KEY, "month_end", "late_entries", "qty_reported", "qty_restated"
        )
    )
