"""Data quality jobs that flag or repair suspect input for manual review."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.analytics.ledger_audit import (
    find_rule_violations,
    find_duplicate_entries,
)
from tallyworth.analytics.price_audit import price_conflicts
from tallyworth.analytics.repair import repair_entries
from tallyworth.conventions import STANDARD, Conventions
from tallyworth.jobs.reports import quarantine_prices
from tallyworth.sinks.reports import write_table
from tallyworth.sources.tables import Tables
from tallyworth.workspace import materialize_as_parquet, run_concurrently

log = logging.getLogger(__name__)

MAX_BROADCAST_DUPLICATES = 500_000


def review_ledger(
    tables: Tables, output_dir: str, conventions: Conventions = STANDARD
) -> DataFrame:
    """Write rule violations to `flagged_entries` and per-rule counts to `rule_counts`.

    Fails if the stored ledger does not match its declared schema. Returns one row per entry and
    violated rule.
    """
    tables.check_schema("ledger_entries")
    violations = find_rule_violations(
        tables.ledger_entries, tables.asset_info, tables.asset_values, conventions
    )
    flagged = write_table(violations, output_dir, "flagged_entries")
    counts = flagged.groupBy("rule").agg(F.count("*").alias("entries"))
    for rule, entry_count in sorted(
        write_table(counts, output_dir, "rule_counts").collect()
    ):
        log.info("%d entries break the rule %s.", entry_count, rule)
    return flagged


def review_prices(tables: Tables, output_dir: str) -> DataFrame:
    """Write and return `price_conflicts`, and quarantine all rows with a rejected key."""
    conflicts = write_table(
        price_conflicts(tables.asset_values), output_dir, "price_conflicts"
    )
    quarantine_prices(tables.asset_values, output_dir, conflicts.filter("rejected"))
    return conflicts


def repair_ledger(tables: Tables, output_dir: str) -> DataFrame:
    """Correct text fields, deduplicate entries and write the result to `repaired_ledger`.

    Changed values are recorded in `repair_log` and removed duplicates in `dropped_entries`. Returns
    all entries with `duplicate_of` (the original entry's ID, if any) and the `action` taken.
    """
    repaired = materialize_as_parquet(
        repair_entries(tables.ledger_entries, tables.asset_values)
    )
    duplicates = find_duplicate_entries(repaired).select(
        "entry_id", F.col("first_entry_id").alias("duplicate_of")
    )
    duplicates = materialize_as_parquet(duplicates)
    if duplicates.count() <= MAX_BROADCAST_DUPLICATES:
        entries = repaired.join(F.broadcast(duplicates), "entry_id", "left")
    else:
        # Materialize the join so its three consumers do not each shuffle the full ledger.
        entries = materialize_as_parquet(
            repaired.join(duplicates.hint("merge"), "entry_id", "left")
        )
    is_duplicate = F.isnotnull("duplicate_of")
    columns = tables.ledger_entries.columns
    outputs = {
        "repaired_ledger": entries.filter(~is_duplicate).select(columns),
        "repair_log": repaired.select("entry_id", "portfolio_id", F.inline("changes")),
        "dropped_entries": entries.filter(is_duplicate).drop("changes"),
    }
    run_concurrently(
        tables.spark,
        *[partial(write_table, df, output_dir, name) for name, df in outputs.items()],
    )
    action = (
        F.when(is_duplicate, "dropped")
        .when(F.size("changes") > 0, "repaired")
        .otherwise("kept")
    )
    return entries.withColumn("action", action).drop("entered_at", "changes")
