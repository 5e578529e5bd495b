"""Jobs that build and persist models and sketches across all portfolios."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworth.analytics import segments, type_model
from tallyworth.analytics.activity import build_monthly_trader_sketches
from tallyworth.conventions import STANDARD, Conventions
from tallyworth.operators.holdings import current_holdings
from tallyworth.sinks.reports import write_table
from tallyworth.sources.tables import Tables
from tallyworth.workspace import materialize

log = logging.getLogger(__name__)


def segment_portfolios(
    tables: Tables, output_dir: str, seed: int = 0, conventions: Conventions = STANDARD
) -> DataFrame:
    """Cluster portfolios into five segments, write `segment_centres` and return the assignments."""
    holdings = current_holdings(
        tables.ledger_entries, tables.asset_values, tables.cash_accounts, conventions
    )
    shares = materialize(segments.compute_class_shares(holdings))
    centroids = segments.fit_centroids(shares, seed=seed)
    centroids_df = tables.spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(centroids).cast("array<array<double>>")).alias(
            "segment", "centre"
        )
    )
    columns = [
        F.col("centre")[i].alias(name) for i, name in enumerate(segments.SHARE_COLUMNS)
    ]
    write_table(centroids_df.select("segment", *columns), output_dir, "segment_centres")
    return segments.assign_segments(shares, centroids)


def load_centroids(spark: SparkSession, output_dir: str) -> list[segments.Centroid]:
    """Load the centroids written by `segment_portfolios` for use in `segments.assign_segments`."""
    df = spark.read.parquet(f"{output_dir}/segment_centres.parquet")
    return [
        list(row)
        for row in df.orderBy("segment").select(*segments.SHARE_COLUMNS).collect()
    ]


def train_type_model(
    tables: Tables, output_dir: str, train_before: datetime
) -> DataFrame:
    """Fit `type_rules` on ledger rows entered before `train_before`, then score every entry.

    Writes and returns `suggested_types`. Also writes `type_accuracy`, the accuracy per transaction
    type on the test set of later entries.
    """
    entries = type_model.add_entry_features(tables.ledger_entries)
    entries = entries.withColumn("role", type_model.assign_dataset_split(train_before))
    train_df = entries.filter(F.col("role") == type_model.TRAIN)
    rules = write_table(type_model.fit_rules(train_df), output_dir, "type_rules")

    scored = type_model.predict_types(entries, rules).select(
        "entry_id", "portfolio_id", "transaction_type", "role", "predicted_type"
    )
    scored = write_table(scored, output_dir, "suggested_types")
    accuracy = type_model.compute_accuracy_by_type(
        scored.filter(F.col("role") == type_model.TEST)
    )
    for row in sorted(write_table(accuracy, output_dir, "type_accuracy").collect()):
        log.info(
            "%s: %d of %d recognised.", row.transaction_type, row.correct, row.entries
        )
    return scored


def predict_with_stored_rules(ledger: DataFrame, output_dir: str) -> DataFrame:
    """Add `predicted_type` to new entries using the rules saved by `train_type_model`."""
    rules = ledger.sparkSession.read.parquet(f"{output_dir}/type_rules.parquet")
    scored = type_model.predict_types(type_model.add_entry_features(ledger), rules)
    return scored.select(*ledger.columns, "predicted_type")


def store_trader_sketches(tables: Tables, output_dir: str) -> DataFrame:
    """Write and return monthly `trader_sketches` for estimating distinct traders per period."""
    sketches = build_monthly_trader_sketches(tables.ledger_entries, tables.asset_info)
    return write_table(sketches, output_dir, "trader_sketches")
