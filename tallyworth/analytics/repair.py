"""Normalize labels and names that differ from their canonical form only in case or padding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import INVESTMENT_CLASSES, TRANSACTION_TYPES, UNIT_TYPES
from tallyworth.functions.text import trim_upper
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import drop_incomplete
from tallyworth.schemas import ASSET_KEY
from tallyworth.workspace import materialize_as_parquet

KNOWN_LABELS = {
    "account_class": INVESTMENT_CLASSES,
    "unit_type": UNIT_TYPES,
    "transaction_type": TRANSACTION_TYPES,
}


def repair_entries(ledger: DataFrame, asset_values: DataFrame) -> DataFrame:
    """Normalize each entry's text and list its `changes`: column (`cell`), old and new value.

    Labels map to the matching known label. Names map to the most frequent spelling in the
    portfolio's price records, with ties broken lexicographically. Other values are left unchanged.
    """
    canonical_names = (
        drop_incomplete(asset_values, ASSET_KEY)
        .groupBy(*ASSET_KEY)
        .count()
        .groupBy("portfolio_id", trim_upper("name").alias("likeness"))
        .agg(F.min_by("name", F.struct(-F.col("count"), "name")).alias("usual_name"))
    )
    # Check each distinct name once, and materialize the few that change so Spark has an accurate
    # size estimate for the join.
    names = (
        drop_incomplete(ledger.select(*ASSET_KEY))
        .distinct()
        .withColumn("likeness", trim_upper("name"))
    )
    name_mapping = (
        lookup(
            names, canonical_names.hint("merge"), ["portfolio_id", "likeness"], "inner"
        )
        .filter(F.col("name") != F.col("usual_name"))
        .select(*ASSET_KEY, "usual_name")
    )
    matched = lookup(ledger, materialize_as_parquet(name_mapping), ASSET_KEY)
    repairs = {"name": F.coalesce("usual_name", "name")}
    repairs |= {
        column: _normalize_label(column, labels)
        for column, labels in KNOWN_LABELS.items()
    }
    repaired = matched.withColumn("typed", F.struct(*repairs)).withColumns(repairs)
    comparisons = [
        F.struct(
            F.lit(column).alias("cell"),
            F.col("typed")[column].alias("old_value"),
            F.col(column).alias("new_value"),
        )
        for column in repairs
    ]
    # `F.filter` on a single array would be equivalent, but it does not support code generation.
    change_arrays = [
        F.when(
            comparison.old_value != comparison.new_value, F.array(comparison)
        ).otherwise(F.array())
        for comparison in comparisons
    ]
    is_unchanged = F.col("typed") == F.struct(*repairs)
    changes = F.when(is_unchanged, F.array()).otherwise(F.concat(*change_arrays))
    return repaired.select(*ledger.columns, changes.alias("changes"))


def _normalize_label(column: str, labels: tuple[str, ...]) -> Column:
    label_map = F.create_map(
        *[F.lit(text) for label in labels for text in (label.upper(), label)]
    )
    # Skip valid labels: nearly all are valid, and normalizing costs far more than comparing.
    canonical = F.when(
        ~F.col(column).isin(*labels), F.try_element_at(label_map, trim_upper(column))
    )
    return F.coalesce(canonical, column)
