"""Rule-based classifier that predicts the transaction type of a ledger entry.

The model is a table of rules. Each maps a feature pattern to the most frequent type among matching
training entries, and patterns range from a catch-all to the full feature set. Prediction uses the
most specific rule with enough support. Training is one aggregation, and rules are human-readable.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import TRANSACTION_TYPES
from tallyworth.functions.columns import ordered_window
from tallyworth.functions.money import safe_divide
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import drop_incomplete, is_cash

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# A pattern of depth n uses the first n features. Rules up to BASE_DEPTH need only one example.
FEATURES = (
    "unit_type",
    "sign",
    "bought",
    "sold",
    "magnitude",
    "account_class",
    "whole",
)
DEPTHS = (0, 2, 4, 5, 7)
BASE_DEPTH = 2
MIN_EXAMPLES = 20

# Proceeds are entered up to this many days after the sale.
_SETTLEMENT_DAYS = 3
_CLASS_DAY_KEYS = ("portfolio_id", "account_class", "date")


def add_entry_features(ledger: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns. None is derived from the transaction type label.

    `bought` flags an asset inflow to the account class on the same day, and `sold` an outflow within
    the settlement window. They distinguish purchase payments from withdrawals, and sale proceeds
    from dividends.
    """
    qty = F.col("qty")
    settlement_window = ordered_window(
        _CLASS_DAY_KEYS[:2], F.unix_date("date")
    ).rangeBetween(-_SETTLEMENT_DAYS, 0)
    trade_flags = (
        drop_incomplete(ledger, _CLASS_DAY_KEYS)
        .groupBy(*_CLASS_DAY_KEYS)
        .agg(
            (F.count_if(~is_cash() & (qty > 0)) > 0).alias("bought"),
            (F.count_if(~is_cash() & (qty < 0)) > 0).alias("sold"),
        )
        .withColumn("sold", F.max("sold").over(settlement_window))
    )
    return lookup(ledger, trade_flags, _CLASS_DAY_KEYS).withColumns(
        {
            "sign": F.signum(qty).cast("int"),
            "magnitude": F.floor(F.log2(F.abs(qty))),
            "whole": qty == F.floor(qty),
        }
    )


def assign_dataset_split(train_before: datetime) -> Column:
    """Assign `train` or `test` based on `entered_at`, or `unlabelled` if the type is unknown."""
    is_labelled = F.col("transaction_type").isin(*TRANSACTION_TYPES)
    is_before_cutoff = F.col("entered_at") < train_before
    return (
        F.when(is_labelled & is_before_cutoff, TRAIN)
        .when(is_labelled, TEST)
        .otherwise(UNLABELLED)
    )


def fit_rules(examples: DataFrame) -> DataFrame:
    """Fit rules on labelled `add_entry_features` output, each with `examples` and `confidence`."""
    patterns = [
        F.struct(F.lit(depth), _hash_features(depth), _describe_features(depth))
        for depth in DEPTHS
    ]
    rule_key = ("depth", "pattern", "wording")
    frequency_sort_key = F.struct(-F.col("examples"), "transaction_type")
    return (
        examples.groupBy(*FEATURES, "transaction_type")
        .count()
        .select(
            F.inline(F.array(*patterns)).alias(*rule_key), "transaction_type", "count"
        )
        .groupBy(*rule_key, "transaction_type")
        .agg(F.sum("count").alias("examples"))
        .groupBy(*rule_key)
        .agg(
            F.min_by("transaction_type", frequency_sort_key).alias("predicted_type"),
            F.sum("examples").alias("examples"),
            safe_divide(F.max("examples"), F.sum("examples")).alias("confidence"),
        )
        .filter((F.col("depth") <= BASE_DEPTH) | (F.col("examples") >= MIN_EXAMPLES))
    )


def predict_types(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `predicted_type` to `add_entry_features` output. It is null only if `rules` is empty."""
    prediction_cols = {
        depth: f"_type_{depth}" for depth in reversed(DEPTHS) if depth > 0
    }
    for depth, prediction_col in prediction_cols.items():
        depth_rules = rules.filter(F.col("depth") == depth).select(
            "pattern", "predicted_type"
        )
        entries = entries.withColumn("pattern", _hash_features(depth))
        entries = lookup(
            entries, depth_rules.toDF("pattern", prediction_col), ["pattern"]
        )
    fallback_type = rules.filter(F.col("depth") == 0).select("predicted_type").scalar()
    prediction = F.coalesce(*prediction_cols.values(), fallback_type)
    return entries.withColumn("predicted_type", prediction).drop(
        "pattern", *prediction_cols.values()
    )


def compute_accuracy_by_type(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy for each actual transaction type."""
    correct_count = F.count_if(F.col("predicted_type") == F.col("transaction_type"))
    counts = predictions.groupBy("transaction_type").agg(
        F.count("*").alias("entries"), correct_count.alias("correct")
    )
    return counts.withColumn("accuracy", safe_divide("correct", "entries"))


def _hash_features(depth: int) -> Column:
    """Hash the first `depth` features. Calls are chained because a single `xxhash64` skips nulls."""
    return reduce(F.xxhash64, FEATURES[:depth], F.lit(0).cast("long"))


def _describe_features(depth: int) -> Column:
    """Format the first `depth` features as human-readable `name=value` pairs."""
    return F.concat_ws(
        ", ", *[F.format_string(f"{name}=%s", name) for name in FEATURES[:depth]]
    )
