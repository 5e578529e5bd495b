"""Anomaly scoring of ledger entries against their portfolio's baseline.

Each score is a surprisal in bits: about 0 for a typical entry, plus one each time the entry's
probability halves. Baselines are per-portfolio counts and sums that exclude the scored entry
(leave-one-out), so an outlier cannot mask itself. A portfolio with few entries has a weak baseline
and gets low scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.functions.dates import utc_day
from tallyworth.functions.money import zero_if_null, safe_divide
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import is_cash
from tallyworth.workspace import materialize

SCORE_COMPONENTS = ("size", "asset", "timing")

# Sizes are base-10 logarithms, stored as integer hundredths so that their sums are exact.
_LOG10_SCALE = 100

# Each portfolio is smoothed with a few pseudo-observations, which have this standard deviation in
# size and otherwise follow the global distribution. The floor on the prior keeps scores from growing
# with the number of portfolios.
_PRIOR_ENTRIES = 4
_PRIOR_SPREAD = 0.4 * _LOG10_SCALE
_MIN_PRIOR = 0.005


def score_entry_anomalies(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Score each entry on three components, with their sum as `score` and the largest as `main_reason`.

    * `size_score`: its dollar value and sign, compared with the portfolio's other entries of that type.
    * `asset_score`: the rarity of its name, account class and unit type within the portfolio.
    * `timing_score`: the rarity of its delay from `date` to `entered_at` within the portfolio.

    Entries that differ only in quantity share a hashed profile key. Baselines are computed from
    per-profile aggregates and joined to the ledger once, on a key with much higher cardinality than
    `portfolio_id`.
    """
    delay = F.datediff(utc_day("entered_at"), "date")
    features = {
        "asset": _pattern_key("name", "account_class", "unit_type"),
        "timing": _pattern_key(F.signum(delay) * F.ceil(F.log(4.0, F.abs(delay) + 1))),
        "named": _pattern_key("name"),
        "type": _pattern_key("transaction_type"),
        "is_cash": is_cash(),
    }
    entries = ledger.withColumns(features).withColumn(
        "profile", _pattern_key(*features)
    )
    log_qty = _log_size(F.abs("qty"))
    profiles = materialize(
        entries.withColumn("log_qty", log_qty)
        .groupBy("portfolio_id", *features)
        .agg(
            F.count("*").alias("count"),
            F.count("log_qty").alias("sized"),
            F.sum("log_qty").alias("log_sum"),
            F.sum(F.col("log_qty") * F.col("log_qty")).alias("log_squares"),
            F.count_if(F.col("qty") > 0).alias("above_zero"),
        )
    )
    baselines = _add_size_stats(profiles, prices)
    for component in ("asset", "timing"):
        baselines = lookup(
            baselines,
            _compute_pattern_rarity(profiles, component),
            ["portfolio_id", component],
        )
    baselines = baselines.withColumn("profile", _pattern_key(*features))
    scored = (
        lookup(entries.drop(*features), baselines, ["portfolio_id", "profile"])
        .withColumn("size", log_qty + F.col("log_price"))
        .withColumn("size_score", _size_anomaly_score())
    )

    scores = [F.col(f"{component}_score") for component in SCORE_COMPONENTS]
    reasons = [
        F.struct(score.alias("score"), F.lit(component).alias("aspect"))
        for component, score in zip(SCORE_COMPONENTS, scores)
    ]
    return scored.select(
        "entry_id",
        "portfolio_id",
        "date",
        "name",
        "transaction_type",
        "qty",
        *scores,
        sum(scores).alias("score"),
        F.greatest(*reasons)["aspect"].alias("main_reason"),
    )


def _pattern_key(*cols: Column | str) -> Column:
    """Hash the columns into a compact, non-null key."""
    return F.xxhash64(*cols)


def _log_size(value: Column) -> Column:
    return F.round(F.log10(value) * _LOG10_SCALE).cast("long")


def _add_size_stats(profiles: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the size statistics of each profile's comparison group.

    Assets are compared in dollars at their mean log price. An unpriced asset is compared only with
    its own entries.
    """
    mean_log_prices = prices.groupBy(
        "portfolio_id", _pattern_key("name").alias("named")
    ).agg(
        F.round(F.avg(_log_size(F.col("unit_price")))).cast("long").alias("log_price")
    )
    log_price = F.when(F.col("is_cash"), 0).otherwise(F.col("log_price"))
    is_unpriced = log_price.isNull()
    comparison_group = _pattern_key(
        "type", "is_cash", is_unpriced, F.when(is_unpriced, F.col("named"))
    )
    enriched_profiles = lookup(
        profiles, mean_log_prices, ["portfolio_id", "named"]
    ).withColumns({"log_price": zero_if_null(log_price), "kind": comparison_group})
    # Size is log quantity plus log price, so its sums can be derived from the profile aggregates.
    n = F.col("sized")
    log_sum = F.col("log_sum")
    offset = F.col("log_price")
    group_key = ("portfolio_id", "kind")
    size_stats = enriched_profiles.groupBy(*group_key).agg(
        F.sum(F.when(n > 0, n)).alias("n"),
        F.sum(log_sum + n * offset).alias("sum"),
        F.sum(F.col("log_squares") + 2 * offset * log_sum + n * offset * offset).alias(
            "squares"
        ),
        F.sum("above_zero").alias("positives"),
    )
    return lookup(enriched_profiles, size_stats, group_key)


def _size_anomaly_score() -> Column:
    """Score a size under a leave-one-out Student's t-distribution, plus a penalty for a rare sign."""
    size, other_count = F.col("size"), F.col("n") - 1
    mean = F.try_divide(F.col("sum") - size, other_count)
    sum_sq_deviations = F.col("squares") - size * size - other_count * mean * mean
    dof = other_count - 1 + _PRIOR_ENTRIES
    variance = (
        (sum_sq_deviations + _PRIOR_ENTRIES * _PRIOR_SPREAD**2)
        / dof
        * F.try_divide("n", other_count)
    )
    size_surprisal = (dof + 1) / 2 * F.log2(1 + (size - mean) ** 2 / variance / dof)

    positive_count = F.col("positives")
    same_sign_count = F.when(F.col("qty") > 0, positive_count).otherwise(
        F.col("n") - positive_count
    )
    sign_surprisal = F.greatest(
        F.log2(F.try_divide("n", same_sign_count * 2)), F.lit(0.0)
    )
    return zero_if_null(size_surprisal + sign_surprisal)


def _compute_pattern_rarity(profiles: DataFrame, component: str) -> DataFrame:
    """Score each pattern's rarity within a portfolio, relative to that of a typical entry.

    Counts are smoothed with a prior based on global frequency. A first purchase of a popular fund
    therefore scores lower than a name no other portfolio uses, and a day's delay lower than a year's.
    """
    pattern_counts = profiles.groupBy("portfolio_id", component).agg(
        F.sum("count").alias("uses")
    )
    other_count = F.col("uses") - 1
    typical_counts = pattern_counts.groupBy("portfolio_id").agg(
        safe_divide(
            F.sum(other_count.cast("decimal(18,0)") * F.col("uses")), F.sum("uses")
        ).alias("typical")
    )
    global_counts = pattern_counts.groupBy(component).agg(
        F.sum("uses").alias("all_uses")
    )
    global_frequency = safe_divide("all_uses", profiles.agg(F.sum("count")).scalar())
    prior = F.greatest(global_frequency * _PRIOR_ENTRIES, F.lit(_MIN_PRIOR))
    surprisal = F.greatest(
        F.log2((F.col("typical") + prior) / (other_count + prior)), F.lit(0.0)
    )
    pattern_stats = lookup(
        lookup(pattern_counts, typical_counts, ["portfolio_id"]),
        global_counts,
        [component],
    )
    return pattern_stats.select(
        "portfolio_id", component, surprisal.alias(f"{component}_score")
    )
