"""Peer comparisons across portfolios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.functions.columns import ordered_window
from tallyworth.functions.money import safe_divide
from tallyworth.operators.assets import listed_codes
from tallyworth.operators.co_occurrence import count_co_occurrences
from tallyworth.operators.joins import lookup
from tallyworth.operators.sliced_window import SlicedWindow
from tallyworth.workspace import materialize, estimate_num_partitions

# Slices are hash-partitioned, so they must be small enough for one task to process several.
_NET_WORTHS_PER_BUCKET = 125_000


def rank_by_net_worth(monthly_net_worth: DataFrame) -> DataFrame:
    """Return each portfolio's month-end net worth rank (`place`) and its month-over-month gain.

    Ties share a rank. Each month contains every portfolio, so its distinct net worths are ranked in
    slices rather than in a single task. The number of slices scales with the input to bound their
    size.
    """
    net_worths = materialize(
        monthly_net_worth.select("portfolio_id", "month_end", "net_worth")
    )
    num_partitions = estimate_num_partitions(
        net_worths, per_task=_NET_WORTHS_PER_BUCKET
    )
    keys = ["month_end", "net_worth"]
    tie_counts = (
        net_worths.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("tied"))
    )
    rank_window = SlicedWindow(["month_end"], [F.desc("net_worth")], num_partitions)
    running_count = F.col("reached")
    peer_count = F.col("reached_overall")
    ranks = rank_window.running_sums(
        rank_window.slice(tie_counts), reached=F.col("tied")
    ).select(
        "month_end",
        "net_worth",
        peer_count.alias("peers"),
        (running_count - F.col("tied") + 1).alias("place"),
        safe_divide(peer_count - running_count, peer_count).alias("share_below"),
    )
    previous_rank = F.lag("place").over(ordered_window(["portfolio_id"], "month_end"))
    ranked = lookup(net_worths, ranks, keys).repartition(num_partitions, "portfolio_id")
    return ranked.select(
        "portfolio_id",
        *ranks.columns,
        (previous_rank - F.col("place")).alias("places_gained"),
    )


def estimate_net_worth_percentiles(
    monthly_net_worth: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate net worth percentiles per month end, each within `rank_error` of its true rank.

    Spark's quantile sketch stores doubles, so a second pass recovers the exact decimal amount for
    each estimate.
    """
    net_worths = materialize(monthly_net_worth.select("month_end", "net_worth"))
    net_worth_double = F.col("net_worth").cast("double")
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = net_worths.groupBy("month_end").agg(
        F.percentile_approx(net_worth_double, quantiles, round(1 / rank_error)).alias(
            "estimates"
        )
    )
    exact_amounts = [
        F.min(
            F.when(net_worth_double >= F.col("estimates")[index], F.col("net_worth"))
        ).alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    # The estimates have one row per calendar month, so they are safe to broadcast.
    joined = net_worths.join(F.broadcast(estimates), "month_end")
    return joined.groupBy("month_end").agg(
        F.count("*").alias("portfolios"), *exact_amounts
    )


def find_co_listed_assets(asset_info: DataFrame, min_portfolios: int = 3) -> DataFrame:
    """Return pairs of codes listed together in at least `min_portfolios` portfolios.

    `lift` is the ratio of observed co-occurrences to the number expected under independence.
    """
    codes = materialize(listed_codes(asset_info))
    num_portfolios = codes.agg(F.count_distinct("portfolio_id")).scalar()
    frequent_codes = codes.filter(F.col("holders") >= min_portfolios)
    members = frequent_codes.select(
        F.col("portfolio_id").alias("group"), F.col("code").alias("item")
    )
    holder_counts = frequent_codes.select("code", "holders").distinct()

    pairs = count_co_occurrences(members, min_portfolios).toDF(
        "code_a", "code_b", "both_count"
    )
    pairs = lookup(pairs, holder_counts.toDF("code_a", "count_a"), ["code_a"])
    pairs = lookup(pairs, holder_counts.toDF("code_b", "count_b"), ["code_b"])
    lift = (
        F.col("both_count").cast("double")
        * num_portfolios
        / F.col("count_a")
        / F.col("count_b")
    )
    return pairs.select(
        "code_a", "code_b", "both_count", "count_a", "count_b", lift.alias("lift")
    )
