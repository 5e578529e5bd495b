"""Rankings, patterns and models across all portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworth.analytics import activity, names, peers, risk, similarity
from tallyworth.jobs import models
from tallyworth.plans.inputs import TRAINING_CUTOFF, Inputs
from tallyworth.workspace import new_folder


def net_worth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank portfolios by net worth at each month end, including the change in rank."""
    return peers.rank_by_net_worth(Inputs(spark, data_dir).monthly_net_worth)


def approx_net_worth_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate net worth percentiles across portfolios at each month end."""
    return peers.estimate_net_worth_percentiles(
        Inputs(spark, data_dir).monthly_net_worth
    )


def asset_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total exposure, leveraged exposure and largest holder for each asset code."""
    inputs = Inputs(spark, data_dir)
    return risk.asset_exposure(inputs.invested_holdings, inputs.asset_info)


def co_listed_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of asset codes that frequently co-occur in portfolios."""
    return peers.find_co_listed_assets(Inputs(spark, data_dir).asset_info)


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes and names that refer to the same asset, following renames transitively."""
    return names.resolve_asset_identities(Inputs(spark, data_dir).asset_info)


def similar_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each portfolio's nearest neighbour by asset similarity."""
    return similarity.find_similar_portfolios(Inputs(spark, data_dir).asset_info)


def approx_distinct_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate the distinct portfolios trading each code."""
    sketches = models.store_trader_sketches(
        Inputs(spark, data_dir), new_folder(spark, "sketches")
    )
    return activity.estimate_distinct_traders(sketches)


def approx_most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which asset names account for at least 1% of a quarter's trades."""
    return activity.estimate_most_traded_assets(Inputs(spark, data_dir).ledger_entries)


def portfolio_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster portfolios into five investor segments and write the centroids."""
    return models.segment_portfolios(
        Inputs(spark, data_dir), new_folder(spark, "segments")
    )


def transaction_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a transaction type classifier, then apply it to all entries."""
    output_dir = new_folder(spark, "type-model")
    return models.train_type_model(Inputs(spark, data_dir), output_dir, TRAINING_CUTOFF)
