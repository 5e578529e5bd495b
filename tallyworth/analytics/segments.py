"""Investor segmentation by k-means clustering on account class allocation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import INVESTMENT_CLASSES, SAVINGS
from tallyworth.functions.money import zero_if_null, safe_divide
from tallyworth.workspace import materialize

CLASSES = (*INVESTMENT_CLASSES, SAVINGS)
SHARE_COLUMNS = tuple(f"{name}_share" for name in CLASSES)

Centroid = Sequence[float]

_POINTS_PER_TASK = 250_000


def compute_class_shares(holdings: DataFrame) -> DataFrame:
    """Compute each account class's share of a portfolio's positive holdings."""
    account_class = F.col("account_class")
    amount = F.col("amount")
    share_exprs = [
        safe_divide(
            zero_if_null(F.sum(F.when(account_class == name, amount))), F.sum(amount)
        ).alias(share_col)
        for name, share_col in zip(CLASSES, SHARE_COLUMNS)
    ]
    positive_holdings = holdings.filter(
        (F.col("amount") > 0) & account_class.isin(*CLASSES)
    )
    return positive_holdings.groupBy("portfolio_id").agg(*share_exprs)


def fit_centroids(
    shares: DataFrame, num_segments: int = 5, seed: int = 0
) -> list[Centroid]:
    """Fit k-means on the class shares and return up to `num_segments` centroids in ascending order.

    Portfolios with identical shares become one weighted point, and too few points yield fewer
    centroids. The partition count depends only on the number of points, so the centroids are
    deterministic for the data and seed, regardless of input partitioning.
    """
    distinct_shares = materialize(
        shares.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("weight"))
    )
    num_points = distinct_shares.count()
    if num_points <= num_segments:
        return sorted(
            list(point) for point in distinct_shares.select(*SHARE_COLUMNS).collect()
        )
    points = materialize(
        distinct_shares.repartition(
            math.ceil(num_points / _POINTS_PER_TASK), *SHARE_COLUMNS
        )
        .sortWithinPartitions(*SHARE_COLUMNS)
        .select(array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"), "weight")
    )
    # Scale the convergence tolerance by the overall standard deviation of the shares.
    stddev = distinct_shares.agg(F.sqrt(sum(map(F.var_pop, SHARE_COLUMNS)))).first()[0]
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="weight", maxIter=100, tol=stddev / 500
    )
    centroids = kmeans.fit(points).clusterCenters()
    return sorted(centroid.tolist() for centroid in centroids)


def assign_segments(shares: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add `segment`, the zero-based index of the nearest centroid."""
    squared_distances = F.array(
        *[
            sum(
                (F.col(share_col) - coord) ** 2
                for share_col, coord in zip(SHARE_COLUMNS, centroid)
            )
            for centroid in centroids
        ]
    ).cast("array<double>")
    nearest_index = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    return shares.withColumn("segment", nearest_index.cast("int"))
