"""Lookups on each portfolio's asset metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.functions.columns import all_not_null
from tallyworth.operators.joins import lookup
from tallyworth.schemas import ASSET_KEY


def asset_attribute(asset_info: DataFrame, attribute: str) -> DataFrame:
    """Return the minimum `attribute` per portfolio and name, so that joins never fan out."""
    non_null = asset_info.filter(all_not_null(*ASSET_KEY, attribute))
    return non_null.groupBy(*ASSET_KEY).agg(F.min(attribute).alias(attribute))


def listed_codes(asset_info: DataFrame) -> DataFrame:
    """Return each portfolio's distinct codes, with the portfolio count per code as `holders`."""
    codes = asset_info.filter(all_not_null("portfolio_id", "code")).select(
        "portfolio_id", "code"
    )
    codes = codes.distinct()
    holder_counts = codes.groupBy("code").agg(F.count("*").alias("holders"))
    return lookup(codes, holder_counts, ["code"], "inner")
