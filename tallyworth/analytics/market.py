"""Closing price statistics. Each code has at most one close per day, which bounds window size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.functions.arrays import collect_sparse_entries, to_dense_array
from tallyworth.functions.columns import all_not_null, ordered_window
from tallyworth.functions.money import safe_divide
from tallyworth.operators.co_occurrence import count_co_occurrences
from tallyworth.operators.joins import lookup
from tallyworth.schemas import LISTING_KEY
from tallyworth.workspace import materialize

PERIOD_DAYS = 128


def compute_monthly_price_bars(closes: DataFrame) -> DataFrame:
    """Return each month's first, highest, lowest and last close, with month-over-month `growth`."""
    bars = closes.groupBy(
        *LISTING_KEY, F.trunc("close_date", "month").alias("month")
    ).agg(
        F.min_by("close_price", "close_date").alias("first_close"),
        F.max("close_price").alias("high_close"),
        F.min("close_price").alias("low_close"),
        F.max_by("close_price", "close_date").alias("last_close"),
        F.count("*").alias("closes"),
    )
    month_window = ordered_window(LISTING_KEY, "month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    growth = safe_divide("last_close", F.lag("last_close").over(month_window))
    return bars.withColumn("growth", F.when(is_consecutive, growth))


def compute_rolling_volatility(closes: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute mean price and log return standard deviation over the last `window_size` closes."""
    date_window = ordered_window(LISTING_KEY, "close_date")
    rolling_window = date_window.rowsBetween(1 - window_size, 0)
    returns = closes.withColumns(
        {
            "seen": F.row_number().over(date_window),
            "log_return": F.log(
                safe_divide("close_price", F.lag("close_price").over(date_window))
            ),
        }
    )
    moving_average = F.avg(F.col("close_price").cast("double")).over(rolling_window)
    return returns.select(
        *LISTING_KEY,
        "close_date",
        "close_price",
        F.when(F.col("seen") >= window_size, moving_average).alias("moving_average"),
        F.when(
            F.col("seen") > window_size,
            F.stddev_samp("log_return").over(rolling_window),
        ).alias("volatility"),
    )


def compute_daily_growth(home_closes: DataFrame) -> DataFrame:
    """Return each home-currency close divided by the previous one, as one array per `period`.

    `growth` has one element per day of the period, null where there is no close. This reduces
    shuffle size in joins to one value per day instead of a full row with its keys.
    """
    epoch_day = F.unix_date("close_date")
    previous_close = F.lag("price_aud").over(ordered_window(LISTING_KEY, "close_date"))
    return (
        home_closes.filter(F.col("price_aud") > 0)
        .withColumn("growth", safe_divide("price_aud", previous_close))
        .filter(F.isnotnull("growth"))
        .groupBy(*LISTING_KEY, F.floor(epoch_day / PERIOD_DAYS).alias("period"))
        .agg(
            collect_sparse_entries(F.pmod(epoch_day, PERIOD_DAYS), "growth").alias(
                "cells"
            )
        )
        .select(
            *LISTING_KEY,
            "period",
            F.size("cells").alias("days"),
            to_dense_array("cells", F.lit(PERIOD_DAYS)).alias("growth"),
        )
    )


def compute_return_correlations(
    home_closes: DataFrame, universe: DataFrame, min_days: int = 30
) -> DataFrame:
    """Compute the correlation of daily log returns for code pairs held in the same portfolio.

    Codes with insufficient history are filtered out before pairing, and each pair is computed once
    across all portfolios. The correlation is null if either code's return is constant.
    """
    growth = materialize(
        compute_daily_growth(home_closes).withColumn("item", F.struct(*LISTING_KEY))
    )
    day_counts = growth.groupBy("item").agg(F.sum("days").alias("days"))
    members = lookup(
        universe.select(
            F.col("portfolio_id").alias("group"), F.struct(*LISTING_KEY).alias("item")
        ),
        day_counts.filter(F.col("days") >= min_days),
        ["item"],
        "left_semi",
    )
    series = growth.select("item", "period", "growth")
    series_a, series_b = (
        series.toDF(f"item_{side}", "period", f"growth_{side}") for side in "ab"
    )
    pairs = lookup(count_co_occurrences(members), series_a, ["item_a"], "inner")
    pairs = lookup(pairs, series_b, ["item_b", "period"], "inner")

    key_columns = {
        f"{key}_{side}": F.col(f"item_{side}.{key}")
        for side in "ab"
        for key in LISTING_KEY
    }
    return (
        pairs.withColumns(key_columns)
        .select(*key_columns, "growth_b", F.posexplode("growth_a").alias("slot", "a"))
        .withColumns({"a": F.log("a"), "b": F.log(F.get("growth_b", F.col("slot")))})
        .filter(all_not_null("a", "b"))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("days"), _safe_correlation("a", "b").alias("correlation")
        )
        .filter(F.col("days") >= min_days)
    )


def _safe_correlation(a: str, b: str) -> Column:
    """Return Pearson's correlation, or null for a constant series (`F.corr` fails in ANSI mode)."""
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )
