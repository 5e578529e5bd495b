"""Trends in a portfolio's net worth, savings and loan. All inputs have a daily or monthly grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.functions import dates
from tallyworth.functions.columns import all_not_null, ordered_window, cumulative_window
from tallyworth.functions.measures import capital_gain
from tallyworth.functions.money import as_amount, safe_divide, multiply_amount, total
from tallyworth.operators.runs import summarise_runs

_PORTFOLIO_KEYS = ["portfolio_id"]


def interpolate_net_worth(history: DataFrame) -> DataFrame:
    """Linearly interpolate net worth on the first of each month from the surrounding observations."""
    next_observation = F.lead(F.struct("date", "net_worth")).over(
        ordered_window(_PORTFOLIO_KEYS, "date")
    )
    months = dates.inclusive_range(
        dates.month_index(F.date_sub("date", 1)) + 1,
        dates.month_index(F.coalesce(F.date_sub("next.date", 1), "date")),
    )
    is_observed = F.col("month") == F.col("date")
    fraction = safe_divide(F.datediff("month", "date"), F.datediff("next.date", "date"))
    delta = (F.col("next.net_worth") - F.col("net_worth")).cast("double") * fraction
    interpolated = F.col("net_worth").cast("double") + F.when(
        is_observed, 0.0
    ).otherwise(delta)
    return (
        history.filter(F.isnotnull("net_worth"))
        .withColumn("next", next_observation)
        .withColumn("number", F.explode(months))
        .withColumn("month", dates.month_start("number"))
        .select(
            "portfolio_id",
            "month",
            F.col("date").alias("before_date"),
            F.when(is_observed, F.col("date"))
            .otherwise(F.col("next.date"))
            .alias("after_date"),
            interpolated.alias("net_worth"),
        )
    )


def compute_growth_breakdown(history: DataFrame) -> DataFrame:
    """Split each month's change in net worth into savings and capital gains."""
    snapshot = F.struct("date", "net_worth", "savings_total")
    net_worth_change = as_amount(F.col("last.net_worth") - F.col("previous.net_worth"))
    savings_change = as_amount(
        F.col("last.savings_total") - F.col("previous.savings_total")
    )
    return (
        history.filter(F.isnotnull("net_worth"))
        .groupBy("portfolio_id", F.trunc("date", "month").alias("month"))
        .agg(F.max(snapshot).alias("last"))
        .withColumn(
            "previous", F.lag("last").over(ordered_window(_PORTFOLIO_KEYS, "month"))
        )
        .filter(F.isnotnull("previous"))
        .select(
            "portfolio_id",
            "month",
            "last.date",
            F.col("previous.date").alias("previous_date"),
            net_worth_change.alias("net_worth_increase"),
            savings_change.alias("from_savings"),
            capital_gain(net_worth_change, savings_change).alias("from_capital_gains"),
        )
    )


def find_savings_target_streaks(history: DataFrame) -> DataFrame:
    """Find the streaks in which a portfolio was `ahead` of its savings target or behind it."""
    gap = F.col("savings_change").cast("double") - F.col("savings_target")
    streaks = summarise_runs(
        history.filter(F.isnotnull("bank_cash")),
        _PORTFOLIO_KEYS,
        gap >= 0,
        F.count("*").alias("reports"),
        F.max_by(gap, "date").alias("closing_gap"),
    )
    return streaks.withColumnRenamed("state", "ahead").select(
        "portfolio_id", "start_date", "end_date", "ahead", "reports", "closing_gap"
    )


def find_lvr_breach_periods(history: DataFrame, limit: float = 0.7) -> DataFrame:
    """Find the periods in which the loan-to-value ratio (loan over gross assets) exceeded `limit`."""
    periods = summarise_runs(
        history.filter(all_not_null("lvr", "bank_cash")),
        _PORTFOLIO_KEYS,
        F.col("lvr") > limit,
        F.count("*").alias("reports"),
        F.max("lvr").alias("peak_lvr"),
        F.max("liabilities").alias("peak_liabilities"),
    )
    return periods.filter("state").select(
        "portfolio_id",
        "start_date",
        "end_date",
        "reports",
        "peak_lvr",
        "peak_liabilities",
        F.col("next_date").alias("recovered_on"),
    )


def compute_max_drawdown(monthly: DataFrame) -> DataFrame:
    """Compute each portfolio's maximum drawdown in monthly net worth and its recovery date.

    Only drawdowns from a positive peak are considered.
    """
    net_worth = F.col("net_worth")
    peak = F.col("peak.net_worth")
    peak_sort_key = F.struct("net_worth", -F.unix_date("month_end"), "month_end")
    # Using lead with the same ordering lets the peak and recovery windows share one sort.
    recovery_date = F.expr("lead(at_peak_on) IGNORE NULLS")
    drawdown_details = F.struct(
        F.col("peak.month_end").alias("peak_date"),
        peak.alias("peak_value"),
        F.col("month_end").alias("trough_date"),
        net_worth.alias("trough_value"),
        "drawdown",
        "recovered_on",
    )
    return (
        monthly.withColumn(
            "peak",
            F.max(peak_sort_key).over(cumulative_window(_PORTFOLIO_KEYS, "month_end")),
        )
        .withColumn("at_peak_on", F.when(net_worth == peak, F.col("month_end")))
        .withColumn(
            "recovered_on",
            recovery_date.over(ordered_window(_PORTFOLIO_KEYS, "month_end")),
        )
        .filter((peak > 0) & (net_worth < peak))
        .withColumn("drawdown", safe_divide(peak - net_worth, peak))
        .groupBy("portfolio_id")
        .agg(
            F.min_by(drawdown_details, F.struct(-F.col("drawdown"), "month_end")).alias(
                "deepest"
            )
        )
        .select("portfolio_id", "deepest.*")
    )


def forecast_net_worth(monthly: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit a least-squares line to each portfolio's monthly net worth and extrapolate 12 months.

    The months are consecutive, so their mean and variance have a closed form. That leaves two
    decimal sums, which are exact: a constant net worth gives a slope of exactly 0.
    """
    month = dates.month_index("month_end")
    sums = monthly.groupBy("portfolio_id").agg(
        F.count("*").alias("months"),
        F.max("month_end").alias("last_month_end"),
        (F.min(month) + F.max(month)).alias("twice_mean_month"),
        total("net_worth").alias("worth"),
        total(multiply_amount("net_worth", month * 2)).alias("twice_weighted"),
    )
    n = F.col("months")
    slope_numerator = F.col("twice_weighted") - multiply_amount(
        "worth", "twice_mean_month"
    )
    slope = safe_divide(slope_numerator, n * (n * n - 1) / 6)
    fitted = safe_divide("worth", n) + slope * (n - 1) / 2
    return sums.filter(n >= min_months).select(
        "portfolio_id",
        "months",
        "last_month_end",
        slope.alias("monthly_trend"),
        fitted.alias("fitted_now"),
        (fitted + slope * 12).alias("forecast_12m"),
    )
