"""Data quality checks for the quote feeds: failures, revised closes and missing days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions.columns import ordered_window
from tallyworth.functions.dates import utc_day
from tallyworth.functions.money import safe_divide
from tallyworth.operators.quotes import exchange_rates
from tallyworth.operators.sliced_window import SlicedWindow
from tallyworth.schemas import LISTING_KEY
from tallyworth.sources.feeds import CRYPTO, US
from tallyworth.workspace import materialize


def compute_feed_health(responses: DataFrame) -> DataFrame:
    """Count responses, duplicate rows, quotes and failures (no quotes) per feed and UTC day."""
    return (
        responses.withColumns(
            {"fetch_date": utc_day("fetched_at"), "quotes": F.size("quotes")}
        )
        .groupBy("feed", "fetch_date", "payload_id", "quotes")
        .agg(F.count("*").alias("copies"))
        .groupBy("feed", "fetch_date")
        .agg(
            F.count("*").alias("responses"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.sum("quotes").alias("quotes"),
            F.count_if(F.col("quotes") == 0).alias("failed"),
        )
        .withColumn("failure_rate", safe_divide("failed", "responses"))
    )


def find_quote_revisions(quotes: DataFrame) -> DataFrame:
    """Find closes that differ from the previous response for the same listing and date.

    Crypto quotes are excluded because they are live prices that are expected to change intraday.
    """
    revision_window = SlicedWindow(
        keys=[*LISTING_KEY, "close_date"], order=["fetched_at", "payload_id"]
    )
    reported_closes = (
        quotes.filter(F.col("feed") != CRYPTO)
        .groupBy(*revision_window.keys, *revision_window.order)
        .agg(F.min_by("close_price", "place").alias("new_price"))
    )
    lag_fields = F.struct(
        F.col("payload_id").alias("previous_payload_id"),
        F.col("new_price").alias("old_price"),
    )
    return (
        revision_window.lag(
            revision_window.slice(reported_closes), "previous", lag_fields
        )
        .select(*revision_window.keys, "payload_id", "previous.*", "new_price")
        .filter(F.col("old_price") != F.col("new_price"))
    )


def find_stale_quotes(
    quotes: DataFrame,
    universe: DataFrame,
    run_date: date,
    max_age_days: int = 7,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Find codes in `universe` with missing or stale quotes and count the affected `portfolios`.

    The price list stamps every price with the run date, which hides staleness. A foreign price is
    dated by the older of its close and the exchange rate, and is missing if either is unavailable.
    """
    latest_closes = materialize(
        quotes.groupBy(*LISTING_KEY).agg(F.max("close_date").alias("close_date"))
    )
    rate_date = exchange_rates(latest_closes, conventions).select("close_date").scalar()
    price_date = F.when(F.col("feed") != US, F.col("close_date")).when(
        F.isnotnull("rate_date"), F.least("close_date", "rate_date")
    )
    with_rate_date = latest_closes.withColumn("rate_date", rate_date)
    latest_price_dates = with_rate_date.select(
        *LISTING_KEY, price_date.alias("close_date")
    )
    return (
        universe.groupBy(*LISTING_KEY)
        .agg(F.count("*").alias("portfolios"))
        .join(latest_price_dates, list(LISTING_KEY), "left")
        .withColumn("days_old", F.datediff(F.lit(run_date), "close_date"))
        .filter(F.isnull("close_date") | (F.col("days_old") > max_age_days))
    )


def find_quote_gaps(closes: DataFrame) -> DataFrame:
    """Find runs of missing trading days after a code's first close, flagging open gaps `ongoing`.

    A feed's trading calendar is the set of dates on which any of its codes has a close. Gaps are
    detected as jumps in the trading day number between consecutive closes, so no rows are generated
    for missing days. `closes` is scanned twice.
    """
    feed_window = ordered_window(["feed"], "close_date")
    unbounded_window = feed_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trading_days = (
        closes.select("feed", "close_date")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(feed_window),
                "day_before": F.lag("close_date").over(feed_window),
                "day_after": F.lead("close_date").over(feed_window),
                "days": F.count("*").over(unbounded_window),
                "last_day": F.max("close_date").over(unbounded_window),
            }
        )
    )
    next_close = F.lead(F.struct("day_no", "day_before")).over(
        ordered_window(LISTING_KEY, "close_date")
    )
    missing_days = F.coalesce(F.col("resumed.day_no") - 1, "days") - F.col("day_no")
    return (
        # Safe to broadcast: at most one row per calendar day for each of the four feeds.
        closes.join(F.broadcast(trading_days), ["feed", "close_date"])
        .withColumn("resumed", next_close)
        .filter(missing_days > 0)
        .select(
            *LISTING_KEY,
            F.col("day_after").alias("gap_start"),
            F.coalesce("resumed.day_before", "last_day").alias("gap_end"),
            missing_days.alias("missing_days"),
            F.isnull("resumed").alias("ongoing"),
        )
    )
