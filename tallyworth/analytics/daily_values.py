"""Daily portfolio market values from user-entered prices and feed closing prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions.arrays import collect_sparse_entries, to_dense_array
from tallyworth.functions.columns import ordered_window
from tallyworth.functions.money import market_value, total
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import split_units_cash
from tallyworth.operators.positions import daily_flows, running_position
from tallyworth.operators.prices import accepted_prices
from tallyworth.operators.quotes import listings
from tallyworth.schemas import ASSET_KEY, LISTING_KEY, POSITION_KEY
from tallyworth.workspace import estimate_num_partitions

# Target number of daily totals that each task holds during aggregation.
_TOTALS_PER_TASK = 500_000


def daily_market_values(
    ledger: DataFrame,
    asset_values: DataFrame,
    asset_info: DataFrame,
    home_closes: DataFrame,
    run_date: date,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Value each portfolio's open positions on every calendar day through `run_date`.

    Each position uses its latest user-entered price or close, regardless of age; the close takes
    precedence on the same date. `market_value` is null if it or any position's value overflows.

    Positions are joined to closes at yearly grain and exploded to days in the same task that
    aggregates them, so daily position rows are never shuffled.
    """
    date_range = F.lit(conventions.calendar_start), F.lit(run_date)
    unit_entries, _ = split_units_cash(ledger)
    num_partitions = estimate_num_partitions(unit_entries, asset_values)
    flows = daily_flows(unit_entries, conventions).repartition(
        num_partitions, *ASSET_KEY
    )
    prices = accepted_prices(asset_values.repartition(num_partitions, *ASSET_KEY))
    yearly_holdings = (
        _collect_intervals_by_year(
            _split_intervals_by_year(
                _build_holding_intervals(flows, prices, date_range)
            ),
            "qty_cum",
            "typed",
        ).join(listings(asset_info).hint("merge"), list(ASSET_KEY), "left")
        # Salt null join keys to avoid skew. Unlisted assets still match no closes.
        .withColumn("code", F.coalesce("code", F.xxhash64(*ASSET_KEY).cast("string")))
    )
    yearly_closes = _collect_closes_by_year(
        home_closes.repartition(num_partitions, *LISTING_KEY), date_range
    )
    holding_slice = F.dayofyear("since"), F.datediff("until", "since") + 1
    with_closes = lookup(
        yearly_holdings, yearly_closes.hint("merge"), [*LISTING_KEY, "year"]
    ).withColumns(
        {
            name: F.slice(name, *holding_slice)
            for name in ("ages", "prices", "wide_prices")
        }
    )
    num_days = max((run_date - conventions.calendar_start).days + 1, 1)
    portfolios = unit_entries.select("portfolio_id").distinct()
    num_agg_partitions = max(
        num_partitions,
        estimate_num_partitions(portfolios, per_task=_TOTALS_PER_TASK // num_days + 1),
    )
    repartitioned = with_closes.repartition(num_agg_partitions, "portfolio_id", "year")
    daily_positions = _explode_to_days(repartitioned.select("*", F.inline("spans")))

    day_offset = F.datediff("date", "since")
    user_price = F.col("typed")
    close_date = F.date_sub("date", F.get("ages", day_offset))
    close_price = F.coalesce(
        F.get("prices", day_offset), F.get("wide_prices", day_offset)
    )
    uses_close = close_date.isNotNull() & (
        user_price.isNull() | (close_date >= user_price["date"])
    )
    price = F.when(uses_close, close_price).otherwise(user_price["price"])
    position_values = daily_positions.select(
        "portfolio_id",
        "year",
        "date",
        uses_close.alias("quoted"),
        F.when(uses_close, close_date)
        .otherwise(user_price["date"])
        .alias("price_date"),
        _high_range_market_value(F.col("qty_cum"), price).alias("value"),
    )
    no_overflow = F.count("value") == F.count("price_date")
    # Include the year in the grouping key so Spark reuses the partitioning and avoids a shuffle.
    daily_totals = position_values.groupBy("portfolio_id", "year", "date").agg(
        F.count("*").alias("positions"),
        F.count_if("quoted").alias("quoted_positions"),
        F.count_if(F.isnull("price_date")).alias("unpriced_positions"),
        F.min("price_date").alias("oldest_price_date"),
        F.when(no_overflow, total("value")).alias("market_value"),
    )
    return daily_totals.drop("year")


def _build_holding_intervals(
    flows: DataFrame, prices: DataFrame, date_range: tuple[Column, Column]
) -> DataFrame:
    """Build date intervals in which an open position's `qty_cum` and `typed` price are constant."""
    position_intervals = (
        _to_validity_intervals(running_position(flows), POSITION_KEY, date_range)
        .filter(F.col("qty_cum") != 0)
        .withColumnsRenamed({"first_day": "held_from", "last_day": "held_to"})
    )
    yearly_prices = _collect_intervals_by_year(
        _build_price_intervals(prices, date_range), "typed"
    )
    # `greatest` and `least` skip nulls, so an unpriced asset's intervals are left unchanged.
    overlap_start = F.greatest("held_from", "first_day")
    overlap_end = F.least("held_to", "last_day")
    return (
        position_intervals.join(yearly_prices.hint("merge"), list(ASSET_KEY), "left")
        .filter(F.greatest("held_from", "since") <= F.least("held_to", "until"))
        .select("*", F.inline_outer("spans"))
        .filter(overlap_start <= overlap_end)
        .select(
            *ASSET_KEY,
            overlap_start.alias("first_day"),
            overlap_end.alias("last_day"),
            "qty_cum",
            "typed",
        )
    )


def _build_price_intervals(
    prices: DataFrame, date_range: tuple[Column, Column]
) -> DataFrame:
    """Split `date_range` into one interval per price, with `typed` null before the first price."""
    range_start = date_range[0]
    price_date = F.col("date")
    has_leading_gap = F.lag(price_date).over(
        ordered_window(ASSET_KEY, price_date)
    ).isNull() & (price_date > range_start)
    interval_starts = F.when(
        F.col("starts_late"), F.array(range_start, price_date)
    ).otherwise(F.array(price_date))
    user_price = F.when(
        F.col("start") == price_date,
        F.struct(price_date, F.col("unit_price").alias("price")),
    )
    price_changes = (
        prices.withColumn("starts_late", has_leading_gap)
        .withColumn("start", F.explode(interval_starts))
        .select(*ASSET_KEY, F.col("start").alias("date"), user_price.alias("typed"))
    )
    return _to_validity_intervals(price_changes, ASSET_KEY, date_range)


def _split_intervals_by_year(intervals: DataFrame) -> DataFrame:
    """Split each interval at calendar year boundaries."""
    years = F.sequence(F.year("first_day"), F.year("last_day"))
    bounds = {
        "first_day": F.greatest("first_day", F.make_date("year", F.lit(1), F.lit(1))),
        "last_day": F.least("last_day", F.make_date("year", F.lit(12), F.lit(31))),
    }
    return (
        intervals.withColumn("year", F.explode(years)).withColumns(bounds).drop("year")
    )


def _collect_intervals_by_year(intervals: DataFrame, *value_cols: str) -> DataFrame:
    """Collect intervals into `spans` by asset and start `year`, bounded by `since` and `until`."""
    return intervals.groupBy(*ASSET_KEY, F.year("first_day").alias("year")).agg(
        F.min("first_day").alias("since"),
        F.max("last_day").alias("until"),
        F.collect_list(F.struct("first_day", "last_day", *value_cols)).alias("spans"),
    )


def _collect_closes_by_year(
    home_closes: DataFrame, date_range: tuple[Column, Column]
) -> DataFrame:
    """Forward-fill closes into daily `ages` and `prices` arrays per listing and `year`.

    Flat arrays of small numbers compress well. `wide_prices` is populated only for years with a
    close that overflows the decimal type of `prices`.
    """
    closes = home_closes.filter(F.isnotnull("price_aud")).withColumnRenamed(
        "close_date", "date"
    )
    close = F.struct("date", F.col("price_aud").alias("price"))
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    prices = F.col("closes.price")
    ages = F.transform(
        "closes.date",
        lambda close_date, day_offset: F.datediff(year_start, close_date) + day_offset,
    )
    narrow_prices = prices.try_cast("array<decimal(18,8)>")
    wide_prices = F.when(F.exists(prices, lambda price: F.abs(price) >= 10**10), prices)
    return (
        _explode_to_days(
            _to_validity_intervals(
                closes.withColumn("close", close), LISTING_KEY, date_range
            )
        )
        .groupBy(*LISTING_KEY, F.year("date").alias("year"))
        .agg(collect_sparse_entries(F.dayofyear("date") - 1, "close").alias("filled"))
        .select(
            *LISTING_KEY, "year", to_dense_array("filled", F.lit(366)).alias("closes")
        )
        .withColumns(
            {"ages": ages, "prices": narrow_prices, "wide_prices": wide_prices}
        )
        .drop("closes")
    )


def _to_validity_intervals(
    df: DataFrame, keys: tuple[str, ...], date_range: tuple[Column, Column]
) -> DataFrame:
    """Replace `date` with a validity interval (`first_day`, `last_day`) clipped to `date_range`."""
    day_before_next = F.date_sub(F.lead("date").over(ordered_window(keys, "date")), 1)
    range_start, range_end = date_range
    bounds = {
        "first_day": F.greatest("date", range_start),
        "last_day": F.least(day_before_next, range_end),
    }
    return (
        df.withColumns(bounds)
        .filter(F.col("first_day") <= F.col("last_day"))
        .drop("date")
    )


def _explode_to_days(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per `date`."""
    epoch_days = F.sequence(F.unix_date("first_day"), F.unix_date("last_day"))
    exploded = intervals.withColumn("day", F.explode(epoch_days))
    return exploded.withColumn("date", F.date_from_unix_date("day"))


def _high_range_market_value(qty: Column, price: Column) -> Column:
    """Compute `market_value`, allowing converted closes beyond the range of user-entered prices."""
    return F.when(F.abs(price) < 10**10, market_value(qty, price)).otherwise(
        market_value(price, qty.try_cast("decimal(18,8)"))
    )
