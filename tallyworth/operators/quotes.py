"""Transform feed quotes into daily closes and per-portfolio price lists in the home currency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import CASH, STANDARD, Conventions
from tallyworth.functions.columns import ordered_window
from tallyworth.functions.money import as_amount
from tallyworth.operators.joins import asof_join, lookup
from tallyworth.operators.series import union_by_name
from tallyworth.schemas import ASSET_KEY, LISTING_KEY, PRICE
from tallyworth.sources.feeds import ASX, CRYPTO, FX, US

CLOSE_COLUMNS = (*LISTING_KEY, "close_date", "close_price", "payload_id")

# The `asset_info` column and value that route a code to each feed.
FEED_RULES = {
    US: ("exchange", "NYSE"),
    ASX: ("exchange", "ASX"),
    CRYPTO: ("category", "crypto"),
}


def current_prices(
    quotes: DataFrame,
    asset_info: DataFrame,
    run_date: date,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Build each portfolio's price list from the latest quote per listed asset, plus cash at 1.

    All rows are dated `run_date`, regardless of the quote's age.
    """
    return price_lists(latest_quote(quotes), asset_info, run_date, conventions)


def price_lists(
    latest_quotes: DataFrame,
    asset_info: DataFrame,
    run_date: date,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Build `current_prices` from the output of `latest_quote`, which is read twice."""
    converted_quotes = convert_currency(latest_quotes, conventions)
    asset_prices = name_quotes(
        owned_quotes(converted_quotes, quote_universe(asset_info)), asset_info
    )
    return stamp_run_date(add_cash_price(asset_prices, asset_info), run_date)


def quote_universe(asset_info: DataFrame) -> DataFrame:
    """Return the distinct codes that each portfolio needs from each feed."""
    return (
        _build_feed_requests(asset_info).select("portfolio_id", *LISTING_KEY).distinct()
    )


def with_request_counts(universe: DataFrame) -> DataFrame:
    """Add `portfolios`: the number of portfolios requesting each feed and code."""
    counts = universe.groupBy(*LISTING_KEY).agg(F.count("*").alias("portfolios"))
    return lookup(universe, counts, LISTING_KEY, "inner").select(
        *universe.columns, "portfolios"
    )


def listings(asset_info: DataFrame) -> DataFrame:
    """Return one feed and code per asset name, taking the first in sort order."""
    named_requests = _build_feed_requests(asset_info).filter(F.isnotnull("name"))
    first_listings = named_requests.groupBy(*ASSET_KEY).agg(
        F.min(F.struct(*LISTING_KEY)).alias("listing")
    )
    return first_listings.select(*ASSET_KEY, "listing.*")


def select_latest_close(quotes: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, by latest close date, then newest response, then first in the payload."""
    recency = F.struct("close_date", "fetched_at", "payload_id", -F.col("place"))
    value_struct = F.struct(*[name for name in quotes.columns if name not in keys])
    deduplicated = quotes.groupBy(*keys).agg(
        F.max_by(value_struct, recency).alias("best")
    )
    return deduplicated.select(*keys, "best.*")


def quote_history(quotes: DataFrame) -> DataFrame:
    """Deduplicate to one close per feed, code and day, preferring the newest response."""
    return select_latest_close(quotes, *LISTING_KEY, "close_date").select(
        *CLOSE_COLUMNS
    )


def latest_quote(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per feed and code, keeping duplicates within the same response.

    Exchange rates are always deduplicated, keeping the last one in the payload.
    """
    recency = (
        "close_date",
        "fetched_at",
        "payload_id",
        F.when(F.col("feed") == FX, F.col("place")),
    )
    recency_window = ordered_window(LISTING_KEY, *map(F.desc, recency))
    # A top-ranked quote is also the latest at its payload index (`place`). Pre-aggregating by index
    # bounds each window partition by the size of one payload, regardless of the response count.
    ranked = select_latest_close(quotes, *LISTING_KEY, "place").withColumn(
        "rank", F.rank().over(recency_window)
    )
    return ranked.filter(F.col("rank") == 1).select(*CLOSE_COLUMNS)


def exchange_rates(closes: DataFrame, conventions: Conventions = STANDARD) -> DataFrame:
    """Filter to FX closes quoted as foreign currency per unit of home currency."""
    return closes.filter(
        (F.col("feed") == FX) & (F.col("code") == conventions.currency_pair)
    )


def asset_quotes(quotes: DataFrame) -> DataFrame:
    """Filter to quotes from asset price feeds, excluding exchange rates."""
    return quotes.filter(F.col("feed").isin(*FEED_RULES))


def convert_currency(
    latest_quotes: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Convert the latest asset quotes to a home-currency `unit_price` at the single latest rate.

    Foreign quotes are dropped if there is no rate. Values that overflow the price type become null.
    """
    return _convert_at_latest_rate(latest_quotes, conventions).select(
        *LISTING_KEY, "close_date", "unit_price"
    )


def oversized_quotes(
    latest_quotes: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Return quotes that get a null price from `convert_currency`, with their close and `rate`."""
    return (
        _convert_at_latest_rate(latest_quotes, conventions)
        .filter(F.isnull("unit_price"))
        .drop("unit_price")
    )


def owned_quotes(quotes: DataFrame, universe: DataFrame) -> DataFrame:
    """Fan out each quote to every portfolio that requests it."""
    return lookup(universe, quotes, LISTING_KEY, "inner").select(
        "portfolio_id", *quotes.columns
    )


def name_quotes(portfolio_quotes: DataFrame, asset_info: DataFrame) -> DataFrame:
    """Map codes to asset names, pricing every `asset_info` row that matches on portfolio and code."""
    priced = lookup(asset_info, portfolio_quotes, ["portfolio_id", "code"], "inner")
    return priced.select(*ASSET_KEY, "unit_price")


def add_cash_price(prices: DataFrame, asset_info: DataFrame) -> DataFrame:
    """Append a cash price of 1 per portfolio, since historical valuation treats cash as an asset."""
    cash_columns = {"name": F.lit(CASH), "unit_price": F.lit(1).cast(PRICE)}
    return union_by_name(
        prices, asset_info.select("portfolio_id").distinct().withColumns(cash_columns)
    )


def stamp_run_date(prices: DataFrame, run_date: date) -> DataFrame:
    """Add `run_date` as `date` so that the price list matches the `asset_values` schema."""
    return prices.select(
        "portfolio_id", F.lit(run_date).alias("date"), "name", "unit_price"
    )


def exchange_rates_asof(
    days: DataFrame, closes: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Return the latest `fx_date` and `fx_rate` as of each distinct `close_date` in `days`."""
    rates = exchange_rates(closes, conventions).select(
        "code",
        "close_date",
        F.col("close_date").alias("fx_date"),
        F.col("close_price").alias("fx_rate"),
    )
    lookup_keys = days.select("close_date").distinct()
    lookup_keys = lookup_keys.withColumn("code", F.lit(conventions.currency_pair))
    return asof_join(lookup_keys, rates, ["code"], on="close_date").drop("code")


def home_currency_closes(
    closes: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Return asset closes with `price_aud`, converting foreign closes at their as-of rate, if any.

    `closes` is read three times, so it should be materialized.
    """
    is_foreign = F.col("feed") == US
    # Safe to broadcast: at most one row per calendar day.
    rates = F.broadcast(
        exchange_rates_asof(closes.filter(is_foreign), closes, conventions)
    )
    price = F.when(is_foreign, _convert_close_price("fx_rate")).otherwise(
        as_amount("close_price")
    )
    return (
        asset_quotes(closes)
        .join(rates, "close_date", "left")
        .select(
            *LISTING_KEY,
            "close_date",
            "close_price",
            *[
                F.when(is_foreign, F.col(name)).alias(name)
                for name in ("fx_date", "fx_rate")
            ],
            price.alias("price_aud"),
        )
    )


def _convert_at_latest_rate(
    latest_quotes: DataFrame, conventions: Conventions
) -> DataFrame:
    rate = exchange_rates(latest_quotes, conventions).select("close_price").scalar()
    is_foreign = F.col("feed") == US
    price = F.when(is_foreign, _convert_close_price("rate").try_cast(PRICE)).otherwise(
        F.col("close_price")
    )
    return (
        asset_quotes(latest_quotes)
        .withColumn("rate", rate)
        .filter(~is_foreign | F.isnotnull("rate"))
        .withColumn("unit_price", price)
    )


def _convert_close_price(rate_column: str) -> Column:
    return as_amount(F.col("close_price") / F.col(rate_column))


def _build_feed_requests(asset_info: DataFrame) -> DataFrame:
    """Return one row per listed asset and matching feed. An asset can match zero to two feeds."""
    feeds = [
        F.when(F.col(name) == value, feed) for feed, (name, value) in FEED_RULES.items()
    ]
    feed_requests = asset_info.select(
        *ASSET_KEY, F.explode(F.array(*feeds)).alias("feed"), "code"
    )
    return feed_requests.filter(F.isnotnull("feed") & F.isnotnull("code"))
