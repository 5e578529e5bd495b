"""Parse quotes from the stored JSON responses of the four feeds."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions.columns import case_when
from tallyworth.functions.dates import parse_iso_date, utc_day
from tallyworth.schemas import PRICE

FX = "fx"
US = "us"
ASX = "asx"
CRYPTO = "crypto"

# Fields parsed from each feed's response body. Every leaf field is declared as a string, so an
# invalid price or date drops a single quote rather than the whole response.
FX_SERIES = "Time Series FX (Daily)"
US_SERIES = "Time Series (Daily)"
CLOSE_FIELD = "4. close"
_BAR_SCHEMA = f"STRUCT<`{CLOSE_FIELD}` STRING>"
# Per feed: (body schema template, record schema). {} is a placeholder for the record type.
BODY_SCHEMAS = {
    FX: (f"`{FX_SERIES}` MAP<STRING, {{}}>", _BAR_SCHEMA),
    US: (f"`{US_SERIES}` MAP<STRING, {{}}>", _BAR_SCHEMA),
    ASX: (
        "data ARRAY<{}>",
        "STRUCT<code STRING, close_date STRING, close_price STRING>",
    ),
    CRYPTO: (
        "data ARRAY<{}>",
        "STRUCT<symbol STRING, quote MAP<STRING, STRUCT<price STRING>>>",
    ),
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"\A\s*\+?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d{1,3})?\s*\z"
# Matches an unquoted numeric value long enough to lose precision when Spark parses it as a double.
_LONG_NUMBER_PATTERN = (
    r'"\s*:\s*)(?=[\d.]{16})((?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?)(?=\s*[,}])'
)


def read_responses(
    payloads: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Add a `quotes` array holding each response's valid quotes, in their original order.

    Rejected requests, error pages, truncated bodies and unknown feeds yield an empty array instead
    of raising. `body` is retained only for these failures, since it is not otherwise needed
    downstream. If the body is valid JSON, a malformed bar or record does not affect the others.
    """
    parsed_quotes = case_when(
        "feed",
        {
            FX: _parse_daily_bars(FX, FX_SERIES),
            US: _parse_daily_bars(US, US_SERIES),
            ASX: _parse_asx_records(),
            CRYPTO: _parse_crypto_records(conventions.home_currency),
        },
    )
    return payloads.withColumn(
        "quotes", F.coalesce(F.filter(parsed_quotes, _is_usable), F.array())
    ).withColumn("body", F.when(F.size("quotes") == 0, F.col("body")))


def keep_latest_bars(responses: DataFrame) -> DataFrame:
    """Filter each daily bar series to its latest date, which is all a price list needs."""

    def filter_by_date(close_date: Column) -> Column:
        return F.filter("quotes", lambda quote: quote["close_date"] == close_date)

    # Wrap the max date in a single-element array so it is evaluated once rather than per bar.
    latest_bars = F.flatten(
        F.transform(F.array(F.array_max("quotes.close_date")), filter_by_date)
    )
    is_series = F.col("feed").isin(FX, US)
    return responses.withColumn(
        "quotes", F.when(is_series, latest_bars).otherwise(F.col("quotes"))
    )


def explode_quotes(responses: DataFrame) -> DataFrame:
    """Explode `read_responses` output to one row per quote, with its array index in `place`."""
    # With a non-outer explode, Spark infers a non-empty filter that parses each body again.
    exploded = responses.select(
        "feed",
        "fetched_at",
        "payload_id",
        F.posexplode_outer("quotes").alias("place", "quote"),
    )
    return exploded.filter(F.isnotnull("place")).select(
        "feed", "quote.*", "fetched_at", "payload_id", "place"
    )


def read_quotes(payloads: DataFrame, conventions: Conventions = STANDARD) -> DataFrame:
    """Parse valid quotes from all feeds in one pass. Duplicate responses yield duplicate quotes."""
    return explode_quotes(read_responses(payloads, conventions))


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct raw responses that contain no valid quotes."""
    return responses.filter(F.size("quotes") == 0).drop("quotes").distinct()


def conform_quote(code: Column, close_date: Column, price_text: Column) -> Column:
    """Build the common quote struct. The price is rounded to 8 decimals, or null if unparseable."""
    price = F.when(price_text.rlike(_NUMBER_PATTERN), price_text.try_cast(PRICE))
    return F.struct(
        code.alias("code"), close_date.alias("close_date"), price.alias("close_price")
    )


def crypto_price(quote: Column, currency: str) -> Column:
    """Look up a coin's price for `currency` in its quote map."""
    return F.try_element_at(quote, F.lit(currency))["price"]


def _is_usable(quote: Column) -> Column:
    return (
        quote["code"].isNotNull()
        & quote["close_date"].isNotNull()
        & (quote["close_price"] > 0)
    )


def _parse_body(schema: str, price_field: str) -> Column:
    """Parse `body`, returning null unless it is exactly one complete JSON value matching `schema`.

    `from_json` ignores trailing content. To detect it, the body is wrapped as the first entry of a
    map whose only other key must be a sentinel: the body's hash, which the body cannot contain.
    """
    sentinel_key = F.xxhash64("body").cast("string")
    lossless_body = F.regexp_replace(
        "body", f'("{re.escape(price_field)}{_LONG_NUMBER_PATTERN}', '$1"$2"'
    )
    envelope = F.from_json(
        F.concat(
            F.lit('{"parts":{"body":'),
            lossless_body,
            F.lit(',"'),
            sentinel_key,
            F.lit('":null}}'),
        ),
        f"parts MAP<STRING, STRUCT<{schema}>>, misfit STRING",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"},
    )

    def is_well_formed(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed["parts"]) == F.array(
            F.lit("body"), sentinel_key
        )
        return has_expected_keys & parsed["misfit"].isNull()

    # Referencing the envelope twice, e.g. in a `when`, would parse it twice.
    return F.get(F.filter(F.array(envelope), is_well_formed), 0)["parts"]["body"]


def _parse_records(feed: str, field: str, price_field: str) -> Column:
    """Parse a body's map or array of records. Malformed records are null or partially populated.

    One malformed record fails the full-body parse, which then falls back to per-record parsing.
    """
    schema_template, record_schema = BODY_SCHEMAS[feed]
    parsed_records, raw_records = (
        _parse_body(schema_template.format(record_type), price_field)[field]
        for record_type in (record_schema, "STRING")
    )
    if feed in (FX, US):
        fallback_records = F.transform_values(
            raw_records, lambda _, text: F.from_json(text, record_schema)
        )
    else:
        fallback_records = F.transform(
            raw_records, lambda text: F.from_json(text, record_schema)
        )
    return F.coalesce(parsed_records, fallback_records)


def _parse_daily_bars(feed: str, series_field: str) -> Column:
    """Parse date-keyed bars into quotes, taking the code from the request."""
    return F.transform(
        F.map_entries(_parse_records(feed, series_field, CLOSE_FIELD)),
        lambda bar: conform_quote(
            F.col("code"), parse_iso_date(bar["key"]), bar["value"][CLOSE_FIELD]
        ),
    )


def _parse_asx_records() -> Column:
    """Parse ASX records into quotes.

    Dates are local to the exchange; parsing them as timestamps would shift them back a day.
    """
    return F.transform(
        _parse_records(ASX, "data", "close_price"),
        lambda record: conform_quote(
            record["code"],
            parse_iso_date(record["close_date"].substr(1, 10)),
            record["close_price"],
        ),
    )


def _parse_crypto_records(currency: str) -> Column:
    """Parse crypto listings into quotes. Listings have no date, so the UTC fetch date is used."""
    return F.transform(
        _parse_records(CRYPTO, "data", "price"),
        lambda coin: conform_quote(
            coin["symbol"], utc_day("fetched_at"), crypto_price(coin["quote"], currency)
        ),
    )
