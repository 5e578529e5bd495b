"""Test column expressions against Python's decimal and datetime results."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from tallyworth.functions import dates, money, text
from tallyworth.functions.arrays import collect_sparse_entries, to_dense_array
from tests.rows import columns, day


def values(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("allow_precision_loss", ["true", "false"])
def test_market_value_is_rounded_once_with_halves_away_from_zero(
    spark, configure, allow_precision_loss
):
    configure({"spark.sql.decimalOperations.allowPrecisionLoss": allow_precision_loss})
    rng = random.Random(0)
    pairs = [("1727.67", "0.48312244"), ("0.00000001", "0.5"), ("-0.00000001", "0.5")]
    pairs += [
        (f"{rng.randint(-(10**19), 10**19)}e-8", f"{rng.randint(0, 10**16)}e-8")
        for _ in range(500)
    ]
    quantities, prices = (
        [Decimal(number) for number in column] for column in zip(*pairs)
    )
    decimal_context = Context(prec=60, rounding=ROUND_HALF_UP)
    expected = [
        decimal_context.quantize(decimal_context.multiply(*factors), Decimal("1e-8"))
        for factors in zip(quantities, prices)
    ]
    df = columns(spark, qty=quantities, price=prices)
    assert values(df, money.market_value("qty", "price")) == expected


def test_market_value_is_null_on_overflow(spark):
    df = columns(spark, qty=[Decimal("999999999999")], price=[Decimal("999999999")])
    assert values(df, money.market_value("qty", "price")) == [None]


def test_safe_divide_returns_null_for_zero_denominator(spark):
    df = columns(spark, a=[1, 1, 0, None], b=[4, 0, 0, 1])
    assert values(df, money.safe_divide("a", "b")) == [0.25, None, None, None]


def test_utc_day_ignores_the_session_time_zone(spark):
    midnights = [
        datetime(year, 1, 1, tzinfo=timezone.utc) for year in (1969, 1970, 2020)
    ]
    timestamps = [
        ts + timedelta(microseconds=offset) for ts in midnights for offset in (-1, 0)
    ]
    assert values(columns(spark, at=timestamps), dates.utc_day("at")) == [
        ts.date() for ts in timestamps
    ]


def test_parse_workbook_date_requires_valid_date_and_strict_format(spark):
    valid = ["2020-02-29", "29-Feb-2020", "29-FEB-2020", "29-feb-2020"]
    invalid = [
        "2019-02-29",
        "30-Feb-2020",
        "2020-2-9",
        "9-Feb-2020",
        "29-Fev-2020",
        "0000-01-01",
    ]
    invalid += [
        " 2020-02-29",
        "2020-02-29\n",
        "2020-02-29T00:00",
        "29-February-2020",
        "today",
        None,
    ]
    parsed = values(
        columns(spark, text=valid + invalid), dates.parse_workbook_date(F.col("text"))
    )
    assert parsed == [day("2020-02-29")] * len(valid) + [None] * len(invalid)


def test_month_indexes_convert_to_month_boundaries(spark):
    df = columns(
        spark,
        day=[day(iso_date) for iso_date in ("1969-12-15", "2020-02-28", "2020-02-29")],
    )
    closed_month_ends = values(df, dates.month_end(dates.last_closed_month("day")))
    assert closed_month_ends == [
        day("1969-11-30"),
        day("2020-01-31"),
        day("2020-02-29"),
    ]
    month_starts = values(df, dates.month_start(dates.month_index("day")))
    assert month_starts == [day("1969-12-01"), day("2020-02-01"), day("2020-02-01")]


def test_inclusive_range_is_null_when_start_exceeds_end(spark):
    df = columns(spark, first=[1, 2, 3], last=[2, 2, 2])
    assert values(df, dates.inclusive_range("first", "last")) == [[1, 2], [2], None]


def test_text_normalisation_changes_only_ascii_letters_and_horizontal_whitespace(spark):
    df = columns(spark, name=["\t\N{NO-BREAK SPACE} Éa é B\n "])
    assert values(df, text.lower_without_whitespace("name")) == ["Éaéb\n"]
    assert values(df, text.trim_upper("name")) == ["ÉA é B\n"]


def test_dense_array_places_each_value_at_its_index(spark):
    sparse_df = columns(spark, slot=[4, 1, 2], value=["c", "a", "b"]).agg(
        collect_sparse_entries("slot", "value").alias("cells")
    )
    assert values(sparse_df, to_dense_array("cells", F.lit(6))) == [
        [None, "a", "b", None, "c", None]
    ]
