"""Position quantities over time.

A position is keyed by portfolio, name, account class and unit type. The ledger is first aggregated
to one row per position and day, so each window partition is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions.columns import ordered_window, cumulative_window
from tallyworth.functions.dates import inclusive_range
from tallyworth.functions.money import running_total, total
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import filter_movements
from tallyworth.operators.prices import valuation_date
from tallyworth.schemas import ASSET_KEY, PORTFOLIO_DAY_KEY, POSITION_KEY
from tallyworth.workspace import (
    materialize_as_parquet,
    estimate_num_partitions,
    get_shuffle_partitions,
)

DAILY_COLUMNS = (
    "portfolio_id",
    "date",
    "name",
    "account_class",
    "unit_type",
    "qty_cum",
)
DAILY_ORDER = ("portfolio_id", "date", "account_class", "name", "unit_type")

# Daily rows are shuffled for sorting as spans of up to this many days.
_SPAN_DAYS = 16
_SPANS_PER_TASK = 125_000

# Date sets are encoded as bitmap blocks, each a long with one bit per day.
_BLOCK_DAYS = 64


def daily_flows(ledger: DataFrame, conventions: Conventions = STANDARD) -> DataFrame:
    """Aggregate movements into net `qty` and a count of `entries` per position and day."""
    return (
        filter_movements(ledger, conventions)
        .groupBy(*POSITION_KEY, "date")
        .agg(total("qty").alias("qty"), F.count("*").alias("entries"))
    )


def running_position(flows: DataFrame) -> DataFrame:
    """Add the cumulative quantity, `qty_cum`, and the position's next flow date, `next_date`."""
    return flows.withColumns(
        {
            "qty_cum": running_total("qty", cumulative_window(POSITION_KEY, "date")),
            "next_date": F.lead("date").over(ordered_window(POSITION_KEY, "date")),
        }
    )


def calendar(
    valuation_dates: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Generate every date from the calendar start through each portfolio's valuation date."""
    epoch_days = inclusive_range(
        F.unix_date(F.lit(conventions.calendar_start)), F.unix_date("date")
    )
    # Repartition first: the input is so small that Spark would explode it in a single task.
    repartitioned = valuation_dates.repartition(
        get_shuffle_partitions(valuation_dates), *PORTFOLIO_DAY_KEY
    )
    exploded = repartitioned.select("portfolio_id", F.explode(epoch_days).alias("day"))
    return exploded.select("portfolio_id", F.date_from_unix_date("day").alias("date"))


def date_spine(calendar_days: DataFrame, flows: DataFrame) -> DataFrame:
    """Build the date spine for reporting positions: all distinct calendar and movement dates."""
    bitmaps = _encode_date_bitmaps(
        calendar_days.unionByName(flows.select(*PORTFOLIO_DAY_KEY))
    )
    repartitioned = bitmaps.repartition(get_shuffle_partitions(flows), "portfolio_id")
    start = F.col("block")
    return _explode_date_bitmaps(repartitioned, start, start + _BLOCK_DAYS - 1).select(
        *PORTFOLIO_DAY_KEY
    )


def filter_to_spine(
    df: DataFrame, flows: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Drop rows dated before the calendar starts, unless the portfolio has a movement that day."""
    is_pre_calendar = F.col("date") < conventions.calendar_start
    pre_calendar_days = (
        flows.filter(is_pre_calendar).select(*PORTFOLIO_DAY_KEY).distinct()
    )
    flagged = lookup(
        df, pre_calendar_days.withColumn("_moved", F.lit(True)), PORTFOLIO_DAY_KEY
    )
    return flagged.filter(~is_pre_calendar | F.col("_moved")).drop("_moved")


def fill_positions(flows: DataFrame, days: DataFrame) -> DataFrame:
    """Forward-fill each position's `qty_cum` over its portfolio's `days`, from its first flow.

    Closed positions are kept with quantity 0. Dates are deduplicated and shuffled as bitmaps, and
    each quantity is expanded only to the dates within its validity interval.
    """
    year = F.year(F.date_from_unix_date("block"))
    yearly_bitmaps = (
        _encode_date_bitmaps(days.filter(F.isnotnull("date")))
        .groupBy("portfolio_id", year.alias("year"))
        .agg(
            F.min("block").alias("first_block"),
            F.max("block").alias("last_block"),
            F.collect_list(F.struct("block", "bits")).alias("blocks"),
        )
    )
    intervals = running_position(flows).select(
        *POSITION_KEY,
        "qty_cum",
        F.unix_date("date").alias("since"),
        (F.unix_date("next_date") - 1).alias("until"),
    )

    def clip_to_block_end(block_column: str) -> Column:
        return F.least("until", F.col(block_column) + _BLOCK_DAYS - 1)

    bitmaps = (
        lookup(intervals, yearly_bitmaps.hint("merge"), ["portfolio_id"], "inner")
        .filter(F.greatest("since", "first_block") <= clip_to_block_end("last_block"))
        # Each row explodes into up to a year of dates, so repartition to avoid portfolio skew.
        .repartition(get_shuffle_partitions(flows), *POSITION_KEY, "year")
        .select(*intervals.columns, F.inline("blocks"))
    )
    filled = _explode_date_bitmaps(
        bitmaps, F.greatest("since", "block"), clip_to_block_end("block")
    )
    return filled.select(*POSITION_KEY, "date", "qty_cum")


def fill_asset_positions(
    flows: DataFrame, days: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Forward-fill like `fill_positions`, but over per-asset `days`, keeping their other columns."""
    # An asset has few rows per day, so one shuffle can serve both the running sum and the join.
    partition_args = (num_partitions, *ASSET_KEY) if num_partitions else ASSET_KEY
    positions = running_position(flows.repartition(*partition_args)).hint("merge")
    return _explode_held_days(
        positions.join(
            _pack_by_year(days.repartition(*partition_args), ASSET_KEY), list(ASSET_KEY)
        )
    )


def sort_positions(positions: DataFrame) -> DataFrame:
    """Order each portfolio's rows by date, class, name and unit type."""
    return positions.orderBy(*DAILY_ORDER)


def daily_positions(
    ledger: DataFrame, asset_values: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Return each position's quantity on every spine date since it opened, in `DAILY_ORDER`.

    Equivalent to `sort_positions(fill_positions(flows, date_spine(...)))`. The output is much larger
    than the ledger, so it is shuffled as constant-quantity spans and exploded to daily rows only in
    the final stage, whose partition count is scaled to keep each sort small.
    """
    spans = _quantity_spans(daily_flows(ledger, conventions), asset_values, conventions)
    first_day = F.unix_date("first_day")
    last_day = F.unix_date("last_day")
    chunk_starts = F.sequence(
        first_day - F.pmod(first_day, _SPAN_DAYS), last_day, F.lit(_SPAN_DAYS)
    )
    chunk_start = F.col("stretch")
    epoch_days = F.sequence(
        F.greatest(first_day, chunk_start),
        F.least(last_day, chunk_start + _SPAN_DAYS - 1),
    )
    chunks = materialize_as_parquet(spans).withColumn(
        "stretch", F.explode(chunk_starts)
    )
    num_partitions = estimate_num_partitions(chunks, per_task=_SPANS_PER_TASK)
    return (
        chunks.repartitionByRange(num_partitions, "portfolio_id", "stretch")
        .withColumn("day", F.explode(epoch_days))
        .withColumn("date", F.date_from_unix_date("day"))
        .select(*DAILY_COLUMNS)
        .sortWithinPartitions(*DAILY_ORDER)
    )


def _encode_date_bitmaps(days: DataFrame) -> DataFrame:
    """Encode each portfolio's distinct dates as bitmaps (`bits`) starting at epoch day `block`."""
    epoch_day = F.unix_date("date")
    offset = F.pmod(epoch_day, _BLOCK_DAYS)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), offset)
    by_block = days.groupBy("portfolio_id", (epoch_day - offset).alias("block"))
    return by_block.agg(F.bit_or(bit_mask).alias("bits"))


def _explode_date_bitmaps(
    bitmaps: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Decode bitmaps to one row per `date`, from epoch day `first_day` through `last_day`."""
    return (
        bitmaps.filter(first_day <= last_day)
        # With plain `explode`, Spark infers a non-empty filter that builds each array a second time.
        .withColumn("day", F.explode_outer(F.sequence(first_day, last_day)))
        .filter(F.bit_get("bits", F.col("day") - F.col("block")) == 1)
        .withColumn("date", F.date_from_unix_date("day"))
    )


def _pack_by_year(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect a daily series into one row per key and year.

    Each quantity is then compared only with dates in the years that overlap its validity interval.
    Joining it to every date for its key would be quadratic in the length of the history.
    """
    day_struct = F.struct(*[name for name in days.columns if name not in keys])
    return days.groupBy(*keys, F.year("date")).agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.collect_list(day_struct).alias("days"),
    )


def _explode_held_days(positions_by_year: DataFrame) -> DataFrame:
    """Explode the yearly arrays to the dates within each cumulative quantity's validity interval."""
    valid_from = F.col("since")
    valid_to = F.col("until")
    return (
        positions_by_year.withColumnRenamed("date", "since")
        .withColumn("until", F.least(F.date_sub("next_date", 1), "last_day"))
        .filter(F.greatest(valid_from, "first_day") <= valid_to)
        .select(*POSITION_KEY, valid_from, valid_to, F.inline("days"), "qty_cum")
        .filter(F.col("date").between(valid_from, valid_to))
        .drop("since", "until")
    )


def _quantity_spans(
    flows: DataFrame, asset_values: DataFrame, conventions: Conventions
) -> DataFrame:
    """Return spans of consecutive spine dates, `first_day` through `last_day`, of constant `qty_cum`."""
    start_date = F.lit(conventions.calendar_start)
    positions = running_position(flows)
    end_dates = valuation_date(asset_values, "end")

    on_calendar = lookup(positions, end_dates, ["portfolio_id"], "inner").select(
        *POSITION_KEY,
        "qty_cum",
        F.greatest("date", start_date).alias("first_day"),
        F.least(F.date_sub("next_date", 1), "end").alias("last_day"),
    )
    off_calendar_days = (
        flows.select(*PORTFOLIO_DAY_KEY)
        .distinct()
        .join(end_dates, "portfolio_id", "left")
        .filter(F.isnull("end") | ~F.col("date").between(start_date, F.col("end")))
        .drop("end")
    )
    off_calendar_by_year = _pack_by_year(
        off_calendar_days.repartition("portfolio_id"), ["portfolio_id"]
    )
    off_calendar = _explode_held_days(
        lookup(positions, off_calendar_by_year, ["portfolio_id"], "inner")
    ).select(
        *POSITION_KEY,
        "qty_cum",
        F.col("date").alias("first_day"),
        F.col("date").alias("last_day"),
    )
    return on_calendar.filter(F.col("first_day") <= F.col("last_day")).unionByName(
        off_calendar
    )
