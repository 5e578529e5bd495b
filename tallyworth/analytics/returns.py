"""Investment performance metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions.columns import ordered_window, cumulative_window
from tallyworth.functions.dates import DAYS_PER_YEAR
from tallyworth.functions.measures import compound_value
from tallyworth.functions.money import sum_or_null, running_total, total
from tallyworth.operators.bundles import aggregate_entries, entry_group_value
from tallyworth.operators.joins import asof_join, asof_lookup, lookup
from tallyworth.operators.ledger import drop_incomplete, is_cash, filter_movements
from tallyworth.operators.prices import accepted_prices, valuation_date
from tallyworth.operators.quotes import listings
from tallyworth.operators.series import days_since_start, union_by_name, to_date
from tallyworth.schemas import ASSET_KEY, LISTING_KEY, PORTFOLIO_DAY_KEY, POSITION_KEY
from tallyworth.sources.feeds import FX, US
from tallyworth.workspace import materialize

# Search bounds for the money-weighted return, as annual growth factors, and the number of
# bisection iterations needed to narrow that interval to double precision.
MIN_GROWTH = 0.01
MAX_GROWTH = 100.0
_BISECTION_ITERATIONS = 56

_CLASS_KEYS = ("portfolio_id", "account_class")


def compute_time_weighted_return(valued_positions: DataFrame) -> DataFrame:
    """Compute a base-100 price return index per account class, unaffected by deposits or trades.

    A period spans two consecutive valuation dates of the class. Its growth uses the quantities held
    at the start of the period and covers only positions priced on both dates.
    """
    previous = F.lag(F.struct("date", "qty_cum", "unit_price")).over(
        ordered_window(POSITION_KEY, "date")
    )
    opening_qty = F.when(
        F.col("before.qty_cum") > 0, F.col("before.qty_cum").cast("double")
    )
    intervals = (
        valued_positions.filter(~is_cash() & (F.col("unit_price") > 0))
        .withColumn("before", previous)
        .groupBy(*_CLASS_KEYS, "date", F.col("before.date").alias("since"))
        .agg(
            F.count(opening_qty).alias("positions"),
            F.try_divide(
                F.sum(opening_qty * F.col("unit_price")),
                F.sum(opening_qty * F.col("before.unit_price")),
            ).alias("growth"),
        )
    )
    # Only the shortest interval ending on a date can start on the class's previous valuation date.
    shortest_intervals = (
        intervals.repartition(*_CLASS_KEYS)
        .groupBy(*_CLASS_KEYS, "date")
        .agg(F.max(F.struct("since", "positions", "growth")).alias("shortest"))
    )
    spans_period = F.col("shortest.since") == F.lag("date").over(
        ordered_window(_CLASS_KEYS, "date")
    )
    period = F.when(spans_period, F.col("shortest"))
    growth_index = 100 * F.product("period_growth").over(
        cumulative_window(_CLASS_KEYS, "date")
    )
    return shortest_intervals.select(
        *_CLASS_KEYS,
        "date",
        F.coalesce(period["positions"], F.lit(0)).alias("positions"),
        F.coalesce(period["growth"], F.lit(1.0)).alias("period_growth"),
    ).withColumn("growth_index", growth_index)


def compute_money_weighted_return(
    ledger: DataFrame, asset_values: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Compute each portfolio's internal rate of return from its trades and current asset value.

    `annual_growth` is a factor, so 1.07 means 7% a year. It is found by bisection, and is null
    unless the residual changes sign between `MIN_GROWTH` and `MAX_GROWTH`. Cash flows are netted per
    day first, so the solver runs over an array of at most one flow per day, with no further shuffle.
    """
    latest_first_window = cumulative_window(ASSET_KEY, F.desc("date"))
    prices = accepted_prices(asset_values)
    prices = prices.withColumn(
        "last_price", F.first("unit_price").over(latest_first_window)
    )
    trades = aggregate_entries(filter_movements(ledger, conventions).filter(~is_cash()))
    cash_flow = F.struct(
        (F.datediff("end_date", "date") / DAYS_PER_YEAR).alias("years"),
        F.col("flow").cast("double").alias("amount"),
    )
    portfolios = (
        asof_lookup(trades, prices, ASSET_KEY)
        .filter(F.isnotnull("unit_price"))
        .groupBy(*PORTFOLIO_DAY_KEY)
        .agg(
            total(entry_group_value("unit_price")).alias("flow"),
            total(entry_group_value("last_price")).alias("worth"),
        )
        .join(valuation_date(asset_values, "end_date"), "portfolio_id")
        .filter(F.col("date") < F.col("end_date"))
        .groupBy("portfolio_id", "end_date")
        .agg(
            total("flow").alias("net_invested"),
            total("worth").alias("end_value"),
            F.sort_array(F.collect_list(cash_flow)).alias("flows"),
        )
    )
    growth = _solve_growth(F.col("flows"), F.col("end_value").cast("double"))
    return portfolios.withColumn("annual_growth", growth).drop("flows")


def compute_deposit_growth_targets(
    trades: DataFrame, asset_values: DataFrame, percents: Sequence[int] = (5, 10)
) -> DataFrame:
    """Compound valued trades, individual or aggregated, to each price date at the given rates.

    Every deposit is discounted to the first deposit date and the running sum is then compounded
    forward, which avoids a range join between deposits and price dates.
    """
    deposits = drop_incomplete(trades.select(*PORTFOLIO_DAY_KEY, "injection"))
    price_dates = drop_incomplete(
        asset_values.select(*PORTFOLIO_DAY_KEY, F.lit(True).alias("priced"))
    )
    daily_deposits = (
        union_by_name(deposits, price_dates)
        .groupBy(*PORTFOLIO_DAY_KEY)
        .agg(
            sum_or_null("injection").alias("deposit"),
            F.bool_or("priced").alias("priced"),
        )
        .withColumn("started", F.count("deposit").over(to_date()) > 0)
        .filter("started")
        .withColumn("days", days_since_start())
    )

    def compute_target(rate: float) -> Column:
        discounted = compound_value(F.col("deposit"), rate, -F.col("days"))
        return compound_value(F.sum(discounted).over(to_date()), rate, F.col("days"))

    metrics = {"deposited": running_total("deposit", to_date())}
    metrics |= {
        f"target_{percent}": compute_target(percent / 100) for percent in percents
    }
    return (
        daily_deposits.withColumns(metrics)
        .filter("priced")
        .select(*PORTFOLIO_DAY_KEY, *metrics)
    )


def compute_currency_attribution(
    month_end_assets: DataFrame,
    asset_info: DataFrame,
    closes: DataFrame,
    conventions: Conventions = STANDARD,
) -> DataFrame:
    """Split next month's gain on foreign shares into a `price_effect` and a `currency_effect`.

    Uses the month-end quantity and ignores trades during the following month. `closes` is read
    several times, so it should be a materialized table.
    """
    foreign_listings = listings(asset_info).filter(F.col("feed") == US)
    holdings = materialize(
        lookup(month_end_assets, foreign_listings, ASSET_KEY, "inner").select(
            *POSITION_KEY,
            *LISTING_KEY,
            F.col("month_end").alias("from_date"),
            F.col("qty_cum").alias("qty"),
        )
    )
    fx_listing = {"feed": F.lit(FX), "code": F.lit(conventions.currency_pair)}
    prices = _get_month_boundary_closes(holdings, closes, "price")
    # Small enough to broadcast: one row per calendar month.
    rates = F.broadcast(
        _get_month_boundary_closes(
            holdings.withColumns(fx_listing), closes, "rate"
        ).drop(*LISTING_KEY)
    )

    qty = F.col("qty").cast("double")
    price_increase = F.col("price.after") - F.col("price.before")
    rate_decrease = F.col("rate.before") - F.col("rate.after")
    rate_sensitivity = (
        qty * F.col("price.after") / F.col("rate.before") / F.col("rate.after")
    )
    return (
        lookup(holdings, prices, [*LISTING_KEY, "from_date"], "inner")
        .join(rates, "from_date")
        .select(
            *POSITION_KEY,
            "from_date",
            _next_month_end("from_date").alias("to_date"),
            "code",
            "qty",
            (qty * price_increase / F.col("rate.before")).alias("price_effect"),
            (rate_sensitivity * rate_decrease).alias("currency_effect"),
        )
    )


def _next_month_end(date_col: str) -> Column:
    return F.last_day(F.date_add(date_col, 1))


def _get_month_boundary_closes(
    holdings: DataFrame, closes: DataFrame, output_col: str
) -> DataFrame:
    """Return each listing's close as of `from_date` (`before`) and the next month end (`after`)."""
    boundary_date = F.explode(F.array("from_date", _next_month_end("from_date")))
    listing_dates = (
        holdings.select(*LISTING_KEY, "from_date")
        .distinct()
        .withColumn("close_date", boundary_date)
    )
    close_prices = closes.select(*LISTING_KEY, "close_date", "close_price")
    boundary_closes = F.struct(
        F.min_by("close_price", "close_date").alias("before"),
        F.max_by("close_price", "close_date").alias("after"),
    )
    return (
        asof_join(listing_dates, close_prices, LISTING_KEY, on="close_date")
        .groupBy(*LISTING_KEY, "from_date")
        .agg(boundary_closes.alias(output_col))
        .filter(F.isnotnull(f"{output_col}.before"))
    )


def _solve_growth(flows: Column, end_value: Column) -> Column:
    def residual_sign(growth: Column) -> Column:
        future_value = F.aggregate(
            flows,
            F.lit(0.0),
            lambda acc, flow: acc + flow["amount"] * growth ** flow["years"],
        )
        return F.signum(future_value - end_value)

    def bisect(state: Column, _: Column) -> Column:
        step = state["step"] / 2
        midpoint = state["middle"] + residual_sign(state["middle"]) * step
        return F.struct(midpoint.alias("middle"), step.alias("step"))

    lower_bound_sign = residual_sign(F.lit(MIN_GROWTH))
    # Sign the step so the midpoint moves up when its residual has the same sign as the lower bound's.
    initial_state = F.struct(
        F.lit((MIN_GROWTH + MAX_GROWTH) / 2).alias("middle"),
        (lower_bound_sign * (MAX_GROWTH - MIN_GROWTH) / 2).alias("step"),
    )
    root = F.aggregate(
        F.array_repeat(F.lit(0), _BISECTION_ITERATIONS), initial_state, bisect
    )["middle"]
    return F.when(lower_bound_sign * residual_sign(F.lit(MAX_GROWTH)) < 0, root)
