"""Cost basis and realised gain calculations.

Each day's net purchase of an asset forms a lot, and each day's net sale reduces the holding. Any
quantity sold in excess of the holding is ignored and never offset against later purchases. Trades
use the latest price as of the trade date, with no staleness limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworth.conventions import DIVIDEND, STANDARD, Conventions
from tallyworth.functions.columns import ordered_window, cumulative_window
from tallyworth.functions.dates import DAYS_PER_YEAR, tax_year
from tallyworth.functions.money import (
    as_amount,
    market_value,
    zero_if_null,
    running_total,
    total,
)
from tallyworth.operators.joins import lookup
from tallyworth.operators.ledger import is_cash, is_interest
from tallyworth.operators.prices import last_prices, with_asof_price
from tallyworth.operators.series import union_by_name
from tallyworth.schemas import ASSET_KEY, POSITION_KEY


def compute_inventory(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each net trade with its `unit_price` and running `bought`, `sold` and `qty_held`.

    A running sum floored at 0 equals the plain running sum minus its running minimum (when that is
    negative), so the holding can be computed with window functions instead of iteration.
    """
    running_window = cumulative_window(POSITION_KEY, "date")
    trades = with_asof_price(flows.filter(~is_cash() & (F.col("qty") != 0)), prices)
    oversold = F.least(F.min("net").over(running_window), F.lit(0))
    return (
        trades.withColumns(
            {
                "net": running_total("qty", running_window),
                "bought": running_total(F.greatest("qty", F.lit(0)), running_window),
            }
        )
        .withColumn("qty_held", as_amount(F.col("net") - oversold))
        .withColumn("sold", as_amount(F.col("bought") - F.col("qty_held")))
        .select(
            *POSITION_KEY, "date", "qty", "unit_price", "bought", "sold", "qty_held"
        )
    )


def compute_fifo_realised_gains(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """Match sales to lots in FIFO order and return one row per match with its realised `gain`.

    Each lot and sale ends at a cumulative quantity (`mark`): units bought for a lot, units sold for
    a sale. The units between two consecutive marks belong to the first lot and the first sale that
    end at or above the upper mark. Sorting by mark therefore finds all matches without joining
    sales to lots.
    """
    is_lot = F.col("qty") > 0
    previous_sold = zero_if_null(
        F.lag("sold").over(ordered_window(POSITION_KEY, "date"))
    )
    boundaries = (
        compute_inventory(flows, prices)
        .withColumn("draws", F.col("sold") > previous_sold)
        .filter(is_lot | F.col("draws"))
        .withColumn("mark", F.when(is_lot, F.col("bought")).otherwise(F.col("sold")))
    )
    sort_order = (F.desc("mark"), "date")
    trade = F.struct("date", "unit_price")
    fill_window = cumulative_window(POSITION_KEY, *sort_order)
    lower_bound = zero_if_null(
        F.lead("mark").over(ordered_window(POSITION_KEY, *sort_order))
    )
    matches = boundaries.select(
        *POSITION_KEY,
        F.last(F.when(is_lot, trade), ignorenulls=True).over(fill_window).alias("lot"),
        F.last(F.when(~is_lot, trade), ignorenulls=True)
        .over(fill_window)
        .alias("sale"),
        as_amount(F.col("mark") - lower_bound).alias("qty"),
    )
    return matches.filter(F.isnotnull("sale") & (F.col("qty") > 0)).select(
        *POSITION_KEY,
        F.col("sale.date").alias("sell_date"),
        F.col("lot.date").alias("buy_date"),
        "qty",
        F.datediff("sale.date", "lot.date").alias("days_held"),
        F.col("lot.unit_price").alias("buy_price"),
        F.col("sale.unit_price").alias("sell_price"),
        market_value("qty", F.col("sale.unit_price") - F.col("lot.unit_price")).alias(
            "gain"
        ),
    )


def get_open_lots(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """Return lots that are not fully sold, with their unrealised gain at the latest price."""
    position_window = ordered_window(POSITION_KEY, "date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    qty_left = as_amount(
        F.least("qty", F.col("bought") - F.max("sold").over(position_window))
    )
    lots = (
        compute_inventory(flows, prices)
        .withColumn("qty_left", qty_left)
        .filter(F.col("qty_left") > 0)
    )
    gain = market_value("qty_left", F.col("last_price") - F.col("unit_price"))
    return lookup(lots, last_prices(prices), ASSET_KEY).select(
        *POSITION_KEY,
        F.col("date").alias("buy_date"),
        F.col("qty").alias("qty_bought"),
        "qty_left",
        F.col("unit_price").alias("buy_price"),
        "last_price",
        gain.alias("unrealised_gain"),
    )


def compute_average_cost_basis(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the quantity held and its moving `average_cost` after each net trade.

    The cost is null while nothing is held, and from an unpriced purchase until the position closes.
    Each average depends on the previous one, so the trades in each continuous holding period are
    collected into an array and reduced in order. The array has at most one element per day.
    """
    opens_position = (F.col("qty") > 0) & (F.col("qty") == F.col("qty_held"))
    trade = F.struct("date", "qty", "qty_held", "unit_price")
    costs = F.aggregate(
        "trades",
        F.array().cast("array<double>"),
        lambda acc, trade: F.array_append(
            acc, _update_average_cost(F.try_element_at(acc, F.lit(-1)), trade)
        ),
    )
    return (
        compute_inventory(flows, prices)
        .withColumn(
            "spell",
            F.count_if(opens_position).over(cumulative_window(POSITION_KEY, "date")),
        )
        .groupBy(*POSITION_KEY, "spell")
        .agg(F.sort_array(F.collect_list(trade)).alias("trades"))
        .select(
            *POSITION_KEY, F.inline(F.arrays_zip("trades", costs.alias("average_cost")))
        )
        .select(
            *POSITION_KEY,
            "trades.date",
            "trades.qty",
            "trades.qty_held",
            "average_cost",
        )
    )


def summarize_tax_years(
    ledger: DataFrame, realised_gains: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Dividends, loan interest and realised gains per July-to-June year.

    Gains on lots held for more than a year are `long_gains`. No tax is computed.
    """
    is_dividend = F.col("transaction_type") == DIVIDEND
    payments = ledger.filter(
        is_cash() & (is_dividend | is_interest(conventions))
    ).select(
        "portfolio_id",
        "date",
        F.when(is_dividend, F.col("qty")).alias("dividend"),
        F.when(~is_dividend, -F.col("qty")).alias("interest"),
    )
    sales = realised_gains.select(
        "portfolio_id", F.col("sell_date").alias("date"), "days_held", "gain"
    )
    is_long_term = F.col("days_held") > DAYS_PER_YEAR
    return (
        union_by_name(payments.filter(F.isnotnull("date")), sales)
        .groupBy("portfolio_id", tax_year("date").alias("tax_year"))
        .agg(
            total("dividend").alias("dividends"),
            total("interest").alias("interest"),
            total(F.when(~is_long_term, F.col("gain"))).alias("short_gains"),
            total(F.when(is_long_term, F.col("gain"))).alias("long_gains"),
            F.count_if(F.isnotnull("days_held") & F.isnull("gain")).alias(
                "unpriced_matches"
            ),
        )
    )


def _update_average_cost(previous_cost: Column, trade: Column) -> Column:
    qty, qty_held, price = (
        trade[name].cast("double") for name in ("qty", "qty_held", "unit_price")
    )
    previous_qty_held = (trade["qty_held"] - trade["qty"]).cast("double")
    return (
        F.when(qty_held == 0, F.lit(None))
        .when(qty < 0, previous_cost)
        .when(previous_qty_held == 0, price)
        .otherwise((previous_qty_held * previous_cost + qty * price) / qty_held)
    )
