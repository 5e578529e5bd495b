"""Monthly statements that attribute each asset's change in value to trades and market movement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.functions import dates
from tallyworth.functions.columns import ordered_window, cumulative_window
from tallyworth.functions.money import as_amount, market_value, running_total, total
from tallyworth.operators.bundles import aggregate_entries, entry_group_value
from tallyworth.operators.joins import asof_lookup, lookup
from tallyworth.operators.ledger import filter_movements, split_units_cash
from tallyworth.operators.prices import accepted_prices, valuation_date, with_asof_price
from tallyworth.schemas import ASSET_KEY, POSITION_KEY


def monthly_statements(
    ledger: DataFrame, asset_values: DataFrame, conventions: Conventions = STANDARD
) -> DataFrame:
    """Return one row per asset position and closed month in which it was held or had a movement.

    `market_gain` is `closing_value - opening_value - bought + sold`. Trades and balances are valued
    at the latest price as of their own date. An amount is null if a price is missing or the value
    overflows, and `reason` records the cause.
    """
    units, _ = split_units_cash(ledger)
    prices = accepted_prices(asset_values)
    position_window = ordered_window(POSITION_KEY, "month")
    monthly_trades = _aggregate_monthly_trades(
        filter_movements(units, conventions), prices
    ).withColumns(
        {
            "closing_qty": running_total(
                "qty", cumulative_window(POSITION_KEY, "month")
            ),
            "next_month": F.lead("month").over(position_window),
        }
    )
    zero = as_amount(F.lit(0))
    is_open = F.col("closing_qty") != 0
    end_month = F.when(is_open, F.col("next_month") - 1).otherwise(F.col("month"))
    months = dates.inclusive_range(
        "month", F.least(end_month, dates.last_closed_month("valued_on"))
    )
    position_months = (
        lookup(
            monthly_trades,
            valuation_date(asset_values, "valued_on"),
            ["portfolio_id"],
            "inner",
        )
        .select(
            *POSITION_KEY,
            "closing_qty",
            "trades",
            F.posexplode(months).alias("age", "month"),
        )
        .withColumn("date", dates.month_end("month"))
    )

    def get_trade_field(name: str, default: Column) -> Column:
        return F.when(F.col("age") == 0, F.col("trades")[name]).otherwise(default)

    closing_value = F.when(
        is_open, market_value("closing_qty", "unit_price")
    ).otherwise(zero)
    closing_balances = with_asof_price(position_months, prices).withColumns(
        {"closing_value": closing_value, "unpriced": is_open & F.isnull("unit_price")}
    )
    # Lagging across a gap in months is safe: the position was closed, so the previous row ends at 0.
    statements = closing_balances.withColumns(
        {
            "opening_qty": F.lag("closing_qty", default=0).over(position_window),
            "opening_value": F.lag("closing_value", default=0).over(position_window),
            "bought": get_trade_field("bought", zero),
            "sold": get_trade_field("sold", zero),
            "lacks_price": F.col("unpriced")
            | F.lag("unpriced", default=False).over(position_window)
            | get_trade_field("unpriced", F.lit(False)),
        }
    )
    value_change = F.col("closing_value") - F.col("opening_value")
    gain = as_amount(value_change - F.col("bought") + F.col("sold"))
    reason = F.when(F.col("lacks_price"), "missing_price").when(
        gain.isNull(), "overflow"
    )
    return statements.select(
        *POSITION_KEY,
        F.col("date").alias("month_end"),
        *("opening_qty", "closing_qty", "opening_value", "bought", "sold"),
        gain.alias("market_gain"),
        "closing_value",
        reason.alias("reason"),
    )


def _aggregate_monthly_trades(movements: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate movements by position and `month` into net `qty` and a `trades` struct of values."""
    entry_groups = aggregate_entries(movements, "account_class", "unit_type")
    valued_groups = asof_lookup(entry_groups, prices, ASSET_KEY).withColumn(
        "worth", entry_group_value("unit_price")
    )

    def sum_trade_value(sign: int) -> Column:
        matches_sign = F.col("sign") == sign
        is_complete = F.count_if(matches_sign & F.isnull("worth")) == 0
        return F.when(is_complete, total(F.when(matches_sign, F.col("worth") * sign)))

    has_missing_price = F.count_if((F.col("sign") != 0) & F.isnull("unit_price")) > 0
    trades = F.struct(
        sum_trade_value(1).alias("bought"),
        sum_trade_value(-1).alias("sold"),
        has_missing_price.alias("unpriced"),
    )
    by_month = valued_groups.groupBy(
        *POSITION_KEY, dates.month_index("date").alias("month")
    )
    return by_month.agg(total("qty").alias("qty"), trades.alias("trades"))
