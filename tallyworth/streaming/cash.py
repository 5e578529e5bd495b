"""Streaming jobs for weekly cash flows and bank balances."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworth.functions.columns import ordered_window
from tallyworth.functions.dates import utc_day
from tallyworth.functions.money import as_amount, total
from tallyworth.operators.ledger import drop_incomplete, is_cash
from tallyworth.operators.series import union_by_name
from tallyworth.schemas import ASSET_KEY, TABLE_SCHEMAS
from tallyworth.sinks.keyed_table import KeyedTable
from tallyworth.sources.tables import StreamingTables
from tallyworth.streaming.base import StreamJob, upsert_changes

# An entry is late if `entered_at` is more than this many days after its `date`.
GRACE_DAYS = 7


class WeeklyCashFlows(StreamJob):
    """Aggregate ledger cash inflows and outflows by week (Monday to Sunday).

    Late entries are counted but excluded from the sums. Lateness is based on the entry's `date` and
    `entered_at`, not on processing time.
    """

    @cached_property
    def weeks(self) -> KeyedTable:
        """One row per portfolio and week."""
        schema = (
            "portfolio_id BIGINT, week_start DATE, entries BIGINT, late_entries BIGINT, "
            "cash_in DECIMAL(28,8), cash_out DECIMAL(28,8)"
        )
        return self._table("weeks", schema, ["portfolio_id", "week_start"])

    @cached_property
    def late_entries(self) -> KeyedTable:
        """Late entries, retained for review."""
        return self._table(
            "late_entries", TABLE_SCHEMAS["ledger_entries"], ["entry_id"]
        )

    def result(self) -> DataFrame:
        return self.weeks.read()

    def _writers(self, inputs: StreamingTables) -> dict[str, DataStreamWriter]:
        cash_entries = inputs.ledger_entries.filter(is_cash() & F.isnotnull("date"))
        is_late = F.datediff(utc_day("entered_at"), "date") > GRACE_DAYS
        qty = F.col("qty")
        weekly_totals = cash_entries.groupBy(
            "portfolio_id", F.trunc("date", "week").alias("week_start")
        ).agg(
            F.count_if(~is_late).alias("entries"),
            F.count_if(is_late).alias("late_entries"),
            total(F.when(~is_late & (qty > 0), qty)).alias("cash_in"),
            total(F.when(~is_late & (qty < 0), -qty)).alias("cash_out"),
        )
        return {
            "weeks": upsert_changes(weekly_totals, self.weeks),
            "late_entries": cash_entries.filter(is_late).writeStream.foreachBatch(
                self.late_entries.append
            ),
        }


class BankBalances(StreamJob):
    """Track each bank account's latest balance and its change from the previous balance.

    Rows are deduplicated by account and date, treating the latest `entered_at` as the correction.
    """

    @cached_property
    def accounts(self) -> KeyedTable:
        """One row per account. Both `entered_at` values are kept to resolve later corrections."""
        schema = (
            "portfolio_id BIGINT, name STRING, date DATE, amount DECIMAL(20,8), "
            "entered_at TIMESTAMP, "
            "previous STRUCT<date DATE, amount DECIMAL(20,8), entered_at TIMESTAMP>"
        )
        return self._table("accounts", schema, ASSET_KEY)

    def result(self) -> DataFrame:
        return self.accounts.read().select(
            *ASSET_KEY,
            "date",
            "amount",
            F.col("previous.date").alias("previous_date"),
            as_amount(F.col("amount") - F.col("previous.amount")).alias("change"),
        )

    def _writers(self, inputs: StreamingTables) -> dict[str, DataStreamWriter]:
        balances = drop_incomplete(inputs.cash_accounts, ["date", "name", "amount"])
        return {"accounts": balances.writeStream.foreachBatch(self._apply)}

    def _apply(self, balances: DataFrame, batch_id: int) -> None:
        """Merge a batch of balances, keeping only the latest two dates per account.

        Older dates are safe to discard because they can never become one of the latest two again.
        """
        record = F.struct("date", "amount", "entered_at")
        existing_balances = self.accounts.read_keys(
            balances, up_to=batch_id - 1
        ).select(*ASSET_KEY, F.inline(F.array_compact(F.array(record, "previous"))))
        date_desc_window = ordered_window(ASSET_KEY, F.desc("date"))
        accounts = (
            union_by_name(existing_balances, balances)
            .groupBy(*ASSET_KEY, "date")
            .agg(F.max(F.struct("entered_at", "amount")).alias("final"))
            .select(*ASSET_KEY, "date", "final.*")
            .withColumns(
                {
                    "age": F.row_number().over(date_desc_window),
                    "previous": F.lead(record).over(date_desc_window),
                }
            )
            .filter(F.col("age") == 1)
        )
        self.accounts.replace(accounts, version=batch_id)
