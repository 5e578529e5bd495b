"""Detect portfolios whose inputs have changed since a table's last refresh.

Input rows arrive late and out of order, and settings have no timestamp, so a high-water mark cannot
identify changes. Each portfolio's inputs are hashed into a fingerprint instead. Each table commit
references the fingerprints it was built from, so the two stay consistent after an interrupted run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.operators.joins import lookup
from tallyworth.operators.series import union_by_name
from tallyworth.sinks.keyed_table import KeyedTable
from tallyworth.workspace import materialize

MAX_BROADCAST_PORTFOLIOS = 2_000_000

_PORTFOLIO_KEYS = ["portfolio_id"]


class InputChanges:
    """Tracks portfolios with rows inserted, updated or deleted in any of a table's inputs.

    `count` is the number of changed portfolios. `rules` describes the table's other dependencies;
    changing it marks every portfolio as changed.
    """

    def __init__(self, table: KeyedTable, *inputs: DataFrame, rules: str = "") -> None:
        self._table, commit = table, table.last_commit()
        self._current = materialize(fingerprints(inputs, rules))
        self.is_first_run = commit is None
        self._portfolios = self._current.select(_PORTFOLIO_KEYS)
        if commit:
            reader = table.spark.read.schema(self._current.schema)
            previous = reader.parquet(f"{table.path}/{commit.note['fingerprints']}")
            joined = self._current.join(
                previous.toDF(*_PORTFOLIO_KEYS, "applied"), _PORTFOLIO_KEYS, "full"
            )
            changed = joined.filter(~F.col("fingerprint").eqNullSafe(F.col("applied")))
            self._portfolios = materialize(changed.select(_PORTFOLIO_KEYS))
        self.count = self._portfolios.count()

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the changed portfolios, returning a DataFrame suited to repeated reads.

        A small set of portfolio IDs is broadcast and applied on each scan. A large set requires a
        shuffle, so the result is materialized to avoid repeating it.
        """
        if self.is_first_run:
            return df
        if self.count <= MAX_BROADCAST_PORTFOLIOS:
            return df.join(F.broadcast(self._portfolios), _PORTFOLIO_KEYS, "left_semi")
        return materialize(lookup(df, self._portfolios, _PORTFOLIO_KEYS, "left_semi"))

    def apply(self, df: DataFrame) -> int:
        """Replace all rows of the changed portfolios with `df` and return the table version."""
        relative_path = f"fingerprints/{uuid.uuid4().hex}"
        self._current.write.parquet(f"{self._table.path}/{relative_path}")
        return self._table.replace(
            df, cleared=self._portfolios, note={"fingerprints": relative_path}
        )


def fingerprints(inputs: tuple[DataFrame, ...], rules: str) -> DataFrame:
    """Compute an order-independent fingerprint per portfolio: row count and sum of row hashes."""

    def hash_rows(input_index: int, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_columns = [
            expr for name in df.columns for expr in (F.isnull(name), F.col(name))
        ]
        digest = F.xxhash64(F.xxhash64(F.lit(rules), F.lit(input_index)), *hash_columns)
        return df.select(*_PORTFOLIO_KEYS, digest.cast("decimal(20,0)").alias("hash"))

    fingerprint = F.struct(F.count("*").alias("rows"), F.sum("hash").alias("hashes"))
    row_hashes = union_by_name(
        *[hash_rows(input_index, df) for input_index, df in enumerate(inputs)]
    )
    return row_hashes.groupBy(*_PORTFOLIO_KEYS).agg(fingerprint.alias("fingerprint"))
