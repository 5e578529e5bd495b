"""DataFrame helpers shared by the operators. All use built-in expressions and handle data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworth.functions.columns import ColumnOrName
from tallyworth.workspace import materialize, materialize_with_row_ids

# Maximum number of rows to broadcast: tens of megabytes, assuming a few numeric columns.
BROADCAST_ROWS = 200_000

# Keys with at most this many rows cannot skew a shuffle.
HOT_KEY_THRESHOLD = 200

# Bloom filter sizing: maximum block count, 64-bit words per block (16 MB in total), and target keys
# per block. The false positive rate stays below 1% while blocks are within that target.
BLOOM_BLOCKS = 250_000
_BLOOM_WORDS = 8
_KEYS_PER_BLOCK = 40

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {col.lower() for col in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def hash_to_uniform(*values: ColumnOrName) -> Column:
    """Hash the values to a deterministic, uniformly distributed number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / float(1 << 52)


def join_lookup(rows: DataFrame, key: Column, table: DataFrame, name: str) -> DataFrame:
    """Left join `table` on `key`, adding the matching row as struct `name` (null if unmatched).

    `table` must be materialized and unique on its `key` column. Its `n_rows` column holds the
    number of input rows with that key. If the table's row count is small enough, it is broadcast
    and `rows` is not shuffled. Wrap the key in a struct for a null-safe join.
    """
    if table.count() > BROADCAST_ROWS:
        return _attach_large(rows, key, table, name)
    return _broadcast_join_lookup(rows, key, table, name)


def join_sparse_lookup(
    rows: DataFrame, key: Column, table: DataFrame, name: str
) -> DataFrame:
    """Join like `join_lookup`, optimised for wide rows, such as full texts, with few matches.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only rows that pass it are shuffled. The filter's size is capped: beyond ten million keys the
    false positive rate rises, which slows the join but does not affect the result.
    """
    num_keys = table.count()
    if num_keys <= BROADCAST_ROWS:
        return _broadcast_join_lookup(rows, key, table, name)
    num_blocks = min(math.ceil(num_keys / _KEYS_PER_BLOCK), BLOOM_BLOCKS)
    flagged_df = _screen(rows, key, table, num_blocks, name)
    joined_df = _attach_large(
        flagged_df.filter(F.col(name)).drop(name), key, table, name
    )
    null_struct = F.lit(None).cast(joined_df.schema[name].dataType)
    return joined_df.union(
        flagged_df.filter(~F.col(name)).withColumn(name, null_struct)
    )


def _screen(
    rows: DataFrame, key: Column, table: DataFrame, num_blocks: int, name: str
) -> DataFrame:
    """Add boolean column `name`, which is false only if the key is definitely not in `table`.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets one bit in every
    word of a single block.
    """

    def get_block_and_masks(value: Column) -> tuple[Column, list[Column]]:
        key_hash = F.xxhash64(value.cast(table.schema.toNullable()["key"].dataType))
        shifts = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BLOOM_WORDS)
        )
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        ]
        return F.pmod(F.xxhash64(key_hash), num_blocks), masks

    block, masks = get_block_and_masks(F.col("key"))
    bloom_df = table.groupBy(block.alias("key")).agg(
        F.array(*map(F.bit_or, masks)).alias("words")
    )
    block, masks = get_block_and_masks(key)
    bit_checks = [
        F.col(name)["words"][i].bitwiseAND(mask) != 0 for i, mask in enumerate(masks)
    ]
    return _broadcast_join_lookup(rows, block, bloom_df, name).withColumn(
        name, F.isnotnull(name) & F.least(*bit_checks)
    )


def _broadcast_join_lookup(
    rows: DataFrame, key: Column, table: DataFrame, name: str
) -> DataFrame:
    on = unique_column_name(rows, f"{name}_key")
    return (
        rows.withColumn(on, key)
        .join(F.broadcast(_pack_as_struct(table, on, name)), on, "left")
        .drop(on)
    )


def _attach_large(
    rows: DataFrame, key: Column, table: DataFrame, name: str
) -> DataFrame:
    """Implement `join_lookup` as a skew-aware shuffle join, for a table of any size.

    Only the hottest keys are broadcast. Their rows are salted in the shuffle join that handles the
    remaining keys, so no single task receives all the rows of a hot key.
    """
    on, hot_match_col, salt_col = (
        unique_column_name(rows, f"{name}_{suffix}")
        for suffix in ("key", "busy", "salt")
    )
    hot_keys_df = table.filter(F.col("n_rows") > HOT_KEY_THRESHOLD).orderBy(
        F.desc("n_rows"), "key"
    )
    # Always 0. The optimiser would remove a literal 0 from the join keys.
    zero_salt = (F.col(name)["n_rows"] < 0).cast("int")
    return (
        rows.withColumn(on, key)
        .join(
            F.broadcast(
                _pack_as_struct(hot_keys_df.limit(BROADCAST_ROWS), on, hot_match_col)
            ),
            on,
            "left",
        )
        .withColumn(
            salt_col,
            F.when(F.isnull(hot_match_col), 0).otherwise(F.spark_partition_id() + 1),
        )
        .join(
            _pack_as_struct(table, on, name).withColumn(salt_col, zero_salt),
            [on, salt_col],
            "left",
        )
        .withColumn(name, F.coalesce(hot_match_col, name))
        .drop(on, hot_match_col, salt_col)
    )


def _pack_as_struct(table: DataFrame, on: str, name: str) -> DataFrame:
    value_cols = [col for col in table.columns if col != "key"]
    return table.select(F.col("key").alias(on), F.struct(*value_cols).alias(name))


def add_row_numbers(
    rows: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `name`, a zero-based row number by `order` within each group, for groups of any size.

    Rows are range-partitioned evenly and sorted, with a tiebreaker so that tied rows can be split
    across partitions. Only the row counts of each group's segments go through a window, and there
    are at most as many segments as groups plus partitions.
    """
    tiebreaker_col, row_id_col, segment_col = (
        unique_column_name(rows, f"_{suffix}") for suffix in ("tie", "place", "run")
    )
    sort_cols = [*within, *order, tiebreaker_col]
    partitioned_df = materialize_with_row_ids(rows, tiebreaker_col).repartitionByRange(
        *sort_cols
    )
    sorted_df = materialize_with_row_ids(
        partitioned_df.sortWithinPartitions(*sort_cols).drop(tiebreaker_col), row_id_col
    )

    partition_id = F.shiftright(row_id_col, _ROW_BITS)
    segment_key = F.struct(
        F.struct(*within).alias("group"), partition_id.alias("partition")
    )
    segments_df = sorted_df.groupBy(segment_key.alias("key")).agg(
        F.count("*").alias("n_rows"), F.min(row_id_col).alias("first")
    )
    cumulative_count = F.sum("n_rows").over(
        Window.partitionBy("key.group").orderBy("first")
    )
    offsets_df = materialize(
        segments_df.withColumn(
            "shift", cumulative_count - F.col("n_rows") - F.col("first")
        )
    )
    joined_df = join_lookup(sorted_df, segment_key, offsets_df, segment_col)
    return joined_df.withColumn(
        name, F.col(row_id_col) + F.col(segment_col)["shift"]
    ).drop(row_id_col, segment_col)
