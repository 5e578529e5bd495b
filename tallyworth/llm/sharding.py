"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each (key, shard) pair is hashed to a score, and the key goes to the highest-scoring shard. Scores
are independent across shards, so adding a shard moves rows only into it, removing one moves only
its own rows, and changing a weight moves rows only to or from that shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.functions.columns import ColumnOrName, column
from tallyworth.llm.frames import add_row_numbers, hash_to_uniform

# A count of equally weighted shards numbered from 0, or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]


def shard_for_key(key: ColumnOrName, shards: ShardSpec, seed: int = 0) -> Column:
    """Return the shard for a key, chosen with probability proportional to the shard's weight.

    Keys are hashed as strings, so widening an id column moves no rows. Null is a valid key.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive."
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = hash_to_uniform(F.lit(seed), column(key).cast("string"), shard)
        return F.struct((F.log(uniform) / weight).alias("bid"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()]), score_shard
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    df: DataFrame, shards: ShardSpec, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, the zero-based row number within the shard in key order.

    Rows with duplicate keys share a shard and get consecutive slots in nondeterministic order. Null
    keys sort first. No shard has to fit in a single task. Existing columns with these names are
    overwritten. Empty input returns an empty DataFrame.
    """
    assigned = df.withColumn("shard", shard_for_key(key, shards, seed))
    return add_row_numbers(assigned, "slot", order=[key], within=["shard"])


def find_shard_moves(
    df: DataFrame,
    before: ShardSpec,
    after: ShardSpec,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows that move when resharding, with `from_shard` and `to_shard` columns."""
    columns = {
        "from_shard": shard_for_key(key, before, seed),
        "to_shard": shard_for_key(key, after, seed),
    }
    return df.withColumns(columns).filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(
    df: DataFrame, folder: str, shards: ShardSpec, key: str = "doc_id", seed: int = 0
) -> None:
    """Write a new Parquet dataset with a `shard=<n>` partition for each non-empty shard.

    Spark splits large shards across multiple tasks and files.
    """
    assigned = df.withColumn("shard", shard_for_key(key, shards, seed))
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
