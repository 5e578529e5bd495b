"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over signatures of 8-bit symbols.

Signatures that differ in fewer than `chunks * (errors + 1)` symbols must, by the pigeonhole
principle, differ in at most `errors` symbols of some chunk. Each chunk is therefore indexed once
for every combination of `errors` positions, with those positions masked out, so any two such
signatures share a bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworth.llm.batches import from_binary
from tallyworth.llm.frames import BROADCAST_ROWS
from tallyworth.llm.tiles import BLOCK_NODES, complete_groups
from tallyworth.operators.components import component_roots
from tallyworth.workspace import materialize

# A bucket ID stores the chunk in its low six bytes and the index ID in the remaining bytes.
MAX_CHUNK_LENGTH = 6

# Sample one in this many signatures up front to detect hot buckets.
SCOUT_EVERY = 64

# Buckets with more members than this are merged for the search if their pivots are connected.
SMALL_BUCKET = 32


@dataclass(frozen=True)
class MultiIndex:
    """Configuration for how signatures are chunked and how many symbols may differ per chunk."""

    chunks: int = 24
    chunk_symbols: int = 6
    errors: int = 1

    def __post_init__(self) -> None:
        if not (
            0 <= self.errors < self.chunk_symbols <= MAX_CHUNK_LENGTH
            and 0 < self.chunks <= 1000
        ):
            raise ValueError(f"{self} is not a possible way to cut a signature.")

    @property
    def symbols(self) -> int:
        """The length of a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.errors + 1) - 1


def build_bucket_entries(signatures_df: DataFrame, index: MultiIndex) -> DataFrame:
    """Return `(node, bucket)` for each signature, chunk and combination of masked positions."""
    chunk_size = index.chunk_symbols
    masks = [
        sum(0xFF << 8 * position for position in unmasked_positions)
        for unmasked_positions in combinations(
            range(chunk_size), chunk_size - index.errors
        )
    ]
    chunk = F.substring("signature", F.col("chunk") * chunk_size + 1, chunk_size)
    exploded_df = signatures_df.withColumn(
        "chunk", F.explode(F.lit(list(range(index.chunks))))
    )
    chunks_df = exploded_df.withColumn(
        "value", F.conv(F.hex(chunk), 16, 10).cast("long")
    )
    variants_df = chunks_df.select(
        "*", F.posexplode(F.lit(masks)).alias("variant", "mask")
    )
    index_id = (F.col("chunk") * len(masks) + F.col("variant")).cast("long")
    bucket_id = F.shiftleft(index_id, 8 * MAX_CHUNK_LENGTH) + F.col("value").bitwiseAND(
        F.col("mask")
    )
    return variants_df.select("node", bucket_id.alias("bucket"))


def find_hamming_components(signatures_df: DataFrame, index: MultiIndex) -> DataFrame:
    """Return `(node, root)` for the connected components formed by pairs within `index.radius`.

    `signatures_df` must be materialized, with a non-negative `node` and a binary `signature`. Each
    bucket's members are first compared with a single pivot member, in linear time. Only members
    still in different components are then compared pairwise. Bucket sizes are not capped.
    """
    members_df = materialize(_find_shared_buckets(signatures_df, index))
    roots_df = component_roots(
        _filter_by_pivot_distance(members_df, signatures_df, index.radius),
        "node",
        "pivot",
    )

    # Heavy duplication produces many large buckets with mostly the same nodes, so merge them.
    pivots_df = roots_df.withColumnRenamed("node", "pivot")
    candidates_df = members_df.filter(F.col("n_rows") > 2).join(
        pivots_df, "pivot", "left"
    )
    merged_group_id = F.when(
        F.col("n_rows") > SMALL_BUCKET, -1 - F.coalesce("root", "pivot")
    )
    groups_df = candidates_df.select(
        F.coalesce(merged_group_id, "bucket").alias("group"), "node"
    ).distinct()
    weighted_df = materialize(groups_df).withColumn("load", F.lit(1 / BLOCK_NODES))

    def build_matcher(payloads: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        symbols = _to_symbol_matrix(payloads)
        return (
            lambda query_idx, candidate_indices: (
                symbols[candidate_indices] != symbols[query_idx]
            ).sum(axis=1)
            <= index.radius
        )

    payloads_df = signatures_df.select("node", F.col("signature").alias("payload"))
    return complete_groups(weighted_df, roots_df, payloads_df, build_matcher)


def _find_shared_buckets(signatures_df: DataFrame, index: MultiIndex) -> DataFrame:
    """Return the entries of buckets with multiple members, with the bucket's `pivot` and `n_rows`.

    A hot bucket is never shuffled to a single task. Its pivot and estimated size come from a
    sample, and its entries are salted. Which buckets are treated as hot only affects load
    balancing, never the final components.
    """
    sample_df = signatures_df.filter(F.pmod(F.xxhash64("node"), SCOUT_EVERY) == 0)
    sample_stats_df = (
        build_bucket_entries(sample_df, index)
        .groupBy("bucket")
        .agg(F.count("*").alias("scouts"), F.min("node").alias("first_scout"))
    )
    hot_buckets_df = sample_stats_df.filter(F.col("scouts") > 2).orderBy(
        F.desc("scouts"), "bucket"
    )
    entries_df = build_bucket_entries(signatures_df, index).join(
        F.broadcast(hot_buckets_df.limit(BROADCAST_ROWS)), "bucket", "left"
    )
    bucket_window = Window.partitionBy(
        "bucket", F.when(F.isnotnull("scouts"), F.col("node"))
    )
    members_df = entries_df.select(
        "bucket",
        "node",
        F.coalesce("first_scout", F.min("node").over(bucket_window)).alias("pivot"),
        F.coalesce(
            F.col("scouts") * SCOUT_EVERY, F.count("*").over(bucket_window)
        ).alias("n_rows"),
    )
    return members_df.filter(F.col("n_rows") > 1)


def _filter_by_pivot_distance(
    members_df: DataFrame, signatures_df: DataFrame, radius: int
) -> DataFrame:
    def is_within_radius(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (_to_symbol_matrix(left) != _to_symbol_matrix(right)).sum(axis=1) <= radius
        )

    pairs_df = (
        members_df.filter(F.col("node") != F.col("pivot"))
        .select("node", "pivot")
        .distinct()
    )
    for join_key in ("pivot", "node"):
        lookup_df = signatures_df.select(
            F.col("node").alias(join_key), F.col("signature").alias(f"of_{join_key}")
        )
        pairs_df = pairs_df.join(lookup_df, join_key)
    return pairs_df.filter(
        F.arrow_udf(is_within_radius, "boolean")("of_node", "of_pivot")
    )


def _to_symbol_matrix(signatures: pa.Array) -> np.ndarray:
    return from_binary(signatures).values.reshape(len(signatures), -1)
