"""Exact co-occurrence counts: the number of groups that contain each pair of items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.operators.joins import TILE_SIZE, lookup
from tallyworth.workspace import get_shuffle_partitions


def count_co_occurrences(
    members: DataFrame, min_groups: int = 1, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return `(item_a, item_b, groups)` for item pairs that share at least `min_groups` groups.

    `members` holds distinct `(group, item)` rows and is scanned several times. `item_a < item_b`.

    A qualifying pair must occur outside the `min_groups - 1` largest groups, so those are never
    exploded into pairs: they only add to the counts of pairs found elsewhere. Every other group is
    split into tiles of about `tile_side` by `tile_side` items, which are distributed across the
    cluster. Pairs are partially aggregated in the task that generates them.
    """
    sizes = (
        members.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    if min_groups == 1:
        return _count_in_tiles(members, sizes, tile_side)

    largest_groups = F.broadcast(
        sizes.orderBy(F.desc("size"), "group").limit(min_groups - 1).select("group")
    )
    pairs = _count_in_tiles(
        members, sizes.join(largest_groups, "group", "left_anti"), tile_side
    )
    large_groups_by_item = (
        members.join(largest_groups, "group", "left_semi")
        .groupBy("item")
        .agg(F.collect_list("group"))
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            large_groups_by_item.toDF(f"item_{side}", f"large_{side}"),
            [f"item_{side}"],
        )
    n_shared_large = F.coalesce(
        F.array_size(F.array_intersect("large_a", "large_b")), F.lit(0)
    )
    counts = pairs.select(
        "item_a", "item_b", (F.col("groups") + n_shared_large).alias("groups")
    )
    return counts.filter(F.col("groups") >= min_groups)


def _count_in_tiles(members: DataFrame, sizes: DataFrame, tile_side: int) -> DataFrame:
    """Hash items into bands and count pairs by tile: two bands of a group, or one with itself."""
    n_bands = F.ceil(F.col("size") / tile_side)
    banded = lookup(members, sizes, ["group"], "inner").select(
        "group",
        "item",
        F.pmod(F.xxhash64("item"), n_bands).alias("band"),
        F.explode(F.sequence(F.lit(0), n_bands - 1)).alias("other_band"),
    )
    tiles = (
        banded.withColumns(
            {
                "row": F.least("band", "other_band"),
                "column": F.greatest("band", "other_band"),
            }
        )
        .repartition(get_shuffle_partitions(members), "group", "row", "column")
        .groupBy("group", "row", "column")
        .agg(
            F.collect_list(F.when(F.col("band") == F.col("row"), F.col("item"))).alias(
                "down"
            ),
            F.collect_list(
                F.when(F.col("band") == F.col("column"), F.col("item"))
            ).alias("across"),
        )
    )
    return (
        tiles.withColumn("one", F.explode("down"))
        .withColumn("other", F.explode("across"))
        .filter((F.col("row") != F.col("column")) | (F.col("one") < F.col("other")))
        .withColumns(
            {"item_a": F.least("one", "other"), "item_b": F.greatest("one", "other")}
        )
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("groups"))
    )
