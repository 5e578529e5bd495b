"""Connected components within groups, without collecting a whole group or enumerating its pairs.

Each group is split into blocks of bounded load, and a task processes one tile (one or two blocks)
at a time. It compares only members not yet known to be connected, and returns a spanning forest.

`members` has the columns `group`, `node` and `load`, the fraction of a block the node occupies.
`payloads` has `node` and `payload`, the bytes to compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.llm.frames import join_lookup
from tallyworth.operators.components import component_roots
from tallyworth.workspace import materialize, get_shuffle_partitions

# Maximum nodes per block. This is approximate, because hashing distributes nodes unevenly.
BLOCK_NODES = 256

# Above this many blocks, prefiltering a group is cheaper than the worst-case cost of its tiles.
SCREEN_BLOCKS = 16

# Takes a tile's payloads and returns a predicate for which of `others` a member is linked to.
Comparison = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def connected_components_by_group(
    members: DataFrame, compare: Comparison, prefilter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `(node, root)` for the components formed by all edges within each group.

    Each node must belong to one group only, and `members` must be materialized with `payload`.
    Large groups are first hashed into blocks with two different salts. This takes linear time and
    connects most of a group of duplicates, leaving little work for `complete_groups`. Before that
    final step, members of very large groups are passed to `prefilter` with their component `label`.
    It returns the nodes that may still have an edge to another label.
    """
    group_stats = members.groupBy(F.col("group").alias("key")).agg(
        F.count("*").alias("n_rows"), F.ceil(F.sum("load")).alias("blocks")
    )
    large_groups = materialize(group_stats.filter(F.col("blocks") > 1))
    with_stats = join_lookup(members, F.col("group"), large_groups, "large")
    n_blocks = F.coalesce("large.blocks", F.lit(1))
    tile_keys = F.transform(
        F.sequence(F.lit(0), (n_blocks > 1).cast("int")),
        lambda salt: _tile_key(salt, F.pmod(F.xxhash64("node", salt), n_blocks)),
    )
    tiled_members = with_stats.withColumns({"label": F.col("node"), "tiles": tile_keys})
    roots = component_roots(
        _compute_spanning_forests(tiled_members, compare), "node", "root"
    )
    max_blocks = large_groups.agg(F.max("blocks")).first()[0]
    if max_blocks is None:
        return roots
    unresolved = with_stats.filter(n_blocks.between(2, SCREEN_BLOCKS))
    if max_blocks > SCREEN_BLOCKS:
        oversized = with_stats.filter(n_blocks > SCREEN_BLOCKS)
        candidates = oversized.join(
            prefilter(_with_component_labels(oversized, roots)), "node", "left_semi"
        )
        unresolved = unresolved.unionByName(materialize(candidates))
    payloads = unresolved.select("node", "payload")
    return complete_groups(
        unresolved.select("group", "node", "load"), roots, payloads, compare
    )


def complete_groups(
    members: DataFrame, roots: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Extend `roots` with every edge within a group that connects two of its components.

    Members of a group's largest component (the core) need no comparison with each other. Each
    non-core block is compared with every block, so the cost is the group size times the number of
    non-core members.
    """
    labelled = _with_component_labels(members, roots)
    component_stats = labelled.groupBy("group", "label").agg(
        F.count("*").alias("n_rows"), F.sum("load").alias("load")
    )
    tiling_plans = component_stats.groupBy(F.col("group").alias("key")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("parts"),
        F.max(F.struct("load", "label"))["label"].alias("core"),
        F.ceil(F.max("load")).alias("core_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("loose_blocks"),
    )
    tiling_plans = materialize(tiling_plans.filter(F.col("parts") > 1))
    if tiling_plans.isEmpty():
        return roots

    # Non-core blocks (`loose_blocks`) are numbered first, followed by the core blocks.
    n_non_core = F.col("plan.loose_blocks")
    n_core = F.col("plan.core_blocks")
    in_core = F.col("label") == F.col("plan.core")
    node_hash = F.xxhash64("node")
    block = F.when(in_core, n_non_core + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_non_core)
    )
    n_candidate_blocks = F.when(in_core, n_non_core).otherwise(n_non_core + n_core)
    tile_keys = F.transform(
        F.array_remove(F.sequence(F.lit(0), n_candidate_blocks - 1), block),
        lambda other_block: _tile_key(
            F.least(block, other_block), F.greatest(block, other_block)
        ),
    )
    with_plan = join_lookup(labelled, F.col("group"), tiling_plans, "plan").filter(
        F.isnotnull("plan")
    )
    tiled_members = with_plan.withColumn("tiles", tile_keys).join(payloads, "node")
    return _merge_roots(
        roots,
        component_roots(
            _compute_spanning_forests(tiled_members, compare), "node", "root"
        ),
    )


def spanning_forest(
    labels: np.ndarray, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return `(label, smallest connected label)` for the non-root labels of a tile."""
    _, component_ids, component_sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    # Sort the largest component last and skip it: by then its members have no comparisons left.
    order = np.lexsort((component_ids, component_sizes[component_ids]))
    roots = labels.copy()
    for position, member in enumerate(order[: -component_sizes.max()]):
        remaining = order[position + 1 :]
        others = remaining[roots[remaining] != roots[member]]
        if len(others) and len(
            linked_roots := roots[others[is_linked(member, others)]]
        ):
            merge_mask = np.isin(roots, linked_roots) | (roots == roots[member])
            roots[merge_mask] = roots[merge_mask].min()
    return np.column_stack([labels, roots])[labels != roots]


def _with_component_labels(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots, "node", "left").withColumn(
        "label", F.coalesce("root", "node")
    )


def _tile_key(first: Column, second: Column) -> Column:
    return F.struct(first.cast("long").alias("first"), second.alias("second"))


def _compute_spanning_forests(
    tiled_members: DataFrame, compare: Comparison
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, payloads = batch["members"].flatten().flatten()
            offsets = batch["members"].offsets.to_numpy()
            label_values = labels.to_numpy()
            edges = [np.empty((0, 2), np.int64)]
            for tile in map(slice, offsets[:-1] - offsets[0], offsets[1:] - offsets[0]):
                edges.append(
                    spanning_forest(label_values[tile], compare(payloads[tile]))
                )
            yield pa.record_batch(list(np.concatenate(edges).T), ["node", "root"])

    keys = "group", "first", "second"
    exploded = tiled_members.select("group", "label", "payload", F.inline("tiles"))
    by_tile = exploded.repartition(
        get_shuffle_partitions(tiled_members), *keys
    ).groupBy(*keys)
    tiles = by_tile.agg(F.collect_list(F.struct("label", "payload")).alias("members"))
    return tiles.select("members").mapInArrow(find_edges, "node long, root long")


def _merge_roots(roots: DataFrame, merged_roots: DataFrame) -> DataFrame:
    """Resolve `roots` through `merged_roots`, which maps each merged root to its new root."""
    root_mapping = merged_roots.select(
        F.col("node").alias("root"), F.col("root").alias("final")
    )
    remapped = roots.join(root_mapping, "root", "left").select(
        "node", F.coalesce("final", "root")
    )
    return materialize(merged_roots.select("node", "root").union(remapped))
