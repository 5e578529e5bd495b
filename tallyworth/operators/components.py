"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter, and the number of edges never
increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.operators.joins import lookup
from tallyworth.workspace import materialize


def component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return `(node, root)` for every non-root node. A component's root is its smallest node."""
    links = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    links = materialize(links.distinct())
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's smallest neighbour."""
    root_mapping = _min_root_per_node(links).withColumnRenamed("node", "root")
    joined = lookup(links, root_mapping, ["root"])
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node, and all of its other roots, to its smallest root."""
    joined = lookup(links, _min_root_per_node(links), ["node"], "inner")
    child = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        child.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root points to another root."""
    endpoints = links.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
