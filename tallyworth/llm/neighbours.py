"""Approximate nearest neighbour search by cosine similarity, using sharded multi-probe LSH.

Each partition is indexed in place, one bounded shard at a time, so indexed vectors are not shuffled
and duplicates cause no skew. Queries are sent to the shards in bounded blocks. Each shard merges a
query's candidates from all hash tables and ranks them exactly; each task emits only the top k.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworth.llm.frames import hash_to_uniform
from tallyworth.llm.multiprobe import HashFamily, HashTables
from tallyworth.workspace import materialize, new_folder

_MAX_HASHES = 20
_TUNING_QUERIES = 300
# LSH slot width, as a multiple of the radius that contains most true neighbours.
_SLOT_WIDTH = 2.25

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a top-`k` search that probes `probes` buckets in each of `tables` hash tables.

    The slot width and hashes per table are tuned on at most `sample_rows` rows, choosing the most
    selective setting that reaches `recall` on the sample. Neighbours in the full dataset are at
    least as close as those in a sample. A shard holds about `shard_values` vector components and
    bucket ids. A query block holds about `block_values` values and requires one scan of the rows.
    """

    k: int = 5
    tables: int = 64
    probes: int = 128
    recall: float = 0.98
    sample_rows: int = 20_000
    shard_values: int = 1 << 22
    block_values: int = 1 << 22
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = self.sample_rows, self.shard_values, self.block_values
        if min(self.k, self.tables, self.probes, *sizes) < 1:
            raise ValueError(f"The counts of {self} must be positive.")


def find_nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    search: SearchConfig = SearchConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `(query_id, rank, vec_id, score)`.

    Results are ranked by descending `score`, the exact cosine similarity in double precision, with
    ties broken by the smaller id. A query never matches its own id. Queries with fewer than `k`
    candidates fall back to brute-force search.

    A row is skipped if its id or vector is null, if the vector is zero or has a null or non-finite
    component, or if its dimension is not the most common one in `df`. Duplicate ids in `df` are
    returned once, with their best score; duplicate query ids use their smallest vector. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    corpus = _select_valid_vectors(df, key, vector)
    length = F.size("vector")
    length_counts = corpus.groupBy(length.alias("length")).count()
    dimension, n_rows = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    corpus = corpus.filter(length == dimension)
    valid_queries = _select_valid_vectors(queries, key, vector).filter(
        length == dimension
    )
    valid_queries = materialize(
        valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))
    )

    sample_hash = hash_to_uniform(F.lit(search.seed), "id")
    sampled_rows = corpus.filter(sample_hash * n_rows < search.sample_rows).distinct()
    sample = (
        sampled_rows.orderBy(sample_hash, "vector").limit(search.sample_rows).toArrow()
    )
    family = fit_hash_family(
        _l2_normalize(_to_scaled_matrix(sample, dimension)), search
    )

    results = _run_queries(corpus, valid_queries, family, dimension, search)
    complete_ids = results.filter(F.col("rank") == search.k).select("query_id")
    fallback_queries = materialize(
        valid_queries.join(complete_ids.toDF("id"), "id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return results
    exact_results = _run_queries(corpus, fallback_queries, None, dimension, search)
    return results.join(complete_ids, "query_id", "left_semi").unionByName(
        exact_results
    )


def fit_hash_family(unit_vectors: np.ndarray, search: SearchConfig) -> HashFamily:
    """Return the family with the most hashes that meets the target recall against brute force."""

    def build_family(n_hashes: int, width: float) -> HashFamily:
        return HashFamily(
            unit_vectors.shape[1],
            search.tables,
            n_hashes,
            width,
            search.probes,
            search.seed,
        )

    if len(unit_vectors) <= search.k + 1:
        return build_family(1, 2 * _SLOT_WIDTH)
    queries = unit_vectors[:_TUNING_QUERIES]
    neighbours = np.empty((len(queries), search.k, unit_vectors.shape[1]))
    for i, query in enumerate(queries):
        similarities = unit_vectors @ query
        similarities[i] = -np.inf
        neighbours[i] = unit_vectors[
            np.argpartition(-similarities, search.k)[: search.k]
        ]
    radius = np.quantile(
        np.linalg.norm(neighbours - queries[:, None], axis=2), search.recall
    )
    width = _SLOT_WIDTH * max(radius, 0.01)

    def is_below_target_recall(n_hashes: int) -> bool:
        family = build_family(n_hashes, width)
        buckets = family.buckets(neighbours.reshape(-1, unit_vectors.shape[1]))
        hits = (
            buckets.reshape(len(queries), search.k, -1, 1)
            == family.probes(queries)[:, None]
        )
        return hits.any(axis=(2, 3)).mean() < search.recall

    return build_family(
        1 + bisect_left(range(2, _MAX_HASHES + 1), True, key=is_below_target_recall),
        width,
    )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid = df.filter(F.isnotnull(key) & is_finite & F.exists(vector, lambda x: x != 0))
    return valid.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )


def _run_queries(
    corpus: DataFrame,
    queries: DataFrame,
    family: HashFamily | None,
    dimension: int,
    search: SearchConfig,
) -> DataFrame:
    """Return ranked results for all queries, using brute-force search if `family` is None."""
    folder = new_folder(corpus.sparkSession, "neighbours")
    n_blocks = max(
        math.ceil(queries.count() * (dimension + 2 * search.k) / search.block_values), 1
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    for block_id in range(n_blocks):
        block = queries.filter(F.pmod(F.xxhash64("id"), n_blocks) == block_id).toArrow()
        candidates = corpus.mapInArrow(
            partial(_search_partition, block, family, dimension, search), _RESULT_SCHEMA
        )
        by_query = candidates.repartition("query_id")
        distinct = by_query.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = distinct.select("query_id", rank.alias("rank"), "vec_id", "score")
        ranked.filter(F.col("rank") <= search.k).write.parquet(folder, mode="append")
    return corpus.sparkSession.read.parquet(folder)


def _search_partition(
    block: pa.Table,
    family: HashFamily | None,
    dimension: int,
    search: SearchConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's top-k candidates for each query in `block`."""
    query_ids = block["id"].to_numpy()
    queries = _to_scaled_matrix(block, dimension)
    top_k = np.zeros(
        (len(queries), search.k), [("id", np.int64), ("score", np.float64)]
    )
    counts = np.zeros(len(queries), int)
    for shard in _iter_shards(
        batches, search.shard_values // (dimension + search.tables)
    ):
        ids = shard["id"].to_numpy()
        vectors = _to_scaled_matrix(shard, dimension)
        norms = np.linalg.norm(vectors, axis=1)
        masks = repeat(True)
        if family:
            masks = HashTables(family, _l2_normalize(vectors)).candidates(
                _l2_normalize(queries)
            )
        for i, (query, mask) in enumerate(zip(queries, masks)):
            candidates = np.flatnonzero(mask & (ids != query_ids[i]))
            previous = top_k[i, : counts[i]]
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            products = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
            scores = np.append(
                products / (norms[candidates] * np.linalg.norm(query)),
                previous["score"],
            )
            merged = _best(np.append(ids[candidates], previous["id"]), scores, search.k)
            top_k[i, : len(merged)], counts[i] = merged, len(merged)
    results = top_k[np.arange(search.k) < counts[:, None]]
    columns = [
        np.repeat(query_ids, counts),
        results["id"].copy(),
        results["score"].copy(),
    ]
    yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _iter_shards(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, float]]:
    """Return `(id, score)` pairs for the `k` highest-scoring distinct ids."""
    if len(scores) > k:
        top_mask = scores >= np.partition(scores, -k)[-k]
        if len(np.unique(ids[top_mask])) >= k:
            ids, scores = ids[top_mask], scores[top_mask]
    top_k: dict[int, float] = {}
    for i in np.lexsort((ids, -scores)):
        top_k.setdefault(ids[i], scores[i])
        if len(top_k) == k:
            break
    return list(top_k.items())


def _to_scaled_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    """Return the vectors as doubles, each scaled exactly by a power of two to prevent overflow."""
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = values.reshape(-1, dimension)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
