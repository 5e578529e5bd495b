"""Tests for multi-probe nearest-neighbour search against a brute-force baseline."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyworth.llm import queries
from tallyworth.llm.multiprobe import HashFamily, HashTables, generate_perturbations
from tallyworth.llm.neighbours import (
    SearchConfig,
    fit_hash_family,
    find_nearest_neighbours,
)
from tests.rows import collect_multiset, make_multiset, columns


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(count // 20, 32))
    return np.repeat(centres, 20, axis=0) + spread * rng.normal(size=(count, 32))


def recall(result, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@5, asserting that each query has five ranked results with correct cosine scores."""
    rows_by_query = defaultdict(list)
    unit_vectors = normalize_vectors(vectors)
    hits = 0
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -np.inf
        ids = [row.vec_id for row in rows]
        scores = [row.score for row in rows]
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5] and scores == sorted(
            scores
        )[::-1]
        assert scores == pytest.approx(cosines[ids], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-cosines)[:5]))
    return hits / (5 * len(query_ids))


def test_perturbations_are_exhaustive_valid_and_ordered_by_likelihood():
    perturbations = generate_perturbations(3, 100)
    assert len({tuple(row) for row in perturbations}) == len(perturbations) == 3**3
    assert not (perturbations & perturbations[:, ::-1]).any()
    assert [np.flatnonzero(row).tolist() for row in perturbations[:5]] == [
        [],
        [0],
        [1],
        [0, 1],
        [2],
    ]


def test_earlier_probes_find_more_neighbours():
    unit_vectors = normalize_vectors(make_clustered_vectors(4000, 0.3))
    family = HashFamily(32, tables=8, hashes=8, width=1.0, probes=60)
    hits = (
        family.probes(unit_vectors[::2])
        == family.buckets(unit_vectors[1::2])[..., None]
    ).sum(axis=(0, 1))
    assert hits[0] > hits[1:6].mean() > hits[6:20].mean() > hits[20:].mean() > 0


def test_index_scans_small_fraction_of_clustered_data():
    unit_vectors = normalize_vectors(make_clustered_vectors(4000, 0.2))
    tables = HashTables(fit_hash_family(unit_vectors, SearchConfig()), unit_vectors)
    assert (
        np.mean([mask.mean() for mask in tables.candidates(unit_vectors[::50])]) < 0.03
    )


def test_recall_across_shards_and_blocks_with_small_sample(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    vectors = make_clustered_vectors(3000, 1.5) * np.arange(1, 3001)[:, None]
    df = columns(spark, vec_id=list(range(3000)), embedding=list(vectors))
    config = SearchConfig(sample_rows=500, shard_values=1, block_values=10_000)
    result = find_nearest_neighbours(
        df.coalesce(2), df.filter("vec_id % 5 = 0"), config
    )
    assert recall(result, vectors, range(0, 3000, 5)) >= 0.95


def test_recall_on_sample_embeddings(spark, larger_sample_dir):
    table = pq.read_table(f"{larger_sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result = queries.embedding_neighbours(spark, larger_sample_dir)
    assert recall(result, vectors, range(0, len(vectors), 50)) >= 0.9


def test_finds_neighbours_for_outlier_query(spark):
    vectors = np.vstack([np.ones(32), make_clustered_vectors(2000, 0.001)])
    df = columns(spark, vec_id=list(range(2001)), embedding=list(vectors))
    assert (
        recall(find_nearest_neighbours(df, df.filter("vec_id < 3")), vectors, range(3))
        == 1
    )


def test_search_handles_edge_cases_and_ties(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        7: [3e200, 4e200],
        5: [0.0, 2.0],
        4: [0.0, 1.0],
        2: [-1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    ids = [*valid_vectors, 4, None, *range(10, 17)]
    vectors = [*valid_vectors.values(), [0.0, 1.0], [1.0, 0.0], *invalid_vectors]
    df = columns(spark, vec_id=ids, embedding=vectors, id=ids, shard=ids, vector=ids)
    result = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    rounded = result.selectExpr("query_id", "rank", "vec_id", "round(score, 12)")
    assert collect_multiset(rounded) == make_multiset(
        (0, 1, 7, 0.6), (0, 2, 4, 0), (0, 3, 5, 0), (0, 4, 2, -1)
    )
    assert find_nearest_neighbours(df.limit(0), df).count() == 0
    assert find_nearest_neighbours(df, df.limit(0)).count() == 0
