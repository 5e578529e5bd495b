"""Tests for the Hamming join and near-duplicate grouping against an all-pairs baseline."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworth.llm import hamming_join, near_duplicates, queries, tiles
from tallyworth.llm.hamming_join import MultiIndex
from tallyworth.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    run_reference_sql,
    collect_sorted_column,
    documents,
    replace_random_words,
    prose,
)
from tests.rows import collect_multiset, make_multiset, columns


def compute_component_labels(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    labels = list(range(num_nodes))
    for i, j in combinations(range(num_nodes), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize("index", [MultiIndex(3, 4, 1), MultiIndex(2, 6, 2)])
def test_hamming_join_connects_all_pairs_within_radius(spark, monkeypatch, index):
    for setting in ("BLOCK_NODES", "SMALL_BUCKET", "SCOUT_EVERY"):
        monkeypatch.setattr(hamming_join, setting, 5)
    rng = np.random.default_rng(0)
    rows = list(rng.integers(256, size=(10, index.symbols), dtype=np.uint8))
    while len(rows) < 300:
        row = rows[rng.integers(min(len(rows), 30))].copy()
        positions = rng.choice(
            index.symbols, index.radius + rng.integers(2), replace=False
        )
        row[positions] += rng.integers(1, 4, len(positions), dtype=np.uint8)
        rows.append(row)
    rows = rng.permutation(rows)
    signatures = columns(
        spark, node=list(range(300)), signature=[row.tobytes() for row in rows]
    )

    expected = compute_component_labels(
        300, lambda a, b: (rows[a] != rows[b]).sum() <= index.radius
    )
    roots = dict(hamming_join.find_hamming_components(signatures, index).collect())
    assert [roots.get(node, node) for node in range(300)] == expected
    assert 20 < len(set(expected)) < 200


def test_signature_distances_match_binomial_distribution():
    def make_text(pair: int, start: int) -> str:
        return " ".join(f"w{pair}x{i}" for i in range(start, start + 45))

    config = SimilarityConfig(shingle_words=1)
    sketches = config.sketch(
        pa.array([make_text(pair, start) for pair in range(2000) for start in (0, 5)])
    )
    symbols = np.array(
        [list(signature) for signature in sketches.field("signature").to_pylist()]
    )
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(144 * 0.2, rel=0.02)
    assert distances.std() == pytest.approx((144 * 0.2 * 0.8) ** 0.5, rel=0.1)
    assert (distances > config.index().radius).sum() <= 2
    assert (
        SimilarityConfig(similarity=0.6).index().chunk_symbols
        < config.index().chunk_symbols
    )


def test_spanning_forest_needs_one_comparison_per_duplicate():
    compared = []

    def match_all(node: int, candidates: np.ndarray) -> np.ndarray:
        compared.extend(candidates)
        return np.ones(len(candidates), bool)

    forest = tiles.spanning_forest(np.arange(5, 105), match_all)
    assert (
        forest.tolist() == [[label, 5] for label in range(6, 105)]
        and len(compared) == 99
    )


@pytest.mark.parametrize("screen_blocks", [1, 100])
def test_splitting_large_group_into_blocks_preserves_components(
    spark, monkeypatch, screen_blocks
):
    monkeypatch.setattr(tiles, "SCREEN_BLOCKS", screen_blocks)
    for module in (hamming_join, near_duplicates):
        monkeypatch.setattr(module, "BLOCK_NODES", 16)
    texts = [
        replace_random_words(prose(100, 0), 1 + seed % 7, seed) for seed in range(200)
    ]
    texts += [replace_random_words(texts[seed], 1, 1000 + seed) for seed in range(40)]
    texts.append(prose(100, 1))
    for step in range(30):
        texts.append(replace_random_words(texts[-1], 4, 2000 + step))
    texts = [
        *np.random.default_rng(0)
        .permutation([*texts, *texts[:9], prose(50, 2)])
        .tolist()
    ]
    shingles = [set(zip(text.split(), text.split()[1:])) for text in texts]

    expected = compute_component_labels(
        len(texts),
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )
    groups = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(shingle_words=2)
    )
    assert collect_sorted_column(groups, "component_id") == expected
    assert 20 < len(set(expected)) < 150


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    """The template gives a Jaccard similarity of 0.74. Only ten pairs also share a body and are near-duplicates."""
    monkeypatch.setattr(tiles, "complete_groups", Mock(wraps=tiles.complete_groups))
    bodies = [
        " ".join(f"f{i % 5990}x{word}" for word in range(17)) for i in range(6000)
    ]
    texts = [f"{prose(100, 0)} {body} end{i}" for i, body in enumerate(bodies)]
    groups = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(shingle_words=2)
    )
    assert collect_sorted_column(groups, "component_id") == [
        i % 5990 for i in range(6000)
    ]
    assert tiles.complete_groups.call_args.args[0].count() <= 20


def test_grouping_handles_edge_cases_and_exact_threshold(spark):
    long_text = prose(150_000, 3)
    rows = [
        (0, None, 0, 0),
        (1, None, 0, 1),
        (2, " \t", 0, 2),
        (3, "One", 1, 3),
        (4, " oNE\n", 1, 3),
        (4, " oNE\n", 1, 3),
        (None, "one", 1, 3),
        (None, "alone", 1, None),
        (5, "É", 1, 5),
        (6, "é", 1, 6),
        (7, "a b c d e", 4, 7),
        (8, "a b c d e f", 5, 7),
        (9, "p q r s", 3, 9),
        (10, "p q r s t", 4, 10),
        (11, "x y x y x y", 2, 11),
    ]
    ids, texts, _, _ = zip(*rows)
    docs = documents(
        spark,
        [*texts, long_text, replace_random_words(long_text, 500, 1)],
        [*ids, 21, 20],
    )
    docs = docs.withColumns(dict.fromkeys(("row", "node", "kept"), F.lit("mine")))
    groups = find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))
    assert collect_multiset(groups.filter("n_shingles < 99")) == make_multiset(
        *[
            (doc_id, n_shingles, component, doc_id == component)
            for doc_id, _, n_shingles, component in rows
        ]
    )
    assert collect_multiset(groups.filter("n_shingles > 99"), "component_id") == {
        (20,): 2
    }
    assert find_near_duplicate_groups(docs.limit(0)).count() == 0


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(200, 1)
    texts = [
        text,
        text,
        replace_random_words(text, 1, 1),
        replace_random_words(text, 30, 2),
        None,
        None,
    ]
    docs = documents(spark, texts, [1, 1, 2, 3, 4, 5]).withColumn(
        "_exception", F.lit("mine")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_column(deduplicated, "doc_id") == [1, 3, 4, 5]


def test_sample_document_groups_match_brute_force(spark, larger_sample_dir):
    groups = queries.duplicate_groups(spark, larger_sample_dir)
    assert collect_multiset(groups) == run_reference_sql(
        "duplicate_groups", larger_sample_dir
    )
