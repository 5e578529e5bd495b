"""Tests for benchmark containment search, validated against a brute-force implementation."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyworth.llm import decontamination, queries
from tallyworth.llm.decontamination import ContainmentConfig, ContainmentIndex
from tests.llm.samples import (
    collect_sorted_column,
    documents,
    replace_random_words,
    get_physical_plan,
    prose,
    words,
)
from tests.rows import columns


def compute_expected_containment(
    texts: list[str], items: list[str], threshold: float = 0.5
) -> list[list[tuple]]:
    def get_shingles(text: str) -> set:
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        return set(zip(*(tokens[start:] for start in range(5))))

    item_shingles = list(map(get_shingles, items))
    scores = [
        [len(item & doc) / len(item) for item in item_shingles]
        for doc in map(get_shingles, texts)
    ]
    return [[pair for pair in enumerate(row) if pair[1] >= threshold] for row in scores]


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_search_matches_brute_force_for_full_edited_partial_and_fragmented_items(
    threshold,
):
    rng = random.Random(0)
    items = [prose(rng.choice([5, 9, 14, 37, 60, 400]), seed) for seed in range(120)]
    texts = []
    for i, item in enumerate(items):
        tokens, body = item.split(), words(rng.choice([10, 500, 5000]), 1000 + i)
        fragments = [
            [item.upper().replace(" ", ", ")],
            [replace_random_words(item, len(tokens) // 12, i)],
            [" ".join(tokens[: rng.randint(1, len(tokens))])],
            [
                " ".join(tokens[start : start + 12])
                for start in range(0, len(tokens), 12)
            ],
        ][i % 4]
        for fragment in fragments:
            body.insert(rng.randint(0, len(body)), fragment)
        texts.append(" ".join(body))

    index = ContainmentIndex(
        pa.array(range(120)), pa.array(items), ContainmentConfig(threshold=threshold)
    )
    matches = [
        [tuple(hit.values()) for hit in row]
        for row in index.search(pa.array(texts)).to_pylist()
    ]
    assert matches == compute_expected_containment(texts, items, threshold)
    assert 30 < sum(map(bool, matches)) < 120


@pytest.mark.parametrize("block_bytes", [700, ContainmentConfig.block_bytes])
def test_handles_edge_cases_with_single_or_multiple_benchmark_blocks(
    spark, block_bytes
):
    item = prose(20, 1)
    config = ContainmentConfig(block_bytes=block_bytes)
    benchmark_df = columns(
        spark,
        item_id=[1, 1, 2, None, 4, 5],
        text=[item, item, item, "Two words", None, "?!"],
    )
    texts = [
        None,
        "",
        f"{prose(200_000, 2)} {item}",
        "just two words",
        "two",
        "two other words",
    ]
    docs_df = documents(spark, texts, overlaps=texts, _overlaps=texts)
    result_df = decontamination.find_benchmark_items(docs_df, benchmark_df, config)
    assert collect_sorted_column(result_df, "overlaps") == [
        [],
        [],
        [(1, 1.0), (2, 1.0)],
        [(None, 1.0)],
        [],
        [],
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_drop_contaminated_preserves_clean_rows(spark):
    benchmark_df = columns(spark, item_id=[1], text=[prose(20, 1)])
    docs_df = documents(
        spark, [prose(30, 1), "clean", "clean", None], [0, 1, 1, 2], _overlaps=[7] * 4
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_column(
        clean_df, "doc_id"
    ) == [1, 1, 2]
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 4
    )
    assert (
        decontamination.drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0
    )


def test_benchmark_overlap_matches_brute_force_on_sample_documents(
    spark, larger_sample_dir
):
    texts, items = (
        pq.read_table(f"{larger_sample_dir}/{table}.parquet")
        .sort_by(sort_key)["text"]
        .to_pylist()
        for table, sort_key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        [item_id for item_id, _ in row]
        for row in compute_expected_containment(texts, items)
    ]
    assert (
        collect_sorted_column(
            queries.benchmark_overlap(spark, larger_sample_dir), "item_ids"
        )
        == expected
    )
    assert any(expected)
