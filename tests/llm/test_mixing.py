"""Tests for source mixing: target allocation, exponential tilting and sampling rate rounding."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworth.llm.mixing import MixtureConfig, mix_sources, resample
from tests.llm.samples import documents, get_physical_plan, prose
from tests.rows import collect_multiset, make_multiset, columns

# Document count per source, with source names in Unicode code point order.
SOURCE_SIZES = {"Z": 8, "a": 1500, "b": 200, "é": 430, "￿": 500, "𝄞": 300, None: 900}


def allocate_capped_targets(sizes: dict, weights: dict) -> dict:
    """Allocate targets by weight, capping each at 3x its source size and redistributing the excess."""
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    sizes = np.ceil(np.random.default_rng(0).lognormal(5, 1.2, len(sources))).astype(
        int
    )
    return columns(
        spark, doc_id=list(range(len(sources))), source=sources, tokens=sizes
    )


@pytest.fixture(scope="module")
def mixed(corpus):
    return mix_sources(corpus, MixtureConfig((5, 2, 1)), size="tokens")


@pytest.fixture(scope="module")
def by_source(mixed) -> dict[str | None, list]:
    rows_by_source = defaultdict(list)
    for row in mixed.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_targets_follow_weights_capped_at_three_times_source_size(by_source):
    sizes = {
        source: sum(row.tokens for row in rows) for source, rows in by_source.items()
    }
    expected = allocate_capped_targets(sizes, dict(zip(SOURCE_SIZES, [5, 2, 1] * 3)))
    assert {source: rows[0].source_size for source, rows in by_source.items()} == sizes
    assert {
        source: rows[0].target for source, rows in by_source.items()
    } == pytest.approx(expected)
    assert expected["Z"] == 3 * sizes["Z"] and expected["a"] < sizes["a"] / 2


def test_sampling_rates_meet_target_with_one_exponential_tilt_per_source(by_source):
    for rows in by_source.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-4
        )
        tilts = [math.log(row.rate) / row.size for row in rows if row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_copy_counts_are_rounded_rates_and_total_is_within_half_a_document_of_target(
    by_source,
):
    for rows in by_source.values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        abs_error = abs(sum(row.copies * row.size for row in rows) - rows[0].target)
        assert (
            abs_error <= max(row.size for row in rows) / 2
            and abs_error < 0.02 * rows[0].target
        )


def test_mixing_uses_no_python_udfs_and_is_independent_of_partitioning(corpus, mixed):
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixed))
    resampled_df = resample(
        corpus.repartition(7), MixtureConfig((5, 2, 1)), size="tokens"
    )
    assert resampled_df.columns == corpus.columns
    expected = {(row.doc_id,): row.copies for row in mixed.collect() if row.copies}
    assert collect_multiset(resampled_df, "doc_id") == expected


def test_tilts_converge_deterministically_for_extreme_sizes_and_targets(spark):
    ratios = [1e-7, 0.01, 0.999, 1.001, 2.5, 2.99999]
    sizes = [*[1] * 50, 7, 10**3, 10**7]
    rows = [(f"s{i}", size) for i in range(len(ratios)) for size in sizes]
    sources, token_counts = zip(*rows)
    corpus_df = columns(
        spark, doc_id=list(range(len(rows))), source=sources, tokens=token_counts
    )
    config = MixtureConfig(ratios, budget=sum(ratios) / len(ratios), tolerance=1e-7)
    mixed_df = mix_sources(corpus_df, config, size="tokens")
    ratios_df = mixed_df.groupBy("source").agg(
        F.sum(F.col("rate") * F.col("size") / sum(sizes))
    )
    assert [ratio for _, ratio in sorted(ratios_df.collect())] == pytest.approx(
        ratios, rel=2e-7
    )
    assert collect_multiset(
        mix_sources(corpus_df.repartition(5), config, size="tokens")
    ) == collect_multiset(mixed_df)


def test_mix_sources_handles_edge_cases(spark):
    rows = [
        (None, "a\xa0b\x0bc", None),
        (1, "d e", None),
        (1, "d e", None),
        (2, None, None),
        (3, " ", "blank"),
        (4, prose(100_000, 1), "unwanted"),
    ]
    ids, texts, sources = zip(*rows)
    docs_df = documents(spark, texts, ids, source=sources)
    docs_df = docs_df.withColumns(
        dict.fromkeys(("size", "key", "_mix", "_plan"), F.lit("mine"))
    )
    config = MixtureConfig({None: 1, "blank": 1})
    assert collect_multiset(
        mix_sources(docs_df, config), "doc_id", "size", "target", "copies"
    ) == make_multiset(
        (None, 2, 18, 3),
        *[(1, 2, 18, 3)] * 2,
        (2, 0, 18, 1),
        (3, 0, 0, 0),
        (4, 100_000, 0, 0),
    )
    assert resample(docs_df.limit(0), MixtureConfig((1,))).count() == 0


def test_resample_is_noop_when_corpus_already_meets_target(corpus):
    single_source_df = corpus.where("source = 'b'")
    assert collect_multiset(
        resample(single_source_df, MixtureConfig((7,)), size="tokens")
    ) == collect_multiset(single_source_df)
