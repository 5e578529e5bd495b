"""Tests for the text quality classifier and site-level shrinkage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworth.llm import quality
from tallyworth.llm.queries import SITE_LEVELS, read_table
from tallyworth.llm.text_classifier import FEATURE_COUNT, TextClassifier
from tests.llm.samples import collect_sorted_column, documents, prose
from tests.rows import collect_multiset, make_multiset, columns


@pytest.fixture(scope="module")
def dislikes_capitals() -> TextClassifier:
    """Return a classifier whose log-odds range from 4 (no uppercase) to -4 (all uppercase)."""
    weights = np.zeros(1 + FEATURE_COUNT)
    weights[[0, 2]] = 4, -8
    return TextClassifier(
        np.array([[0.0] * FEATURE_COUNT, [1.0] * FEATURE_COUNT]), weights, 0.0
    )


def test_held_out_accuracy(spark, larger_sample_dir):
    docs, labels = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    classifier = quality.fit_quality_classifier(docs, labels.filter("doc_id % 3 != 0"))
    scored = quality.score_quality(docs, classifier, **SITE_LEVELS)
    held_out = scored.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    counts = collect_multiset(held_out.select("quality", F.col("score") >= 0.5))
    assert (
        counts[1, True] >= 49 * counts[1, False]
        and counts[0, False] >= 9 * counts[0, True]
    )
    assert counts[1, True] > 50 and counts[0, False] > 10


def test_site_priors_determine_scores_of_ambiguous_texts(spark, dislikes_capitals):
    site_counts = {
        ("clean", "news"): (60, 0),
        ("mixed", "news"): (60, 2),
        ("tiny", "news"): (1, 0),
        ("unseen", "news"): (0, 0),
        ("farm", "new folder"): (0, 0),
        ("mixed", "forum"): (2, 60),
        ("farm", "news"): (0, 60),
    }
    rows = [("abAB", *site) for site in site_counts] + [("ab", "mixed", "forum")]
    for site, (num_good, num_bad) in site_counts.items():
        rows += [("ab", *site)] * num_good + [("AB", *site)] * num_bad
    texts, hosts, paths = zip(*rows)
    docs = documents(spark, texts, host=hosts, path=paths)
    scored = sorted(
        quality.score_quality(docs, dislikes_capitals, "host", "path").collect()
    )

    assert [row.text_score for row in scored[:7]] == [0.5] * 7
    clean, news, tiny, unseen, new_folder, forum, farm = (
        row.score for row in scored[:7]
    )
    assert clean > news > 0.9 and farm < forum < 0.1
    assert unseen == pytest.approx(np.mean([row.text_score for row in scored]))
    assert farm < new_folder < unseen < tiny < news
    assert scored[7].score > 0.5


def test_fit_recovers_prior_strengths(spark):
    rng = np.random.default_rng(0)
    host_rates = rng.beta(0.7 * 10, 0.3 * 10, size=(300, 1))
    path_rates = rng.beta(host_rates * 30, (1 - host_rates) * 30, size=(300, 10))
    is_good = rng.random((300, 10, 20)) < path_rates[..., None]
    host, path, _ = np.indices(is_good.shape).reshape(3, -1)
    priors = quality.fit_site_priors(
        columns(spark, host=host, path=path, chance=is_good.ravel() * 1.0)
    )
    assert priors.mean == pytest.approx(0.7, abs=0.03)
    assert 7 < priors.host_strength < 13 and 22 < priors.path_strength < 42


def test_quality_filter_handles_edge_cases(spark, dislikes_capitals):
    texts = [None, "", " \n", "ab", "ab", prose(100_000, 1), "AB"]
    docs = documents(
        spark, texts, [0, 1, 2, 3, 3, None, 6], host=[None, "a"] * 3 + [None]
    )
    docs = docs.withColumns(
        {"score": F.lit("mine"), "_quality": F.lit(1), "_site": F.lit(2)}
    )
    filtered = quality.drop_low_quality(docs, dislikes_capitals, "host", F.lit(None))
    assert filtered.columns == docs.columns
    assert collect_multiset(filtered, "doc_id", "score") == {
        (3, "mine"): 2,
        (None, "mine"): 1,
    }
    assert (
        quality.score_quality(docs.limit(0), dislikes_capitals, "host", "host").count()
        == 0
    )


def test_rejects_only_blank_texts_when_no_labels_are_valid(spark):
    docs = documents(spark, ["one", "TWO!", None])
    labels = columns(spark, doc_id=[0, 1, None, 9], quality=[None, 7, 1, 0])
    classifier = quality.fit_quality_classifier(docs, labels)
    scored = quality.score_quality(docs, classifier, F.lit("host"), F.lit("path"))
    assert collect_sorted_column(scored, "score") == [0.5, 0.5, 0]


def test_parse_url_levels(spark):
    urls = columns(
        spark, url=["https://WWW.Example.org/en/1?a=b", "http://a.b/c", "no url", None]
    )
    assert collect_multiset(
        urls.select(*quality.parse_url_levels("url"))
    ) == make_multiset(("example.org", "en"), ("a.b", ""), (None, None), (None, None))
