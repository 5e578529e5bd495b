"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text. Its probabilities, aggregated over the corpus, give Beta posteriors
for the fraction of good documents per host (shrunk towards the corpus mean) and per path (shrunk
towards its host). Each level's shrinkage strength is estimated from the variance between its sites.
A document's score combines its own log-likelihood ratio with its path's leave-one-out posterior as
the prior. Site quality therefore decides borderline cases, and small sites have little influence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyworth.functions.columns import ColumnOrName, column
from tallyworth.llm.batches import map_texts
from tallyworth.llm.frames import join_lookup, hash_to_uniform, unique_column_name
from tallyworth.llm.text_classifier import (
    FEATURE_COUNT,
    TextClassifier,
    fit_text_classifier,
    text_features,
)
from tallyworth.workspace import materialize

QUALITY_THRESHOLD = 0.5

# Bounds on the prior strength (in document pseudo-counts) and on the site prior probability.
_WEAKEST, _STRONGEST = 1.0, 1e9
_MAX_PROBABILITY = 0.999


def parse_url_levels(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory, for use as `host` and `path`."""
    host, path = (
        F.try_parse_url(column(url), F.lit(part)) for part in ("HOST", "PATH")
    )
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    sample_size: int = 20_000,
    l2_penalty: float = 0.1,
) -> TextClassifier:
    """Fit a classifier on at most `sample_size` labelled documents, sampled by key hash.

    `labels` has the key column and `quality` (1 for good, 0 for bad). Other values are ignored, and
    multiple labels for the same key are averaged.
    """
    valid_labels = labels.filter(F.isnotnull(key) & F.col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy(F.col(key).alias("key")).agg(
        F.count("*").alias("n_rows"), F.avg("quality").alias("good")
    )
    sample_hash = hash_to_uniform("key")
    candidates = mean_labels.filter(sample_hash * mean_labels.count() < sample_size)
    sampled_labels = materialize(candidates.orderBy(sample_hash).limit(sample_size))

    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    labelled = join_lookup(
        texts.filter(_has_words("text")), F.col("key"), sampled_labels, "label"
    )
    features = map_texts("text", _extract_feature_lists, pa.list_(pa.float64())).alias(
        "features"
    )
    examples = (
        labelled.filter(F.isnotnull("label"))
        .select("key", features, "label.good")
        .distinct()
    )
    sample = examples.orderBy(sample_hash, "features").limit(sample_size).toArrow()
    matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    return fit_text_classifier(matrix, sample["good"].to_numpy(), l2_penalty)


@dataclass(frozen=True)
class SitePriors:
    """Mean corpus quality, the prior strength at each level, and per-site statistics.

    `sites` has one row per `key` (host and path), with the row count `n_rows`, the count of
    non-blank documents `n`, and the sum of their quality probabilities `good`. `host_n` and
    `host_good` are the same aggregates at host level.
    """

    mean: float
    host_strength: float
    path_strength: float
    sites: DataFrame


def fit_site_priors(predictions: DataFrame) -> SitePriors:
    """Fit priors from per-document `(host, path, chance)` rows, ignoring null probabilities."""
    n, n_good = F.col("n"), F.col("good")
    path_stats = predictions.groupBy("host", "path").agg(
        F.count("*").alias("n_rows"),
        F.count("chance").cast("double").alias("n"),
        F.zeroifnull(F.sum("chance")).alias("good"),
        F.sum(F.col("chance") ** 2).alias("squares"),
    )
    path_stats = materialize(path_stats)
    host_stats = path_stats.groupBy(F.struct("host").alias("key")).agg(
        F.count("*").alias("n_rows"),
        *_sum_columns("n", "good", "squares"),
        F.count_if(n > 0).alias("paths"),
        F.sum(F.try_divide(n_good**2, n)).alias("by_path"),
        F.try_divide(F.sum(n**2), F.sum(n)).alias("path_size"),
    )
    host_stats = materialize(host_stats)
    corpus_stats = host_stats.filter(n > 0).agg(
        F.count("*").alias("hosts"),
        *_sum_columns("n", "good", "squares", "paths", "by_path", "path_size"),
        F.sum(n_good**2 / n).alias("by_host"),
        (F.sum(n**2) / F.sum(n)).alias("host_size"),
    )
    sites = join_lookup(path_stats, F.struct("host"), host_stats, "whole").select(
        F.struct("host", "path").alias("key"),
        *("n_rows", "n", "good"),
        *(F.col(f"whole.{name}").alias(f"host_{name}") for name in ("n", "good")),
    )
    return SitePriors(
        *_estimate_hyperparameters(corpus_stats.first()), materialize(sites)
    )


def score_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    host: ColumnOrName,
    path: ColumnOrName,
    text: str = "text",
) -> DataFrame:
    """Add `text_score`, `site_prior` and `score`: the probability that a document is good given
    its text only, the other documents on its host and path only, and both.

    Null or blank texts score 0 and do not affect site priors. A null host or path is treated as a
    regular site, and duplicate rows each count. Texts are scanned twice rather than materialized.
    Existing columns with these names are overwritten. Empty input returns an empty DataFrame.
    """
    scores_col = unique_column_name(documents, "_quality")
    scored = _add_scores(documents, classifier, host, path, text, scores_col)
    fields = scored.schema[scores_col].dataType.names
    return scored.withColumns(
        {field: F.col(scores_col)[field] for field in fields}
    ).drop(scores_col)


def drop_low_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    host: ColumnOrName,
    path: ColumnOrName,
    text: str = "text",
    min_score: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows, unchanged, whose `score_quality` score is at least `min_score`."""
    scores_col = unique_column_name(documents, "_quality")
    scored = _add_scores(documents, classifier, host, path, text, scores_col)
    return scored.filter(F.col(scores_col)["score"] >= min_score).drop(scores_col)


def _add_scores(
    documents: DataFrame,
    classifier: TextClassifier,
    host: ColumnOrName,
    path: ColumnOrName,
    text: str,
    output_col: str,
) -> DataFrame:
    def compute_evidence(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.evidence(text_features(texts)))

    site_keys = column(host).alias("host"), column(path).alias("path")
    evidence_expr = F.when(
        _has_words(text), map_texts(text, compute_evidence, pa.float64())
    )
    with_evidence = documents.withColumn(output_col, evidence_expr)
    evidence = F.col(output_col)
    probability = _sigmoid(evidence + classifier.prior_log_odds)
    priors = fit_site_priors(
        with_evidence.select(*site_keys, probability.alias("chance"))
    )

    site_col = unique_column_name(documents, "_site")

    def posterior_mean(
        prefix: str, prior_mean: Column | float, strength: float
    ) -> Column:
        """Return the leave-one-out mean, to avoid counting the document's own evidence twice."""
        n_others = F.col(site_col)[f"{prefix}n"] - F.isnotnull(evidence).cast("int")
        n_good = F.col(site_col)[f"{prefix}good"] - F.zeroifnull(probability)
        return (n_good + strength * prior_mean) / (n_others + strength)

    host_mean = posterior_mean("host_", priors.mean, priors.host_strength)
    path_mean = posterior_mean("", host_mean, priors.path_strength)
    prior = F.greatest(
        F.least(path_mean, F.lit(_MAX_PROBABILITY)), F.lit(1 - _MAX_PROBABILITY)
    )
    scores = F.struct(
        F.zeroifnull(probability).alias("text_score"),
        prior.alias("site_prior"),
        F.zeroifnull(_sigmoid(evidence + F.log(prior / (1 - prior)))).alias("score"),
    )
    with_sites = join_lookup(
        with_evidence, F.struct(*site_keys), priors.sites, site_col
    )
    return with_sites.withColumn(output_col, scores).drop(site_col)


def _estimate_hyperparameters(stats: Row) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths, using ANOVA at each level."""
    if not stats.hosts:
        return 0.5, _STRONGEST, _STRONGEST

    def estimate_strength(
        n_groups: int,
        group_sum_sq: float,
        n_parents: int,
        parent_sum_sq: float,
        size: float,
    ) -> float:
        """Return the ratio of within-group variance to the variance between sibling groups."""
        if not n_parents < n_groups < stats.n:
            return _STRONGEST
        within = max(stats.squares - group_sum_sq, 0) / (stats.n - n_groups)
        between = (group_sum_sq - parent_sum_sq - (n_groups - n_parents) * within) / (
            stats.n - size
        )
        return (
            min(max(within / between, _WEAKEST), _STRONGEST)
            if between > 1e-12
            else _STRONGEST
        )

    return (
        stats.good / stats.n,
        estimate_strength(
            stats.hosts, stats.by_host, 1, stats.good**2 / stats.n, stats.host_size
        ),
        estimate_strength(
            stats.paths, stats.by_path, stats.hosts, stats.by_host, stats.path_size
        ),
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * FEATURE_COUNT
    return pa.ListArray.from_arrays(offsets, text_features(texts).ravel())


def _has_words(text: str) -> Column:
    return F.col(text).rlike(r"\S")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
