"""Tests that operators that shuffle return the same rows after task retries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyworth.llm import frames
from tallyworth.llm.mixing import MixtureConfig, mix_sources
from tallyworth.llm.near_duplicates import drop_near_duplicates
from tallyworth.llm.sharding import assign_shards
from tests.llm.samples import (
    collect_sorted_column,
    documents,
    replace_random_words,
    prose,
)
from tests.rows import collect_multiset


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Drop one map task's output from every upstream shuffle before each checkpoint."""
    sc = spark.sparkContext._jsc.sc()
    df_class = type(spark.range(0))
    tracker = sc.env().mapOutputTracker()
    original_checkpoint = df_class.checkpoint
    affected_shuffles = []

    def checkpoint_after_shuffle_loss(df: DataFrame) -> DataFrame:
        first_shuffle_id = sc.newShuffleId()
        df._jdf.queryExecution().toRdd().count()
        shuffle_ids = range(first_shuffle_id, sc.newShuffleId())
        for shuffle_id in filter(tracker.containsShuffle, shuffle_ids):
            statuses = tracker.shuffleStatuses().apply(shuffle_id).mapStatuses()
            if finished_tasks := [
                task for task, status in enumerate(statuses) if status is not None
            ]:
                task = finished_tasks[shuffle_id % len(finished_tasks)]
                tracker.unregisterMapOutput(shuffle_id, task, statuses[task].location())
                affected_shuffles.append(shuffle_id)
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", checkpoint_after_shuffle_loss)
        yield
    assert affected_shuffles


def test_deduplication_without_broadcast_recovers_from_shuffle_loss(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 1)
    originals = [prose(300, seed) for seed in range(30)]
    near_duplicates = [
        replace_random_words(text, 2, seed)
        for seed, text in enumerate(originals[:10] * 3)
    ]
    docs = documents(
        spark,
        [*originals, *near_duplicates, *originals[5:15]],
        [*range(60), *range(5, 15)],
    )
    with losing_shuffle_output(spark):
        assert collect_sorted_column(drop_near_duplicates(docs), "text") == originals


def test_shard_assignment_is_deterministic_after_shuffle_loss(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = documents(spark, [None] * 600, [7] * 200 + list(range(400)))
    with losing_shuffle_output(spark):
        recovered = collect_multiset(assign_shards(docs, 5))
    assert recovered == collect_multiset(assign_shards(docs, 5))


def test_source_mixing_is_deterministic_after_shuffle_loss(spark):
    texts = [prose(5 + seed % 40, seed) for seed in range(120)]
    docs = documents(spark, texts, source=["a", "b", None] * 40)
    config = MixtureConfig((5, 2, 1))
    with losing_shuffle_output(spark):
        recovered = collect_multiset(mix_sources(docs, config))
    assert recovered == collect_multiset(mix_sources(docs, config))
