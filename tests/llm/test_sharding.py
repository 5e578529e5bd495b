"""Tests for shard assignment with rendezvous hashing."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyworth.llm import queries, sharding
from tests.llm.samples import documents
from tests.rows import collect_multiset, make_multiset


@pytest.fixture
def keys(spark):
    return spark.range(40_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(keys):
    counts = dict(
        keys.groupBy(sharding.shard_for_key("doc_id", {0: 1, 5: 2, 9: 5}))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 5000, 5: 10_000, 9: 25_000}, rel=0.04)


def test_resharding_moves_rows_only_to_or_from_changed_shard(keys):
    moves_on_add = collect_multiset(sharding.find_shard_moves(keys, 9, 10), "to_shard")
    assert moves_on_add == pytest.approx({(9,): 4000}, rel=0.06)
    moves_on_remove = collect_multiset(
        sharding.find_shard_moves(keys, 4, {0: 1, 2: 1, 3: 1}), "from_shard"
    )
    assert moves_on_remove == pytest.approx({(1,): 10_000}, rel=0.04)
    moves_on_reweight = collect_multiset(
        sharding.find_shard_moves(keys, 2, {0: 3, 1: 1}), "to_shard"
    )
    assert moves_on_reweight == pytest.approx({(0,): 10_000}, rel=0.04)


def test_int_and_long_keys_map_to_same_shard(keys):
    int_key_shard = sharding.shard_for_key(F.col("doc_id").cast("int"), 7)
    assert (
        keys.filter(int_key_shard != sharding.shard_for_key("doc_id", 7)).count() == 0
    )


def test_slots_are_contiguous_with_null_duplicate_and_negative_keys(spark):
    ids = [None, None, *[7] * 50, *range(-40, 40)]
    docs = documents(spark, [None] * len(ids), ids, slot=ids, _tie=ids)
    assigned = sharding.assign_shards(docs, 3)
    slots_by_shard = defaultdict(dict)
    assert assigned.columns == [*docs.columns, "shard"]
    for row in assigned.collect():
        slots_by_shard[row.shard][row.slot] = -99 if row.doc_id is None else row.doc_id
    assert sum(map(len, slots_by_shard.values())) == len(ids)
    assert sum(len(set(shard.values())) for shard in slots_by_shard.values()) == len(
        set(ids)
    )
    for shard in slots_by_shard.values():
        assert [shard[slot] for slot in range(len(shard))] == sorted(shard.values())
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0


def test_writes_every_row_to_its_assigned_shard(spark, keys, tmp_path):
    sharding.write_shards(keys, str(tmp_path / "shards"), 3)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        stored.filter(F.col("shard") == sharding.shard_for_key("doc_id", 3)).count()
        == 40_000
    )


def test_record_size_is_measured_in_bytes(spark, tmp_path):
    documents(spark, [None, "é"]).write.parquet(str(tmp_path / "documents.parquet"))
    records = queries.document_shards(spark, str(tmp_path)).filter(
        "grown_shard IN (shard, 24)"
    )
    assert collect_multiset(records, "size", "text_crc32") == make_multiset(
        (8, 0), (10, zlib.crc32("é".encode()))
    )


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: 1, 1: float("nan")}])
def test_rejects_invalid_shard_config(shards):
    with pytest.raises(ValueError):
        sharding.shard_for_key("doc_id", shards)
