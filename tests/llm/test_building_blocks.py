"""Tests for batching, hashing and the DataFrame helpers shared by the operators."""

from __future__ import annotations

import re
from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworth.llm import frames
from tallyworth.llm.batches import from_binary, map_texts, iter_slices
from tallyworth.llm.shingles import unique_per_row, hash_shingles, hash_words
from tests.rows import collect_multiset, make_multiset, columns

TEXTS = st.lists(
    st.text("ab\0é𝄞 \t\n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_iter_slices_keeps_each_text_intact(texts, slice_size):
    batches = [from_binary(batch) for batch in iter_slices(pa.array(texts), slice_size)]
    decoded = [
        batch.row(i).tobytes().decode()
        for batch in batches
        for i in range(len(batch.sizes))
    ]
    assert decoded == texts


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_map_one_to_one_to_hashes(texts, shingle_size):
    hashes = hash_shingles(hash_words(pa.array(texts)), shingle_size)
    pairs = set()
    for i, text in enumerate(texts):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingles = [tuple(tokens[start : start + shingle_size]) for start in starts]
        pairs.update(zip(shingles, hashes.row(i).tolist(), strict=True))
        assert unique_per_row(hashes).row(i).tolist() == sorted(
            set(hashes.row(i).tolist())
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    # Synthetic input with deliberately invalid UTF-8.
    df = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    round_trip_col = map_texts(
        "text", lambda texts: pa.array(texts.to_pylist()), pa.string()
    )
    assert collect_multiset(df.select(round_trip_col)) == make_multiset(("a�b",))


@pytest.mark.parametrize("limit", [1, frames.BROADCAST_ROWS])
def test_join_lookup_handles_skewed_key_with_shuffle_or_broadcast(
    spark, configure, monkeypatch, limit
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", limit)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    join_key = F.when(F.col("id") < 3, F.col("id")).otherwise(9)
    df = spark.range(1000, numPartitions=8).select(
        join_key.alias("key"), F.lit("mine").alias("x_key")
    )
    lookup_df = columns(
        spark, key=[0, 1, 9], n_rows=[1, 1, 997], value=["a", "b", "hot"]
    )
    joined_df = frames.join_lookup(df, F.col("key"), lookup_df, "x")
    assert joined_df.columns == ["key", "x_key", "x"]
    rows = joined_df.select("x.value", F.spark_partition_id()).collect()
    assert Counter(value for value, _ in rows) == {"a": 1, "b": 1, None: 1, "hot": 997}
    assert len({partition_id for value, partition_id in rows if value == "hot"}) > 2


@pytest.mark.parametrize(
    ("blocks", "most_shuffled"), [(frames.BLOOM_BLOCKS, 2200), (1, 20_000)]
)
def test_bloom_filter_reduces_shuffle_and_keeps_all_matches_when_saturated(
    spark, monkeypatch, blocks, most_shuffled
):
    shuffle_join_spy = Mock(wraps=frames._attach_large)
    monkeypatch.setattr(frames, "_attach_large", shuffle_join_spy)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(frames, "BLOOM_BLOCKS", blocks)
    nullable_id = F.nullifzero("id")
    df = spark.range(20_000).select(
        nullable_id.cast("int").alias("id"), F.lit(1).alias("a.b")
    )
    lookup_df = spark.range(0, 20_000, 10).select(
        F.struct(nullable_id.alias("id")).alias("key"), F.lit(1).alias("n_rows"), "id"
    )
    joined_df = frames.join_sparse_lookup(df, F.struct("id"), lookup_df, "x")
    assert joined_df.columns == ["id", "a.b", "x"]
    expected = [(i or None, None if i % 10 else i) for i in range(20_000)]
    assert collect_multiset(
        joined_df.select("id", F.col("x.id").alias("found"))
    ) == make_multiset(*expected)
    assert shuffle_join_spy.call_args.args[0].count() <= most_shuffled


def test_row_numbers_are_contiguous_and_ties_span_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = columns(spark, group=["a"] * 400 + [None] * 3, value=[1] * 399 + [0, 3, 2, 1])
    numbered_df = frames.add_row_numbers(df, "number", ["value"], ["group"])
    expected = [("a", 0, 0), *(("a", 1, i) for i in range(1, 400))]
    assert collect_multiset(numbered_df) == make_multiset(
        *expected, (None, 1, 0), (None, 2, 1), (None, 3, 2)
    )
    assert (
        max(collect_multiset(numbered_df.select(F.spark_partition_id())).values()) < 200
    )
