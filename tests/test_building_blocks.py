"""Tests for the general-purpose operators against brute-force baselines and with skewed keys."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyworth.operators import components
from tallyworth.operators.bundles import value_trade_groups
from tallyworth.operators.co_occurrence import count_co_occurrences
from tallyworth.operators.joins import asof_join, asof_lookup, lookup
from tallyworth.operators.prices import accepted_prices
from tallyworth.operators.runs import summarise_runs
from tallyworth.operators.sliced_window import SLICE_COLUMN, SlicedWindow
from tallyworth.operators.valuation import valued_trades
from tests.rows import (
    collect_multiset,
    make_multiset,
    columns,
    entry,
    make_dataframe,
    price,
)

MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_enables_aqe_skew_join_where_plain_join_does_not(spark, configure, how):
    configure(
        {
            **MANY_PARTITIONS,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 40000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    lookup_df = spark.range(40000).groupBy((F.col("id") % 30000).alias("key")).count()

    def collect_and_detect_skew_join(joined):
        result = joined.groupBy("key").agg(*map(F.max, joined.columns))
        return (
            collect_multiset(result),
            "skew=true" in result._jdf.queryExecution().executedPlan().toString(),
        )

    expected, baseline_used_skew_join = collect_and_detect_skew_join(
        skewed_df.join(lookup_df, "key", how)
    )
    assert collect_and_detect_skew_join(lookup(skewed_df, lookup_df, ["key"], how)) == (
        expected,
        True,
    )
    assert how == "left_semi" or not baseline_used_skew_join


@pytest.mark.parametrize("join", [asof_join, asof_lookup])
def test_asof_matches_latest_row_even_if_value_is_null(spark, join):
    series = columns(
        spark, key=["a", "a", "a", "b"], date=[2, 4, 6, 1], value=[20, None, 60, 10]
    )
    df = columns(spark, key=["a"] * 6 + ["c"], date=[1, 2, 3, 3, 5, 9, 9])
    assert collect_multiset(
        join(df, series, ["key"]), "date", "value"
    ) == make_multiset(
        (1, None), (2, 20), (3, 20), (3, 20), (5, None), (9, 60), (9, None)
    )


def test_sliced_window_matches_native_window_and_splits_hot_key(spark, configure):
    configure(MANY_PARTITIONS)
    rng = random.Random(0)
    num_rows = 600
    df = columns(
        spark,
        key=[rng.choice([7, 7, None, rng.randrange(100)]) for _ in range(num_rows)],
        turn=rng.sample(range(num_rows), num_rows),
        value=[rng.randrange(9) for _ in range(num_rows)],
        rare=[
            rng.randrange(9) if rng.random() < 0.02 else None for _ in range(num_rows)
        ],
    )
    sliced_window = SlicedWindow(["key"], [F.desc("turn")])
    actual = sliced_window.lag(sliced_window.slice(df), "before", "turn")
    actual = sliced_window.lead(
        sliced_window.running_sums(actual, sum=F.col("value")), "after", "rare"
    )
    actual = sliced_window.carry_forward(actual, carried=F.col("rare"))

    native_window = Window.partitionBy("key").orderBy(F.desc("turn"))
    expected = df.select(
        "turn",
        F.lag("turn").over(native_window).alias("before"),
        F.lead("rare").over(native_window).alias("after"),
        F.sum("value").over(native_window).alias("sum"),
        F.sum("value").over(Window.partitionBy("key")).alias("sum_overall"),
        F.last("rare", ignorenulls=True).over(native_window).alias("carried"),
    )
    assert collect_multiset(actual, *expected.columns) == collect_multiset(expected)
    assert (
        max(collect_multiset(sliced_window.slice(df), "key", SLICE_COLUMN).values())
        < num_rows / 10
    )


def test_trade_group_value_equals_sum_of_individually_rounded_entries(spark):
    quantities = [
        "0.5",
        "7.5",
        "-0.5",
        "-2.5",
        "0",
        "3",
        "-3",
        "0.33333333",
        "99999.33333333",
    ]
    unit_prices = {"A": "0.00000001", "B": "0.48312245", "C": "-999999999.99999999"}
    ledger = [
        entry("2020-01-01", name, qty) for name in unit_prices for qty in quantities
    ] * 101
    ledger = make_dataframe(spark, "ledger_entries", ledger)
    asset_values = make_dataframe(
        spark,
        "asset_values",
        [price("2020-01-01", *item) for item in unit_prices.items()],
    )

    def collect_totals(df):
        return collect_multiset(
            df.groupBy("name", F.signum("qty")).agg(F.sum("injection"))
        )

    trade_groups = value_trade_groups(ledger, accepted_prices(asset_values))
    assert collect_totals(trade_groups) == collect_totals(
        valued_trades(ledger, asset_values)
    )
    assert trade_groups.count() == 3 * 6


def test_summarise_runs_aggregates_consecutive_rows(spark):
    series = columns(
        spark, key=[1] * 5 + [2], date=[1, 2, 4, 5, 9, 1], value=[3, 1, -1, 2, 2, -5]
    )
    runs = summarise_runs(series, ["key"], F.col("value") > 0, F.sum("value"))
    assert collect_multiset(runs) == make_multiset(
        (1, True, 1, 2, 4, 4),
        (1, False, 4, 4, 5, -1),
        (1, True, 5, 9, None, 4),
        (2, False, 1, 1, None, -5),
    )


def test_components_match_union_find_and_converge_quickly_on_long_chain(
    spark, monkeypatch
):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1400), 400)
    edges = list(zip(chain, chain[1:])) + [(999, leaf) for leaf in range(500, 800)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [
        (300, 300)
    ]

    parents = {node: node for edge in edges for node in edge}

    def find_root(node: int) -> int:
        return node if parents[node] == node else find_root(parents[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low

    iterations = []
    large_star = components._large_star
    monkeypatch.setattr(
        components,
        "_large_star",
        lambda edges_df: iterations.append(1) or large_star(edges_df),
    )
    a, b = map(list, zip(*edges))
    roots = components.component_roots(columns(spark, a=a, b=b), "a", "b")
    assert collect_multiset(roots) == Counter(
        (node, find_root(node)) for node in parents if find_root(node) != node
    )
    assert len(iterations) <= 12


@pytest.mark.parametrize("min_groups", [1, 2, 3])
def test_co_occurrences_match_brute_force_across_tiles(spark, min_groups):
    rng = random.Random(min_groups)
    groups = [
        rng.sample(range(60), size) for size in [60, 45, 45, 30, 1, *range(1, 12)]
    ]
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    members = columns(
        spark,
        group=[group_id for group_id, items in enumerate(groups) for _ in items],
        item=[item for items in groups for item in items],
    )
    expected = Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_groups
    )
    assert (
        collect_multiset(count_co_occurrences(members, min_groups, tile_side=7))
        == expected
    )
