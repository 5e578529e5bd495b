"""Tests that expensive stages stay balanced under data skew with AQE coalescing enabled."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.analytics import names, similarity
from tallyworth.operators import matrices
from tallyworth.operators.co_occurrence import count_co_occurrences
from tallyworth.operators.joins import tiled_join
from tallyworth.workspace import materialize
from tests.activity import SparkActivityTracker


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def is_balanced(row_counts: list[int]) -> bool:
    return max(row_counts) < sum(row_counts) / 5


def test_tiled_join_emits_each_pair_once(spark):
    left_df = spark.range(300).selectExpr("least(id, 3) AS key", "id AS one")
    right_df = spark.range(1, 200).selectExpr("least(id, 3) AS key", "id AS other")
    joined_df = tiled_join(left_df, right_df, ["key"], side=16)
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    assert is_balanced(count_rows_per_partition(joined_df))


@pytest.mark.parametrize(
    "wording", ["australiansharesfund%06d", "%06daustraliansharesfund"]
)
@pytest.mark.parametrize(("distance", "slip"), [(1, "sharez"), (2, "zharez")])
def test_fuzzy_match_limits_candidates_with_common_substrings(
    spark, wording, distance, slip
):
    name_col = F.format_string(wording, "id").alias("known")
    known_df = materialize(
        spark.range(20_000).select(F.lit(1).alias("portfolio_id"), name_col)
    )
    typos_df = known_df.selectExpr(
        "portfolio_id", f"replace(known, 'shares', '{slip}') AS typed"
    )
    pair_counts = count_rows_per_partition(
        names.find_fuzzy_match_candidates(typos_df, known_df, distance)
    )
    assert is_balanced(pair_counts) and 20_000 <= sum(pair_counts) < 20_000**2 / 50


def test_positions_wide_balances_large_portfolio_across_partitions(spark):
    positions_df = spark.range(3000).selectExpr(
        "1L AS portfolio_id",
        "string(id) AS name",
        "'index' AS account_class",
        "'units' AS unit_type",
        "date_from_unix_date(int(id % 500)) AS date",
        "id AS qty_cum",
    )
    assert is_balanced(
        count_rows_per_partition(matrices.positions_wide(materialize(positions_df)))
    )


def test_co_occurrence_balances_large_groups_across_tasks(spark):
    members_df = spark.range(3000).selectExpr("id % 3 AS group", "id AS item")
    activity = SparkActivityTracker(spark)
    assert count_co_occurrences(members_df, min_groups=3, tile_side=64).count() == 0
    pair_counts = activity.busiest_stage_tasks()
    assert is_balanced(pair_counts) and sum(pair_counts) == 1000 * 999 // 2


def test_similarity_join_limits_candidates_for_large_unrelated_sets(spark, monkeypatch):
    pair_counts = []

    def tiled_join_spy(*args) -> DataFrame:
        pair_counts.extend(count_rows_per_partition(joined_df := tiled_join(*args)))
        return joined_df

    monkeypatch.setattr(similarity, "tiled_join", tiled_join_spy)
    asset_info_df = spark.range(3000 * 40).selectExpr(
        "id % 3000 AS portfolio_id", "string(pmod(xxhash64(id), 1000)) AS code"
    )
    assert similarity.find_similar_portfolios(asset_info_df).count() == 0
    assert is_balanced(pair_counts) and sum(pair_counts) < 3000**2 / 10
