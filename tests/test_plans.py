"""Tests that the physical plans of the core reports remain scalable."""

from __future__ import annotations

import re
from operator import itemgetter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.analytics import ledger_audit, lots
from tallyworth.operators.positions import DAILY_ORDER
from tallyworth.plans import history_steps, positions
from tallyworth.plans.inputs import Inputs
from tallyworth.sources.exports import latest_export
from tests.rows import collect_multiset

REPORTS = ["holdings", "history", "valued", "trades", "monthly_net_worth", "closes"]


@pytest.fixture
def data(spark, sample_dir, configure) -> Inputs:
    """Return the sample inputs with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return Inputs(spark, sample_dir)


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


@pytest.mark.parametrize("report", REPORTS)
def test_plan_has_no_single_partition_broadcast_cartesian_or_python_udf(data, report):
    plan = get_final_plan(getattr(data, report))
    assert re.findall("SinglePartition|Broadcast|Cartesian|Python|Pandas", plan) == []


def test_holdings_scans_ledger_once_with_column_pruning(data):
    (scan,) = find_file_scans(get_final_plan(data.holdings), "ledger_entries")
    assert "entry_id" not in scan and "entered_at" not in scan


def test_history_scans_prices_once_for_positions_and_trades(data):
    assert len(find_file_scans(get_final_plan(data.history), "asset_values")) == 1


def test_history_limits_ledger_scans_and_shuffles(data):
    plan = get_final_plan(data.history)
    assert len(find_file_scans(plan, "ledger_entries")) <= 3
    assert len(re.findall(r"- Exchange ", plan)) <= 10


def test_history_steps_drop_intermediate_columns(spark, sample_dir):
    steps = (
        "daily_injections",
        "cumulative_injections",
        "align_series",
        "carry_savings",
    )
    for step in steps:
        assert "traded" not in getattr(history_steps, step)(spark, sample_dir).columns


@pytest.mark.parametrize(
    ("report", "tables"),
    [
        ("history", ["ledger_entries", "asset_values", "cash_accounts", "liabilities"]),
        (
            "monthly_net_worth",
            ["ledger_entries", "asset_values", "cash_accounts", "liabilities"],
        ),
        # In holdings, the price scan is too many joins deep for Spark to infer the filter.
        ("holdings", ["ledger_entries", "cash_accounts"]),
    ],
)
def test_portfolio_filter_is_pushed_down_to_scans(data, report, tables):
    portfolio_id = data.valuation_dates.first().portfolio_id
    plan = get_final_plan(
        getattr(data, report).where(F.col("portfolio_id") == portfolio_id)
    )
    for table in tables:
        assert {
            f"EqualTo(portfolio_id,{portfolio_id})" in scan
            for scan in find_file_scans(plan, table)
        } == {True}


def test_response_body_is_parsed_once_with_feed_schema(data):
    plan = get_final_plan(data.closes)
    # Each feed has two fallback from_json calls, evaluated only for malformed bodies.
    assert (
        plan.count("coalesce(filter(array(from_json("),
        plan.count("from_json("),
    ) == (4, 12)
    assert len(find_file_scans(plan, "quote_payloads")) == 1


def test_latest_export_prunes_csv_columns(data):
    (scan,) = find_file_scans(
        get_final_plan(latest_export(data.workbook_exports)), "workbook_exports"
    )
    assert "_csv" not in scan


def test_lot_matching_uses_no_join_and_one_shuffle_after_netting(data):
    plan = get_final_plan(lots.compute_fifo_realised_gains(data.flows, data.prices))
    assert (plan.count("Join"), plan.count("Exchange")) == (0, 3)


def test_daily_positions_are_sorted_across_partitions(spark, configure, messy_dir):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "16"})
    rows = positions.daily_positions(spark, messy_dir).collect()
    assert rows == sorted(rows, key=itemgetter(*DAILY_ORDER))


def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, configure, messy_dir
):
    """Sliced windows depend on partition IDs, which must be stable when only some tasks rerun."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    jvm_context = spark.sparkContext._jsc.sc()
    first_shuffle_id = jvm_context.newShuffleId()
    duplicates_df = ledger_audit.find_duplicate_entries(
        Inputs(spark, messy_dir).ledger_entries
    )
    expected = collect_multiset(duplicates_df)

    tracker = jvm_context.env().mapOutputTracker()
    lost_count = 0
    for shuffle_id in range(first_shuffle_id, jvm_context.newShuffleId()):
        if tracker.containsShuffle(shuffle_id):
            map_statuses = tracker.shuffleStatuses().apply(shuffle_id).mapStatuses()
            map_index = shuffle_id % len(map_statuses)
            tracker.unregisterMapOutput(
                shuffle_id, map_index, map_statuses[map_index].location()
            )
            lost_count += 1
    assert lost_count >= 5 and collect_multiset(duplicates_df) == expected
