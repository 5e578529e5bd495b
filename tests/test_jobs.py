"""Test batch job outputs, failure recovery and idempotency."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyworth import Tables
from tallyworth.jobs import (
    dashboard,
    history,
    prices,
    progress,
    reports,
    reviews,
    workbooks,
)
from tallyworth.sinks.keyed_table import KeyedTable
from tests.comparison import assert_matches_sql
from tests.rows import (
    asx_payload,
    collect_multiset,
    make_multiset,
    balance,
    read_csv_records,
    day,
    entry,
    export,
    listing,
    payload,
    price,
    write_tables,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


def stored(spark, output_dir: Path, table_name: str, *columns: str) -> Counter:
    return collect_multiset(
        spark.read.parquet(str(output_dir / f"{table_name}.parquet")), *columns
    )


def group_by_portfolio(records: list[dict], column: str) -> list[list[str]]:
    groups = [
        (portfolio_id, list(rows))
        for portfolio_id, rows in groupby(records, itemgetter("portfolio_id"))
    ]
    assert (
        len(groups) == len(dict(groups)) > 1
    ), "each portfolio's rows should be together"
    return [[row[column] for row in rows] for _, rows in groups]


def test_holdings_are_sorted_by_descending_amount_across_files(
    spark, configure, messy_dir, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    holdings_df = reports.publish_holdings(Tables(spark, messy_dir), str(tmp_path))
    records = read_csv_records(tmp_path / "holdings")
    assert (
        len(records) == holdings_df.count() and list(records[0]) == holdings_df.columns
    )
    for amounts in group_by_portfolio(records, "amount"):
        assert amounts == sorted(
            amounts, key=lambda amount: Decimal(amount or "-inf"), reverse=True
        )
    assert stored(spark, tmp_path, "rejected_latest_prices")


def test_history_is_written_in_date_order(spark, messy_dir, tmp_path):
    history_df = reports.publish_history(Tables(spark, messy_dir), str(tmp_path))
    records = read_csv_records(tmp_path / "history")
    assert len(records) == history_df.count() and list(records[0]) == history_df.columns
    assert all(dates == sorted(dates) for dates in group_by_portfolio(records, "date"))
    assert stored(spark, tmp_path, "rejected_prices")


def test_dashboard_refresh_quarantines_bad_input_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    buy_lines = ["2020-01-01,Fund,index,units,buy,2"]
    exports = [
        export(
            "2020-01-01",
            ledger_entries=buy_lines * 5,
            cash_accounts=["2020-01-01,old account,9"],
        ),
        export(
            "2020-01-02",
            ledger_entries=[*buy_lines, "half a line"],
            asset_values=["2020-01-01,Fund,3"],
            liabilities=["2020-01-01,1"],
        ),
        export(
            portfolio_id=2,
            ledger_entries=buy_lines,
            asset_values=["2020-01-01,Fund,3", "2020-01-01,Fund,30"],
        ),
    ]
    input_dir = write_tables(
        tmp_path / "in", workbook_exports=exports, portfolio_params=[]
    )
    tables = Tables(spark, input_dir)
    (tmp_path / "notes.txt").write_text("not the job's")

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(dashboard, "write_history", Mock(side_effect=SimulatedJobFailure))
        dashboard.refresh_dashboard(tables, str(tmp_path))
    assert not (tmp_path / "refresh_summary.parquet").exists()
    summary_df = dashboard.refresh_dashboard(tables, str(tmp_path))

    assert collect_multiset(
        summary_df, "portfolio_id", "holdings_amount", "history_rows", "net_worth"
    ) == make_multiset((1, 6, 1, 5), (2, 0, 1, None))
    assert [row["amount"] for row in read_csv_records(tmp_path / "holdings")] == [
        "6.00000000"
    ]
    assert len(read_csv_records(tmp_path / "history")) == 2
    bad_lines = stored(
        spark, tmp_path / "workbooks", "bad_lines", "line_no", "reason", "line"
    )
    assert bad_lines == make_multiset((3, "bad_shape", "half a line"))
    assert stored(spark, tmp_path, "quarantined_prices", "line_no") == make_multiset(
        (2,), (3,)
    )
    assert (tmp_path / "notes.txt").exists()

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(dashboard, "write_history", Mock(side_effect=SimulatedJobFailure))
        dashboard.refresh_dashboard(tables, str(tmp_path))
    assert not stored(spark, tmp_path, "refresh_summary")


def test_workbook_load_overwrites_previous_load_and_is_readable_as_input(
    spark, tmp_path
):
    for modified_at, amount in (("2020-01-01", 1), ("2020-01-02", 2)):
        exports = [export(modified_at, liabilities=[f"2020-01-01,{amount}"])]
        input_dir = write_tables(tmp_path / "in", workbook_exports=exports)
        workbooks.load_workbooks(Tables(spark, input_dir), str(tmp_path))
    assert collect_multiset(
        Tables(spark, tmp_path / "workbooks").liabilities, "amount"
    ) == make_multiset((2,))


def test_asset_versions_track_exports_idempotently(spark, tmp_path):
    exports = [
        export("2020-01-01", export_id=1, asset_info=["Fund,OLD,,"]),
        export("2020-01-02", export_id=2),
        export("2020-01-03", export_id=3, asset_info=["Fund,TYPO,,", "Fund,OLD,,"]),
        export("2020-01-04", export_id=4, asset_info=["Fund,NEW,,"]),
        export("2020-01-05", export_id=5, asset_info=[]),
        export("2020-01-06", export_id=6, asset_info=["Fund,NEW,,"]),
    ]
    tables = Tables(spark, write_tables(tmp_path / "in", workbook_exports=exports))
    for _ in range(2):
        versions_df = workbooks.publish_asset_versions(tables, str(tmp_path))
        summary_df = versions_df.selectExpr(
            "version", "code", "export_id", "day(valid_to)"
        )
        assert collect_multiset(summary_df) == make_multiset(
            (1, "OLD", 1, 4), (2, "NEW", 4, 5), (3, "NEW", 6, None)
        )


def test_ledger_merge_replaces_whole_portfolios_atomically(
    spark, tmp_path, monkeypatch
):
    entries = [
        entry(None, "old", 1, portfolio_id=portfolio_id)
        for portfolio_id in (1, 1, 2, 3)
    ]
    input_dir = write_tables(
        tmp_path / "in", ledger_entries=entries, workbook_exports=[]
    )
    workbooks.merge_ledger(Tables(spark, input_dir), str(tmp_path))
    write_tables(
        tmp_path / "in",
        workbook_exports=[
            export(ledger_entries=[",new,,,,", ",new,,,,", "unreadable"]),
            export(portfolio_id=2, ledger_entries=[]),
            export("2019-01-01", portfolio_id=3, ledger_entries=[",superseded,,,,"]),
            export(portfolio_id=3),
            export(portfolio_id=4, ledger_entries=[",first,,,,"]),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(KeyedTable, "replace", Mock(side_effect=SimulatedJobFailure))
        workbooks.merge_ledger(Tables(spark, input_dir), str(tmp_path))
    assert collect_multiset(
        workbooks.get_ledger_table(spark, str(tmp_path)).read(), "name"
    ) == {("old",): 4}

    expected = {(1, "new"): 2, (3, "old"): 1, (4, "first"): 1}
    for _ in range(2):
        merged_df = workbooks.merge_ledger(Tables(spark, input_dir), str(tmp_path))
        assert collect_multiset(merged_df, "portfolio_id", "name") == expected
    assert stored(spark, tmp_path, "bad_ledger_lines", "line") == make_multiset(
        ("unreadable",)
    )
    assert Tables(spark, input_dir).ledger_entries.count() == 4

    late_entries = [
        entry(None, "late", 1, portfolio_id=portfolio_id) for portfolio_id in (3, 5)
    ]
    write_tables(tmp_path / "in", ledger_entries=late_entries)
    merged_df = workbooks.merge_ledger(Tables(spark, input_dir), str(tmp_path))
    assert collect_multiset(merged_df, "portfolio_id", "name") == expected | {
        (3, "late"): 1,
        (5, "late"): 1,
    }
    rewritten_df = workbooks.get_ledger_table(spark, str(tmp_path)).written_in(2)
    assert collect_multiset(rewritten_df, "portfolio_id") == {(3,): 2, (5,): 1}


def test_price_upsert_merges_price_lists_and_manual_prices_across_runs(spark, tmp_path):
    first_date = day("2020-12-30")
    second_date = day("2020-12-31")

    def upsert(run_date, **new_rows) -> Counter:
        tables = Tables(spark, write_tables(tmp_path / "in", **new_rows))
        merged_df = prices.upsert_price_list(tables, str(tmp_path), run_date)
        return collect_multiset(
            merged_df.filter("name != 'cash'"), "date", "name", "unit_price", "action"
        )

    merged_rows = upsert(
        first_date,
        asset_info=[
            listing("Fund", "AAA"),
            listing("Twice", "AAA"),
            listing("Twice", "BBB"),
        ],
        asset_values=[
            price(first_date, "Fund", 1),
            price(first_date, "House", 500),
            price(None, "House", 5),
        ],
        quote_payloads=[
            asx_payload("AAA", first_date, 2),
            asx_payload("BBB", first_date, 3),
            payload("asx", "CCC", "Closed for upkeep"),
        ],
    )
    assert merged_rows == make_multiset(
        (first_date, "Fund", 2, "updated"), (first_date, "House", 500, "kept")
    )
    assert stored(spark, tmp_path, "quarantined_prices", "reason") == {
        ("incomplete",): 1
    }
    assert stored(spark, tmp_path, "quarantined_quotes", "reason") == {
        ("conflicting",): 2
    }
    assert stored(spark, tmp_path, "failed_responses", "code") == make_multiset(
        ("CCC",)
    )
    assert {row["date"] for row in read_csv_records(tmp_path / "price_list")} == {
        "30-Dec-2020"
    }

    assert upsert(first_date) == make_multiset(
        (first_date, "Fund", 2, "kept"), (first_date, "House", 500, "kept")
    )

    entered_later = {"entered_at": "2021-01-01"}
    merged_rows = upsert(
        second_date,
        asset_values=[
            price(first_date, "House", 50, **entered_later),
            price(second_date, "House", 510, **entered_later),
        ],
        quote_payloads=[asx_payload("AAA", second_date, 4)],
    )
    assert merged_rows == make_multiset(
        (first_date, "Fund", 2, "kept"),
        (second_date, "Fund", 4, "inserted"),
        (second_date, "House", 510, "kept"),
    )


def test_upsert_of_late_arriving_prices_matches_fresh_run(spark, example, tmp_path):
    def upsert(output_subdir: str) -> Counter:
        merged_df = prices.upsert_price_list(
            Tables(spark, input_dir), str(tmp_path / output_subdir), run_date
        )
        return collect_multiset(merged_df.drop("action"))

    run_date = day("2020-12-31")
    entered_earlier = {"entered_at": "2019-01-01"}
    input_dir = example(
        asset_info=[listing("Fund", "AAA")],
        asset_values=[
            price("2020-01-01", "Fund", 1, portfolio_id=portfolio_id)
            for portfolio_id in (1, 2)
        ],
        quote_payloads=[asx_payload("AAA", run_date, 2)],
    ).folder
    upsert("kept")
    late_prices = [
        price(run_date, "Fund", 9, **entered_earlier),
        price("2019-01-01", "House", 5, **entered_earlier),
    ]
    write_tables(Path(input_dir), asset_values=late_prices)
    assert upsert("kept") == (expected := upsert("fresh")) and len(expected) == 5
    assert (
        prices.get_price_table(spark, str(tmp_path / "kept")).written_in(2).count() == 2
    )


def test_repricing_resumes_after_failure_between_steps(
    spark, messy_dir, tmp_path, monkeypatch
):
    job_args = (Tables(spark, messy_dir), str(tmp_path), day("2020-12-31"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(prices, "write_holdings", Mock(side_effect=SimulatedJobFailure))
        prices.reprice_holdings(*job_args)
    assert prices.get_price_table(spark, str(tmp_path)).read().count() > 0
    assert_matches_sql(
        prices.reprice_holdings(*job_args), "repriced_holdings", messy_dir
    )


@pytest.mark.parametrize("broadcast_limit", [0, progress.MAX_BROADCAST_PORTFOLIOS])
def test_incremental_history_refresh_matches_full_recomputation(
    spark, messy_dir, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(progress, "MAX_BROADCAST_PORTFOLIOS", broadcast_limit)
    tables = Tables(spark, messy_dir)
    for cutoff in (datetime(2020, 1, 1), datetime(2020, 12, 1), None):
        history.refresh_history(tables, str(tmp_path), cutoff)
    table = history.get_history_table(spark, str(tmp_path))
    assert_matches_sql(table.read(), "balance_history", messy_dir)
    assert 0 < table.written_in(2).count() < table.read().count()

    assert history.refresh_history(tables, str(tmp_path)).count() == 0
    assert table.last_commit().version == 2


def test_history_refresh_applies_late_arriving_rows_and_changed_params(
    spark, example, tmp_path
):
    portfolio_ids = (1, 2, 3)
    input_dir = example(
        ledger_entries=[
            entry("2020-01-01", "Fund", 1, portfolio_id=portfolio_id)
            for portfolio_id in portfolio_ids
        ],
        asset_values=[
            price("2020-01-01", "Fund", 10, portfolio_id=portfolio_id)
            for portfolio_id in portfolio_ids
        ],
        liabilities=[
            balance("2020-01-01", 0, portfolio_id=portfolio_id)
            for portfolio_id in portfolio_ids
        ],
    ).folder
    history.refresh_history(Tables(spark, input_dir), str(tmp_path))
    write_tables(
        Path(input_dir),
        ledger_entries=[entry("2020-01-01", "Fund", 5, entered_at="2019-12-31")],
        portfolio_params=[{"portfolio_id": 2, "opening_savings": 1}],
    )
    changes_df = history.refresh_history(Tables(spark, input_dir), str(tmp_path))
    assert collect_multiset(
        changes_df, "portfolio_id", "old_net_worth", "new_net_worth"
    ) == make_multiset((1, 10, 60))
    table = history.get_history_table(spark, str(tmp_path))
    assert_matches_sql(table.read(), "balance_history", input_dir)
    assert collect_multiset(table.written_in(1), "portfolio_id") == make_multiset(
        (1,), (2,)
    )


def test_late_price_conflict_can_delete_all_portfolio_history(spark, tmp_path):
    def refresh(**new_rows) -> Counter:
        tables = Tables(spark, write_tables(tmp_path / "in", **new_rows))
        return collect_multiset(
            history.refresh_history(tables, str(tmp_path)), "change"
        )

    changes = refresh(
        ledger_entries=[entry("2020-01-01", "Fund", 1, kind="loan drawdown")],
        asset_values=[price("2020-01-01", "Fund", 1)],
        cash_accounts=[],
        liabilities=[],
        portfolio_params=[],
    )
    assert changes == make_multiset(("inserted",))
    conflicting_price = price("2020-01-01", "Fund", 2, entered_at="2020-01-02")
    assert refresh(asset_values=[conflicting_price]) == make_multiset(("deleted",))


def test_reviews_write_flagged_entries_and_quarantined_prices(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        ledger_entries=[
            entry("2020-01-01", "Fund", 1),
            entry("2020-01-02", "Fund", 1, kind="sell"),
            entry("2020-01-03", "Fnud", None, "Index"),
        ],
        asset_info=[listing("Fund", "AAA")],
        asset_values=[
            price("2020-01-01", "Fund", unit_price) for unit_price in (1, 1, 2, None)
        ],
    )
    reviews.review_ledger(Tables(spark, input_dir), str(tmp_path))
    assert stored(spark, tmp_path, "rule_counts") == make_multiset(
        ("after_valuation", 2),
        ("wrong_sign", 1),
        ("missing_field", 1),
        ("unknown_class", 1),
        ("unlisted_asset", 1),
    )
    assert stored(spark, tmp_path, "flagged_entries", "name") == {
        ("Fund",): 2,
        ("Fnud",): 4,
    }
    reviews.review_prices(Tables(spark, input_dir), str(tmp_path))
    assert stored(spark, tmp_path, "quarantined_prices", "reason") == {
        ("conflicting",): 4
    }


def test_ledger_repair_is_auditable_and_idempotent(spark, example, tmp_path):
    ledger_rows = [
        entry("2020-01-01", "Fund", 1, entry_id=1),
        entry("2020-01-01", " fund", 1, "Index", entry_id=2),
        entry(
            "2020-01-01", "FUND", 2, "indx", None, "Buy\N{NO-BREAK SPACE}", entry_id=3
        ),
    ]
    price_rows = [
        price(None, name, None) for name in ("fund", "fund", "Fund", "Fund", "FUND")
    ]
    tables = Tables(
        spark, example(ledger_entries=ledger_rows, asset_values=price_rows).folder
    )
    repaired_df = reviews.repair_ledger(tables, str(tmp_path))
    assert collect_multiset(
        repaired_df, "entry_id", "name", "account_class", "duplicate_of", "action"
    ) == make_multiset(
        (1, "Fund", "index", None, "kept"),
        (2, "Fund", "index", 1, "dropped"),
        (3, "Fund", "indx", None, "repaired"),
    )
    assert stored(
        spark, tmp_path, "repair_log", "entry_id", "cell", "new_value"
    ) == make_multiset(
        (2, "name", "Fund"),
        (2, "account_class", "index"),
        (3, "name", "Fund"),
        (3, "transaction_type", "buy"),
    )
    assert stored(
        spark, tmp_path, "dropped_entries", "entry_id", "duplicate_of"
    ) == make_multiset((2, 1))

    tables.ledger_entries = spark.read.parquet(
        str(tmp_path / "repaired_ledger.parquet")
    )
    assert collect_multiset(
        reviews.repair_ledger(tables, str(tmp_path / "again")), "action"
    ) == {("kept",): 2}
