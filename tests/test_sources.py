"""Tests for reading tables, sheets and feed responses. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import os
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworth import Tables
from tallyworth.sources import exports, feeds, sheets
from tallyworth.sources.tables import SchemaMismatchError
from tests.rows import (
    collect_multiset,
    make_multiset,
    day,
    entry,
    export,
    make_dataframe,
    payload,
)

PRICE_LINES = {
    "2020-12-31,Fund,1.5": ("ok", "Fund", Decimal("1.5")),
    '31-dec-2020,"a, ""b""",-2': ("ok", 'a, "b"', -2),
    '"2020-12-31"," x ","3"': ("ok", " x ", 3),
    ',"",': ("ok", None, None),
    ',"""",999999999.99999999': ("ok", '"', Decimal("999999999.99999999")),
    ",#back\\slash\rand return,0": ("ok", "#back\\slash\rand return", 0),
    ',"' + 'long, ""cell""' * 20000 + '",1': ("ok", 'long, "cell"' * 20000, 1),
    "2020-12-31,Fund": ("bad_shape", None, None),
    "never,Fund,x,": ("bad_shape", None, None),
    " ": ("bad_shape", None, None),
    '2020-12-31,"Fund,1': ("bad_shape", None, None),
    '2020-12-31,"Fund"s,1': ("bad_shape", None, None),
    '2020-12-31,Fu"nd,1': ("bad_shape", None, None),
    "2020-02-30,Fund,#N/A": ("bad_date", None, None),
    '2020-12-31,Fund,"1,250.00"': ("bad_number", None, None),
    "2020-12-31,Fund,1000000000": ("bad_number", None, None),
    "2020-12-31,Fund,0.123456789": ("bad_number", None, None),
    "2020-12-31,Fund,1e3": ("bad_number", None, None),
    "2020-12-31,Fund,1 ": ("bad_number", None, None),
}


def test_validates_line_shape_then_date_then_number(spark):
    exports_df = make_dataframe(
        spark, "workbook_exports", [export(asset_values=list(PRICE_LINES))]
    )
    lines = sheets.read_sheets(exports_df).orderBy("line_no").collect()
    assert [(line.status, line.name, line.value) for line in lines] == list(
        PRICE_LINES.values()
    )
    expected_raw = [
        None if status == "ok" else text for text, (status, *_) in PRICE_LINES.items()
    ]
    assert [line.line for line in lines] == expected_raw


CELLS = st.text(
    st.sampled_from(',"\r \\') | st.characters(codec="utf-8", exclude_characters="\n")
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(st.tuples(CELLS, CELLS, CELLS, CELLS), min_size=10, max_size=30)
)
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("Name", "Code", "Exchange", "Category"), *records])
    exports_df = make_dataframe(
        spark, "workbook_exports", [export(asset_info_csv=buffer.getvalue())]
    )
    asset_info_df = sheets.sheet_table(sheets.read_sheets(exports_df), "asset_info")
    expected = [tuple(cell or None for cell in record) for record in records]
    assert collect_multiset(
        asset_info_df, "name", "code", "exchange", "category"
    ) == make_multiset(*expected)


def test_line_numbers_include_header_and_empty_lines(spark):
    exports_df = make_dataframe(
        spark,
        "workbook_exports",
        [export(liabilities_csv="header\r\n,1\n\r\n\n,2\r\n")],
    )
    df = sheets.sheet_table(sheets.read_sheets(exports_df), "liabilities")
    assert collect_multiset(df, "line_no", "amount") == make_multiset((2, 1), (5, 2))
    assert (
        df.schema.simpleString()
        == sheets.sheet_table_schema("liabilities").simpleString()
    )


def test_latest_export_is_selected_by_time_then_name_then_id(spark):
    export_rows = [
        export("2020-01-01", "Finances (9).xlsx", export_id=9),
        export("2020-01-02", "Finances (10).xlsx", export_id=8),
        export("2020-01-02", "Finances (2).xlsx", export_id=2),
        export("2020-01-02", "Finances (2).xlsx", export_id=1),
        export("2020-01-03", "Finances.xlsx.part", export_id=3),
        export("2020-01-03", "finances.xlsx", export_id=4, portfolio_id=2),
    ]
    latest_df = exports.latest_export(
        make_dataframe(spark, "workbook_exports", export_rows)
    )
    assert collect_multiset(
        latest_df, "portfolio_id", "export_id", "candidates"
    ) == make_multiset((1, 2, 4))


def test_reads_one_row_per_export_folder(spark, tmp_path):
    for mtime, path in enumerate(
        [
            "7/Finances (2).xlsx/liabilities.csv",
            "7/Finances (1) é+%20.xlsx/liabilities.csv",
            "7/Finances (1) é+%20.xlsx/asset_info.csv",
            "7/Finances (2).xlsx/notes.csv",
            "drafts/Finances.xlsx/liabilities.csv",
        ],
        start=1_600_000_000,
    ):
        file = tmp_path / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"héader\n{file.stem}", encoding="utf-8")
        os.utime(file, (mtime, mtime))

    exports_df = exports.read_export_folders(spark, str(tmp_path))
    assert exports_df.count() == 2
    (latest,) = exports.load_selected_exports(
        exports.latest_export(exports_df), exports_df
    ).collect()
    assert (latest.portfolio_id, latest.file_name) == (7, "Finances (1) é+%20.xlsx")
    assert (latest.asset_info_csv, latest.ledger_entries_csv) == (
        "héader\nasset_info",
        None,
    )


VALID_RECORD = (
    '{"code":"AAA","close_date":"2020-12-31T00:00:00+1100","close_price":1.234567895}'
)


def test_skips_only_invalid_records(spark):
    invalid_records = [
        VALID_RECORD.replace("1.234567895", value)
        for value in ("null", "0", "1e9", '"n/a"', "[1]")
    ]
    invalid_records += [
        VALID_RECORD.replace("12-31", "02-30"),
        VALID_RECORD.replace('"AAA"', "null"),
        "null",
    ]
    invalid_records += ['"x"', "7", "[]", f"[{VALID_RECORD}]"]
    body = '{"data":[' + ",".join([*invalid_records, VALID_RECORD]) + "]}"
    quotes_df = feeds.read_quotes(
        make_dataframe(spark, "quote_payloads", [payload("asx", "other", body)])
    )
    assert collect_multiset(
        quotes_df, "code", "close_date", "close_price"
    ) == make_multiset(("AAA", day("2020-12-31"), Decimal("1.2345679")))


def test_skips_only_invalid_price_bars_and_crypto_quotes(spark):
    bars = {
        "2020-01-02": "n/a",
        "2020-01-03": {"4. close": "3"},
        "2020-01-06": [1],
        "x": 5,
    }
    coins = [
        "x",
        {"symbol": "A", "quote": "n/a"},
        {"symbol": "B", "quote": {"AUD": {"price": 4}}},
    ]
    payloads = [
        payload("us", "AAA", {feeds.US_SERIES: bars}),
        payload("crypto", None, {"data": coins}),
    ]
    quotes_df = feeds.read_quotes(make_dataframe(spark, "quote_payloads", payloads))
    assert collect_multiset(quotes_df, "code", "close_price") == make_multiset(
        ("AAA", 3), ("B", 4)
    )


def test_unquoted_numbers_preserve_precision(spark):
    prices = {
        "987654321.12345678": "987654321.12345678",
        "999999999.99999999": "999999999.99999999",
        "0.12345678499999999999": "0.12345678",
        "9.8765432112345678e8": "987654321.12345678",
    }
    templates = {
        "us": '{"Time Series (Daily)":{"2020-01-02":{"4. close" : # }}}',
        "asx": '{"data":[{"close_price":#,"code":"A","close_date":"2020-01-02"}]}',
        "crypto": '{"data":[0,{"symbol":"A","quote":{"AUD":{"price":#}}}]}',
    }
    payloads = [
        payload(feed, "A", templates[feed].replace("#", value))
        for feed in templates
        for value in prices
    ]
    quotes_df = feeds.read_quotes(make_dataframe(spark, "quote_payloads", payloads))
    assert collect_multiset(quotes_df, "close_price") == make_multiset(
        *[(Decimal(value),) for value in prices.values()] * 3
    )


def test_rejects_entire_response_on_malformed_json_or_schema_mismatch(spark):
    valid_body = '{"data":[' + VALID_RECORD + "]}"
    bodies = [valid_body[:length] for length in range(len(valid_body))]
    bodies += [
        None,
        valid_body + "x",
        valid_body + "}",
        valid_body * 2,
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
    ]
    bodies += [
        valid_body + suffix
        for suffix in (',"x":1', ',"x":null', ',"body":{}', ',"0":null}}')
    ]
    bodies += [
        valid_body.replace("}]", f',"open":{number}}}]')
        for number in ("NaN", "-Infinity", "01")
    ]
    payloads = [payload("asx", "AAA", body) for body in bodies] + [
        payload("ASX", "AAA", valid_body)
    ]
    responses_df = feeds.read_responses(
        make_dataframe(spark, "quote_payloads", payloads * 2)
    )
    assert feeds.explode_quotes(responses_df).count() == 0
    assert collect_multiset(
        feeds.failed_responses(responses_df), "body"
    ) == make_multiset(*zip([*bodies, valid_body]))


def test_check_schema_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    ledger_df = make_dataframe(
        spark, "ledger_entries", [entry("2020-01-01", "Fund", 1)]
    )
    mismatched_df = ledger_df.drop("unit_type").withColumn(
        "qty", ledger_df.qty.cast("double")
    )
    mismatched_df.write.parquet(str(tmp_path / "ledger_entries.parquet"))
    with pytest.raises(
        SchemaMismatchError, match="unit_type .* is missing; qty .* is double"
    ):
        Tables(spark, tmp_path).check_schema("ledger_entries")
