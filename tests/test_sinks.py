"""Tests for CSV reports, keyed tables and the shared checkpoint directory."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyworth import workspace
from tallyworth.sinks import reports
from tallyworth.sinks.keyed_table import KeyedTable
from tallyworth.sinks.small_files import SmallFileStore
from tests.activity import SparkActivityTracker
from tests.rows import (
    collect_multiset,
    make_multiset,
    columns,
    read_csv_records,
    make_dataframe,
    price,
)


def test_csv_round_trip_preserves_special_characters_and_small_decimals(
    spark, tmp_path
):
    names = [
        None,
        "",
        " padded ",
        'a, "b"',
        '"',
        "two\nlines",
        "x\r\ny",
        "back\\",
        "#1",
        "𝄞 é",
    ]
    prices = ["0", "0.00000001", "-0.0000009", "123456789.5", None] * 2
    df = make_dataframe(
        spark,
        "asset_values",
        [price("2020-12-31", *pair) for pair in zip(names, prices)],
    )
    df = df.select("name", "date", "unit_price").coalesce(1)
    reports.write_csv(df, str(tmp_path), "report")

    assert collect_multiset(
        reports.read_csv(spark, str(tmp_path / "report"), df.schema)
    ) == collect_multiset(df)
    records = read_csv_records(tmp_path / "report")
    assert [record["name"] for record in records] == [name or "" for name in names]
    expected_prices = [
        "" if value is None else f"{Decimal(value):.8f}" for value in prices
    ]
    assert [record["unit_price"] for record in records] == expected_prices


def test_overwrites_only_output_written_by_library(spark, tmp_path):
    for value in (1, 2):
        written_df = reports.write_table(
            columns(spark, value=[value]), str(tmp_path), "ours"
        )
    assert collect_multiset(written_df) == make_multiset((2,))

    (tmp_path / "history").mkdir()
    (tmp_path / "history" / "diary.txt").touch()
    with pytest.raises(FileExistsError):
        reports.write_csv(written_df, str(tmp_path), "history")
    assert (tmp_path / "history" / "diary.txt").exists()


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path), "key BIGINT, value STRING", ["key"], merge_after=4
    )


def test_replace_overwrites_all_rows_for_key_and_retains_old_versions(spark, table):
    assert collect_multiset(table.read()) == make_multiset()
    table.replace(
        columns(spark, key=[1, 1, 2, 3], value=["a", "b", "c", "d"]), note={"read": 5}
    )
    table.replace(
        columns(spark, key=[1, 4], value=["e", None]), columns(spark, key=[1, 2])
    )
    table.append(columns(spark, key=[1, 2], value=["f", "g"]))

    assert collect_multiset(table.read()) == make_multiset(
        (1, "e"), (1, "f"), (2, "g"), (3, "d"), (4, None)
    )
    assert collect_multiset(table.read(up_to=1)) == make_multiset(
        (1, "e"), (3, "d"), (4, None)
    )
    assert collect_multiset(
        table.read_keys(columns(spark, key=[3, 3, 5]))
    ) == make_multiset((3, "d"))
    assert table.last_commit().note == {"read": 5}


def test_append_is_idempotent_per_version(spark, table):
    for value in ("first try", "replay"):
        table.append(columns(spark, key=[1], value=[value]), version=7)
    assert collect_multiset(table.read()) == make_multiset((1, "first try"))


def test_uncommitted_write_is_not_visible(spark, table, monkeypatch):
    table.replace(columns(spark, key=[1], value=["old"]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SmallFileStore, "publish", Mock(side_effect=OSError))
        table.replace(columns(spark, key=[1, 2], value=["lost", "lost"]))
    table.replace(columns(spark, key=[3], value=["new"]))
    assert collect_multiset(table.read()) == make_multiset((1, "old"), (3, "new"))
    assert len(table.unused_folders()) == 1


def test_compaction_merges_commits_into_one_layer(spark, table):
    for version in range(4):
        table.replace(columns(spark, key=[0, version + 1], value=[str(version)] * 2))
    assert len(table.last_commit().layers) == 1
    assert collect_multiset(table.read()) == make_multiset(
        (0, "3"), (1, "0"), (2, "1"), (3, "2"), (4, "3")
    )
    assert collect_multiset(table.written_in(3)) == make_multiset((0, "3"), (4, "3"))


def test_small_appends_do_not_scan_or_rewrite_base_layer(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "16"})
    table = KeyedTable(spark, str(tmp_path), "key BIGINT, value STRING", ["key"])
    table.append(
        spark.range(100_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    (base_layer,) = table.last_commit().layers
    configure({"spark.sql.shuffle.partitions": "2"})
    for key in range(100):
        table.append(columns(spark, key=[key], value=["more"]))

    layers = table.last_commit().layers
    assert layers[0] == base_layer and len(layers) < 16
    assert (
        spark.read.parquet(str(tmp_path / "data"), recursiveFileLookup=True).count()
        < 101_000
    )
    activity = SparkActivityTracker(spark)
    assert table.read_keys(columns(spark, key=[7])).count() == 2
    assert 0 < activity.rows_read() < 100_000 / 12


def test_compacted_layers_mask_only_replaced_and_deleted_keys(spark, table):
    table.append(spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"))
    table.replace(columns(spark, key=[1], value=["a"]), cleared=columns(spark, key=[2]))
    table.append(columns(spark, key=[1, 3], value=["b", "c"]))
    table.replace(columns(spark, key=[0], value=["d"]))
    table.replace(columns(spark, key=[0], value=["e"]))
    assert len(table.last_commit().layers) == 2
    df = (
        table.read()
        .filter("key < 4")
        .selectExpr("key", "if(length(value) = 1, value, 'old')")
    )
    assert collect_multiset(df) == make_multiset(
        (0, "e"), (1, "a"), (1, "b"), (3, "c"), (3, "old")
    )


def test_lists_commits_only_when_pointer_is_corrupt(
    spark, table, tmp_path, monkeypatch
):
    for _ in range(2):
        table.append(columns(spark, key=[1], value=["a"]))
    with monkeypatch.context() as patch:
        patch.setattr(SmallFileStore, "last_name", Mock(side_effect=AssertionError))
        assert (table.last_commit().version, table.last_commit(up_to=0).version) == (
            1,
            0,
        )
    (tmp_path / "commits" / "newest").write_text("[0")
    assert table.last_commit().version == 1


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    store = SmallFileStore(spark, str(tmp_path / "new"))
    store.publish("0.json", "first é")
    with pytest.raises(FileExistsError):
        store.publish("0.json", "second")
    assert (store.names("*.json"), store.read("0.json")) == (["0.json"], "first é")


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_checkpoint_dir_is_read_from_session_config():
    session = make_mock_session("yarn", "hdfs://shared/scratch/")
    assert workspace.new_folder(session, "report").startswith(
        "hdfs://shared/scratch/report-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://shared/scratch/"
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        workspace.get_checkpoint_dir(make_mock_session("local[2]", None))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_mock_session("yarn", None))
