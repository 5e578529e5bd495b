"""End-to-end tests of the five pipeline stages, using sample documents and injected test cases."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import replace_random_words, prose

JUNK, COPY, NEAR_COPY, LEAK, BLANK = range(10**6, 10**6 + 5)


def run_pipeline_in_dir(spark, data_dir, **tables: pa.Table) -> dict[str, pa.Table]:
    """Run the pipeline on the given tables and return each stage's output by stage name."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "new_folder", lambda _, prefix: str(data_dir / prefix)
        )
        corpus_pipeline.run(spark, str(data_dir))
    return {
        name: pq.read_table(data_dir / "pipeline" / name)
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture(scope="module")
def tables(larger_sample_dir) -> dict[str, pa.Table]:
    names = ("documents", "labels", "benchmark")
    return {
        name: pq.read_table(f"{larger_sample_dir}/{name}.parquet") for name in names
    }


@pytest.fixture(scope="module")
def written(spark, tables, tmp_path_factory) -> dict[str, pa.Table]:
    high_quality_ids = {
        row["doc_id"] for row in tables["labels"].to_pylist() if row["quality"]
    }
    rows = tables["documents"].to_pylist()
    base_doc = next(
        row
        for row in rows
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 3000
    )
    injected_texts = {
        JUNK: "Spam " * 300,
        COPY: base_doc["text"],
        NEAR_COPY: replace_random_words(base_doc["text"], 3, 0),
        LEAK: f"{base_doc['text'][:900]} {tables['benchmark']['text'][0]}",
        BLANK: None,
    }
    rows += [
        base_doc | {"doc_id": doc_id, "text": text}
        for doc_id, text in injected_texts.items()
    ]
    documents = pa.Table.from_pylist(rows, tables["documents"].schema)
    return run_pipeline_in_dir(
        spark, tmp_path_factory.mktemp("corpus"), **tables | {"documents": documents}
    )


def test_each_filter_removes_its_injected_cases_and_keeps_most_documents(
    tables, written
):
    filter_stages = ("quality", "near_dedup", "decontamination")
    retained_ids = [set(written[name]["doc_id"].to_pylist()) for name in filter_stages]
    retained_injected_ids = [
        {doc_id for doc_id in ids if doc_id >= JUNK} for ids in retained_ids
    ]
    assert retained_injected_ids == [{COPY, NEAR_COPY, LEAK}, {LEAK}, set()]
    assert len(retained_ids[0]) > 0.8 * len(tables["documents"])
    assert all(
        after < before and len(after) > 0.8 * len(before)
        for before, after in pairwise(retained_ids)
    )


def test_stages_preserve_document_values_and_columns(tables, written):
    originals_by_id = {row["doc_id"]: row for row in tables["documents"].to_pylist()}
    assert all(
        row == originals_by_id[row["doc_id"]] for row in written["mixing"].to_pylist()
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert written[name].column_names == tables["documents"].column_names


def test_token_output_includes_every_resampled_copy(written):
    copy_counts = Counter(written["mixing"]["doc_id"].to_pylist())
    assert set(copy_counts) < set(written["decontamination"]["doc_id"].to_pylist())
    assert set(copy_counts.values()) == {1, 2, 3}
    token_index = written["token_output"].sort_by("start").to_pydict()
    assert token_index["doc_id"] == sorted(copy_counts.elements())
    assert token_index["start"] == list(
        accumulate(token_index["n_tokens"][:-1], initial=0)
    )


def test_pipeline_handles_edge_cases_and_column_name_collisions(
    spark, tables, tmp_path
):
    texts = ["twice", "twice", "no id", None, " ", prose(100_000, 1), "a tie", "a tie"]
    colliding_columns = [
        "key",
        "size",
        "score",
        "row",
        "node",
        "copies",
        "origin",
        "a.b",
        "_mix",
        "_SITE_key",
    ]
    documents = pa.table(
        {
            "doc_id": [1, 1, None, 2, 3, 4, 6, 5],
            "text": texts,
            **dict.fromkeys(
                ["lang", "source", *colliding_columns],
                pa.nulls(len(texts), pa.string()),
            ),
        }
    )
    unlabelled_tables = tables | {
        "documents": documents,
        "labels": tables["labels"][:0],
    }
    outputs = run_pipeline_in_dir(spark, tmp_path, **unlabelled_tables)
    assert outputs["mixing"].column_names == documents.column_names
    assert outputs["token_output"].sort_by("start")["doc_id"].to_pylist() == [
        None,
        1,
        4,
        5,
    ]


def test_pipeline_handles_empty_tables(spark, tables, tmp_path):
    outputs = run_pipeline_in_dir(
        spark, tmp_path, **{name: table[:0] for name, table in tables.items()}
    )
    assert [len(table) for table in outputs.values()] == [0] * 5
