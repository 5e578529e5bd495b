"""Helpers for building small synthetic test corpora and inspecting results."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyworth.llm.queries import get_reference_sql

SYLLABLES = "ta re mi on el sa ku ing ver lo an pe dor is um".split()


def words(count: int, seed: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    """Generate `count` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate a string of `count` space-separated synthetic words."""
    return " ".join(words(count, seed, syllables))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with unique placeholder tokens."""
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed}x{i}"
    return " ".join(tokens)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **extra_columns,
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table)


def collect_sorted_column(df: DataFrame, column: str, sort_key: str = "doc_id") -> list:
    """Collect the values of `column`, ordered by `sort_key`."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[sort_key])]


def run_reference_sql(query_name: str, data_dir: str) -> Counter:
    """Run a reference query on the documents in `data_dir` and return its rows as a multiset."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return Counter(conn.sql(get_reference_sql(query_name)).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
