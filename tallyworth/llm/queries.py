"""Queries that run each operator on a full corpus table with production settings.

The folder holds `<table>.parquet` for `documents`, `pages`, `embeddings`, `labels` and `benchmark`.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworth.llm.decontamination import find_benchmark_items
from tallyworth.llm.html_extraction import extract_main_text
from tallyworth.llm.language import fit_language_model, identify_language
from tallyworth.llm.licenses import BASE_NOTICES, scan_licenses
from tallyworth.llm.mixing import MixtureConfig, mix_sources, word_count
from tallyworth.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tallyworth.llm.neighbours import find_nearest_neighbours
from tallyworth.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    score_quality,
)
from tallyworth.llm.sharding import assign_shards, shard_for_key
from tallyworth.llm.token_output import read_tokens, write_tokens
from tallyworth.workspace import materialize, new_folder

SHARD_COUNT = 24
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MIXTURE = MixtureConfig(weights=(5, 2, 1))

# Documents have no URL, so use the source as the host and the language as the path.
SITE_LEVELS = {"host": "source", "path": "lang"}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def get_reference_sql(name: str) -> str:
    """Load the brute-force DuckDB query that tests use to compute expected results."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether to keep it."""
    documents = read_table(spark, folder, "documents")
    classifier = fit_quality_classifier(documents, read_table(spark, folder, "labels"))
    scored = score_quality(documents, classifier, **SITE_LEVELS)
    keep = (F.col("score") >= QUALITY_THRESHOLD).alias("keep")
    return scored.select("doc_id", keep, "score", "text_score", "site_prior")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    documents = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(documents, SimilarityConfig(shingle_words=2))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and benchmark item ids."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_benchmark_items(*tables).select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("overlaps.containment")).alias("containment"),
        F.array_distinct("overlaps.item_id").alias("item_ids"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2, 1."""
    documents = read_table(spark, folder, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mixed = mix_sources(sizes, MIXTURE, size="size")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added.

    `size` is the stored record size: the text length in bytes plus eight bytes for the id.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = shard_for_key("doc_id", SHARD_COUNT + 1)
    return assign_shards(records, SHARD_COUNT).withColumn("grown_shard", new_shard)


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write bit-packed token files and read back each document's offset, length and checksum."""
    return pack_and_verify(
        read_table(spark, folder, "documents"), new_folder(spark, "tokens")
    )


def pack_and_verify(
    documents: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to `output_dir` and read back `(doc_id, start, n_tokens, ids_crc32)`.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(documents, output_dir, tokenizer_path, EOS_TOKEN_ID)
    tokens = read_tokens(documents.sparkSession, output_dir, as_bytes=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` third."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document, with the position of every notice.

    The base metrics count only exact matches of the four most common licences. `labels` also
    includes fuzzy matches and other notices. `score` is the best match score, or 0 with no match.
    """

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    phrases = [notice.phrase for notice in BASE_NOTICES]
    exact = F.filter(
        "notices", lambda match: (match["edits"] == 0) & match["phrase"].isin(phrases)
    )
    scanned = scan_licenses(read_table(spark, folder, "documents")).withColumn(
        "base", exact
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels(F.col("base")).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
        "notices",
    )
