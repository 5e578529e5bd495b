"""Near-duplicate detection with b-bit MinHash (Li and König, 2010) and a multi-index Hamming join.

1. Compute a fingerprint and a MinHash signature of each text's word shingle set in one scan.
2. Deduplicate identical shingle sets, so exact copies share a single signature.
3. Group signatures within the Hamming radius of each other into candidate components.
4. Re-read only the candidate texts and verify matches against their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.functions.columns import ordered_window
from tallyworth.llm.batches import RaggedArray, from_binary, map_texts
from tallyworth.llm.frames import join_lookup, join_sparse_lookup, unique_column_name
from tallyworth.llm.hamming_join import (
    MAX_CHUNK_LENGTH,
    MultiIndex,
    find_hamming_components,
)
from tallyworth.llm.shingles import (
    unique_per_row,
    generate_minhash_multipliers,
    mix64,
    hash_shingles,
    hash_words,
)
from tallyworth.llm.tiles import BLOCK_NODES, connected_components_by_group
from tallyworth.operators.joins import lookup
from tallyworth.workspace import (
    materialize,
    materialize_with_row_ids,
    get_shuffle_partitions,
)

# Maximum number of shingles in a block of sets compared within one task.
BLOCK_SHINGLES = 200_000

_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "fingerprint": pa.binary(), "signature": pa.binary()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have a Jaccard index of at least `similarity`.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. The join finds every pair
    of signatures within its radius, but MinHash is probabilistic: `max_miss` bounds the false
    negative probability for a pair exactly at the similarity threshold.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    max_miss: float = 2e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Shingles need a word, and the similarity must be a share above 0."
            )

    @property
    def least_share(self) -> Fraction:
        """The similarity threshold as a fraction, to avoid rounding errors in comparisons."""
        return Fraction(self.similarity).limit_denominator(1_000_000)

    def miss_chance(self, index: MultiIndex) -> float:
        """Return the probability that a pair at the threshold falls outside the index radius."""
        p_mismatch = (1 - self.similarity) * (1 - 1 / 256)
        n = index.symbols
        return sum(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(index.radius + 1, n + 1)
        )

    def index(self) -> MultiIndex:
        """Return the index with the longest chunks (smallest buckets) that satisfies `max_miss`."""
        for length in range(MAX_CHUNK_LENGTH, 1, -1):
            if (
                self.miss_chance(index := MultiIndex(chunk_symbols=length))
                <= self.max_miss
            ):
                return index
        raise ValueError(f"A similarity of {self.similarity} is too low to be indexed.")

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text."""
        return unique_per_row(
            hash_shingles(hash_words(pc.ascii_lower(texts)), self.shingle_words)
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit fingerprint and 8-bit MinHash signature of each shingle set."""
        sets = self.sets(texts)
        multipliers = generate_minhash_multipliers(self.index().symbols, self.seed)
        values = sets.values.astype(np.uint32)
        non_empty = sets.sizes > 0
        starts = sets.bounds[:-1][non_empty]
        minhashes = np.zeros((len(texts), len(multipliers)), np.uint64)
        for position, multiplier in enumerate(multipliers):
            minhashes[non_empty, position] = np.minimum.reduceat(
                values * multiplier, starts
            )
        symbols = mix64(minhashes).astype(np.uint8)
        signatures = RaggedArray(
            symbols.ravel(), np.arange(len(texts) + 1) * len(multipliers)
        )
        fingerprints = [
            xxhash.xxh3_128_digest(sets.row(index)) for index in range(len(texts))
        ]
        columns = [
            sets.sizes,
            pa.array(fingerprints, pa.binary()),
            signatures.to_binary(),
        ]
        return pa.StructArray.from_arrays(columns, _SKETCH_TYPE.names)

    def compare(self, payloads: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build an exact Jaccard threshold predicate for the non-empty shingle sets of one tile."""
        sets = from_binary(payloads, np.uint64)
        sizes, threshold = sets.sizes, self.least_share
        vocabulary, codes = np.unique(sets.values, return_inverse=True)

        def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
            present = np.zeros(len(vocabulary), np.int32)
            present[codes[sets.bounds[index] : sets.bounds[index + 1]]] = 1
            overlap = np.add.reduceat(present[codes], sets.bounds[:-1], dtype=np.int64)[
                candidates
            ]
            union_size = sizes[index] + sizes[candidates] - overlap
            return threshold.denominator * overlap >= threshold.numerator * union_size

        return is_similar


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicates and return each row's key, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest key in the row's connected component, and `kept` is true when it
    equals the row's own key. A text shorter than the shingle width yields one shingle. Null or blank
    texts yield none and never match. Rows with duplicate keys are treated as separate documents, and
    null keys sort last. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _assign_representatives(documents, config, key, text).select(
        F.col("row.id").alias(key),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
        F.col("row.id").eqNullSafe(F.col("leader.id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `find_near_duplicate_groups`.

    The row with the smallest key is kept. Rows with the same key and text are also deduplicated.
    """
    row_stats = (
        _assign_representatives(documents, config, key, text)
        .groupBy(F.col("row").alias("key"))
        .agg(
            F.count("*").alias("n_rows"),
            F.max(F.col("row") == F.col("leader")).alias("leads"),
        )
    )
    duplicates = materialize(row_stats.filter(~F.col("leads") | (F.col("n_rows") > 1)))
    temp_col = unique_column_name(documents, "_exception")
    joined = join_sparse_lookup(
        documents, _row_identity(key, text), duplicates, temp_col
    )
    unique_rows = joined.filter(F.isnull(temp_col)).drop(temp_col)
    if duplicates.filter("leads").isEmpty():
        return unique_rows
    repeated = joined.filter(F.col(temp_col)["leads"]).withColumn(
        temp_col, _row_identity(key, text)
    )
    return unique_rows.union(repeated.dropDuplicates([temp_col]).drop(temp_col))


def _row_identity(key: str, text: str) -> Column:
    """Build a row identifier from the key and text hash, ordered for representative selection."""
    return F.struct(
        F.isnull(key).alias("unnamed"),
        F.col(key).alias("id"),
        F.xxhash64(text).alias("content"),
    )


def _assign_representatives(
    documents: DataFrame, config: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return `(row, n_shingles, leader)`, mapping each row's identifier to its representative's."""
    texts = documents.select(
        _row_identity(key, text).alias("row"), F.col(text).alias("text")
    )
    sketched = texts.select(
        "row", map_texts("text", config.sketch, _SKETCH_TYPE).alias("sketch")
    )
    sketches = materialize(sketched.select("row", "sketch.*"))
    nodes = _deduplicate_shingle_sets(sketches)
    roots = _verify_candidates(
        texts, nodes, find_hamming_components(nodes, config.index()), config
    )

    grouped = nodes.join(roots, "node", "left").filter(
        F.isnotnull("root") | (F.col("n_rows") > 1)
    )
    root_rows = nodes.select(F.col("node").alias("root"), F.col("row").alias("leader"))
    assigned = grouped.withColumn("root", F.coalesce("root", "node")).join(
        root_rows, "root"
    )
    representatives = materialize(
        assigned.select(F.col("fingerprint").alias("key"), "n_rows", "leader")
    )
    joined = join_lookup(sketches, F.col("fingerprint"), representatives, "found")
    representative = F.when(F.col("n_shingles") > 0, F.col("found.leader"))
    return joined.select(
        "row", "n_shingles", F.coalesce(representative, "row").alias("leader")
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, numbered by its smallest row identifier."""
    distinct = sketches.groupBy("fingerprint", "n_shingles", "signature").agg(
        F.count("*").alias("n_rows"), F.min("row").alias("row")
    )
    partitioned = distinct.repartitionByRange(get_shuffle_partitions(sketches), "row")
    return materialize_with_row_ids(partitioned.sortWithinPartitions("row"), "node")


def _verify_candidates(
    texts: DataFrame, nodes: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Refine the candidate components by exact Jaccard similarity and return `(node, root)`."""
    roots = components.select(F.col("root").alias("node"), "root").distinct()
    candidates = components.unionByName(roots).join(nodes, "node")
    load = F.greatest(F.lit(1 / BLOCK_NODES), F.col("n_shingles") / BLOCK_SHINGLES)
    renamed = candidates.withColumnsRenamed({"row": "key", "root": "group"})
    members = materialize(
        renamed.select("key", "n_rows", "node", "group", load.alias("load"))
    )
    matched = join_sparse_lookup(texts, F.col("row"), members, "member").filter(
        F.isnotnull("member")
    )
    # Deduplicate so that repeated rows contribute their text only once.
    unique_texts = matched.select(
        "member.group", "member.node", "member.load", "text"
    ).distinct()
    sets = map_texts("text", lambda batch: config.sets(batch).to_binary(), pa.binary())
    payloads = materialize(unique_texts.withColumn("payload", sets).drop("text"))
    return connected_components_by_group(
        payloads,
        config.compare,
        partial(_apply_prefix_filter, least=config.least_share),
    )


def _apply_prefix_filter(members: DataFrame, least: Fraction) -> DataFrame:
    """Return nodes that may match across labels, using prefix filtering (Xiao et al., 2008).

    Starting from their rarest shared shingle, two matching sets must each have enough shingles
    remaining to cover their overlap. This prunes pages that share only a template.
    """

    def decode_shingle_sets(payloads: pa.Array) -> pa.Array:
        values, offsets = from_binary(payloads, np.int64)
        return pa.ListArray.from_arrays(offsets, values)

    sets = members.withColumn(
        "set", F.arrow_udf(decode_shingle_sets, "array<long>")("payload")
    )
    postings = sets.select(
        "node",
        "label",
        F.size("set").alias("size"),
        F.explode_outer("set").alias("key"),
    )
    stats = postings.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.min("size").alias("smallest")
    )
    shared = join_lookup(
        postings,
        F.col("key"),
        materialize(stats.filter(F.col("n_rows") > 1)),
        "holders",
    )

    remaining = (
        F.row_number()
        .over(ordered_window(["node"], F.desc("holders.n_rows"), "key"))
        .cast("long")
    )
    union_size = F.col("size") + F.greatest("holders.smallest", "left") - F.col("left")
    prefixes = materialize(
        shared.filter(F.isnotnull("holders"))
        .withColumn("left", remaining)
        .filter(F.col("left") * least.denominator >= union_size * least.numerator)
        .select("key", "node", "label")
    )
    cross_label = prefixes.groupBy("key").agg(
        (F.min("label") != F.max("label")).alias("crosses")
    )
    return lookup(prefixes, cross_label.filter("crosses"), ["key"], "left_semi").select(
        "node"
    )
