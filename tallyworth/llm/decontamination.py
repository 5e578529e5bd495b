"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. Following LSH
Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each partition derives its
own number of MinHashes from the containment threshold. Each document is split into windows no
larger than the partition's items. An item becomes a candidate if any of its MinHashes matches that
of a window, and is then verified exactly against the whole document.

For an item of `q` shingles with a fraction `t` of them in the document, the probability of
colliding with some window of `w` shingles is at least `t * q / (q + w)` per MinHash, regardless of
where the shared shingles occur.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    map_texts,
    concat_ranges,
    sanitize_utf8,
)
from tallyworth.llm.frames import unique_column_name
from tallyworth.llm.shingles import (
    NOT_PUNCTUATION,
    unique_per_row,
    generate_minhash_multipliers,
    hash_shingles,
    hash_words,
)
from tallyworth.workspace import materialize

_OVERLAPS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)
_PREFILTER_SIZE = 1 << 20


@dataclass(frozen=True)
class ContainmentConfig:
    """Configuration for containment search.

    A document contains an item if it has at least a `threshold` fraction of the item's distinct
    word shingles. Case and ASCII punctuation are ignored. An item shorter than a shingle must match
    in full, and one without words never matches. `max_miss` bounds the false negative probability
    for an item exactly at the threshold. Items are indexed in blocks of about `block_bytes` of
    text, with one pass over the documents per block.
    """

    shingle_words: int = 5
    threshold: float = 0.5
    max_miss: float = 1e-6
    block_bytes: int = 8 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.max_miss < 1
        ):
            raise ValueError(
                f"{self} needs a word to a shingle, and shares between 0 and 1."
            )


class SizePartition:
    """MinHash index for items with a shingle count in `[window_size, 2 * window_size)`."""

    def __init__(
        self,
        item_ids: list,
        shingle_sets: RaggedArray,
        window_size: int,
        config: ContainmentConfig,
    ) -> None:
        self._item_ids = item_ids
        self._sets = shingle_sets
        self._window = window_size
        self._sizes = shingle_sets.sizes
        self._threshold = config.threshold
        min_size = self._sizes.min()
        collision_prob = config.threshold * min_size / (min_size + window_size)
        num_hashes = math.ceil(math.log(config.max_miss) / math.log1p(-collision_prob))
        self._multipliers = generate_minhash_multipliers(num_hashes, config.seed)

        hashes = shingle_sets.values.astype(np.uint32)
        starts = shingle_sets.bounds[:-1]
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in self._multipliers
            ]
        )
        self._items = minhashes.argsort(axis=1).astype(np.int32)
        self._minima = np.take_along_axis(minhashes, self._items, axis=1)
        # The prefilter rejects most values in one lookup, which is much faster than binary search.
        self._screen = np.zeros(_PREFILTER_SIZE, bool)
        self._screen[minhashes & (_PREFILTER_SIZE - 1)] = True

    def overlaps(
        self, shingles: RaggedArray
    ) -> Iterator[tuple[int, int | None, float]]:
        """Yield `(document index, item ID, containment)` for pairs that meet the threshold."""
        for doc_idx, candidate_items in self.candidates(shingles).items():
            item_indices = np.fromiter(candidate_items, int)
            doc_shingles = np.sort(shingles.row(doc_idx))
            sizes = self._sizes[item_indices]
            item_shingles = self._sets.values[
                concat_ranges(self._sets.bounds[item_indices], sizes)
            ]
            is_match = (
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles), mode="clip"
                )
                == item_shingles
            )
            containment = (
                np.add.reduceat(is_match, sizes_to_offsets(sizes)[:-1], dtype=int)
                / sizes
            )
            for i in np.flatnonzero(containment >= self._threshold):
                yield doc_idx, self._item_ids[item_indices[i]], float(containment[i])

    def candidates(self, shingles: RaggedArray) -> dict[int, set[int]]:
        """Map each document index to the items that share a MinHash with any of its windows."""
        window_counts = -(-shingles.sizes // self._window)
        doc_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        positions = (
            concat_ranges(shingles.bounds[:-1], window_counts, self._window)
            + np.arange(self._window)[:, None]
        )
        # Pad each document's last window by repeating its last shingle.
        windows = shingles.values.astype(np.uint32)[
            np.minimum(positions, shingles.bounds[doc_indices + 1] - 1)
        ]
        candidates_by_doc = defaultdict(set)
        for multiplier, item_minhashes, item_indices in zip(
            self._multipliers, self._minima, self._items
        ):
            minhashes = (windows * multiplier).min(axis=0)
            prefilter_hits = np.flatnonzero(
                self._screen.take(minhashes & (_PREFILTER_SIZE - 1))
            )
            starts, stops = (
                item_minhashes.searchsorted(minhashes[prefilter_hits], side)
                for side in ("left", "right")
            )
            for hit in np.flatnonzero(stops > starts):
                candidates_by_doc[int(doc_indices[prefilter_hits[hit]])].update(
                    item_indices[starts[hit] : stops[hit]].tolist()
                )
        return candidates_by_doc


class ContainmentIndex:
    """Index over one block of items, partitioned by shingle width and power-of-two size range."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, config: ContainmentConfig
    ) -> None:
        words = _hash_normalized_words(texts)
        widths = np.minimum(words.sizes, config.shingle_words)
        sizes = unique_per_row(hash_shingles(words, config.shingle_words)).sizes
        items_by_partition = defaultdict(list)
        for i in np.flatnonzero(sizes):
            items_by_partition[
                int(widths[i]), 1 << int(sizes[i]).bit_length() - 1
            ].append(i)
        self._partitions: dict[int, list[SizePartition]] = defaultdict(list)
        for (width, window_size), item_indices in items_by_partition.items():
            shingle_sets = unique_per_row(
                hash_shingles(_hash_normalized_words(texts.take(item_indices)), width)
            )
            ids = item_ids.take(item_indices).to_pylist()
            self._partitions[width].append(
                SizePartition(ids, shingle_sets, window_size, config)
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the `(item_id, containment)` matches for each text."""
        words = _hash_normalized_words(texts)
        matches = [[] for _ in range(len(texts))]
        for width, partitions in self._partitions.items():
            shingles = hash_shingles(words, width)
            for partition in partitions:
                for doc_idx, item_id, containment in partition.overlaps(shingles):
                    matches[doc_idx].append((item_id, containment))
        return pa.array(matches, _OVERLAPS_TYPE)


def find_benchmark_items(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    text_col: str = "text",
    output_col: str = "overlaps",
) -> DataFrame:
    """Add `output_col`, an array of `(item_id, containment)` for each benchmark item in the text.

    `benchmark_df` must have `item_id` and `text` columns. The array is sorted and deduplicated, and
    is empty for a null text or an empty benchmark. Each document is processed whole, independently
    and without a shuffle, so duplicate rows are preserved. An existing `output_col` is overwritten.
    """
    result_df = documents_df
    previous_overlaps = F.array()
    for block_idx, block in enumerate(
        _iter_item_blocks(benchmark_df, config.block_bytes)
    ):
        if block_idx:
            result_df = materialize(result_df)
            previous_overlaps = F.col(output_col)
        index = ContainmentIndex(
            *(col.combine_chunks() for col in block.columns), config
        )
        overlaps = F.array_union(
            previous_overlaps, map_texts(text_col, index.search, _OVERLAPS_TYPE)
        )
        result_df = result_df.withColumn(output_col, F.sort_array(overlaps))
    return result_df


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which `find_benchmark_items` finds a match, preserving all input columns."""
    overlaps_col = unique_column_name(documents_df, "_overlaps")
    annotated_df = find_benchmark_items(
        documents_df, benchmark_df, config, text_col, overlaps_col
    )
    return annotated_df.filter(F.size(overlaps_col) == 0).drop(overlaps_col)


def _iter_item_blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield distinct items, hash-partitioned into one or more blocks of about `block_bytes`."""
    item_id = F.col("item_id").cast("long")
    text = sanitize_utf8("text").alias("text")
    items_df = benchmark_df.select(item_id, text).distinct()
    # Add a per-item overhead: even the shortest item's MinHashes cost about 200 bytes of text.
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 200)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(num_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        ).toArrow()


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    return hash_words(pc.utf8_lower(texts), NOT_PUNCTUATION)
