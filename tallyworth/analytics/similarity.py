"""Exact set similarity join that finds each portfolio's most similar peer by its listed codes.

The metric is Jaccard similarity: intersection size over union size. The threshold is 0.5, which is
equivalent to `3 * shared >= size + peer_size`. Popular codes appear in a large share of all sets, so
a self-join on code would be close to a cross join. Instead:

* Identical sets are deduplicated by fingerprint, keeping one representative.
* Small sets need no pairwise comparison. The best peer for a given subset is the smallest other set
  that contains it, which can be found by aggregation.
* A larger set is compared only with sets that share a signature built from its rarest codes. By the
  prefix filter of Bayardo et al. (2007), these include every set that meets the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.functions.dates import inclusive_range
from tallyworth.operators.assets import listed_codes
from tallyworth.operators.joins import lookup, tiled_join
from tallyworth.operators.series import union_by_name
from tallyworth.operators.sliced_window import SlicedWindow
from tallyworth.workspace import materialize

MIN_CODES = 3

# Sets up to SMALL enumerate their subsets. Sets up to MEDIUM_SET_SIZE use signatures of
# SIGNATURE_CODES codes, which must not exceed half of SMALL. Larger sets use three-code signatures,
# built without collecting the whole set into one array.
SMALL = 10
MEDIUM_SET_SIZE = 32
SIGNATURE_CODES = 4

_CODES_PER_CHUNK = 1024
_PAIR_COLUMNS = ("portfolio_id", "size", "peer_id", "peer_size")


def find_similar_portfolios(asset_info: DataFrame) -> DataFrame:
    """Return each portfolio's best `peer_id`, if any, with `shared_codes` and `similarity`."""
    codes = listed_codes(asset_info)
    sets = materialize(_match_identical_sets(codes))
    distinct_sets = sets.filter("stands_for_set").select("portfolio_id", "size")
    multi_holder_codes = codes.filter(F.col("holders") > 1)
    members = materialize(
        lookup(multi_holder_codes, distinct_sets, ["portfolio_id"], "inner")
    )
    code_arrays = (
        members.filter(F.col("size") <= MEDIUM_SET_SIZE)
        .groupBy("portfolio_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "code")))["code"].alias(
                "codes"
            )
        )
    )

    identical_matches = sets.filter(
        F.col("peer_id") != F.col("portfolio_id")
    ).withColumns({"peer_size": F.col("size"), "shared_codes": F.col("size")})
    signatures = union_by_name(
        _build_combination_signatures(code_arrays).withColumn("above", F.lit(SMALL)),
        _build_grouped_signatures(members).withColumn("above", F.lit(MEDIUM_SET_SIZE)),
    )
    candidates = _find_candidate_pairs(materialize(signatures))
    partial_matches = union_by_name(
        _match_by_subsets(code_arrays),
        _count_shared_codes(candidates.distinct(), members),
    )
    return _select_best_peers(
        union_by_name(identical_matches, _symmetrize_pairs(partial_matches))
    )


def _match_identical_sets(codes: DataFrame) -> DataFrame:
    """Return each eligible portfolio's `size` and a `peer_id` with the same set (itself if none)."""
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(salt), "code")).alias(salt) for salt in ("hi", "lo")
    ]
    sets = codes.groupBy("portfolio_id").agg(F.count("*").alias("size"), *fingerprint)
    sets = sets.filter(F.col("size") >= MIN_CODES)
    fingerprint_groups = sets.groupBy("size", "hi", "lo").agg(
        F.min("portfolio_id").alias("first"), F.max("portfolio_id").alias("last")
    )
    is_representative = F.col("portfolio_id") == F.col("first")
    return lookup(sets, fingerprint_groups, ["size", "hi", "lo"]).select(
        "portfolio_id",
        "size",
        is_representative.alias("stands_for_set"),
        F.when(is_representative, F.col("last"))
        .otherwise(F.col("first"))
        .alias("peer_id"),
    )


def _match_by_subsets(code_arrays: DataFrame) -> DataFrame:
    """For each subset with at least half of a small set's codes, match the smallest set containing it.

    `shared_codes` is the subset size. It may understate a pair's overlap, but is exact for a set's
    best match, because the full intersection is also one of the subsets.
    """
    mask = F.col("mask")
    full_mask = F.expr("shiftleft(1, size(codes)) - 1")
    selected_codes = [
        F.when(F.getbit(mask, F.lit(i)) == 1, F.get("codes", i)) for i in range(SMALL)
    ]
    subsets = (
        code_arrays.filter(F.col("size") <= SMALL)
        .withColumn("mask", F.explode(F.sequence(F.lit(1), full_mask)))
        .withColumn("shared_codes", F.bit_count(mask).cast("long"))
        .filter(F.col("shared_codes") * 2 >= F.col("size"))
        .select(
            "portfolio_id",
            "size",
            "shared_codes",
            F.xxhash64(*selected_codes).alias("subset"),
        )
    )
    peer = F.struct(
        F.col("size").alias("peer_size"), F.col("portfolio_id").alias("peer_id")
    )
    smallest_supersets = (
        subsets.groupBy("subset", "shared_codes")
        .agg(F.min(peer).alias("owner"), F.count("*").alias("sets"))
        .filter(F.col("sets") > 1)
    )
    return (
        lookup(subsets, smallest_supersets, ["subset", "shared_codes"], "inner")
        .select("portfolio_id", "size", "owner.*", "shared_codes")
        .filter(F.col("peer_id") != F.col("portfolio_id"))
    )


def _build_combination_signatures(code_arrays: DataFrame) -> DataFrame:
    """Hash every combination of codes that could be the rarest ones shared with a similar set.

    `reach` is an upper bound on the overlap: the signature's codes plus all more frequent ones.
    """
    max_skipped = F.size("codes") - F.ceil(F.col("size") / 2).cast("int")
    combinations = code_arrays.filter((F.col("size") * 2 > SMALL) & (max_skipped >= 0))
    index_cols = [f"place_{i}" for i in range(SIGNATURE_CODES)]
    start_index = F.lit(0)
    for i, index_col in enumerate(index_cols):
        combinations = combinations.withColumn(
            index_col, F.explode(F.sequence(start_index, max_skipped + i))
        )
        start_index = F.col(index_col) + 1
    return combinations.select(
        "portfolio_id",
        "size",
        F.xxhash64(
            *[F.get("codes", F.col(index_col)) for index_col in index_cols]
        ).alias("signature"),
        (SIGNATURE_CODES + F.size("codes") - start_index).alias("reach"),
    )


def _build_grouped_signatures(members: DataFrame) -> DataFrame:
    """Build three-code signatures, like `_build_combination_signatures` but for sets of any size.

    Codes are hashed into buckets. Of the `2 * num_buckets + 1` rarest codes that two sets share,
    three must fall into one bucket, so only triples within a bucket are enumerated. The larger set's
    scale determines the number of buckets, which keeps each to about ten codes.
    """
    frequency_window = SlicedWindow(
        ["portfolio_id"], [F.desc("holders"), F.desc("code")]
    )
    sliced = frequency_window.slice(members.filter(F.col("size") * 2 > MEDIUM_SET_SIZE))
    num_buckets = (F.col("scale") / 8).cast("long")
    size = F.col("size")
    scale = F.col("scale")
    triples = (
        _replicate_to_next_scale(
            frequency_window.running_sums(sliced, commoner=F.lit(1))
        )
        .withColumn("reach", F.col("commoner") + 2 * num_buckets)
        .filter(
            (scale >= MEDIUM_SET_SIZE)
            & (F.col("reach") * 3 >= size + F.greatest(size, scale))
        )
        .groupBy("portfolio_id", size, scale, F.pmod(F.xxhash64("code"), num_buckets))
        .agg(F.sort_array(F.collect_list(F.struct("reach", "code"))).alias("codes"))
    )
    index_cols = ["place_0", "place_1", "place_2"]
    start_index = F.lit(0)
    for index_col in index_cols:
        remaining_indices = inclusive_range(start_index, F.size("codes") - 1)
        triples = triples.withColumn(index_col, F.explode(remaining_indices))
        start_index = F.col(index_col) + 1
    selected_codes = [F.get("codes", F.col(index_col)) for index_col in index_cols]
    signature = F.xxhash64(scale, *[code["code"] for code in selected_codes]).alias(
        "signature"
    )
    return triples.select(
        "portfolio_id", size, signature, selected_codes[0]["reach"].alias("reach")
    )


def _floor_power_of_two(size: str) -> Column:
    """Return the largest power of two less than or equal to `size`."""
    return F.expr(f"shiftleft(1L, length(bin({size})) - 1)")


def _replicate_to_next_scale(members: DataFrame) -> DataFrame:
    """Emit each row at its set's `scale` and the next, since a peer is at most twice as large."""
    return members.withColumn(
        "scale",
        F.explode(
            F.array(_floor_power_of_two("size"), 2 * _floor_power_of_two("size"))
        ),
    )


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Self-join on signature to pair sets larger than the `above` cutoff with smaller candidates."""
    larger = signatures.filter(F.col("size") > F.col("above")).drop("above")
    smaller = signatures.filter(F.col("reach") * 3 >= F.col("size") * 2).drop("above")
    pairs = tiled_join(
        larger,
        smaller.toDF("peer_id", "peer_size", "signature", "peer_reach"),
        ["signature"],
    )
    is_smaller = F.array("peer_size", "peer_id") < F.array("size", "portfolio_id")
    return pairs.filter(
        is_smaller & _meets_similarity_threshold(F.least("reach", "peer_reach"))
    ).select(*_PAIR_COLUMNS)


def _count_shared_codes(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's shared codes by array intersection, splitting very large sets into chunks."""
    num_chunks = F.ceil(F.col("scale") / _CODES_PER_CHUNK)
    chunk_key = ["pieces", "piece"]
    code_chunks = (
        _replicate_to_next_scale(members)
        .filter((F.col("scale") <= F.col("size")) | (num_chunks > 1))
        .withColumns(
            {"pieces": num_chunks, "piece": F.pmod(F.xxhash64("code"), num_chunks)}
        )
        .groupBy("portfolio_id", *chunk_key)
        .agg(F.collect_list("code").alias("codes"))
    )
    pair_chunks = (
        pairs.withColumn("scale", _floor_power_of_two("size"))
        .withColumn("pieces", num_chunks)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
    )
    pair_chunks = lookup(
        pair_chunks,
        code_chunks.toDF("peer_id", *chunk_key, "theirs"),
        ["peer_id", *chunk_key],
        "inner",
    )
    pair_chunks = lookup(
        pair_chunks, code_chunks, ["portfolio_id", *chunk_key], "inner"
    )
    overlap = F.size(F.array_intersect("codes", "theirs"))
    return pair_chunks.groupBy(*_PAIR_COLUMNS).agg(F.sum(overlap).alias("shared_codes"))


def _symmetrize_pairs(matches: DataFrame) -> DataFrame:
    both_directions = F.stack(
        F.lit(2), *_PAIR_COLUMNS, "peer_id", "peer_size", "portfolio_id", "size"
    )
    return matches.select(both_directions.alias(*_PAIR_COLUMNS), "shared_codes")


def _select_best_peers(matches: DataFrame) -> DataFrame:
    overlap = F.col("shared_codes")
    match = F.struct("peer_id", "shared_codes", "similarity")
    return (
        matches.filter(_meets_similarity_threshold(overlap))
        .withColumn(
            "similarity", overlap / (F.col("size") + F.col("peer_size") - overlap)
        )
        .groupBy("portfolio_id")
        .agg(F.min_by(match, F.struct(-F.col("similarity"), "peer_id")).alias("best"))
        .select("portfolio_id", "best.*")
    )


def _meets_similarity_threshold(overlap: Column) -> Column:
    return overlap * 3 >= F.col("size") + F.col("peer_size")
