"""Fuzzy matching and entity resolution for manually entered asset names and codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.conventions import DOLLARS
from tallyworth.functions.columns import ordered_window
from tallyworth.functions.dates import inclusive_range
from tallyworth.functions.text import lower_without_whitespace, trim_upper
from tallyworth.operators.components import component_roots
from tallyworth.operators.joins import lookup, tiled_join
from tallyworth.operators.ledger import drop_incomplete
from tallyworth.schemas import ASSET_KEY
from tallyworth.workspace import materialize

_MAX_CHUNK_LENGTH = 3


def find_misspelled_asset_names(
    ledger: DataFrame, asset_info: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each portfolio's unlisted ledger names, with the closest match within `max_distance`.

    Matching ignores case and whitespace. To avoid a cross join, exact matches are found with an
    equi-join, and each larger edit distance is tried only for names that are still unmatched.

    Every table here grows with the number of portfolios, but Spark estimates their sizes from the
    compressed source files. All joins are therefore sort-merge joins, to prevent broadcasts.
    """
    listed = drop_incomplete(asset_info.select(*ASSET_KEY)).distinct()
    unknown = (
        drop_incomplete(ledger, ASSET_KEY)
        .filter(F.col("unit_type") != DOLLARS)
        .groupBy(*ASSET_KEY)
        .agg(F.count("*").alias("entries"))
        .join(
            listed.withColumn("listed", F.lit(True)).hint("merge"),
            list(ASSET_KEY),
            "left",
        )
        .filter(F.isnull("listed"))
        .select(*ASSET_KEY, "entries", lower_without_whitespace("name").alias("typed"))
    )
    unknown = materialize(unknown)
    known = materialize(
        _semi_join_on_portfolio(listed, unknown)
        .groupBy("portfolio_id", lower_without_whitespace("name").alias("known"))
        .agg(F.min("name").alias("suggested_name"))
    )

    join_keys = ["portfolio_id", "typed"]
    matches = known.withColumnRenamed("known", "typed").withColumn("distance", F.lit(0))
    for distance in range(1, max_distance + 1):
        unmatched = unknown.select(join_keys).join(
            matches.hint("merge"), join_keys, "left_anti"
        )
        unmatched = materialize(unmatched.distinct())
        fuzzy_matches = (
            find_fuzzy_match_candidates(
                unmatched,
                materialize(_semi_join_on_portfolio(known, unmatched)),
                distance,
            )
            .filter(F.levenshtein("typed", "known", distance) >= 0)
            .groupBy(join_keys)
            .agg(
                F.min("suggested_name").alias("suggested_name"),
                F.lit(distance).alias("distance"),
            )
        )
        matches = matches.unionByName(materialize(fuzzy_matches))
    return unknown.join(matches.hint("merge"), join_keys, "left").select(
        *ASSET_KEY, "entries", "suggested_name", "distance"
    )


def find_fuzzy_match_candidates(
    input_names: DataFrame, known_names: DataFrame, distance: int
) -> DataFrame:
    """Return candidate name pairs per portfolio, including every pair within `distance` edits.

    Each input name is split into non-overlapping chunks. An edit affects at most one chunk, so a
    matching name contains at least one of any `distance + 1` chunks at a nearby offset (Qin et al.,
    "Efficient Exact Edit Similarity Query Processing", 2011). The least frequent chunks are used as
    blocking keys, to avoid generating pairs from substrings that many names share.
    """
    offset, size = F.col("place"), F.col("size")

    def get_chunk_size(length: Column) -> Column:
        uncapped_size = F.floor(F.greatest(length, F.lit(0)) / (distance + 1)).cast(
            "int"
        )
        return F.least(uncapped_size, F.lit(_MAX_CHUNK_LENGTH))

    def hash_ngram(column: str, key_offset: Column) -> Column:
        return F.xxhash64(
            "portfolio_id", key_offset, F.substring(column, offset + 1, size)
        ).alias("gram")

    length = F.length("known")
    sizes = F.sequence(
        get_chunk_size(length - distance), get_chunk_size(length + distance)
    )
    max_offset = F.when(size > 0, length - size).otherwise(0)
    ngrams = (
        known_names.withColumn("size", F.explode(sizes))
        .withColumn("place", F.explode(inclusive_range(F.lit(0), max_offset)))
        .select(*known_names.columns, hash_ngram("known", offset))
    )
    chunk_offsets = F.when(
        size > 0, F.sequence(F.lit(0), F.length("typed") - size, size)
    )
    probes = (
        input_names.withColumn("size", get_chunk_size(F.length("typed")))
        .withColumn("place", F.explode(F.coalesce(chunk_offsets, F.lit([0]))))
        .withColumn("shift", F.explode(F.sequence(F.lit(-distance), F.lit(distance))))
        .select(
            *input_names.columns, offset, hash_ngram("typed", offset + F.col("shift"))
        )
    )
    frequency_window = ordered_window(input_names.columns, "uses", "place")
    rarest_probes = (
        lookup(probes, ngrams.groupBy("gram").count().hint("merge"), ["gram"])
        .groupBy(*input_names.columns, "place")
        .agg(F.sum("count").alias("uses"), F.collect_list("gram").alias("grams"))
        .withColumn("turn", F.row_number().over(frequency_window))
        .filter(F.col("turn") <= distance + 1)
        .select(*input_names.columns, F.explode("grams").alias("gram"))
    )
    return tiled_join(materialize(rarest_probes), ngrams, ["portfolio_id", "gram"])


def resolve_asset_identities(asset_info: DataFrame) -> DataFrame:
    """Group codes into connected components linked by shared names, across all portfolios.

    Returns one row per code, with its component's smallest code and distinct counts of codes, names
    and portfolios. Case and surrounding whitespace are ignored.
    """
    links = asset_info.select(
        "portfolio_id",
        trim_upper("name").alias("name"),
        trim_upper("code").alias("code"),
    ).filter((F.col("name") != "") & (F.col("code") != ""))
    # Linking each code to the smallest code for its name yields the same components as all pairs.
    pairs = links.select("name", "code").distinct()
    hubs = pairs.groupBy("name").agg(F.min("code").alias("hub"))
    roots = component_roots(lookup(pairs, hubs, ["name"], "inner"), "code", "hub")

    grouped = lookup(
        links, roots.withColumnRenamed("node", "code"), ["code"]
    ).withColumn("group_code", F.coalesce("root", "code"))
    group_sizes = grouped.groupBy("group_code").agg(
        F.count_distinct("code").alias("group_codes"),
        F.count_distinct("name").alias("group_names"),
        F.count_distinct("portfolio_id").alias("group_portfolios"),
    )
    codes = grouped.select("code", "group_code").distinct()
    return lookup(codes, group_sizes, ["group_code"]).select(
        "code", *group_sizes.columns
    )


def _semi_join_on_portfolio(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of `left` whose `portfolio_id` appears in `right`."""
    portfolio_ids = right.select("portfolio_id").distinct()
    return lookup(left, portfolio_ids.hint("merge"), ["portfolio_id"], "left_semi")
