"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012).

Of all sampling rates that give each source its target number of tokens, those closest in relative
entropy to "every document once" are `min(max_copies, exp(tilt * size))`. A source's tilt is the
multiplier of its token constraint, and Newton's method finds it on the convex dual. The tilt acts
most on long documents: they go first where a source shrinks, and repeat first where it grows.

Everything here is built-in expressions. Neither a source nor the list of sources is ever gathered.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworth.functions.columns import ColumnOrName, column
from tallyworth.llm.frames import (
    join_lookup,
    add_row_numbers,
    hash_to_uniform,
    unique_column_name,
)
from tallyworth.operators.sliced_window import SlicedWindow
from tallyworth.workspace import materialize

# A weight for each source, where others weigh nothing; or weights that repeat over the sources in
# order of their code points, with null last.
Weights = Mapping[str | None, float] | Sequence[float]

_MAX_UNGUARDED_STEPS = 8


@dataclass(frozen=True)
class MixtureConfig:
    """The sources share `budget` times all tokens by weight.

    A source's target stops at `max_copies` times its size, and the others share the excess by
    weight. Newton's method stops once every source is within `tolerance` of its target, as a share.
    """

    weights: Weights
    budget: float = 1.0
    max_copies: int = 3
    tolerance: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or not all(
            0 <= value < math.inf for value in [*values, self.budget]
        ):
            raise ValueError(
                "There must be weights, and no weight or budget may be negative."
            )
        if self.max_copies < 1 or self.tolerance < 1e-8:
            raise ValueError(
                "There must be room for one copy, and for rounding errors."
            )


def word_count(text: ColumnOrName) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    words = F.regexp_count(column(text), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("long")


def mix_sources(
    documents: DataFrame,
    mixture: MixtureConfig,
    size: ColumnOrName | None = None,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Add `size`, `source_size`, `target`, the tilted `rate`, and the whole number of `copies`.

    `size` defaults to the words of `text`. `copies` is the rate rounded up or down, by a draw from
    the key, so that each source ends within half a document of its target and reruns agree.

    Null is a source like any other. A row whose size is null or 0 has one copy, or none if its
    source has no target. Rows equal in source, key and size are rounded together, as one document.
    Existing columns of the five names are replaced, and an empty table stays empty.
    """
    name = unique_column_name(documents, "_mix")
    mixed = _add_sampling_plan(documents, mixture, size, source, key, name)
    parts = mixed.schema[name].dataType.names
    return mixed.withColumns({part: F.col(name)[part] for part in parts}).drop(name)


def resample(
    documents: DataFrame,
    mixture: MixtureConfig,
    size: ColumnOrName | None = None,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Each row, unchanged, as many times as `mix_sources` gives it copies."""
    name = unique_column_name(documents, "_mix")
    mixed = _add_sampling_plan(documents, mixture, size, source, key, name)
    each_copy = F.explode(F.array_repeat(F.lit(0), F.col(name)["copies"]))
    return mixed.withColumn(name, each_copy).drop(name)


def compute_source_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add `target` to a table with one row for each `key.source` and its `source_size`.

    Targets are `min(ceiling, level * weight)`. With the sources in order of ceiling over weight,
    supposing that just those before a row are full gives a lower bound on the level, and the
    greatest of these bounds is the level itself.
    """
    weighted = _assign_weights(sources, mixture.weights).withColumn(
        "ceiling", F.col("source_size") * mixture.max_copies
    )
    budget = mixture.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    window = SlicedWindow([], [F.col("ceiling") / F.col("weight"), "key"])
    sums = window.running_sums(
        window.slice(weighted.filter(F.col("weight") > 0)),
        filled=F.col("ceiling"),
        spent=F.col("weight"),
    )
    tokens_left = budget - F.col("filled") + F.col("ceiling")
    weight_left = F.col("spent_overall") - F.col("spent") + F.col("weight")
    level = sums.agg(F.max(tokens_left / weight_left)).first()[0] or 0.0
    return weighted.withColumn("target", F.least("ceiling", level * F.col("weight")))


def solve_tilts(
    histogram: DataFrame, targets: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Add `tilt` to `targets`. `histogram` has the `tokens` of each source `key` and `size`.

    An iteration is one aggregation, which gives every source's gradient and curvature. A step that
    leaves the known bounds on the tilt is replaced by their geometric mean. So is every second step
    of a source that is slow to settle, which makes convergence certain.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    size = F.col("size")
    log_ratio = F.log(F.try_divide(target, "source_size"))
    ends = log_ratio / F.col("longest"), log_ratio / F.col("shortest")
    extreme = F.when(target <= 0, -math.inf).when(target >= F.col("ceiling"), math.inf)
    start = {
        "tilt": F.coalesce(extreme, log_ratio / F.col("typical")),
        "low": F.least(*ends),
        "high": F.greatest(*ends),
        "solved": F.isnotnull(extreme),
    }
    state = materialize(targets.withColumns(start))

    rate = _sampling_rate(tilt, size, mixture)
    tokens = F.col("tokens")
    taken = _deterministic_sum(tokens * rate).alias("taken")
    slope = _deterministic_sum(
        F.when(rate < mixture.max_copies, tokens * rate * size)
    ).alias("slope")
    for iteration in count():
        unsolved = state.filter(~F.col("solved")).select("key", "tilt")
        if unsolved.isEmpty():
            return state
        sums = histogram.join(unsolved, "key").groupBy("key").agg(taken, slope)
        update = _newton_step(
            mixture, must_halve=iteration > _MAX_UNGUARDED_STEPS and iteration % 2 == 1
        )
        state = materialize(
            state.join(sums, "key", "left").withColumns(update).select(state.columns)
        )


def _newton_step(mixture: MixtureConfig, must_halve: bool) -> dict[str, Column]:
    """A source's next tilt and bounds, from the tokens `taken` at its tilt and their `slope`.

    The dual's gradient is `taken - target`. It is solved as the log-odds of the tokens taken
    against those still free, which is nearly a straight line in the logarithm of the tilt.
    """
    tilt, taken, target, ceiling = map(F.col, ("tilt", "taken", "target", "ceiling"))
    gap = F.log(F.try_divide(taken * (ceiling - target), target * (ceiling - taken)))
    slope = F.try_divide(tilt * F.col("slope") * ceiling, taken * (ceiling - taken))
    proposal = tilt * F.exp(F.try_divide(-gap, slope))

    low = F.when(taken < target, tilt).otherwise(F.col("low"))
    high = F.when(taken > target, tilt).otherwise(F.col("high"))
    trusted = (proposal > low) & (proposal < high) & F.lit(not must_halve)
    allowed = mixture.tolerance * F.greatest(target, F.lit(1))
    solved = F.col("solved") | (F.abs(taken - target) <= allowed)
    halved = F.signum(tilt) * F.sqrt(low * high)
    next_tilt = F.when(solved, tilt).when(trusted, proposal).otherwise(halved)
    return {"tilt": next_tilt, "low": low, "high": high, "solved": solved}


def _deterministic_sum(value: Column) -> Column:
    """A sum that does not depend on the order of its rows, so that reruns agree to the last bit."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")


def _add_sampling_plan(
    documents: DataFrame,
    mixture: MixtureConfig,
    size: ColumnOrName | None,
    source: str,
    key: str,
    name: str,
) -> DataFrame:
    """Add the struct `name`. The plan is made from narrow rows, so texts need not move."""
    tokens = word_count("text") if size is None else column(size).cast("long")
    facts = F.struct(
        F.struct(F.col(source).alias("source")).alias("key"),
        F.greatest(tokens, F.lit(0)).alias("size"),
        hash_to_uniform(F.lit(mixture.seed), key).alias("draw"),
    )
    plan = _plan(
        materialize(documents.select(facts.alias("facts")).select("facts.*")), mixture
    )

    joined = unique_column_name(documents, "_plan")
    own, planned = F.col(name), F.col(joined)
    rate = _sampling_rate(planned["tilt"], own["size"], mixture)
    rounds_up = F.coalesce(
        _pareto_priority(rate, own["draw"]) <= planned["cutoff"], F.lit(False)
    )
    result = F.struct(
        own["size"].alias("size"),
        planned["source_size"].alias("source_size"),
        planned["target"].alias("target"),
        rate.alias("rate"),
        (F.floor(rate) + rounds_up.cast("int")).cast("int").alias("copies"),
    )
    described = documents.withColumn(name, facts)
    return (
        join_lookup(described, own["key"], plan, joined)
        .withColumn(name, result)
        .drop(joined)
    )


def _plan(rows: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """For each source, all that is needed to give any of its documents a number of copies."""
    size = F.col("size")
    histogram = materialize(
        rows.groupBy("key", "size").agg(
            F.count("*").alias("n_rows"), F.sum(size).alias("tokens")
        )
    )
    mean_log_size = F.try_divide(
        _deterministic_sum(F.col("tokens") * F.log(size)), F.sum("tokens")
    )
    sources = histogram.groupBy("key").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("tokens").alias("source_size"),
        F.min(F.nullifzero(size)).alias("shortest"),
        F.max(F.nullifzero(size)).alias("longest"),
        F.exp(mean_log_size).alias("typical"),
    )
    tilts = solve_tilts(
        histogram, compute_source_targets(materialize(sources), mixture), mixture
    )
    tilts = tilts.select("key", "n_rows", "source_size", "target", "tilt")
    return materialize(
        tilts.join(_compute_priority_cutoffs(rows, tilts, mixture), "key", "left")
    )


def _compute_priority_cutoffs(
    rows: DataFrame, tilts: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Per source, the priority up to which rounding up brings it closest to its target."""
    size = F.col("size")
    rate = _sampling_rate(F.col("source.tilt"), size, mixture)
    ranked = (
        join_lookup(rows, F.col("key"), tilts, "source")
        .groupBy(
            "key",
            "source.target",
            _pareto_priority(rate, F.col("draw")).alias("priority"),
        )
        .agg(F.sum(size).alias("extra"), F.sum(F.floor(rate) * size).alias("certain"))
    )
    window = SlicedWindow(["key"], ["priority"])
    sums = window.running_sums(
        window.slice(ranked), added=F.col("extra"), base=F.col("certain")
    )
    halfway = F.col("base_overall") + F.col("added") - F.col("extra") / 2
    helpful = sums.filter((halfway < F.col("target")) & (F.col("priority") < math.inf))
    return helpful.groupBy("key").agg(F.max("priority").alias("cutoff"))


def _sampling_rate(tilt: Column, size: Column, mixture: MixtureConfig) -> Column:
    tilted = F.least(F.exp(tilt * size), F.lit(float(mixture.max_copies)))
    return F.when(size > 0, tilted).otherwise((tilt > -math.inf).cast("double"))


def _pareto_priority(rate: Column, draw: Column) -> Column:
    """The order of Pareto sampling (Rosén, 1997). A whole rate is never rounded up."""
    fraction = rate - F.floor(rate)
    return F.coalesce(
        F.try_divide(draw * (1 - fraction), (1 - draw) * fraction), F.lit(math.inf)
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    name = F.col("key.source")
    if isinstance(weights, Mapping):
        own = [
            F.when(name.eqNullSafe(each), float(weight))
            for each, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*own, F.lit(0.0)))
    cycle = F.lit([float(weight) for weight in weights])
    ranked = add_row_numbers(sources, "rank", [name.asc_nulls_last()])
    return ranked.withColumn(
        "weight", F.get(cycle, (F.col("rank") % len(weights)).cast("int"))
    )
