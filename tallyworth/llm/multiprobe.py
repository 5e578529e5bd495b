"""Multi-probe locality-sensitive hashing (LSH) with p-stable projections.

Each hash quantizes a Gaussian projection into a slot (Datar et al., 2004), and a table's bucket is
a tuple of these hashes. A query also probes buckets that differ from its own by one slot in some
hashes, ordered by how likely they are to contain a neighbour (Lv et al., 2007). Inputs are unit
vectors, so minimizing Euclidean distance maximizes cosine similarity.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

from tallyworth.llm.batches import concat_ranges

_VECTORS_PER_BATCH = 256


def generate_perturbations(hashes: int, max_probes: int) -> np.ndarray:
    """Return up to `max_probes` perturbation sets, best first, as binary masks over slot boundaries.

    Boundary `j` is the `j`-th nearest to the query, so `j` and `2 * hashes - 1 - j` are opposite
    sides of the same slot. A set's score is the sum of its expected squared distances.
    """
    ranks = np.arange(1, hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = [*near_costs, *(1 - ranks / (hashes + 1) + near_costs)[::-1]]
    perturbations, heap = [()], [(costs[0], (0,))]
    while heap and len(perturbations) < max_probes:
        score, boundaries = heapq.heappop(heap)
        *prefix, last = boundaries
        is_valid = 2 * hashes - 1 - last not in prefix
        if is_valid:
            perturbations.append(boundaries)
        if last + 1 < len(costs):
            heapq.heappush(
                heap, (score - costs[last] + costs[last + 1], (*prefix, last + 1))
            )
            if is_valid:
                heapq.heappush(heap, (score + costs[last + 1], (*boundaries, last + 1)))
    masks = np.zeros((len(perturbations), len(costs)), np.int64)
    for mask, boundaries in zip(masks, perturbations):
        mask[list(boundaries)] = 1
    return masks


class HashFamily:
    """Hash functions for all tables. Bucket IDs are 64-bit sums, unique with high probability."""

    def __init__(
        self,
        dimension: int,
        tables: int,
        hashes: int,
        width: float,
        probes: int,
        seed: int = 0,
    ) -> None:
        rng = np.random.default_rng(seed)
        self.tables, self.hashes = tables, hashes
        self._directions = rng.normal(size=(dimension, tables * hashes)) / width
        self._shifts = rng.random((tables, hashes))
        self._steps = rng.integers(1 << 62, size=(tables, hashes))
        self._origins = rng.integers(1 << 62, size=tables)
        self._perturbations = generate_perturbations(hashes, probes)

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """Return the bucket IDs of the unit vectors, with shape `(vector, table)`."""
        batches = np.split(
            units, range(_VECTORS_PER_BATCH, len(units), _VECTORS_PER_BATCH)
        )
        return np.concatenate([self._locate(batch)[0] for batch in batches])

    def probes(self, units: np.ndarray) -> np.ndarray:
        """Return bucket IDs to probe, with shape `(vector, table, probe)`, unperturbed bucket first."""
        base_buckets, fractions = self._locate(units)
        boundary_order = np.concatenate([fractions, 1 - fractions], axis=2).argsort(
            axis=2
        )
        deltas = np.concatenate([-self._steps, self._steps], axis=1)[None]
        return (
            base_buckets[..., None]
            + np.take_along_axis(deltas, boundary_order, 2) @ self._perturbations.T
        )

    def _locate(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = (units @ self._directions).reshape(
            -1, *self._shifts.shape
        ) + self._shifts
        slots = np.floor(projections)
        return (
            self._origins + (slots.astype(np.int64) * self._steps).sum(axis=2),
            projections - slots,
        )


class HashTables:
    """An LSH index over one shard of unit vectors."""

    def __init__(self, family: HashFamily, units: np.ndarray) -> None:
        self._family, self._size = family, len(units)
        buckets = family.buckets(units).ravel()
        order = buckets.argsort()
        self._rows = order // family.tables
        self._buckets, self._starts, self._counts = np.unique(
            buckets[order], return_index=True, return_counts=True
        )

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a boolean mask per query, marking the rows in any probed bucket across all tables."""
        for offset in range(0, len(queries), _VECTORS_PER_BATCH):
            for probes in self._family.probes(
                queries[offset : offset + _VECTORS_PER_BATCH]
            ):
                probed_buckets = np.sort(probes, axis=None)
                indices = np.minimum(
                    self._buckets.searchsorted(probed_buckets), len(self._buckets) - 1
                )
                indices = indices[self._buckets[indices] == probed_buckets]
                mask = np.zeros(self._size, bool)
                mask[
                    self._rows[
                        concat_ranges(self._starts[indices], self._counts[indices])
                    ]
                ] = True
                yield mask
