"""Plan a Hamming distance search over 64-bit fingerprints by the generalised pigeonhole principle.

Split the bits into m parts and assign them thresholds of at least -1 that sum to d - m + 1. Two
fingerprints within distance d are then within the threshold of at least one part. Any such plan
finds every matching pair; a good one produces few false positives. See Qin et al., "GPH: Similarity
Search in Hamming Space" (2018).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BITS = 64
# Shuffling one probe costs about as much as comparing this many candidates.
PROBE_COST = 100


@dataclass(frozen=True)
class Part:
    """A subset of ``bits`` and a candidate's maximum Hamming distance on them (-1 if unused)."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        """The part's bits as an unsigned bitmask."""
        return _mask(self.bits)

    def flips(self) -> list[int]:
        """Return every XOR mask that flips up to ``threshold`` of the part's bits, including 0."""
        distances = range(self.threshold + 1)
        return [
            _mask(bits)
            for distance in distances
            for bits in combinations(self.bits, distance)
        ]


def plan_search(sample: np.ndarray, population: int, max_distance: int) -> list[Part]:
    """Return the cheapest plan for ``population`` distinct fingerprints, estimated from ``sample``.

    Larger populations favour fewer, wider parts, trading more probes for fewer candidates.
    """
    left, right = np.triu_indices(len(sample), 1)
    pair_xors = sample[left] ^ sample[right]
    plans = []
    for n_parts in range(2, max(max_distance, 2) + 1):
        parts = group_correlated_bits(sample, n_parts)
        costs = [_costs(bits, pair_xors, population, max_distance) for bits in parts]
        cost, thresholds = allocate_thresholds(costs, max_distance)
        plans.append((cost, list(map(Part, parts, thresholds))))
    return min(plans, key=lambda plan: plan[0])[1]


def group_correlated_bits(sample: np.ndarray, n_parts: int) -> list[tuple[int, ...]]:
    """Split the bits into ``n_parts`` parts of near-equal size, keeping correlated bits together.

    Correlated bits have low selectivity. Grouping them lets their part take a low threshold,
    leaving the rest of the threshold budget to the more selective parts.
    """
    signs = 2.0 * ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & 1) - 1
    # Without centring, near-constant bits also count as correlated.
    affinity = np.abs(signs.T @ signs)
    np.fill_diagonal(affinity, 0)
    unassigned, parts = list(range(BITS)), []
    for remaining_parts in range(n_parts, 0, -1):
        part = []
        for _ in range(len(unassigned) // remaining_parts):
            total_affinity = affinity[np.ix_(unassigned, part or unassigned)].sum(
                axis=1
            )
            part.append(unassigned.pop(int(total_affinity.argmax())))
        parts.append(tuple(sorted(part)))
    return parts


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and the thresholds that achieve it.

    ``costs[p][t + 1]`` is the cost of part p at threshold t. Uses dynamic programming over the
    parts: ``best[u]`` is the cheapest allocation of u of the ``max_distance + 1`` budget units to
    the parts processed so far, where threshold t uses t + 1 units.
    """
    best = {0: (0.0, ())}
    for part_costs in costs:
        best = {
            units: min(
                (cost + part_costs[units - used], (*thresholds, units - used - 1))
                for used, (cost, thresholds) in best.items()
                if used <= units
            )
            for units in range(max_distance + 2)
        }
    return best[max_distance + 1]


def _costs(
    bits: tuple[int, ...], pair_xors: np.ndarray, population: int, max_distance: int
) -> list[float]:
    """Estimate the cost per fingerprint at each threshold, starting from -1.

    A small sample can miss rare candidates, so the random collision rate is used as a lower bound.
    """
    n_thresholds = max_distance + 1
    n_probes = np.cumsum(
        [float(math.comb(len(bits), distance)) for distance in range(n_thresholds)]
    )
    distance_counts = np.bincount(
        np.bitwise_count(pair_xors & _mask(bits)), minlength=n_thresholds
    )
    observed_rate = np.cumsum(distance_counts[:n_thresholds]) / max(len(pair_xors), 1)
    n_candidates = population * np.maximum(observed_rate, n_probes / 2 ** len(bits))
    return [0.0, *(PROBE_COST * n_probes + n_candidates)]


def _mask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)
