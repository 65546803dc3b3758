"""Apportionment for source mixing: convert weights to targets, and targets to block counts per source and shard."""

import heapq

import numpy as np


def allocate_capped_budget(
    budget: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` by weight, redistributing any excess over a cap until no cap is exceeded."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (budget - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = is_active & (targets > caps)
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def sainte_lague(votes: np.ndarray, seats: int, at_least: int = 0) -> np.ndarray:
    """Assign each seat to the highest quotient ``votes / (2 * allocated + 1)``, breaking ties by lowest index.

    Every party with votes starts with ``at_least`` seats. Quotients above a conservatively high divisor are allocated
    in bulk, so the running time does not grow with the number of seats.
    """
    eligible = np.flatnonzero(votes > 0)
    allocated = np.zeros(len(votes), np.int64)
    if not len(eligible):
        return allocated
    bulk_seats = max(seats - len(eligible) * (at_least + 1), 0)
    allocated[eligible] = np.maximum(
        np.floor(votes[eligible] / votes.sum() * bulk_seats + 0.5), at_least
    )
    quotients = [
        (-votes[party] / (2 * allocated[party] + 1), party) for party in eligible
    ]
    heapq.heapify(quotients)
    for _ in range(seats - allocated.sum()):
        party = quotients[0][1]
        allocated[party] += 1
        heapq.heapreplace(
            quotients, (-votes[party] / (2 * allocated[party] + 1), party)
        )
    return allocated


def shard_quotas(block_counts: np.ndarray, num_shards: int) -> np.ndarray:
    """Distribute each source's blocks across equally sized shards, returning one row per shard.

    Every prefix of the shards is itself a proportional allocation, so a run that stops early still sees the right mix.
    The method is house-monotone (no allocation shrinks as the total grows), so no quota is negative.
    """
    total_blocks = int(block_counts.sum())
    return np.diff(
        [
            sainte_lague(block_counts, total_blocks * i // num_shards)
            for i in range(num_shards + 1)
        ],
        axis=0,
    )
