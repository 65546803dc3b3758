"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins").

Sets are grouped into bands by size. Each band splits the shingle domain into partitions, and each partition into three
parts. A signature hashes a set's shingles in two of a partition's three parts, so two sets that differ by at most one
shingle in a partition share a signature. Similar sets have too few differences to mismatch in every partition, and each
band has spare partitions, so such sets are guaranteed a known minimum number of shared signatures rather than just one.
"""

import math
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from hazeline.llm.common.arrays import (
    RollingHasher,
    TokenizedTexts,
    lengths_to_offsets,
    positions_in_row,
    row_sums,
    row_indices,
    splitmix64,
)

_NUM_PARTS = 3
_PART_SUBSETS = [
    list(subset) for subset in combinations(range(_NUM_PARTS), _NUM_PARTS - 1)
]
_FIRST_BAND_TOP, _BAND_GROWTH = 8, Fraction(3, 2)
_SPARE_SHARE, _SPARE_PARTITIONS = 0.2, 2


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a ragged array of 64-bit hashes.

    A non-empty text with fewer than ``width`` words yields a single shingle.
    """
    words = TokenizedTexts.of(texts)
    lengths = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(lengths - width + 1, lengths > 0))
    rows = row_indices(offsets)
    positions = positions_in_row(offsets)
    starts = words.offsets[rows] + positions
    shingles = RollingHasher(words.hashes())(
        starts, starts + np.minimum(lengths, width)[rows]
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return, per signature, its set index, its hash, its band and the set's minimum match count in that band.

    Two sets with a Jaccard similarity of at least ``threshold`` are compared in the larger set's band, where the number
    of signatures they share is at least the minimum match count of each. A set therefore also emits signatures for the
    next band if a similar set could fall in it.
    """
    sizes = np.diff(offsets)
    max_match_sizes = sizes * threshold.denominator // threshold.numerator
    upper_bounds = _band_upper_bounds(max_match_sizes.max(initial=0), threshold)
    own_band = np.searchsorted(upper_bounds, sizes)
    nonempty_ids = np.flatnonzero(sizes)
    next_band_ids = np.flatnonzero(max_match_sizes > upper_bounds[own_band])
    set_ids = np.concatenate([nonempty_ids, next_band_ids])
    bands = np.concatenate([own_band[nonempty_ids], own_band[next_band_ids] + 1])

    min_partitions = (_max_hamming_distance(upper_bounds[bands], threshold) + 1) / 2
    num_partitions = (
        np.ceil(min_partitions * (1 + _SPARE_SHARE)).astype(np.int64)
        + _SPARE_PARTITIONS
    )
    # One difference in a partition leaves one of its signatures matching; a second can eliminate that one too.
    max_distances = _max_hamming_distance(sizes[set_ids], threshold)
    min_matches = np.maximum(
        _NUM_PARTS * num_partitions - (_NUM_PARTS - 1) * max_distances,
        2 * num_partitions - max_distances,
    )

    element_offsets = lengths_to_offsets(sizes[set_ids])
    part_offsets = lengths_to_offsets(_NUM_PARTS * num_partitions)
    element_rows = row_indices(element_offsets)
    elements = shingles[
        offsets[set_ids][element_rows] + positions_in_row(element_offsets)
    ]
    part_ids = (elements >> np.uint64(32)).astype(np.int64) % (
        _NUM_PARTS * num_partitions
    )[element_rows]
    part_sums = np.zeros(part_offsets[-1], np.uint64)
    np.add.at(part_sums, part_offsets[element_rows] + part_ids, elements)

    signature_rows = row_indices(part_offsets)
    subset_sums = np.column_stack(
        [
            part_sums.reshape(-1, _NUM_PARTS)[:, subset].sum(axis=1)
            for subset in _PART_SUBSETS
        ]
    ).ravel()
    hashes = splitmix64(
        subset_sums
        + splitmix64(bands[signature_rows] << 40 | positions_in_row(part_offsets))
    )
    return (
        set_ids[signature_rows],
        hashes,
        bands[signature_rows],
        min_matches[signature_rows],
    )


def estimate_signatures_per_shingle(threshold: Fraction) -> float:
    """Estimate the number of signatures per shingle, erring high, for sizing shuffles."""
    return float(4 * (1 - threshold) / threshold) + 0.1


def _max_hamming_distance(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum size of the symmetric difference between a set and any set that meets ``threshold``."""
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator


def _band_upper_bounds(max_size: int, threshold: Fraction) -> np.ndarray:
    """Return each band's maximum set size. Bands grow fast enough that similar sets are at most one band apart."""
    upper_bounds = [_FIRST_BAND_TOP]
    while upper_bounds[-1] < max_size:
        upper_bounds.append(
            math.ceil(upper_bounds[-1] * max(_BAND_GROWTH, 1 / threshold))
        )
    return np.array(upper_bounds)
