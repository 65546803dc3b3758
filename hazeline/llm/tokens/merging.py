"""Vectorised BPE merging over a batch of sequences. Each step merges the lowest-ranked pair of every sequence."""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from hazeline.llm.common.arrays import lengths_to_offsets

_NO_MERGE_RANK = 2**31 - 1
_LOW_32_BITS_MASK = 2**32 - 1


class MergeRules:
    """BPE merge table that maps symbol pairs to a rank and a merged symbol. Ties are merged left to right."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]):
        self._pairs = pd.Index(
            [left << 32 | right for left, right in rules], dtype=np.int64
        )
        # Pairs without a rule resolve to index -1, so append a sentinel entry.
        self._ranks, self._merged = np.array(
            [*rules.values(), (_NO_MERGE_RANK, 0)], np.int32
        ).T.copy()

    def surviving_symbols(
        self, symbols: np.ndarray, offsets: np.ndarray, array_steps: int = 96
    ) -> np.ndarray:
        """Return the symbol count of each sequence in a ragged array after all merges. Sequences must be non-empty.

        Each step is linear in the total length of the active sequences, so the rare sequence that needs more than
        ``array_steps`` merges falls back to a heap-based algorithm with the same result.
        """
        symbols = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        counts = lengths.copy()
        active = np.arange(len(lengths))
        rule_ids = self._find(symbols, np.roll(symbols, -1))
        rule_ids[offsets[1:] - 1] = -1
        for _ in range(array_steps):
            if not len(active):
                break
            rank_keys = self._ranks[rule_ids].astype(np.int64) << 32 | np.arange(
                len(rule_ids)
            )
            min_keys = np.minimum.reduceat(rank_keys, offsets[:-1])
            has_merge = min_keys >> 32 != _NO_MERGE_RANK
            merge_idx = min_keys[has_merge] & _LOW_32_BITS_MASK
            keep_mask = np.repeat(has_merge, lengths)
            symbols[merge_idx], keep_mask[merge_idx + 1] = (
                self._merged[rule_ids[merge_idx]],
                False,
            )

            positions = merge_idx - offsets[:-1][has_merge]
            symbols = symbols[keep_mask]
            rule_ids = rule_ids[keep_mask]
            active = active[has_merge]
            lengths = lengths[has_merge] - 1
            counts[active], offsets = lengths, lengths_to_offsets(lengths)
            merge_idx = offsets[:-1] + positions
            changed = np.concatenate(
                [merge_idx[positions > 0] - 1, merge_idx[positions < lengths - 1]]
            )
            rule_ids[merge_idx] = -1
            rule_ids[changed] = self._find(symbols[changed], symbols[changed + 1])
        for seq_idx, start, stop in zip(active, offsets, offsets[1:]):
            counts[seq_idx] = self._finish(symbols[start:stop].tolist())
        return counts

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )

    def _finish(self, symbols: list[int | None]) -> int:
        """Fully merge one sequence using a heap and a None-terminated linked list, and return its symbol count."""
        count, heap = len(symbols), []
        symbols = [*symbols, None]
        prev_idx = list(range(-1, count))
        next_idx = list(range(1, count + 1))

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if None not in pair and (key := pair[0] << 32 | pair[1]) in self._pairs:
                rule_id = self._pairs.get_loc(key)
                heapq.heappush(
                    heap,
                    (int(self._ranks[rule_id]), left, pair, int(self._merged[rule_id])),
                )

        for position in range(count):
            push_candidate(position, position + 1)
        while heap:
            _, left, pair, merged = heapq.heappop(heap)
            if (symbols[left], symbols[right := next_idx[left]]) == pair:
                symbols[left], symbols[right], count = merged, None, count - 1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return count
