"""Best-fit decreasing bin packing for integer lengths (Ding et al., "Fewer Truncations Improve Language Modeling")."""

import numpy as np

from hazeline.llm.common.arrays import splitmix64


class CapacitySegmentTree:
    """Max segment tree that indexes context windows (bins) by remaining capacity.

    The tree has one leaf per capacity value rather than per window, so its depth is independent of corpus size.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = {}

    def add(self, window: int, remaining: int) -> None:
        self._windows.setdefault(remaining, []).append(window)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return it with its remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        window = self._windows[remaining].pop()
        self._refresh(remaining)
        return window, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        max_remaining = remaining if self._windows[remaining] else 0
        while node and self._most_room[node] != max_remaining:
            self._most_room[node] = max_remaining
            node, max_remaining = node // 2, max(
                max_remaining, self._most_room[node ^ 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's window index and offset within that window. Lengths must be from 1 to ``capacity``.

    Ties in length are broken by hash, so adjacent input pieces do not systematically share a window.
    """
    windows, offsets = np.zeros((2, len(lengths)), np.int64)
    open_windows = CapacitySegmentTree(capacity)
    num_windows = 0
    order = np.lexsort((splitmix64(np.arange(len(lengths))), -lengths))
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        window, remaining = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows = max(num_windows, window + 1)
        windows[piece], offsets[piece] = window, capacity - remaining
        if remaining > length:
            open_windows.add(window, remaining - length)
    return windows, offsets
