"""Best-fit decreasing bin packing in O(log capacity) time per item."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


class OpenBins:
    """Partially filled bins, indexed by remaining capacity in a segment tree.

    A leaf stores its capacity if some bin has exactly that much free space, and 0 otherwise. Each
    internal node stores the maximum of its children, so the best fit is the leftmost leaf that is
    large enough.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given ``remaining`` capacity."""
        self._by_room[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as (ID, remaining capacity), or None if none fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._by_room[remaining].pop()
        if not self._by_room[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin ID and offset. Equal sizes are packed in input order."""
    bin_ids = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    open_bins, bin_count = OpenBins(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        bin_id, remaining = open_bins.take_tightest(size) or (bin_count, capacity)
        bin_count = max(bin_count, bin_id + 1)
        bin_ids[item], offsets[item] = bin_id, capacity - remaining
        if remaining > size:
            open_bins.add(bin_id, remaining - size)
    return bin_ids, offsets
