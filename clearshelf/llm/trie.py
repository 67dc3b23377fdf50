"""A double-array trie of byte strings (Aoe, 1989) with vectorized search from multiple text positions."""

from collections import deque
from itertools import groupby
from typing import NamedTuple

import numpy as np

_ROOT, _NONE = 0, -1

# Search only this many trailing slots when placing a node's children, since that is where the arrays still have gaps.
_SEARCHED_SLOTS = 512


class Trie(NamedTuple):
    """Double-array trie. The child of ``node`` for ``byte`` is ``base[node] + byte`` if ``check[child] == node``."""

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: dict[bytes, int]) -> "Trie":
        """Build a trie from non-empty keys and non-negative values."""
        base = {}
        check = {}
        values = {}
        occupied = bytearray(b"\1")
        queue = deque([(_ROOT, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node] = entries[keys.pop(0)]
            if children := {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }:
                base[node] = _allocate_base(occupied, list(children))
                for byte, child_keys in children.items():
                    check[base[node] + byte] = node
                    queue.append((base[node] + byte, depth + 1, child_keys))
        # Pad the arrays so that any byte can be looked up at any node without a bounds check.
        arrays = [
            np.full(len(occupied) + 256, fill_value, np.int32)
            for fill_value in (0, _NONE, _NONE)
        ]
        for array, slot_values in zip(arrays, (base, check, values)):
            array[list(slot_values)] = list(slot_values.values())
        return cls(*arrays)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and value of each match, shortest first. A match at ``i`` ends by ``limits[i]``."""
        ends = starts
        nodes = np.full(len(starts), _ROOT, np.int32)
        results = [(starts[:0],) * 3]
        while len(starts):
            children = self.base[nodes] + data[ends]
            active = np.flatnonzero(self.check[children] == nodes)
            starts = starts[active]
            ends = ends[active] + 1
            nodes = children[active]
            terminal = np.flatnonzero(self.values[nodes] != _NONE)
            results.append(
                (starts[terminal], ends[terminal], self.values[nodes[terminal]])
            )
            in_bounds = np.flatnonzero(ends < limits[starts])
            starts = starts[in_bounds]
            ends = ends[in_bounds]
            nodes = nodes[in_bounds]
        return tuple(map(np.concatenate, zip(*results)))


def _allocate_base(occupied: bytearray, labels: list[int]) -> int:
    """Find a base offset with a free slot for each of the sorted byte labels, and mark those slots as occupied."""
    slot = max(labels[0], len(occupied) - _SEARCHED_SLOTS)
    while True:
        free_slot = occupied.find(0, slot)
        base = (free_slot if free_slot >= 0 else max(slot, len(occupied))) - labels[0]
        if not any(
            base + label < len(occupied) and occupied[base + label] for label in labels
        ):
            break
        slot = base + labels[0] + 1
    occupied.extend(bytes(max(base + labels[-1] + 1 - len(occupied), 0)))
    for label in labels:
        occupied[base + label] = 1
    return base
