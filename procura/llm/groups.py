"""Groups of linked indexes within one task."""

from __future__ import annotations

import numpy as np


def flattened(root: np.ndarray) -> np.ndarray:
    """Every index pointed straight at the root of its tree."""
    while True:
        up = root[root]
        if (up == root).all():
            return root
        root = up


def unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` after merging the groups of the linked indexes i and j; the smallest index of a group is its root."""
    while True:
        root = flattened(root)
        x, y = root[i], root[j]
        apart = x != y
        if not apart.any():
            return root
        i, j, x, y = i[apart], j[apart], x[apart], y[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
