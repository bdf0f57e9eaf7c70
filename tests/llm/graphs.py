"""Brute-force reference implementation of connected components for small graphs."""

from __future__ import annotations

import numpy as np


def reference_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the lowest node index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels.tolist()
        labels = new_labels
