"""Compact windows: all passages of a text, grouped by their min-hash.

In the Cartesian tree of a text's shingle hashes, each node is the minimum of its subtree.
If the subtree rooted at ``centre`` spans ``left`` to ``right``, then every passage within that
range that includes the centre has the centre's hash as its min-hash. One compact window represents
all of them, and only about ``2n / width`` of the ``n`` windows span at least ``width`` shingles.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from closebell.llm.words import split_words

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class CompactWindows(NamedTuple):
    """Compact windows, each with its text index in ``owner``. Positions are inclusive and global across texts."""

    owner: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def seeded_hash(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded 64-bit hash function built from the SplitMix64 constants."""
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-zero 32-bit hash of every word, and the offsets delimiting each text's words."""
    words = split_words(texts)
    terms = words.terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, terms), np.uint32, len(terms))
    return np.maximum(hashes, 1)[words.codes], words.bounds


def hash_shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each ``length``-word shingle along the last axis, which must be at least that long."""
    coefficients = seeded_hash(np.arange(length, dtype=np.uint64), 0) | 1
    return sliding_window_view(hashes.astype(np.uint64), length, axis=-1) @ coefficients


def find_compact_windows(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> CompactWindows:
    """Find the windows spanning at least ``width`` shingles, where text ``i`` has ``hashes[starts[i]:stops[i]]``.

    Hashes are compared by their upper 32 bits, with ties broken by earliest position.
    """
    sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    # A node's subtree is wide enough if and only if the node is the minimum of some `width` consecutive shingles.
    # Its ancestors are wider still, so a tree built from only these nodes yields their correct ranges.
    minima = _sliding_minimum(sort_keys, width)
    is_new_minimum = np.ones(len(minima), np.bool_)
    is_new_minimum[1:] = minima[1:] != minima[:-1]
    nodes = minima[is_new_minimum]
    centre = (nodes & _POSITION_MASK).astype(np.int64)
    left_ancestors, right_ancestors = _find_enclosing_ancestors(nodes.tolist())
    text_indices = np.searchsorted(starts, centre, "right") - 1
    left = np.maximum(np.append(centre, -1)[left_ancestors] + 1, starts[text_indices])
    right = (
        np.minimum(np.append(centre, len(hashes))[right_ancestors], stops[text_indices])
        - 1
    )
    is_valid = (right - left + 1 >= width) & (centre <= right)
    return CompactWindows(
        text_indices[is_valid], left[is_valid], centre[is_valid], right[is_valid]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_enclosing_ancestors(values: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Find the left and right ancestors bounding each Cartesian subtree (-1 if none), using a monotonic stack."""
    left_ancestors = [-1] * len(values)
    right_ancestors = [-1] * len(values)
    stack = []
    for node, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            right_ancestors[stack.pop()] = node
        if stack:
            left_ancestors[node] = stack[-1]
        stack.append(node)
    return np.array(left_ancestors, np.int64), np.array(right_ancestors, np.int64)
