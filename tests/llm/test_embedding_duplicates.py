"""Test embedding near-deduplication against the full cosine similarity matrix."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from closebell.llm.embedding_duplicates import (
    Tile,
    embedding_groups,
    compute_principal_axes,
)
from tests.llm.corpora import count_rows_by, table
from tests.llm.graphs import reference_connected_components

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def generate_clustered_vectors(dim, count):
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(count // 10, dim)) * np.geomspace(3, 0.3, dim)
    vectors = (
        centroids[rng.integers(len(centroids), size=count)]
        + rng.normal(size=(count, dim)) * 0.3
    )
    vectors[rng.integers(count, size=count // 3)] = vectors[5]
    return vectors * rng.choice([1, 1, 7], size=(count, 1))


@pytest.mark.parametrize(
    ("length", "threshold", "tile_rows"),
    [(70, 0.95, 20), (3, 0.995, 12), (40, 0.9, 1000)],
)
def test_groups_match_brute_force(session, length, threshold, tile_rows):
    vectors = generate_clustered_vectors(length, 600)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    component_ids = reference_connected_components(adjacency)
    result = embedding_groups(
        table(session, enumerate(vectors.tolist()), SCHEMA),
        threshold,
        8 * length * tile_rows,
    )
    assert sorted(result.collect()) == [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(component_ids)
    ]
    assert 10 < len(set(component_ids)) < 400


def test_handles_invalid_and_edge_case_vectors(session):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(2 * invalid_vectors, 10),
        *2 * [(1, [3.0, 4.0])],
        (2, [3e300, 4e300]),
        (None, [3e-320, 4e-320]),
        (3, [-3.0, -4.0]),
        (4, [3.0, 4.0, 0.0]),
        (5, [3.0, 4.1, 0.1]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [3, *range(10, 22)]]
    expected += [
        *2 * [(1, 3, 1, True)],
        (2, 3, 1, False),
        (None, 3, 1, False),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    assert count_rows_by(
        embedding_groups(table(session, rows, SCHEMA)), *COLUMNS
    ) == Counter(expected)


def test_leading_principal_components_prune_most_pairs(session):
    vectors = np.random.default_rng(0).normal(size=(200, 64)) * np.geomspace(0.1, 3, 64)
    axes = compute_principal_axes(
        table(session, zip(vectors.tolist()), "vector ARRAY<DOUBLE>"), 64
    )
    np.testing.assert_allclose(axes.T @ axes, np.eye(64), atol=1e-12)
    variances = np.var(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ axes, axis=0
    )
    assert (np.diff(variances) <= 1e-15).all()
    other_tile = Tile(np.vstack([vectors[100:], 2 * vectors[7]]), axes)
    row_indices, column_indices = Tile(vectors[:100], axes).survivors(
        np.arange(100), other_tile, np.arange(101), 0.95
    )
    assert (row_indices.tolist(), column_indices.tolist()) == ([7], [100])


def test_empty_input_returns_no_rows(session):
    assert embedding_groups(table(session, [], SCHEMA)).collect() == []
