"""Tests for SimHash near-deduplication against bitwise reference fingerprints and all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from closebell.llm.simhash import (
    find_near_duplicate_edges,
    compute_fingerprint,
    remove_near_duplicates,
    find_simhash_groups,
)
from tests.llm.corpora import (
    ascii_lower,
    preserves_conflicting_columns,
    generate_words,
    count_rows_by,
    table,
)
from tests.llm.graphs import reference_connected_components

BASE_WORDS = generate_words("story", 900)
DOCS = [
    *(
        (doc_id, " ".join([*BASE_WORDS[: -1 - 3 * doc_id], "end"]))
        for doc_id in range(25)
    ),
    *((doc_id, " ".join(generate_words(doc_id, 30))) for doc_id in range(25, 35)),
    (35, "Two\tWords"),
    *2 * [(36, "two  words\n")],
    *2 * [(37, "A repeated row")],
    (37, "The same id on another text"),
    (38, " ".join(generate_words("long", 70_000))),
    (39, None),
    (40, ""),
    (41, " \x0b"),
    (None, "two words"),
    (None, "Alone and without an id"),
]


def reference_simhash(text):
    words = [
        word
        for word in ascii_lower(text)
        .translate(dict.fromkeys(range(9, 14), " "))
        .split(" ")
        if word
    ]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def signed(value):
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_simhash(text) for _, text in DOCS]
    return fingerprints, reference_connected_components(
        within_hamming_distance(fingerprints, 2)
    )


@given(st.text() | st.text("aAÉ \n\x1c\x85\xa0"))
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(text.encode(), 3) == signed(reference_simhash(text))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_are_within_distance_and_preserve_connected_components(session, distance):
    rng = random.Random(distance)
    values = sorted(
        {
            sum(1 << bit for bit in rng.sample(range(3, 64, 4), rng.randrange(9)))
            for _ in range(90)
        }
    )
    node_index = {signed(value): i for i, value in enumerate(values)}
    adjacency = np.zeros((len(values), len(values)), bool)
    for src, dst in find_near_duplicate_edges(
        table(session, zip(node_index), "fingerprint BIGINT"), distance
    ).collect():
        assert not adjacency[node_index[src], node_index[dst]]
        adjacency[node_index[src], node_index[dst]] = adjacency[
            node_index[dst], node_index[src]
        ] = True
    assert not (adjacency & ~within_hamming_distance(values, distance)).any()
    assert reference_connected_components(adjacency) == reference_connected_components(
        within_hamming_distance(values, distance)
    )


def test_groups_match_all_pairs_reference(session, expected):
    fingerprints, roots = expected
    rows = zip(
        (doc_id for doc_id, _ in DOCS),
        map(signed, fingerprints),
        (DOCS[root][0] for root in roots),
        strict=True,
    )
    assert count_rows_by(
        find_simhash_groups(table(session, DOCS)),
        "doc_id",
        "fingerprint",
        "component_id",
    ) == Counter(rows)
    assert len(set(roots)) < len(set(fingerprints))


def test_keeps_exactly_one_row_per_group(session, expected):
    deduplicated = remove_near_duplicates(table(session, DOCS)).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        DOCS[root] for root in set(expected[1])
    )
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_rows(session):
    assert remove_near_duplicates(table(session, [])).collect() == []
