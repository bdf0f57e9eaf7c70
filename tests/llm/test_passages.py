"""Tests for substring deduplication against a recursive Cartesian tree and brute-force passage comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from closebell.llm import passages as passage_search
from closebell.llm.arrays import sizes_to_offsets
from closebell.llm.compact_windows import (
    find_compact_windows,
    hash_shingles,
    seeded_hash,
    hash_words,
)
from closebell.llm.passages import (
    PassageConfig,
    remove_repeated_passages,
    repeated_passages,
)
from tests.llm.corpora import preserves_conflicting_columns, generate_words, table

PASSAGE = generate_words("passage", 120)
LONG_PASSAGE = generate_words("long", 150_000)
CASES = {
    "original": (1, [*generate_words(1, 30), *PASSAGE, *generate_words(2, 30)]),
    "verbatim": (2, [*generate_words(3, 77), *PASSAGE, *generate_words(4, 5)]),
    "just long enough": (
        3,
        [*generate_words(5, 40), *PASSAGE[7:57], *generate_words(6, 40)],
    ),
    "one word short": (
        4,
        [*generate_words(7, 40), *PASSAGE[7:56], *generate_words(8, 40)],
    ),
    "one word more than that": (
        16,
        [*generate_words(15, 3), *PASSAGE[7:56], *generate_words(8, 1), "end"],
    ),
    "word replaced": (
        5,
        [
            *generate_words(9, 9),
            *PASSAGE[:35],
            "changed",
            *PASSAGE[36:70],
            *generate_words(10, 9),
        ],
    ),
    "word inserted": (
        6,
        [
            *generate_words(11, 9),
            *PASSAGE[40:75],
            "added",
            *PASSAGE[75:110],
            *generate_words(12, 9),
        ],
    ),
    "rewritten": (
        7,
        [
            "other" if position % 12 == 0 else word
            for position, word in enumerate(PASSAGE)
        ],
    ),
    "repeats itself": (8, 3 * generate_words(13, 70)),
    "one word": (9, 300 * ["again"]),
    "one word later": (10, ["first", *60 * ["again"]]),
    "long": (11, LONG_PASSAGE),
    "end of long": (12, [*LONG_PASSAGE[-64:], "last"]),
    "no id": (None, PASSAGE),
    "same id": (2, generate_words(14, 300)),
    "empty": (13, []),
}


@pytest.fixture(scope="module")
def cleaned(session):
    rows = [(name, doc_id, " ".join(words)) for name, (doc_id, words) in CASES.items()]
    rows += [
        ("null", 14, None),
        *2 * [("repeated", 15, f"Start: {', '.join(PASSAGE).upper()}! End.")],
    ]
    return remove_repeated_passages(
        table(session, rows, "name STRING, doc_id BIGINT, text STRING")
    ).collect()


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_compact_windows_match_cartesian_tree_nodes(texts, min_width):
    values = sum(texts, [])
    offsets = sizes_to_offsets(np.array(list(map(len, texts))))

    def reference_windows(doc_idx, left, right):
        if right - left + 1 < min_width:
            return []
        root = min(range(left, right + 1), key=values.__getitem__)
        return [
            *reference_windows(doc_idx, left, root - 1),
            (doc_idx, left, root, right),
            *reference_windows(doc_idx, root + 1, right),
        ]

    actual = find_compact_windows(
        np.array(values, np.uint64) << 32, offsets[:-1], offsets[1:] - 2, min_width
    )
    expected = [
        node
        for i in range(len(texts))
        for node in reference_windows(i, offsets[i], offsets[i + 1] - 3)
    ]
    assert list(zip(*actual, strict=True)) == expected


def test_finds_exact_word_spans_of_duplicate_passages(cleaned):
    assert {
        row.name: [tuple(span) for span in row.passages]
        for row in cleaned
        if row.passages
    } == {
        "verbatim": [(77, 197, 1)],
        "just long enough": [(40, 90, 1)],
        "one word more than that": [(3, 53, 1)],
        "word replaced": [(9, 79, 1)],
        "word inserted": [(9, 80, 1)],
        "one word later": [(1, 61, 9)],
        "end of long": [(0, 64, 11)],
        "repeated": [(1, 121, 1)],
    }


def test_removes_only_duplicate_passages(cleaned):
    texts = {row.name: row.text for row in cleaned}
    assert {row.name: row.n_copies for row in cleaned if row.n_copies} == {
        "original": 6,
        "one word": 1,
        "long": 1,
    }
    assert len(cleaned) == len(CASES) + 3
    assert preserves_conflicting_columns(cleaned)
    assert texts["verbatim"] == " ".join(generate_words(3, 77) + generate_words(4, 5))
    assert [texts[name] for name in ("repeated", "null", "empty")] == [
        "Start: End.",
        None,
        "",
    ]
    assert all(
        texts[name] == " ".join(CASES[name][1])
        for name in ("original", "long", "no id", "same id")
    )


def test_finds_all_exact_duplicates_in_common_lines_without_false_positives(session):
    rng = random.Random(1)
    config = PassageConfig(min_words=20, shingle_words=3)
    lines = [generate_words(line, 5 + line % 4) for line in range(7)]
    corpus = [sum(rng.choices(lines, k=12), []) for _ in range(30)]
    detected = defaultdict(set)
    for row in repeated_passages(
        table(session, enumerate(map(" ".join, corpus))), config
    ).collect():
        detected[row.document.doc_id].update(range(row.start, row.stop))

    def count_shingles(words):
        return Counter(zip(words, words[1:], words[2:], strict=False))

    seen = {}
    for doc_id, words in enumerate(corpus):
        passages = [
            tuple(words[start : start + 20]) for start in range(len(words) - 19)
        ]
        exact_positions, similar_positions = set(), set()
        for start, (passage, counts) in enumerate(
            zip(passages, map(count_shingles, passages), strict=True)
        ):
            if passage in seen:
                exact_positions.update(range(start, start + 20))
            if passage in seen or any(
                (counts & other_counts).total() >= 16 for other_counts in seen.values()
            ):
                similar_positions.update(range(start, start + 20))
        assert exact_positions <= detected[doc_id] <= similar_positions
        seen.update((passage, count_shingles(passage)) for passage in passages)
    assert sum(map(len, detected.values())) > 500


def edit_chains():
    """Return chains of synthetic texts, each differing from the previous by one word, and the default config."""
    rng, corpus = random.Random(2), []
    for chain, (length, n_edits) in enumerate([*12 * [(50, 3)], (140, 8), (52, 30)]):
        words = generate_words(f"chain {chain}", length)
        for edit in range(n_edits):
            corpus.append(list(words))
            words[rng.randrange(5, length - 5)] = f"edit{edit}"
    return corpus, PassageConfig()


def common_lines():
    rng = random.Random(3)
    lines = [generate_words(line, 5 + line % 4) for line in range(7)]
    return [sum(rng.choices(lines, k=10), []) for _ in range(30)], PassageConfig(
        min_words=20, shingle_words=3
    )


@pytest.mark.parametrize("make", [edit_chains, common_lines])
def test_finds_near_duplicates_regardless_of_signature_representative(session, make):
    corpus, config = make()
    detected = defaultdict(set)
    for row in repeated_passages(
        table(session, enumerate(map(" ".join, corpus))), config
    ).collect():
        detected[row.document.doc_id].update(range(row.start, row.stop))

    seen, n_expected, n_missed = [], 0, 0
    for doc_id, words in enumerate(corpus):
        shingles = hash_shingles(
            hash_words(pa.array([" ".join(words)]))[0], config.shingle_words
        )
        passages, colliding_positions, similar_positions = [], set(), set()
        for start in range(len(words) - config.min_words + 1):
            window = shingles[start : start + config.width]
            counts = Counter(window.tolist())
            minhashes = {
                int(seeded_hash(window, n).min()) for n in range(config.hash_functions)
            }
            passages.append((counts, minhashes))
            for other_counts, other_minhashes in seen:
                if (
                    not counts.keys().isdisjoint(other_counts)
                    and (counts & other_counts).total() >= config.min_shared
                ):
                    similar_positions.update(range(start, start + config.min_words))
                    if len(minhashes & other_minhashes) >= config.min_collisions:
                        shared = [
                            start + i
                            for i, shingle in enumerate(window.tolist())
                            if shingle in other_counts
                        ]
                        colliding_positions.update(
                            range(shared[0], shared[-1] + config.shingle_words)
                        )
        spans = (
            set(range(start, start + config.min_words)) for start in colliding_positions
        )
        expected = set().union(*(span for span in spans if span <= colliding_positions))
        assert detected[doc_id] <= similar_positions
        n_expected = n_expected + len(expected)
        n_missed = n_missed + len(expected - detected[doc_id])
        seen += passages
    assert (
        n_expected > 500 and n_missed == 0
    ), f"{n_missed} of {n_expected} words were missed"


def test_unmatched_words_next_to_common_passage_do_not_cause_join_fanout(
    session, monkeypatch
):
    # Synthetic texts: a quote from the first document, a common line, then a word shared with only one other text.
    common, n_docs = generate_words("common", 48), 200
    quotes = [[*generate_words(f"quote {n}", 49), f"end{n}"] for n in range(n_docs)]
    corpus = [sum(quotes, [])]
    corpus += [
        [
            *quotes[n],
            *common,
            f"tail{n % (n_docs // 2)}",
            *generate_words(f"own {n}", 9),
        ]
        for n in range(n_docs)
    ]
    join_row_counts = []
    original_lookup = passage_search.lookup

    def lookup_spy(df, *args):
        joined_df = original_lookup(df, *args)
        if {"shingle", "open", "source_id"} <= set(joined_df.columns):
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(passage_search, "lookup", lookup_spy)
    rows = repeated_passages(table(session, enumerate(map(" ".join, corpus)))).collect()
    expected = [
        (1, 0, 50),
        *((n + 1, 0, 98 + (n >= n_docs // 2)) for n in range(1, n_docs)),
    ]
    assert (
        sorted((row.document.doc_id, row.start, row.stop) for row in rows) == expected
    )
    assert 0 < sum(join_row_counts) <= n_docs


def test_empty_input_returns_no_rows(session):
    assert remove_repeated_passages(table(session, [])).collect() == []


def test_rejects_invalid_config():
    for invalid_kwargs in ({"min_words": 4}, {"min_collisions": 6}, {"similarity": 0}):
        with pytest.raises(ValueError):
            PassageConfig(**invalid_kwargs)
