"""Test the positional index and benchmark decontamination against brute-force scans."""

from __future__ import annotations

from collections import Counter

import pytest

from closebell.llm.contamination import contamination, remove_contaminated
from closebell.llm.phrase_index import PhraseIndex
from tests.llm.corpora import (
    preserves_conflicting_columns,
    reference_tokenize,
    generate_words,
    count_rows_by,
    table,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = generate_words("question", 30)
OTHER = generate_words("other", 13)
ITEMS = [
    (9, " ".join(QUESTION)),
    *2 * [(10, " ".join(OTHER))],
    (2, "Étrange, QUESTION?"),
    (None, "nameless item"),
    (3, "?!"),
    (4, None),
]
DOCS = [
    (
        1,
        " ".join(
            [*generate_words(1, 9), *QUESTION[:20], *generate_words(2, 9), *OTHER]
        ),
    ),
    (2, " ".join([*generate_words(3, 9), *QUESTION[:12]])),
    (3, " ".join([*QUESTION[12:20], *generate_words(4, 9)])),
    (4, " ".join([*generate_words(5, 247), *OTHER])),
    (5, " ".join([*generate_words(6, 248), *OTHER])),
    *2 * [(6, "An Étrange\nquestion; an étrange question.")],
    (6, "The same id on a clean text"),
    (None, "A nameless item"),
    (7, " ".join([*generate_words(7, 200_000, 500), *QUESTION])),
    (8, None),
    (9, ""),
]


def reference_overlap(text):
    words = reference_tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        terms = reference_tokenize(item_text)
        ngram_size = min(len(terms), 13)
        ngrams = {
            tuple(terms[start : start + ngram_size])
            for start in range(len(terms) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1 if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(item_ids)),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.fixture(scope="module")
def indexed(session, tmp_path_factory):
    corpus = [generate_words(doc_id, doc_id % 7 * 12, 5) for doc_id in range(60)]
    index_dir = str(tmp_path_factory.mktemp("index") / "postings")
    PhraseIndex.build(
        table(session, enumerate(map(" ".join, corpus))), index_dir, segment_bytes=700
    )
    return corpus, PhraseIndex.open(session, index_dir)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_matches_brute_force(session, indexed, slop):
    corpus, index = indexed
    phrases = {str(n): generate_words(f"phrase {n}", n % 6, 6) for n in range(90)}
    expected = Counter()
    for doc_id, words in enumerate(corpus):
        for label, terms in phrases.items():
            for start in (pos for pos, word in enumerate(words) if [word] == terms[:1]):
                remaining_positions = iter(
                    range(start, min(start + len(terms) + slop, len(words)))
                )
                term_positions = [
                    next(
                        (pos for pos in remaining_positions if words[pos] == term), None
                    )
                    for term in terms
                ]
                if term_positions[-1] is not None:
                    expected[doc_id, label, start, term_positions[-1] + 1] += 1
    queries = table(
        session,
        [*phrases.items(), ("1", phrases["1"]), ("null", None), ("gap", ["w1", None])],
        "label STRING, terms ARRAY<STRING>",
    )
    assert (
        count_rows_by(
            index.search(queries, slop), "document.doc_id", "label", "start", "stop"
        )
        == expected
    )
    assert index.entries.select("segment").distinct().count() > 5


def test_overlap_matches_brute_force(session):
    result = contamination(
        table(session, DOCS), table(session, ITEMS, ITEM_SCHEMA)
    ).collect()
    summary = Counter(
        (
            row.document.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in result
    )
    assert summary == Counter(
        (doc_id, *reference_overlap(text)) for doc_id, text in DOCS
    )
    assert {
        (1, 51, 33, ("10", "9"), True),
        (4, 260, 13, ("10",), True),
        (5, 261, 13, ("10",), False),
    } <= set(summary)


def test_removes_only_contaminated_rows(session):
    clean_rows = remove_contaminated(
        table(session, DOCS), table(session, ITEMS, ITEM_SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in clean_rows) == [2, 3, 5, 6, 7, 8, 9]
    assert preserves_conflicting_columns(clean_rows)


def test_handles_empty_corpus_or_benchmark(session):
    assert (
        contamination(table(session, []), table(session, ITEMS, ITEM_SCHEMA)).collect()
        == []
    )
    result = contamination(table(session, DOCS[:1]), table(session, [], ITEM_SCHEMA))
    assert count_rows_by(result, "n_words", "n_hit", "contaminated") == {
        (51, 0, False): 1
    }
