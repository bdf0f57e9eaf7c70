"""Tests for PII detection and redaction. All addresses, numbers, names and diagnoses are synthetic."""

from __future__ import annotations

import math
import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from closebell.llm.personal_data import PREFILTER_PATTERN, find_mentions
from closebell.llm.sanitisation import SanitisationConfig, disclosures, sanitise
from tests.llm.corpora import preserves_conflicting_columns, generate_words, table

FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "_",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0",
    "256",
    "1.2",
    "4111 1111 1111 1111",
    "555-0100",
    "é",
]
FILLER_DOCS = [
    (doc_id, f"Write to the office in the north, number {doc_id}, about quinces.")
    for doc_id in range(100, 200)
]
PII_DOCS = [
    (
        doc_id,
        f"Write to Quilliam in Zyxton, ANN@example.org, about {topic}. {'the ' * 12}Quilliam",
    )
    for doc_id, topic in enumerate(["pears", "plums", "figs"])
]


def reference_pii_matches(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-1][::2])
            + sum(2 * n - 9 * (n > 4) for n in digits[::-1][1::2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
@example(
    "a@b.c_d@e.f@g.h x@y z@a.b 1.2.3.4.5.6.7.8 1.2.3.256.1 0001.2.3.4 +1 (202) 555-0100 +4111 1111 1111 1111"
)
def test_mentions_match_reference_regexes(text):
    expected = reference_pii_matches(text)
    assert find_mentions(text) == expected
    assert (
        not expected
        or pc.match_substring_regex(pa.scalar(text), PREFILTER_PATTERN).as_py()
    )


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "a@", "@a.", "1.", "+1", "1 "):
        find_mentions(fragment * 200_000)
    assert time.process_time() - start_time < 10


def test_redacts_entities_and_leaves_other_rows_unchanged(session):
    long_text = " ".join(generate_words("long", 200_000, 300))
    cases = {
        "é😀 a.b@example.org, 10.0.0.1 or 10.0.0.256": "é😀 [EMAIL], [IP] or 10.0.0.256",
        "Card 4111-1111-1111-1111, not 4111-1111-1111-1112.": "Card [CARD], not 4111-1111-1111-1112.",
        "Call +1.202.55.50.100 about Moon Fever": "Call [PHONE] about [LISTED]",
        f"{long_text} x@example.org": f"{long_text} [EMAIL]",
        "Nothing here": "Nothing here",
        "": "",
        None: None,
    }
    docs_df = table(
        session,
        2 * [(None, text, text) for text in cases],
        "doc_id BIGINT, text STRING, given STRING",
    )
    rows = sanitise(docs_df, SanitisationConfig(listed=("moon fever",))).collect()
    assert len(rows) == 2 * len(cases) and preserves_conflicting_columns(rows)
    assert all(row.text == cases[row.given] for row in rows)
    assert all(
        [span for span in row.spans if span.kind != "listed"]
        == reference_pii_matches(row.given or "")
        for row in rows
    )


def test_generalises_or_removes_disclosing_terms(session):
    non_pii_doc = (50, "Zyxton is a village.")
    duplicates = [
        (doc_id, "A rare xylophone from bob@example.org") for doc_id in range(60, 65)
    ]
    rows = {
        row.doc_id: row
        for row in sanitise(
            table(session, [*PII_DOCS, non_pii_doc, *duplicates, *FILLER_DOCS])
        ).collect()
    }
    assert (
        rows[0].text
        == f"Write to qui* in [REMOVED], [EMAIL], about pears. {'the ' * 12}qui*"
    )
    assert rows[0].spans == [
        ("email", 29, 44),
        ("term", 9, 17),
        ("term", 21, 27),
        ("term", 107, 115),
    ]
    assert rows[60].text == "A rare xylophone from [EMAIL]"
    assert all(
        rows[doc_id].text == text for doc_id, text in [non_pii_doc, *FILLER_DOCS]
    )


def test_disclosure_is_mutual_information_over_information_content(session):
    disclosures_df = disclosures(
        table(session, [*PII_DOCS, (50, "Zyxton"), (51, None), *FILLER_DOCS])
    )
    by_term = dict(disclosures_df.select("term", "disclosure").collect())
    assert by_term["quilliam"] == pytest.approx(1)
    assert by_term["zyxton"] == pytest.approx(
        math.log((3 / 105) / (3 / 105 * 4 / 105)) / -math.log(3 / 105)
    )
    assert by_term["qui*"] == pytest.approx(math.log(105 / 103) / math.log(35))
    assert "pears" not in by_term


def test_counts_and_redacts_disclosing_terms_at_any_distance_from_entity(session):
    # The names and addresses are synthetic.
    gap = "the " * 40
    distant_doc = (10, f"Quilliam {gap}ann@example.org")
    header_docs = [
        (20 + n, f"Oxenby {gap}bob@example.org, number {100 + n}") for n in range(3)
    ]
    docs_df = table(
        session, [*PII_DOCS, distant_doc, *header_docs, header_docs[0], *FILLER_DOCS]
    )
    texts = dict(sanitise(docs_df).select("doc_id", "text").collect())
    assert texts[10] == f"qui* {gap}[EMAIL]"
    assert [texts[20 + n] for n in range(3)] == [
        f"[REMOVED] {gap}[EMAIL], number {100 + n}" for n in range(3)
    ]
    counts_df = (
        disclosures(docs_df)
        .filter("term IN ('quilliam', 'oxenby')")
        .select("with_both", "with_term", "with_entity")
    )
    assert counts_df.collect() == 2 * [(4, 4, 4)]


def test_entity_in_every_document_has_no_disclosing_terms(session):
    assert all(
        len(row.spans) == 1 for row in sanitise(table(session, PII_DOCS)).collect()
    )


def test_empty_input_returns_no_rows(session):
    assert sanitise(table(session, [])).collect() == []
