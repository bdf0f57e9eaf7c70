"""Tests for BPE encoding, decoding and token counts against the tokenizer applied to whole texts."""

from __future__ import annotations

import json
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm.arrays import decode_varints
from closebell.llm.bpe import decode, encode, build_word_table
from closebell.llm.token_lengths import (
    length_histogram,
    compute_length_quantiles,
    compute_token_counts,
    compute_truncation_totals,
)
from closebell.llm.tokenizer import load_tokenizer, split_for_encoding, encode_word
from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_words,
    count_rows_by,
    table,
)

SPACES = " \n\t\r\x0b\x1c\x85\xa0 \u3000\u180e"
FRAGMENTS = [
    *SPACES,
    *".,!'",
    "  ",
    "'s",
    "'ll",
    "a",
    "é",
    "7",
    "中",
    "😀",
    "<|endoftext|>",
    "<|",
]
DOCS = [
    *(
        (doc_id, " ".join(generate_words(doc_id, 5 * doc_id, 300)) + ".")
        for doc_id in range(40)
    ),
    (40, "It's  two\n\n spaces,\u00a0 isn't it?<|endoftext|> Ünï 中文 😀 \0 3.14  \n"),
    (41, " ".join(generate_words("long", 100_000, 50)) + "a" * 50_000 + " " * 5_000),
    *2 * [(42, "A repeated row with a singular word")],
    (42, "The same id on another text"),
    (None, "No id at all"),
    (43, ""),
    (44, None),
]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return [encode_word(tokenizer, text or "") for _, text in DOCS]


@settings(max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join) | st.text(),
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    words = split_for_encoding(pa.array(texts, pa.string()))
    for text, codes in zip(
        texts, np.split(words.codes, words.bounds[1:])[:-1], strict=True
    ):
        token_ids = [
            token
            for word in words.terms.take(codes).to_pylist()
            for token in encode_word(tokenizer, word)
        ]
        assert token_ids == encode_word(tokenizer, text)


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 1 << 20])
def test_round_trip_is_independent_of_broadcast_size(
    session, tokenizer, expected_ids, broadcast_bytes
):
    decoded_df = decode(
        encode(table(session, DOCS), tokenizer, broadcast_bytes), tokenizer
    )
    expected = (
        (doc_id, len(ids), pack_token_ids(ids), text or "")
        for (doc_id, text), ids in zip(DOCS, expected_ids, strict=True)
    )
    assert count_rows_by(decoded_df, "doc_id", "n_tokens", "ids", "text") == Counter(
        expected
    )


def test_word_table_has_one_row_per_distinct_word(session, tokenizer):
    words_df = build_word_table(
        table(session, [(1, "a cat, a cat"), (2, "a dog")]), tokenizer
    )
    counts = {"a": 2, " cat": 2, ",": 1, " a": 1, " dog": 1}
    actual = [
        (word, n, decode_varints(pa.array([ids]))[0].tolist())
        for word, n, ids in words_df.collect()
    ]
    assert sorted(actual) == sorted(
        (word, n, encode_word(tokenizer, word)) for word, n in counts.items()
    )


def test_decode_matches_tokenizer_for_arbitrary_ids(session, tokenizer):
    rng = np.random.default_rng(0)
    id_lists = [
        [],
        [50256, 60_000, 2**32 - 1, 64],
        *(rng.integers(0, high, 12).tolist() for high in 20 * [256, 50257]),
    ]
    rows = [
        *(
            (pack_token_ids(ids), tokenizer.decode(ids, skip_special_tokens=False))
            for ids in id_lists
        ),
        (None, ""),
    ]
    decoded_rows = decode(
        table(session, rows, "ids BINARY, expected STRING"), tokenizer
    ).collect()
    assert [row.text for row in decoded_rows] == [row.expected for row in decoded_rows]
    assert preserves_conflicting_columns(decoded_rows)


def test_rejects_tokenizer_with_add_prefix_space(tokenizer, tmp_path):
    config = json.loads(tokenizer.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        load_tokenizer(str(tmp_path / "other.json"))


def test_computes_token_count_for_every_row(session, tokenizer, expected_ids):
    expected = Counter(
        (doc_id, len(ids)) for (doc_id, _), ids in zip(DOCS, expected_ids, strict=True)
    )
    assert (
        count_rows_by(
            compute_token_counts(table(session, DOCS), tokenizer), "doc_id", "n_tokens"
        )
        == expected
    )


def test_computes_totals_quantiles_and_truncation_from_histogram(session):
    lengths = sorted(
        [
            0,
            0,
            4095,
            4096,
            4096,
            10**6,
            *np.random.default_rng(1).integers(1, 60, 94).tolist(),
        ]
    )
    histogram_df = length_histogram(
        table(session, zip([None, *lengths[1:]]), "n_tokens BIGINT")
    )
    assert sorted(histogram_df.collect()) == [
        (
            limit,
            lengths.count(limit),
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            100,
            sum(lengths),
            sum(min(n, limit) for n in lengths),
            sum(n <= limit for n in lengths) / 100,
        )
        for limit in sorted(set(lengths))
    ]
    probabilities = ["0", "0.07", "0.5", "0.97", "0.971", "1"]
    quantiles = [
        (float(p), lengths[max(math.ceil(Fraction(p) * 100), 1) - 1])
        for p in probabilities
    ]
    assert (
        sorted(
            compute_length_quantiles(
                histogram_df, list(map(float, probabilities))
            ).collect()
        )
        == quantiles
    )
    limits = [0, 30, 2048, 4096, 10**7]
    assert sorted(compute_truncation_totals(histogram_df, limits).collect()) == [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
        )
        for limit in limits
    ]


def test_empty_input_returns_no_rows(session, tokenizer):
    assert decode(encode(table(session, []), tokenizer), tokenizer).collect() == []
    assert (
        compute_truncation_totals(
            length_histogram(compute_token_counts(table(session, []), tokenizer)), [8]
        ).collect()
        == []
    )
