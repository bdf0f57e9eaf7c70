"""Tests for the array helpers and the word splitter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from closebell.llm.arrays import (
    chunk_by_size,
    sizes_to_offsets,
    encode_varints,
    decode_varints,
)
from closebell.llm.words import (
    WordForms,
    find_distinct_forms,
    split_words,
    find_word_spans,
)
from tests.llm.corpora import ascii_lower, reference_tokenize


@given(st.lists(st.lists(st.integers(0, 2**32 - 1))))
def test_varint_round_trip(int_lists):
    values = np.array(sum(int_lists, []), np.int64)
    offsets = sizes_to_offsets(np.array(list(map(len, int_lists)), int))
    decoded = decode_varints(encode_varints(values, offsets))
    assert [array.tolist() for array in decoded] == [values.tolist(), offsets.tolist()]


@given(st.lists(st.integers(0, 30)))
def test_chunks_cover_all_items_and_split_at_size_limit(sizes):
    chunks = [
        sizes[chunk_slice] for chunk_slice in chunk_by_size(np.array(sizes, int), 20)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) < 20 for chunk in chunks)


@given(st.lists(st.none() | st.text() | st.text("aZ9 _É\0")))
def test_words_and_spans_match_reference_tokenizer(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [
        words.terms.take(codes).to_pylist()
        for codes in np.split(words.codes, words.bounds[1:])[:-1]
    ]
    assert actual == [reference_tokenize(text) for text in texts]
    for text in filter(None, texts):
        assert [
            ascii_lower(text[start:end])
            for start, end in zip(*find_word_spans(text), strict=True)
        ] == reference_tokenize(text)


def test_word_forms_are_lowercased_and_deduplicated_per_text():
    words = split_words(pa.array(["“ÉTOILE” étoile étole", None, "ab"]))
    forms = WordForms.of(words, [3])
    doc_indices, form_indices = find_distinct_forms(words, forms.places)
    actual = sorted(
        zip(
            doc_indices.tolist(),
            forms.names.take(form_indices).to_pylist(),
            strict=True,
        )
    )
    assert actual == [(0, "éto*"), (0, "étoile"), (0, "étole"), (2, "ab"), (2, "ab*")]
