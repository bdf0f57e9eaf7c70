"""Vectorised word splitting for batches of texts, without creating a Python object per word.

A word is a run of digits, ASCII letters and non-ASCII characters, with A to Z converted to lower case.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.llm.arrays import from_bytes, sizes_to_offsets, to_bytes_and_offsets

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
STEM_MARK = "*"

_IS_WORD_BYTE = bytes(code > 127 or chr(code).isalnum() for code in range(256))
_SEPARATORS = bytes(code for code in range(256) if not _IS_WORD_BYTE[code])
_LOWER_CASE = bytes(range(256)).lower()
# Non-ASCII punctuation commonly found at the start or end of a word.
_STRIP_CHARS = "¡«»¿–—‘’‚“”„…‹›\u00a0"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts.

    Word ``i`` is ``terms[codes[i]]``, and text ``j`` spans words ``bounds[j]`` to ``bounds[j + 1]`` (exclusive).
    """

    terms: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> Words:
        """Dictionary-encode an array of words."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


@dataclass(frozen=True)
class WordForms:
    """Dictionary-encoded full form and stems of each distinct word.

    ``places`` holds indices into ``names``, with one row for the full word and one per stem length.
    Forms are lowercased in every script and stripped of surrounding punctuation. A stem is a prefix
    followed by ``STEM_MARK``, and represents all words with that prefix.
    """

    names: pa.Array
    places: np.ndarray

    @classmethod
    def of(cls, words: Words, stem_lengths: Sequence[int]) -> WordForms:
        """Build the normalised full forms and stems of ``words.terms``."""
        normalised = pc.utf8_lower(pc.utf8_trim(words.terms, _STRIP_CHARS))
        stems = (
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(normalised, 0, n), STEM_MARK, ""
            )
            for n in stem_lengths
        )
        forms = pa.concat_arrays([normalised, *stems]).dictionary_encode()
        return cls(
            forms.dictionary,
            forms.indices.to_numpy().reshape(len(stem_lengths) + 1, len(normalised)),
        )


def words_column(text: Column) -> Column:
    """Split a text column into an array of words, using the same rules as ``split_words``."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def split_words(texts: pa.Array) -> Words:
    """Split each text into words. Null texts produce no words."""
    data, offsets = to_bytes_and_offsets(texts)
    starts, ends = _find_byte_spans(data, offsets)
    words = from_bytes(
        data.translate(_LOWER_CASE, _SEPARATORS),
        sizes_to_offsets(ends - starts),
        pa.string(),
    )
    return Words.of(words, np.searchsorted(starts, offsets))


def find_word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in a text, in code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    in_word = np.frombuffer(_IS_WORD_BYTE, np.bool_)[np.minimum(code_points, 255)]
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_distinct_forms(
    words: Words, form_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, ``WordForms`` index) pairs, skipping negative form indices."""
    has_form = (form_indices >= 0).any(axis=0)[words.codes]
    text_indices, codes = _distinct_pairs(
        words.owners()[has_form], words.codes[has_form]
    )
    forms = form_indices[:, codes].ravel()
    return _distinct_pairs(
        np.tile(text_indices, len(form_indices))[forms >= 0], forms[forms >= 0]
    )


def count_forms(
    words: Words, form_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the same pairs as ``find_distinct_forms``, plus each form's occurrence count in its text."""
    # A short word has the same stem at several lengths, so deduplicate its stems to count it once.
    form_indices = np.sort(form_indices, axis=0)
    form_indices[1:][form_indices[1:] == form_indices[:-1]] = -1
    has_form = (form_indices >= 0).any(axis=0)[words.codes]
    forms = form_indices[:, words.codes[has_form]]
    pairs, counts = np.unique(
        (words.owners()[has_form] << 32 | forms)[forms >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_byte_spans(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(data.translate(_IS_WORD_BYTE), np.bool_)
    continues_word = np.zeros(len(data) + 1, np.bool_)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )
